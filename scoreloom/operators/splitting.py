"""Reproducible hash-based splits. A row's split depends only on its key and the seed, not on storage or row order."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions import sql

_NUM_HASH_BUCKETS = 1_000_000


def _hash_bucket_sql(
    keys: Sequence[str], seed: int, salt: str, num_buckets: int
) -> str:
    return f"pmod(xxhash64({sql.text(salt)}, {int(seed)}L, {', '.join(map(sql.quote, keys))}), {num_buckets})"


def assign_split(
    keys: Sequence[str], percentages: Mapping[str, float], seed: int = 1
) -> Column:
    """Return the name of the split assigned to each row. The percentages must sum to 100."""
    if min(percentages.values()) < 0 or not math.isclose(
        sum(percentages.values()), 100
    ):
        raise ValueError(
            f"percentages must be non-negative and add up to 100, got {dict(percentages)}"
        )
    upper_bounds = [
        str(round(_NUM_HASH_BUCKETS * total / 100))
        for total in accumulate(percentages.values())
    ]
    bucket_sql = _hash_bucket_sql(keys, seed, "part", _NUM_HASH_BUCKETS)
    return F.expr(
        sql.search_intervals(
            bucket_sql, upper_bounds[:-1], [*map(sql.text, percentages)], "<"
        )
    )


def assign_fold(keys: Sequence[str], num_folds: int, seed: int = 1) -> Column:
    """Return a zero-based fold number, independent of the :func:`assign_split` result for the same keys and seed."""
    return F.expr(_hash_bucket_sql(keys, seed, "fold", num_folds)).cast("int")
