"""Cutting a sort order into ranges of similar size.

A window puts each of its partitions into one task, however large it is. Partitioning by range as well splits a large
group over many tasks, and leaves only a little state to hand from each range to the next.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scoreloom.functions import sql
from scoreloom.runtime.workspace import get_target_partition_count

RANGE = "_range"
MAX_RANGES = 20_000
MIN_RANGE_ROWS = 256
USUAL_RANGE_ROWS = 2_000_000
# Ranges reach tasks by their hash, which evens out only if each task gets several.
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 32

_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _sort_key(keys: Sequence[str]) -> Column:
    return F.expr(
        sql.struct({f"k{place}": sql.quote(name) for place, name in enumerate(keys)})
    )


@dataclass(frozen=True)
class Ranges:
    """The first key of each range but the first.

    The bounds are constants, so a recomputed task and every branch of a plan put a row into the same range. That
    would not hold for the partitions of ``repartitionByRange``, which samples anew each time it runs.
    """

    keys: Sequence[str]
    bounds: Column
    count: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], min_keys: int = 1) -> "Ranges":
        """Choose bounds from a sample, such that each range but the last has ``min_keys`` distinct keys or more.

        Bounds affect only how evenly work is divided, never a result. A table too small to divide is one range.
        """
        total = rows.count()
        keyed = rows.select(_sort_key(keys).alias("key"))
        for_cluster = max(
            _RANGES_PER_TASK * get_target_partition_count(rows.sparkSession),
            total // USUAL_RANGE_ROWS,
        )
        wanted = min(for_cluster, total // MIN_RANGE_ROWS, MAX_RANGES)
        text, count = "[]", 1
        if wanted > 1:
            spacing = max(_SAMPLES_PER_RANGE, min_keys)
            sample = keyed.where(
                F.xxhash64("key") % math.ceil(total / (wanted * spacing)) == 0
            )
            bounds = F.expr(
                f"filter(sort_array(collect_set(key)), (k, i) -> i > 0 AND i % {spacing} = 0)"
            )
            text, count = sample.agg(
                F.to_json(bounds, _EXACT_JSON), F.size(bounds) + 1
            ).collect()[0]
        return cls(
            keys,
            F.from_json(
                F.lit(text), ArrayType(keyed.schema["key"].dataType), _EXACT_JSON
            ),
            count,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``_range``, the number of the range that each row lies in, by binary search over the bounds."""
        steps = F.lit(
            [1 << power for power in reversed(range(self.count.bit_length()))]
        )

        def advance(below: Column, step: Column) -> Column:
            return F.when(
                F.get(self.bounds, below + step - 1) <= F.col("_key"), below + step
            ).otherwise(below)

        # As a generator's output the search runs once per row, however many filters mention it.
        found = F.explode(F.array(F.aggregate(steps, F.lit(0), advance)))
        return (
            rows.withColumn("_key", _sort_key(self.keys))
            .withColumn(RANGE, found)
            .drop("_key")
        )

    def continues(self, group_keys: int) -> Column:
        """For assigned rows, whether their group, given by the first keys, goes on in the next range."""
        following = F.get(self.bounds, F.col(RANGE))
        condition = following.isNotNull()
        for place, name in enumerate(self.keys[:group_keys]):
            condition &= following[f"k{place}"].eqNullSafe(sql.column(name))
        return condition
