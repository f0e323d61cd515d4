"""Write the training, validation and test DataFrames produced by fitted feature engineering steps."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from scoreloom.features.steps import Step, apply_steps, save_steps
from scoreloom.functions import sql
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.datasets import DatasetStore


def write_engineered_frames(
    store: DatasetStore,
    frames: Mapping[str, DataFrame],
    steps: Sequence[Step],
    features: Mapping[str, str],
    keys: Sequence[str],
    target: str,
    steps_folder: str,
) -> dict[str, str]:
    """Write the key, feature and target columns of each DataFrame and return the dataset keys by name.

    ``features`` maps transformed columns to descriptions like ``<Kind>:<column>``, and the n-th feature is written as
    ``<n>_<description>``. Rows assigned to a fold use out-of-fold encoding. The steps are saved for scoring.
    """
    feature_cols = [
        sql.column(column).alias(f"{i}_{label}")
        for i, (column, label) in enumerate(features.items())
    ]
    columns = [*map(sql.column, keys), *feature_cols, sql.column(target)]
    writes = [
        partial(store.save, apply_steps(df, steps).select(*columns), name)
        for name, df in frames.items()
    ]
    *dataset_keys, _ = run_concurrently(
        store.spark, [*writes, partial(save_steps, store.spark, steps, steps_folder)]
    )
    return dict(zip(frames, dataset_keys))
