"""Fitted feature steps and their serialisation for later scoring."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cache, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.runtime import filesystem
from scoreloom.runtime.threads import run_concurrently
from scoreloom.sinks.folders import PARQUET


class Step(ABC):
    """A fitted transformer that adds columns. Subclasses are dataclasses whose fields are JSON values or DataFrames."""

    kinds: ClassVar[dict[str, type["Step"]]] = {}

    def __init_subclass__(cls) -> None:
        Step.kinds[cls.__name__] = cls

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with this step's output columns added."""


class LookupStep(Step):
    """A step that joins its lookup ``table`` on ``columns`` and derives its outputs from the matched entry."""

    @abstractmethod
    def match(self, df: DataFrame) -> DataFrame:
        """Join the lookup table, adding each row's matched entry as ``_fit``."""

    @abstractmethod
    def outputs(self, df: DataFrame) -> dict[str, Column]:
        """Return the output columns to add after the lookup join."""

    def shares_lookup(self, other: Step) -> bool:
        return (
            isinstance(other, LookupStep)
            and other.table is self.table
            and other.columns == self.columns
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return apply_steps(df, [self])


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order. Steps that share a lookup table are applied with the first of them, in one join."""
    pending = list(steps)
    while pending:
        step = pending.pop(0)
        if not isinstance(step, LookupStep):
            df = step.apply(df)
            continue
        lookup_group = [step, *filter(step.shares_lookup, pending)]
        pending = [other for other in pending if not step.shares_lookup(other)]
        # Whole-stage codegen would fuse a chain of lookups into one method too large for the JVM to JIT-compile.
        codegen_barrier = F.expr(sql.split_codegen_methods("true"))
        outputs = {
            name: F.when(codegen_barrier, value)
            for member in lookup_group
            for name, value in member.outputs(df).items()
        }
        df = step.match(df).withColumns(outputs).drop("_fit")
    return df


def save_steps(spark: SparkSession, steps: Sequence[Step], folder: str) -> None:
    """Write the steps to a new folder, storing parameters as JSON and each distinct lookup table once as Parquet."""
    metadata, paths, write_tasks = [], {}, {}
    for index, step in enumerate(steps):
        dataframes = {
            name: value
            for name, value in vars(step).items()
            if isinstance(value, DataFrame)
        }
        tables = {
            name: paths.setdefault(id(df), f"{index}-{name}")
            for name, df in dataframes.items()
        }
        parameters = {
            name: value for name, value in vars(step).items() if name not in tables
        }
        metadata.append(
            {"kind": type(step).__name__, "parameters": parameters, "tables": tables}
        )
        write_tasks |= {
            path: partial(PARQUET.write, dataframes[name], f"{folder}/{path}")
            for name, path in tables.items()
        }
    run_concurrently(spark, write_tasks.values())
    filesystem.write_text(spark, f"{folder}/steps.json", json.dumps(metadata))


def load_steps(spark: SparkSession, folder: str) -> list[Step]:
    steps = []
    read_table = cache(lambda path: PARQUET.read(spark, f"{folder}/{path}"))
    for metadata in json.loads(filesystem.read_text(spark, f"{folder}/steps.json")):
        tables = {name: read_table(path) for name, path in metadata["tables"].items()}
        steps.append(Step.kinds[metadata["kind"]](**metadata["parameters"], **tables))
    return steps
