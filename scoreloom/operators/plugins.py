"""Apply a user-defined, black-box Python scorer to a bound DataFrame."""

import sys
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.models.model import Input
from scoreloom.operators.batches import to_list_array
from scoreloom.operators.binding import BAD_FIELDS_COLUMN, INPUTS_COLUMN

_ARROW_TYPES = {
    "Str": pa.string,
    "Int32": pa.int32,
    "Int64": pa.int64,
    "Float32": pa.float32,
    "Float64": pa.float64,
}


@dataclass(frozen=True)
class Plugin(ABC):
    """A user-defined scorer with its input schema and output names. ``load`` runs once per Python worker."""

    load: Callable[[], Callable]
    inputs: Sequence[Input]
    output_names: Sequence[str]
    _token: str = field(
        default_factory=lambda: uuid.uuid4().hex, init=False, repr=False
    )

    @abstractmethod
    def _call(self, scorer: Callable, batch: pa.Table) -> np.ndarray:
        """Score a batch of typed inputs, returning one output row per input row."""

    def predict(self, bound_df: DataFrame) -> DataFrame:
        """Replace the bound inputs with the scorer's outputs. Rows with invalid fields are not passed to the scorer."""

        @F.arrow_udf("array<double>")
        def score_batch(batch: pa.Array) -> pa.Array:
            return self._score(self._loaded(), batch)

        scored_df = bound_df.withColumn(
            "_outputs",
            score_batch(F.when(F.size(BAD_FIELDS_COLUMN) == 0, F.col(INPUTS_COLUMN))),
        )
        output_columns = {
            name: F.get("_outputs", index)
            for index, name in enumerate(self.output_names)
        }
        return scored_df.withColumns(output_columns).drop(INPUTS_COLUMN, "_outputs")

    def _loaded(self) -> Callable:
        """Return this worker's cached scorer, loading it on first use.

        This package's code is shipped again with every task, so the cache is kept in a separate module.
        """
        scorer_cache = vars(
            sys.modules.setdefault(
                "scoreloom_loaded_scorers", ModuleType("scoreloom_loaded_scorers")
            )
        )
        if self._token not in scorer_cache:
            scorer_cache[self._token] = self.load()
        return scorer_cache[self._token]

    def _score(self, scorer: Callable, batch: pa.StructArray) -> pa.ListArray:
        valid_mask = batch.is_valid()
        columns = zip(self.inputs, batch.filter(valid_mask).flatten())
        table = pa.table(
            {
                spec.name: values.cast(_ARROW_TYPES[spec.type](), safe=False)
                for spec, values in columns
            }
        )
        shape = (len(table), len(self.output_names))
        predictions = self._call(scorer, table) if len(table) else np.empty(shape)
        if predictions.shape != shape:
            raise ValueError(
                f"{shape[0]} rows and {shape[1]} labels, but the scorer gave shape {predictions.shape}"
            )
        return to_list_array(predictions, valid_mask.to_numpy(zero_copy_only=False))


class BatchPlugin(Plugin):
    """Plugin whose scorer maps a pandas DataFrame of named inputs to a DataFrame of outputs, named by position."""

    def _call(self, scorer: Callable, batch: pa.Table) -> np.ndarray:
        return np.asarray(scorer(batch.to_pandas()), dtype=float)


class RowPlugin(Plugin):
    """Plugin whose scorer maps a list of input values (None for missing) to a list of outputs."""

    def _call(self, scorer: Callable, batch: pa.Table) -> np.ndarray:
        return np.array(
            [scorer(list(row)) for row in zip(*batch.to_pydict().values())], dtype=float
        )


def parse_labels(labels: str) -> list[str]:
    """Parse a comma-separated config value into distinct, non-empty output names."""
    names = [name.strip() for name in labels.split(",")]
    if not all(names) or len(set(names)) < len(names):
        raise ValueError(f"labels must be distinct and not empty, got {labels!r}")
    return names
