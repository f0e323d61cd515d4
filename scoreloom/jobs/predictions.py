"""Output predictions for downstream steps, either appended to the input rows or without keys in row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.model import Model
from scoreloom.models.store import resolve_model_id, load_model
from scoreloom.operators.ordering import join_by_position
from scoreloom.operators.scoring import score
from scoreloom.runtime.workspace import staging
from scoreloom.sinks.folders import FILE_ORDER, read_in_order, write_in_order


def append_predictions(
    df: DataFrame,
    store_path: str,
    model_id: str | None = None,
    handle_df: DataFrame | None = None,
    handle_order: Sequence[str] = (),
) -> DataFrame:
    """Append ``model_id`` and a stored model's outputs to the unchanged input rows, binding inputs by name.

    ``handle_df`` is a table of model keys from an upstream step. Its last row by ``handle_order`` overrides
    ``model_id``.
    """
    model = load_model(
        df.sparkSession, store_path, resolve_model_id(model_id, handle_df, handle_order)
    )
    return score(df.withColumn("model_id", F.lit(model.model_id)), model)


def write_ordered_predictions(
    df: DataFrame, order: Sequence[str], model: Model, folder: str
) -> None:
    """Write only the outputs, sorted by ``order``. Rows with invalid fields keep their position, with null outputs."""
    scored_df = score(df, model)
    sort_cols = [*map(sql.column, order)]
    output_cols = [*map(sql.column, scored_df.columns[len(df.columns) :])]
    with staging(df.sparkSession) as stage:
        write_in_order(
            stage(scored_df.select(*sort_cols, *output_cols))
            .orderBy(*sort_cols)
            .select(*output_cols),
            folder,
        )


def join_predictions_by_position(
    df: DataFrame, order: Sequence[str], folder: str
) -> DataFrame:
    """Full outer join the rows to the stored predictions on row position, returned as ``pos``."""
    return join_by_position(
        df, order, read_in_order(df.sparkSession, folder), FILE_ORDER
    ).drop(*FILE_ORDER)
