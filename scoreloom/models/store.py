"""A model store is a Parquet table with one model per row, keyed by ``model_id``.

A model's fitted steps and their tables are saved in the store's ``_steps`` subdirectory.
"""

import json
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreloom.features import load_steps, save_steps
from scoreloom.models.model import Feature, Input, Model, Node, Output, Weight
from scoreloom.runtime import filesystem
from scoreloom.runtime.workspace import create_small_dataframe

MODEL_SCHEMA = """
    model_id STRING, model_uuid STRING, created_time TIMESTAMP_NTZ, target_name STRING,
    classes ARRAY<STRING>, link_kind STRING,
    inputs ARRAY<STRUCT<input_name: STRING, input_type: STRING>>,
    features ARRAY<STRUCT<feature: STRING, kind: STRING, args: ARRAY<STRING>, levels: ARRAY<STRING>,
                          cuts: ARRAY<DOUBLE>, codes: ARRAY<DOUBLE>, fallback: DOUBLE>>,
    intercepts ARRAY<DOUBLE>,
    weights ARRAY<STRUCT<margin: INT, feature: STRING, weight: DOUBLE, centre: DOUBLE>>,
    nodes ARRAY<STRUCT<tree: INT, node: INT, margin: INT, feature: STRING, threshold: DOUBLE, low_node: INT,
                       high_node: INT, missing_node: INT, leaf: DOUBLE, cover: BIGINT>>,
    outputs ARRAY<STRUCT<output_name: STRING, output_type: STRING, kind: STRING, class_name: STRING, factor: DOUBLE>>,
    steps_folder STRING
"""
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Maps each array-of-struct column to its element class and stored field names.
_NESTED_FIELDS = {
    "inputs": (Input, ("input_name", "input_type")),
    "features": (Feature, ("feature", *Feature._fields[1:])),
    "weights": (Weight, Weight._fields),
    "nodes": (Node, Node._fields),
    "outputs": (Output, ("output_name", "output_type", *Output._fields[2:])),
}


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    if not store_path:
        raise ValueError("the location of a model store is required")
    return spark.read.schema(MODEL_SCHEMA).parquet(store_path)


def load_model(spark: SparkSession, store_path: str, model_id: str) -> Model:
    """Load a model by ID. Raise an error if the ID is empty, unknown or ambiguous."""
    if not model_id:
        raise ValueError("a model id is required")
    models = _collect_models(spark, store_path, F.col("model_id") == model_id)
    if len(models) != 1:
        raise LookupError(
            f"{store_path} holds {len(models)} models with id {model_id!r}"
        )
    return models[0]


def load_models_for_target(
    spark: SparkSession, store_path: str, target_name: str
) -> list[Model]:
    """Load all models that predict the given target, ordered by ID."""
    models = _collect_models(spark, store_path, F.col("target_name") == target_name)
    return sorted(models, key=lambda model: model.model_id)


def save_model(spark: SparkSession, store_path: str, model: Model) -> str:
    """Append a model to the store and return its ID. Raise an error if the ID already exists."""
    if filesystem.exists(spark, store_path):
        if (
            not read_store(spark, store_path)
            .where(F.col("model_id") == model.model_id)
            .isEmpty()
        ):
            raise ValueError(
                f"{store_path} already holds a model with id {model.model_id!r}"
            )
    nested = {
        name: [dict(zip(fields, item)) for item in getattr(model, name)]
        for name, (_, fields) in _NESTED_FIELDS.items()
    }
    fields = {
        **vars(model),
        **nested,
        "steps_folder": f"_steps/{uuid.uuid4().hex}" if model.steps else None,
    }
    if model.steps:
        save_steps(spark, model.steps, f"{store_path}/{fields['steps_folder']}")
    record = [fields[name] for name in StructType.fromDDL(MODEL_SCHEMA).names]
    create_small_dataframe(spark, [record], MODEL_SCHEMA).write.mode("append").parquet(
        store_path
    )
    return model.model_id


def resolve_model_id(
    configured_id: str | None,
    handle_df: DataFrame | None = None,
    order: Sequence[str] = (),
) -> str:
    """Return the ``model_id`` in the last row of ``handle_df`` by ``order``, falling back to ``configured_id``."""
    last_row = (
        handle_df.orderBy(*map(F.desc, [*order, "model_id"])).select("model_id").first()
        if handle_df is not None
        else None
    )
    model_id = last_row.model_id if last_row else configured_id
    if not model_id:
        raise ValueError("neither the configuration nor a handle names a model")
    return model_id


def _collect_models(
    spark: SparkSession, store_path: str, condition: Column
) -> list[Model]:
    """Collect matching models via JSON, which is several times faster than nested rows for large ensembles."""
    json_df = (
        read_store(spark, store_path)
        .where(condition)
        .select(F.to_json(F.struct("*"), _JSON_OPTIONS))
    )
    return [
        _parse_model(spark, store_path, json.loads(model_json))
        for (model_json,) in json_df.collect()
    ]


def _parse_model(spark: SparkSession, store_path: str, record: dict) -> Model:
    nested = {
        name: [
            item_class(*(item[field] for field in fields))
            for item in record[name] or ()
        ]
        for name, (item_class, fields) in _NESTED_FIELDS.items()
    }
    if steps_folder := record.pop("steps_folder"):
        nested["steps"] = load_steps(spark, f"{store_path}/{steps_folder}")
    return Model(
        **{
            **record,
            **nested,
            "created_time": datetime.fromisoformat(record["created_time"]),
        }
    )
