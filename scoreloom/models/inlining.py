"""Inline fitted encodings into a model, for scoring where lookup tables cannot be joined."""

from dataclasses import replace

from scoreloom.features.encoders import Frequency, TargetEncoding, WeightOfEvidence
from scoreloom.functions import sql
from scoreloom.models.model import Feature, Model

MAX_INLINED_LEVELS = 2000


def inline_steps(model: Model) -> Model:
    """Return an equivalent model without fitted steps, for SQL functions, exported rules and pure Python scorers.

    Only encodings of a single ``Str`` input with at most ``MAX_INLINED_LEVELS`` levels can be inlined. Anything else
    raises ``ValueError`` rather than being approximated; score such models with the DataFrame jobs.
    """
    inputs = set(model.input_names)
    features = [
        feat if set(feat.args) <= inputs else _to_lookup_feature(model, feat)
        for feat in model.features
    ]
    return replace(model, features=features, steps=()) if model.steps else model


def _to_lookup_feature(model: Model, feature: Feature) -> Feature:
    encodings = (
        step
        for step in model.steps
        if isinstance(step, (Frequency, TargetEncoding, WeightOfEvidence))
    )
    step = next((step for step in encodings if (step.output,) == feature.args), None)
    if (
        feature.kind != "plain"
        or not step
        or [dict(model.inputs).get(name) for name in step.columns] != ["Str"]
    ):
        raise ValueError(f"feature {feature.name!r} needs its fitted step")
    level_col = sql.column(step.columns[0])
    known_levels = step.table.select(level_col)
    with_null = known_levels.union(known_levels.sparkSession.sql("SELECT NULL"))
    pairs = (
        step.apply(with_null)
        .select(level_col, sql.column(step.output).cast("double"))
        .take(MAX_INLINED_LEVELS + 2)
    )
    codes = dict(pairs)
    if len(pairs) > min(len(codes), MAX_INLINED_LEVELS + 1):
        raise ValueError(
            f"feature {feature.name!r} has over {MAX_INLINED_LEVELS} levels, or null among them"
        )
    fallback = codes.pop(None)
    levels = sorted(codes)
    fallback = feature.fallback if fallback is None else fallback
    return Feature(
        feature.name,
        "lookup",
        step.columns,
        levels,
        (),
        [codes[name] for name in levels],
        fallback,
    )
