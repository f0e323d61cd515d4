"""Build the numeric training matrix from raw labelled rows.

Rows are assigned to folds by key. Steps that learn from the target encode each row out of fold, so a row's own label
never leaks into its features. The final model includes those steps and uses their fit on all folds.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features import DatePart, Step, TargetEncoding, TextScore, apply_steps
from scoreloom.features.folds import DEFAULT_FOLDS, FOLD
from scoreloom.functions import sql, values
from scoreloom.models.expressions import features_sql
from scoreloom.models.model import TEXT_TYPES, Feature, Input, Model, Node, Weight
from scoreloom.operators.binding import bind_inputs, bound_input_expressions
from scoreloom.operators.moments import Moments, compute_column_moments
from scoreloom.operators.scoring import class_index
from scoreloom.operators.splitting import assign_fold
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import materialize, staging

LABEL = "_label"
_FOLD_SEED = 3


@dataclass(frozen=True)
class Problem:
    """A supervised learning problem. ``keys`` identify a row, and empty ``classes`` means regression.

    ``fold`` is a SQL expression for the fold index (0 to 4), by default a hash of the keys.
    """

    target: str
    keys: Sequence[str]
    inputs: Sequence[Input]
    classes: Sequence[str] = ()
    fold: str | None = None

    def label(self) -> Column:
        """Return the target as a class index or numeric value, or null for unlabelled rows."""
        if self.classes:
            return class_index(self.classes, self.target).cast("double")
        return F.expr(values.reading(self.target))

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.where(self.label().isNotNull())

    def examples(self, df: DataFrame) -> DataFrame:
        """Return the typed inputs, ``fold`` and ``_label`` of the labelled rows. Invalid values are treated as missing.

        Rows are repartitioned by key and sorted within partitions. This balances the many downstream passes and makes
        the fit independent of the table's storage order.
        """
        if any(item.name.lower() == FOLD for item in self.inputs):
            raise ValueError(
                f"the name {FOLD!r} is reserved for the folds; rename that input"
            )
        key_cols = [*map(sql.column, self.keys)]
        bound_df = bind_inputs(
            self.labelled(df).repartition(*key_cols).sortWithinPartitions(*key_cols),
            self.inputs,
        )
        typed_cols = (
            F.expr(expr).alias(item.name)
            for item, expr in zip(self.inputs, bound_input_expressions(self.inputs))
        )
        fold = (
            F.expr(self.fold)
            if self.fold
            else assign_fold(self.keys, DEFAULT_FOLDS, _FOLD_SEED)
        )
        return bound_df.select(
            *typed_cols, fold.cast("int").alias(FOLD), self.label().alias(LABEL)
        )

    def encoding_targets(self) -> dict[str, Column]:
        """Return the columns to average for target encoding, one per margin, keyed by feature name suffix."""
        if len(self.classes) > 2:
            return {
                f".{name}": (F.col(LABEL) == index).cast("double")
                for index, name in enumerate(self.classes)
            }
        return {"": F.col(LABEL)}


class Design(NamedTuple):
    """Fitted transformation steps, and the features derived from the inputs and the steps' output columns."""

    steps: Sequence[Step]
    features: Sequence[Feature]

    @classmethod
    def of(cls, problem: Problem, steps: Sequence[Step]) -> "Design":
        """Create a design with one feature per numeric input and per step ``output``."""
        columns = [item.name for item in problem.inputs if item.is_number] + [
            step.output for step in steps
        ]
        return cls(steps, [Feature(name, "plain", [name]) for name in columns])

    def rows(self, examples_df: DataFrame) -> DataFrame:
        """Return ``_label`` followed by one column per feature, with nulls for missing values."""
        feature_exprs = (
            f"{expr} AS _feature_{index}"
            for index, expr in enumerate(features_sql(self.features, {}))
        )
        return apply_steps(examples_df, self.steps).selectExpr(LABEL, *feature_exprs)


# Fits a design on a problem's materialized examples.
FeatureEngineer = Callable[[DataFrame, Problem], Design]


@dataclass(frozen=True)
class StandardFeatures:
    """Pass numeric inputs through, extract date parts from time inputs, and target-encode all levels of string inputs.

    Inputs listed in ``free_texts`` are instead scored by a linear model on their tokens. If ``evidence`` is set,
    categorical inputs in a classification problem also get a weight-of-evidence encoding.
    """

    free_texts: Sequence[str] = ()
    evidence: bool = False
    date_parts: Sequence[str] = ("year", "month", "weekday", "hour")

    def __call__(self, examples_df: DataFrame, problem: Problem) -> Design:
        categorical_cols = [
            name
            for name, dtype in problem.inputs
            if dtype in TEXT_TYPES and name not in self.free_texts
        ]

        def fit_encodings(suffix: str, target: Column) -> list[Step]:
            target_encodings = TargetEncoding.fit_each(
                examples_df,
                {name: f"CVTE:{name}{suffix}" for name in categorical_cols},
                target,
            )
            woe_sources = (
                zip(categorical_cols, target_encodings)
                if self.evidence and problem.classes
                else ()
            )
            return [
                *target_encodings,
                *(
                    step.as_evidence(f"WoE:{name}{suffix}")
                    for name, step in woe_sources
                ),
            ]

        def fit_text_scores(suffix: str, target: Column) -> list[Step]:
            threshold = (
                0.5
                if problem.classes or not self.free_texts
                else examples_df.agg(F.avg(target)).first()[0]
            )
            return [
                TextScore.fit(
                    examples_df, name, target > threshold, f"Text:{name}{suffix}"
                )
                for name in self.free_texts
            ]

        tasks = [
            partial(fit, *args)
            for args in problem.encoding_targets().items()
            for fit in (fit_encodings, fit_text_scores)
        ]
        steps = [
            step
            for fitted_steps in run_concurrently(examples_df.sparkSession, tasks)
            for step in fitted_steps
        ]
        time_cols = [name for name, dtype in problem.inputs if dtype == "Time"]
        steps += [
            DatePart(name, part, f"Date:{name}:{part}")
            for name in time_cols
            for part in self.date_parts
        ]
        return Design.of(problem, steps)


@dataclass(frozen=True)
class TrainingMatrix:
    """A materialized design matrix and its statistics. Each feature's fallback defaults to its mean."""

    rows: DataFrame
    problem: Problem
    steps: Sequence[Step]
    features: Sequence[Feature]
    moments: Sequence[Moments]
    label_moments: Moments
    class_counts: Sequence[int]

    @property
    def size(self) -> int:
        return self.label_moments.n

    @property
    def is_learnable(self) -> bool:
        """Whether the matrix is non-empty and every class is represented."""
        return self.size > 0 and all(self.class_counts)

    def model(
        self,
        intercepts: Sequence[float] | None = None,
        weights: Sequence[Weight] = (),
        nodes: Sequence[Node] = (),
    ) -> Model:
        """Build a model from this matrix's features and steps, with a new model ID."""
        target = self.problem.target
        inputs = self.problem.inputs
        classes = self.problem.classes
        link = {0: "identity", 2: "logistic"}.get(len(classes), "softmax")
        intercepts = intercepts or [0.0] * (len(classes) if link == "softmax" else 1)
        model_id = f"model-{uuid.uuid4().hex}"
        return Model(
            model_id,
            target,
            link,
            classes,
            inputs,
            self.features,
            intercepts,
            weights,
            nodes,
            steps=self.steps,
        )


def build_training_matrix(
    df: DataFrame, problem: Problem, engineer: FeatureEngineer = StandardFeatures()
) -> TrainingMatrix:
    """Fit features on the labelled rows with ``engineer`` and build the training matrix. ``df`` is scanned once."""
    with staging(df.sparkSession) as stage:
        examples_df = problem.examples(df)
        # Only standard features of numeric and time inputs skip staging: they need no fitting, so one scan is enough.
        if not isinstance(engineer, StandardFeatures) or any(
            item.type in TEXT_TYPES for item in problem.inputs
        ):
            examples_df = stage(examples_df)
        design = engineer(examples_df, problem)
        matrix_df = materialize(design.rows(examples_df))
    indicators = [f"double({LABEL} = {index})" for index in range(len(problem.classes))]
    label_moments, *other_moments = compute_column_moments(
        matrix_df, matrix_df.columns + indicators
    )
    feature_moments = other_moments[: len(design.features)]
    class_moments = other_moments[len(design.features) :]
    features = [
        feature._replace(
            name=f"{index}_{feature.name}",
            fallback=stats.mean if feature.fallback is None else feature.fallback,
        )
        for index, (feature, stats) in enumerate(zip(design.features, feature_moments))
    ]
    class_counts = [round(stats.mean * stats.n) for stats in class_moments]
    return TrainingMatrix(
        matrix_df,
        problem,
        design.steps,
        features,
        feature_moments,
        label_moments,
        class_counts,
    )
