"""Model selection: rank candidate learners on held-out data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.metrics.scorers import Scorer, outcomes
from scoreloom.models.model import Model
from scoreloom.operators.splitting import assign_fold
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import materialize
from scoreloom.training.boosting import BoostedTrees
from scoreloom.training.linear import Linear
from scoreloom.training.preparation import (
    FeatureEngineer,
    TrainingMatrix,
    Problem,
    StandardFeatures,
    build_training_matrix,
)

# A single train/validation split holds out one of this many folds.
_SINGLE_SPLIT_PARTS = 4


class Learner(Protocol):
    family: str

    def fit(self, matrix: TrainingMatrix) -> Model: ...


class Split(NamedTuple):
    training: DataFrame
    held_out: DataFrame


class LearnerScore(NamedTuple):
    """A learner's mean score over the splits; None if the scorer is undefined on all of them."""

    learner: Learner
    score: float | None


@dataclass(frozen=True)
class ExperimentSettings:
    """Three settings, each from 1 to 10, that control the size of an experiment.

    ``accuracy`` is the number of folds, with 1 for a single split. ``time`` is the number of candidates, at least
    two. ``interpretability`` limits trees to a depth of 11 minus its value.
    """

    accuracy: int = 3
    time: int = 4
    interpretability: int = 6

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value not in range(1, 11):
                raise ValueError(f"the {name} dial runs from 1 to 10, got {value!r}")

    def candidates(self) -> list[Learner]:
        """Return the candidate learners, starting with those that are cheap to train and usually perform well."""
        max_depth = 11 - self.interpretability
        shallow_depth = min(3, max_depth)
        learners = [
            Linear(l2=0.005),
            BoostedTrees(depth=shallow_depth, learning_rate=0.4),
            BoostedTrees(depth=max_depth, learning_rate=0.5),
            Linear(l2=0.0001),
            BoostedTrees(depth=shallow_depth, learning_rate=0.2),
            BoostedTrees(depth=max_depth, learning_rate=0.25),
            Linear(l2=0.1),
            BoostedTrees(depth=shallow_depth, learning_rate=0.1),
            BoostedTrees(depth=max_depth, learning_rate=0.125),
            BoostedTrees(depth=max_depth, learning_rate=0.05, min_leaf_rows=100),
        ]
        return learners[: max(2, self.time)]

    def splits(
        self, labelled_df: DataFrame, keys: Sequence[str], seed: int = 1
    ) -> list[Split]:
        fold = assign_fold(
            keys, self.accuracy if self.accuracy > 1 else _SINGLE_SPLIT_PARTS, seed
        )
        return [
            Split(labelled_df.where(fold != index), labelled_df.where(fold == index))
            for index in range(self.accuracy)
        ]


def rank_learners(
    learners: Sequence[Learner],
    splits: Sequence[Split],
    problem: Problem,
    scorer: Scorer,
    engineer: FeatureEngineer = StandardFeatures(),
) -> list[LearnerScore]:
    """Rank the learners from best to worst. Features are also fitted per split to avoid leaking held-out data.

    Fits run concurrently, since each spends much of its time waiting between short stages.
    """
    spark = splits[0].training.sparkSession

    def fit_and_predict(
        learner_idx: int, split_idx: int, matrix: TrainingMatrix
    ) -> DataFrame:
        outcomes_df = materialize(
            outcomes(splits[split_idx].held_out, learners[learner_idx].fit(matrix))
        )
        return outcomes_df.withColumns(
            {"learner": F.lit(learner_idx), "split": F.lit(split_idx)}
        )

    def run_split(split_idx: int) -> list[DataFrame]:
        matrix = build_training_matrix(splits[split_idx].training, problem, engineer)
        return run_concurrently(
            spark,
            [
                partial(fit_and_predict, learner_idx, split_idx, matrix)
                for learner_idx in range(len(learners))
            ],
        )

    outcomes_by_split = run_concurrently(
        spark, [partial(run_split, split_idx) for split_idx in range(len(splits))]
    )
    held_out_df = reduce(
        DataFrame.union, (df for split_dfs in outcomes_by_split for df in split_dfs)
    )
    scores: list[list[float]] = [[] for _ in learners]
    for learner_idx, _, score in (
        scorer.evaluate(held_out_df, problem.classes, ["learner", "split"])
        .dropna()
        .collect()
    ):
        scores[learner_idx].append(score)
    mean_scores = [
        LearnerScore(learner, fmean(split_scores) if split_scores else None)
        for learner, split_scores in zip(learners, scores)
    ]
    direction = -1 if scorer.higher_is_better else 1
    return sorted(
        mean_scores,
        key=lambda entry: (entry.score is None, direction * (entry.score or 0.0)),
    )
