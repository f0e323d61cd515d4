"""An interpretable binary classifier: sparse logistic regression on rules from trees (Friedman and Popescu, 2008)."""

import math
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql, values
from scoreloom.models.inlining import inline_steps
from scoreloom.models.model import Feature, Model, Node, Path, iter_node_paths
from scoreloom.operators.scoring import class_index
from scoreloom.runtime.workspace import materialize, create_small_dataframe
from scoreloom.training.boosting import BoostedTrees
from scoreloom.training.preparation import LABEL, TrainingMatrix

_THRESHOLD_DIGITS = 6
_MAX_PENALTY_CHANGES = 20
_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-7


class Interval(NamedTuple):
    """The condition ``above < feature <= up_to``."""

    feature: str
    above: float = -math.inf
    up_to: float = math.inf

    def holds(self, value: float) -> bool:
        return self.above < value <= self.up_to


class Rule(NamedTuple):
    """A conjunction of conditions and its contribution to the log-odds. The intercept is a rule with no conditions."""

    conditions: tuple[Interval, ...]
    coefficient: float


@dataclass(frozen=True)
class RuleFit:
    """A learner that fits an L1-regularised logistic regression on rules extracted from boosted trees.

    ``l1`` is the initial penalty, relative to the label's standard deviation. The penalty is adjusted until between 1
    and ``max_rules`` rules remain.
    """

    family: ClassVar[str] = "rulefit"

    max_rules: int = 50
    depth: int = 3
    trees: int = 8
    l1: float = 0.02

    def fit(self, matrix: TrainingMatrix) -> Model:
        return self.fit_rules(matrix)[0]

    def fit_rules(self, matrix: TrainingMatrix) -> tuple[Model, list[Rule]]:
        """Return the fitted model and its rules, intercept first and then by descending absolute coefficient.

        The model stores each rule as one tree.
        """
        if len(matrix.problem.classes) != 2:
            raise ValueError("rule models need a target with two classes")
        min_leaf_rows = min(BoostedTrees.min_leaf_rows, 1 + matrix.size // 10)
        ensemble = BoostedTrees(
            self.trees, self.depth, min_leaf_rows=min_leaf_rows
        ).fit(matrix)
        rounded_trees = (
            {index: _round_threshold(node) for index, node in tree.items()}
            for tree in ensemble.trees()
        )
        candidates = {
            _path_to_conditions(path): path
            for tree in rounded_trees
            for path in iter_node_paths(tree)
            if len(path) > 1
        }
        if not candidates:
            intercept = math.log(
                (matrix.class_counts[1] + 0.5) / (matrix.class_counts[0] + 0.5)
            )
            return matrix.model([intercept]), [Rule((), intercept)]

        patterns_df = _aggregate_rule_patterns(matrix, list(candidates))
        intercept, coefficients = self._sparse_fit(
            patterns_df, matrix.label_moments.stddev
        )
        rules = [Rule(*pair) for pair in zip(candidates, coefficients) if pair[1]]
        rules.sort(key=lambda rule: -abs(rule.coefficient))
        nodes = [
            node
            for tree, rule in enumerate(rules)
            for node in _path_to_tree(
                tree, candidates[rule.conditions], rule.coefficient
            )
        ]
        return matrix.model([intercept], nodes=nodes), [Rule((), intercept), *rules]

    def _sparse_fit(
        self, patterns_df: DataFrame, label_stddev: float
    ) -> tuple[float, list[float]]:
        train_df = patterns_df.select(
            LABEL,
            "count",
            array_to_vector(F.col("meets").cast("ARRAY<DOUBLE>")).alias("features"),
        )
        penalty = self.l1 * label_stddev
        params = {
            "labelCol": LABEL,
            "weightCol": "count",
            "maxIter": _MAX_ITERATIONS,
            "tol": _TOLERANCE,
        }
        for _ in range(_MAX_PENALTY_CHANGES):
            lasso = LogisticRegression(
                regParam=penalty, elasticNetParam=1.0, **params
            ).fit(train_df)
            if lasso.summary.totalIterations >= _MAX_ITERATIONS:
                raise RuntimeError(
                    f"the lasso didn't converge in {_MAX_ITERATIONS} iterations"
                )
            num_rules = lasso.coefficients.numNonzeros()
            if 1 <= num_rules <= self.max_rules:
                break
            penalty *= 2 if num_rules else 1 / 3
        if num_rules > self.max_rules:
            raise RuntimeError(
                f"found no penalty that leaves between 1 and {self.max_rules} rules"
            )
        return lasso.intercept, lasso.coefficients.toArray().tolist()


def _round_threshold(node: Node) -> Node:
    return (
        node
        if node.feature is None
        else node._replace(threshold=float(f"{node.threshold:.{_THRESHOLD_DIGITS}g}"))
    )


def _path_to_conditions(path: Path) -> tuple[Interval, ...]:
    intervals: dict[str, Interval] = {}
    for split, child in zip(path, path[1:]):
        feature, lower, upper = intervals.get(split.feature, Interval(split.feature))
        if child.node == split.low_node:
            intervals[feature] = Interval(feature, lower, min(upper, split.threshold))
        else:
            intervals[feature] = Interval(feature, max(lower, split.threshold), upper)
    return tuple(sorted(intervals.values()))


def _aggregate_rule_patterns(
    matrix: TrainingMatrix, candidates: Sequence[Sequence[Interval]]
) -> DataFrame:
    """Count rows by label and matched rules.

    Rows in a group are identical to the regression, so it can train on one weighted row per group.
    """
    feature_cols = dict(
        zip((feature.name for feature in matrix.features), matrix.rows.columns[1:])
    )
    imputed_df = matrix.rows.fillna(
        {feature_cols[feature.name]: feature.fallback for feature in matrix.features}
    )
    matches_expr = sql.array(
        " AND ".join(
            bound
            for interval in conditions
            for bound in _format_bounds(interval, feature_cols[interval.feature])
        )
        for conditions in candidates
    )
    indicators_df = imputed_df.selectExpr(
        LABEL, sql.pushdown_barrier({"meets": sql.split_codegen_methods(matches_expr)})
    )
    return materialize(indicators_df.groupBy(LABEL, "meets").count())


def _path_to_tree(tree: int, path: Path, coefficient: float) -> Iterator[Node]:
    """Convert a decision path to a tree whose only non-zero leaf is at the end of the path."""
    for split, child in zip(path, path[1:]):
        sibling = split.high_node if child.node == split.low_node else split.low_node
        yield split._replace(tree=tree)
        yield Node(tree, sibling, 0, leaf=0.0, cover=split.cover - child.cover)
    yield Node(tree, path[-1].node, 0, leaf=coefficient, cover=path[-1].cover)


def _format_bounds(interval: Interval, value: str) -> Iterator[str]:
    if interval.above > -math.inf:
        yield f"{value} > {interval.above!r}"
    if interval.up_to < math.inf:
        yield f"{value} <= {interval.up_to!r}"


def describe_rules(df: DataFrame, model: Model, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's ``rule_no``, ``coefficient``, ``support`` and ``rule_text``, a SQL predicate on ``df``.

    A predicate includes an explicit null check where nulls match it, and a null result counts as false. NaN and
    infinity are treated as null, and are checked only for columns of ``df`` that contain them. Support is the number
    of labelled rows that match the predicate. Rules with zero support are dropped.
    """
    model = inline_steps(model)
    numeric_cols = [item.name for item in model.inputs if item.is_number]
    non_finite_checks = (
        f"count({sql.quote(name)}) > count({values.reading(name)})"
        for name in numeric_cols
    )
    non_finite_cols = {
        name
        for name, found in zip(
            numeric_cols, df.selectExpr(*non_finite_checks, "count(*)").collect()[0]
        )
        if found
    }
    features = {feature.name: feature for feature in model.features}
    # Different thresholds on a categorical encoding can select the same levels, so merge rules with identical SQL.
    terms: dict[str, Rule] = {}
    for rule in rules:
        conditions = (
            _format_condition(interval, features[interval.feature], non_finite_cols)
            for interval in rule.conditions
        )
        predicate = (
            " AND ".join(condition for condition in conditions if condition != "true")
            or "true"
        )
        previous_coefficient = (
            terms[predicate].coefficient if predicate in terms else 0.0
        )
        terms[predicate] = rule._replace(
            coefficient=previous_coefficient + rule.coefficient
        )
    labelled_df = df.where(class_index(model.classes, model.target_name).isNotNull())
    matches_df = labelled_df.selectExpr(
        f"posexplode({sql.split_codegen_methods(sql.array(terms))}) AS (term, met)"
    ).where("met")
    support = dict(matches_df.groupBy("term").count().collect())
    term_stats = [
        (predicate, rule.coefficient, support.get(index, 0))
        for index, (predicate, rule) in enumerate(terms.items())
    ]
    sorted_terms = term_stats[:1] + sorted(
        (term for term in term_stats[1:] if term[2]), key=lambda term: -abs(term[1])
    )
    output_rows = [(rule_no, *term) for rule_no, term in enumerate(sorted_terms)]
    schema = "rule_no INT, rule_text STRING, coefficient DOUBLE, support BIGINT"
    return create_small_dataframe(df.sparkSession, output_rows, schema)


def _format_condition(
    interval: Interval, feature: Feature, non_finite_cols: Collection[str]
) -> str:
    if feature.kind not in ("plain", "lookup"):
        raise ValueError(
            f"only rules on the inputs themselves can be written out, not on {feature.name!r}"
        )
    (name,) = feature.args
    expr = name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else sql.quote(name)
    matches_null = interval.holds(feature.fallback)
    if feature.kind == "lookup":
        explicit_levels = [
            level
            for level, code in zip(feature.levels, feature.codes)
            if interval.holds(code) != matches_null
        ]
        condition = f"{expr} {'NOT IN' if matches_null else 'IN'} ({', '.join(map(sql.text, explicit_levels))})"
        if not explicit_levels:
            return str(matches_null).lower()
    else:
        if name in non_finite_cols:
            expr = f"CASE WHEN abs({expr}) < CAST('Infinity' AS DOUBLE) THEN {expr} END"
        condition = " AND ".join(_format_bounds(interval, expr))
    return f"({expr} IS NULL OR {condition})" if matches_null else condition
