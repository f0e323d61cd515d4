"""Compile a model to Spark SQL expressions, so that batch jobs, streams and SQL functions share one scoring path."""

from collections.abc import Mapping, Sequence

from scoreloom.functions import sql, values
from scoreloom.models.model import Feature, Model, Tree

INTERACTION_TEMPLATES = {
    "total": "{} + {}",
    "difference": "{} - {}",
    "product": "{} * {}",
    "ratio": "try_divide({}, {})",
}

_LEVELS_PER_CASE = 4


def features_sql(
    features: Sequence[Feature], arg_exprs: Mapping[str, str]
) -> list[str]:
    """Build a SQL expression for each feature.

    ``arg_exprs`` supplies the SQL for arguments that aren't columns. Null means missing in both inputs and outputs.
    """
    return [
        _feature_sql(
            feat, [arg_exprs.get(name) or sql.quote(name) for name in feat.args]
        )
        for feat in features
    ]


def _feature_sql(feature: Feature, args: Sequence[str]) -> str:
    if feature.kind == "lookup":
        expr = sql.split_codegen_methods(_lookup_sql(feature, args[0]))
    elif feature.kind == "bins":
        bin_code = sql.search_intervals(
            args[0], [*map(sql.double, feature.cuts)], [*map(sql.double, feature.codes)]
        )
        expr = sql.split_codegen_methods(f"if({args[0]} IS NULL, NULL, {bin_code})")
    elif feature.kind == "plain":
        expr = f"double({args[0]})"
    else:
        expr = values.finite_or_null(INTERACTION_TEMPLATES[feature.kind].format(*args))
    return (
        expr
        if feature.fallback is None
        else f"coalesce({expr}, {sql.double(feature.fallback)})"
    )


def _lookup_sql(feature: Feature, level_expr: str) -> str:
    """Build SQL that binary searches for a small group of levels, then matches within it using a CASE expression."""
    pairs = sorted(zip(feature.levels, feature.codes))
    groups = [
        pairs[start : start + _LEVELS_PER_CASE]
        for start in range(0, len(pairs), _LEVELS_PER_CASE)
    ]
    cases = [
        f"CASE {level_expr} {' '.join(f'WHEN {sql.text(name)} THEN {sql.double(code)}' for name, code in group)} END"
        for group in groups
    ]
    boundaries = [sql.text(group[0][0]) for group in groups[1:]]
    return sql.search_intervals(
        level_expr, boundaries, cases or [sql.double(None)], "<"
    )


def linear_terms_sql(model: Model, features: Sequence[str], margin: int) -> list[str]:
    """Build SQL for each feature's contribution to one margin of a linear model."""
    exprs_by_name = dict(zip(model.feature_names, features))
    terms: dict[str, list[str]] = {name: [] for name in exprs_by_name}
    for coef in model.weights:
        if coef.margin == margin:
            centred = f"({exprs_by_name[coef.feature]} - {sql.double(coef.centre)})"
            terms[coef.feature].append(f"{sql.double(coef.weight)} * {centred}")
    return [sql.total(feature_terms or ["0D"]) for feature_terms in terms.values()]


def margins_sql(model: Model, features: Sequence[str]) -> str:
    """Build SQL for the array of the model's margins.

    Trees reference each feature many times, so pass columns rather than expressions.
    """
    terms = [[sql.double(intercept)] for intercept in model.intercepts]
    if model.weights:
        terms = [
            base_terms + linear_terms_sql(model, features, margin)
            for margin, base_terms in enumerate(terms)
        ]
    exprs_by_name = dict(zip(model.feature_names, features))
    for tree in model.trees():
        terms[tree[0].margin].append(_subtree_sql(tree, 0, exprs_by_name))
    return sql.split_codegen_methods(sql.array(map(sql.total, terms)))


def _subtree_sql(tree: Tree, index: int, features: Mapping[str, str]) -> str:
    node = tree[index]
    if node.feature is None:
        return sql.double(node.leaf)
    low = _subtree_sql(tree, node.low_node, features)
    high = _subtree_sql(tree, node.high_node, features)
    # A comparison with null takes the else branch, so put the child for missing values there.
    if node.missing_node == node.high_node:
        return f"if({features[node.feature]} <= {sql.double(node.threshold)}, {low}, {high})"
    return f"if({features[node.feature]} > {sql.double(node.threshold)}, {high}, {low})"


def link_sql(model: Model) -> dict[str, str]:
    """Build named SQL expressions that map the ``_margins`` array to the ``_outputs`` array via the inverse link.

    Each expression may reference the ones before it.
    """
    if model.link_kind == "identity":
        return {"_outputs": "_margins"}
    if model.link_kind == "logistic":
        return {
            "_positive": "1D / (1D + exp(-_margins[0]))",
            "_outputs": "array(1D - _positive, _positive)",
        }
    class_indices = range(len(model.classes))
    return {
        "_powers": sql.array(
            f"exp(_margins[{index}] - array_max(_margins))" for index in class_indices
        ),
        "_total": " + ".join(f"_powers[{index}]" for index in class_indices),
        "_outputs": sql.array(f"_powers[{index}] / _total" for index in class_indices),
    }
