"""Ranking metrics: AUC, Gini, and ROC and precision-recall curves.

The exact metrics aggregate to one row per distinct score and then compute running totals, so they need no pairwise
comparisons and no group has to fit in a single task. Rows with a null label or score are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.metrics.classification import f_score, matthews_correlation
from scoreloom.operators.ordering import with_running_totals
from scoreloom.runtime.workspace import materialize


def _count_by_threshold(
    rows: DataFrame, positive: Column, score: Column, by: Sequence[str]
) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per distinct score, with running totals in descending score order."""
    counts = rows.groupBy(*map(sql.column, by), (-score).alias("negated")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    sum_exprs = {"pos": "pos", "neg": "neg", "levels": "1"}
    return with_running_totals(
        materialize(counts.where("negated IS NOT NULL AND pos + neg > 0")),
        ["negated"],
        sum_exprs,
        by,
    )


def auc(
    rows: DataFrame, positive: Column, score: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg``, the exact ROC ``auc`` and ``gini``.

    Tied pairs count as half. ``auc`` and ``gini`` are null unless both classes are present.
    """
    concordant_pairs = "sum(neg * (pos_so_far - pos / 2))"
    return (
        _count_by_threshold(rows, positive, score, by)
        .groupBy(*map(sql.column, by))
        .agg(
            F.zeroifnull(F.sum("pos")).alias("n_pos"),
            F.zeroifnull(F.sum("neg")).alias("n_neg"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(pos)) * sum(neg))"
            ).alias("auc"),
        )
        .withColumn("gini", 2 * F.col("auc") - 1)
    )


def aucpr(
    rows: DataFrame, positive: Column, score: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``n_pos`` and ``aucpr``.

    ``aucpr`` is the average precision: the sum over distinct scores of precision times the increase in recall.
    """
    return (
        _count_by_threshold(rows, positive, score, by)
        .groupBy(*map(sql.column, by))
        .agg(
            F.expr("zeroifnull(sum(pos + neg)) AS n"),
            F.expr("zeroifnull(sum(pos)) AS n_pos"),
            F.expr(
                "try_divide(sum(pos * (pos_so_far / (pos_so_far + neg_so_far))), sum(pos)) AS aucpr"
            ),
        )
    )


def threshold_curve(
    rows: DataFrame, positive: Column, score: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts and rates for ROC and precision-recall curves, using each distinct score as a threshold."""
    counts = _count_by_threshold(rows, positive, score, by).selectExpr(
        *map(sql.quote, by),
        "levels_so_far AS place",
        "0D - negated AS threshold",
        "pos_so_far AS tp",
        "neg_so_far AS fp",
        "pos_total - pos_so_far AS fn",
        "neg_total - neg_so_far AS tn",
    )
    return counts.withColumns(
        {
            "prec": F.expr("try_divide(tp, tp + fp)"),
            "recall": F.expr("try_divide(tp, tp + fn)"),
            "fpr": F.expr("try_divide(fp, fp + tn)"),
            "f1": f_score(1),
            "mcc": matthews_correlation(),
        }
    )


def macro_auc(
    rows: DataFrame,
    label: Column,
    probabilities: Column,
    classes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the one-vs-rest AUC of each class and their mean, ``macro_auc``. ``label`` is a class index."""
    class_probability = F.posexplode(probabilities).alias("_class", "_probability")
    exploded = rows.select(
        *map(sql.column, by), label.alias("_label"), class_probability
    )
    per_class = auc(
        exploded,
        F.col("_label") == F.col("_class"),
        F.col("_probability"),
        [*by, "_class"],
    )
    per_group = per_class.groupBy(*map(sql.column, by)).agg(
        F.expr(
            "map_from_entries(collect_list((_class, (n_pos, n_neg, auc)))) AS found"
        ),
        F.avg("auc").alias("macro_auc"),
    )
    return per_group.select(
        "*", F.posexplode(F.lit(list(classes))).alias("_class", "class_label")
    ).selectExpr(
        *map(sql.quote, by),
        "class_label",
        "zeroifnull(found[_class].n_pos) AS n_pos",
        "zeroifnull(found[_class].n_neg) AS n_neg",
        "found[_class].auc AS auc",
        "macro_auc",
    )


def approximate_auc(
    rows: DataFrame,
    positive: Column,
    score: Column,
    by: Sequence[str] = (),
    max_error: float = 0.002,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and ``auc`` to within ``max_error``, in one pass that shuffles only sketches.

    Each class's scores are summarized by evenly spaced quantiles. With m quantiles from a sketch with rank error e,
    each CDF is off by at most 1 / 2m + e, regardless of the score distribution, and the AUC by at most twice that.
    """
    n_points = round(2 / max_error)
    accuracy = round(4 / max_error)
    percentiles = F.from_json(
        F.lit(str([(index + 0.5) / n_points for index in range(n_points)])),
        "ARRAY<DOUBLE>",
    )
    group_cols = [*map(sql.column, by)]
    sketches = (
        rows.where(positive.isNotNull())
        .groupBy(*group_cols, positive.alias("positive"))
        .agg(
            F.count(score).alias("n"),
            F.percentile_approx(score, percentiles, accuracy).alias("quantiles"),
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("score")
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    negative_count = F.count_if(~F.col("positive"))
    ranked = sketches.select(
        *group_cols, "positive", "n", F.explode("quantiles").alias("score")
    ).withColumn(
        "beaten",
        negative_count.over(cumulative_window) - negative_count.over(tie_window) / 2,
    )
    return ranked.groupBy(*group_cols).agg(
        F.expr("zeroifnull(max(n) FILTER (WHERE positive)) AS n_pos"),
        F.expr("zeroifnull(max(n) FILTER (WHERE NOT positive)) AS n_neg"),
        F.expr(
            "try_divide(avg(beaten) FILTER (WHERE positive), count_if(NOT positive)) AS auc"
        ),
    )


def normalised_gini(
    rows: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``gini``: how well predictions rank a numeric target, relative to a perfect ranking."""
    group_cols = [*map(sql.column, by)]
    orderings = rows.where(actual.isNotNull() & predicted.isNotNull()).select(
        *group_cols,
        actual.alias("y"),
        F.posexplode(F.array(predicted, actual)).alias("by_actual", "value"),
    )
    value_totals = materialize(
        orderings.groupBy(*group_cols, "by_actual", "value").agg(
            F.count("*").alias("n"), F.sum("y").alias("y")
        )
    )
    ranked = with_running_totals(
        value_totals, ["value"], {"n": "n"}, [*by, "by_actual"]
    )
    # Tied values get their average rank, and ranks are centred on the middle rank.
    concentration = "sum(y * (2 * n_so_far - n - n_total) / 2)"
    return ranked.groupBy(*group_cols).agg(
        F.expr("zeroifnull(max(n_total)) AS n"),
        F.expr(
            f"try_divide({concentration} FILTER (WHERE by_actual = 0), {concentration} FILTER (WHERE by_actual = 1))"
        ).alias("gini"),
    )
