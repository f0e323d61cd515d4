"""Classification metrics. Each is computed in a single aggregation and is null when its denominator is zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import sql

MIN_PROBABILITY = 1e-15


def is_correct_prediction(label: Column, probabilities: Column) -> Column:
    """Return whether ``label`` is the index of the most probable class. Ties resolve to the lowest index."""
    return F.array_position(probabilities, F.array_max(probabilities)) - 1 == label


def log_loss(label: Column, probabilities: Column) -> Column:
    return -F.log(F.greatest(F.get(probabilities, label), F.lit(MIN_PROBABILITY)))


def accuracy_and_log_loss(
    rows: DataFrame, label: Column, probabilities: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``logloss`` over rows with a non-null class index and probabilities."""
    is_correct = is_correct_prediction(label, probabilities)
    return (
        rows.where(is_correct.isNotNull())
        .groupBy(*map(sql.column, by))
        .agg(
            F.count("*").alias("n"),
            F.avg(is_correct.cast("double")).alias("accuracy"),
            F.avg(log_loss(label, probabilities)).alias("logloss"),
        )
    )


def f_score(beta: float) -> Column:
    """Compute the F-beta score from the ``tp``, ``fp`` and ``fn`` columns."""
    beta_squared = sql.double(beta * beta)
    return F.expr(
        f"try_divide((1 + {beta_squared}) * tp, (1 + {beta_squared}) * tp + {beta_squared} * fn + fp)"
    )


def matthews_correlation() -> Column:
    """Compute the Matthews correlation coefficient from the ``tp``, ``fp``, ``fn`` and ``tn`` columns.

    Uses doubles because the products overflow 64-bit integers on large tables.
    """
    denominator = "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))"
    return F.expr(f"try_divide(double(tp) * tn - double(fp) * fn, {denominator})")


def confusion(
    rows: DataFrame,
    positive: Column,
    score: Column,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the confusion matrix counts, ``f05``, ``f1``, ``f2``, ``mcc`` and ``accuracy``.

    Scores at or above ``threshold`` count as positive predictions.
    """
    predicted_positive = score >= threshold
    counts = rows.groupBy(*map(sql.column, by)).agg(
        F.count_if(predicted_positive & positive).alias("tp"),
        F.count_if(predicted_positive & ~positive).alias("fp"),
        F.count_if(~predicted_positive & positive).alias("fn"),
        F.count_if(~predicted_positive & ~positive).alias("tn"),
    )
    return counts.withColumns(
        {
            "f05": f_score(0.5),
            "f1": f_score(1),
            "f2": f_score(2),
            "mcc": matthews_correlation(),
            "accuracy": F.expr("try_divide(tp + tn, tp + fp + fn + tn)"),
        }
    )
