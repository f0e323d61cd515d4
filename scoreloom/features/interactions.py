"""Arithmetic interaction features for numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.steps import Step
from scoreloom.functions import sql, values
from scoreloom.models.expressions import INTERACTION_TEMPLATES


def pairwise_interactions(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the column names, values, sum, difference, product and ratio for each row and column pair.

    All results are null if either value is missing. The ratio is also null if the denominator is zero.
    """
    pairs = sql.array(
        sql.struct(
            {
                "column_a": sql.text(a),
                "column_b": sql.text(b),
                "value_a": values.reading(a),
                "value_b": values.reading(b),
            }
        )
        for a, b in combinations(columns, 2)
    )
    interaction_exprs = (
        f"{template.format('value_a', 'value_b')} AS {kind}"
        for kind, template in INTERACTION_TEMPLATES.items()
    )
    return df.selectExpr(*map(sql.quote, keys), f"inline({pairs})").selectExpr(
        "*", *interaction_exprs
    )


@dataclass(frozen=True)
class Interaction(Step):
    """Computes the ``total``, ``difference``, ``product`` or ``ratio`` of two columns."""

    kind: str
    columns: Sequence[str]
    output: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.output,
            F.expr(
                INTERACTION_TEMPLATES[self.kind].format(
                    *map(values.reading, self.columns)
                )
            ),
        )
