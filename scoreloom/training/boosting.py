"""Gradient-boosted trees, trained by MLlib and converted to the stored model format."""

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from scoreloom.functions import sql
from scoreloom.models.model import Model, Node
from scoreloom.runtime.threads import run_concurrently
from scoreloom.runtime.workspace import new_workspace_path
from scoreloom.training.preparation import LABEL, TrainingMatrix

# The subset of a saved MLlib ensemble's schema that describes its nodes.
_SAVED_NODES_SCHEMA = """treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, rawCount: BIGINT, leftChild: INT,
    rightChild: INT, split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>>>"""
_MIN_ROWS_FOR_VALIDATION = 200


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree learner with early stopping. Multiclass models are trained one-vs-rest, concurrently.

    With ``balanced``, positive and negative examples get equal total weight, and probabilities are not recalibrated.

    ``held_back`` is the fraction of rows used for validation. Boosting stops at the first tree whose relative
    improvement in validation loss is below ``min_gain * learning_rate``. ``trees`` only caps the number of iterations
    if early stopping never triggers.
    """

    family: ClassVar[str] = "boosted_trees"

    trees: int = 1000
    depth: int = 3
    learning_rate: float = 0.4
    min_leaf_rows: int = 20
    balanced: bool = False
    held_back: float = 0.2
    min_gain: float = 0.005
    seed: int = 1

    def fit(self, matrix: TrainingMatrix) -> Model:
        num_classes = len(matrix.problem.classes)
        margin_indices = (
            range(num_classes if num_classes > 2 else 1) if matrix.size else ()
        )
        ensembles = run_concurrently(
            matrix.rows.sparkSession,
            [partial(self._fit_margin, matrix, index) for index in margin_indices],
        )
        return matrix.model(nodes=[node for nodes in ensembles for node in nodes])

    def _fit_margin(self, matrix: TrainingMatrix, margin_index: int) -> list[Node]:
        imputed_features = (
            f"coalesce({name}, {sql.double(feature.fallback)})"
            for name, feature in zip(matrix.rows.columns[1:], matrix.features)
        )
        train_df = matrix.rows.select(
            LABEL,
            array_to_vector(F.expr(sql.array(imputed_features))).alias("features"),
        )
        if matrix.size >= _MIN_ROWS_FOR_VALIDATION:
            train_df = train_df.withColumn("judges", F.rand(self.seed) < self.held_back)
        else:
            train_df = train_df.withColumn("judges", F.explode(F.lit([False, True])))
        params = {
            "labelCol": LABEL,
            "validationIndicatorCol": "judges",
            "validationTol": self.min_gain * self.learning_rate,
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }
        num_classes = len(matrix.problem.classes)
        if not num_classes:
            # Halve the step size because MLlib's trees fit twice the residual.
            return self._nodes(
                GBTRegressor(stepSize=self.learning_rate / 2, **params).fit(train_df),
                matrix,
                margin_index,
                1.0,
            )

        positive_class = margin_index if num_classes > 2 else 1
        is_positive = F.col(LABEL) == positive_class
        positive_rate = matrix.class_counts[positive_class] / matrix.size
        if self.balanced and 0 < positive_rate < 1:
            train_df = train_df.withColumn(
                "weight",
                F.when(is_positive, 0.5 / positive_rate).otherwise(
                    0.5 / (1 - positive_rate)
                ),
            )
            params["weightCol"], positive_rate = "weight", 0.5
        # MLlib takes plain gradient steps. Dividing by the loss's typical curvature makes them Newton steps, so the
        # learning rate has the same effect for rare and common classes.
        step_size = self.learning_rate / max(
            8 * positive_rate * (1 - positive_rate), self.learning_rate
        )
        gbt_model = GBTClassifier(stepSize=step_size, **params).fit(
            train_df.withColumn(LABEL, is_positive.cast("double"))
        )
        # MLlib's margin is half the log-odds. A softmax over K one-vs-rest log-odds overstates them by K / (K - 1).
        return self._nodes(
            gbt_model,
            matrix,
            margin_index,
            2.0 if num_classes == 2 else 2.0 * (num_classes - 1) / num_classes,
        )

    def _nodes(
        self, gbt_model, matrix: TrainingMatrix, margin_index: int, scale: float
    ) -> list[Node]:
        """Extract nodes by saving the model and reading its data, as no other public MLlib API exposes row counts."""
        spark = matrix.rows.sparkSession
        model_path = new_workspace_path(spark, "boosted")
        gbt_model.save(model_path)
        tree_weights, nodes = gbt_model.treeWeights, []
        for tree_id, node_data in (
            spark.read.schema(_SAVED_NODES_SCHEMA)
            .parquet(f"{model_path}/data")
            .collect()
        ):
            node = Node(
                margin_index * self.trees + tree_id,
                node_data.id,
                margin_index,
                cover=node_data.rawCount,
            )
            if node_data.leftChild < 0:
                nodes.append(
                    node._replace(
                        leaf=scale * tree_weights[tree_id] * node_data.prediction
                    )
                )
                continue
            feature, (threshold,) = (
                matrix.features[node_data.split.featureIndex],
                node_data.split.leftCategoriesOrThreshold,
            )
            left_child = node_data.leftChild
            right_child = node_data.rightChild
            default_child = left_child if feature.fallback <= threshold else right_child
            nodes.append(
                Node(
                    *node[:3],
                    feature.name,
                    threshold,
                    left_child,
                    right_child,
                    default_child,
                    cover=node.cover,
                )
            )
        return sorted(nodes)
