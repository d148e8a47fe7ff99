"""Gradient-boosted trees trained with MLlib and evaluated as a Spark SQL expression.

Using an expression lets the model score array elements without exploding the row.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthline.llm.expressions import typed_literal

_ROWS_PER_TASK = 50_000
_TREES_SCHEMA = "array<array<struct<feature: int, limit: double, low: int, high: int, value: double>>>"


@dataclass(frozen=True)
class BoostedTrees:
    """Trees stored as node lists, root first. Leaves point to themselves and hold weighted values."""

    trees: list[list[dict]]
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "BoostedTrees":
        """Extract the trees from an MLlib model fitted on continuous features."""
        trees = [[] for _ in model.treeWeights]
        for nodes, tree, weight in zip(trees, model.trees, model.treeWeights):
            _parse_node(
                map(str.strip, tree.toDebugString.splitlines()[1:]), weight, nodes
            )
        return cls(trees, model.getMaxDepth())

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for an array of doubles.

        `features` should be a column reference or bound with `let` to avoid re-evaluation.
        """

        def predict_tree(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_left = features[node.feature] <= node["limit"]
                return tree[F.when(go_left, node.low).otherwise(node.high)]

            return F.aggregate(F.lit(list(range(self.depth))), tree[0], descend).value

        trees = typed_literal(self.trees, _TREES_SCHEMA)
        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree)
        )
        return 1 / (1 + F.exp(-2 * margin))


def fit_trees(
    examples: DataFrame, n_rounds: int, max_depth: int, learning_rate: float
) -> BoostedTrees:
    """Train on a non-empty DataFrame of `features` (array of doubles) and `label` (0 or 1)."""
    train_df = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    classifier = GBTClassifier(
        maxIter=n_rounds,
        maxDepth=max_depth,
        stepSize=learning_rate,
        maxBins=64,
        minInstancesPerNode=3,
        seed=42,
    )
    return BoostedTrees.of(
        classifier.fit(train_df.coalesce(1 + examples.count() // _ROWS_PER_TASK))
    )


def _parse_node(lines: Iterator[str], weight: float, nodes: list[dict]) -> int:
    """Parse the next subtree of an MLlib debug string into `nodes` and return its root index."""
    index, line = len(nodes), next(lines)
    node = {"feature": 0, "limit": 0.0, "low": index, "high": index, "value": 0.0}
    nodes.append(node)
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        node |= {"feature": int(split[1]), "limit": float(split[2])}
        node["low"] = _parse_node(lines, weight, nodes)
        next(lines)
        node["high"] = _parse_node(lines, weight, nodes)
    else:
        node["value"] = weight * float(line.removeprefix("Predict: "))
    return index
