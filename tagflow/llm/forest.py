"""A random forest trained with Spark ML and evaluated as a native column expression."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, lit, transform, when

from tagflow.llm.expressions import nested_literal, let, array_sum
from tagflow.session import new_work_folder

_NODES_SCHEMA = "array<struct<feature: int, threshold: double, left: int, right: int, vote: double>>"


@dataclass(frozen=True)
class Forest:
    """A forest stored as one flat list of nodes. A leaf's child indices point to itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
    ) -> "Forest":
        """Train on ``features`` (array of doubles) and ``label``. Both 0 and 1 must be present."""
        # Most features are rare words, so a smaller feature subset would often have no useful split.
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            examples.select(array_to_vector("features").alias("features"), "label")
        )
        path = new_work_folder(examples.sparkSession, "forest")
        model.save(path)
        nodes_df = examples.sparkSession.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.*"
        )
        rows = sorted(nodes_df.collect(), key=lambda row: (row.treeID, row.id))
        index_by_id = {(row.treeID, row.id): index for index, row in enumerate(rows)}
        nodes = [
            {
                "feature": max(row["split"].featureIndex, 0),
                "threshold": next(iter(row["split"].leftCategoriesOrThreshold), 0.0),
                "left": index_by_id.get((row.treeID, row.leftChild), index),
                "right": index_by_id.get((row.treeID, row.rightChild), index),
                "vote": row.impurityStats[1] / sum(row.impurityStats),
            }
            for index, row in enumerate(rows)
        ]
        return cls(
            nodes,
            [index for (_, node_id), index in index_by_id.items() if node_id == 0],
            max_depth,
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, averaged over the leaf reached in each tree."""
        nodes = nested_literal(self.nodes, _NODES_SCHEMA)

        def predict_forest(values: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                return let(nodes[node_index], select_child)

            def select_child(node: Column) -> Column:
                goes_left = values[node["feature"]] <= node["threshold"]
                return when(goes_left, node["left"]).otherwise(node["right"])

            def predict_tree(root: Column) -> Column:
                leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
                return nodes[leaf]["vote"]

            votes = transform(nested_literal(self.roots, "array<int>"), predict_tree)
            return array_sum(votes, "double") / len(self.roots)

        return let(features, predict_forest)
