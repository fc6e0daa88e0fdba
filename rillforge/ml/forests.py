"""Compile a fitted random forest into SQL ``CASE`` expressions over scalar columns.

MLlib converts a vector object for every encoded column of every row, which costs far more than
traversing the trees. These expressions evaluate the same splits and sum the same leaf values in the
same order, so they produce identical predictions without building a vector.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillforge.functions.values import let


def build_vote_sum_exprs(forest: Transformer, slot_exprs: Sequence[str]) -> list[str]:
    """Build SQL expressions summing leaf values over trees: one for regression, else one per class.

    ``slot_exprs`` holds the SQL for each feature vector slot: a boolean if one-hot, else a double.
    """
    is_classifier = isinstance(forest, RandomForestClassificationModel)

    def compile_node(node: JavaObject) -> list[str]:
        if not node.numDescendants():
            return [
                *map(
                    _double_literal,
                    (
                        _class_probabilities(node)
                        if is_classifier
                        else [node.prediction()]
                    ),
                )
            ]
        condition = _left_split_condition(node.split(), slot_exprs)
        branches = zip(
            compile_node(node.leftChild()), compile_node(node.rightChild()), strict=True
        )
        return [
            f"CASE WHEN {condition} THEN {left} ELSE {right} END"
            for left, right in branches
        ]

    # Use the Java model because PySpark's trees do not expose their nodes.
    tree_exprs = [compile_node(tree.rootNode()) for tree in forest._java_obj.trees()]
    return [" + ".join(terms) for terms in zip(*tree_exprs, strict=True)]


def add_forest_predictions(
    df: DataFrame, sum_exprs: Sequence[str], num_trees: int
) -> DataFrame:
    """Add ``prediction`` and, for a classifier, the ``probability`` of class 1.

    ``sum_exprs`` comes from :func:`build_vote_sum_exprs`.
    """
    # With ``let`` in the projection, Spark compiles the trees into many small methods instead of
    # one that exceeds the JVM method size limit.
    empty_array = let(F.array().cast("array<double>"), lambda values: values)
    votes_df = df.withColumn(
        "_votes", F.concat(F.array(*map(F.expr, sum_exprs)), empty_array)
    )
    if len(sum_exprs) == 1:
        return votes_df.withColumn("prediction", F.col("_votes")[0] / num_trees).drop(
            "_votes"
        )
    neg_votes = F.col("_votes")[0]
    pos_votes = F.col("_votes")[1]
    outputs = {
        "prediction": (pos_votes > neg_votes).cast("int"),
        "probability": pos_votes / (neg_votes + pos_votes),
    }
    return votes_df.withColumns(outputs).drop("_votes")


def _left_split_condition(split: JavaObject, slot_exprs: Sequence[str]) -> str:
    slot_expr = slot_exprs[split.featureIndex()]
    if split.getClass().getSimpleName() == "ContinuousSplit":
        return f"{slot_expr} <= {_double_literal(split.threshold())}"
    return slot_expr if split.leftCategories()[0] else f"NOT {slot_expr}"


def _class_probabilities(leaf: JavaObject) -> list[float]:
    counts = list(leaf.impurityStats().stats())
    return [count / (sum(counts) or 1) for count in counts]


def _double_literal(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
