"""Gradient-boosted trees: training with Spark ML, and scoring inside Python tasks."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame


def fit(examples: DataFrame, iterations: int = 8, depth: int = 4) -> GBTClassificationModel:
    """Fit trees to ``features`` (vector) and ``label`` (0.0 or 1.0)."""
    return GBTClassifier(maxIter=iterations, maxDepth=depth, stepSize=0.3, seed=7).fit(examples)


class Scorer:
    """The trees of a fitted model as arrays; ``margins`` is positive where label 1 is likelier."""

    def __init__(self, model: GBTClassificationModel):
        self.trees = []
        for weight, tree in zip(model.treeWeights, model.trees):
            feature, limit, right, value, open_ = [], [], [], [], []
            for line in tree.toDebugString.splitlines():
                if m := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
                    open_.append(len(feature))
                    feature.append(int(m[1]))
                    limit.append(float(m[2]))
                elif m := re.match(r"\s*Predict: (\S+)", line):
                    feature.append(-1)
                    limit.append(0.0)
                    value_at = float(m[1]) * weight
                else:
                    if re.match(r"\s*Else", line):
                        right[open_.pop()] = len(feature)
                    continue
                right.append(-1)
                value.append(value_at if feature[-1] < 0 else 0.0)
            self.trees.append(tuple(map(np.array, (feature, limit, right, value))))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, limit, right, value in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(feature[at] >= 0)).size:
                node = at[inner]
                low = rows[inner, feature[node]] <= limit[node]
                at[inner] = np.where(low, node + 1, right[node])  # a node's left child follows it
            total += value[at]
        return total
