"""Gradient-boosted trees as a column expression, with a calibrated threshold."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

Split = tuple[int, float, "Split | float", "Split | float"]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: score() is the probability of label 1 for given features."""

    features: tuple[str, ...]
    trees: tuple[Split | float, ...]
    weights: tuple[float, ...]
    threshold: float

    def score(self, features: Mapping[str, Column] | Callable[[str], Column]) -> Column:
        """features gives a column for each feature's name."""
        get = features if callable(features) else features.__getitem__

        def value(node: Split | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            k, cut, low, high = node
            return F.when(get(self.features[k]) <= cut, value(low)).otherwise(value(high))

        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            total = total + value(tree) * weight
        return 1 / (1 + F.exp(-2 * total))


def chosen(key: str, share: Column | float) -> Column:
    """Whether a row belongs to a sample of this share, by a hash of key; with a share of 1 or more all do."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.lit(share) * (1 << 30)


def fit(rows: DataFrame, label: str, features: list[str], precision: float, key: str, trees: int = 10, depth: int = 3, weight: str | None = None) -> BoostedTrees:
    """Fit on four fifths of the rows, told apart by a hash of key, and calibrate on the rest.

    The threshold is the smallest score, in steps of 0.01, from which on at
    least `precision` of the held-out rows have label 1.  If all rows have one
    label, the score is 1 or 0 throughout; without rows it is 0.  weight names
    the column saying how many rows each stands for, 1 if not given.
    """
    rows = stored(rows.select(F.col(label).cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in features],
                              (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"),
                              (F.pmod(F.xxhash64(key), F.lit(5)) == 0).alias("held_out")), "training-rows")
    seen = {r[0]: r[1] for r in rows.filter("NOT held_out").groupBy("label").count().collect()}
    if len(seen) < 2:
        return BoostedTrees(tuple(features), (20.0 if 1.0 in seen else -20.0,), (1.0,), 0.5)
    vectors = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, maxBins=64).fit(vectors.transform(rows.filter("NOT held_out")))
    fitted = BoostedTrees(tuple(features), tuple(_read(t.toDebugString) for t in model.trees), tuple(model.treeWeights), 0.5)
    steps = (rows.filter("held_out").groupBy(F.floor(fitted.score(F.col) * 100).alias("step"))
             .agg(F.sum(F.col("label") * F.col("weight")).alias("hits"), F.sum("weight").alias("n")).orderBy(F.desc("step")).collect())
    hits = n = 0
    threshold = 1.0
    for step in steps:
        hits, n = hits + step.hits, n + step.n
        if hits >= precision * n:
            threshold = step.step / 100
    return BoostedTrees(fitted.features, fitted.trees, fitted.weights, max(threshold, 0.01))


def _read(description: str) -> Split | float:
    """The tree in a model's printed form: "If" and "Else" lines with their branches below."""
    lines = iter(description.splitlines()[1:])

    def node() -> Split | float:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, cut = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)
        return int(feature), float(cut), low, node()

    return node()
