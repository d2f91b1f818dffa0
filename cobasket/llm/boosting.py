"""Boosted trees on dense features with isotonic calibration."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.session import checkpoint_root


class CalibratedTrees:
    """Scores between 0 and 1 that agree with how often the label is 1."""

    def __init__(self, trees=None, calibration=None, constant: float = 0.0):
        self.trees, self.calibration, self.constant = trees, calibration, constant

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score`` in place of ``features`` (an array of doubles)."""
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.constant)).drop("features")
        raw = self.trees.transform(rows.withColumn("vector", array_to_vector("features")))
        raw = raw.withColumn("margin", vector_to_array("probability")[1])
        fitted = self.calibration.transform(raw).withColumnRenamed("prediction_isotonic", "calibrated")
        # Calibration ties whole ranges of margins; a small share of the margin keeps their order.
        score = F.least(F.greatest(F.col("calibrated") * 0.98 + F.col("margin") * 0.02, F.lit(0.0)), F.lit(1.0))
        return fitted.withColumn("score", score).select(*[c for c in rows.columns if c != "features"], "score")


def fit_calibrated_trees(rows: DataFrame, n_trees: int = 20, depth: int = 4, seed: int = 7) -> CalibratedTrees:
    """Fit on ``features`` (array of doubles), ``label`` (0 or 1) and ``fold``.

    Rows of fold 0 calibrate, the others grow the trees.  If either part lacks
    a class, the score is the share of label 1 for every row, 0 without rows.
    ``rows`` must be a bounded sample.
    """
    checkpoint_root(rows.sparkSession)
    n = {(r["calibrates"], r["label"]): r["n"] for r in rows.groupBy((F.col("fold") == 0).alias("calibrates"), "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not n.get((part, label)) for part in (True, False) for label in (0, 1)):
        ones = sum(v for (_, label), v in n.items() if label == 1)
        return CalibratedTrees(constant=ones / max(1, sum(n.values())))
    rows = rows.withColumn("vector", array_to_vector("features")).withColumn("label", F.col("label").cast("double"))
    trees = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=seed
    ).fit(rows.where("fold != 0").coalesce(4))
    held = trees.transform(rows.where("fold = 0")).withColumn("margin", vector_to_array("probability")[1])
    calibration = IsotonicRegression(
        featuresCol="margin", labelCol="label", predictionCol="prediction_isotonic"
    ).fit(held.select("margin", "label"))
    return CalibratedTrees(trees, calibration)
