"""Jobs that look at the ratings as a whole: their history, their strongest sets, what comes next.

As in the other jobs, a viewer is a basket and rows without a viewer are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.jobs.files import block_ratings, read_raw_ratings
from cobasket.jobs.ratings import HOLDOUT_FILE, viewer_rows, viewer_titles
from cobasket.jobs.reports import judged_ratings, latest_ratings
from cobasket.operators.baskets import support_ratio
from cobasket.operators.materialize import materialize
from cobasket.operators.taste import RatingModel
from cobasket.operators.top_sets import top_itemsets


def compare_download_with_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that the raw download and the block files do not hold equally often.

    No rows mean that the download may go.  Both are counted in one pass, so a
    very popular title adds one partial count per rating and task.
    """
    rating = ["title_id", "viewer_id", "rating", "rated_on"]
    both = (
        read_raw_ratings(spark, data_dir)
        .select(*rating, F.lit(True).alias("_download"))
        .unionByName(block_ratings(spark, data_dir).select(*rating, F.lit(False).alias("_download")))
    )
    counts = both.groupBy(*rating).agg(
        F.count_if("_download").alias("n_download"), F.count_if(~F.col("_download")).alias("n_blocks")
    )
    return counts.where("n_download != n_blocks")


def top_title_sets(spark: SparkSession, data_dir: str, top: int = 1000) -> DataFrame:
    """The ``top`` sets of two or more titles that most viewers share."""
    tx = materialize(viewer_titles(spark, data_dir))
    n_viewers = tx.select("basket_id").distinct().count()
    return top_itemsets(tx, top).withColumn("support", support_ratio(F.col("support_count"), F.lit(n_viewers)))


def title_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers, support and mean of the current ratings of every title at each month's end.

    A viewer's month changes the title's totals by what it adds, so the history
    is a running sum over one row per title and month.
    """
    usable = judged_ratings(spark, data_dir).where(F.col("reason").isNull())
    month = F.trunc("rated_on", "month").alias("month")
    latest = F.max(F.struct("rated_on", "ingested_at", "rating"))["rating"].alias("rating")
    monthly = materialize(usable.groupBy("title_id", "viewer_id", month).agg(latest))
    before = F.lag("rating").over(Window.partitionBy("title_id", "viewer_id").orderBy("month"))
    changes = (
        monthly.select("title_id", "month", "rating", before.alias("_before"))
        .groupBy("title_id", "month")
        .agg(F.count_if(F.col("_before").isNull()).alias("_viewers"), F.sum(F.col("rating") - F.coalesce("_before", F.lit(0))).alias("_sum"))
    )
    changes = materialize(changes)
    # One row per month.
    joined = monthly.groupBy("viewer_id").agg(F.min("month").alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias("_new"))
    so_far = Window.orderBy("month")
    last = changes.agg(F.max("month")).first()[0]
    months = changes.groupBy("title_id").agg(F.min("month").alias("_first")).select(
        "title_id", F.explode(F.sequence("_first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    calendar = changes.agg(F.min("month").alias("_first")).where("_first IS NOT NULL").select(
        F.explode(F.sequence("_first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    everyone = calendar.join(joined, "month", "left").select("month", F.sum("_new").over(so_far).alias("_everyone"))
    of_title = Window.partitionBy("title_id").orderBy("month")
    history = months.join(changes, ["title_id", "month"], "left").select(
        "title_id", "month", F.sum("_viewers").over(of_title).alias("n_viewers"), F.sum("_sum").over(of_title).alias("_total")
    )
    return history.join(F.broadcast(everyone), "month").select(
        "title_id",
        "month",
        "n_viewers",
        support_ratio(F.col("n_viewers"), F.col("_everyone")).alias("support"),
        (F.col("_total") / F.col("n_viewers")).alias("mean_rating"),
    )


def predict_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings for the holdout files (``asked``) and for the last known rating of each viewer (``check``).

    Check ratings are not learned from, so they show how good the predictions are.
    """
    known = latest_ratings(spark, data_dir)
    newest = F.row_number().over(Window.partitionBy("viewer_id").orderBy(F.desc("rated_on"), "title_id"))
    others = F.count(F.lit(1)).over(Window.partitionBy("viewer_id"))
    known = materialize(known.withColumn("_check", (newest == 1) & (others > 1)))
    model = RatingModel(known.where(~F.col("_check")))
    asked = viewer_rows(spark, data_dir).where(F.col("source_file") == HOLDOUT_FILE).select("viewer_id", "title_id").distinct()
    pairs = asked.select(F.lit("asked").alias("split"), "viewer_id", "title_id", F.lit(None).cast("int").alias("actual_rating"))
    checks = known.where("_check").select(F.lit("check").alias("split"), "viewer_id", "title_id", F.col("rating").alias("actual_rating"))
    return model.predict(pairs.unionByName(checks)).select("split", "viewer_id", "title_id", "predicted_rating", "actual_rating")
