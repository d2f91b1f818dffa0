"""Predicted ratings: the mean, and how much a title and a viewer are usually above or below it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.materialize import materialize, materialize_counted
from cobasket.operators.sizing import broadcast_if_small

# A title or viewer with so many ratings is believed half of what it shows.
DAMPING = 25
LOWEST, HIGHEST = 1.0, 5.0


class RatingModel:
    """Offsets of titles and viewers from the mean of the ratings learned from."""

    def __init__(self, known: DataFrame, damping: float = DAMPING):
        """Learn from ``known`` (``viewer_id, title_id, rating``), which may be empty."""
        known = materialize(known.select("viewer_id", "title_id", "rating"))
        mean = known.agg(F.avg("rating")).first()[0]
        self.mean = (LOWEST + HIGHEST) / 2 if mean is None else mean

        def offset(above: Column, name: str) -> Column:
            return (F.sum(above) / (F.count(F.lit(1)) + damping)).alias(name)

        above = F.col("rating") - self.mean
        self.titles, self.n_titles = materialize_counted(known.groupBy("title_id").agg(offset(above, "of_title")))
        with_title = known.join(broadcast_if_small(self.titles, self.n_titles), "title_id")
        self.viewers = materialize(with_title.groupBy("viewer_id").agg(offset(above - F.col("of_title"), "of_viewer")))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``predicted_rating``; who or what is unknown counts as average."""
        found = pairs.join(broadcast_if_small(self.titles, self.n_titles), "title_id", "left").join(self.viewers, "viewer_id", "left")
        zero = F.lit(0.0)
        rating = self.mean + F.coalesce("of_title", zero) + F.coalesce("of_viewer", zero)
        return found.withColumn("predicted_rating", F.least(F.greatest(rating, F.lit(LOWEST)), F.lit(HIGHEST))).select(
            *pairs.columns, "predicted_rating"
        )
