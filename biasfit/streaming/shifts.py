"""Films whose newly received ratings suddenly differ from all earlier ones.

The state is how often each film got each rating in each week of arrival. Counts can
be added in any order and taken back exactly, so neither the sizes of batches
nor a restart nor a copy of a file that turns out to be the first one changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biasfit.functions.dates import week_of_local_timestamp
from biasfit.sources.ratings import read_ratings
from biasfit.streaming.drops import SEED_VERSION, DropIntake, _versions, stream_source
from biasfit.workspace import scratch_path, table_path

MIN_RATINGS = 5
MIN_SHIFT = 3.0


class ShiftWatch(DropIntake):
    """An intake that counts ratings by film, week of arrival and value.

    ``earlier/`` has the counts of the history, and ``counts/`` what each batch adds to them.
    """

    def seed(self) -> None:
        if SEED_VERSION in _versions(self.spark, self.path("earlier")):
            return
        counts = self.history.where("rating IS NOT NULL").groupBy("item_id", "rating").agg(F.count(F.lit(1)).alias("n"))
        self._write_version(counts, "earlier", SEED_VERSION)

    def _update_running(self, batch_id: int) -> None:
        # A line that arrived earlier than it seemed is taken out of its old week.
        placed = F.array(F.struct(F.col("arrived_at").alias("at"), F.lit(1).alias("n")), F.struct(F.col("was").alias("at"), F.lit(-1).alias("n")))
        changes = self.arriving(batch_id).select("item_id", "rating", F.inline(placed)).where("at IS NOT NULL")
        counts = changes.groupBy("item_id", week_of_local_timestamp("at").alias("week"), "rating").agg(F.sum("n").alias("n"))
        self._write_batch(counts, "counts", batch_id)

    def alerts(self, min_ratings: int = MIN_RATINGS, min_shift: float = MIN_SHIFT) -> DataFrame:
        """The shifts in all that was read so far; may be asked for after any batch."""
        new = self.spark.read.parquet(self.path("counts")).groupBy("item_id", "week", "rating").agg(F.sum("n").alias("n"))
        before = self.spark.read.parquet(f"{self.path('earlier')}/v={SEED_VERSION}").withColumn("week", F.lit(None).cast("date"))
        return sudden_shifts(new.where("n > 0").unionByName(before), min_ratings, min_shift)


def sudden_shifts(counts: DataFrame, min_ratings: int, min_shift: float) -> DataFrame:
    """``item_id, week, n, mean, earlier_mean, shift`` from how often (``n``) each film got each rating in each week.

    ``shift`` is the difference of the means in standard errors. A null week is before
    all others. A film whose earlier ratings are missing or all equal has no shift.
    """
    weeks = counts.groupBy("item_id", "week").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("rating")).alias("sum"),
        F.sum(F.col("n") * F.col("rating") * F.col("rating")).alias("squares"),
        F.min("rating").alias("least"),
        F.max("rating").alias("most"),
    )
    before = Window.partitionBy("item_id").orderBy(F.asc_nulls_first("week")).rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.sum(c).over(before).alias(f"_{c}") for c in ("n", "sum", "squares")]
    known = weeks.select("item_id", "week", "n", (F.col("sum") / F.col("n")).alias("mean"), *totals,
                         F.min("least").over(before).alias("_least"), F.max("most").over(before).alias("_most"))
    known = known.where((F.col("n") >= min_ratings) & F.col("week").isNotNull() & (F.col("_least") < F.col("_most")))
    earlier = F.col("_sum") / F.col("_n")
    deviation = F.sqrt(F.col("_n") * F.col("_squares") - F.col("_sum") * F.col("_sum")) / F.col("_n")
    shift = (F.col("mean") - earlier) / (deviation * F.sqrt(1 / F.col("n") + 1 / F.col("_n")))
    return known.select("item_id", "week", "n", "mean", earlier.alias("earlier_mean"), shift.alias("shift")).where(F.abs("shift") >= min_shift)


def rating_shift_alerts(
    spark: SparkSession, folder: str, min_ratings: int = MIN_RATINGS, min_shift: float = MIN_SHIFT, output: str | None = None
) -> DataFrame:
    """Films and weeks in which received ratings differ suddenly from all earlier ones.

    A later run with the same ``output`` reads only what has arrived since.
    """
    source, pattern = stream_source(spark, folder, "rating_drops")
    history = read_ratings(spark, table_path(folder, "ratings"))
    watch = ShiftWatch(spark, source, output or scratch_path(spark, "shift-watch"), history=history, pattern=pattern)
    watch.run()
    return watch.alerts(min_ratings, min_shift)
