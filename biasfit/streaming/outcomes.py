"""What became of rating requests: did the user rate the film afterwards?

Requests and received ratings are read as one stream of two sources. Whichever comes
second is matched with what is stored of the other, so nothing is lost when one
is far ahead. When a rating arrived is looked up only when outcomes are asked for,
since a copy read later may turn out to be the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.functions.dates import epoch_second_from
from biasfit.sources.drops import DROP_SCHEMA
from biasfit.streaming.drops import DropIntake, stream_source
from biasfit.workspace import scratch_path

WAIT_DAYS = 30
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)


def _moment(value: dt.datetime) -> Column:
    # As text, so that the session's time zone has no part in it.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class OutcomeWatch(DropIntake):
    """An intake of ratings that also takes requests and stores which ratings may answer them.

    ``requests/`` and ``matches/`` are written batch by batch beside the tables of the intake.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str, requests_dir: str, requests_pattern: str = "*.parquet",
                 wait_days: int = WAIT_DAYS, **options):
        super().__init__(spark, source_dir, root, **options)
        self.requests_dir = requests_dir
        self.requests_pattern = requests_pattern
        self.wait_days = wait_days

    def incoming(self) -> DataFrame:
        requests = self.read_stream(self.requests_dir, self.requests_pattern, REQUEST_SCHEMA)
        return super().incoming().unionByName(requests, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._write_batch(batch.where("request_id IS NOT NULL").select(*REQUEST_SCHEMA.names), "requests", batch_id)
        super().process(batch.where("request_id IS NULL").select(*DROP_SCHEMA.names), batch_id)

    def _update_running(self, batch_id: int) -> None:
        requests = self.spark.read.parquet(self.path("requests")).where(F.col("batch") <= batch_id)
        found = []
        # Ratings that came now, with all requests that were waiting when they arrived.
        came = self.arriving(batch_id)
        first, last = came.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        if first:
            waiting = F.col("requested_at").between(_moment(first - dt.timedelta(days=self.wait_days)), _moment(last))
            found.append(_answers(requests.where(waiting), came))
        # Requests that came now, with ratings read before. These arrived no later than is stored.
        asked = requests.where(F.col("batch") == batch_id)
        since = asked.agg(F.min("requested_at")).first()[0]
        if since and any(b < batch_id for b in self._batches(self.path("lines"))):
            lines = self.spark.read.parquet(self.path("lines"))
            found.append(_answers(asked, lines.where((F.col("batch") < batch_id) & (F.col("arrived_at") >= _moment(since)))))
        for part, matches in enumerate(found):
            matches.write.mode("overwrite").parquet(f"{self.path('matches')}/batch={batch_id}/part={part}")

    def outcomes(self) -> DataFrame:
        """``request_id, ts, rating`` for every request read so far, null without an outcome."""
        requests = self.spark.read.parquet(self.path("requests")).select("request_id")
        if not self._batches(self.path("matches")):
            return requests.select("request_id", F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("double").alias("rating"))
        arrivals = self.spark.read.parquet(self.path("registry")).groupBy("file_name").agg(F.min("first_arrival").alias("arrived_at"))
        matches = self.spark.read.parquet(self.path("matches")).join(arrivals, "file_name")
        until = F.col("requested_at") + F.make_dt_interval(F.lit(self.wait_days))
        order = F.struct("ts", "arrived_at", "file_name", "line_no", "rating")
        answers = matches.where(F.col("arrived_at").between(F.col("requested_at"), until)).groupBy("request_id").agg(F.min(order).alias("answer"))
        return requests.join(answers, "request_id", "left").select("request_id", "answer.ts", "answer.rating")


def _answers(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Ratings of the film that was asked about, given by the user who asked, from then on."""
    asked = requests.select(*REQUEST_SCHEMA.names, epoch_second_from("requested_at").alias("_from"))
    both = asked.join(lines.select("user_id", "item_id", "ts", "rating", "file_name", "line_no"), ["user_id", "item_id"])
    return both.where("ts >= _from").select("request_id", "requested_at", "file_name", "line_no", "ts", "rating")


def request_outcomes(spark: SparkSession, folder: str, wait_days: int = WAIT_DAYS, output: str | None = None) -> DataFrame:
    """The rating that followed each request, if it arrived within ``wait_days``.

    A later run with the same ``output`` reads only what has arrived since.
    """
    source, pattern = stream_source(spark, folder, "rating_drops")
    requests = stream_source(spark, folder, "rating_requests")
    watch = OutcomeWatch(spark, source, output or scratch_path(spark, "outcome-watch"), *requests, wait_days=wait_days, pattern=pattern)
    watch.run()
    return watch.outcomes()

