"""Streaming intake of received rating files, exactly once, restartable.

Received files are read with the Structured Streaming file source, in the
order the files appear. Every micro-batch goes through one ``foreachBatch``
step that:

1. validates the lines (:func:`biasfit.sources.drops.read_rating_lines`);
2. keeps each line of a received file once, whichever copy is read first. A
   registry records when every file of a batch arrived. Only lines of files
   that an earlier batch held as well are compared with the stored lines. The
   arrival of a line is the earliest its file has in the registry, so it is
   right however copies are ordered;
3. appends valid lines to the ``lines`` table and invalid ones to
   ``quarantine``;
4. updates running tables: rows per review week, rating sum and count per
   film on top of the history, and film effects shrunk with λ = 3
   recomputed from those sums.

Exactly once: batch ``N`` writes only below ``.../batch=N`` (or ``.../v=N`` for
running tables) with overwrite, and reads only what batches before ``N``
wrote. A batch replayed after a failure therefore replaces its own partial
output, and the stream checkpoint records which batches are done. Restarting
with the same folders continues where the stream stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from biasfit.functions.dates import week_of_epoch
from biasfit.sources.drops import DROP_SCHEMA, read_rating_lines
from biasfit.sources.ratings import read_ratings
from biasfit.workspace import scratch_path, table_path

LINE_COLUMNS = ["file_name", "line_no", "arrived_at", "user_id", "item_id", "rating", "ts"]
SHRINKAGE = 3.0
SEED_VERSION = -1
# A backlog is taken in steps of so many files, so that no batch grows without bound.
FILES_PER_BATCH = 1000


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    out = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath().toString() + "/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class DropIntake:
    """The folders of one intake run and the ``foreachBatch`` step that fills them.

    ``root`` holds ``checkpoint/`` (stream progress), ``registry/``,
    ``lines/``, ``quarantine/`` (per batch) and ``week_counts/``,
    ``item_stats/``, ``item_effects/`` (one version per batch).
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str, history: DataFrame | None = None,
                 pattern: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.history = history
        self.pattern = pattern
        self.files_per_batch = files_per_batch

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Per-batch processing -------------------------------------------------------

    def _registry_before(self, batch_id: int) -> DataFrame | None:
        path = self.path("registry")
        if not any(v < batch_id for v in self._batches(path)):
            return None
        reg = self.spark.read.parquet(path)
        return reg.where(F.col("batch") < batch_id).select("file_name", "first_arrival")

    def arriving(self, batch_id: int) -> DataFrame:
        """Lines that are new in a batch or have turned out to arrive earlier, with ``arrived_at`` and
        ``was``, when they seemed to arrive before (null for new ones)."""
        now = self.spark.read.parquet(f"{self.path('registry')}/batch={batch_id}")
        new = self.spark.read.parquet(f"{self.path('lines')}/batch={batch_id}").drop("arrived_at")
        known = self._registry_before(batch_id)
        if known is None:
            return new.join(now.withColumnRenamed("first_arrival", "arrived_at"), "file_name").withColumn(
                "was", F.lit(None).cast("timestamp_ntz")
            )
        known = known.groupBy("file_name").agg(F.min("first_arrival").alias("was"))
        files = now.join(known, "file_name", "left").select("file_name", F.least("first_arrival", "was").alias("arrived_at"), "was")
        moved = self.spark.read.parquet(self.path("lines")).where(F.col("batch") < batch_id).drop("batch", "arrived_at")
        return new.join(files.withColumn("was", F.lit(None).cast("timestamp_ntz")), "file_name").unionByName(
            moved.join(files.where("arrived_at < was"), "file_name")
        )

    def _batches(self, path: str) -> list[int]:
        jvm = self.spark._jvm
        hp = jvm.org.apache.hadoop.fs.Path(path)
        fs = hp.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(hp):
            return []
        return [int(s.getPath().getName()[6:]) for s in fs.listStatus(hp) if s.getPath().getName().startswith("batch=")]

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    def _previous(self, name: str, batch_id: int) -> DataFrame | None:
        done = [v for v in _versions(self.spark, self.path(name)) if v < batch_id]
        return self.spark.read.parquet(f"{self.path(name)}/v={done[-1]}") if done else None

    def _write_version(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/v={batch_id}")

    def seed(self) -> None:
        """Writes the running tables' starting point: per-film sums of the history."""
        if self.history is None or SEED_VERSION in _versions(self.spark, self.path("item_stats")):
            return
        stats = (
            self.history.where(F.col("rating").isNotNull())
            .groupBy("item_id")
            .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n"))
        )
        self._write_version(stats, "item_stats", SEED_VERSION)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = read_rating_lines(batch)
        files = parsed.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
        self._write_batch(files, "registry", batch_id)
        kept = parsed.dropDuplicates(["file_name", "line_no"])
        known = self._registry_before(batch_id)
        if known is not None:
            again = known.join(self.spark.read.parquet(f"{self.path('registry')}/batch={batch_id}"), "file_name", "left_semi")
            again = again.select("file_name").distinct()
            stored = [
                self.spark.read.parquet(self.path(name)).where(F.col("batch") < batch_id).select("file_name", "line_no")
                for name in ("lines", "quarantine")
            ]
            kept = kept.join(stored[0].unionByName(stored[1]).join(again, "file_name"), ["file_name", "line_no"], "left_anti")
        self._write_batch(kept.where(F.col("problem").isNull()).select(*LINE_COLUMNS), "lines", batch_id)
        self._write_batch(
            kept.where(F.col("problem").isNotNull()).select("file_name", "line_no", "arrived_at", "line", "problem"),
            "quarantine",
            batch_id,
        )
        self._update_running(batch_id)

    def _update_running(self, batch_id: int) -> None:
        new = self.spark.read.parquet(f"{self.path('lines')}/batch={batch_id}")
        weeks = new.groupBy(week_of_epoch("ts").alias("week")).agg(F.count(F.lit(1)).alias("n"))
        before = self._previous("week_counts", batch_id)
        if before is not None:
            weeks = before.unionByName(weeks).groupBy("week").agg(F.sum("n").alias("n"))
        self._write_version(weeks, "week_counts", batch_id)

        if self.history is None:
            return
        stats = new.groupBy("item_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n"))
        before = self._previous("item_stats", batch_id)
        if before is not None:
            stats = before.unionByName(stats).groupBy("item_id").agg(
                F.sum("rating_sum").alias("rating_sum"), F.sum("n").alias("n")
            )
        self._write_version(stats, "item_stats", batch_id)
        self._write_version(effects_from_stats(self.spark.read.parquet(f"{self.path('item_stats')}/v={batch_id}")),
                            "item_effects", batch_id)

    # Running the stream ----------------------------------------------------------

    def read_stream(self, source_dir: str, pattern: str, schema: T.StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option("pathGlobFilter", pattern)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(source_dir)

    def incoming(self) -> DataFrame:
        """The stream whose batches ``process`` takes."""
        return self.read_stream(self.source_dir, self.pattern, DROP_SCHEMA)

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Starts the stream (by default it processes what is there and stops)."""
        self.seed()
        writer = (
            self.incoming().writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
        )
        return writer.start()

    def run(self) -> None:
        query = self.start()
        query.awaitTermination()

    # Results ---------------------------------------------------------------------

    def lines(self) -> DataFrame:
        return self._all_batches("lines").select(*LINE_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._all_batches("quarantine").select("file_name", "line_no", "arrived_at", "line", "problem")

    def _all_batches(self, name: str) -> DataFrame:
        """The lines of all batches, each with the first arrival of its file."""
        registry = self.spark.read.parquet(self.path("registry"))
        arrivals = registry.groupBy("file_name").agg(F.min("first_arrival").alias("arrived_at"))
        return self.spark.read.parquet(self.path(name)).drop("arrived_at").join(arrivals, "file_name")

    def latest(self, name: str) -> DataFrame | None:
        done = _versions(self.spark, self.path(name))
        return self.spark.read.parquet(f"{self.path(name)}/v={done[-1]}") if done else None


def effects_from_stats(stats: DataFrame, lam: float = SHRINKAGE) -> DataFrame:
    """``item_id, bi, n`` with ``bi = Σ(r − mu) / (n + λ)`` and ``mu`` over all rows."""
    totals = stats.agg((F.sum("rating_sum") / F.sum("n")).alias("mu"))
    mu = totals.first()["mu"]
    return stats.select(
        "item_id",
        ((F.col("rating_sum") - F.col("n") * F.lit(mu)) / (F.col("n") + F.lit(lam))).alias("bi"),
        "n",
    )


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The folder and file pattern by which to stream a table, be it one file or a folder of part files."""
    table = table_path(folder, name)
    # The file source reads folders, so a single file is picked from its folder by name.
    return (table, "*.parquet") if _is_folder(spark, table) else (folder, os.path.basename(table))


def _intake(spark: SparkSession, folder: str, root: str | None, with_history: bool) -> DropIntake:
    """An intake of the table ``rating_drops``."""
    history = read_ratings(spark, table_path(folder, "ratings")) if with_history else None
    source, pattern = stream_source(spark, folder, "rating_drops")
    return DropIntake(spark, source, root or scratch_path(spark, "drop_intake"), history=history, pattern=pattern)


def stream_rating_drops(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid received lines, each file line once with the arrival of its first copy."""
    intake = _intake(spark, folder, output, with_history=False)
    intake.run()
    return intake.lines()


def streaming_week_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running count of received valid lines per review week of their ``ts``."""
    intake = _intake(spark, folder, output, with_history=False)
    intake.run()
    return intake.latest("week_counts").select("week", F.col("n").cast("bigint"))


def incremental_item_stats(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-film rating sum and count over the history plus received lines."""
    intake = _intake(spark, folder, output, with_history=True)
    intake.run()
    return intake.latest("item_stats").select("item_id", "rating_sum", F.col("n").cast("bigint"))


def refresh_item_effects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Film effects shrunk with λ = 3, refreshed after every batch of received files."""
    intake = _intake(spark, folder, output, with_history=True)
    intake.run()
    latest = intake.latest("item_effects")
    if latest is None:
        latest = effects_from_stats(intake.latest("item_stats"))
    return latest.select("item_id", "bi", F.col("n").cast("bigint"))
