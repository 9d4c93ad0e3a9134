"""Where intermediate tables live, and how they are materialised.

Long chains (split → repair → four dependent effect stages → scoring) are cut
by writing Parquet into the shared folder the cluster names in
``spark.checkpoint.dir``. Written tables survive lost executors, and later
scans of them get column pruning and predicate pushdown, which an RDD
checkpoint would not give. When the setting is absent in a local session, a
fresh folder under the system temporary directory is used and recorded as the
session's checkpoint directory; on a cluster the setting is required.

Results may be read from these tables long after a query function returned, so
nothing removes them by itself. ``with temporary_tables(spark):`` removes
those written inside the block when it ends.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join is broadcast only when it is proven to hold at most this many
# rows and, estimated from its Parquet files, at most this many bytes in
# memory; beyond either bound the join shuffles, and AQE may still pick a
# broadcast from the measured shuffle size.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Decoded rows take several times their compressed Parquet size.
PARQUET_EXPANSION = 5
# An input with fewer bytes for each core than this is dealt out evenly.
SMALL_PARTITION_BYTES = 8 * 1024 * 1024
# Rows of a bucketed table, or of a large join, that one task reads, until Spark's limit on buckets is reached.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch folders and catalog entries made by the open blocks of ``temporary_tables``, innermost last.
_open_blocks: list[tuple[list[str], list[str]]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="biasfit-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name for one intermediate table of this run."""
    path = f"{checkpoint_root(spark)}/biasfit/{name}-{uuid.uuid4().hex[:12]}"
    if _open_blocks:
        _open_blocks[-1][0].append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables that are written inside the block when it ends.

    Read or write out all results before that. Tables written to a folder
    that the caller named stay. Blocks may be nested; threads must not share one.
    """
    paths: list[str] = []
    tables: list[str] = []
    _open_blocks.append((paths, tables))
    try:
        yield
    finally:
        _open_blocks.pop()
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets each write inside the block remove what it shuffled as soon as it is done.

    The written table takes its place. Otherwise the files stay on the executors' disks
    until the driver happens to collect its garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Lets joins and groupings inside the block use enough partitions for so many rows.

    A fixed number would have each task sort and hold more as the tables grow. The
    session's own number is kept if it is greater. Run the write inside the block.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(max(int(before), min(MAX_BUCKETS, -(-rows // ROWS_PER_BUCKET)))))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Writes ``df`` as Parquet (to the new folder ``path`` or a scratch folder) and reads it back."""
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(target)
    return spark.read.parquet(target)


def bucket_count(spark: SparkSession, rows: int) -> int:
    """In how many buckets ``materialize_by`` writes so many rows."""
    return min(MAX_BUCKETS, max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_BUCKET)))


def materialize_by(df: DataFrame, name: str, key: str, rows: int) -> DataFrame:
    """Writes ``df`` (of about ``rows`` rows) bucketed by ``key`` and reads it back.

    Grouping or joining the result by ``key`` needs no further shuffle of it. The
    number of buckets follows the rows, so a task reads about as much at any size.
    """
    spark = df.sparkSession
    buckets = bucket_count(spark, rows)
    path = scratch_path(spark, name)
    table = "biasfit_" + os.path.basename(path).replace("-", "_")
    if _open_blocks:
        _open_blocks[-1][1].append(table)
    with shuffles_removed(spark):
        df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table)


def planned_bytes(df: DataFrame) -> int:
    """Size of ``df`` as Spark's planner estimates it: that of its files for a
    scan, from the listing the scan has already made. No job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Marks a materialised table for broadcast when its row count and its
    estimated in-memory size are both within bound.

    ``df`` should be a scan of a written table, so the count comes from Parquet
    footers and the size from file metadata; neither costs a pass over the data.
    """
    if planned_bytes(df) * PARQUET_EXPANSION > max_bytes:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Deals a scan of few bytes out to all cores, so that per-row work (parsing,
    hashing, per-slot sums) does not wait for the one or two tasks of a small file.

    Larger inputs split into many more partitions than there are cores, and are
    returned unchanged, so no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if planned_bytes(df) < parallelism * SMALL_PARTITION_BYTES else df
