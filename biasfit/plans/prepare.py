"""Data preparation: catalog, enrichment, stratified holdout, cold-start repair.

``prepare`` runs the whole preparation and writes one table partitioned by
``side`` (``train`` / ``holdout``), so each side is read back with partition
pruning and later stages never recompute the split. Results depend only on
the data, the seed and the fraction, not on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.operators.counts import with_week
from biasfit.operators.split import (
    Stratum,
    assign_sides,
    exact_quantiles,
    repaired_sample,
    stratified_sample,
    strata_table,
)
from biasfit.sources.catalog import item_catalog, parse_movie_lines, read_movie_lines
from biasfit.sources.ratings import ENRICHED_COLUMNS, enrich_ratings, read_ratings
from biasfit.workspace import materialize, partitions_for, scratch_path, spread, table_path

SEED = 1
HOLDOUT_FRACTION = 0.1


@dataclass
class Inputs:
    ratings: DataFrame
    movie_lines: DataFrame


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        read_ratings(spark, table_path(folder, "ratings")),
        read_movie_lines(spark, table_path(folder, "movie_lines")),
    )


def catalog_of(inputs: Inputs) -> DataFrame:
    return item_catalog(parse_movie_lines(inputs.movie_lines))


def enriched(inputs: Inputs) -> DataFrame:
    """Ratings with title and genres; row count equals that of ratings."""
    return enrich_ratings(spread(inputs.ratings), catalog_of(inputs))


def rated(df: DataFrame) -> DataFrame:
    """Rows with a rating; a null rating is rejected, never averaged as missing."""
    return df.where(F.col("rating").isNotNull())


@dataclass
class Prepared:
    """Train and holdout, both with the enriched columns and ``week``."""

    table: DataFrame
    strata: list[Stratum]
    path: str

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("side") == "train").drop("side")

    @property
    def holdout(self) -> DataFrame:
        return self.table.where(F.col("side") == "holdout").drop("side")


def split_rows(
    rows: DataFrame, seed: int = SEED, p: float = HOLDOUT_FRACTION, text: Column | None = None
) -> tuple[DataFrame, list[Stratum]]:
    """Stratified sample flags for rated rows, written once: the input columns,
    ``stratum`` and ``sampled``.

    ``rows`` should be a scan: it is read several times (quantiles, stratum
    sizes, bucket counts, the sample itself), each time only the columns needed.
    """
    breaks = exact_quantiles(rows, "rating")
    strata = strata_table(rows, "rating", p, breaks)
    flagged = stratified_sample(spread(rows), strata, breaks, seed=seed, text=text)
    return materialize(flagged, "sampled"), strata


def split_and_repair(
    rows: DataFrame,
    seed: int = SEED,
    p: float = HOLDOUT_FRACTION,
    path: str | None = None,
    text: Column | None = None,
    catalog: DataFrame | None = None,
) -> Prepared:
    """Splits rated rows and repairs cold starts; writes all input columns plus
    ``week``, partitioned by ``side``. With a ``catalog``, title and genres are
    joined as the result is written, so the split itself handles ratings alone.

    Each side is written by itself: one write of both would have every task sort
    all its rows by side first, and so hold them in memory."""
    spark = rows.sparkSession
    columns = rows.columns
    flagged, strata = split_rows(rows, seed, p, text)
    with partitions_for(spark, sum(stratum.rows for stratum in strata)):
        sample = materialize(assign_sides(repaired_sample(flagged)).select(*columns, "side"), "repaired-sample")
    rest = flagged.where(~F.col("sampled")).select(*columns)
    target = path or scratch_path(spark, "prepared")
    for side in ("train", "holdout"):
        rows = sample.where(F.col("side") == side).drop("side")
        rows = rest.unionByName(rows) if side == "train" else rows
        if catalog is not None:
            rows = enrich_ratings(rows, catalog)
        rows.transform(with_week).write.parquet(f"{target}/side={side}")
    return Prepared(spark.read.parquet(target), strata, target)


def prepare(spark: SparkSession, folder: str, seed: int = SEED, p: float = HOLDOUT_FRACTION, path: str | None = None) -> Prepared:
    """The whole preparation from the tables in ``folder``."""
    inputs = load_inputs(spark, folder)
    return split_and_repair(rated(inputs.ratings), seed, p, path, catalog=catalog_of(inputs))


def inner_split(prepared: Prepared, seed: int = 2, p: float = HOLDOUT_FRACTION) -> Prepared:
    """The same rules applied to the train rows alone, for honest tuning."""
    return split_and_repair(prepared.train.select(*ENRICHED_COLUMNS), seed, p)
