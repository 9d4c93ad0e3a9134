"""Ratings of partner sites under the own film ids.

Each site numbers its films in its own way, so its films are recognised by their titles.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from biasfit.operators.linkage import link_titles
from biasfit.plans.intake import ingest_archives
from biasfit.plans.prepare import catalog_of, load_inputs
from biasfit.workspace import materialize, scratch_path


def adopt_archive_ratings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every rating of the archives with the own id of its film, null if its title names none.

    Writes ``links`` (the films of all archives, each with its own id and the edits
    between the titles), ``unlinked`` (those without one) and the tables of the archive intake
    below the new folder ``output``, or a scratch folder.
    """
    output = output or scratch_path(spark, "adopted-ratings")
    ratings = ingest_archives(spark, folder, output)
    films = spark.read.parquet(os.path.join(output, "films")).withColumnRenamed("item_id", "archive_item_id")
    named = materialize(link_titles(films, catalog_of(load_inputs(spark, folder))), "title-links")
    links = films.join(named, "title", "left").select("archive_id", "archive_item_id", "title", "item_id", "edits")
    links = materialize(links, "links", os.path.join(output, "links"))
    materialize(links.where("item_id is null"), "unlinked", os.path.join(output, "unlinked"))
    own = links.select("archive_id", "archive_item_id", "item_id", "edits")
    return (
        ratings.withColumnRenamed("item_id", "archive_item_id")
        .join(own, ["archive_id", "archive_item_id"], "left")
        .select("archive_id", "line_no", "user_id", "item_id", "edits", "rating", "ts")
    )
