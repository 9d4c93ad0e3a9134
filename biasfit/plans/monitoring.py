"""Whether a saved model still holds: its error on ratings that arrived after it was fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.functions.dates import week_of_epoch, week_of_local_timestamp
from biasfit.plans.intake import TYPED_RECEIVED_LINES_SQL
from biasfit.plans.prepare import catalog_of, load_inputs
from biasfit.plans.scoring import FITTED_HISTORY_SQL, REQUEST_LAMBDA, fit_ratings, look_up_effects
from biasfit.plans.summaries import LATEST_CATALOG_ENTRIES_SQL
from biasfit.streaming.drops import stream_rating_drops
from biasfit.workspace import spread


def errors_by_arrival(received: DataFrame, model: DataFrame, catalog: DataFrame) -> DataFrame:
    """``week, n, unseen, rmse, mean_rmse, bias`` of a saved model for each week in which ratings arrived.

    ``received`` has user_id, item_id, rating, ts and arrived_at. ``unseen``
    counts rows whose user or film the model does not know; ``mean_rmse`` is the
    error of predicting the mean rating throughout; ``bias`` is how much higher
    ratings are than predicted.
    """
    rows = received.select(
        "user_id", "item_id", "rating", week_of_epoch("ts").alias("week"), week_of_local_timestamp("arrived_at").alias("arrival")
    )
    mu = model.where("effect = 'mu'").first()["value"]
    off, off_mean = F.col("rating") - F.col("prediction"), F.col("rating") - F.lit(mu)
    scored = look_up_effects(rows, model, catalog)
    return scored.groupBy(F.col("arrival").alias("week")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_user").isNull() | F.col("_item").isNull(), 1)).alias("unseen"),
        F.sqrt(F.avg(off * off)).alias("rmse"),
        F.sqrt(F.avg(off_mean * off_mean)).alias("mean_rmse"),
        F.avg(off).alias("bias"),
    )


def monitor_received_ratings(
    spark: SparkSession, folder: str, lam: float = REQUEST_LAMBDA, output: str | None = None, model: str | None = None
) -> DataFrame:
    """Weekly error on received ratings of the model saved at ``model``.

    Without one, a model is fitted on the history and saved, to the new folder ``output`` if given.
    """
    inputs = load_inputs(spark, folder)
    catalog = catalog_of(inputs)
    saved = spark.read.parquet(model) if model else fit_ratings(spread(inputs.ratings), catalog, lam, output)
    return errors_by_arrival(stream_rating_drops(spark, folder), saved, catalog)


# Reference SQL (DuckDB): each valid line once, with the first arrival of its file.
RECEIVED_RATING_ERRORS_SQL = FITTED_HISTORY_SQL + f"""
, received AS (
    SELECT DISTINCT file_name, line_no, user_id, item_id, rating, ts, arrived_at
    FROM (SELECT * REPLACE (min(arrived_at) OVER (PARTITION BY file_name) AS arrived_at) FROM ({TYPED_RECEIVED_LINES_SQL}))
    WHERE problem IS NULL
), scored AS (
    SELECT r.rating, r.arrived_at, u.bu IS NULL OR i.bi IS NULL AS unseen, mu,
           mu + coalesce(i.bi, 0) + coalesce(u.bu, 0) + coalesce(g.bg, 0) + coalesce(w.bw, 0) AS prediction
    FROM received r CROSS JOIN mu
         LEFT JOIN ({LATEST_CATALOG_ENTRIES_SQL}) c ON c.item_id = r.item_id
         LEFT JOIN items i ON i.item_id = r.item_id
         LEFT JOIN users u ON u.user_id = r.user_id
         LEFT JOIN genres g ON g.genres IS NOT DISTINCT FROM c.genres
         LEFT JOIN weeks w ON w.week = CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(r.ts / 86400.0) AS INTEGER)) AS DATE)
)
SELECT CAST(date_trunc('week', arrived_at) AS DATE) AS week, count(*) AS n, count(*) FILTER (WHERE unseen) AS unseen,
       sqrt(avg((rating - prediction) ** 2)) AS rmse, sqrt(avg((rating - mu) ** 2)) AS mean_rmse,
       avg(rating - prediction) AS bias
FROM scored GROUP BY 1
"""
