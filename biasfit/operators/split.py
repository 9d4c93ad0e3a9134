"""Repeatable stratified train/holdout splits with no cold-start keys.

The label is cut at its distinct 0/25/50/75/100% quantiles (linear
interpolation; intervals closed on the right, the lowest break in the first
stratum). Each stratum gives ``ceiling(rows * p)`` rows: those first in the
order of ``md5('<seed>|' || row text)``, then the row text.

Taking the first ``quota`` rows of a stratum with ``row_number`` would sort the
whole stratum in one task. Instead rows are counted per (stratum, hash
prefix); buckets wholly before the quota are taken, buckets after it are
not, and only the single boundary bucket of each stratum is ranked. That
selects exactly the rows the simple window would.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biasfit.functions.text import double_text

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Expected number of rows in the one bucket per stratum that is ranked.
BOUNDARY_BUCKET_ROWS = 50_000
MAX_PREFIX_HEX_DIGITS = 6


@dataclass(frozen=True)
class Stratum:
    stratum: int
    lower: float
    upper: float
    rows: int
    quota: int


def exact_quantiles(df: DataFrame, label: str, probs=QUARTILES) -> list[float]:
    """Exact interpolated quantiles (position ``(n - 1) p``) of a non-null label.

    ``percentile`` keeps a count per distinct value, which is tiny for star
    ratings; use :func:`approx_quantiles` for continuous labels.
    """
    row = df.where(F.col(label).isNotNull()).agg(F.percentile(F.col(label), list(probs)).alias("q")).first()
    return [float(v) for v in row["q"]] if row and row["q"] is not None else []


def approx_quantiles(df: DataFrame, label: str, probs=QUARTILES, accuracy: int = 10_000) -> list[float]:
    """Quantiles within ``1 / accuracy`` of rank, from a mergeable sketch (no sort, no map of values).

    Each value is one that occurs in the data. The ends are the exact minimum
    and maximum.
    """
    inner = [p for p in probs if 0.0 < p < 1.0]
    row = (
        df.where(F.col(label).isNotNull())
        .agg(
            F.min(label).alias("lo"),
            F.max(label).alias("hi"),
            F.percentile_approx(F.col(label), inner, accuracy).alias("q") if inner else F.lit(None).alias("q"),
        )
        .first()
    )
    if row is None or row["lo"] is None:
        return []
    inner_values = iter(row["q"] or [])
    out = []
    for p in probs:
        if p <= 0.0:
            out.append(float(row["lo"]))
        elif p >= 1.0:
            out.append(float(row["hi"]))
        else:
            out.append(float(next(inner_values)))
    return out


def stratum_of(label: Column, breaks: list[float]) -> Column:
    """Stratum number of a label value given sorted distinct breaks."""
    if len(breaks) <= 2:
        return F.lit(1)
    expr = F.when(label <= F.lit(breaks[1]), F.lit(1))
    for j in range(2, len(breaks) - 1):
        expr = expr.when(label <= F.lit(breaks[j]), F.lit(j))
    return expr.otherwise(F.lit(len(breaks) - 1))


def quota_of(rows: int, fraction: Fraction) -> int:
    """``ceiling(rows * fraction)`` in exact arithmetic."""
    return math.ceil(rows * fraction)


def as_fraction(p: float | str | Fraction) -> Fraction:
    """A sampling fraction as written (0.1 is exactly one tenth)."""
    return p if isinstance(p, Fraction) else Fraction(str(p))


def strata_table(df: DataFrame, label: str, p, breaks: list[float]) -> list[Stratum]:
    """Rows and quotas per stratum; one small aggregate."""
    fraction = as_fraction(p)
    if not breaks:
        return []
    distinct = sorted(set(breaks))
    counts = dict(
        df.where(F.col(label).isNotNull())
        .groupBy(stratum_of(F.col(label), distinct).alias("s"))
        .count()
        .collect()
    )
    out = []
    n = max(len(distinct) - 1, 1)
    for s in range(1, n + 1):
        lower = distinct[s - 1] if len(distinct) > 1 else distinct[0]
        upper = distinct[s] if len(distinct) > 1 else distinct[0]
        rows = int(counts.get(s, 0))
        out.append(Stratum(s, lower, upper, rows, quota_of(rows, fraction)))
    return out


def row_text(user: str = "user_id", item: str = "item_id", label: str = "rating", ts: str = "ts") -> Column:
    """``user_id::item_id::rating::ts``, with the rating in shortest decimal form."""
    return F.concat_ws(
        "::", F.col(user).cast("string"), F.col(item).cast("string"), double_text(label), F.col(ts).cast("string")
    )


def prefix_digits(largest_stratum: int) -> int:
    """Hex digits of hash prefix so a bucket holds about ``BOUNDARY_BUCKET_ROWS`` rows."""
    digits = 0
    while digits < MAX_PREFIX_HEX_DIGITS and largest_stratum / (16**digits) > BOUNDARY_BUCKET_ROWS:
        digits += 1
    return digits


def stratified_sample(
    df: DataFrame,
    strata: list[Stratum],
    breaks: list[float],
    seed: int = 1,
    label: str = "rating",
    text: Column | None = None,
) -> DataFrame:
    """``df`` with ``stratum`` and ``sampled``; the first ``quota`` rows of each
    stratum by ``(md5('<seed>|' || text), text)`` are sampled.

    Rows with a null label are not part of any stratum and must be removed
    first.
    """
    distinct = sorted(set(breaks))
    text = text if text is not None else row_text(label=label)
    digits = prefix_digits(max((s.rows for s in strata), default=0))
    keyed = df.withColumns(
        {
            "stratum": stratum_of(F.col(label), distinct),
            "_text": text,
        }
    ).withColumn("_hash", F.md5(F.concat(F.lit(f"{seed}|"), F.col("_text"))))
    bucket = F.substring("_hash", 1, digits) if digits else F.lit("")
    keyed = keyed.withColumn("_bucket", bucket)

    # Cumulative row counts over buckets, per stratum; at most strata * 16^digits rows.
    counts = keyed.groupBy("stratum", "_bucket").count()
    w = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    quotas = F.create_map(*[x for s in strata for x in (F.lit(s.stratum), F.lit(s.quota))])
    bounds = (
        counts.withColumn("_cum", F.sum("count").over(w))
        .withColumn("_quota", F.element_at(quotas, F.col("stratum")))
        .where((F.col("_cum") >= F.col("_quota")) & (F.col("_cum") - F.col("count") < F.col("_quota")))
        .select("stratum", "_bucket", (F.col("_quota") - (F.col("_cum") - F.col("count"))).alias("_take"))
        .collect()
    )
    boundary = {r["stratum"]: (r["_bucket"], int(r["_take"])) for r in bounds}

    def per_stratum(values: dict[int, object], default) -> Column:
        expr = None
        for s, v in values.items():
            cond = F.col("stratum") == F.lit(s)
            expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
        return F.lit(default) if expr is None else expr.otherwise(F.lit(default))

    # Strata without a boundary have quota 0: nothing is taken from them.
    boundary_bucket = per_stratum({s: b for s, (b, _) in boundary.items()}, None).cast("string")
    take = per_stratum({s: t for s, (_, t) in boundary.items()}, 0)
    keyed = keyed.withColumns({"_boundary": boundary_bucket, "_take": take})

    clear = keyed.where(F.col("_boundary").isNull() | (F.col("_bucket") != F.col("_boundary"))).withColumn(
        "sampled", F.col("_boundary").isNotNull() & (F.col("_bucket") < F.col("_boundary"))
    )
    rank = Window.partitionBy("stratum").orderBy("_hash", "_text")
    edge = (
        keyed.where(F.col("_bucket") == F.col("_boundary"))
        .withColumn("sampled", F.row_number().over(rank) <= F.col("_take"))
    )
    helper = ["_text", "_hash", "_bucket", "_boundary", "_take"]
    return clear.unionByName(edge).drop(*helper)


def repaired_sample(flagged: DataFrame, keys: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """The sampled rows with ``moved``: whether any key of a row is absent from the
    unsampled rows (judged once, before any move), so that it belongs to train.

    Only the sampled rows go through the lookups; the unsampled majority is
    scanned once per key for its distinct values, which combine map-side.
    """
    sampled = flagged.where(F.col("sampled"))
    kept = F.lit(True)
    for i, key in enumerate(keys):
        known = flagged.where(~F.col("sampled")).select(key).distinct().withColumn(f"_known{i}", F.lit(True))
        sampled = sampled.join(known, key, "left")
        kept = kept & F.col(f"_known{i}").isNotNull()
    return sampled.withColumn("moved", ~kept).drop(*[f"_known{i}" for i in range(len(keys))])


def cold_start_repair(flagged: DataFrame, keys: tuple[str, ...] = ("user_id", "item_id")) -> DataFrame:
    """All rows with ``moved``, which marks the sampled ones that ``repaired_sample`` moves to train."""
    unsampled = flagged.where(~F.col("sampled")).withColumn("moved", F.lit(False))
    return unsampled.unionByName(repaired_sample(flagged, keys))


def assign_sides(repaired: DataFrame) -> DataFrame:
    """``side`` is ``holdout`` for sampled rows that were not moved, else ``train``."""
    return repaired.withColumn(
        "side", F.when(F.col("sampled") & ~F.col("moved"), F.lit("holdout")).otherwise(F.lit("train"))
    )
