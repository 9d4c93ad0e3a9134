"""Sequential shrunken effects over a whole grid of shrinkage values at once.

The model is ``prediction = mu + bi + bu + bg + bw``: film, user, genre
combination and review week effects, fitted once each in that order with no
back-fitting. For a key with ``n`` training rows,

    b(λ) = Σ (rating − mu − earlier effects at λ) / (n + λ)

with one exception kept from the original analysis: the genre stage
subtracts the unshrunken user effect ``bu(0)`` (``genre_user="shrunk"`` uses
``bu(λ)`` instead).

Every effect table holds one row per key with an ``array<double>`` of one slot
per grid value, so a single pass fits every λ. Each stage is one
``groupBy(key)`` with one ``sum`` per slot computed inline; partial aggregation
runs before any shuffle and no fact row is ever replicated per λ. The film
stage needs only per-film sums, from which ``bi(λ) = (Σr − n·mu) / (n + λ)``
follows for any λ; keeping ``Σr`` rather than ``Σ(r − mu)`` keeps exact ties
between films exact.

Later stages never evaluate the grid per rating. The genre stage works on
``(genres, film)`` counts (one row per film, since a film has one genre
combination) and the week stage on ``(week, genres, film)`` counts. Terms that
need the user effect come from ``(genres, user)`` or ``(week, user)`` counts
joined with the user table, which bounds a hot user to one row per genre or
week. The film and genre tables are joined to facts
only when their row counts are proven small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biasfit.functions.grid import Grid
from biasfit.functions.sqltext import double_sql
from biasfit.workspace import broadcast_if_small, materialize, materialize_by

STAGES = ("item", "user", "genres", "week")
KEY_OF = {"item": "item_id", "user": "user_id", "genres": "genres", "week": "week"}
EFFECT_COLUMN = {"item": "bi", "user": "bu", "genres": "bg", "week": "bw"}


def item_effect_sql(mu: float, lam: float, sum_r: str = "sum_r", n: str = "n") -> str:
    """``bi(λ)`` as SQL text: ``(Σr − n·mu) / (n + λ)``."""
    return f"(({sum_r} - {n} * {double_sql(mu)}) / ({n} + {double_sql(lam)}))"


def item_effect_slot(mu: float, lam: float) -> Column:
    """``bi(λ)`` from a film's ``sum_r`` and ``n``."""
    return F.expr(item_effect_sql(mu, lam))


@dataclass
class SweepFit:
    """Fitted effect tables: one row per key, an array slot per grid value.

    ``items`` has ``item_id, sum_r, n`` (``bi`` slots are computed on the fly
    with :meth:`bi`); the other tables have ``<key>, n, <effect>`` where the
    effect is ``array<double>``. ``users`` is a plan, not a written table: users
    are many, and an array for each would outweigh their ratings. It reads the
    ratings that the fit has written by user, so no reader shuffles them again,
    and works out only the slots that are asked for.
    """

    grid: Grid
    mu: float
    rows: int
    items: DataFrame
    users: DataFrame | None
    genres: DataFrame | None
    weeks: DataFrame | None
    zero_slot: int
    genre_user: str

    def bi(self, k: int) -> Column:
        return item_effect_slot(self.mu, self.grid.lambdas[k])

    def bi_array(self) -> Column:
        return F.expr("array(" + ", ".join(item_effect_sql(self.mu, lam) for lam in self.grid.lambdas) + ")")

    def item_table(self) -> DataFrame:
        """``item_id, n, bi`` with ``bi`` as an array over the grid."""
        return self.items.select("item_id", "n", self.bi_array().alias("bi"))

    def table(self, stage: str) -> DataFrame:
        if stage == "item":
            return self.item_table()
        return {"user": self.users, "genres": self.genres, "week": self.weeks}[stage]


def _sums(terms: list[str], prefix: str) -> list[Column]:
    """``sum(term_k) AS <prefix>k`` for every slot."""
    return [F.expr(f"sum({t}) AS {prefix}{k}") for k, t in enumerate(terms)]


def _shrink(lams: tuple[float, ...], mu: float, earlier: list[str], alias: str) -> Column:
    """``array((_sr − _n·mu − earlier_k) / (_n + λ_k))`` as one SQL expression."""
    parts = [
        f"((_sr - _n * {double_sql(mu)} - ({e})) / (_n + {double_sql(lam)}))" for e, lam in zip(earlier, lams)
    ]
    return F.expr("array(" + ", ".join(parts) + f") AS {alias}")


def fit_sweep(
    train: DataFrame,
    grid: Grid,
    stages: int = 4,
    genre_user: str = "unshrunk",
) -> SweepFit:
    """Fits the first ``stages`` effects at every grid value.

    ``train`` needs ``user_id, item_id, rating`` and, for later stages,
    ``genres`` and ``week``. Null ratings must have been rejected. Null
    ``genres`` and a null ``week`` are keys of their own.
    """
    if genre_user not in ("unshrunk", "shrunk"):
        raise ValueError("genre_user must be 'unshrunk' or 'shrunk'")
    full, zero = grid.with_zero()
    lams = full.lambdas
    size = len(lams)

    items = materialize(
        train.groupBy("item_id").agg(F.sum("rating").alias("sum_r"), F.count(F.lit(1)).alias("n")), "items"
    )
    # The global mean follows from the per-film sums, with no extra pass over train.
    head = items.agg(F.sum("sum_r").alias("total"), F.sum("n").alias("rows")).first()
    rows = int(head["rows"] or 0)
    mu = float(head["total"]) / rows if rows else float("nan")
    fit = SweepFit(full, mu, rows, items, None, None, None, zero, genre_user)
    if stages < 2:
        return fit
    items_b = broadcast_if_small(items)
    bi = [item_effect_sql(mu, lam) for lam in lams]
    base = [F.sum("rating").alias("_sr"), F.count(F.lit(1)).alias("_n")]

    # User stage: Σ bi(λ) over each user's rows. The rows are written by user
    # before they are summed, so what is shuffled has no slots, and everything
    # that needs the user effect reads them from there: this is the only shuffle
    # of all ratings by user, scoring included.
    later_keys = [KEY_OF[stage] for stage in STAGES[2:stages]]
    user_rows = materialize_by(
        train.select("user_id", "item_id", "rating", *later_keys)
        .join(items_b, "item_id")
        .select("user_id", "rating", "sum_r", "n", *later_keys),
        "ratings-by-user",
        "user_id",
        rows,
    )
    by_user = user_rows.groupBy("user_id").agg(*base, *_sums(bi, "_t"))
    fit.users = by_user.select("user_id", F.col("_n").alias("n"), _shrink(lams, mu, [f"_t{k}" for k in range(size)], "bu"))
    if stages < 3:
        return fit

    # Genre stage: Σ bi(λ) from (genres, film) counts, so the per-slot work is
    # one row per film rather than per rating; plus Σ bu over (genres, user)
    # counts joined with the user table.
    pair_base = [F.sum("_r").alias("_sr"), F.sum("_c").alias("_n")]
    by_genre = (
        train.groupBy("genres", "item_id")
        .agg(F.sum("rating").alias("_r"), F.count(F.lit(1)).alias("_c"))
        .join(items_b, "item_id")
        .groupBy("genres")
        .agg(*pair_base, *_sums([f"_c * {b}" for b in bi], "_t"))
    )
    genre_users = user_rows.groupBy("genres", "user_id").agg(F.count(F.lit(1)).alias("_c"))
    if genre_user == "unshrunk":
        plain = fit.users.select("user_id", F.col("bu")[zero].alias("_bu0"))
        user_part = genre_users.join(plain, "user_id").groupBy("genres").agg(F.expr("sum(_c * _bu0) AS _u0"))
        user_slot = ["coalesce(_u0, 0D)"] * size
    else:
        user_part = genre_users.join(fit.users, "user_id").groupBy("genres").agg(*_sums([f"_c * bu[{k}]" for k in range(size)], "_u"))
        user_slot = [f"coalesce(_u{k}, 0D)" for k in range(size)]
    joined = by_genre.join(user_part, by_genre["genres"].eqNullSafe(user_part["genres"]), "left").drop(
        user_part["genres"]
    )
    earlier = [f"_t{k} + {u}" for k, u in enumerate(user_slot)]
    fit.genres = materialize(
        joined.select("genres", F.col("_n").alias("n"), _shrink(lams, mu, earlier, "bg")), "genres"
    )
    if stages < 4:
        return fit

    # Week stage: Σ (bi + bg) from (week, genres, film) counts with films and
    # genres broadcast, plus Σ bu(λ) over (week, user) counts joined with the
    # user table.
    genres_b = broadcast_if_small(fit.genres.select(F.col("genres").alias("_g"), "bg"))
    week_items = (
        train.groupBy("week", "genres", "item_id")
        .agg(F.sum("rating").alias("_r"), F.count(F.lit(1)).alias("_c"))
        .join(items_b, "item_id")
    )
    week_items = week_items.join(genres_b, week_items["genres"].eqNullSafe(genres_b["_g"]))
    by_week = week_items.groupBy("week").agg(
        *pair_base, *_sums([f"_c * ({bi[k]} + bg[{k}])" for k in range(size)], "_t")
    )
    week_users = (
        user_rows.groupBy("week", "user_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .join(fit.users, "user_id")
        .groupBy("week")
        .agg(*_sums([f"_c * bu[{k}]" for k in range(size)], "_u"))
    )
    joined = by_week.join(week_users, by_week["week"].eqNullSafe(week_users["week"]), "left").drop(week_users["week"])
    earlier = [f"_t{k} + coalesce(_u{k}, 0D)" for k in range(size)]
    fit.weeks = materialize(joined.select("week", F.col("_n").alias("n"), _shrink(lams, mu, earlier, "bw")), "weeks")
    return fit


def fit_added(train: DataFrame, fit: SweepFit, keys: dict[str, Column]) -> DataFrame:
    """``effect, key, n, value``: effects on further keys, each fitted after the four of ``fit``.

    ``keys`` maps the name of an effect to its key, an expression over ``train``;
    null is a key of its own. Keys are returned as text, and ``value`` has a slot
    per grid value. The added effects do not see each other.

    As in the later stages of the sweep, the grid is evaluated on counts: each
    of the four effects is summed over (key, film), (key, user), (key, genres)
    and (key, week) counts.
    """
    slots = range(len(fit.grid))
    own = F.array(*[F.struct(F.lit(name).alias("effect"), key.cast("string").alias("key")) for name, key in keys.items()])
    rows = train.select("rating", *KEY_OF.values(), F.inline(own))
    sums = []
    for stage, key in KEY_OF.items():
        counts = rows.groupBy("effect", "key", F.col(key).alias("_key")).agg(
            F.sum("rating").alias("_r"), F.count(F.lit(1)).alias("_c")
        )
        if stage == "item":
            table, values = fit.items.select(F.col(key).alias("_id"), "sum_r", "n"), [item_effect_sql(fit.mu, lam) for lam in fit.grid.lambdas]
        else:
            table, values = fit.table(stage).select(F.col(key).alias("_id"), F.col(EFFECT_COLUMN[stage]).alias("_b")), [f"_b[{k}]" for k in slots]
        # Users are many; the other tables are broadcast when proven small.
        table = table if stage == "user" else broadcast_if_small(table)
        # Ratings are counted once, with the films.
        base = [F.sum(F.col(c) if stage == "item" else F.lit(0)).cast(t).alias(a) for c, t, a in (("_r", "double", "_sr"), ("_c", "bigint", "_n"))]
        joined = counts.join(table, counts["_key"].eqNullSafe(table["_id"]))
        sums.append(joined.groupBy("effect", "key").agg(*base, *_sums([f"_c * {v}" for v in values], "_t")))
    total = reduce(DataFrame.unionByName, sums).groupBy("effect", "key").agg(
        F.sum("_sr").alias("_sr"), F.sum("_n").alias("_n"), *_sums([f"_t{k}" for k in slots], "_t")
    )
    shrunk = _shrink(fit.grid.lambdas, fit.mu, [f"_t{k}" for k in slots], "value")
    return materialize(total.select("effect", "key", F.col("_n").alias("n"), shrunk), "added-effects")


def effects_long(fit: SweepFit, grid_size: int | None = None) -> DataFrame:
    """All effects as rows ``effect, item_id, user_id, genres, week, k, lambda, value``.

    Only the caller's grid slots are emitted (an internal zero slot is not).
    """
    size = grid_size if grid_size is not None else len(fit.grid)
    lam_array = F.array(*[F.lit(v) for v in fit.grid.lambdas[:size]])
    keys = ["item_id", "user_id", "genres", "week"]
    types = {"item_id": "bigint", "user_id": "bigint", "genres": "string", "week": "date"}
    parts = []
    for stage in STAGES:
        table = fit.table(stage)
        if table is None:
            continue
        key = KEY_OF[stage]
        col = EFFECT_COLUMN[stage]
        part = table.select(key, F.posexplode(F.slice(F.col(col), 1, size)).alias("k", "value")).select(
            F.lit(stage if stage != "item" else "item").alias("effect"),
            *[(F.col(c) if c == key else F.lit(None)).cast(types[c]).alias(c) for c in keys],
            F.col("k").cast("int").alias("k"),
            F.element_at(lam_array, F.col("k") + 1).alias("lambda"),
            "value",
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
