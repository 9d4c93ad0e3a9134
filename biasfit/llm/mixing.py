"""Mixing sources to target weights.

Weights belong to the nodes of a tree, by default domain, language and source.
A token budget is handed down from the root. Siblings share it by weight; what
one of them cannot supply goes to the others, and only what all of them lack
goes back to be shared one level up. Each source then gives a prefix of its
tokens in a seeded order of documents, repeated in further orders (epochs) if its budget
is larger than the source. The document in which the budget ends is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biasfit.llm.sides import small_side
from biasfit.workspace import materialize

LEVELS = ("domain", "lang", "source")
# Documents from this many words on are a domain of their own.
LONG_FORM_WORDS = 1000
MAX_EPOCHS = 4
SEED = 1
# Leading bits of a place in the order of a source. They cut it into stretches, in
# which the end of the budget is found without sorting a whole source.
STRETCH_BITS = 12


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def domain_by_length(tokens: Column) -> Column:
    return F.when(tokens >= LONG_FORM_WORDS, "long-form").otherwise("short-form")


def weight_of(level: str, weights: dict[str, float]) -> Column:
    """The node's weight among its siblings; 1 where none is given."""
    given = [F.when(F.col(level) == name, F.lit(float(w))) for name, w in weights.items()]
    return F.coalesce(*given, F.lit(1.0))


def share(nodes: DataFrame, parents: Sequence[str], name: str) -> DataFrame:
    """Adds ``budget`` to siblings, told apart by ``name``, with weight, supply and the budget of their parent.

    In order of supply per weight, each node is offered an equal rate on what
    the ones before it left over. The highest rate offered is the one at which
    the budget is used up, and nodes that supply less give all they have.
    """
    order = [F.col("supply") / F.col("weight"), F.col(name)]
    siblings = Window.partitionBy(*parents)
    before = siblings.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = siblings.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    left = F.col("parent_budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    offered = nodes.where("weight > 0").withColumn("rate", left / F.sum("weight").over(onward))
    rate = F.max("rate").over(siblings)
    return offered.withColumn("budget", F.least(F.col("supply"), rate * F.col("weight"))).drop("rate")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """``levels`` and ``budget`` for each leaf; ``leaves`` has ``levels`` and ``supply`` (tokens it can give)."""
    budgets, parents = None, []
    for level in levels:
        nodes = leaves.groupBy(*parents, level).agg(F.sum("supply").alias("supply"))
        nodes = nodes.withColumn("weight", weight_of(level, weights.get(level, {})))
        joined = nodes.join(budgets, parents) if parents else nodes.withColumn("parent_budget", F.lit(total))
        parents = [*parents, level]
        budgets = share(joined, parents[:-1], level).select(*parents, F.col("budget").alias("parent_budget"))
    return budgets.withColumnRenamed("parent_budget", "budget")


def plan_mixture(
    docs: DataFrame,
    weights: dict[str, dict[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    whole_first: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mixture's tree, and how much of each leaf to take.

    ``docs`` needs doc_id, text, lang and source. The budget is ``budget_share``
    of all tokens (words), as far as ``max_epochs`` of every leaf can supply it.
    With ``whole_first``, every document is taken once, and the weights share only
    what the budget holds beyond that. The first result has ``row`` (all columns of the document), tokens, domain,
    lang, source and key. The second has one row per leaf: budget, epochs taken
    whole, and where the next epoch ends: at ``cut_words`` of the document at ``cut_place``.
    """
    tokens = count_words(F.col("text"))
    placed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        tokens.alias("tokens"),
        domain_by_length(tokens).alias("domain"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    facts = materialize(placed.drop("row"), "mixture-facts")
    totals = facts.groupBy(*LEVELS).agg(F.sum("tokens").cast("double").alias("available"))
    leaves = totals.withColumn("supply", F.col("available") * (max_epochs - whole_first))
    all_tokens = totals.agg(F.sum("available")).first()[0] or 0.0
    budgets = leaf_budgets(leaves, LEVELS, weights or {}, max(0.0, all_tokens * (budget_share - whole_first)))
    budgets = budgets.withColumnRenamed("budget", "shared")
    taken = materialize(
        totals.join(budgets, list(LEVELS))
        .withColumn("budget", F.col("shared") + F.col("available") * int(whole_first))
        .withColumn("epochs", F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available") + 1e-9)).otherwise(0))
        .withColumn("rest", F.floor(F.greatest(F.col("budget") - F.col("epochs") * F.col("available"), F.lit(0.0)) + 1e-6)),
        "mixture-budgets",
    )

    # Where the rest of the budget ends: first the stretch of the order, then the document in it.
    ordered = facts.join(small_side(taken.select(*LEVELS, "epochs", "rest")), list(LEVELS))
    ordered = ordered.withColumn("place", place_in_epoch(F.col("key"), F.col("epochs"), seed)).withColumn("stretch", stretch_of(F.col("place")))
    in_leaf = Window.partitionBy(*LEVELS).orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        ordered.groupBy(*LEVELS, "stretch", "rest")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("end", F.sum("tokens").over(in_leaf))
        .where(F.col("end") > F.col("rest"))
        .groupBy(*LEVELS)
        .agg(F.min(F.struct("stretch", (F.col("end") - F.col("tokens")).alias("before"))).alias("cut"))
    )
    # Repeated rows have one place, and share evenly what is left there.
    in_stretch = Window.partitionBy(*LEVELS).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ordered.join(small_side(materialize(ends, "mixture-cuts")), list(LEVELS))
        .where(F.col("stretch") == F.col("cut.stretch"))
        .groupBy(*LEVELS, "place", "rest", "cut.before")
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("copies"))
        .withColumn("end", F.col("before") + F.sum("tokens").over(in_stretch))
        .where(F.col("end") > F.col("rest"))
        .withColumn("words", F.floor((F.col("rest") - F.col("end") + F.col("tokens")) / F.col("copies")))
        .groupBy(*LEVELS)
        .agg(F.min(F.struct("place", "words")).alias("last"))
    )
    cut = taken.join(ends, list(LEVELS), "left").join(last, list(LEVELS), "left")
    return placed, materialize(
        cut.select(
            *LEVELS,
            "budget",
            "epochs",
            F.col("cut.stretch").alias("last_stretch"),
            F.col("last.place").alias("cut_place"),
            F.col("last.words").alias("cut_words"),
        ),
        "mixture",
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    white_space = "[ \t-\r]+"
    # White space in front of the first word makes an empty piece.
    n_pieces = n + 1 + text.rlike("^" + white_space).cast("int")
    pieces = F.split(text, white_space, n_pieces)
    rest = F.when(F.size(pieces) == n_pieces, F.length(F.element_at(pieces, -1))).otherwise(0)
    return F.regexp_replace(F.left(text, F.length(text) - rest), white_space + "$", "")


def place_in_epoch(key: Column, epoch: Column, seed: int) -> Column:
    """A non-negative place in the order of an epoch; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("bigint"), key), 1)


def stretch_of(place: Column) -> Column:
    return F.shiftright(place, 63 - STRETCH_BITS)


def mix(
    docs: DataFrame,
    weights: dict[str, dict[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    whole_first: bool = False,
) -> DataFrame:
    """The chosen documents, once for each epoch they are in: row, domain, lang, source, tokens, epoch.

    See ``plan_mixture`` for the arguments. ``row`` holds all columns of the
    document; where a leaf's budget ends within a document, ``text`` is cut there, and ``n_chars``, where
    there is one, follows it. Null languages and sources are leaves of their own. Rows that
    repeat a document are chosen together. Documents without a word cost
    nothing, and a leaf of only such documents gives them all once.
    """
    placed, leaves = plan_mixture(docs, weights, budget_share, max_epochs, seed, whole_first)
    place = place_in_epoch(F.col("key"), F.col("epochs"), seed)
    whole = F.coalesce(
        F.col("last_stretch").isNull() | (stretch_of(place) < F.col("last_stretch")) | (place < F.col("cut_place")), F.lit(False)
    )
    cut = F.coalesce((place == F.col("cut_place")) & (F.col("cut_words") > 0), F.lit(False))
    times = F.col("epochs") + F.when((whole | cut) & (F.col("epochs") < max_epochs), 1).otherwise(0)
    chosen = (
        placed.join(small_side(leaves), list(LEVELS))
        .withColumn("times", times.cast("int"))
        .withColumn("cut", cut)
        .where("times > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .withColumn("cut", F.col("cut") & (F.col("epoch") == F.col("epochs")))
    )
    text = F.when(F.col("cut"), first_words(F.col("row")["text"], F.col("cut_words").cast("int"))).otherwise(F.col("row")["text"])
    n_chars = F.when(F.col("cut"), F.length(text).cast("bigint"))
    new = {"text": text} | ({"n_chars": F.coalesce(n_chars, F.col("row")["n_chars"])} if "n_chars" in docs.columns else {})
    row = F.struct(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
    tokens = F.when(F.col("cut"), F.col("cut_words")).otherwise(F.col("tokens"))
    return chosen.select(row.alias("row"), *LEVELS, tokens.alias("tokens"), "epoch")
