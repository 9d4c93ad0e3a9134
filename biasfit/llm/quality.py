"""Quality rules for documents: counts within each text, and lines common across a host.

A line that many different documents of one host share is navigation, a footer
or a notice rather than content. Lines are compared by hash after
normalisation. Documents that are left with little once such lines are removed
are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biasfit.llm.sides import small_side
from biasfit.workspace import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = "[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is common if more documents of its host than this hold it.
MAX_DOCUMENTS_PER_LINE = 10
# A document is depleted if less than this share of its words is left.
MIN_SHARE_LEFT = 0.3
# Near copies share at least two of so many least hashes.
HASHES_PER_SKETCH = 6
# A line with fewer than three words is text of its own from this length on.
MIN_CHARS_WITHOUT_SPACES = 20


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WHITE_SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def window_hashes(words: Column) -> Column:
    """A 64-bit hash for each run of three words."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(firsts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a run of three which occurs twice or more in the text."""

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
            | F.coalesce(x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)),
        )
        starts = F.sort_array(F.transform(again, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n")),
            lambda got, at: F.struct(at.alias("last"), (got["n"] + F.least(F.lit(3), at - got["last"])).alias("n")),
            lambda got: got["n"],
        )

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(placed), covered)).otherwise(
        F.lit(0).cast("bigint")
    )


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)


def normalised(line: Column) -> Column:
    """A line's letters, without regard to case, white space, digits and punctuation."""
    return F.lower(F.regexp_replace(line, r"[\s\d\p{Punct}]+", " "))


def line_key(line: Column) -> Column:
    """Hash of the normalised line."""
    return F.xxhash64(normalised(line))


def least(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, HASHES_PER_SKETCH)


def line_facts(line: Column) -> Column:
    """``line`` (its key), ``chars`` and ``sketch``: the least hashes of the line's runs of three words.

    A long line of fewer words, as in scripts without spaces, has its key as sketch; a short one has none.
    """

    def of_normalised(plain: Column) -> Column:
        key = F.xxhash64(plain)
        few = F.when(F.length(plain) >= MIN_CHARS_WITHOUT_SPACES, F.array(key)).otherwise(F.array().cast("array<bigint>"))
        runs = let(words(plain), window_hashes)
        sketch = let(runs, lambda hashes: F.when(F.size(hashes) > 0, least(hashes)).otherwise(few))
        return F.struct(key.alias("line"), F.length(line).alias("chars"), sketch.alias("sketch"))

    return let(normalised(line), of_normalised)


def text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def measure(docs: DataFrame) -> DataFrame:
    """Everything the rules need to know of each text, in one pass over ``docs(doc_id, host, text)``."""
    text = F.coalesce("text", F.lit(""))

    def of_words(found: Column) -> Column:
        return let(
            window_hashes(found),
            lambda hashes: F.struct(
                F.size(found).cast("bigint").alias("n_words"),
                F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
                repeated_words(hashes).alias("n_repeat_words"),
            ),
        )

    def of_lines(found: Column) -> Column:
        return F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
            F.transform(found, line_facts).alias("lines"),
        )

    measured = docs.select(
        "doc_id",
        "host",
        text_key(text).alias("key"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        let(words(text), of_words).alias("w"),
        let(lines(text), of_lines).alias("l"),
    )
    return materialize(measured.select("doc_id", "host", "key", "n_symbols", "w.*", "l.*"), "measured-texts")


def common_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """``host, line`` for lines in more than ``max_documents`` documents of a host.

    Copies and near copies count as one document, so a line that is frequent only
    because one document circulates in many edits is content. Pages with the same
    menu are no near copies: they are compared by what they hold besides the lines
    that many documents share.
    """
    held = measured.select("host", "key", F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    shared = materialize(
        held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "line"),
        "shared-lines",
    )
    groups = near_copies(measured, shared)
    by_group = groups.select("host", "group", F.explode("shared").alias("line")).distinct()
    return by_group.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "line")


def near_copies(measured: DataFrame, shared: DataFrame) -> DataFrame:
    """``host, key, shared, group`` for texts that hold lines of ``shared``; near copies mostly have one ``group``."""
    lines = measured.select("host", F.explode("lines").alias("x")).select("host", "x.line", F.explode("x.sketch").alias("hash"))
    hashes = materialize(lines.join(small_side(shared), ["host", "line"]).select("host", "hash").distinct(), "shared-hashes")
    # An edit of a shared line is no text of its own either.
    edits = lines.join(small_side(hashes), ["host", "hash"]).select("host", "line").distinct()
    known = materialize(
        edits.withColumn("is_shared", F.lit(False))
        .unionByName(shared.withColumn("is_shared", F.lit(True)))
        .groupBy("host", "line")
        .agg(F.max("is_shared").alias("is_shared")),
        "known-lines",
    )
    by_text = materialize(
        measured.select("host", "key", F.explode("lines.line").alias("line"))
        .join(small_side(known), ["host", "line"])
        .groupBy("host", "key")
        .agg(F.collect_set("line").alias("known"), F.collect_set(F.when(F.col("is_shared"), F.col("line"))).alias("shared"))
        .where(F.size("shared") > 0),
        "texts-with-shared-lines",
    )
    own = least(F.flatten(F.filter("lines", lambda x: ~F.array_contains("known", x["line"]))["sketch"]))
    sketch = let(own, lambda found: F.when(F.size(found) > 0, found).otherwise(least(F.flatten("lines.sketch"))))
    # Two hashes together, since one run of words can be a phrase that unrelated texts use.
    pairs = F.flatten(
        F.transform("sketch", lambda x, i: F.transform(F.slice("sketch", i + 2, HASHES_PER_SKETCH), lambda y: F.xxhash64(x, y)))
    )
    marks = F.when(F.size("sketch") > 1, pairs).when(F.size("sketch") == 1, F.col("sketch")).otherwise(F.array("key.hash"))
    marked = materialize(
        measured.join(small_side(by_text), ["host", "key"])
        .select("host", "key", sketch.alias("sketch"))
        .select("host", "key", F.explode(marks).alias("mark"))
        .distinct(),
        "marked-texts",
    )
    # Of a text's marks, the one that most texts have names its group.
    times = marked.groupBy("host", "mark").agg(F.count("*").alias("n"))
    named = marked.join(times, ["host", "mark"]).groupBy("host", "key").agg(F.max(F.struct("n", "mark")).alias("group"))
    return by_text.select("host", "key", "shared").join(named, ["host", "key"])


def verdicts(measured: DataFrame, max_documents: int, min_share_left: float) -> DataFrame:
    """``measured`` with ``common`` (its common lines, null if none), ``n_common_chars``, ``base_failed`` and ``kept``."""
    held = measured.select("host", "key", F.posexplode_outer("lines").alias("at", "held"))
    # Copies of a text give the same line at the same place, which counts once.
    once = held.groupBy("host", "key", "at").agg(F.max("held.line").alias("line"), F.max("held.chars").alias("chars"))
    found = (
        once.join(common_lines(measured, max_documents), ["host", "line"])
        .groupBy("host", "key")
        .agg(F.collect_set("line").alias("common"), F.sum("chars").alias("n_common_chars"))
    )
    all_chars = F.aggregate("lines.chars", F.lit(0).cast("bigint"), lambda n, x: n + x)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.withColumn("all_chars", all_chars)
        .drop("lines")
        .join(found, ["host", "key"], "left")
        .withColumn("n_common_chars", F.coalesce("n_common_chars", F.lit(0).cast("bigint")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("all_chars") - F.col("n_common_chars") >= min_share_left * F.col("all_chars")))
    )


def judge(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS_PER_LINE,
    min_share_left: float = MIN_SHARE_LEFT,
) -> DataFrame:
    """Counts and verdict for every row of ``docs``, which needs ``doc_id``, ``text`` and ``host``.

    A null text counts as one without words, and documents with a null host form
    a host of their own. Repeated rows are judged alike. Other columns are
    ignored. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_common_chars.
    """
    measured = measure(docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), "text"))
    return verdicts(measured, max_documents, min_share_left).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_common_chars",
    )


def keep_good(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS_PER_LINE,
    min_share_left: float = MIN_SHARE_LEFT,
) -> DataFrame:
    """The documents that ``judge`` keeps, without their common lines.

    All columns stay; ``n_chars``, where there is one, follows the new text.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(F.col(host), F.lit("")).alias("host"), "text"
    )
    measured = measure(rows.select(F.lit(0).alias("doc_id"), "host", "text"))
    # One row for each text of a host.
    good = materialize(
        verdicts(measured, max_documents, min_share_left)
        .where("kept")
        .groupBy("host", "key")
        .agg(F.first("common").alias("common")),
        "good-texts",
    )
    left = rows.withColumn("key", text_key(F.col("text"))).join(small_side(good), ["host", "key"])
    content = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", line_key(x)))
    text = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(content, "\n"))
    return with_text(left.withColumn("text", text), docs.columns)


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns held in ``row``, with ``text`` (and its length in ``n_chars``) replaced."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])
