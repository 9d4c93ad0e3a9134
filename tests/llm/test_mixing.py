from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from biasfit.llm.mixing import LEVELS, count_words, first_words, mix
from tests.llm.odd import no_documents, odd_documents

WEIGHTS = {"lang": {"en": 2.0, "de": 0.5}, "source": {"b": 3.0}}


def fill(budget: float, nodes: dict) -> dict:
    """Serves the siblings that cannot use their share first, one round after another."""
    nodes, found = dict(nodes), {}
    while nodes:
        rate = budget / sum(w for w, _ in nodes.values())
        short = [k for k, (w, supply) in nodes.items() if supply <= rate * w]
        if not short:
            return found | {k: rate * w for k, (w, _) in nodes.items()}
        for k in short:
            found[k] = nodes.pop(k)[1]
            budget -= found[k]
    return found


@pytest.mark.parametrize("share, epochs", [(1.0, 4), (0.7, 1), (9.0, 2)])
def test_budgets_of_all_leaves(spark, share, epochs):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice(["en", "de", "fr"]), rng.choice("aaaaaabcd")) for i in range(1500)]
    leaves = {}
    for _, text, lang, source in rows:
        leaves[lang, source] = leaves.get((lang, source), 0) + text.count("w")
    supply = {}
    for (lang, _), n in leaves.items():
        supply[lang] = supply.get(lang, 0) + n * epochs
    by_lang = fill(sum(leaves.values()) * share, {k: (WEIGHTS["lang"].get(k, 1), n) for k, n in supply.items()})
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix(docs, WEIGHTS, share, epochs)
    got = {(r.lang, r.source): r.n for r in mixed.groupBy(*LEVELS).agg(F.sum("tokens").alias("n")).collect()}
    for lang, budget in by_lang.items():
        own = {s: (WEIGHTS["source"].get(s, 1), n * epochs) for (k, s), n in leaves.items() if k == lang}
        for source, want in fill(budget, own).items():
            assert want - 1 < got.get((lang, source), 0) <= want + 1e-6
    assert mixed.where(count_words(F.col("row.text")) != F.col("tokens")).count() == 0
    times = mixed.groupBy("row.doc_id", "epoch").count()
    assert times.where("count > 1").count() == 0 and times.agg(F.max("epoch")).first()[0] < epochs


def test_first_words(spark):
    rows = [("  a b\n\nc  d ", 0, ""), ("  a b\n\nc  d ", 3, "  a b\n\nc"), ("a b", 1, "a"), ("a b", 2, "a b"), ("a b \t", 5, "a b"), ("é", 1, "é")]
    found = spark.createDataFrame(rows, "text string, n int, want string").select(first_words(F.col("text"), F.col("n")).alias("got"), "want")
    assert [r for r in found.collect() if r.got != r.want] == []


def test_every_document_once_before_any_is_repeated(spark):
    rows = [(i, f"some text {i}", "en", "small" if i < 4 else "large") for i in range(44)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix(docs, budget_share=1.5, whole_first=True)
    assert mixed.where("epoch = 0").select("row.doc_id").distinct().count() == 44
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    assert tokens == {"small": 12 + 33, "large": 120 + 33}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    chosen = mix(docs, budget_share=1.0, max_epochs=1).select("row.*")
    assert chosen.columns == docs.columns
    assert mix(docs, budget_share=5.0, max_epochs=2).count() >= 12
    assert mix(no_documents(spark)).count() == 0
