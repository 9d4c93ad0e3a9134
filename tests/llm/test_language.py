from __future__ import annotations

import random

from pyspark.sql import functions as F

from biasfit.llm.language import identify, learn_profiles
from tests.llm.odd import no_documents, odd_documents

SYLLABLES = {"one": "ka lo mi tu ren sha", "two": "ör pf ein sch ung ge", "three": "ción ll que ñas ar do"}


def test_held_out_accuracy(spark):
    """Invented languages, told apart on texts that were not learned from."""
    rng = random.Random(8)

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(docs, F.col("doc_id") % 2 == 0)
    found = identify(docs.where("doc_id % 2 = 1").drop("lang"), profiles).collect()
    right = sum(rows[r.doc_id][2] == r.lang_pred for r in found)
    assert right >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_rare_language_is_learned_beside_a_frequent_one(spark):
    rows = [(i, f"kalo mitu {'ren' * (i % 7)} sha", "one") for i in range(3000)] + [(3000, "pfein schung örge", "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(learn_profiles(docs, F.lit(True), at_most=20)) == {"one", "two"}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    profiles = learn_profiles(docs, F.lit(True))
    rows = {r.doc_id: r for r in identify(docs, profiles).collect()}
    assert [rows[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3
    assert rows[6].lang_pred == rows[7].lang_pred == "en"
    none = no_documents(spark)
    assert learn_profiles(none, F.lit(True)) == {} and identify(none, {}).count() == 0
    assert {r.lang_pred for r in identify(docs, {}).collect()} == {"und"}
