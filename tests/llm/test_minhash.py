from __future__ import annotations

import random

from biasfit.llm import minhash
from biasfit.llm.minhash import similar_documents
from tests.llm.odd import no_documents, odd_documents


def components(texts: list[str | None], size: int, percent: int) -> list[tuple]:
    """Compares every document with every other one."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def edited_texts(rng: random.Random) -> list[str | None]:
    """Copies with more and fewer edits of a few texts, and texts that stand alone."""
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    texts: list[str | None] = [None, "", "Ab", "aB", "one two", "one two", "one two three"]
    for n_words in (30, 60, 60, 200):
        base = [rng.choice(vocabulary) for _ in range(n_words)]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randint(0, n_words // 12)):
                words[rng.randrange(n_words)] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(50)) for _ in range(60)]
    return texts


def test_equals_comparing_all_documents(spark, monkeypatch):
    texts = edited_texts(random.Random(8))
    want = components(texts, 4, 80)
    assert len({r[2] for r in want}) < len(texts) - 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in similar_documents(docs, 4, 80).collect()) == want
    # The same when groups are too large for one task.
    monkeypatch.setattr(minhash, "SIGNATURES_PER_PART", 7)
    monkeypatch.setattr(minhash, "SHINGLES_PER_PART", 500)
    assert sorted(tuple(r) for r in similar_documents(docs, 4, 80).collect()) == want


def test_odd_rows(spark):
    rows = similar_documents(odd_documents(spark)).collect()
    assert len(rows) == odd_documents(spark).count()
    found = {r.doc_id: r for r in rows}
    assert found[7].component_id == 6 and not found[7].kept
    assert found[2].component_id == 2 and found[2].n_shingles == 0 and found[2].kept and found[3].kept
    assert found[None].component_id is None
    assert similar_documents(no_documents(spark)).count() == 0
