from __future__ import annotations

import hashlib
import random

import numpy as np

from biasfit.llm import repeats
from tests.llm.odd import no_documents, odd_documents


def direct(docs: list[tuple[int, str]], length: int) -> dict[int, tuple]:
    seen, found = set(), {}
    for doc_id, text in sorted(docs):
        data = text.encode()
        removed = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                removed[at : at + length] = b"\x01" * length
            seen.add(data[at : at + length])
        kept = bytes(x for x, gone in zip(data, removed) if not gone)
        spans = sum(removed[i] and (i == 0 or not removed[i - 1]) for i in range(len(data)))
        found[doc_id] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return found


def test_equals_looking_up_every_string(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcé ") for _ in range(rng.randint(60, 260))) for _ in range(12)] + ["a" * 300, "ab" * 120]

    def part() -> str:
        return rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choice("xyz") for _ in range(rng.randint(0, 150)))

    docs = [(i, "".join(part() for _ in range(rng.randint(0, 6)))) for i in range(200)]
    rows = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == direct(docs, 100)


def test_long_texts_are_sampled_alike_in_parts(monkeypatch):
    """Every string is stood for by exactly one sample, also where a text is cut."""
    monkeypatch.setattr(repeats, "CHUNK", 1000)
    text = np.random.default_rng(0).integers(97, 100, 5000, dtype=np.uint8).tobytes()
    covered = []
    for data, starts, ends, _, before in repeats.chunks([text], 100):
        _, _, start, n, _ = repeats.sampled(data, starts, ends, 100)
        covered += [before[0] + a + i for a, k in zip(start, n) for i in range(k)]
    assert covered == list(range(5000 - 99))


def test_odd_rows(spark):
    rows = {r.doc_id: r for r in repeats.remove_repeats(odd_documents(spark)).collect()}
    assert rows[1].n_removed == 0 and rows[2].n_bytes == 0 and rows[3].n_spans == 0
    assert rows[6].n_removed > 0 and rows[7].n_removed == rows[7].n_bytes and rows[7].n_spans == 1
    assert repeats.remove_repeats(no_documents(spark)).count() == 0
