from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from biasfit.llm.simhash import agreeing_blocks, close_pairs, fingerprint, keep_one_of_each, links, near_duplicates, whole_keys
from biasfit.operators.components import smallest_reachable
from tests.llm.odd import no_documents, odd_documents


def test_fingerprint_is_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c a", "c a b", "a b c")]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 2)
    assert fingerprint("A b\tc  a B\nc", 3) == want
    assert fingerprint("One", 3) == xxhash.xxh64_intdigest("one", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_close_pairs_equal_popcounts():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.concatenate([base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for _ in range(9)])
    keys = np.sort(rng.integers(0, 7, len(prints)))
    for radius in range(5):
        found = {(i, j) for a, b in close_pairs(keys, prints, radius) for i, j in zip(a.tolist(), b.tolist())}
        near = np.bitwise_count(prints[:, None] ^ prints) <= radius
        assert found == {(i, j) for i, j in np.argwhere(near & (keys[:, None] == keys)).tolist() if i < j}
        assert all(any((1 << a | 1 << b) & m == 0 for m in agreeing_blocks(2)) for a in range(64) for b in range(64))


def test_links_connect_all_near_fingerprints(spark):
    chain = [(1 << 2 * i) - 1 for i in range(31)]  # each two bits from the next
    edges = links(spark.createDataFrame([(p,) for p in chain + [0x5555 << 40]], "fingerprint long"), 2)
    roots = {r.node: r.root for r in smallest_reachable(edges).collect()}
    assert roots == dict.fromkeys(chain, 0)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 50])
def test_no_key_is_divided(size):
    table = pd.DataFrame({"key": [1, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5], "fingerprint": range(11)})
    batches = [table.iloc[i : i + size] for i in range(0, len(table), size)]
    cut = list(whole_keys(iter([table.iloc[:0], *batches])))
    assert pd.concat(cut, ignore_index=True).equals(table)
    assert sum(t["key"].nunique() for t in cut) == 5


def test_components_equal_those_of_all_pairs(spark):
    rnd = random.Random(4)
    texts = []
    for _ in range(25):
        words = [str(rnd.randint(0, 10**6)) for _ in range(150)]
        for _ in range(8):  # each copy changes one more word
            texts.append(" ".join(words))
            words[rnd.randrange(150)] = "changed"
    prints = [fingerprint(t, 3) for t in texts]
    own = list(range(len(texts)))
    near = [(i, j) for i in own for j in own if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    for _ in texts:
        for i, j in near:
            own[i] = own[j] = min(own[i], own[j])
    assert 25 < len(set(own)) < len(set(prints))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(own))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_duplicates(docs).collect()
    assert len(rows) == 9
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 2, 4: 2, None: None, 5: 5, 6: 6, 7: 6}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 5, 6]
    assert near_duplicates(no_documents(spark)).count() == 0
