from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from biasfit.llm.packing import WordIds, complete_bins, pack
from tests.llm.odd import no_documents, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_texts(tokenizer):
    words, rng = WordIds(tokenizer), random.Random(1)
    letters = "aBcé ß́  \n\t'sΣσdİ12 ,.!,.\x1c\x85​日本😀_²"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    for text, found in zip(texts, words.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert words.of(text) == np.array(found.ids, dtype="<u4").tobytes(), text


@pytest.mark.parametrize("lengths", [[], [1] * 3000, [100] * 7, [60, 40, 50, 50, 30, 70, 99, 1], [34, 33, 33, 51, 49, 67]])
def test_bins_are_full_where_they_can_be(lengths):
    fillings = complete_bins(Counter(lengths), 100)
    used = Counter()
    for filling, times in fillings:
        assert sum(length * n for length, n in filling) <= 100
        for length, n in filling:
            used[length] += n * times
    assert used == Counter(lengths)
    assert sum(times for _, times in fillings) == -(-sum(lengths) // 100)


def test_search_beats_the_first_packing():
    # Best fit puts 60 with 40 first and then needs a fourth sequence.
    lengths = Counter([60, 40, 40, 35, 35, 30, 30, 30])
    assert sum(times for _, times in complete_bins(lengths, 100)) == 3


def test_pieces_fill_sequences_without_gaps(spark, tokenizer):
    docs = odd_documents(spark)
    found = pack(docs, tokenizer, capacity=64).toPandas()
    words = WordIds(tokenizer)
    want = Counter()
    for doc in docs.select("doc_id", "text").collect():
        ids = np.append(np.frombuffer(words.of(doc.text or ""), dtype="<u4"), 0).astype("<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            want[(doc.doc_id, piece, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes()))] += 1
    rows = found[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(found.notna(), None)
    assert Counter(rows.itertuples(index=False, name=None)) == want
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 64
    assert pack(no_documents(spark), tokenizer).count() == 0
