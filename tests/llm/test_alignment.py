from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from biasfit.llm.alignment import align, common_ends
from tests.llm.odd import no_documents, odd_documents

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, A_FILE), encoding="utf-8") as a, open(os.path.join(folder, B_FILE), "rb") as b:
        return a.read(), b.read()


def test_common_ends():
    rng = random.Random(1)
    for size in (1, 2, 5, 300, 3000):
        for _ in range(40):
            a, b = (np.array(sorted(rng.sample(range(9000), rng.randint(0, size)))) for _ in range(2))
            in_a, in_b = common_ends(a, b)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def token_ends(tokens: list[bytes]) -> dict[int, int]:
    found, at = {}, 0
    for i, token in enumerate(tokens):
        at += len(token)
        found[at] = i
    return found


def expected(texts: list[str | None], files: tuple[str, bytes]) -> list[tuple]:
    """Looks at every byte of every text; the first tokenizer runs in its own library."""
    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    rows, links = [], []
    for text in texts:
        groups, own = [], []
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        # Offsets in bytes come from decoding, not from a table of token bytes.
        letters = {c: i for i, c in enumerate(byte_letters())}
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            a = b = []
        else:
            ends_a, ends_b, i, j = token_ends(bytes_a), token_ends(bytes_b), 0, 0
            for end in range(len(text.encode()) + 2):
                if end in ends_a and end in ends_b:
                    own.append((a[ends_a[end]], b[ends_b[end]]))
                    groups.append(",".join(map(str, a[i : ends_a[end] + 1])) + "|" + ",".join(map(str, b[j : ends_b[end] + 1])))
                    i, j = ends_a[end] + 1, ends_b[end] + 1
        links.append(own)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (_, second_id), n in counts.items():
        highest[second_id] = max(n, highest.get(second_id, 0))
    return [
        (i, n_a, n_b, n, len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own), digest)
        for i, ((n_a, n_b, n, digest), own) in enumerate(zip(rows, links))
    ]


def byte_letters() -> str:
    """The letter that stands for each byte in the first tokenizer's file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 400))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


def test_equals_looking_at_every_byte(spark, files):
    rng = random.Random(3)
    pieces = ["the ", "unbelievable", " 12,5%", "\n\n\t", "é", "日本", "😀", "  ", "<|endoftext|>", "</s>", "don't", "\x00", "ß-"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(80)]
    texts += [None, "", " ", "a▁b", "x" * 5000, " " * 200_000, "word " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = sorted(tuple(r) for r in align(docs, *files).collect())
    assert got == expected(texts, files)


def test_odd_rows(spark, files):
    rows = align(odd_documents(spark), *files).collect()
    assert len(rows) == odd_documents(spark).count()
    assert len({tuple(r) for r in rows if r.doc_id == 1}) == 1
    assert all(r.n_a == 0 and r.groups_sha256 == "" for r in rows if r.doc_id in (2, 3))
    assert align(no_documents(spark), *files).count() == 0
