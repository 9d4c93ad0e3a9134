"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound from its
letters: their vectors, rotated by their place, are multiplied. A text is the
bundle (sum) of its n-grams, a language the bundle of its texts, and a text
belongs to the language whose vector has the highest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
LETTERS_PER_GRAM = 3
SEED = 7
# Labelled documents that the profile of one language is learned from, at most about this many.
LEARNING_DOCUMENTS = 5_000
# N-gram vectors that a task remembers; beyond it the memory is emptied.
REMEMBERED_GRAMS = 100_000
UNDETERMINED = "und"


class Encoder:
    """Texts to vectors. Equal for equal seeds, in any task and for any alphabet."""

    def __init__(self, dimensions: int = DIMENSIONS, n: int = LETTERS_PER_GRAM, seed: int = SEED):
        self.dimensions, self.n, self.seed = dimensions, n, seed
        self.letters: dict[int, np.ndarray] = {}
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.rows = np.zeros(0, dtype=np.int64)
        self.vectors = np.zeros((1024, self.dimensions), dtype=np.float32)

    def letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            bits = np.random.default_rng((self.seed, code)).integers(0, 2, self.dimensions, dtype=np.int8)
            self.letters[code] = 2 * bits - 1
        return self.letters[code]

    def bind(self, gram: int) -> np.ndarray:
        bound = np.ones(self.dimensions, dtype=np.int8)
        for place in range(self.n):
            bound = bound * np.roll(self.letter(gram >> 21 * place & 0x1FFFFF), place)
        return bound

    def learn(self, grams: np.ndarray) -> None:
        """Makes sure that the vectors of ``grams`` (sorted, distinct) are known."""
        new = np.setdiff1d(grams, self.known, assume_unique=True)
        if not len(new):
            return
        if len(self.known) + len(new) > REMEMBERED_GRAMS and len(self.known):
            self.forget()
            new = grams
        at = len(self.known)
        while at + len(new) > len(self.vectors):
            self.vectors = np.concatenate((self.vectors, np.zeros_like(self.vectors)))
        for i, gram in enumerate(new.tolist()):
            self.vectors[at + i] = self.bind(gram)
        known = np.concatenate((self.known, new))
        order = np.argsort(known)
        self.known, self.rows = known[order], np.concatenate((self.rows, np.arange(at, at + len(new))))[order]

    def encode(self, text: str) -> np.ndarray | None:
        """The bundled n-grams of the text's letters, words kept apart by a space; None without a letter."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        distinct, at = np.unique(codes, return_inverse=True)
        is_letter = np.fromiter((chr(c).isalpha() for c in distinct.tolist()), dtype=bool, count=len(distinct))
        if not is_letter.any():
            return None
        codes = np.where(is_letter, distinct, np.uint64(32))[at]
        # One space before, between and after words.
        codes = np.concatenate(([np.uint64(32)], codes, [np.uint64(32)]))
        codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
        size = len(codes) - self.n + 1
        if size < 1:
            return None
        grams = sum(codes[i : i + size] << np.uint64(21 * i) for i in range(self.n))
        grams, counts = np.unique(grams, return_counts=True)
        self.learn(grams)
        return counts.astype(np.float32) @ self.vectors[self.rows[np.searchsorted(self.known, grams)]]


def learn_profiles(docs: DataFrame, is_example: Column, at_most: int = LEARNING_DOCUMENTS) -> dict[str, np.ndarray]:
    """One unit vector per language from the labelled documents for which ``is_example`` holds.

    Of a language with more than ``at_most`` examples, about that many are used,
    chosen by a hash of their id and text; a rarer one is learned from all it has.
    Each text counts alike, whatever its length.
    """
    examples = docs.where(is_example & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    # One row per language, so it is small whatever the number of documents.
    shares = examples.groupBy("lang").agg((at_most / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_000)) / 1_000_000_000
    chosen = examples.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                vector = encoder.encode(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector / max(1.0, float(np.linalg.norm(vector)))
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.astype("float64") for v in sums.values()]})

    sums: dict[str, np.ndarray] = {}
    # One row per language and task: the labels are few, and so are the tasks of a bounded set of examples.
    parts = chosen.mapInPandas(bundle, "lang string, vector array<double>")
    by_place = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    for row in by_place.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("vector")).collect():
        vector = np.array([x["x"] for x in row["vector"]])
        sums[row["lang"]] = vector
    # What all languages share does not tell them apart.
    common = np.mean([v / np.linalg.norm(v) for v in sums.values()], axis=0) if len(sums) > 1 else 0.0
    return {lang: (c := v / np.linalg.norm(v) - common) / np.linalg.norm(c) for lang, v in sorted(sums.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its text alone.

    ``score`` is the cosine with the winning profile, 0 if negative. A text that
    is null or has no letter is ``und`` with score 0, as are all texts when no
    profile was learned. Repeated rows give repeated results.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder()
        for batch in batches:
            found = []
            for text in batch.column(1):
                vector = encoder.encode(text.as_py() or "") if names else None
                if vector is None:
                    found.append((UNDETERMINED, 0.0))
                    continue
                cosines = matrix @ vector / max(1.0, float(np.linalg.norm(vector)))
                best = int(np.argmax(cosines))
                found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
