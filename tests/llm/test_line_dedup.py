from __future__ import annotations

import random

from biasfit.llm.line_dedup import CHARS_PER_EDIT, MIN_CHARS_FOR_EDITS, met_lines, remove_repeated_lines, within_edits
from tests.llm.odd import no_documents, odd_documents


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng: random.Random, line: str, edits: int) -> str:
    letters = list(line)
    for _ in range(edits):
        at = rng.randrange(len(letters) + 1)
        letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
    return "".join(letters)


def test_within_edits():
    rng = random.Random(2)
    for _ in range(5000):
        a = "".join(rng.choice("aé") for _ in range(rng.randint(0, 12)))
        b, edits = edited(rng, a, rng.randint(0, 5)), rng.randint(0, 3)
        assert within_edits(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


def test_within_many_edits():
    rng = random.Random(5)
    for _ in range(1000):
        a = "".join(rng.choice("abé") for _ in range(rng.randint(0, 90)))
        b = edited(rng, a, rng.randint(0, 20))
        for edits in {distance(a, b), max(0, distance(a, b) - 1), 12}:
            assert within_edits(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


def test_finds_near_copies_with_all_edits_allowed(spark, small_dir):
    rng = random.Random(7)
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    lines = sorted({line for text in texts for line in text.split("\n") if 150 <= len(line) <= 600})[:400]
    docs = []
    for i, line in enumerate(lines):
        letters = list(line)
        for at in rng.sample(range(len(line)), (len(line) - MIN_CHARS_FOR_EDITS) // CHARS_PER_EDIT):
            letters[at] = rng.choice("aeinst ")
        docs += [(i, line), (10_000 + i, "".join(letters))]
    left = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("doc_id >= 10000").count()
    assert len(lines) > 200 and left <= 0.1 * len(lines)


def test_index_entries_are_shuffled_once_and_only_met_ones_stay(spark, capsys):
    rng = random.Random(8)
    lines = [" ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(15)) for _ in range(300)]
    lines[1] = lines[0][:50] + "zz" + lines[0][52:]
    rows = [(i, line) for i, line in enumerate(lines)] * 2  # repeated lines meet nothing by themselves
    met = met_lines(spark.createDataFrame(rows, "line_hash long, line string").repartition(3), 2)
    met.explain()
    # One to deal the rows of this test out, one for the index.
    assert capsys.readouterr().out.count("Exchange ") == 2
    found = met.collect()
    assert {r.node for r in found} == {0, 1} and {r["size"] for r in found} == {2}
    assert len(found) == 2 * len({r.key for r in found}) > 0


def test_lines_meet_at_similar_length_and_are_known_as_the_same_company(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(30)]
    lines = [" ".join(words[:20]), " ".join([*words[:19], "zzzzzzz"]), " ".join(words)]  # the last one shares most runs, but is too long
    found = met_lines(spark.createDataFrame(enumerate(lines), "line_hash long, line string"), 2).collect()
    assert {r.node for r in found} == {0, 1}
    assert len({r.key for r in found}) > 1 == len({r.company for r in found})


def test_long_lines_with_replaced_words(spark):
    rng = random.Random(6)
    docs = []
    for i in range(0, 60, 2):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30)]
        docs.append((i, " ".join(words)))
        words[rng.randrange(30)] = "zzzzzz"
        words[rng.randrange(30)] = "yyyyyy"
        docs.append((i + 1, " ".join(words)))
    docs.append((60, " ".join(["xxxxxx"] * 8 + docs[0][1].split()[8:])))  # too many edits
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(0, 61, 2))


def test_short_lines(spark):
    docs = [(1, "Contents\n\nfirst"), (2, "Contents\n\nsecond\nfirst"), (3, "Content\n}\n}")]
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "Contents\n\nfirst", 2: "\nsecond", 3: "Content\n}"}


def test_equals_comparing_all_lines(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdef é") for _ in range(rng.randint(15, 60))) for _ in range(12)]
    docs = [(i, "\n".join(edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3])) for _ in range(rng.randint(1, 4)))) for i in range(80)]
    want, seen = {}, []
    for doc_id, text in docs:
        left = []
        for line in text.split("\n"):
            near = [x for x in seen if line == x or min(len(line), len(x)) >= 40 and distance(line, x) <= 2]
            if not near:
                left.append(line)
            seen.append(line)
        if "".join(left).strip():
            want[doc_id] = "\n".join(left)
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == want


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    rows = found.select("doc_id", "text").collect()
    # The second of two equal documents is left with nothing; repeated rows are one document.
    assert sorted((r.doc_id or 0) for r in rows) == [0, 1, 1, 2, 3, 4, 5, 6]
    assert remove_repeated_lines(no_documents(spark)).count() == 0
