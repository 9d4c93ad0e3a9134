from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from biasfit.llm.quality import judge, keep_good
from tests.llm.odd import no_documents, odd_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text: str) -> tuple:
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é|", " ", " ", "\n", " #", "\x0b"]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    for r in judge(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])


def test_common_lines_and_depleted_documents(spark):
    rng = random.Random(6)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    menu = "Home About Contact " + prose(60)
    rows = [(i, f"{menu}\n{prose(80)}", "x") for i in range(30)]
    rows.append((30, f"{menu.upper()}\n{prose(5)}", "x"))  # little beside the menu
    rows.append((31, f"{menu}\n{prose(5)}", "y"))  # the line is not common on this host
    copied = prose(100)
    rows += [(40 + i, copied + "\n" + prose(2), "x") for i in range(30)]  # one document in many edits
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in judge(docs).where("not kept").collect()} == {30}
    kept = {r.doc_id: r.text for r in keep_good(docs).collect()}
    assert kept[0] == rows[0][1].split("\n")[1] and kept[31] == rows[31][1] and kept[40] == rows[-30][1]


def test_common_lines_are_found_among_near_copies_and_on_pages_with_little_else(spark):
    rng = random.Random(7)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    def edit(text: str) -> str:
        at = rng.choice([i for i, x in enumerate(text) if x == " "])
        return text[:at] + " " + prose(1) + text[at:]

    menu, footer, article = prose(150), prose(12), "\n".join(prose(20) for _ in range(12))
    rows = [(i, f"{menu}\n{prose(rng.choice([6, 90]))}", "menu") for i in range(60)]  # mostly menu
    rows += [(100 + i, f"{prose(80)}\n{footer}", "mixed") for i in range(40)]
    rows += [(200 + i, f"{edit(article)}\n{footer}", "mixed") for i in range(100)]  # one article in many edits
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in keep_good(docs).collect()}
    for doc_id, text, source in rows:
        content = [x for x in text.split("\n") if x not in (menu, footer)]
        depleted = source == "menu" and len(content[0]) < 100
        assert kept.get(doc_id) == (None if depleted else "\n".join(content))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = judge(docs).collect()
    assert len(rows) == 9 and not any(r.kept for r in rows)
    assert keep_good(docs).columns == docs.columns
    assert judge(no_documents(spark)).count() == keep_good(no_documents(spark)).count() == 0
