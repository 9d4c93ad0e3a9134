from __future__ import annotations

import random
import re

import pytest

from biasfit.llm.licenses import BSD_CONDITIONS, PHRASES, TEMPLATES, Template, scan, words_of
from tests.llm.odd import no_documents, odd_documents


def filled(markup: str, optional: bool) -> str:
    text = re.sub("<<var[^>]*>>", "Some One and Others 2020", markup)
    return re.sub("<<[^>]*>>" if optional else "<<beginOptional>>.*?<<endOptional>>", "", text, flags=re.S)


@pytest.mark.parametrize("optional", [True, False])
@pytest.mark.parametrize("label, markup", TEMPLATES)
def test_templates_match_exact_wording_only(label, markup, optional):
    template = Template(label, markup)
    words = words_of("before " + filled(markup, optional) + " after")
    joined = b" " + b" ".join(words) + b" "
    assert template.matches(words, joined) == [(1, len(words) - 1)]
    other = [*words[:-3], b"other", *words[-3:]]
    assert not list(template.matches(other, b" " + b" ".join(other) + b" ")) or label in ("apache-2", "cc-by-nc", "cc-by-sa")


def test_phrases(spark):
    texts = [
        "Released under THE MIT-License. Apache License, Version 2.0; under the mit license",
        "under the mit licenses, CC BY NCé",
        "This work is licensed under the GNU General Public License, version 3.",
        BSD_CONDITIONS,
    ]
    rows = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:7] == (14, 3, 1, 10, "apache-2,mit", "apache-2,mit")
    assert tuple(rows[1])[2:8] == (0, None, None, "", "", 0.0)
    assert rows[2].base_labels == "" and rows[2].labels == "gpl-3" and rows[2].score == 1.0
    assert rows[3].labels == ""


def test_odd_rows(spark):
    rows = scan(odd_documents(spark)).collect()
    assert len(rows) == 9 and not any(r.labels for r in rows)
    assert scan(no_documents(spark)).count() == 0


def test_any_number_of_words_for_a_holder(spark):
    bsd = dict(TEMPLATES)["bsd-3"]
    for n in (1, 31, 500):
        text = re.sub("<<var[^>]*>>", " ".join(["the holder"] * n), re.sub("<<(begin|end)Optional>>", "", bsd))
        found = scan(spark.createDataFrame([(1, f"before {text} after")], "doc_id long, text string")).first()
        assert found.labels == "bsd-3"
        assert round(found.score * found.n_words) == found.n_words - 2


def test_phrases_equal_looking_at_every_word(spark):
    rng = random.Random(5)
    pieces = ["under", "the", "mit", "license", "Apache", "version", "2", "cc", "by", "nc", "é", "under the MIT license", "CC-BY-NC"]
    texts = [rng.choice([" ", ", "]).join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = re.findall("[a-z0-9é]+", texts[row.doc_id].lower())
        at = [i for i in range(len(words)) for phrase in PHRASES if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(at))
        assert (row.first_word, row.last_word) == (min(at, default=None), max(at, default=None))
