from __future__ import annotations

import random
import re

from biasfit.operators.linkage import comparable_title, link_titles
from biasfit.plans.linkage import adopt_archive_ratings


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def best_link(title: str | None, catalog: list[tuple]) -> tuple | None:
    year, name = comparable_title(title)
    found = []
    for item_id, own in catalog:
        own_year, own_name = comparable_title(own)
        if name and own_year == year and (edits := distance(name, own_name)) <= len(name) // 10:
            found.append((edits, item_id))
    return min(found, default=None)


def test_comparable_title():
    assert comparable_title("Étoile  d'Or, THE (1999) ") == (1999, "theetoiledor")
    assert comparable_title("Theatre, a (Or not) (2001)") == (2001, "theatreaornot")
    assert comparable_title("Up, A (2009)") == (2009, "aup")
    assert comparable_title("日本 7 (2010)") == (2010, "日本7")
    assert comparable_title("No year") == comparable_title("... (1999)") == comparable_title(None) == (None, None)


def test_equals_comparing_all_titles(spark):
    rng = random.Random(4)
    # Few different letters, so that many titles are nearly equal. Misspelt on purpose.
    base = ["".join(rng.choice("abcd ") for _ in range(rng.choice([4, 9, 12, 25, 60]))) for _ in range(40)]
    catalog = [(i, f"{rng.choice(base)} ({rng.choice([1999, 2000])})") for i in range(60)]
    titles = [None, "", "(1999)", "abcd", catalog[0][1].upper()]
    for _ in range(300):
        letters = list(rng.choice(catalog)[1][:-7])
        for _ in range(rng.randint(0, 7)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "x"])
        titles.append("".join(letters) + rng.choice([" (1999)", "(2000)"]))
    want = {t: best for t in titles if (best := best_link(t, catalog))}
    assert 50 < len(want) < len(set(titles))
    found = link_titles(spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame(catalog, "item_id long, title string"))
    rows = found.collect()
    assert {r.title: (r.edits, r.item_id) for r in rows} == want and len(rows) == len(want)


def test_segments_are_not_broadcast(spark):
    titles = spark.createDataFrame([(1, "Film (1999)")], "item_id long, title string")
    plan = link_titles(titles, titles)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[year#\d+, gram#\d+\]", plan)


def test_archives(spark, small_dir, tmp_path):
    output = str(tmp_path / "adopted")
    adopted = adopt_archive_ratings(spark, small_dir, output)
    assert adopted.count() == spark.read.parquet(f"{output}/ratings").count()
    links, unlinked = spark.read.parquet(f"{output}/links"), spark.read.parquet(f"{output}/unlinked")
    assert links.count() == links.select("archive_id", "archive_item_id").distinct().count() == spark.read.parquet(f"{output}/films").count()
    assert unlinked.count() == links.where("item_id is null").count() > 0
    assert adopted.where("(item_id is null) <> (edits is null)").count() == 0
