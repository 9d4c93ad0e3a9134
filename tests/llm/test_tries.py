from __future__ import annotations

import hashlib
import random

from biasfit.llm import tries
from biasfit.llm.tries import gather_turns, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, shard int"


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every beginning of every conversation, looked at one by one."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for start, own in members.items():
        under = [x for x in members if x[: len(start)] == start]
        children = [x for x in under if len(x) == len(start) + 1]
        leaves = [x for x in under if not any(len(y) > len(x) and y[: len(x)] == x for y in under)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(own), len(start), parent, len(own), len(children), len(leaves), saved, digest))
    return rows


def found(conversations) -> list[tuple]:
    return [tuple(r) for r in prefix_trie(conversations).collect()]


def test_equals_looking_at_every_beginning(spark, monkeypatch):
    rng = random.Random(4)
    talks = {}
    for c in range(300):
        talks[c * 7] = [(rng.choice(["user", "bot"]), rng.choice(["", "é", "long text", "hm"])) for _ in range(rng.choice([1, 2, 2, 5]))]
    rows = [(c, i, role or None, text or None, "x", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    gathered = gather_turns(spark.createDataFrame(rows, SCHEMA))
    want = trie_of(talks)
    got = found(gathered)
    assert len(got) == len(want) and set(got) == want
    monkeypatch.setattr(tries, "CONVERSATIONS_PER_SHARD", 7)
    assert sorted(found(gathered), key=str) == sorted(got, key=str)


def test_odd_turns(spark):
    long = "word " * 100_000
    rows = [
        (1, 0, "user", "a", "", 0), (1, None, None, None, "", 0), (1, 0, "user", "a", "", 0),  # null first, one row repeated
        (2, 1, "", "", "", 0), (2, 5, "user", "a", "", 0),
        (3, 0, "use", "ra", "", 0), (4, 0, "user", long, "", 0),
        (None, 0, "user", "a", "", 0),
    ]
    gathered = gather_turns(spark.createDataFrame(rows, SCHEMA))
    want = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("use", "ra")], 4: [("user", long)]}
    assert set(found(gathered)) == trie_of(want)
    silent = gathered.selectExpr("conv_id + 10 AS conv_id", "CASE WHEN conv_id > 2 THEN slice(turns, 1, 0) END AS turns")
    assert set(found(gathered.unionByName(silent))) == trie_of(want | {c: [] for c in (11, 12, 13, 14)})
    assert found(gathered.where("false")) == []
