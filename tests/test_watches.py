"""Streams that watch received ratings: whatever the batches and their order, the result is that of all rows at once."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from biasfit.functions.dates import epoch_second_from
from biasfit.sources.ratings import RATING_SCHEMA
from biasfit.streaming.outcomes import OutcomeWatch
from biasfit.streaming.shifts import ShiftWatch

EPOCH = dt.datetime(1970, 1, 1)
START = dt.datetime(2014, 1, 6)
LINES = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("arrived_at", pa.timestamp("us")), ("line", pa.string())])
REQUESTS = pa.schema([("request_id", pa.int64()), ("user_id", pa.int64()), ("item_id", pa.int64()), ("requested_at", pa.timestamp("us"))])


def seconds(moment: dt.datetime) -> float:
    return (moment - EPOCH).total_seconds()


def land(folder, parts, schema) -> str:
    """One Parquet file for each part, as they land one after another."""
    folder.mkdir()
    for i, rows in enumerate(parts):
        path = folder / f"part{i}.parquet"
        pq.write_table(pa.table([list(c) for c in zip(*rows)] or [[]] * len(schema), schema=schema), str(path))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def received_files(rng) -> tuple[list, dict]:
    """Copies of files in the order in which they are read, and for each file its arrival and ratings.

    Of some files the copy that arrived first is read last.
    """
    parts, files = [], {}
    for n in range(10):
        name, arrived = f"{n % 4}/f{n}.dat", START + dt.timedelta(days=rng.randint(0, 40), hours=n)
        lines = [(rng.randint(1, 4), rng.randint(1, 3), rng.choice([0.5, 3.0, 5.0]), int(seconds(START)) + rng.randint(-5, 45) * 86400) for _ in range(12)]
        copies = [arrived] + [arrived + dt.timedelta(days=rng.randint(1, 20))] * (n % 3 > 0)
        for copy in copies if n % 3 == 1 else copies[::-1]:
            parts.append([(name, i, copy, "::".join(map(str, line))) for i, line in enumerate(lines, 1)] + [(name, 99, copy, "bad")])
        files[name] = arrived, lines
    first, rest = parts[:5], parts[5:]
    rng.shuffle(rest)
    return first + rest, files


def run_in_steps(make) -> object:
    """One batch, a stop, another, and then all the rest in a new run."""
    for _ in range(2):
        make().start(trigger={"once": True}).awaitTermination()
    make().run()
    return make()


@pytest.mark.parametrize("per_batch", [2, 100])
def test_request_outcomes(spark, tmp_path, per_batch):
    rng = random.Random(3)
    parts, files = received_files(rng)
    asked = [
        (n, rng.randint(1, 5), rng.choice([None, 1, 2, 3]), START + dt.timedelta(days=rng.randint(-20, 30), microseconds=rng.choice([0, 1, 999_999])))
        for n in range(80)
    ]
    drops, requests = land(tmp_path / "drops", parts, LINES), land(tmp_path / "requests", [asked[i::7] for i in range(7)], REQUESTS)
    got = run_in_steps(lambda: OutcomeWatch(spark, drops, str(tmp_path / "watch"), requests, wait_days=15, files_per_batch=per_batch)).outcomes()

    want = {}
    for request, user, item, at in asked:
        answers = [
            (ts, arrived, name, i, rating)
            for name, (arrived, lines) in files.items()
            for i, (u, film, rating, ts) in enumerate(lines)
            if (u, film) == (user, item) and ts >= seconds(at) and at <= arrived <= at + dt.timedelta(days=15)
        ]
        want[request] = (min(answers)[0], min(answers)[-1]) if answers else (None, None)
    rows = got.collect()
    assert {r.request_id: (r.ts, r.rating) for r in rows} == want and len(rows) == len(asked)
    assert 10 < sum(ts is not None for ts, _ in want.values()) < 70


@pytest.mark.parametrize("per_batch", [2, 100])
def test_rating_shifts(spark, tmp_path, per_batch):
    parts, files = received_files(random.Random(8))
    history = [(u, 1, r, 0) for u, r in enumerate([3.0, 3.0, 3.5, None])] + [(u, 2, 3.0, 0) for u in range(3)]
    source, frame = land(tmp_path / "drops", parts, LINES), spark.createDataFrame(history, RATING_SCHEMA)
    got = run_in_steps(lambda: ShiftWatch(spark, source, str(tmp_path / "watch"), history=frame, files_per_batch=per_batch)).alerts(3, 0.5)

    want = {}
    for film in (1, 2, 3):
        earlier = [r for _, item, r, _ in history if item == film and r is not None]
        weeks = {}
        for arrived, lines in files.values():
            monday = arrived.date() - dt.timedelta(days=arrived.weekday())
            weeks.setdefault(monday, []).extend(r for _, item, r, _ in lines if item == film)
        for week, new in sorted(weeks.items()):
            if len(new) >= 3 and len(set(earlier)) > 1:
                mean, before = sum(new) / len(new), sum(earlier) / len(earlier)
                spread = math.sqrt(sum((r - before) ** 2 for r in earlier) / len(earlier))
                shift = (mean - before) / (spread * math.sqrt(1 / len(new) + 1 / len(earlier)))
                if abs(shift) >= 0.5:
                    want[film, week] = len(new), pytest.approx(mean), pytest.approx(before), pytest.approx(shift)
            earlier += new
    assert {(r.item_id, r.week): (r.n, r.mean, r.earlier_mean, r.shift) for r in got.collect()} == want
    assert len(want) > 3


def test_epoch_second_from(spark):
    moments = [dt.datetime(1969, 12, 31, 23, 59, 59, 1), dt.datetime(2014, 3, 30, 2, 30), dt.datetime(2014, 3, 30, 2, 30, 0, 1)]
    frame = spark.createDataFrame([(m,) for m in moments], "at timestamp_ntz")
    assert [r[0] for r in frame.select(epoch_second_from("at")).collect()] == [math.ceil(seconds(m)) for m in moments]
