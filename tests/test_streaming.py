"""Streaming intake: exactly once across restarts, and equal to the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from biasfit.sources.drops import DROP_SCHEMA, read_rating_lines, valid_rating_lines
from biasfit.sources.ratings import RATING_SCHEMA
from biasfit.streaming.drops import DropIntake, effects_from_stats


def received(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2014, 1, day, hour)


FILES = [
    [("d/2014-01-06/a.dat", 1, received(6, 1), "1::10::4::1389000000"), ("d/2014-01-06/a.dat", 2, received(6, 1), "bad")],
    [("d/2014-01-07/b.dat", 1, received(7, 1), "2::10::3.5::1000000000"), ("d/2014-01-07/b.dat", 2, received(7, 1), "2::11::5::1389100000\r")],
    # a.dat delivered again: nothing of it may be added twice
    [("d/2014-01-06/a.dat", 1, received(8, 1), "1::10::4::1389000000"), ("d/2014-01-06/a.dat", 2, received(8, 1), "bad")],
    [("d/2014-01-09/c.dat", 1, received(9, 1), "3::12::1::1389200000"), ("d/2014-01-09/c.dat", 2, received(9, 1), "1::10::2::1389300000")],
]


@pytest.fixture()
def source(tmp_path):
    """One Parquet file per received file, as they land in the incoming folder."""
    folder = tmp_path / "incoming"
    folder.mkdir()
    for i, rows in enumerate(FILES):
        table = pa.table(
            {name: [r[j] for r in rows] for j, name in enumerate(DROP_SCHEMA.names)},
            schema=pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("arrived_at", pa.timestamp("us")), ("line", pa.string())]),
        )
        pq.write_table(table, str(folder / f"part{i}.parquet"))
        os.utime(folder / f"part{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def history_df(spark):
    return spark.createDataFrame([(9, 10, 3.0, 1), (9, 10, 3.0, 1), (9, 11, None, 2)], RATING_SCHEMA)


def batch_lines(spark):
    rows = [r for f in FILES for r in f]
    return valid_rating_lines(read_rating_lines(spark.createDataFrame(rows, DROP_SCHEMA)))


def test_restart_gives_the_batch_result(spark, source, tmp_path):
    root = str(tmp_path / "intake")
    first = DropIntake(spark, source, root, history=history_df(spark), pattern="part*", files_per_batch=1)
    query = first.start(trigger={"once": True})
    query.awaitTermination()
    # a stop after one batch, then restarts until everything is read
    for _ in range(2):
        DropIntake(spark, source, root, history=history_df(spark), pattern="part*", files_per_batch=1).start(
            trigger={"once": True}
        ).awaitTermination()
    final = DropIntake(spark, source, root, history=history_df(spark), pattern="part*", files_per_batch=1)
    final.run()

    got = sorted(tuple(r) for r in final.lines().collect())
    expected = sorted(tuple(r) for r in batch_lines(spark).select(*final.lines().columns).collect())
    assert got == expected
    assert len(got) == 5
    assert sorted(r["problem"] for r in final.quarantine().collect()) == ["field_count"]

    stats = {r["item_id"]: (r["rating_sum"], r["n"]) for r in final.latest("item_stats").collect()}
    assert stats == {10: (3.0 + 3.0 + 4.0 + 3.5 + 2.0, 5), 11: (5.0, 1), 12: (1.0, 1)}
    weeks = {r["week"]: r["n"] for r in final.latest("week_counts").collect()}
    assert sum(weeks.values()) == 5 and weeks[dt.date(2001, 9, 3)] == 1

    effects = {r["item_id"]: r["bi"] for r in final.latest("item_effects").collect()}
    batch = {r["item_id"]: r["bi"] for r in effects_from_stats(final.latest("item_stats")).collect()}
    assert effects == pytest.approx(batch)
    mu = (3.0 * 2 + 4.0 + 3.5 + 2.0 + 5.0 + 1.0) / 7
    assert effects[11] == pytest.approx((5.0 - mu) / (1 + 3.0))
