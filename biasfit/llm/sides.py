"""Joins of whole texts with what was found out about them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from biasfit.workspace import broadcast_if_small

MAX_ROWS = 1_000_000
MAX_BYTES = 96 * 1024 * 1024


def small_side(written: DataFrame) -> DataFrame:
    """``written``, a table just written, marked for broadcast if it is proven small.

    Texts then stay where they are. A larger table is joined by shuffling both sides.
    """
    return broadcast_if_small(written, MAX_ROWS, MAX_BYTES)
