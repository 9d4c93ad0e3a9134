"""Exact SQL text for numeric literals.

Wide per-slot expressions are written as SQL text and parsed once on the JVM
side, which is much cheaper than building thousands of Column objects from
Python. A bare ``3.2`` in Spark SQL is a DECIMAL literal, so doubles are
written with the ``D`` suffix, or cast from their shortest round-trip text.
"""

from __future__ import annotations

import math


def double_sql(x: float) -> str:
    """A SQL double literal equal to ``x`` bit for bit."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    text = repr(x)
    if "e" in text or "E" in text:
        return f"CAST('{text}' AS DOUBLE)"
    return f"{text}D"
