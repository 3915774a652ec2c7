"""Display rules of the dashboard's single-value panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour steps of each panel: (lowest value of the band, colour), ascending.
TOTAL_REQUESTS_STEPS = (("-inf", "green"),)
ERROR_RATIO_STEPS = (("-inf", "green"), (0.05, "red"))
LATENCY_P95_STEPS = (("-inf", "green"), (0.5, "yellow"), (1.0, "red"))
SERVICE_STATUS_STEPS = (("-inf", "red"), (1.0, "green"))


def threshold_band(value: str | Column, steps: Sequence[tuple]) -> Column:
    """The colour of the highest step the value reaches (>=); NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for low, colour in reversed(list(steps)):
        cond = v.isNotNull() if low == "-inf" else (v >= F.lit(float(low)))
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    return expr


def up_down(value: str | Column) -> Column:
    """1 shows as 'UP' and 0 as 'DOWN'; other values have no text."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v == 1.0, F.lit("UP")).when(v == 0.0, F.lit("DOWN"))
