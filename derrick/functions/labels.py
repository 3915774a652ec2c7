"""Label expressions of the service's metrics and of its dashboard.

Labels are plain string columns.  An absent label is the empty string, never
NULL, so equi-joins and grouping on labels behave like label-set matching.
Label regexes are always fully anchored, as the monitoring query language
anchors them: 'lo' must not also drop 'vlo0'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The routes the service defines; any other path is recorded as 'none'.
KNOWN_HANDLERS = (
    "/",
    "/health",
    "/docs",
    "/openapi.json",
    "/api/v1/wells",
    "/api/v1/forecast",
    "/api/v1/debug/fail",
)

# Handlers left out of the request metrics (the scrape endpoint itself).
EXCLUDED_HANDLERS = ("/metrics",)

# Upper bounds of the latency histogram buckets, in seconds, as label texts.
LATENCY_BOUNDS = ("0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25",
                  "0.5", "0.75", "1.0", "2.5", "5.0", "+Inf")

# Container ids that belong to application containers, and the short-id rule.
CONTAINER_ID_PATTERN = "/docker/[a-f0-9]{12,}"
CONTAINER_SHORT_ID = "/docker/([a-f0-9]{12}).*"

# Interfaces the network panel leaves out: loopback and dummies.
EXCLUDED_INTERFACES = "lo|.*dummy.*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def anchored(pattern: str) -> str:
    """Wraps a label regex so that it must match the whole value."""
    return r"\A(?:" + pattern + r")\z"


def full_match(value: str | Column, pattern: str) -> Column:
    """True when the whole label value matches ``pattern``; NULL counts as ''."""
    return F.coalesce(_col(value), F.lit("")).rlike(anchored(pattern))


def handler_label(handler: str | Column) -> Column:
    """The route label: the handler when it is a known route, else 'none'."""
    h = _col(handler)
    return F.when(h.isin(*KNOWN_HANDLERS), h).otherwise(F.lit("none"))


def status_class(code: str | Column) -> Column:
    """First digit of an HTTP status followed by 'xx' (404 -> '4xx')."""
    c = _col(code)
    return F.concat(F.substring(c.cast("string"), 1, 1), F.lit("xx"))


def label_replace(value: str | Column, pattern: str, replacement: str,
                  otherwise: str | Column) -> Column:
    """Sets a label from a regex capture of another; no match keeps ``otherwise``."""
    v = _col(value)
    a = anchored(pattern)
    return F.when(v.rlike(a), F.regexp_replace(v, a, replacement)).otherwise(_col(otherwise))


def container_short_id(container_id: str | Column) -> Column:
    """The 12 hex characters after '/docker/', or '' when the id has another form."""
    return label_replace(container_id, CONTAINER_SHORT_ID, "$1", F.lit(""))


def bound_value(le: str | Column) -> Column:
    """A bucket bound label as a number; '+Inf' is positive infinity."""
    x = _col(le)
    return F.when(x == F.lit("+Inf"), F.lit(float("inf"))).otherwise(x.try_cast("double"))
