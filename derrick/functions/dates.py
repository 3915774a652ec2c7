"""Date texts of the service: the year-month-day rule and ISO formatting.

The service accepts a date text when it is, with nothing around it, four
ASCII digits (not 0000), '-', a month of one or two digits, '-', and a day
of one or two digits or a space followed by one digit 1-9, and the three
numbers name a real calendar day.  So '2026-3-5' and '2026-03- 5' are
accepted while '2026-02-30', '15-03-2026', '2026-03-15 ' and '26-03-15' are
not.  A bare cast to date is too lax (it trims and accepts suffixes) and the
'yyyy-MM-dd' pattern is too strict, so the rule is a regex guard followed by
a normalised, error-free cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text must match; Java's \A and \z anchor at the very ends, so a
# trailing newline is rejected too.
YMD_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [1-9])\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ymd_text(text: str | Column) -> Column:
    """True when the text has the accepted shape (not yet a calendar check)."""
    t = _col(text)
    return t.rlike(YMD_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000"))


def parse_ymd(text: str | Column) -> Column:
    """The date named by a text that follows the service's rule, else NULL.

    NULL input gives NULL.  The shape is checked first; then month and day are
    zero-padded and the text is cast with ``try_cast``, which yields NULL for
    days that do not exist (2026-02-30, month 0, day 00).
    """
    t = _col(text)
    parts = F.split(F.regexp_replace(t, " ", ""), "-")
    normalised = F.concat_ws(
        "-",
        parts.getItem(0),
        F.lpad(parts.getItem(1), 2, "0"),
        F.lpad(parts.getItem(2), 2, "0"),
    )
    return F.when(is_ymd_text(t), normalised.try_cast("date"))


def is_valid_ymd(text: str | Column) -> Column:
    """True for a valid date text, False for an invalid one, NULL for NULL."""
    t = _col(text)
    return F.when(t.isNotNull(), parse_ymd(t).isNotNull())


def iso_date(day: str | Column) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def day_number(day: str | Column) -> Column:
    """Days since 1970-01-01 (negative before), for integer interval work."""
    return F.unix_date(_col(day))
