"""Key, date and text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_blank(value: str | Column) -> Column:
    """True when the text is NULL or empty after trimming U+0020 spaces.

    Only the ordinary space counts: a tab or a no-break space is text.
    Never NULL.
    """
    text = _as_column(value)
    return F.coalesce(F.trim(text) == F.lit(""), F.lit(True))


def valid_key(value: str | Column) -> Column:
    """True when a key is usable: not NULL and not blank.  Never NULL."""
    return ~is_blank(value)


def year_token(value: str | Column) -> Column:
    """Third '/'-separated piece of a date text, unvalidated.

    '1/2/2020' -> '2020', '1/2/20' -> '20', '1/2/' -> ''; fewer than three
    pieces (or NULL) gives NULL, never an error.
    """
    return F.get(F.split(_as_column(value), "/"), 2)


def four_digit_year(token: str | Column) -> Column:
    """The token as an int when it is exactly four ASCII digits, else NULL."""
    text = _as_column(token)
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.cast("int"))


def strip_line_breaks_expr(value: str | Column) -> Column:
    """Delete every CR and LF character; other characters stay."""
    return F.translate(_as_column(value), "\r\n", "")


def _calendar_date(day: Column, month: Column, year: Column) -> Column:
    """The date when (day, month, year) is a real calendar date, else NULL."""
    month_ok = month.between(1, 12) & (day >= 1) & year.between(1, 9999)
    first = F.when(month_ok, F.make_date(year, month, F.lit(1)))
    return F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, day - 1))


def dmy_date(value: str | Column) -> Column:
    """Parse 'd/m/yyyy' (one or two digit day and month) into a date.

    Returns NULL for any other layout or an impossible date such as 31/2/2020.
    """
    text = _as_column(value)
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    day = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    year = F.regexp_extract(text, pattern, 3)
    parsed = _calendar_date(day.cast("int"), month.cast("int"), year.cast("int"))
    return F.when(text.rlike(pattern), parsed)


def date_format_class(value: str | Column) -> Column:
    """Classify a date spelling.

    'null', 'empty' (blank after trimming U+0020), 'dmy' (valid d/m/yyyy),
    'dmy_time' (valid d/m/yyyy, one space, then anything), 'dmy_short'
    (valid d/m/yy), 'iso' (valid yyyy-mm-dd) or 'other'.
    """
    text = _as_column(value)

    def valid(pattern: str, d: int, m: int, y: int, century: bool = False) -> Column:
        day = F.regexp_extract(text, pattern, d).cast("int")
        month = F.regexp_extract(text, pattern, m).cast("int")
        year = F.regexp_extract(text, pattern, y).cast("int")
        if century:
            year = year + F.lit(2000)
        return text.rlike(pattern) & _calendar_date(day, month, year).isNotNull()

    dmy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    dmy_time = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) "
    dmy_short = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(F.trim(text) == F.lit(""), F.lit("empty"))
        .when(valid(dmy, 1, 2, 3), F.lit("dmy"))
        .when(valid(dmy_time, 1, 2, 3), F.lit("dmy_time"))
        .when(valid(dmy_short, 1, 2, 3, century=True), F.lit("dmy_short"))
        .when(valid(iso, 3, 2, 1), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
