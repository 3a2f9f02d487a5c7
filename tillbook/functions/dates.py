"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import ascii_lower, fail_if_null

# English three-letter month codes, in calendar order.
MONTH_CODES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Month/day/year format of the shop's exports. \z, unlike $, rejects a trailing newline.
_EXPORT_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_export_date(text: Column, strict: bool = False) -> Column:
    """Parse ``M/D/YYYY`` text without trimming it. Any other format returns null.

    A well-formed but invalid date, such as ``2/30/2019``, also returns null, or raises an error if ``strict``.
    """
    year = F.substring(text, -4, 4)
    month_day = F.replace(
        F.substring(text, 1, F.length(text) - len("/YYYY")), F.lit("/"), F.lit("-")
    )
    # Casting year-month-day is twice as fast as parsing with a date pattern and doesn't throw on invalid dates.
    parsed = F.when(
        ~text.endswith("0000"), F.concat_ws("-", year, month_day).try_cast("date")
    )
    return F.when(
        text.rlike(_EXPORT_DATE_PATTERN),
        fail_if_null(parsed, text, "impossible date") if strict else parsed,
    )


def month_number(month_code: Column) -> Column:
    """Return the month number (1 to 12) for a case-insensitive three-letter code, or null if unrecognised."""
    position = F.find_in_set(ascii_lower(month_code), F.lit(",".join(MONTH_CODES)))
    return F.nullif(position, F.lit(0))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the calendar months between two dates, ignoring the day of month: December to January is 1."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
