"""Strict ISO date parsing and business-month calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.functions.numeric import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FRIDAY = 4


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date string, returning null for anything else.

    A plain cast would also accept padding, one-digit months and a trailing time.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, regardless of the session time zone."""
    return as_column(date).cast("string")


def last_weekday(date: ColumnOrName) -> Column:
    """Return the last weekday (Monday to Friday) of the date's calendar month."""
    month_end = F.last_day(date)
    return F.date_sub(month_end, F.greatest(F.weekday(month_end) - _FRIDAY, F.lit(0)))


def business_month_end(date: ColumnOrName) -> Column:
    """Return the end date of the business month that a date belongs to.

    This is the month's last weekday, even if it is a holiday. A weekend session after that
    month-end close rolls forward to the next month.
    """
    weekday = F.when(F.weekday(date) > _FRIDAY, F.next_day(date, "Mon")).otherwise(
        as_column(date)
    )
    return last_weekday(weekday)


def month_number(date: ColumnOrName) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)
