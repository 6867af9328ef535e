"""Calendar arithmetic on DATE columns, independent of the session time zone."""

from __future__ import annotations

DAYS_PER_YEAR = 365.2425


def date_key(date: str) -> str:
    """Return the date as a yyyyMMdd integer."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def month_start(date: str) -> str:
    """Return the first day of the date's month."""
    return f"trunc({date}, 'MM')"


def month_label(date: str) -> str:
    """Format the date as `yyyy-MM`."""
    return f"substring_index(CAST({date} AS STRING), '-', 2)"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Return the number of calendar months from `start_date` to `end_date`, ignoring the day of the month."""
    return f"((year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date}))"


def subtract_years(date: str, years: int) -> str:
    """Subtract `years` calendar years from the date; 29 February becomes the 28th in a non-leap year."""
    return f"add_months({date}, {-12 * years})"
