"""SQL expressions for month labels and the fiscal calendar."""

from dealmart.config import FISCAL_YEAR_FIRST_MONTH


def month_label(day: str) -> str:
    """Format a date as `YYYY-MM`."""
    return f"substr(CAST({day} AS STRING), 1, 7)"


def month_number(day: str) -> str:
    """Return the number of months since year 0, for month arithmetic."""
    return f"(year({day}) * 12 + month({day}) - 1)"


def format_month_number(month_index: str) -> str:
    """Format a `month_number` result as `YYYY-MM`."""
    return f"format_string('%04d-%02d', ({month_index}) DIV 12, pmod({month_index}, 12) + 1)"


def fiscal_start_year(day: str) -> str:
    """Return the calendar year in which the date's fiscal year starts."""
    return f"(year({day}) - IF(month({day}) < {FISCAL_YEAR_FIRST_MONTH}, 1, 0))"


def fiscal_year(day: str) -> str:
    """Return the date's fiscal year label, such as `FY2025-26` or `FY1999-00`."""
    start_year = fiscal_start_year(day)
    end_year_suffix = f"lpad(CAST(pmod({start_year} + 1, 100) AS STRING), 2, '0')"
    return f"concat('FY', CAST({start_year} AS STRING), '-', {end_year_suffix})"


def fiscal_month(day: str) -> str:
    """Return the month of the fiscal year, from 1 to 12."""
    return f"(pmod(month({day}) - {FISCAL_YEAR_FIRST_MONTH}, 12) + 1)"
