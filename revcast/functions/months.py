"""Month columns and month labels.

Wide tables carry one column per month named ``rev_YYYY_MM`` (the month may
have one or two digits). Columns are found by that pattern, whatever their
position, and ordered by date.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name pattern of a month column: ``rev_`` + four-digit year + ``_`` + month.
MONTH_COLUMN_PATTERN = re.compile(r"^rev_(\d{4})_(\d{1,2})$", re.IGNORECASE)


@dataclass(frozen=True)
class MonthColumn:
    """A month column of a wide table: its name and the month's first day."""

    name: str
    month: date

    @property
    def label(self) -> str:
        return month_label(self.month)


def month_label(d: date) -> str:
    """``date(2018, 1, 1)`` -> ``'rev_2018_01'``."""
    return f"rev_{d.year:04d}_{d.month:02d}"


def parse_month_name(name: str) -> date | None:
    """``'rev_2016_1'`` -> ``date(2016, 1, 1)``; None when the name is no month column."""
    match = MONTH_COLUMN_PATTERN.match(name)
    if not match:
        return None
    year, month = int(match.group(1)), int(match.group(2))
    if not 1 <= month <= 12:
        return None
    return date(year, month, 1)


def find_month_columns(columns: list[str]) -> list[MonthColumn]:
    """The month columns among ``columns``, ordered by date; repeats are an error."""
    found: dict[date, str] = {}
    for name in columns:
        month = parse_month_name(name)
        if month is None:
            continue
        if month in found:
            raise ValueError(f"columns {found[month]!r} and {name!r} name the same month")
        found[month] = name
    return [MonthColumn(found[m], m) for m in sorted(found)]


def add_months(d: date, k: int) -> date:
    index = d.year * 12 + (d.month - 1) + k
    return date(index // 12, index % 12 + 1, 1)


def month_range(start: date, count: int) -> list[date]:
    """``count`` consecutive month starts from ``start``."""
    return [add_months(start, i) for i in range(count)]


def horizon_months(history: list[MonthColumn], horizon: int) -> list[date]:
    """The ``horizon`` months that follow the last history month."""
    return month_range(add_months(history[-1].month, 1), horizon)


def month_label_column(month: Column) -> Column:
    """Spark column: month date -> ``rev_YYYY_MM`` label."""
    return F.date_format(month, "'rev_'yyyy_MM")


def month_start(day: Column) -> Column:
    """Spark column: first day of the month of a date."""
    return F.trunc(day, "MM")
