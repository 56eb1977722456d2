"""Series assembly: one row per series with its months as columns.

A series is a distinct key tuple, compared exactly (case and spaces matter,
NULL equals NULL, as ``groupBy`` does). Rows that share a key are summed month
by month; a merged month is NULL when any merged row is NULL there, else NaN
when any is NaN.

The merge is one partially aggregated shuffle on the key: map-side combine
collapses a hot key before it leaves its task, so a key holding a large share
of the rows costs no more than its number of input partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.functions import values as V
from revcast.functions.months import MonthColumn


@dataclass(frozen=True)
class SeriesPanel:
    """A frame of series: key columns, one double column per month, in date order."""

    frame: DataFrame
    keys: tuple[str, ...]
    months: tuple[MonthColumn, ...]

    @property
    def month_cols(self) -> list[str]:
        return [m.name for m in self.months]

    @property
    def month_dates(self) -> list[date]:
        return [m.month for m in self.months]

    def with_frame(self, frame: DataFrame) -> "SeriesPanel":
        return replace(self, frame=frame)

    def vector(self) -> Column:
        """The months as one ``array<double>`` in month order."""
        return F.array(*[F.col(c) for c in self.month_cols])

    def valid(self) -> Column:
        """True when no month is NULL or NaN."""
        return V.all_numbers(self.month_cols)

    def all_zero(self) -> Column:
        return V.all_zero(self.month_cols)

    def slice_months(self, start: int, stop: int | None = None) -> "SeriesPanel":
        months = self.months[start:stop]
        return SeriesPanel(self.frame, self.keys, months)


def merge_series(history: DataFrame, keys, months: list[MonthColumn],
                 extra_aggs: list[Column] = (), count_rows: str | None = "source_rows") -> SeriesPanel:
    """Sum rows that share a key, month by month (NULL-strict, see module doc)."""
    keys = tuple(keys)
    aggs = [V.strict_sum(m.name).alias(m.name) for m in months]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(count_rows))
    aggs.extend(extra_aggs)
    frame = history.groupBy(*keys).agg(*aggs)
    return SeriesPanel(frame, keys, tuple(months))


def series_arrays(panel: SeriesPanel) -> DataFrame:
    """Keys, ``y`` (months in order) and the number of merged rows."""
    return panel.frame.select(*panel.keys, panel.vector().alias("y"), "source_rows")


def zero_series(panel: SeriesPanel) -> DataFrame:
    """Keys of series whose every month is 0; NULL and NaN months are not 0."""
    return panel.frame.where(panel.all_zero()).select(*panel.keys)


def first_n_series(panel: SeriesPanel, n: int = 1) -> DataFrame:
    """The first ``n`` series in ascending key order (NULLs first), with ``y``.

    A top-k: Spark keeps the best n per task and merges them, no full sort.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    ordered = [F.col(k).asc_nulls_first() for k in panel.keys]
    return panel.frame.orderBy(*ordered).limit(n).select(*panel.keys, panel.vector().alias("y"))


def holdout_split(panel: SeriesPanel, test_months: int = 3) -> DataFrame:
    """Keys, ``train`` (all but the last ``test_months``) and ``test`` arrays."""
    n = len(panel.months)
    if not 0 < test_months < n:
        raise ValueError(f"test_months must lie between 1 and {n - 1}")
    train = [F.col(c) for c in panel.month_cols[: n - test_months]]
    test = [F.col(c) for c in panel.month_cols[n - test_months:]]
    return panel.frame.select(*panel.keys, F.array(*train).alias("train"), F.array(*test).alias("test"))


def _sql_value(v) -> str:
    if isinstance(v, date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return v
    raise TypeError("long_rows takes dates or SQL text when building SQL")


def long_rows(frame: DataFrame, keep: list[str], items: list[tuple[date | Column | str, Column | str]],
              month_name: str = "month", value_name: str = "value",
              extra: dict[str, list[Column | str]] | None = None) -> DataFrame:
    """One output row per (input row, item): ``keep`` columns, month and value.

    ``items`` pairs a month (a date, a column or SQL text) with a value (a
    column or SQL text). ``extra`` adds more per-item columns, one per item.
    The rows come from a generator inside the same stage; nothing is
    shuffled. When every part is SQL text (or a date) the generator is built
    as one parsed expression.
    """
    extra = extra or {}
    parts = [m for m, _ in items] + [v for _, v in items] + [c for cols in extra.values() for c in cols]
    if all(isinstance(p, (str, date)) for p in parts):
        structs = []
        for i, (month, value) in enumerate(items):
            fields = [f"'{month_name}', {_sql_value(month)}", f"'{value_name}', CAST({value} AS DOUBLE)"]
            fields += [f"'{name}', {cols[i]}" for name, cols in extra.items()]
            structs.append("named_struct(" + ", ".join(fields) + ")")
        return frame.selectExpr(*[f"`{k}`" for k in keep], "inline(array(" + ", ".join(structs) + "))")
    structs = []
    for i, (month, value) in enumerate(items):
        m = F.lit(month) if isinstance(month, date) else (F.expr(month) if isinstance(month, str) else month)
        v = F.expr(value) if isinstance(value, str) else value
        fields = [m.alias(month_name), v.cast("double").alias(value_name)]
        for name, cols in extra.items():
            c = cols[i]
            fields.append((F.expr(c) if isinstance(c, str) else c).alias(name))
        structs.append(F.struct(*fields))
    return frame.select(*keep, F.inline(F.array(*structs)))
