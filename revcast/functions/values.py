"""Null, NaN and zero rules for measure columns, as Spark columns.

Spark keeps NULL and NaN apart: ``sum`` skips NULL but keeps NaN,
``greatest(NaN, 0)`` is NaN and ``coalesce`` keeps NaN. These helpers state
each rule once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def all_numbers(cols: Iterable[str | Column]) -> Column:
    """True when no value is NULL or NaN."""
    cols = list(cols)
    if all(isinstance(c, str) for c in cols):
        return F.expr(" AND ".join(f"({sql_ident(c)} IS NOT NULL AND NOT isnan({sql_ident(c)}))" for c in cols))
    return reduce(lambda a, b: a & b, [is_number(c) for c in cols])


def all_zero(cols: Iterable[str | Column]) -> Column:
    """True when every value equals 0 (-0.0 included); NULL and NaN are not 0."""
    cols = list(cols)
    if all(isinstance(c, str) for c in cols):
        return F.expr(" AND ".join(f"coalesce({sql_ident(c)} = 0.0D, false)" for c in cols))
    return reduce(lambda a, b: a & b, [F.coalesce(col(c) == 0.0, F.lit(False)) for c in cols])


def zero_if_missing(c: str | Column) -> Column:
    """NULL and NaN become 0."""
    return F.coalesce(F.nanvl(col(c), F.lit(0.0)), F.lit(0.0))


def clamp_at_zero(c: str | Column) -> Column:
    """Negative values become 0 (apply after NaN handling)."""
    return F.greatest(col(c), F.lit(0.0))


def strict_sum(c: str | Column) -> Column:
    """Aggregate: the sum, NULL when any input is NULL (NaN propagates)."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN count(1) = count({sql_ident(c)}) THEN sum({sql_ident(c)}) END")
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def total(cols: Sequence[str | Column]) -> Column:
    """Row-wise sum of columns, in order."""
    if all(isinstance(c, str) for c in cols):
        return total_sql(cols)
    return reduce(lambda a, b: a + b, [col(c) for c in cols])


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_double(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    text = repr(float(x))
    if "e" in text or "E" in text:
        return f"({text})"
    return f"({text}D)"


def linear_sql(weights: Sequence[float], names: Sequence[str]) -> str:
    terms = [f"{sql_double(w)} * {sql_ident(n)}" for w, n in zip(weights, names) if w != 0.0]
    return " + ".join(terms) if terms else "0.0D"


def linear_combination(weights: Sequence[float], cols: Sequence[str]) -> Column:
    """Row-wise ``sum(w_i * c_i)`` over named columns; exact-zero weights are left out.

    Built as SQL text, parsed once on the JVM: a long combination costs one
    call instead of one per operator.
    """
    return F.expr(linear_sql(weights, cols))


def total_sql(names: Sequence[str]) -> Column:
    """Row-wise sum of named columns, in order, as one parsed expression."""
    return F.expr(" + ".join(sql_ident(n) for n in names))


def safe_ratio(num: Column, den: Column, otherwise: float | None = 0.0) -> Column:
    """``num / den``, or ``otherwise`` where ``den`` is 0 or NULL."""
    fallback = F.lit(otherwise) if otherwise is not None else F.lit(None).cast("double")
    return F.when(F.coalesce(den != 0.0, F.lit(False)), num / den).otherwise(fallback)
