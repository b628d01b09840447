"""Rounding of doubles as the reports print them.

``round_half_even`` rounds the exact binary value of a double: a value is a tie
only when it lies exactly half-way, and ties go to the even digit.  Spark's own
``round``/``bround`` round the shortest decimal text instead (2.675 -> 2.68
although the double is 2.67499999...), and scaling first (``x * 100``) can
create ties that are not there.  The product ``x * 10^d`` is therefore
computed with its exact rounding error (Dekker's two-product), which decides
the direction whenever the floating product lands on a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^27 + 1, the splitting constant of Dekker's algorithm for doubles.
_SPLITTER = 134217729.0


def _zero_sign(x: Column) -> Column:
    """Turn -0.0 into 0.0 so that printed and hashed values agree."""
    return F.when(x == 0.0, F.lit(0.0)).otherwise(x)


def round_half_even(col: Column | str, digits: int) -> Column:
    """Correctly rounded ``col`` to ``digits`` decimals, exact halves to even."""
    x = F.col(col) if isinstance(col, str) else col
    x = x.cast("double")
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    a = x * F.lit(_SPLITTER)
    hi = a - (a - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    nearest = F.rint(p)
    is_half = F.abs(p - nearest) == F.lit(0.5)
    whole = (F.when(is_half & (err > 0), p + F.lit(0.5))
             .when(is_half & (err < 0), p - F.lit(0.5))
             .otherwise(nearest))
    rounded = F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x) \
        .otherwise(whole / F.lit(scale))
    return _zero_sign(rounded)


def round_half_up(col: Column | str, digits: int = 0) -> Column:
    """Round halves towards +infinity, as a browser's ``Math.round`` does."""
    x = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return _zero_sign(F.floor(x.cast("double") * F.lit(scale) + F.lit(0.5)).cast("double")
                      / F.lit(scale))


def half_even_sql(expr: str, digits: int) -> str:
    """The same rounding as ``round_half_even`` written as DuckDB SQL text."""
    s = f"{float(10 ** digits)!r}"
    x = f"CAST(({expr}) AS DOUBLE)"
    p = f"({x} * {s})"
    hi = f"(({x} * {_SPLITTER!r}) - (({x} * {_SPLITTER!r}) - {x}))"
    err = f"(({hi} * {s} - {p}) + ({x} - {hi}) * {s})"
    near = f"round_even({p}, 0)"
    whole = (f"CASE WHEN abs({p} - {near}) = 0.5 AND {err} > 0 THEN {p} + 0.5 "
             f"WHEN abs({p} - {near}) = 0.5 AND {err} < 0 THEN {p} - 0.5 ELSE {near} END")
    return f"(({whole}) / {s} + 0.0)"
