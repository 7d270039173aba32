"""Exact ratios, rounding and number formats shared by the reports.

Reports round ratios "to n decimals, halves away from zero".  Rounding a
floating-point quotient can land on the wrong side of a half (29.415 is
stored as 29.41499999...), so ratios of counts and money are rounded with
exact decimal integer division instead and only the final value becomes a
double.  Everything here is a built-in Column expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,4)"


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: "Column | str", denominator: "Column | str", digits: int,
                  times: int = 100) -> Column:
    """``numerator * times / denominator`` rounded half away from zero, as a double.

    Inputs must be exact (integers or decimals with at most 4 decimals).  The
    result is NULL when the denominator is 0 or either side is NULL.
    """
    num = _col(numerator).cast(_EXACT) * F.lit(times * 10 ** digits)
    den = _col(denominator).cast(_EXACT)
    halves = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((num < 0) != (den < 0), -halves).otherwise(halves)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10 ** digits)))


def round_half_away(x: "Column | str", digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Spark's ``round`` rounds the shortest decimal form of the double half up,
    which is the away-from-zero rule for both signs.
    """
    return F.round(_col(x), digits) + F.lit(0.0)


def thousands(x: "Column | str") -> Column:
    """Whole number with a comma every three digits: ``1,234,567`` or ``-1,234``.

    ``x`` should be exact (decimal); halves round away from zero before the
    text is made, because ``format_number`` alone rounds halves to even.
    """
    return F.format_number(F.round(_col(x).cast("decimal(38,2)"), 0), 0)


def percent_text(x: "Column | str") -> Column:
    """A percentage already rounded to 2 decimals, printed with both decimals and ``%``."""
    x = _col(x)
    return F.when(x.isNotNull(), F.concat(F.format_string("%.2f", x), F.lit("%")))


def plain_text(x: "Column | str") -> Column:
    """A value rounded to 2 decimals, printed without trailing zeros or a trailing point.

    ``29.41``, ``5``, ``0.5`` and ``0``.
    """
    x = _col(x)
    fixed = F.format_string("%.2f", x)
    return F.when(x.isNotNull(),
                  F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", ""))
