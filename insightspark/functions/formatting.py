"""Column expressions that render numbers and dates as report text.

``one_decimal`` rounds the exact binary value of a double to one decimal,
so 0.35 (stored just below 0.35) prints as 0.3 and the exact tie 0.25 as
0.2 with ties-to-even.  Spark's ``format_string('%.1f')`` rounds the
shortest decimal form instead (0.35 -> 0.4), hence this expression: the
product ``x * 10`` is split into its rounded value and exact error with
Dekker's two-product, which decides the rounding direction exactly using
only double arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp splitting constant for doubles


def strip(col: Column) -> Column:
    """Text without surrounding white space of any script, such as no-break and ideographic spaces."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _rounded_tenths(a: Column, ties: str) -> Column:
    """Integer number of tenths nearest to a >= 0, deciding on the exact value."""
    p = a * F.lit(10.0)
    c = F.lit(_SPLIT) * a
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(10.0) - p) + lo * F.lit(10.0)
    fl = F.floor(p)
    s = ((p - fl) - F.lit(0.5)) + err
    if ties == "even":
        tie = F.when(F.pmod(fl, F.lit(2)) == 0, fl).otherwise(fl + 1)
    else:
        tie = fl + 1
    return F.when(s > 0, fl + 1).when(s < 0, fl).otherwise(tie)


def one_decimal(x: Column, ties: str = "even") -> Column:
    """Text of a double with exactly one decimal ('12.5', '-3.0').

    ``ties`` is 'even' (round half to even) or 'away' (half away from zero).
    Null stays null.
    """
    a = F.abs(x)
    k = _rounded_tenths(a, ties).cast("long")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    body = F.concat(F.floor(k / 10).cast("long").cast("string"), F.lit("."), F.pmod(k, F.lit(10)).cast("string"))
    return F.when(x.isNotNull(), F.concat(sign, body))


def signed_percent(x: Column, ties: str = "even") -> Column:
    """One-decimal percent with a leading '+' when positive: '+12.5%', '-3.0%'."""
    text = one_decimal(x, ties)
    return F.when(x.isNotNull(), F.concat(F.when(x > 0, F.lit("+")).otherwise(F.lit("")), text, F.lit("%")))
