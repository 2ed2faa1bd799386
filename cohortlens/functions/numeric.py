"""Column helpers for money, ratios and rounding.

Two rounding rules appear in the marts:

* SQL-style marts round the exact decimal value half away from zero. Money is
  kept as ``decimal`` until the single division, so the quotient is exact to
  18 places before it is rounded (``ratio_half_up``).
* Projection marts round a double the way Python's ``round`` does: to the
  nearest decimal of the double's exact binary value, exact ties to even
  (``round_half_even_exact``). This is computed JVM-side with an error-free
  product, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"

# Unicode white space stripped from both ends of codes and statuses: tab,
# line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space, the spaces U+2000 to U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space and the zero-width no-break space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing ASCII and no-break white space; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def to_money(c: str | Column) -> Column:
    """A double amount as ``decimal(12,2)``.

    Spark casts a double through its decimal text and rounds half up, so
    1.005 becomes 1.01 and 0.004 becomes 0.00. NULL stays NULL.
    """
    return col_of(c).cast(MONEY)


# Operands of exact quotients are cast to this type: 18 integer digits hold
# any count or amount here, and Spark then keeps 18 decimal places in the
# quotient, so rounding it to 2 or 4 places cannot land on the wrong side.
QUOTIENT_OPERAND = "decimal(20,2)"


def exact_quotient(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in decimal with 18 places, NULL when ``den`` is 0 or either is NULL."""
    return F.try_divide(col_of(num).cast(QUOTIENT_OPERAND), col_of(den).cast(QUOTIENT_OPERAND))


def ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` computed exactly in decimal and rounded half away from zero, as a double."""
    return F.round(exact_quotient(num, den), places).cast("double")


def count_decimal(c: str | Column) -> Column:
    """A bigint count as ``decimal(20,0)`` so that quotients stay exact."""
    return col_of(c).cast("decimal(20,0)")


def double_as_cents_decimal(c: str | Column) -> Column:
    """A double holding a 2-place value (such as a rounded LTV) as ``decimal(20,2)``."""
    return col_of(c).cast("decimal(20,2)")


_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles


def _split(c: Column) -> tuple[Column, Column]:
    t = c * F.lit(_SPLIT)
    hi = t - (t - c)
    return hi, c - hi


def round_half_even_exact(c: str | Column, places: int) -> Column:
    """Python's ``round(x, places)`` for a double column, on the JVM.

    ``p = x * 10**places`` is rounded once; Dekker's error-free product gives
    the exact remainder ``err`` so that ``x * 10**places == p + err``. Only
    when ``p`` sits exactly on a half does ``err`` decide the side; an exact
    tie rounds to even. The result is the nearest double to the rounded decimal.
    """
    x = col_of(c).cast("double")
    scale = float(10**places)
    s = F.lit(scale)
    p = x * s
    xh, xl = _split(x)
    sh, sl = _split(s)
    err = ((xh * sh - p) + xh * sl + xl * sh) + xl * sl
    f = F.floor(p).cast("double")
    frac = p - f
    up = f + F.lit(1.0)
    even = F.when(f % F.lit(2.0) == F.lit(0.0), f).otherwise(up)
    r = (
        F.when(frac > F.lit(0.5), up)
        .when(frac < F.lit(0.5), f)
        .when(err > F.lit(0.0), up)
        .when(err < F.lit(0.0), f)
        .otherwise(even)
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(r / s)
