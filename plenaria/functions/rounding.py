"""Rates in hundredths, rounded exactly as Python's ``round(p / t, 2)``.

Python rounds the binary double nearest to ``p / t``, not the decimal
fraction, so neither Spark's ``round`` (half up) nor ``bround`` (half even)
agrees with it on exact ties such as 1/8 or 99/200.  Everything here stays in
integer arithmetic:

* ``k = (100 p) div t`` and ``r = (100 p) mod t``.  Without a tie
  (``2r != t``) the answer is ``k`` or ``k + 1`` as usual.
* On a tie the quotient is ``q = N / 200`` with ``N = 2k + 1``.  When ``25``
  divides ``N`` the double equals ``q`` and Python rounds half to even on
  the decimal digit.  Otherwise the double nearest to ``q`` is the double
  nearest to ``y = N / 25``, scaled by ``1/8``.  With ``2**e <= y <
  2**(e+1)`` that double is ``y * 2**(52-e)`` rounded to an integer, whose
  fractional part is ``(N * 2**(52-e) mod 25) / 25``; so the double lies
  above ``q``, and the rate rounds up, exactly when that residue is at least
  13.  The exponent is exact: with ``L`` the position of ``N``'s top bit,
  ``e`` is ``L - 4`` when ``16 N >= 25 * 2**L`` and ``L - 5`` otherwise.

The rule holds for any ``q < 2**50``, rates above 1 included (attendance can
exceed 1 when roll-call ids repeat).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Powers of two modulo 25, 2**j mod 25 for j = 0..19 (the cycle has length 20).
POW2_MOD25 = [pow(2, j, 25) for j in range(20)]


def _tie_rounds_up(k: Column) -> Column:
    n = k * 2 + 1
    top_bit = F.length(F.bin(n)) - 1
    e = top_bit - 4 - F.when(n * 16 < F.call_function("shiftleft", F.lit(25).cast("long"), top_bit), 1).otherwise(0)
    pow2 = F.element_at(F.array(*[F.lit(v) for v in POW2_MOD25]), F.pmod(F.lit(52) - e, F.lit(20)) + 1)
    n_mod = F.pmod(n, F.lit(25))
    return F.when(n_mod == 0, F.pmod(k, F.lit(2)) == 1).otherwise(F.pmod(n_mod * pow2, F.lit(25)) >= 13)


def rate_hundredths(num: Column | str, den: Column | str) -> Column:
    """``round(num / den, 2) * 100`` as a long; NULL when ``den`` is 0 or NULL."""
    p = (F.col(num) if isinstance(num, str) else num).cast("long")
    t = (F.col(den) if isinstance(den, str) else den).cast("long")
    safe_t = F.when(t > 0, t)
    a = p * 100
    r = F.pmod(a, safe_t)
    k = ((a - r) / safe_t).cast("long")
    up = F.when(r * 2 > safe_t, True).when(r * 2 < safe_t, False).otherwise(_tie_rounds_up(k))
    return F.when(safe_t.isNotNull(), k + F.when(up, 1).otherwise(0))


def rate(num: Column | str, den: Column | str) -> Column:
    """The rounded rate as a double (0.57, not 0.5700000000000001)."""
    return rate_hundredths(num, den) / F.lit(100.0)


def complement_rate(num: Column | str, den: Column | str) -> Column:
    """``round(1 - rate, 2)``: the complement of the rounded rate."""
    return (F.lit(100) - rate_hundredths(num, den)) / F.lit(100.0)


def js_whole_percent(num: Column | str, den: Column | str) -> Column:
    """Chart-style percentage ``floor(num / den * 100 + 0.5)`` in doubles.

    This rounds half up on the double, so 1/8 gives 13 where the rates above
    give 12; only the term totals of the bar chart use it.
    """
    p = (F.col(num) if isinstance(num, str) else num).cast("double")
    t = (F.col(den) if isinstance(den, str) else den).cast("double")
    return F.when(t > 0, F.floor(p / t * 100.0 + 0.5).cast("int"))
