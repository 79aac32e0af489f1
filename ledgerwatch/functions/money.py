"""Money arithmetic that stays exact on Spark decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_money(x: Column | str) -> Column:
    """Round a double to 2 places the way the exact binary value rounds.

    ``format_number`` formats the exact binary value of the double with
    half-even on that value, so 2.675 (stored as 2.67499...) gives 2.67 and
    1.005 gives 1.00, which is what the producer's float rounding does.  The
    text is parsed back into the nearest double.  NULL stays NULL.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.call_function("format_number", c, F.lit("0.00")).cast("double")


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor of num / den for non-negative integral decimals, den > 0.

    Spark's decimal division keeps only six fraction digits at this width and
    rounds them half-up, which can carry a value just below an integer up to
    it; one multiplication checks and undoes that.
    """
    q0 = F.floor(num / den).cast(_WIDE)
    return F.when(q0 * den > num, q0 - F.lit(1)).otherwise(q0).cast(_WIDE)


def div_round_half_up(num: Column, den: Column, scale: int, result_type: str) -> Column:
    """num / den rounded half away from zero to ``scale`` places, exactly.

    Both inputs are decimals with at most two fraction digits.  The quotient
    is computed in integer units of 10**-scale, so there is no intermediate
    rounding.  Returns NULL when an input is NULL or den is 0.
    """
    n = (F.abs(num) * F.lit(100)).cast(_WIDE)
    d = (F.abs(den) * F.lit(100)).cast(_WIDE)
    two_d = d * F.lit(2)
    units = _floor_div(n * F.lit(2 * 10**scale) + d, two_d)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (units != 0), -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-scale))
    return F.when(den != 0, (signed * step).cast(result_type))


def balance_drain_ratio(old: Column | str, new: Column | str) -> Column:
    """Share of the opening balance a transaction removed, 4 places.

    0 when the opening balance is 0; otherwise (old - new) / old rounded half
    away from zero.  Not clamped, so inflows are negative.  NULL when old is
    NULL, or when old is non-zero and new is NULL.
    """
    o = F.col(old) if isinstance(old, str) else old
    n = F.col(new) if isinstance(new, str) else new
    ratio = div_round_half_up(o - n, o, 4, "decimal(24,4)")
    return F.when(o == 0, F.lit(Decimal("0.0000")).cast("decimal(24,4)")).otherwise(ratio)
