"""Column expressions shared by every job.

All helpers return JVM-side Column expressions, so the plans that use them stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order status that every revenue, customer and delivery analysis keeps.
DELIVERED = "delivered"

_INT = "decimal(38,0)"
# Operands are widened to this before scaling: exact for money (2 places),
# coordinates (6 places) and integer sums up to 32 digits.
_WIDE = "decimal(38,6)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: Column | str = "order_status") -> Column:
    """True when the status is exactly 'delivered' (case and spaces matter)."""
    return col_of(status) == F.lit(DELIVERED)


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour days from ``earlier`` to ``later``, truncated toward zero.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval whose
    day field is exactly that count: 23 hours either way is 0, 168 hours early
    is -7.  ``datediff`` would instead count calendar-date boundaries.
    Null when either side is null.
    """
    return F.extract(F.lit("DAY"), col_of(later) - col_of(earlier))


def fractional_days(later: Column | str, earlier: Column | str) -> Column:
    """Days of 24 hours from ``earlier`` to ``later``, with fractions, as a double; null when either side is null."""
    between = col_of(later) - col_of(earlier)
    hours = F.extract(F.lit("DAY"), between) * 24 + F.extract(F.lit("HOUR"), between)
    seconds = (hours * 60 + F.extract(F.lit("MINUTE"), between)) * 60 + F.extract(F.lit("SECOND"), between)
    return seconds.cast("double") / 86_400


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month, kept as ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp, so truncate to a date and cast.
    """
    return F.trunc(col_of(ts), "month").cast("timestamp_ntz")


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int = 2,
    times: int = 1,
    denominator_scale: int = 0,
) -> Column:
    """``numerator * times / denominator`` rounded once, half away from zero.

    The division runs on unscaled integers with an explicit remainder test, so
    no intermediate rounding can carry a value across a half-way point, as
    dividing wide decimals or averaging doubles can.  ``denominator_scale`` is
    the number of fractional digits the denominator carries (2 for money, 0 for
    counts); the numerator may carry at most ``places + denominator_scale``.
    Null when either operand is null or the denominator is 0.
    Returns ``decimal(38, places)``.
    """
    # Widen first, so scaling an integer sum cannot overflow a long.
    num = col_of(numerator).cast(_WIDE)
    den = col_of(denominator).cast(_WIDE)
    # a = num * times * 10^(places + ds) and d = den * 10^ds are whole numbers,
    # and a / d is the wanted value times 10^places.
    a = (num * F.lit(times) * F.lit(10 ** (places + denominator_scale))).cast(_INT)
    d = F.nullif((den * F.lit(10**denominator_scale)).cast(_INT), F.lit(0).cast(_INT))
    # The remainder keeps the sign of a; a - rem is an exact multiple of d, so
    # the decimal division below is exact (it truncates a / d toward zero).
    rem = a % d
    q = ((a - rem) / d).cast(_INT)
    away = F.when(F.abs(rem) * 2 >= F.abs(d), F.signum(a) * F.signum(d)).otherwise(F.lit(0.0))
    rounded = q + away.cast(_INT)
    return (rounded / F.lit(10**places)).cast(f"decimal(38,{places})")


def rounded_mean(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Mean of whole numbers from their integer sum and count, rounded once."""
    return rounded_ratio(total, count, places=places)


def money_cents(amount: Column | str) -> Column:
    """A decimal(_, 2) amount as whole cents, exact."""
    return (col_of(amount) * F.lit(100)).cast(_INT)


def key_text(*parts: Column | str) -> Column:
    """Primary-key parts as text joined by '|', integers in decimal, null as an empty part."""
    return F.concat_ws("|", *[F.coalesce(col_of(p).cast("string"), F.lit("")) for p in parts])
