"""Numeric column helpers that never fail on dirty input (ANSI mode raises on bad casts)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """Text read as a number: surrounding white space of any kind ignored, all else ('NA', '', '-',
    'NaN', 'Infinity', '12d') becomes NULL instead of raising. '12.0' reads as 12 and ' 7' as 7.

    Most cells are plain numbers, which a cast reads at once. Only what the cast refuses, or might have
    read too freely ('12d', '0x1p3', 'Infinity'), is checked with regular expressions."""
    raw = _col(c).cast("string")
    number = raw.try_cast("double")
    letters = reduce(or_, (raw.contains(x) for x in "dDfFxX"))
    text = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    checked = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast("double")
    return F.when((F.abs(number) < float("inf")) & ~letters, number).when(~raw.isin("NA", ""), checked)


# Decimal type used for exact sums: 28 integer digits, 10 decimals.
EXACT_DECIMAL = "decimal(38,10)"


def _exact(col: Column) -> Column:
    """The decimal form of a double, NULL where it would lose digits."""
    dec = col.try_cast(EXACT_DECIMAL)
    return F.when(dec.cast("double") == col, dec)


def exact_sum(c, digits: int | None = None) -> Column:
    """Sum of a double column accumulated as a decimal, returned as a double (rounded half away
    from zero to ``digits`` decimals first, when given).

    Decimal addition is associative, so the total does not depend on how rows are split over
    partitions or in which order partial sums merge; money in cents adds exactly. When a value
    has no such decimal form (NaN, infinity, beyond 1e28, finer than 1e-10) or the total overflows, the plain double
    sum is returned instead, so dirty values never fail the job.
    """
    col = _col(c)
    dec = _exact(col)
    total = F.try_sum(dec)
    if digits is not None:
        total = F.round(total, digits)
    fallback = F.sum(col) if digits is None else F.round(F.sum(col), digits)
    unrepresentable = F.count_if(col.isNotNull() & dec.isNull()) > 0
    overflowed = total.isNull() & (F.count(col) > 0)
    return F.when(unrepresentable | overflowed, fallback).otherwise(total.cast("double"))


def exact_sum_over(c, window) -> Column:
    """``exact_sum`` as a window aggregate over ``window``."""
    col = _col(c)
    dec = _exact(col)
    total = F.try_sum(dec).over(window)
    unrepresentable = F.count_if(col.isNotNull() & dec.isNull()).over(window) > 0
    overflowed = total.isNull() & (F.count(col).over(window) > 0)
    return F.when(unrepresentable | overflowed, F.sum(col).over(window)).otherwise(total.cast("double"))


def exact_sum_state(c, prefix: str) -> list[Column]:
    """The three partial aggregates behind ``exact_sum`` (decimal total, double total, count of
    values without a decimal form), for sums that are merged again later, such as per-zone
    totals rolled up per borough or running totals kept in streaming state."""
    col = _col(c)
    dec = _exact(col)
    return [F.try_sum(dec).alias(f"{prefix}_dec"), F.sum(col).alias(f"{prefix}_dbl"),
            F.count_if(col.isNotNull() & dec.isNull()).alias(f"{prefix}_bad")]


def merge_exact_sum_state(prefix: str) -> list[Column]:
    """Aggregates that merge ``exact_sum_state`` columns over further rows."""
    return [F.try_sum(f"{prefix}_dec").alias(f"{prefix}_dec"), F.sum(f"{prefix}_dbl").alias(f"{prefix}_dbl"),
            F.sum(f"{prefix}_bad").alias(f"{prefix}_bad")]


def finish_exact_sum(prefix: str) -> Column:
    """The double result of merged ``exact_sum_state`` columns."""
    dec, dbl, bad = F.col(f"{prefix}_dec"), F.col(f"{prefix}_dbl"), F.col(f"{prefix}_bad")
    return F.when((bad > 0) | (dec.isNull() & dbl.isNotNull()), dbl).otherwise(dec.cast("double"))


def round_half_up(c, digits: int = 2) -> Column:
    """Round half away from zero on the decimal value, so 2.675 rounds to 2.68 and not 2.67.
    Values without a decimal form (NaN, infinity, huge) are rounded as doubles instead."""
    col = _col(c)
    return F.coalesce(F.round(col.try_cast("decimal(38,12)"), digits).cast("double"), F.round(col, digits))
