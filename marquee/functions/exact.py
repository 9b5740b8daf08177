"""Exact means and rounding.

Ratings carry one decimal, so they are summed as integer tenths and means
are rounded from the exact ratio instead of from a binary float: in doubles
(8.1 + 8.2) / 2 is 8.149999..., which rounds half-up to 8.1 although the
exact mean 8.15 rounds to 8.2.

Two rounding rules are used: ``half_up`` (ties away from zero) and
``half_even`` (ties to the even neighbour).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"
HALF_EVEN = "half_even"

# A mean of means is held as decimal(38,18); a ratio within this distance of
# a tie (x.5) counts as the tie.  The decimal error is at most 1e-18, and a
# true non-tie this close would need denominators beyond 1e14.
_TIE_TOLERANCE = "0.000000000000001"


def tenths(col: Column) -> Column:
    """A one-decimal double (8.3) as integer tenths (83)."""
    return F.round(col * 10).try_cast("bigint")


def from_tenths(col: Column) -> Column:
    """Integer tenths back to a one-decimal double."""
    return (col / F.lit(10.0)).cast("double")


def _check_mode(mode: str) -> None:
    if mode not in (HALF_UP, HALF_EVEN):
        raise ValueError(f"unknown rounding mode {mode!r}")


def round_ratio(num: Column, den: Column, mode: str) -> Column:
    """num / den rounded to a whole number, for integer num and den > 0.

    Integer arithmetic only, so the result is exact for any bigint inputs.
    NULL when num is NULL or den is NULL or 0.
    """
    _check_mode(mode)
    num = num.cast("bigint")
    den = F.when(den > 0, den.cast("bigint"))
    mag = F.abs(num)
    rest = F.pmod(mag, den)
    # (mag - rest) is a multiple of den, so the decimal quotient is exact.
    whole = ((mag - rest).cast("decimal(20,0)") / den.cast("decimal(20,0)")).cast("bigint")
    rest2 = rest * 2
    if mode == HALF_UP:
        up = rest2 >= den
    else:
        up = (rest2 > den) | ((rest2 == den) & (F.pmod(whole, F.lit(2)) == 1))
    rounded = whole + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.signum(num).cast("bigint") * rounded


def mean_tenths(total: Column, count: Column, mode: str) -> Column:
    """Mean of integer tenths rounded to one decimal, as a double."""
    return from_tenths(round_ratio(total, count, mode))


def weighted_by_log10(total: Column, count: Column, weight: Column, mode: str) -> Column:
    """(total / count) tenths times log10(weight), rounded to one decimal, as a double.

    Only a power of ten has a rational logarithm, so only there the product can be a
    tie; it is rounded from whole numbers.  ``weight`` is a positive whole number.
    """
    _check_mode(mode)
    digits = weight.cast("string")
    exact = round_ratio(total * (F.length(digits) - 1), count, mode)
    near = (F.round if mode == HALF_UP else F.bround)(total / (count * 10.0) * F.log10(weight), 1)
    return F.when(digits.rlike("^10*$"), from_tenths(exact)).otherwise(near)


def exact_ratio(num: Column, den: Column) -> Column:
    """num / den as decimal(38,18): the per-group mean kept for a mean of means."""
    return num.cast("decimal(20,0)") / den.cast("decimal(20,0)")


def round_decimal(value: Column, mode: str) -> Column:
    """A decimal rounded to a whole number, treating near-ties as ties.

    Used for means of means, where the inner means are decimal(38,18)
    approximations of exact fractions.
    """
    _check_mode(mode)
    mag = F.abs(value)
    whole = F.floor(mag).cast("bigint")
    frac = mag - whole
    half = F.lit(0.5).cast("decimal(38,18)")
    tol = F.lit(_TIE_TOLERANCE).cast("decimal(38,18)")
    above = frac > half + tol
    tie = F.abs(frac - half) <= tol
    if mode == HALF_UP:
        up = above | tie
    else:
        up = above | (tie & (F.pmod(whole, F.lit(2)) == 1))
    rounded = whole + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.signum(value).cast("bigint") * rounded


def mean_of_means_tenths(inner_sum: Column, inner_count: Column, mode: str):
    """Aggregate pieces for a mean of per-group means, exactly rounded.

    Returns ``(inner, finish)``: ``inner`` is the per-group mean (in tenths)
    to compute before the outer ``groupBy``; ``finish(sum_col, count_col)``
    turns the outer sum and count of those means into the rounded double.
    """
    inner = exact_ratio(inner_sum, inner_count)

    def finish(outer_sum: Column, outer_count: Column) -> Column:
        mean = outer_sum / outer_count.cast("decimal(20,0)")
        return F.when(outer_count > 0, from_tenths(round_decimal(mean, mode)))

    return inner, finish
