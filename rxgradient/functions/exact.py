"""Deterministic means and rounding, independent of summation order.

Rates have two decimal places, so their means often fall on rounding ties. With floating-point sums
the result would depend on partitioning, so these expressions resolve ties in integer arithmetic.
"""

# Wide enough for any realistic measurement, with headroom so sums and rounded means don't overflow.
MEASUREMENT_TYPE = "DECIMAL(29, 14)"


def whole(value: str) -> str:
    """Cast an integer to a decimal type that can be multiplied without overflow."""
    return f"CAST({value} AS DECIMAL(19, 0))"


def to_hundredths(value: str) -> str:
    """Convert a double with two decimal places to an integer number of hundredths."""
    return f"CAST(rint({value} * 100) AS BIGINT)"


def divide_half_away(numerator: str, denominator: str, digits: int) -> str:
    """Divide exactly, rounding half away from zero. Return null if the quotient is undefined."""
    return _divide_rounded(numerator, denominator, digits, ties_to_even=False)


def divide_half_even(numerator: str, denominator: str, digits: int) -> str:
    """Divide exactly, rounding half to even. Return null if the quotient is undefined."""
    return _divide_rounded(numerator, denominator, digits, ties_to_even=True)


def rate_per_thousand(count: str, size: str) -> str:
    """Compute ``1000 * count / size`` for integers, rounded half away from zero to 2 decimals.

    This runs once per fact row, so it uses BIGINT arithmetic unless that could overflow.
    """
    fits_bigint = f"{count} BETWEEN -{10**13} AND {10**13} AND {size} BETWEEN -{10**18} AND {10**18}"
    bigint_rate = divide_half_away(f"({count} * 1000L)", size, 2)
    decimal_rate = divide_half_away(f"({whole(count)} * 1000)", whole(size), 2)
    return f"IF({fits_bigint}, {bigint_rate}, {decimal_rate})"


def _divide_rounded(
    numerator: str, denominator: str, digits: int, ties_to_even: bool
) -> str:
    divisor = f"abs({denominator})"
    half_up_numerator = f"({2 * 10**digits} * abs({numerator}) + {divisor})"
    scaled_quotient = f"{half_up_numerator} DIV (2 * {divisor})"
    if ties_to_even:
        scaled_quotient += (
            f" - IF({half_up_numerator} % (4 * {divisor}) = 2 * {divisor}, 1, 0)"
        )
    sign = f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return f"CASE WHEN {denominator} != 0 THEN {sign} * ({scaled_quotient}) / {10**digits}D END"


def mean_rate_fraction(rate: str) -> tuple[str, str]:
    """Return numerator and denominator aggregates for the exact mean of two-decimal values."""
    return whole(f"sum({to_hundredths(rate)})"), whole(f"100 * count({rate})")


def mean_rate(rate: str) -> str:
    """Aggregate two-decimal values to the double nearest their mean, so equal means compare equal."""
    return f"try_divide(sum({to_hundredths(rate)}), 100D * count({rate}))"


def quantize(value: str, bits: int) -> str:
    """Round a double to a multiple of ``2 ** -bits``, so that sums of moderate size are exact."""
    return (
        f"IF(abs({value}) < {2**52}D, rint({value} * {2**bits}D) / {2**bits}D, {value})"
    )


def deterministic_mean(value: str) -> str:
    """Aggregate doubles to a mean that does not depend on row order.

    High-order and low-order bits are summed separately, so both sums have headroom to stay exact.
    """
    high_part = quantize(value, 20)
    low_part = quantize(f"({value} - {high_part})", 52)
    return f"try_divide(sum({high_part}) + sum({low_part}), count({value}))"


def round_near_ties_even(value: str, digits: int, tolerance: float = 1e-9) -> str:
    """Round a double half to even, treating values within ``tolerance`` of a tie as exact ties."""
    scaled = f"({value} * {10**digits}D)"
    nearest_tie = f"(rint({scaled} - 0.5D) + 0.5D)"
    snapped = f"IF(abs({scaled} - {nearest_tie}) <= {tolerance * 10**digits!r}D, {nearest_tie}, {scaled})"
    return f"(rint({snapped}) / {10**digits}D + 0D)"
