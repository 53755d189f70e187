"""Tail probabilities of Student's t distribution, computed with the incomplete beta function."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, log, log1p, sequence, sqrt, when

from demandlens.functions.binding import let

_FRACTION_TERMS = 300
_GAMMA_SHIFT = 20


def _log_beta_half(a: Column) -> Column:
    """Compute ln B(a, 1/2) from the asymptotic series of Gamma(z + 1/2) / Gamma(z), with z shifted up for accuracy."""
    z = a + _GAMMA_SHIFT
    log_ratio = (
        log(z) / 2
        - 1 / (8 * z)
        + 1 / (192 * z**3)
        - 1 / (640 * z**5)
        + 17 / (14336 * z**7)
    )
    steps = sequence(lit(0), lit(_GAMMA_SHIFT - 1))
    return math.log(math.pi) / 2 - aggregate(
        steps, log_ratio, lambda acc, k: acc - log1p(0.5 / (a + k))
    )


def _beta_fraction(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the incomplete beta continued fraction by backward recurrence (Abramowitz and Stegun, 26.5.8)."""

    def prepend_terms(tail: Column, m: Column) -> Column:
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        return 1 + odd * tail / (tail + even)

    return aggregate(sequence(lit(_FRACTION_TERMS), lit(0)), lit(1.0), prepend_terms)


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of the statistic `t`. The degrees of freedom may be fractional."""
    a, b = degrees_of_freedom / 2, lit(0.5)

    def compute_p_value(odds: Column) -> Column:
        x, one_minus_x = 1 / (1 + odds), odds / (1 + odds)
        prefactor = exp(-a * log1p(odds) - _log_beta_half(a)) * sqrt(one_minus_x)
        in_tail = x < (a + 1) / (a + b + 2)
        return when(in_tail, prefactor / (a * _beta_fraction(x, a, b))).otherwise(
            1 - prefactor / (b * _beta_fraction(one_minus_x, b, a))
        )

    return let(t * t / degrees_of_freedom, compute_p_value)
