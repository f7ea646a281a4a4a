"""Numeric conversions and the guarded Pearson correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Measures keep six decimal places; the source declares numeric columns with
# no scale, so fractions such as 2.5 must survive staging.
DECIMAL_MEASURE = DecimalType(24, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_measure_decimal(col: Column | str) -> Column:
    """Parse text or a number into ``decimal(24,6)``; anything unparsable is NULL.

    Uses ``try_cast`` so markers such as ``N/A`` or ``..`` become NULL instead
    of failing the job under ANSI mode.
    """
    return _col(col).try_cast(DECIMAL_MEASURE)


def round_to_long(col: Column | str) -> Column:
    """Round half away from zero to a whole number and store it as ``bigint``."""
    return F.round(_col(col), 0).cast("bigint")


def guarded_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate over rows where both values are present.

    NULL when fewer than two such rows exist or when either value is constant
    over them. The constant check uses exact ``min < max`` rather than the
    computed variance, because merging partial moments across partitions
    leaves rounding residue that would turn a constant column into a spurious
    coefficient. ``try_divide`` keeps ANSI mode from raising on a zero
    denominator.
    """
    xd = _col(x).cast("double")
    yd = _col(y).cast("double")
    both = xd.isNotNull() & yd.isNotNull()
    xb = F.when(both, xd)
    yb = F.when(both, yd)
    varies = (F.min(xb) < F.max(xb)) & (F.min(yb) < F.max(yb)) & (F.count(xb) >= 2)
    sxy = F.regr_sxy(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    value = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Clamp rounding residue so coefficients stay inside [-1, 1].
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))
