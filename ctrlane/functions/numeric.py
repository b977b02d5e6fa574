"""Null-safe numeric Column expressions.

Spark keeps NaN and null apart (NaN compares greater than every number and
``coalesce`` does not replace it), so inputs are normalised with
:func:`nan_to_null` or :func:`finite_or_null` before statistics.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# NumPy kernels here run inside Arrow UDFs on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    c = _c(x)
    return F.when(~F.isnan(c), c)


def is_finite(x: Column | str) -> Column:
    """True for a non-null, non-NaN, finite value; false otherwise (never null)."""
    c = _c(x)
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def finite_or_null(x: Column | str) -> Column:
    c = _c(x).cast("double")
    return F.when(is_finite(c), c)


def clip(x: Column | str, lo=None, hi=None) -> Column:
    """Clip to optional bounds; null stays null (unlike ``greatest``/``least``)."""
    c = _c(x)
    out = c
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(out < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(out > hi_c, hi_c).otherwise(out)
    return out


def sanitize(x: Column | str, bound: float | None = 1e6, mode: str = "zero") -> Column:
    """Make a numeric column model-safe.

    ``zero``: null, NaN and infinities become 0, the rest is clipped to ±bound.
    ``inf_to_null``: infinities become null (NaN too); other values unchanged.
    ``cap``: null and NaN become 0, infinities become ±bound.
    """
    c = _c(x).cast("double")
    if mode == "inf_to_null":
        return F.when(is_finite(c), c)
    if mode == "cap":
        inf = F.lit(float("inf"))
        return (F.when(c.isNull() | F.isnan(c), F.lit(0.0)).when(c == inf, F.lit(bound))
                .when(c == -inf, F.lit(-bound)).otherwise(c))
    safe = F.when(is_finite(c), c).otherwise(F.lit(0.0))
    return clip(safe, -bound, bound) if bound is not None else safe


#: A decimal number; the cast alone would also take hexadecimal ones and type suffixes ("5f").
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(x: Column | str) -> Column:
    """Text read as a decimal number after trimming; blank or bad text is null."""
    text = F.trim(_c(x).cast("string"))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def shifted_log1p(x: Column | str, col_min: Column | float | None) -> Column:
    """``ln(1 + x + s)``, ``s = -min`` when ``min < 0`` else 0."""
    c = nan_to_null(_c(x).cast("double"))
    m = col_min if isinstance(col_min, Column) else F.lit(col_min).cast("double")
    s = F.when(m < 0, -m).otherwise(F.lit(0.0))
    return F.log1p(c + F.coalesce(s, F.lit(0.0)))


def signed_log1p(x: Column | str) -> Column:
    """``sign(x)·ln(1 + |x|)``; infinities keep their sign."""
    c = nan_to_null(_c(x).cast("double"))
    return F.signum(c) * F.log1p(F.abs(c))


def clamped_log1p(x: Column | str, shift: Column | float) -> Column:
    """``ln(1 + max(x + shift, 0))``; -inf maps to 0, null stays null."""
    c = nan_to_null(_c(x).cast("double"))
    t = shift if isinstance(shift, Column) else F.lit(shift).cast("double")
    v = c + t
    return F.log1p(F.when(v < 0, F.lit(0.0)).otherwise(v))


def default_shift(col_min: Column) -> Column:
    """Shift for :func:`clamped_log1p`: ``-min + 1e-9`` when ``min < 0``, else 0."""
    return F.when(col_min < 0, -col_min + F.lit(1e-9)).otherwise(F.lit(0.0))


def logit(p: Column | str, eps: float = 1e-6) -> Column:
    q = clip(_c(p), eps, 1 - eps)
    return F.log(q / (F.lit(1.0) - q))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clean_probability(p: Column | str, eps: float = 1e-6) -> Column:
    """NaN or null becomes 0.5, then the value is clipped to [eps, 1 - eps]."""
    c = _c(p).cast("double")
    filled = F.when(c.isNull() | F.isnan(c), F.lit(0.5)).otherwise(c)
    return clip(filled, eps, 1 - eps)


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the inverse standard
# normal CDF: central region numerator a0..a7 and denominator b1..b7, then the
# tail region numerators c0..c7 / d1..d7 (r <= 5) and e0..e7 / f1..f7 (r > 5).
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    out = F.lit(coeffs[-1])
    for k in reversed(coeffs[:-1]):
        out = out * x + F.lit(k)
    return out


def inverse_normal_cdf(p: Column) -> Column:
    """Inverse standard normal CDF of ``p`` in (0, 1) as a JVM-side expression."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    tail_p = F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= F.lit(5.0), near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(signed_tail)


TWO_PI = 2.0 * math.pi


def cyclic(x: Column, period: int) -> tuple[Column, Column]:
    angle = F.lit(TWO_PI) * F.pmod(x, F.lit(float(period))) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def _poly_np(coeffs, x):
    out = np.full_like(x, coeffs[-1])
    for k in reversed(coeffs[:-1]):
        out = out * x + k
    return out


def inverse_normal_cdf_np(p):
    """NumPy version of :func:`inverse_normal_cdf` (same AS 241 coefficients)."""
    p = np.asarray(p, dtype=np.float64)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * _poly_np(_A, r) / _poly_np(_B, r)
    tail = ~central
    rt = np.sqrt(-np.log(np.minimum(p[tail], 1.0 - p[tail])))
    near = rt <= 5.0
    val = np.where(near, _poly_np(_C, rt - 1.6) / _poly_np(_D, rt - 1.6),
                   _poly_np(_E, rt - 5.0) / _poly_np(_F, rt - 5.0))
    out[tail] = np.where(q[tail] < 0, -val, val)
    return out
