"""Upper-tail probabilities of the F, Student t and chi-square distributions.

Spark SQL has no distribution functions, but Apache Commons Math ships on
Spark's classpath.  ``reflect`` calls its regularized incomplete beta and
gamma functions inside the JVM, so a p-value is an ordinary column
expression evaluated next to the statistic (one row per test), without a
Python UDF.  The tails are computed directly (not as ``1 - cdf``), which keeps
tiny p-values such as 1e-200 instead of rounding them to 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _d(c: Column | float) -> Column:
    return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.call_function(
        "try_reflect", F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)
    ).cast("double")


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) = 1 - P(a, x), the upper regularized incomplete gamma function."""
    return F.call_function(
        "try_reflect", F.lit(_GAMMA), F.lit("regularizedGammaQ"), _d(a), _d(x)
    ).cast("double")


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for F(d1, d2): I_{d2/(d2 + d1 f)}(d2/2, d1/2)."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    x = F.try_divide(d2, d2 + d1 * f)
    valid = f.isNotNull() & (d1 > 0) & (d2 > 0) & (f >= 0)
    return F.when(valid, regularized_beta(x, d2 / 2.0, d1 / 2.0))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom: I_{df/(df+t^2)}(df/2, 1/2)."""
    t, df = _d(t), _d(df)
    x = F.try_divide(df, df + t * t)
    valid = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    return F.when(valid, regularized_beta(x, df / 2.0, F.lit(0.5)))


def chi2_upper_tail(x: Column, dof: Column) -> Column:
    """P(X > x) for chi-square with ``dof`` degrees of freedom: Q(dof/2, x/2)."""
    x, dof = _d(x), _d(dof)
    valid = x.isNotNull() & (dof > 0) & (x >= 0)
    return F.when(valid, regularized_gamma_q(dof / 2.0, x / 2.0))
