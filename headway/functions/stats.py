"""Aggregate and scalar expressions for model-quality statistics.

Everything here is a built-in Spark expression, so the statistics are computed
with partial (map-side) aggregation and stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Effect-size labels by |d|: below 0.2, below 0.5, below 0.8, otherwise.
EFFECT_SIZE_BOUNDS = [(0.2, "negligible"), (0.5, "small"), (0.8, "medium")]
EFFECT_SIZE_TOP = "large"


def regression_aggs(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """n, mae, rmse, r2 and mape over rows where both values are non-null.

    Callers NULL out both values of an incomplete pair (see ``kept_pairs``).

    r2 = 1 - SSE / SST with SST = n * var_pop(actual), which Spark computes with
    a numerically stable central-moment update; it is NULL when SST is 0.
    mape averages |e| / |actual| over rows with a non-zero actual.
    """
    a, p = F.col(actual), F.col(predicted)
    e = a - p
    sst = F.var_pop(a) * F.count(a)
    sse = F.sum(e * e)
    return [
        F.count(e).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.when(sst == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(1.0) - F.try_divide(sse, sst))
        .alias("r2"),
        (F.lit(100.0) * F.avg(F.when(a != 0, F.abs(e) / F.abs(a)))).alias("mape"),
    ]


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_x(df/2, 1/2) with x = df / (df + t^2).

    Spark ships Apache Commons Math, whose regularized incomplete beta is
    reached with ``reflect``; the result comes back as text.
    """
    x = df.cast("double") / (df.cast("double") + t * t)
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df.cast("double") / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")


def pooled_t_test(n_c: Column, m_c: Column, v_c: Column, n_t: Column, m_t: Column, v_t: Column):
    """Equal-variance t statistic (control minus treatment), df and p-value.

    t and p are NULL when df < 1 or the pooled variance is 0 or undefined.
    """
    df = n_c + n_t - F.lit(2)
    sp2 = F.try_divide((n_c - 1) * v_c + (n_t - 1) * v_t, df.cast("double"))
    se = F.sqrt(sp2 * (F.lit(1.0) / n_c + F.lit(1.0) / n_t))
    ok = (df >= 1) & sp2.isNotNull() & (sp2 > 0)
    t = F.when(ok, (m_c - m_t) / se)
    p = F.when(ok, student_t_two_sided_p(t, df))
    return t, df.cast("bigint"), p


def cohens_d(m_c: Column, v_c: Column, m_t: Column, v_t: Column) -> Column:
    """(m_t - m_c) / sqrt((v_c + v_t) / 2), not weighted by counts; NULL if undefined."""
    denom = F.sqrt((v_c + v_t) / F.lit(2.0))
    return F.when(denom.isNotNull() & (denom > 0), (m_t - m_c) / denom)


def effect_magnitude(d: Column) -> Column:
    """Label of |d|; NULL for a NULL d."""
    ad = F.abs(d)
    expr = None
    for bound, label in EFFECT_SIZE_BOUNDS:
        expr = (F.when(ad < bound, F.lit(label)) if expr is None else expr.when(ad < bound, F.lit(label)))
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(EFFECT_SIZE_TOP)))


def approx_quantile(value: Column | str, p: float, accuracy: int) -> Column:
    """Aggregate: a value whose rank is within about n / ``accuracy`` of the interpolated quantile's.

    An interpolated quantile stands at p (n - 1) of n sorted values, counted from 0, while a sketch
    answers for ranks from p n. The sketch is therefore asked for a grid of shares between p and a half,
    and the group's size picks the one that leads to the nearest value.
    """
    steps = 1000
    # A group of n values needs the share n - 1 steps of n on the way from a half to p. Few of the steps are ever the nearest.
    needed = sorted({math.floor(steps * (n - 1) / n + 0.5) for n in range(1, 2 * steps + 1)})
    grid = F.array(*[F.lit(0.5 + (p - 0.5) * k / steps) for k in needed])
    n = F.count(value)
    step = F.round(steps * (n - 1) / F.greatest(n, F.lit(1))).cast("int")
    at = F.array_position(F.array(*map(F.lit, needed)), step).cast("int") - 1
    return F.get(F.percentile_approx(value, grid, F.lit(accuracy)), at)


def sorted_quantile(values: Column, p: float) -> Column:
    """The interpolated quantile of an array of sorted values, as ``percentile`` gives it; NULL if there are none."""
    at = p * (F.size(values) - 1)
    low, high = F.floor(at), F.ceil(at)
    below, above = F.get(values, low.cast("int")), F.get(values, high.cast("int"))
    return F.when(below == above, below).otherwise((high - at) * below + (at - low) * above)
