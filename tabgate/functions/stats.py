"""Kolmogorov distribution tail probabilities as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_TERMS = 100


def effective_n(n: Column, m: Column) -> Column:
    """``round(n m / (n + m))``, at least 1."""
    return F.greatest(F.lit(1), F.round(n.cast("double") * m / (n + m)).cast("long"))


def ks_pvalue(d: Column, big_n: Column, exact_max_n: int = 1000) -> Column:
    """Two-sided p-value of a KS distance ``d`` at effective sample size ``big_n``.

    Up to ``exact_max_n``: the Birnbaum-Tingey one-sided tail, doubled and
    capped at 1, ``2 D sum_j C(N,j) (1-D-j/N)^(N-j) (D+j/N)^(j-1)`` for
    ``j = 0..floor(N(1-D))``, summed in log space with ``ln C(N, j)`` carried
    along the fold. Above it: the limiting Kolmogorov series with Stephens'
    correction, ``2 sum_k (-1)^(k-1) exp(-2 k^2 L^2)``, ``L = (sqrt N + 0.12
    + 0.11 / sqrt N) D``, and 1 when ``L < 0.2``. ``D = 0`` gives 1.
    """
    nn = big_n.cast("double")
    jmax = F.floor(nn * (1 - d)).cast("int")

    def step(acc, j):
        jd = j.cast("double")
        base = 1 - d - jd / nn
        term = F.when(base <= 0, F.lit(0.0)).otherwise(
            F.exp(acc["lnc"] + (nn - jd) * F.ln(base) + (jd - 1) * F.ln(d + jd / nn)))
        return F.struct((acc["s"] + term).alias("s"),
                        (acc["lnc"] + F.ln(nn - jd) - F.ln(jd + 1)).alias("lnc"))

    start = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("lnc"))
    folded = F.aggregate(F.sequence(F.lit(0), jmax), start, step)
    exact = F.least(F.lit(1.0), 2 * d * folded["s"])

    sq = F.sqrt(nn)
    lam = (sq + 0.12 + 0.11 / sq) * d
    series = 2 * F.aggregate(
        F.sequence(F.lit(1), F.lit(SERIES_TERMS)), F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0)
        * F.exp(-2.0 * k.cast("double") * k.cast("double") * lam * lam))
    limiting = F.when(lam < 0.2, F.lit(1.0)).otherwise(series)
    return (F.when(d.isNull() | big_n.isNull(), F.lit(None).cast("double"))
            .when(d == 0, F.lit(1.0))
            .when(big_n <= exact_max_n, exact)
            .otherwise(limiting))


def ks_pvalue_sql(d: str, big_n: str, exact_max_n: int = 1000) -> str:
    """The same tail as SQL for DuckDB (``lgamma`` for ln C(N, j))."""
    exact = (f"least(1.0, 2 * {d} * (SELECT coalesce(sum(CASE WHEN 1 - {d} - j / {big_n} <= 0 THEN 0.0 ELSE "
             f"exp(lgamma({big_n} + 1) - lgamma(j + 1) - lgamma({big_n} - j + 1) + ({big_n} - j) * ln(1 - {d} - j / {big_n}) "
             f"+ (j - 1) * ln({d} + j / {big_n})) END), 0) FROM (SELECT CAST(range AS DOUBLE) AS j FROM range(0, CAST(floor({big_n} * (1 - {d})) AS BIGINT) + 1))))")
    lam = f"((sqrt({big_n}) + 0.12 + 0.11 / sqrt({big_n})) * {d})"
    series = (f"(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * k * k * {lam} * {lam})) "
              f"FROM (SELECT CAST(range AS DOUBLE) AS k FROM range(1, {SERIES_TERMS + 1}))))")
    return (f"CASE WHEN {d} IS NULL OR {big_n} IS NULL THEN NULL WHEN {d} = 0 THEN 1.0 "
            f"WHEN {big_n} <= {exact_max_n} THEN {exact} WHEN {lam} < 0.2 THEN 1.0 ELSE {series} END")


def chi_square_tail(statistic: float, freedom: int) -> float:
    """Upper tail probability of a chi-square variable, by its finite sum for whole degrees of freedom."""
    half, odd = statistic / 2, freedom % 2
    if half <= 0:
        return 1.0
    terms = (math.exp((i + odd / 2) * math.log(half) - half - math.lgamma(i + 1 + odd / 2)) for i in range(freedom // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))
