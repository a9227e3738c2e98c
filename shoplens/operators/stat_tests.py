"""Hypothesis tests as Spark jobs, each run per group (`by`) in one job.

Each test reduces its input to a handful of moments or counts per group with
built-in aggregates (partial aggregation on the map side), and only the final
result rows go through the p-value UDF. Rank tests use the distributed midranks
of `shoplens.operators.ranks`, so no group is ever sorted inside one task.

Every test returns the `by` columns, `n`, `statistic`, `dof` and `p_value`, plus
the extras named in its docstring. Undefined results are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.pvalues import p_chi2, p_f, p_kolmogorov, p_normal, p_student_t
from shoplens.operators.joins import join_on
from shoplens.operators.ranks import cumulative_by_value, exact_quantiles


def div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL (ANSI division would raise)."""
    return F.when(b != 0, a / b)


def _by(by: Sequence[str]) -> list[str]:
    return list(by)


def _grouped(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def welch_columns(na: Column, ma: Column, va: Column, nb: Column, mb: Column, vb: Column, equal_var: bool = False):
    """(statistic, dof) of the two-sample t test from counts, means and sample variances."""
    na_, nb_ = na.cast("double"), nb.cast("double")
    ok = (na_ >= 2) & (nb_ >= 2)
    if equal_var:
        dof = na_ + nb_ - 2
        sp2 = ((na_ - 1) * va + (nb_ - 1) * vb) / dof
        se2 = sp2 * (1 / na_ + 1 / nb_)
        stat = F.when(ok & (se2 > 0), (ma - mb) / F.sqrt(se2))
        return stat, F.when(ok, dof)
    qa, qb = va / na_, vb / nb_
    se2 = qa + qb
    stat = F.when(ok & (se2 > 0), (ma - mb) / F.sqrt(se2))
    dof = F.when(ok & (se2 > 0), se2 * se2 / (qa * qa / (na_ - 1) + qb * qb / (nb_ - 1)))
    return stat, dof


def ttest_independent(
    df: DataFrame, col: str, group: str, a, b, by: Sequence[str] = (), equal_var: bool = False
) -> DataFrame:
    """Two-sample t test of `col`, rows with `group` == a against `group` == b.

    Welch's test with Satterthwaite dof by default, the pooled test with
    equal_var=True. Extras: n_a, n_b, mean_a, mean_b.
    """
    x = F.col(col).cast("double")
    rows = df.where(F.col(group).isin(a, b) & x.isNotNull() & ~F.isnan(x))
    ia, ib = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    m = _grouped(rows, by).agg(
        F.count(F.when(ia, 1)).alias("n_a"),
        F.count(F.when(ib, 1)).alias("n_b"),
        F.avg(F.when(ia, x)).alias("mean_a"),
        F.avg(F.when(ib, x)).alias("mean_b"),
        F.var_samp(F.when(ia, x)).alias("_va"),
        F.var_samp(F.when(ib, x)).alias("_vb"),
    )
    stat, dof = welch_columns(
        F.col("n_a"), F.col("mean_a"), F.col("_va"), F.col("n_b"), F.col("mean_b"), F.col("_vb"), equal_var
    )
    return m.select(
        *_by(by),
        (F.col("n_a") + F.col("n_b")).alias("n"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        stat.alias("statistic"),
        dof.alias("dof"),
    ).withColumn("p_value", p_student_t(F.col("statistic"), F.col("dof")))


def ttest_one_sample(df: DataFrame, col: str, mu: float, by: Sequence[str] = ()) -> DataFrame:
    """t = (mean - mu) / (s / sqrt(n)) with n - 1 dof. Extra: mean."""
    x = F.col(col).cast("double")
    m = _grouped(df.where(x.isNotNull() & ~F.isnan(x)), by).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("_s")
    )
    ok = (F.col("n") >= 2) & (F.col("_s") > 0)
    stat = F.when(ok, (F.col("mean") - F.lit(mu)) / (F.col("_s") / F.sqrt(F.col("n").cast("double"))))
    return m.select(
        *_by(by),
        "n",
        "mean",
        stat.alias("statistic"),
        F.when(F.col("n") >= 1, (F.col("n") - 1).cast("double")).alias("dof"),
    ).withColumn("p_value", p_student_t(F.col("statistic"), F.col("dof")))


def ttest_paired(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """One-sample t test of a - b against 0 over complete pairs. Extra: mean_diff."""
    d = df.select(*_by(by), (F.col(a).cast("double") - F.col(b).cast("double")).alias("_d"))
    return ttest_one_sample(d, "_d", 0.0, by).withColumnRenamed("mean", "mean_diff")


def proportion_ztest(df: DataFrame, success: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Pooled two-proportion z test, rate of a minus rate of b. Extras: n_a, n_b, rate_a, rate_b."""
    s = F.col(success).cast("int")
    rows = df.where(F.col(group).isin(a, b) & s.isNotNull())
    ia, ib = F.col(group) == F.lit(a), F.col(group) == F.lit(b)
    m = _grouped(rows, by).agg(
        F.count(F.when(ia, 1)).alias("n_a"),
        F.count(F.when(ib, 1)).alias("n_b"),
        F.sum(F.when(ia, s)).alias("_xa"),
        F.sum(F.when(ib, s)).alias("_xb"),
    )
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    ra, rb = div(F.col("_xa").cast("double"), na), div(F.col("_xb").cast("double"), nb)
    p = div(F.coalesce(F.col("_xa"), F.lit(0)) + F.coalesce(F.col("_xb"), F.lit(0)), na + nb)
    se = F.sqrt(p * (1 - p) * (div(F.lit(1.0), na) + div(F.lit(1.0), nb)))
    z = F.when(se > 0, (ra - rb) / se)
    return m.select(
        *_by(by),
        (F.col("n_a") + F.col("n_b")).alias("n"),
        "n_a",
        "n_b",
        ra.alias("rate_a"),
        rb.alias("rate_b"),
        z.alias("statistic"),
        F.lit(None).cast("double").alias("dof"),
    ).withColumn("p_value", p_normal(F.col("statistic")))


def anova_oneway(df: DataFrame, col: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA F with k - 1 and n - k dof. Extras: dof2, eta_squared."""
    x = F.col(col).cast("double")
    rows = df.where(x.isNotNull() & ~F.isnan(x) & F.col(group).isNotNull())
    g = rows.groupBy(*_by(by), group).agg(
        F.count(x).alias("_ni"), F.avg(x).alias("_mi"), F.coalesce(F.var_samp(x), F.lit(0.0)).alias("_vi")
    )
    gw = Window.partitionBy(*_by(by)) if by else Window.partitionBy()
    g = g.withColumn("_grand", F.sum(F.col("_ni") * F.col("_mi")).over(gw) / F.sum("_ni").over(gw))
    t = _grouped(g, by).agg(
        F.sum("_ni").alias("n"),
        F.count(F.lit(1)).alias("_k"),
        F.sum(F.col("_ni") * (F.col("_mi") - F.col("_grand")) ** 2).alias("_ssb"),
        F.sum((F.col("_ni") - 1) * F.col("_vi")).alias("_ssw"),
    )
    k, n = F.col("_k").cast("double"), F.col("n").cast("double")
    dof, dof2 = F.when(k > 1, k - 1), F.when(n > k, n - k)
    stat = F.when(dof.isNotNull() & dof2.isNotNull() & (F.col("_ssw") > 0), (F.col("_ssb") / dof) / (F.col("_ssw") / dof2))
    return t.select(
        *_by(by),
        "n",
        stat.alias("statistic"),
        dof.alias("dof"),
        dof2.alias("dof2"),
        div(F.col("_ssb"), F.col("_ssb") + F.col("_ssw")).alias("eta_squared"),
    ).withColumn("p_value", p_f(F.col("statistic"), F.col("dof"), F.col("dof2")))


def levene_test(df: DataFrame, col: str, group: str, by: Sequence[str] = (), center: str = "median") -> DataFrame:
    """Levene / Brown-Forsythe test: ANOVA of |x - centre of its group|."""
    keys = _by(by) + [group]
    x = F.col(col).cast("double")
    rows = df.where(x.isNotNull() & ~F.isnan(x) & F.col(group).isNotNull()).select(*keys, x.alias("_x"))
    if center == "median":
        centres = exact_quantiles(rows, "_x", {"_c": 0.5}, keys).drop("n")
    elif center == "mean":
        centres = rows.groupBy(*keys).agg(F.avg("_x").alias("_c"))
    else:
        raise ValueError(f"center must be 'median' or 'mean', not {center!r}")
    dev = join_on(rows, centres, keys).withColumn("_dev", F.abs(F.col("_x") - F.col("_c")))
    return anova_oneway(dev, "_dev", group, by).drop("eta_squared")


def chi2_independence(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Chi-square test of independence over all r x c cells of levels seen. Extra: cramers_v.

    Uses sum (O - E)^2 / E = sum O^2 / E - n: empty cells add nothing to the first
    sum, so only observed cells are needed and no cross product of levels is built.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = rows.groupBy(*_by(by), a, b).agg(F.count(F.lit(1)).alias("_o"))
    ga = Window.partitionBy(*_by(by), a)
    gb = Window.partitionBy(*_by(by), b)
    cells = cells.withColumn("_ra", F.sum("_o").over(ga)).withColumn("_cb", F.sum("_o").over(gb))
    t = _grouped(cells, by).agg(
        F.sum("_o").alias("n"),
        F.count_distinct(a).alias("_r"),
        F.count_distinct(b).alias("_c"),
        F.sum(F.col("_o").cast("double") ** 2 / (F.col("_ra").cast("double") * F.col("_cb"))).alias("_s"),
    )
    n = F.col("n").cast("double")
    stat = F.greatest(n * F.col("_s") - n, F.lit(0.0))
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("double")
    ok = dof > 0
    mn = F.least(F.col("_r"), F.col("_c")).cast("double")
    return t.select(
        *_by(by),
        "n",
        F.when(ok, stat).alias("statistic"),
        F.when(ok, dof).alias("dof"),
        F.when(ok, F.sqrt(stat / (n * (mn - 1)))).alias("cramers_v"),
    ).withColumn("p_value", p_chi2(F.col("statistic"), F.col("dof")))


def chi2_goodness_of_fit(counts: DataFrame, observed: str, expected: str, by: Sequence[str] = ()) -> DataFrame:
    """sum (O - E)^2 / E over the rows of a table of observed and expected counts, k - 1 dof."""
    o, e = F.col(observed).cast("double"), F.col(expected).cast("double")
    t = _grouped(counts, by).agg(
        F.sum(o).cast("long").alias("n"),
        F.count(F.lit(1)).alias("_k"),
        F.sum(F.when(e > 0, (o - e) ** 2 / e)).alias("_s"),
        F.min(e).alias("_emin"),
    )
    ok = (F.col("_k") > 1) & (F.col("_emin") > 0)
    return t.select(
        *_by(by),
        "n",
        F.when(ok, F.col("_s")).alias("statistic"),
        F.when(F.col("_k") > 1, (F.col("_k") - 1).cast("double")).alias("dof"),
    ).withColumn("p_value", p_chi2(F.col("statistic"), F.col("dof")))


def jarque_bera(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """n/6 (S^2 + K^2/4) from population skewness and excess kurtosis; chi-square, 2 dof."""
    x = F.col(col).cast("double")
    m = _grouped(df.where(x.isNotNull() & ~F.isnan(x)), by).agg(
        F.count(x).alias("n"), F.skewness(x).alias("_s"), F.kurtosis(x).alias("_k")
    )
    stat = F.col("n") / 6.0 * (F.col("_s") ** 2 + F.col("_k") ** 2 / 4.0)
    ok = F.col("_s").isNotNull() & F.col("_k").isNotNull()
    return m.select(
        *_by(by),
        "n",
        F.when(ok, stat).alias("statistic"),
        F.when(ok, F.lit(2.0)).alias("dof"),
        F.when(ok, F.exp(-stat / 2.0)).alias("p_value"),
    )


def ks_two_sample(df: DataFrame, col: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov D with the asymptotic Kolmogorov p-value. Extras: n_a, n_b."""
    x = F.col(col).cast("double")
    rows = df.where(F.col(group).isin(a, b) & x.isNotNull() & ~F.isnan(x)).select(
        *_by(by), x.alias("_x"), (F.col(group) == F.lit(a)).alias("_isa")
    )
    cum = cumulative_by_value(
        rows, "_x", {"_ca": F.count_if(F.col("_isa")), "_cb": F.count_if(~F.col("_isa"))}, by
    )
    fa = (F.col("_ca_below") + F.col("_ca")) / F.col("_ca_total")
    fb = (F.col("_cb_below") + F.col("_cb")) / F.col("_cb_total")
    t = _grouped(cum, by).agg(
        F.first("_ca_total").alias("n_a"),
        F.first("_cb_total").alias("n_b"),
        F.max(F.when((F.col("_ca_total") > 0) & (F.col("_cb_total") > 0), F.abs(fa - fb))).alias("statistic"),
    )
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    lam = F.col("statistic") * F.sqrt(na * nb / (na + nb))
    return t.select(
        *_by(by),
        (F.col("n_a") + F.col("n_b")).alias("n"),
        "n_a",
        "n_b",
        "statistic",
        F.lit(None).cast("double").alias("dof"),
        p_kolmogorov(lam).alias("p_value"),
    )


def mann_whitney(df: DataFrame, col: str, group: str, a, b, by: Sequence[str] = ()) -> DataFrame:
    """U of sample a from midranks over both samples; tie-corrected normal p. Extras: n_a, n_b."""
    x = F.col(col).cast("double")
    rows = df.where(F.col(group).isin(a, b) & x.isNotNull() & ~F.isnan(x)).select(
        *_by(by), x.alias("_x"), (F.col(group) == F.lit(a)).alias("_isa")
    )
    cum = cumulative_by_value(rows, "_x", {"_c": F.count(F.lit(1)), "_ca": F.count_if(F.col("_isa"))}, by)
    rank = F.col("_c_below") + (F.col("_c") + 1) / 2.0
    t = _grouped(cum, by).agg(
        F.first("_c_total").alias("n"),
        F.first("_ca_total").alias("n_a"),
        F.sum(rank * F.col("_ca")).alias("_ra"),
        F.sum(F.col("_c").cast("double") ** 3 - F.col("_c")).alias("_ties"),
    )
    n = F.col("n").cast("double")
    na = F.col("n_a").cast("double")
    nb = n - na
    u = F.col("_ra") - na * (na + 1) / 2.0
    var = na * nb / 12.0 * ((n + 1) - div(F.col("_ties"), n * (n - 1)))
    z = F.when((na > 0) & (nb > 0) & (var > 0), (u - na * nb / 2.0) / F.sqrt(var))
    return t.select(
        *_by(by),
        "n",
        "n_a",
        (F.col("n") - F.col("n_a")).alias("n_b"),
        F.when((na > 0) & (nb > 0), u).alias("statistic"),
        F.lit(None).cast("double").alias("dof"),
        p_normal(z).alias("p_value"),
    )


def wilcoxon_signed_rank(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """min(W+, W-) over non-zero differences a - b; tie-corrected normal p. Extras: w_plus, w_minus."""
    d = F.col(a).cast("double") - F.col(b).cast("double")
    rows = df.select(*_by(by), d.alias("_d")).where(F.col("_d").isNotNull() & (F.col("_d") != 0))
    rows = rows.select(*_by(by), F.abs("_d").alias("_ad"), (F.col("_d") > 0).alias("_pos"))
    cum = cumulative_by_value(rows, "_ad", {"_c": F.count(F.lit(1)), "_cp": F.count_if(F.col("_pos"))}, by)
    rank = F.col("_c_below") + (F.col("_c") + 1) / 2.0
    t = _grouped(cum, by).agg(
        F.first("_c_total").alias("n"),
        F.sum(rank * F.col("_cp")).alias("w_plus"),
        F.sum(rank * (F.col("_c") - F.col("_cp"))).alias("w_minus"),
        F.sum(F.col("_c").cast("double") ** 3 - F.col("_c")).alias("_ties"),
    )
    n = F.col("n").cast("double")
    var = n * (n + 1) * (2 * n + 1) / 24.0 - F.col("_ties") / 48.0
    z = F.when((n > 0) & (var > 0), (F.col("w_plus") - n * (n + 1) / 4.0) / F.sqrt(var))
    return t.select(
        *_by(by),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.least("w_plus", "w_minus").alias("statistic"),
        F.lit(None).cast("double").alias("dof"),
        p_normal(z).alias("p_value"),
        "w_plus",
        "w_minus",
    )


def kruskal_wallis(df: DataFrame, col: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H, chi-square with k - 1 dof."""
    x = F.col(col).cast("double")
    rows = df.where(x.isNotNull() & ~F.isnan(x) & F.col(group).isNotNull()).select(*_by(by), group, x.alias("_x"))
    cells = rows.groupBy(*_by(by), group, "_x").agg(F.count(F.lit(1)).alias("_cg"))
    cum = cumulative_by_value(cells, "_x", {"_c": F.sum("_cg")}, by)
    ranks = cum.select(*_by(by), "_x", (F.col("_c_below") + (F.col("_c") + 1) / 2.0).alias("_rank"), "_c", "_c_total")
    per_group = join_on(cells, ranks, _by(by) + ["_x"]).groupBy(*_by(by), group).agg(
        F.sum("_cg").alias("_ni"), F.sum(F.col("_rank") * F.col("_cg")).alias("_ri")
    )
    h_part = _grouped(per_group, by).agg(
        F.sum(F.col("_ri") ** 2 / F.col("_ni")).alias("_sr"), F.count(F.lit(1)).alias("_k")
    )
    ties = _grouped(cum, by).agg(
        F.first("_c_total").alias("n"), F.sum(F.col("_c").cast("double") ** 3 - F.col("_c")).alias("_ties")
    )
    if by:
        t = join_on(h_part, ties, _by(by))
    else:
        t = h_part.withColumn("_j", F.lit(0)).join(ties.withColumn("_j", F.lit(0)), "_j")
    n = F.col("n").cast("double")
    corr = 1 - div(F.col("_ties"), n**3 - n)
    h = (12.0 / (n * (n + 1)) * F.col("_sr") - 3 * (n + 1)) / corr
    ok = (F.col("_k") > 1) & (corr > 0)
    return t.select(
        *_by(by),
        "n",
        F.when(ok, h).alias("statistic"),
        F.when(F.col("_k") > 1, (F.col("_k") - 1).cast("double")).alias("dof"),
    ).withColumn("p_value", p_chi2(F.col("statistic"), F.col("dof")))


def _attach_ranks(rows: DataFrame, value: str, by: Sequence[str], out: str) -> DataFrame:
    cum = cumulative_by_value(rows, value, {"_c": F.count(F.lit(1))}, by)
    ranks = cum.select(*_by(by), value, (F.col("_c_below") + (F.col("_c") + 1) / 2.0).alias(out))
    return join_on(rows, ranks, _by(by) + [value])


def correlation_test(df: DataFrame, x: str, y: str, by: Sequence[str] = (), method: str = "pearson") -> DataFrame:
    """Pearson or Spearman r with t = r sqrt((n - 2)/(1 - r^2)), n - 2 dof. Extra: r."""
    rows = df.select(*_by(by), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull() & ~F.isnan("_x") & ~F.isnan("_y")
    )
    if method == "spearman":
        rows = _attach_ranks(_attach_ranks(rows, "_x", by, "_rx"), "_y", by, "_ry")
        cx, cy = "_rx", "_ry"
    elif method == "pearson":
        cx, cy = "_x", "_y"
    else:
        raise ValueError(f"method must be 'pearson' or 'spearman', not {method!r}")
    t = _grouped(rows, by).agg(F.count(F.lit(1)).alias("n"), F.corr(cx, cy).alias("r"))
    n = F.col("n").cast("double")
    r = F.col("r")
    ok = r.isNotNull() & ~F.isnan(r) & (F.abs(r) < 1) & (n > 2)
    return t.select(
        *_by(by),
        "n",
        F.when(~F.isnan(r), r).alias("r"),
        F.when(ok, r * F.sqrt((n - 2) / (1 - r * r))).alias("statistic"),
        F.when(n > 2, n - 2).alias("dof"),
    ).withColumn("p_value", p_student_t(F.col("statistic"), F.col("dof")))


def adjust_pvalues(df: DataFrame, p: str, method: str, by: Sequence[str] = (), out: str = "p_adjusted") -> DataFrame:
    """Add multiple-testing adjusted p-values (bonferroni, holm or bh), capped at 1.

    Rows with a NULL p-value are kept and get NULL. The family is the set of rows
    (per `by` group), which is small: one row per test.
    """
    has_p = F.col(p).isNotNull()
    part = Window.partitionBy(*_by(by), has_p.alias("_hp")) if by else Window.partitionBy(has_p)
    order = part.orderBy(F.col(p).asc())
    m = F.count(F.lit(1)).over(part)
    i = F.row_number().over(order)
    if method == "bonferroni":
        adj = F.least(F.lit(1.0), F.col(p) * m)
        return df.withColumn(out, F.when(has_p, adj))
    if method == "holm":
        step = df.withColumn("_raw", (m - i + 1) * F.col(p))
        adj = F.max("_raw").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return step.withColumn(out, F.when(has_p, F.least(F.lit(1.0), adj))).drop("_raw")
    if method == "bh":
        step = df.withColumn("_raw", F.col(p) * m / i)
        adj = F.min("_raw").over(order.rowsBetween(0, Window.unboundedFollowing))
        return step.withColumn(out, F.when(has_p, F.least(F.lit(1.0), adj))).drop("_raw")
    raise ValueError(f"method must be 'bonferroni', 'holm' or 'bh', not {method!r}")
