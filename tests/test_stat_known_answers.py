"""Textbook examples with hand-checked answers for the statistical tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import stat_tests as st
from shoplens.operators.ranks import exact_quantiles

SAMPLES = [("a", float(x)) for x in (1, 2, 3, 4, 5)] + [("b", float(x)) for x in (2, 4, 6, 8, 10)] + [
    ("c", float(x)) for x in (5, 7, 9, 11, 18)
]
PAIRS = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame(SAMPLES, "g string, x double").repartition(3)


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, "x double, y double").repartition(2)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_one_sample(samples):
    r = one(st.ttest_one_sample(samples.where("g = 'a'"), "x", 2.0))
    assert r.statistic == pytest.approx(1.414214, abs=1e-6)
    assert r.dof == 4
    assert r.p_value == pytest.approx(0.230200, abs=1e-6)


def test_welch_and_pooled(samples):
    r = one(st.ttest_independent(samples, "x", "g", "a", "b"))
    assert r.statistic == pytest.approx(-1.897367, abs=1e-6)
    assert r.dof == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)
    r = one(st.ttest_independent(samples, "x", "g", "a", "b", equal_var=True))
    assert r.dof == 8
    assert r.p_value == pytest.approx(0.094350, abs=1e-6)


def test_anova_levene_kruskal(samples):
    r = one(st.anova_oneway(samples, "x", "g"))
    assert r.statistic == pytest.approx(4.933333, abs=1e-6)
    assert (r.dof, r.dof2) == (2, 12)
    assert r.p_value == pytest.approx(0.027314, abs=1e-6)
    r = one(st.levene_test(samples, "x", "g"))
    assert r.statistic == pytest.approx(1.189542, abs=1e-6)
    assert r.p_value == pytest.approx(0.337831, abs=1e-6)
    r = one(st.kruskal_wallis(samples, "x", "g"))
    assert r.statistic == pytest.approx(7.273968, abs=1e-6)


def test_rank_tests(samples):
    assert one(st.ks_two_sample(samples, "x", "g", "a", "b")).statistic == pytest.approx(0.6)
    assert one(st.mann_whitney(samples, "x", "g", "a", "b")).statistic == pytest.approx(5.0)


def test_paired_and_correlation(pairs):
    r = one(st.ttest_paired(pairs, "x", "y"))
    assert r.statistic == pytest.approx(-2.236068, abs=1e-6)
    assert r.p_value == pytest.approx(0.089009, abs=1e-6)
    assert one(st.correlation_test(pairs, "x", "y")).r == pytest.approx(0.774597, abs=1e-6)
    assert one(st.correlation_test(pairs, "x", "y", method="spearman")).r == pytest.approx(0.737865, abs=1e-6)


def test_proportions_and_chi2(spark):
    rows = [("a", i < 10) for i in range(30)] + [("b", i < 30) for i in range(70)]
    df = spark.createDataFrame(rows, "g string, success boolean")
    z = one(st.proportion_ztest(df, "success", "g", "a", "b"))
    assert z.statistic == pytest.approx(-0.890871, abs=1e-6)
    assert z.p_value == pytest.approx(0.372998, abs=1e-6)
    c = one(st.chi2_independence(df, "g", "success"))
    assert c.statistic == pytest.approx(0.793651, abs=1e-6)
    assert c.p_value == pytest.approx(0.372998, abs=1e-6)


def test_quantiles_spike(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double").repartition(3)
    r = one(exact_quantiles(df, "x", {"q1": 0.25, "med": 0.5, "q3": 0.75, "p10": 0.1}))
    assert (r.q1, r.med, r.q3) == (2.0, 3.0, 4.0)
    assert r.p10 == pytest.approx(1.4)


def test_adjust(spark):
    df = spark.createDataFrame([(1, 0.01), (2, 0.04), (3, 0.03), (4, 0.005), (5, None)], "id int, p double")
    holm = {r.id: r.p_adjusted for r in st.adjust_pvalues(df, "p", "holm").collect()}
    assert holm[1] == pytest.approx(0.03) and holm[2] == pytest.approx(0.06)
    assert holm[3] == pytest.approx(0.06) and holm[4] == pytest.approx(0.02) and holm[5] is None
    bh = {r.id: r.p_adjusted for r in st.adjust_pvalues(df, "p", "bh").collect()}
    assert [bh[i] for i in (1, 2, 3, 4)] == pytest.approx([0.02, 0.04, 0.04, 0.02])
