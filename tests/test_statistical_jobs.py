"""Statistical jobs against the tests' own formulas; p-values come from numerical integration."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from shoplens.plans import clickstream, experiments, survey
from shoplens.plans.common import CLEAN_EVENTS_CTE

STEPS = 1_000_000


def area(log_density, a, b):
    u = a + (b - a) * (np.arange(STEPS) + 0.5) / STEPS
    return np.exp(log_density(u)).mean() * (b - a)


def f_tail(f, d1, d2):
    """P(F > f); with F = d2 / d1 * tan(u)^2 the density is a product of powers of sine and cosine."""
    top = math.atan(math.sqrt(d1 / d2))  # near the bulk of the values

    def log_density(u):
        at = (d1 - 1) * np.log(np.sin(u)) + (d2 - 1) * np.log(np.cos(u))
        return at - (d1 - 1) * math.log(math.sin(top)) - (d2 - 1) * math.log(math.cos(top))

    cut = math.atan(math.sqrt(max(f, 0) * d1 / d2))
    return area(log_density, cut, math.pi / 2) / area(log_density, 0, math.pi / 2)


def t_tails(t, dof):
    return f_tail(t * t, 1, dof)


def chi2_tail(x, dof):
    def log_density(y):
        return (dof - 1) * np.log(y) - y * y / 2

    cut = math.sqrt(max(x, 0))
    return area(log_density, cut, cut + 40) / area(log_density, 0, 60)


def normal_tails(z):
    return math.erfc(abs(z) / math.sqrt(2))


def midranks(x):
    _, at, n = np.unique(x, return_inverse=True, return_counts=True)
    return (np.cumsum(n) - (n - 1) / 2)[at], n


def ties(n):
    return float((n.astype(float) ** 3 - n).sum())


def by_group(rows):
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(float(x))
    return {g: np.array(x) for g, x in groups.items()}


def anova(groups):
    x = np.concatenate(groups)
    between = sum(len(g) * (g.mean() - x.mean()) ** 2 for g in groups)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups)
    d1, d2 = len(groups) - 1, len(x) - len(groups)
    f = between / d1 / (within / d2)
    return len(x), f, d1, d2, f_tail(f, d1, d2), between / (between + within)


def same(row, expected):
    assert tuple(row) == pytest.approx(tuple(expected), rel=1e-6, abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def channel_scores(tables_dir, shop_sql):
    return by_group(shop_sql(tables_dir, """
        SELECT lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS c, satisfaction FROM survey_answers
        WHERE satisfaction BETWEEN 1 AND 5 AND c <> ''"""))


@pytest.fixture(scope="module")
def rating_pairs(tables_dir, shop_sql):
    return np.array(shop_sql(tables_dir, """
        SELECT rating_service, rating_product FROM survey_answers
        WHERE rating_service BETWEEN 1 AND 5 AND rating_product BETWEEN 1 AND 5"""), float)


def test_satisfaction_anova_and_levene(spark, tables_dir, channel_scores):
    groups = list(channel_scores.values())
    same(survey.satisfaction_anova_by_channel(spark, tables_dir).first(), anova(groups))
    same(survey.satisfaction_levene_by_channel(spark, tables_dir).first(), anova([abs(g - np.median(g)) for g in groups])[:5])


def test_satisfaction_kruskal(spark, tables_dir, channel_scores):
    groups = list(channel_scores.values())
    ranks, n_tied = midranks(np.concatenate(groups))
    n, ends = len(ranks), np.cumsum([len(g) for g in groups])[:-1]
    h = 12 / (n * (n + 1)) * sum(r.sum() ** 2 / len(r) for r in np.split(ranks, ends)) - 3 * (n + 1)
    h /= 1 - ties(n_tied) / (n**3 - n)
    same(survey.satisfaction_by_channel_kruskal(spark, tables_dir).first(), (n, h, len(groups) - 1, chi2_tail(h, len(groups) - 1)))


def test_satisfaction_by_level(spark, tables_dir, shop_sql):
    rows = shop_sql(tables_dir, """
        SELECT a.satisfaction, lower(regexp_replace(s.member_level, '^\\s+|\\s+$', '', 'g')) AS level
        FROM survey_answers a JOIN shoppers s ON a.user_id = s.user_id
        WHERE a.satisfaction BETWEEN 1 AND 5 AND level IN ('bronze', 'silver', 'gold', 'platinum')""")
    a, b = (np.unique([r[i] for r in rows], return_inverse=True)[1] for i in (0, 1))
    seen = np.zeros((a.max() + 1, b.max() + 1))
    np.add.at(seen, (a, b), 1)
    expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / len(rows)
    x, dof = ((seen - expected) ** 2 / expected).sum(), (seen.shape[0] - 1) * (seen.shape[1] - 1)
    v = math.sqrt(x / (len(rows) * (min(seen.shape) - 1)))
    same(survey.satisfaction_level_chi2(spark, tables_dir).first(), (len(rows), x, dof, chi2_tail(x, dof), v))


def test_paired_ratings(spark, tables_dir, rating_pairs):
    d = rating_pairs[:, 0] - rating_pairs[:, 1]
    t = d.mean() / (d.std(ddof=1) / math.sqrt(len(d)))
    same(survey.ratings_paired_ttest(spark, tables_dir).first(), (len(d), d.mean(), t, len(d) - 1, t_tails(t, len(d) - 1)))

    d = d[d != 0]
    ranks, n_tied = midranks(abs(d))
    n, up, down = len(d), ranks[d > 0].sum(), ranks[d < 0].sum()
    z = (up - n * (n + 1) / 4) / math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - ties(n_tied) / 48)
    r = survey.ratings_wilcoxon(spark, tables_dir).first()
    assert r.dof is None
    same((r.n, r.statistic, r.p_value), (n, min(up, down), normal_tails(z)))


def test_dwell_before_buys_and_on_views(spark, tables_dir, shop_sql):
    groups = by_group(shop_sql(tables_dir, "WITH " + CLEAN_EVENTS_CTE + """
        SELECT behavior, dwell_seconds FROM clean WHERE dwell_seconds >= 0 AND NOT isnan(dwell_seconds)"""))
    a, b = groups["buy"], groups["pv"]
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t, dof = (a.mean() - b.mean()) / math.sqrt(va + vb), (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    expected = len(a) + len(b), len(a), len(b), a.mean(), b.mean(), t, dof, t_tails(t, dof)
    same(clickstream.dwell_buy_vs_view_welch(spark, tables_dir).first(), expected)


def test_dwell_normality(spark, tables_dir, shop_sql):
    groups = by_group(shop_sql(tables_dir, "WITH " + CLEAN_EVENTS_CTE + """
        SELECT lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')), ln(dwell_seconds) FROM clean
        WHERE dwell_seconds > 0 AND NOT isnan(dwell_seconds)"""))
    found = {r.device: r for r in clickstream.dwell_normality_jarque_bera(spark, tables_dir).collect()}
    assert set(found) == set(groups)
    for device, x in groups.items():
        m2, m3, m4 = (((x - x.mean()) ** k).mean() for k in (2, 3, 4))
        if m2 > 0:
            jb = len(x) / 6 * ((m3 / m2**1.5) ** 2 + (m4 / m2**2 - 3) ** 2 / 4)
            same(found[device][1:], (len(x), jb, 2, math.exp(-jb / 2)))


def test_minutes_of_both_arms(spark, tables_dir, shop_sql):
    rows = shop_sql(tables_dir, """
        SELECT DISTINCT ON (exposure_id) experiment, lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')), minutes_on_site
        FROM ab_exposures WHERE minutes_on_site IS NOT NULL""")
    for r in experiments.ab_minutes_ks_test(spark, tables_dir).collect():
        a, b = (np.sort([m for e, v, m in rows if e == r.experiment and v in arm]) for arm in (("treatment", "b"), ("control", "a")))
        x = np.concatenate([a, b])
        d = abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        k, s = np.arange(1, 10_001), d * math.sqrt(len(a) * len(b) / len(x))
        p = 2 * (-((-1.0) ** k) * np.exp(-2 * (k * s) ** 2)).sum()
        assert (r.n, r.n_a, r.n_b, r.dof) == (len(x), len(a), len(b), None)
        same((r.statistic, r.p_value), (d, min(p, 1)))


def test_revenue_ranks_of_both_arms(spark, tables_dir):
    from test_experiments_brute_force import _users

    found = {r.experiment: r for r in experiments.ab_revenue_mann_whitney(spark, tables_dir).collect()}
    users = _users(tables_dir)
    assert set(found) == set(users)
    for experiment, arms in users.items():
        a, b = (np.array([revenue for _, revenue, _ in arms[arm]]) for arm in ("treatment", "control"))
        ranks, n_tied = midranks(np.concatenate([a, b]))
        n, u = len(ranks), ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
        z = (u - len(a) * len(b) / 2) / math.sqrt(len(a) * len(b) / 12 * (n + 1 - ties(n_tied) / (n * (n - 1))))
        r = found[experiment]
        assert (r.n, r.n_a, r.n_b, r.dof) == (n, len(a), len(b), None)
        same((r.statistic, r.p_value), (u, normal_tails(z)))


def test_adjusted_families_of_tests(spark, tables_dir):
    tests = experiments.ab_conversion_ztest(spark, tables_dir).collect(), experiments.ab_revenue_welch(spark, tables_dir).collect()
    family = {(r.experiment, name): r.p_value for name, rows in zip(("conversion", "revenue"), tests, strict=True) for r in rows}
    expected, highest = {}, 0.0
    ordered = sorted((p, k) for k, p in family.items() if p is not None)
    for i, (p, k) in enumerate(ordered):
        highest = expected[k] = max(highest, min(1.0, p * (len(ordered) - i)))
    for r in experiments.ab_full_report_adjusted(spark, tables_dir).collect():
        assert r.p_value == pytest.approx(family.pop((r.experiment, r.test)))
        assert r.p_adjusted == pytest.approx(expected.get((r.experiment, r.test)))
    assert not family

    rows = experiments.ab_platform_conversion_bh(spark, tables_dir).collect()
    known = sorted((r.p_value, r.p_adjusted) for r in rows if r.p_value is not None)
    lowest = 1.0
    for i in range(len(known), 0, -1):
        lowest = min(lowest, known[i - 1][0] * len(known) / i)
        assert known[i - 1][1] == pytest.approx(lowest)
