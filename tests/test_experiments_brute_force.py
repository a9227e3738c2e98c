"""Experiment tests against a direct computation: DuckDB builds the user table,
plain Python computes the statistics."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from shoplens.plans import experiments

USERS_SQL = """
WITH e AS (
    SELECT DISTINCT ON (exposure_id) * REPLACE (lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS variant)
    FROM read_parquet('{path}') WHERE user_id IS NOT NULL
), a AS (
    SELECT *, CASE WHEN variant IN ('control', 'a') THEN 'control' WHEN variant IN ('treatment', 'b') THEN 'treatment' END AS arm
    FROM e
)
SELECT experiment, user_id, min(arm) AS arm, bool_or(coalesce(converted, false)) AS converted,
       coalesce(sum(revenue), 0) AS revenue, avg(minutes_on_site) FILTER (WHERE NOT isnan(minutes_on_site)) AS minutes
FROM a WHERE arm IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT arm) = 1
"""


def _users(tables_dir):
    rows = duckdb.sql(USERS_SQL.format(path=os.path.join(tables_dir, "ab_exposures.parquet"))).fetchall()
    out = {}
    for exp, _, arm, conv, rev, minutes in rows:
        out.setdefault(exp, {"control": [], "treatment": []})[arm].append((bool(conv), float(rev), minutes))
    return out


def _mean_var(xs):
    m = sum(xs) / len(xs)
    return m, sum((x - m) ** 2 for x in xs) / (len(xs) - 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, _users(tables_dir)


def test_conversion_ztest(spark, case):
    tables_dir, users = case
    got = {r.experiment: r for r in experiments.ab_conversion_ztest(spark, tables_dir).collect()}
    assert set(got) == set(users)
    for exp, arms in users.items():
        c, t = arms["control"], arms["treatment"]
        rc, rt = sum(x for x, *_ in c) / len(c), sum(x for x, *_ in t) / len(t)
        p = (sum(x for x, *_ in c) + sum(x for x, *_ in t)) / (len(c) + len(t))
        z = (rt - rc) / math.sqrt(p * (1 - p) * (1 / len(t) + 1 / len(c)))
        r = got[exp]
        assert (r.n_control, r.n_treatment, r.n) == (len(c), len(t), len(c) + len(t))
        assert r.statistic == pytest.approx(z, rel=1e-9)
        assert r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-6)
        assert r.dof is None


def test_guardrail_minutes(spark, case):
    tables_dir, users = case
    got = {r.experiment: r for r in experiments.ab_guardrail_minutes(spark, tables_dir).collect()}
    assert set(got) == set(users)
    for exp, arms in users.items():
        a, b = ([m for *_, m in arms[arm] if m is not None] for arm in ("treatment", "control"))
        (ma, va), (mb, vb) = _mean_var(a), _mean_var(b)
        qa, qb = va / len(a), vb / len(b)
        t, dof = (ma - mb + 0.5) / math.sqrt(qa + qb), (qa + qb) ** 2 / (qa**2 / (len(a) - 1) + qb**2 / (len(b) - 1))
        # The upper tail by Simpson's rule on the density, from t to where nothing is left.
        steps, end = 20_000, 60.0
        scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
        width = (end - t) / steps
        weights = [1, *([4, 2] * (steps // 2 - 1)), 4, 1]
        tail = width / 3 * scale * sum(w * (1 + (t + i * width) ** 2 / dof) ** (-(dof + 1) / 2) for i, w in enumerate(weights))
        r = got[exp]
        assert (r.n, r.n_a, r.n_b) == (len(a) + len(b), len(a), len(b))
        assert (r.mean_a, r.mean_b, r.statistic, r.dof) == pytest.approx((ma, mb, t, dof), rel=1e-7)
        assert r.p_value == pytest.approx(tail, rel=1e-5, abs=1e-9) and r.non_inferior == (tail < 0.025)
