"""Model jobs against NumPy and plain Python on the same rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import tempfile

import numpy as np
import pytest

from shoplens.plans import models
from shoplens.plans.common import CURRENT_RECEIPTS_CTE

BASKETS_SQL = """
SELECT receipt_id, list(DISTINCT c.parent_id)
FROM receipt_lines l JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id AND c.level = 3
WHERE c.parent_id IS NOT NULL GROUP BY 1
"""
SPEND_SQL = "WITH " + CURRENT_RECEIPTS_CTE + """
SELECT annual_income / 1000, 2026 - birth_year, coalesce(spend, 0)
FROM shoppers s LEFT JOIN (
    SELECT user_id, sum(paid_amount) AS spend FROM cur WHERE status IN ('paid', 'shipped', 'completed') GROUP BY 1
) r ON s.user_id = r.user_id
WHERE annual_income >= 0 AND annual_income < 5000000 AND birth_year BETWEEN 1920 AND 2010
"""


def standardized(x, fit):
    sd = fit.std(axis=0, ddof=1)
    return (x - fit.mean(axis=0)) / np.where(sd > 0, sd, np.inf)


def logistic(x, y, reg):
    """Intercept and weights of the penalized logistic regression, by Newton's steps."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = reg * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ b)
    return b


def auc(score, y):
    """The share of pairs of a positive and a negative row that the score puts in order."""
    a, b = score[y == 1][:, None], score[y == 0][None, :]
    return (a > b).mean() + (a == b).mean() / 2


def held_out_scores(rows, train, test, reg):
    x, y = rows[models.CHURN_FEATURES].to_numpy(), rows["label"].to_numpy()
    b = logistic(standardized(x[train], x[train]), y[train], reg)
    return b[0] + standardized(x[test], x[train]) @ b[1:]


def _hashes(ids, seed):
    return [int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_spend_regression(spark, data_root, shop_sql, tables):
    tables_dir = os.path.join(data_root, tables)
    rows = np.array(shop_sql(tables_dir, SPEND_SQL), float)
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :2]]), rows[:, 2]
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    res = y - x @ b
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (res @ res) / (len(y) - 3))
    for r, estimate, error in zip(models.spend_regression(spark, tables_dir).collect(), b, errors, strict=True):
        assert (r.estimate, r.std_error, r.t_value, r.n) == pytest.approx((estimate, error, estimate / error, len(y)), rel=1e-6)
    m = models.spend_regression_metrics(spark, tables_dir).first()
    expected = len(y), np.abs(res).mean(), np.sqrt((res**2).mean()), 1 - res @ res / ((y - y.mean()) ** 2).sum()
    assert tuple(m) == pytest.approx(expected, rel=1e-6)
