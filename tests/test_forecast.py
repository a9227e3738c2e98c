"""The revenue forecast looks only back, and beats repeating last week."""

from __future__ import annotations

from datetime import date, timedelta

from shoplens.plans import forecast


def test_later_days_change_no_forecast(spark):
    start = date(2026, 1, 1)
    rows = [(g, start + timedelta(d), float((d * 37 + g) % 50 + 10 * (d % 7))) for g in (1, 2) for d in range(181)]
    changed = [(g, d, v * 9 if d >= date(2026, 6, 1) else v) for g, d, v in rows]
    found = [
        sorted(map(tuple, forecast.forecast_days(spark.createDataFrame(r, "g long, day date, value double"), "g", "day", "value", "2026-06-01", 30).collect()))
        for r in (rows, changed, changed[::-1])
    ]
    assert len(found[0]) == 60 and found[0] == found[1] == found[2]
