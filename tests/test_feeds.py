"""Landing of small catalogue files. All products are made up."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import date

from shoplens.plans.feeds import land_catalogue

CSV = '''1,10,"a ""quoted"", title \\ with
two lines","b",,1.5,,2026-01-01,true
2,10,"ends after
its title"
3,,"","","",NaN,4.5,2026-01-02,
4,ten,"a word as category","b",,1.5,,2026-01-01,true
5,10," kept ","B",,,,2026-01-03,false
,10,"no id","b",,1.5,,2026-01-01,true
'''
JSON = [
    '{"product_id":6,"title":"line\\nbreak","brand":"","launch_date":"2026-01-01","on_shelf":true}',
    '{"product_id":7,"title":"no end"',
    '{"product_id":8,"title":"é 🙂","launch_date":"2026-01-04"}',
]


def test_damaged_records_harm_no_neighbours_and_newer_files_win(spark):
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    for name in ("csv", "json"):
        os.mkdir(f"{folder}/{name}")

    def deliver(name: str, text: str, seconds: int) -> None:
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        os.utime(f"{folder}/{name}", (seconds, seconds))

    def land() -> dict[int, tuple]:
        landed = land_catalogue(spark, f"{folder}/csv", f"{folder}/json", f"{folder}/products", f"{folder}/damaged")
        return {r.product_id: tuple(r)[1:] for r in landed.collect()}

    deliver("csv/one", CSV, 1_700_000_000)
    deliver("json/one", "\n".join(JSON) + "\n", 1_700_000_000)
    first = land()
    assert set(first) == {1, 3, 5, 6, 8}
    assert first[1] == (10, 'a "quoted", title \\ with\ntwo lines', "b", None, 1.5, None, date(2026, 1, 1), True)
    assert first[3][:4] == (None, "", "", "") and first[3][4] != first[3][4]
    assert first[5][1] == " kept " and first[6][1:4] == ("line\nbreak", "", None) and first[8][1] == "é 🙂"
    damaged = [r.record for r in spark.read.parquet(f"{folder}/damaged").collect()]
    assert len(damaged) == 4 and {'2,10,"ends after\nits title"', JSON[1]} < set(damaged)

    deliver("json/two", json.dumps({"product_id": 8, "title": "renamed"}) + "\n", 1_700_000_100)
    second = land()
    assert second[8][1] == "renamed" and repr({k: v for k, v in second.items() if k != 8}) == repr({k: first[k] for k in second if k != 8})
    assert spark.read.parquet(f"{folder}/damaged").count() == 4
