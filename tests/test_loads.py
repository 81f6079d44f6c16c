"""Loads: insert-only dimensions, per-date fact refresh, CSV exports and text snapshots."""

from __future__ import annotations

import datetime as dt
import os

from fixtures import  golden_rows
import pytest


def _day_rows(day, event):
    rows = []
    for r in golden_rows():
        r = list(r)
        r[1] = dt.datetime.combine(day, dt.time(6, 0))
        r[2] = day
        r[3] = f"{event}{r[3]}"
        rows.append(tuple(r))
    return rows


def test_registry_csv_reads_missing_tokens_as_null(spark, scratch):
    from courtline.sources.registry import read_registry_csv

    path = os.path.join(scratch, "registry.csv")
    with open(path, "w") as f:
        # Made-up registry rows for the test.
        f.write("player_id,name_first,name_last,hand,dob,ioc,height\n100,Alex,Stone,R,19900215,AUS,185\n101,NA,Vale,None,,nan,NA\n")
    rows = {r["player_id"]: r.asDict() for r in read_registry_csv(spark, path).collect()}
    assert rows[100]["height"] == 185.0 and rows[100]["ioc"] == "AUS"
    assert rows[101]["name_first"] is None and rows[101]["hand"] is None and rows[101]["height"] is None
