"""Plan checks: pushdown into the scans, no cartesian products, Python only on the statistics path."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest

from courtline import jobs
from courtline.sources import tables

READ_ONLY_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "courtline.jobs" and not name.startswith("_") and name != "player_components"
]
STATISTICS_JOBS = {
    "build_match_player_stats",
    "explode_stats",
    "stats_long",
    "pivot_first",
    "conform_stats_types",
    "normalise_fixtures",
    "player_serve_profile",
    "daily_match_counts",
    "stat_leaders",
    "approx_stat_quantiles",
    "stats_decode_failures",
    "stat_value_failures",
    "stat_label_map",
    "percent_to_number",
    "drop_null_keys",
    "orphan_references",
    "run_counts",
    "new_rows_only",
    "player_season_stats",
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_product_and_python_only_for_statistics(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in STATISTICS_JOBS:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.build_players(spark, os.path.join(data_root, "sf0.01")))
    assert "statistics" not in plan and "event_first_player" in plan
