"""Readers for the landed and loaded tables.

Each table is one Parquet dataset under a folder, named after the table.
Reads go through ``spark.read.parquet`` so filters and column selections of
the callers reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FIXTURE_SNAPSHOTS = "fixture_snapshots"
FEED_RESPONSES = "feed_responses"
FIXTURE_RESPONSES = "fixture_responses"
REGISTRY_PLAYERS = "registry_players"
PLAYER_DIM = "player_dim"
TOURNAMENT_DIM = "tournament_dim"
MATCH_DIM = "match_dim"

# Text columns of a landed fixture snapshot, in landing order.
FIXTURE_TEXT_COLUMNS = (
    "event_key",
    "tournament_key",
    "tournament_name",
    "event_type_type",
    "tournament_season",
    "tournament_round",
    "event_date",
    "event_time",
    "event_final_result",
    "first_player_key",
    "second_player_key",
    "event_first_player",
    "event_second_player",
    "event_winner",
    "event_status",
    "statistics",
)
FIXTURE_COLUMNS = ("src_ord", "snapshot_ts", "feed_date") + FIXTURE_TEXT_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fixture_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FIXTURE_SNAPSHOTS)


def feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_RESPONSES)


def fixture_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FIXTURE_RESPONSES)


def registry_players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY_PLAYERS)


def player_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLAYER_DIM)


def tournament_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOURNAMENT_DIM)


def match_dim(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MATCH_DIM)
