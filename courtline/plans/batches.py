"""Daily fixture batches straight from the feed's paged responses.

A feed date is fetched by several runs, each answering in pages.  The batch
of a date is all fixture records of its newest run that delivered any, in
the order of response id and position, which takes the place of a landing
order.  Every field is text, numbers as spelled; a field that no record has
is a typed null like any other, so the five tables always have their types.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.json_text import unmarked
from courtline.operators.stats import STAT_COLUMNS
from courtline.plans import model
from courtline.plans.feeds import RECORD_JSON
from courtline.plans.snapshots import latest_batches
from courtline.sources.feed import marked_records
from courtline.sources.tables import FIXTURE_TEXT_COLUMNS


def fixture_records(responses: DataFrame) -> DataFrame:
    """Marked fixture records of all accepted responses with their ``snapshot_ts``; elements that aren't objects are skipped."""
    records = marked_records(responses.withColumn("dataset", F.lit("fixtures")), ("run_ts",))
    return records.filter(F.col("record").startswith("{")).withColumnRenamed("run_ts", "snapshot_ts")


def fixture_rows(records: DataFrame, columns: Sequence[str] = FIXTURE_TEXT_COLUMNS) -> DataFrame:
    """Fixture records as snapshot rows with the text ``columns``: ``src_ord`` is the pair of response id and position."""
    fields = F.from_json("record", ", ".join(f"{c} string" for c in columns), RECORD_JSON)
    # A generator's rows are filtered after it, so that no filter parses the record again.
    rows = records.select("response_id", "position", "feed_date", "snapshot_ts", F.inline(F.array(fields)))
    return rows.select(
        F.struct("response_id", "position").alias("src_ord"),
        "snapshot_ts",
        "feed_date",
        *[unmarked(c).alias(c) for c in columns],
    )


def newest_batches(responses: DataFrame) -> DataFrame:
    """The batch of every feed date in ``responses``, as snapshot rows."""
    return fixture_rows(latest_batches(fixture_records(responses)))


def write_tables(batches: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build the five tables of every feed date, write them under ``root`` by ``feed_date`` and read them back."""
    written = {}
    for name, rows in model.normalise_fixtures(batches, ("feed_date",), python_fallback=False).items():
        path = os.path.join(root, name)
        rows.hint("rebalance", "feed_date").write.partitionBy("feed_date").parquet(path)
        written[name] = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written


def participation_sheet(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each participation, with everything its own date's batch says of player, match, tournament and statistics."""
    matches = tables["matches"]
    tournaments = tables["tournaments"].select(
        "feed_date", "tournament_id", F.col("name").alias("tournament_name"), "tournament_type", "event_date"
    )
    joined = (
        tables["match_players"]
        .join(tables["players"], ["feed_date", "player_id"], "left")
        .join(matches, ["feed_date", "match_id"], "left")
        .join(tournaments, ["feed_date", "tournament_id"], "left")
        .join(tables["match_player_stats"], ["feed_date", "match_id", "player_id"], "left")
    )
    return joined.select(
        "feed_date",
        "match_id",
        "player_id",
        "is_winner",
        "full_name",
        "tournament_id",
        "tournament_name",
        "tournament_type",
        "event_date",
        "season",
        "round",
        "score",
        "start_ts",
        *[F.col(f"`{c}`") for c in STAT_COLUMNS],
    )


def normalised_batches(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Write the batches and their five tables under ``root`` and return their participation sheet."""
    batches = newest_batches(responses)
    # Written once: every table would otherwise read all responses again.
    path = os.path.join(root, "batches")
    batches.write.parquet(path)
    return participation_sheet(write_tables(spark.read.schema(batches.schema).parquet(path), os.path.join(root, "tables")))
