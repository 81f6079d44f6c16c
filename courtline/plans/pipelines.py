"""The daily run, end to end: from the feed's responses to loaded targets.

``run_daily`` accepts or quarantines responses, lands the records of every
fetch run as a stamped snapshot, builds the five tables of each feed date
from its newest run, exports them, replaces the facts of these dates and
adds players, tournaments and matches that the targets lack.  All dates are
handled in one job, with the result of running them one by one from the
newest to the oldest.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import load, model
from courtline.plans.batches import fixture_records, newest_batches
from courtline.sources import landing
from courtline.sources.feed import feed_rejects


@dataclass(frozen=True)
class DailyRun:
    """What a run did: ``report`` lists ``(table_name, rows_built, rows_written)``, ``rejects`` the quarantined responses."""

    dates: list[dt.date]
    report: DataFrame
    rejects: DataFrame


def run_daily(
    spark: SparkSession, responses: DataFrame, store: load.Store, root: str, dates: Iterable[dt.date] | None = None
) -> DailyRun:
    """Run the given feed dates, by default all that ``responses`` hold.

    ``responses`` has a row for each page: ``response_id, feed_date, run_ts,
    http_status, body``.  Everything but the targets is written under
    ``root``, a new folder for each run: ``quarantine``, ``landing``,
    ``batches`` and ``exports``.  Running a date again leaves facts and
    targets as they are.
    """
    if dates is None:
        dates = [row.feed_date for row in responses.select("feed_date").distinct().collect()]
    dates = sorted(set(dates), reverse=True)
    wanted = responses.filter(F.col("feed_date").isin(dates))

    quarantine = os.path.join(root, "quarantine")
    feed_rejects(wanted.withColumn("dataset", F.lit("fixtures"))).write.parquet(quarantine)
    landing.land(fixture_records(wanted), os.path.join(root, "landing"))
    batches = newest_batches(wanted)
    batches.write.parquet(os.path.join(root, "batches"))
    batches = spark.read.schema(batches.schema).parquet(os.path.join(root, "batches"))

    built = model.normalise_fixtures(batches, ("feed_date",), python_fallback=False)
    exported = load.export_tables(built, os.path.join(root, "exports")).collect()  # one row for each table
    facts = load.refresh_facts(spark, {name: built[name] for name in model.FACTS}, store, dates)
    added = load.merge_newest(spark, model.stored_dimensions(batches, ("feed_date",)), store)
    written = facts | {name: rows.count() for name, rows in added.items()}
    report = [(row.table_name, row.rows, written[row.table_name]) for row in exported]
    return DailyRun(
        dates,
        spark.createDataFrame(report, "table_name string, rows_built bigint, rows_written bigint"),
        spark.read.parquet(quarantine),
    )


def loaded_participation(spark: SparkSession, store: load.Store, dates: list[dt.date]) -> DataFrame:
    """Participation facts of ``dates`` with the names, tournament, score and start that the targets hold."""
    facts = spark.read.parquet(store.path("match_players")).filter(F.col("feed_date").isin(dates))
    players = spark.read.parquet(store.path("players")).select("player_id", "full_name")
    matches = spark.read.parquet(store.path("matches")).select("match_id", "tournament_id", "score", "start_ts")
    tournaments = spark.read.parquet(store.path("tournaments")).select("tournament_id", F.col("name").alias("tournament_name"))
    joined = facts.join(players, "player_id", "left").join(matches, "match_id", "left").join(tournaments, "tournament_id", "left")
    return joined.select(
        "feed_date", "match_id", "player_id", "is_winner", "full_name", "tournament_id", "tournament_name", "score", "start_ts"
    )
