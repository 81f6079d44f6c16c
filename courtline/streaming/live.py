"""The newest known state of every match, kept while raw feed responses stream in.

Responses may arrive in any order and more than once.  Each micro-batch
writes the newest record it holds of every match, with the run, response and
position that it came from, to a folder of its own; a batch repeated after a
failure writes the same folder again.  The state of a match is the record
with the largest of these, so neither arrival order nor batch size nor
restarts change it.  Rejected responses go to a quarantine folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.plans.batches import fixture_records, fixture_rows
from courtline.plans.reports import winner_id
from courtline.sources.feed import feed_rejects

RESPONSE_SCHEMA = "response_id bigint, run_ts timestamp, feed_date date, page int, http_status int, body string"
STATE_SCHEMA = (
    "match_id string, place struct<run_ts: timestamp, response_id: bigint, position: int>, state struct<feed_date: date, run_ts: timestamp, "
    "tournament_id: string, first_player_id: string, second_player_id: string, score: string, status: string, winner_id: string>"
)
STATE_FIELDS = ("event_key", "tournament_key", "first_player_key", "second_player_key", "event_final_result", "event_status", "event_winner")
REJECT_SCHEMA = "response_id bigint, dataset string, feed_date date, reason string, body_head string"


def newest_states(responses: DataFrame) -> DataFrame:
    """``match_id, place, state`` of the newest record of every match in ``responses``; records without a match are skipped."""
    rows = fixture_rows(fixture_records(responses), STATE_FIELDS).filter(F.col("event_key").isNotNull())
    state = F.struct(
        "feed_date",
        F.col("snapshot_ts").alias("run_ts"),
        F.col("tournament_key").alias("tournament_id"),
        F.col("first_player_key").alias("first_player_id"),
        F.col("second_player_key").alias("second_player_id"),
        F.col("event_final_result").alias("score"),
        F.col("event_status").alias("status"),
        winner_id().alias("winner_id"),
    )
    place = F.struct(F.col("snapshot_ts").alias("run_ts"), "src_ord.response_id", "src_ord.position")
    return _newest(rows.select(F.col("event_key").alias("match_id"), place.alias("place"), state.alias("state")))


def _newest(states: DataFrame) -> DataFrame:
    return states.groupBy("match_id").agg(F.max("place").alias("place"), F.max_by("state", "place").alias("state"))


def start_match_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Take in the response files that have arrived in ``source`` since the last run, then stop.

    Progress, states and quarantine are kept under ``root``.
    """

    def take_in(batch: DataFrame, batch_id: int) -> None:
        newest_states(batch).write.mode("overwrite").parquet(os.path.join(root, "states", f"batch={batch_id}"))
        rejects = feed_rejects(batch.withColumn("dataset", F.lit("fixtures")))
        rejects.write.mode("overwrite").parquet(os.path.join(root, "quarantine", f"batch={batch_id}"))

    responses = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = responses.writeStream.foreachBatch(take_in).option("checkpointLocation", os.path.join(root, "progress"))
    return writer.trigger(availableNow=True).start()


def live_matches(spark: SparkSession, root: str) -> DataFrame:
    """The newest known state of every match taken in so far."""
    states = spark.read.schema(STATE_SCHEMA).parquet(os.path.join(root, "states"))
    return _newest(states).select("match_id", "state.*")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Each rejected response once, with its reason and the start of its body."""
    return spark.read.schema(REJECT_SCHEMA).parquet(os.path.join(root, "quarantine")).dropDuplicates(["response_id"])
