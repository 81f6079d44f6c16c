"""Incremental loads driven by Structured Streaming.

Landed fixture files are read as a stream (in landing order).  Two loads:

* ``start_dimension_stream`` - every micro-batch inserts the players,
  tournaments and matches it first sees into the targets, insert-only, so
  a replayed batch (after a restart) and exact copies change nothing.
  Rows are stored as built (nulls stay null, keys compared null-safely),
  unlike the batch load, which applies the relational null policy;
* ``start_stats_stream`` - a streaming aggregation keeps, per (match,
  player) and statistic, the first non-null raw value in (src_ord,
  position) order in Spark's state store (bounded by the keys seen); each
  micro-batch appends the rows it updated to a change log, from which
  ``current_stats`` reads the newest row per key.

Progress lives in the checkpoint folder, so a stopped stream resumes where
it left off without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.text import order_key, percent_to_number
from courtline.operators.stats import STAT_COLUMNS, explode_stats, stats_long
from courtline.plans import model
from courtline.plans.load import Store, append_dimension
from courtline.sources.targets import read_if_exists

FIXTURE_STREAM_SCHEMA = (
    "src_ord bigint, snapshot_ts timestamp, feed_date date, event_key string, tournament_key string, "
    "tournament_name string, event_type_type string, tournament_season string, tournament_round string, "
    "event_date string, event_time string, event_final_result string, first_player_key string, "
    "second_player_key string, event_first_player string, event_second_player string, event_winner string, "
    "event_status string, statistics string"
)


def read_fixture_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FIXTURE_STREAM_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def start_dimension_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the insert-only dimension load; processes what is available, then stops."""

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        built = {
            "players": model.build_players(batch),
            "tournaments": model.build_tournaments(batch),
            "matches": model.build_matches(batch),
        }
        for dim in ("players", "tournaments", "matches"):
            append_dimension(batch.sparkSession, built[dim], store.dimension(dim), null_policy=False)

    # A micro-batch holds every column of its stream, and statistics are most of a fixture's text.
    stream = read_fixture_stream(spark, source, files_per_batch).drop("statistics")
    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stats_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per (match, player), the first present value of each statistic."""
    long = stats_long(explode_stats(stream, python_fallback=True))
    present = long.filter(F.col("value").isNotNull()).select(
        "match_id", "player_id", "statistic", percent_to_number("value").alias("_v"), order_key("src_ord", "position").alias("_ord")
    )
    aggs = [F.min_by("_v", F.when(F.col("statistic") == c, F.col("_ord"))).alias(c) for c in STAT_COLUMNS]
    return present.groupBy("match_id", "player_id").agg(*aggs)


def start_stats_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start maintaining the wide statistics table under ``table_root`` as a change log.

    Each micro-batch writes only the (match, player) rows its data updated,
    to ``epoch=<batch id>`` (a replayed batch rewrites its own folder, so
    replays are idempotent); ``current_stats`` reads the newest row per key.
    Writes are proportional to the changes, not to the table.
    """

    def publish(updates: DataFrame, epoch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{table_root}/epoch={epoch_id}")

    stream = read_fixture_stream(spark, source, files_per_batch)
    return (
        stats_state(stream)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_stats(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The wide statistics table: per (match, player), the row of the latest epoch that updated it."""
    log = read_if_exists(spark, table_root)
    if log is None:
        return None
    newest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in STAT_COLUMNS]), "epoch").alias("_row")
    latest = log.groupBy("match_id", "player_id").agg(newest)
    return latest.select("match_id", "player_id", *[F.col("_row").getField(c).alias(c) for c in STAT_COLUMNS])
