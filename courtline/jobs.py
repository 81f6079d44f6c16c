"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads the landed and loaded tables it needs from ``folder`` (one
Parquet dataset per table, see ``courtline.sources.tables``) and returns a
DataFrame.  Jobs that write intermediate or landed files put them in a new
folder under the session's shared checkpoint folder; loads into targets take
these as arguments and live in ``courtline.plans``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import stats as stat_ops
from courtline.operators.reshape import keep_first as keep_first_rows
from courtline.plans import batches, feeds, form, linkage, load, model, reports, snapshots
from courtline.session import run_folder
from courtline.sources import feed, landing, tables
from courtline.sources.registry import land_registry, read_registry_csv
from courtline.sources.targets import read_existing_keys as existing_keys_of
from courtline.sources.targets import target_paths_in


def _fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return tables.fixture_snapshots(spark, folder)


# ---------------------------------------------------------------- builders


def build_players(spark: SparkSession, folder: str) -> DataFrame:
    return model.build_players(_fixtures(spark, folder))


def build_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    return model.build_tournaments(_fixtures(spark, folder))


def build_matches(spark: SparkSession, folder: str) -> DataFrame:
    return model.build_matches(_fixtures(spark, folder))


def build_match_players(spark: SparkSession, folder: str) -> DataFrame:
    return model.build_match_players(_fixtures(spark, folder))


def build_match_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return model.build_match_player_stats(_fixtures(spark, folder))


def explode_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stat_ops.explode_stats(_fixtures(spark, folder))


def stats_long(spark: SparkSession, folder: str) -> DataFrame:
    return stat_ops.stats_long(stat_ops.explode_stats(_fixtures(spark, folder)))


def pivot_first(spark: SparkSession, folder: str) -> DataFrame:
    return stat_ops.pivot_first_raw(stat_ops.stats_long(stat_ops.explode_stats(_fixtures(spark, folder))))


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    cols = (
        "src_ord",
        "event_key",
        "tournament_key",
        "event_date",
        "event_time",
        "event_final_result",
        "event_winner",
        "statistics",
    )
    return keep_first_rows(_fixtures(spark, folder).select(*cols), "event_key", "src_ord")


def stack_roles(spark: SparkSession, folder: str) -> DataFrame:
    return model.player_offers(_fixtures(spark, folder))


def project_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    return model.project_fixture_fields(_fixtures(spark, folder))


def conform_stats_types(spark: SparkSession, folder: str) -> DataFrame:
    return model.conform_stats_types(model.build_match_player_stats(_fixtures(spark, folder)))


def apply_null_policy(spark: SparkSession, folder: str) -> DataFrame:
    return model.apply_null_policy(model.build_matches(_fixtures(spark, folder)))


def normalise_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """The five tables of all landed rows, reported as (table_name, rows) so one job runs them all."""
    built = model.normalise_fixtures(_fixtures(spark, folder))
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in built.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- reports


def latest_match_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_match_state(_fixtures(spark, folder))


def player_win_loss(spark: SparkSession, folder: str) -> DataFrame:
    return reports.player_win_loss(reports.match_states(_fixtures(spark, folder), with_event_date=False))


def pre_match_form(spark: SparkSession, folder: str) -> DataFrame:
    return form.pre_match_form(_fixtures(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return reports.head_to_head(reports.match_states(_fixtures(spark, folder), with_event_date=False))


def tournament_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tournament_summary(reports.match_states(_fixtures(spark, folder)))


def player_serve_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.player_serve_profile(model.build_match_player_stats(_fixtures(spark, folder)))


def daily_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_match_counts(_fixtures(spark, folder))


def stat_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stat_leaders(model.build_match_player_stats(_fixtures(spark, folder)))


def tournament_player_counts(spark: SparkSession, folder: str) -> DataFrame:
    fixtures = _fixtures(spark, folder)
    participation = model.build_match_players(fixtures, keep=("feed_date",))
    return reports.tournament_player_counts(participation, model.build_matches(fixtures))


def approx_distinct_opponents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_opponents(_fixtures(spark, folder))


def approx_stat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_stat_quantiles(model.build_match_player_stats(_fixtures(spark, folder)))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.latest_snapshot(_fixtures(spark, folder))


def rescheduled_matches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rescheduled_matches(_fixtures(spark, folder))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_landings(_fixtures(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_landings(_fixtures(spark, folder))


def score_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_history(_fixtures(spark, folder))


def player_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    fixtures = _fixtures(spark, folder)
    return reports.player_name_variants(model.player_offers(fixtures), model.build_players(fixtures))


def stats_decode_failures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stats_decode_failures(_fixtures(spark, folder))


def stat_value_failures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stat_value_failures(
        stat_ops.pivot_first_raw(stat_ops.stats_long(stat_ops.explode_stats(_fixtures(spark, folder))))
    )


def stat_label_map(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stat_label_map(stat_ops.explode_stats(_fixtures(spark, folder)))


def percent_to_number(spark: SparkSession, folder: str) -> DataFrame:
    return reports.percent_to_number_values(stat_ops.stats_long(stat_ops.explode_stats(_fixtures(spark, folder))))


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parse_event_times(_fixtures(spark, folder))


def key_format_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_format_anomalies(_fixtures(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.snapshot_changes(_fixtures(spark, folder))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    fixtures = _fixtures(spark, folder)
    entries = stat_ops.match_entries(stat_ops.explode_stats(fixtures))
    return reports.drop_null_keys(fixtures, entries, model.first_offers(fixtures))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    built = model.normalise_fixtures(_fixtures(spark, folder))
    return reports.orphan_references(
        built, tables.player_dim(spark, folder), tables.tournament_dim(spark, folder), tables.match_dim(spark, folder)
    )


def filter_feed(spark: SparkSession, folder: str, feed_date=None, tournament_key=None, player_key=None) -> DataFrame:
    """Rows of the newest run of ``feed_date`` (default: the latest feed date landed)."""
    fixtures = _fixtures(spark, folder)
    if feed_date is None:
        feed_date = fixtures.agg(F.max("feed_date")).first()[0]
    rows = snapshots.filter_feed(fixtures, feed_date, tournament_key, player_key)
    return rows.select("src_ord", "event_key", "tournament_key", "first_player_key", "second_player_key", "event_date")


# ---------------------------------------------------------------- feed


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_responses(spark, folder)


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_records(_responses(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_rejects(_responses(spark, folder))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_health(_responses(spark, folder))


def order_columns(spark: SparkSession, folder: str) -> DataFrame:
    return feed.order_columns_report(feed.feed_records(_responses(spark, folder)))


def coerce_feed_values(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.coerce_feed_values(feeds.odds_flatten(_responses(spark, folder)))


def latest_odds(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.latest_odds(feeds.odds_flatten(_responses(spark, folder)))


def odds_movement(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.odds_movement(feeds.odds_flatten(_responses(spark, folder)))


def players_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.players_flatten(_responses(spark, folder))


def fixtures_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.fixtures_from_responses(_responses(spark, folder)).select(*feeds.FIXTURES_FROM_RESPONSES_COLUMNS)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    built = model.normalise_fixtures(_fixtures(spark, folder))
    responses = _responses(spark, folder)
    records = feed.feed_records(responses)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in built.items()]
    per_dataset = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    for ds in ("fixtures", "odds", "players"):
        parts.append(
            per_dataset.filter(F.col("dataset") == ds)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .select(F.lit(f"{ds}_records").alias("name"), "rows")
        )
    parts.append(feed.feed_rejects(responses).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rejects").alias("name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fixture_batch_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Participation of every feed date's newest fetch run, with all that its batch says of players, matches and statistics."""
    return batches.normalised_batches(spark, tables.fixture_responses(spark, folder), run_folder(spark, "batches"))


def odds_snapshot_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the odds and player records, landed as CSV snapshots and read back."""
    root, datasets = run_folder(spark, "landing"), ("odds", "players")
    report = feeds.land_feed(_responses(spark, folder), root, datasets)
    landed = [row.dataset for row in report.collect() if row.written]
    values = [landing.landed_values(spark, root, dataset) for dataset in landed]
    return functools.reduce(DataFrame.unionByName, values) if values else landing.no_values(spark)


# ---------------------------------------------------------------- registry


def _players(spark: SparkSession, folder: str) -> DataFrame:
    return tables.player_dim(spark, folder)


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.registry_players(spark, folder)


def registry_clean(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.registry_clean(_registry(spark, folder))


def registry_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.registry_birth_dates(_registry(spark, folder))


def registry_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.registry_name_keys(_registry(spark, folder))


def registry_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.registry_key_collisions(_registry(spark, folder))


def link_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.link_by_name(_players(spark, folder), _registry(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.fill_missing(_players(spark, folder), _registry(spark, folder)).drop("n_candidates")


def registry_linkage(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.registry_linkage(_players(spark, folder), _registry(spark, folder))


def unlinked_players(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.unlinked_players(linkage.registry_linkage(_players(spark, folder), _registry(spark, folder)))


def link_coverage_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.link_coverage_by_country(
        linkage.registry_linkage(_players(spark, folder), _registry(spark, folder))
    )


def player_registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded players and those new in the feed, enriched from a landed copy of the registry."""
    run = run_folder(spark, "players")
    landed, version = os.path.join(run, "registry"), os.path.join(run, "players")
    land_registry(_registry(spark, folder), landed)
    linkage.load_players(_players(spark, folder), build_players(spark, folder), read_registry_csv(spark, landed), version)
    return spark.read.parquet(version)


# ---------------------------------------------------------------- targets


def upsert_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The new version of the matches table: newest landed states over stored rows."""
    version = run_folder(spark, "matches")
    load.upserted_matches(tables.match_dim(spark, folder), _fixtures(spark, folder)).write.parquet(version)
    return spark.read.parquet(version)


def read_existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return existing_keys_of(spark, target_paths_in(folder))


def new_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    built = model.normalise_fixtures(_fixtures(spark, folder))
    return load.new_dimension_rows(built, existing_keys_of(spark, target_paths_in(folder)))


def player_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of players connected through matches against each other."""
    from courtline.operators.graph import connected_components

    fixtures = _fixtures(spark, folder)
    p1, p2 = F.col("first_player_key"), F.col("second_player_key")
    edges = fixtures.select(p1.alias("src"), p2.alias("dst")).filter(p1.isNotNull() & p2.isNotNull())
    singles = fixtures.select(F.explode(F.array(p1, p2)).alias("src")).filter(F.col("src").isNotNull())
    loops = singles.select("src", F.col("src").alias("dst"))
    components = connected_components(edges.unionByName(loops))
    return components.select(F.col("node").alias("player_id"), "component", "size")


def set_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Games per set and player from accepted fixture records."""
    return feeds.set_scores(_responses(spark, folder))


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and season: matches with statistics and mean serve and point figures."""
    fixtures = _fixtures(spark, folder)
    return reports.player_season_stats(model.build_match_player_stats(fixtures), model.build_matches(fixtures))
