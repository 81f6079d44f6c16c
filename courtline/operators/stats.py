"""Embedded statistics: decode, filter to usable entries, pivot to a wide table.

Statistics arrive as list text inside each fixture row.  ``explode_stats``
turns them into one row per object entry; ``stats_long`` keeps the usable
match-period entries with a known label; the pivots pick, per match, player
and statistic, the first entry (in landing order, then list position) whose
raw value is present.  The pivot is one ``groupBy`` with a conditional
``min_by`` per statistic: one shuffle, combined on the map side, so a match
landed many times sends one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.literals import with_decoded_objects
from courtline.functions.text import normalize_label, order_key, percent_to_number

# Normalised feed label -> statistic column, for the 17 statistics the model
# keeps; three labels are renamed, the other fourteen keep their label.
STAT_LABELS = {
    "aces": "ace",
    "double_faults": "df",
    "service_points_won": "svpt",
    "1st_serve_percentage": "1st_serve_percentage",
    "1st_serve_points_won": "1st_serve_points_won",
    "2nd_serve_points_won": "2nd_serve_points_won",
    "break_points_saved": "break_points_saved",
    "1st_return_points_won": "1st_return_points_won",
    "2nd_return_points_won": "2nd_return_points_won",
    "break_points_converted": "break_points_converted",
    "return_points_won": "return_points_won",
    "total_points_won": "total_points_won",
    "last_10_balls": "last_10_balls",
    "match_points_saved": "match_points_saved",
    "service_games_won": "service_games_won",
    "return_games_won": "return_games_won",
    "total_games_won": "total_games_won",
}
STAT_COLUMNS = tuple(STAT_LABELS.values())

MATCH_PERIOD = "match"

ENTRY_SCHEMA = "struct<player_key:string, stat_period:string, stat_name:string, stat_value:string>"


def stat_column_for(label: Column) -> Column:
    """Statistic column a raw label maps to, or null for unknown labels."""
    mapping = F.create_map(*[F.lit(x) for pair in STAT_LABELS.items() for x in pair])
    return F.try_element_at(mapping, normalize_label(label))


def explode_stats(fixtures: DataFrame, python_fallback: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object entry of each fixture row's statistics list.

    Non-object elements are skipped but keep their place in ``position``;
    rows whose text is not a readable list give nothing.  Copies of a row
    give their entries again.  Entries are parsed before the explode, and
    ``posexplode_outer`` keeps Catalyst from pushing a copy of the decoding
    below the generator, so every text is decoded exactly once.  ``keep``
    columns are carried along.
    """
    rows = fixtures.select(*keep, "src_ord", F.col("event_key").alias("match_id"), "statistics")
    decoded = with_decoded_objects(rows, "statistics", "_entries", ENTRY_SCHEMA, python_fallback)
    entries = decoded.select(*keep, "src_ord", "match_id", F.posexplode_outer("_entries").alias("position", "_e"))
    entries = entries.filter(F.col("_e").isNotNull())
    entry = F.col("_e")
    return entries.select(
        *keep,
        "src_ord",
        "match_id",
        F.col("position").cast("int").alias("position"),
        entry.getField("player_key").alias("player_key"),
        entry.getField("stat_period").alias("stat_period"),
        entry.getField("stat_name").alias("stat_name"),
        entry.getField("stat_value").alias("stat_value"),
    )


def match_entries(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Entries with period exactly ``match`` and a known label, mapped to their statistic column."""
    statistic = stat_column_for(F.col("stat_name"))
    return (
        entries.filter(F.col("stat_period") == MATCH_PERIOD)
        .select(
            *keep,
            "src_ord",
            "position",
            "match_id",
            F.col("player_key").alias("player_id"),
            statistic.alias("statistic"),
            F.col("stat_value").alias("value"),
        )
        .filter(F.col("statistic").isNotNull())
    )


def stats_long(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable entries: period exactly ``match``, a known label, match and player present."""
    return match_entries(entries, keep).filter(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())


def _first_per_statistic(long: DataFrame, value: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    present = long.filter(F.col("value").isNotNull()).select(
        *keys,
        "match_id",
        "player_id",
        "statistic",
        value.alias("_v"),
        order_key("src_ord", "position").alias("_ord"),
    )
    aggs = [
        F.min_by("_v", F.when(F.col("statistic") == name, F.col("_ord"))).alias(name) for name in STAT_COLUMNS
    ]
    return present.groupBy(*keys, "match_id", "player_id").agg(*aggs)


def pivot_first_raw(long: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Wide table of raw text: the first non-null raw value per match, player and statistic."""
    return _first_per_statistic(long, F.col("value"), keys)


def pivot_first_number(long: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Wide numeric table: the first non-null raw value wins, then ``%`` is removed and it is read as a number.

    A winning value that does not parse (``3/5``) gives null; a later value
    never replaces it.  The number is computed before the aggregate, so the
    shuffle carries one DOUBLE per statistic instead of text.
    """
    return _first_per_statistic(long, percent_to_number(F.col("value")), keys)
