"""The tennis model: five normalised tables built from landed fixture rows.

``players``, ``tournaments`` and ``matches`` are dimensions keyed by the
feed's ids, each row taken from the first landing (smallest ``src_ord``);
``match_players`` (participation) and ``match_player_stats`` (per-match,
per-player statistics) are facts.  Every builder is a lazy plan over the
same fixture rows; participation needs no shuffle, the others one each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.text import (
    FIRST_PLAYER,
    SECOND_PLAYER,
    combine_date_time,
    order_key,
    parse_iso_date,
    smallint_truncated,
    winner_flag,
)
from courtline.operators.reshape import column_or_null, keep_first, stack_slots
from courtline.operators.stats import (
    STAT_COLUMNS,
    explode_stats,
    pivot_first_number,
    stats_long,
)
from courtline.sources.tables import FIXTURE_TEXT_COLUMNS

TABLE_NAMES = ("players", "tournaments", "matches", "match_players", "match_player_stats")
DIMENSIONS = {"players": "player_id", "tournaments": "tournament_id", "matches": "match_id"}
FACTS = ("match_players", "match_player_stats")

# Fixture field -> normalised name, as read by the table builders.
FIXTURE_FIELDS = (
    ("match_id", "event_key"),
    ("tournament_id", "tournament_key"),
    ("name", "tournament_name"),
    ("tournament_type", "event_type_type"),
    ("season", "tournament_season"),
    ("round", "tournament_round"),
    ("score", "event_final_result"),
    ("first_player_id", "first_player_key"),
    ("second_player_id", "second_player_key"),
    ("first_name", "event_first_player"),
    ("second_name", "event_second_player"),
    ("winner", "event_winner"),
)


def project_fixture_fields(fixtures: DataFrame) -> DataFrame:
    """Fixture fields renamed for normalisation; absent columns read as STRING nulls."""
    return fixtures.select(
        column_or_null(fixtures, "src_ord", "bigint").alias("src_ord"),
        *[column_or_null(fixtures, src).alias(out) for out, src in FIXTURE_FIELDS],
    )


def with_fixture_fields(fixtures: DataFrame) -> DataFrame:
    """``fixtures`` with every field that the builders read; absent ones are added as STRING nulls."""
    absent = [c for c in FIXTURE_TEXT_COLUMNS if c not in fixtures.columns]
    return fixtures.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else fixtures


def player_offers(fixtures: DataFrame) -> DataFrame:
    """Both player slots of every fixture row as ``(src_ord, slot, player_id, full_name)``, nulls and copies kept."""
    return player_offers_with(fixtures, ())


def player_offers_with(fixtures: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return stack_slots(
        with_fixture_fields(fixtures),
        [
            {"player_id": "first_player_key", "full_name": "event_first_player"},
            {"player_id": "second_player_key", "full_name": "event_second_player"},
        ],
        keep=[*keys, "src_ord"],
    ).select(*keys, "src_ord", F.col("slot").cast("int").alias("slot"), "player_id", "full_name")


def first_offers(fixtures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per player id, the name of its first offer by (slot, src_ord); the name may be null."""
    offers = player_offers_with(fixtures, keys).filter(F.col("player_id").isNotNull())
    chosen = F.min_by("full_name", order_key("slot", "src_ord")).alias("full_name")
    return offers.groupBy(*keys, "player_id").agg(chosen)


def build_players(fixtures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per player id; the first offer by (slot, src_ord) names it; unnamed choices are dropped."""
    return first_offers(fixtures, keys).filter(F.col("full_name").isNotNull())


def build_tournaments(fixtures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per tournament key (null included) from its first fixture row."""
    first = keep_first(
        with_fixture_fields(fixtures).select(*keys, "src_ord", "tournament_key", "tournament_name", "event_type_type", "event_date"),
        [*keys, "tournament_key"],
        "src_ord",
    )
    return first.select(
        *keys,
        F.col("tournament_key").alias("tournament_id"),
        F.col("tournament_name").alias("name"),
        F.col("event_type_type").alias("tournament_type"),
        parse_iso_date("event_date").alias("event_date"),
    )


def match_row(fixtures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Match fields of each fixture row, with the zone-less start parsed."""
    return with_fixture_fields(fixtures).select(
        *keys,
        "src_ord",
        F.col("event_key").alias("match_id"),
        F.col("tournament_key").alias("tournament_id"),
        F.col("tournament_season").alias("season"),
        F.col("tournament_round").alias("round"),
        F.col("event_final_result").alias("score"),
        combine_date_time("event_date", "event_time").alias("start_ts"),
    )


MATCH_COLUMNS = ("match_id", "tournament_id", "season", "round", "score", "start_ts")


def build_matches(fixtures: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per match key (null included) from its first fixture row."""
    first = keep_first(match_row(fixtures, keys), [*keys, "match_id"], "src_ord", (*keys, "src_ord") + MATCH_COLUMNS)
    return first.select(*keys, *MATCH_COLUMNS)


def build_match_players(fixtures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Participation rows, one per fixture row and non-null player slot; repeats kept, no shuffle."""
    slots = F.array(
        F.struct(
            F.col("first_player_key").alias("player_id"),
            winner_flag("event_winner", FIRST_PLAYER).alias("is_winner"),
        ),
        F.struct(
            F.col("second_player_key").alias("player_id"),
            winner_flag("event_winner", SECOND_PLAYER).alias("is_winner"),
        ),
    )
    rows = with_fixture_fields(fixtures).filter(F.col("event_key").isNotNull()).select(
        *keep, F.col("event_key").alias("match_id"), F.inline(slots)
    )
    return rows.filter(F.col("player_id").isNotNull()).select(*keep, "match_id", "player_id", "is_winner")


def build_match_player_stats(
    fixtures: DataFrame, python_fallback: bool = True, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Wide statistics per (match, player): all 17 columns, first non-null raw value wins."""
    entries = explode_stats(with_fixture_fields(fixtures), python_fallback, keys)
    wide = pivot_first_number(stats_long(entries, keys), keys)
    return wide.select(*keys, "match_id", "player_id", *[F.col(f"`{c}`") for c in STAT_COLUMNS])


def normalise_fixtures(
    fixtures: DataFrame, keys: tuple[str, ...] = (), python_fallback: bool = True
) -> dict[str, DataFrame]:
    """All five tables of one batch of fixture rows, as lazy plans over the same input.

    ``keys`` (for example ``("feed_date",)``) builds each table per value of
    those columns, so several daily batches are normalised in one job.
    """
    return {
        "players": build_players(fixtures, keys),
        "tournaments": build_tournaments(fixtures, keys),
        "matches": build_matches(fixtures, keys),
        "match_players": build_match_players(fixtures, keys),
        "match_player_stats": build_match_player_stats(fixtures, python_fallback, keys),
    }


KEY_WIDTH = 50  # storage width of the id columns (VARCHAR(50))


def _bounded_key(name: str) -> Column:
    """The id as text; a value wider than the storage column fails the job instead of being cut."""
    text = F.col(name).cast("string")
    too_wide = F.raise_error(F.concat(F.lit(f"{name} longer than {KEY_WIDTH} characters: "), text))
    return F.when(F.length(text) > KEY_WIDTH, too_wide).otherwise(text)


def conform_stats_types(stats: DataFrame) -> DataFrame:
    """Statistics in storage types: SMALLINT truncated toward zero, out-of-range and NaN as null.

    Ids wider than 50 characters are an error for the load, never truncated.
    """
    return stats.select(
        _bounded_key("match_id").alias("match_id"),
        _bounded_key("player_id").alias("player_id"),
        *[smallint_truncated(F.col(f"`{c}`")).alias(c) for c in STAT_COLUMNS],
    )


def apply_null_policy(df: DataFrame) -> DataFrame:
    """Rows as written to a target: NaN becomes null, then null text becomes ``''``; other nulls stay."""
    cols = []
    for f in df.schema.fields:
        name = f"`{f.name}`"
        type_name = f.dataType.typeName()
        if type_name == "string":
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(f.name))
        elif type_name in ("double", "float"):
            cols.append(F.nanvl(F.col(name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def stored_dimensions(fixtures: DataFrame, keys: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Players, tournaments and matches as they are written to a target, each key once.

    Targets hold ``''`` for null text, keys included.  Null keys become
    ``''`` before the first row of each key is chosen, so a batch with both
    gives one row: the one that landed first.
    """
    fixtures = with_fixture_fields(fixtures)
    keyed = fixtures.withColumns({c: F.coalesce(c, F.lit("")) for c in ("tournament_key", "event_key")})
    built = {
        "players": build_players(fixtures, keys),
        "tournaments": build_tournaments(keyed, keys),
        "matches": build_matches(keyed, keys),
    }
    return {name: apply_null_policy(rows) for name, rows in built.items()}


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements of the builders' results over the landed table
# ``fixture_snapshots``, written from the rules rather than from the code
# above; the tests compare each builder with its statement.

DUCK_ISO_DATE = r"regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
DUCK_CLOCK = r"regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"

BUILD_PLAYERS_SQL = """
WITH offers AS (
  SELECT first_player_key AS player_id, event_first_player AS full_name, 1 AS slot, src_ord FROM fixture_snapshots
  UNION ALL
  SELECT second_player_key, event_second_player, 2, src_ord FROM fixture_snapshots
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY slot, src_ord) AS rn
  FROM offers WHERE player_id IS NOT NULL
)
SELECT player_id, full_name FROM ranked WHERE rn = 1 AND full_name IS NOT NULL
"""

BUILD_TOURNAMENTS_SQL = f"""
SELECT tournament_key AS tournament_id, tournament_name AS name, event_type_type AS tournament_type,
       CASE WHEN {DUCK_ISO_DATE} THEN try_cast(event_date AS DATE) END AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY tournament_key ORDER BY src_ord) AS rn FROM fixture_snapshots)
WHERE rn = 1
"""

BUILD_MATCHES_SQL = f"""
SELECT event_key AS match_id, tournament_key AS tournament_id, tournament_season AS season,
       tournament_round AS round, event_final_result AS score,
       CASE WHEN {DUCK_ISO_DATE} AND {DUCK_CLOCK}
            THEN try_cast(event_date || ' ' || event_time AS TIMESTAMP) END AS start_ts
FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord) AS rn FROM fixture_snapshots)
WHERE rn = 1
"""

BUILD_MATCH_PLAYERS_SQL = """
SELECT event_key AS match_id, first_player_key AS player_id, coalesce(event_winner = 'First Player', false) AS is_winner
FROM fixture_snapshots WHERE event_key IS NOT NULL AND first_player_key IS NOT NULL
UNION ALL
SELECT event_key, second_player_key, coalesce(event_winner = 'Second Player', false)
FROM fixture_snapshots WHERE event_key IS NOT NULL AND second_player_key IS NOT NULL
"""

STACK_ROLES_SQL = """
SELECT src_ord, 1 AS slot, first_player_key AS player_id, event_first_player AS full_name FROM fixture_snapshots
UNION ALL
SELECT src_ord, 2, second_player_key, event_second_player FROM fixture_snapshots
"""

PROJECT_TOLERANT_SQL = """
SELECT src_ord, event_key AS match_id, tournament_key AS tournament_id, tournament_name AS name,
       event_type_type AS tournament_type, tournament_season AS season, tournament_round AS round,
       event_final_result AS score, first_player_key AS first_player_id, second_player_key AS second_player_id,
       event_first_player AS first_name, event_second_player AS second_name, event_winner AS winner
FROM fixture_snapshots
"""

KEEP_FIRST_SQL = """
SELECT src_ord, event_key, tournament_key, event_date, event_time, event_final_result, event_winner, statistics
FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord) AS rn FROM fixture_snapshots)
WHERE rn = 1
"""

APPLY_NULL_POLICY_SQL = f"""
SELECT coalesce(match_id, '') AS match_id, coalesce(tournament_id, '') AS tournament_id,
       coalesce(season, '') AS season, coalesce(round, '') AS round, coalesce(score, '') AS score, start_ts
FROM ({BUILD_MATCHES_SQL})
"""
