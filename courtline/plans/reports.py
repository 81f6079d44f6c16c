"""Analytics and data-quality reports over landed fixtures and the built tables.

All reports are aggregations expressed with built-in functions: map-side
combined, one shuffle per grouping, no Python.  Where a report needs the
same rows under two groupings (for example distinct players per tournament
next to row counts) it aggregates each separately and joins the two small
results instead of counting distinct values over a duplicated input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.literals import failure_kind, with_decoded_list
from courtline.functions.text import (
    DIGITS_ONLY,
    FIRST_PLAYER,
    SECOND_PLAYER,
    combine_date_time,
    normalize_label,
    parse_iso_date,
    percent_to_number,
)
from courtline.operators.reshape import keep_first, keep_last
from courtline.operators.stats import STAT_COLUMNS, stat_column_for
from courtline.plans import model
from courtline.plans.snapshots import latest_batches


def utc_date(ts: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- match state

STATE_COLUMNS = (
    "event_key",
    "src_ord",
    "feed_date",
    "tournament_key",
    "first_player_key",
    "second_player_key",
    "event_final_result",
    "event_status",
    "decided",
    "winner_id",
)


def winner_id() -> Column:
    """The player named as the winner of a fixture row; null if undecided."""
    winner = F.col("event_winner")
    return F.when(winner == FIRST_PLAYER, F.col("first_player_key")).when(winner == SECOND_PLAYER, F.col("second_player_key"))


def match_states(fixtures: DataFrame, with_event_date: bool = True) -> DataFrame:
    """Latest landed row per non-null match key, plus ``winner_slot`` (1, 2 or null) and ``event_date``."""
    cols = (
        "event_key",
        "src_ord",
        "feed_date",
        "tournament_key",
        "first_player_key",
        "second_player_key",
        "event_final_result",
        "event_status",
        "event_winner",
        "event_date",
    )
    if not with_event_date:
        cols = cols[:-1]
    last = keep_last(fixtures.filter(F.col("event_key").isNotNull()).select(*cols), "event_key", "src_ord")
    winner = F.col("event_winner")
    slot = F.when(winner == FIRST_PLAYER, 1).when(winner == SECOND_PLAYER, 2)
    return last.select(
        *cols,
        slot.alias("winner_slot"),
        slot.isNotNull().alias("decided"),
        winner_id().alias("winner_id"),
    )


def latest_match_state(fixtures: DataFrame) -> DataFrame:
    """Per non-null match key, the row with the largest landing order, with decided flag and winner id."""
    return match_states(fixtures, with_event_date=False).select(*STATE_COLUMNS)


def _decided_slots(states: DataFrame) -> DataFrame:
    """One row per decided match and non-null player slot: ``(event_key, player_id, won, ...)``."""
    slots = F.array(
        F.struct(F.col("first_player_key").alias("player_id"), (F.col("winner_slot") == 1).alias("won")),
        F.struct(F.col("second_player_key").alias("player_id"), (F.col("winner_slot") == 2).alias("won")),
    )
    return (
        states.filter("decided")
        .select("event_key", "feed_date", F.inline(slots))
        .filter(F.col("player_id").isNotNull())
    )


def player_win_loss(states: DataFrame) -> DataFrame:
    """Matches, wins, losses and win rate per player over decided latest states."""
    agg = _decided_slots(states).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.col("won").cast("bigint")).alias("wins")
    )
    return agg.select(
        "player_id",
        "matches",
        "wins",
        (F.col("matches") - F.col("wins")).alias("losses"),
        (F.col("wins") / F.col("matches")).alias("win_rate"),
    )


def head_to_head(states: DataFrame) -> DataFrame:
    """Decided meetings per unordered pair (``player_a`` the smaller key), wins per side, last feed date."""
    p1, p2 = F.col("first_player_key"), F.col("second_player_key")
    pairs = states.filter(F.col("decided") & p1.isNotNull() & p2.isNotNull() & (p1 != p2)).select(
        F.least(p1, p2).alias("player_a"), F.greatest(p1, p2).alias("player_b"), "winner_id", "feed_date"
    )
    return pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.when(F.col("winner_id") == F.col("player_a"), 1)).alias("wins_a"),
        F.count(F.when(F.col("winner_id") == F.col("player_b"), 1)).alias("wins_b"),
        F.max("feed_date").alias("last_feed_date"),
    )


def tournament_summary(states: DataFrame) -> DataFrame:
    """Per tournament key (null its own group): matches, distinct players, decided matches, date span."""
    day = parse_iso_date("event_date")
    per_tournament = states.groupBy("tournament_key").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("decided"), 1)).alias("decided"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    slots = F.array(F.col("first_player_key"), F.col("second_player_key"))
    players = (
        states.select("tournament_key", F.explode(slots).alias("player_id"))
        .filter(F.col("player_id").isNotNull())
        .distinct()
        .groupBy("tournament_key")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    joined = per_tournament.join(
        players, per_tournament["tournament_key"].eqNullSafe(players["tournament_key"]), "left"
    )
    return joined.select(
        per_tournament["tournament_key"],
        "matches",
        F.coalesce(F.col("players"), F.lit(0)).cast("bigint").alias("players"),
        "decided",
        "first_day",
        "last_day",
    )


# ---------------------------------------------------------------- statistics


def player_serve_profile(stats: DataFrame) -> DataFrame:
    """Per player: rows with statistics and mean aces, double faults and first-serve percentage."""
    return stats.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("ace").alias("avg_ace"),
        F.avg("df").alias("avg_df"),
        F.avg("`1st_serve_percentage`").alias("avg_first_serve_pct"),
    )


def stat_leaders(stats: DataFrame, top: int = 10) -> DataFrame:
    """Top players by total aces, ties broken by smaller player id; rank 1..top."""
    totals = (
        stats.filter(F.col("ace").isNotNull())
        .groupBy("player_id")
        .agg(F.sum("ace").alias("total_aces"), F.count(F.lit(1)).alias("matches"))
    )
    order = [F.col("total_aces").desc(), F.col("player_id").asc()]
    best = totals.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "player_id", "total_aces", "matches"
    )


def _unpivot_stats(stats: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(f"`{c}`").alias("value")) for c in STAT_COLUMNS])
    return stats.select(F.inline(pairs))


def approx_stat_quantiles(stats: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per statistic: non-null count, approximate median and 90th percentile.

    ``percentile_approx`` bounds the rank error by ``n / accuracy``; 1000
    keeps it at 0.1% of the values, with a sketch small enough to merge
    cheaply on the map side.
    """
    values = _unpivot_stats(stats).filter(F.col("value").isNotNull())
    agg = values.groupBy("statistic").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    )
    spark = stats.sparkSession
    names = spark.createDataFrame([(c,) for c in STAT_COLUMNS], "statistic string")
    joined = names.join(F.broadcast(agg), "statistic", "left")
    return joined.select(
        "statistic",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def stat_value_failures(raw_wide: DataFrame) -> DataFrame:
    """Per statistic: chosen raw values that are present but do not read as numbers, and the smallest one."""
    cells = _unpivot_stats(raw_wide).filter(F.col("value").isNotNull() & percent_to_number("value").isNull())
    return cells.groupBy("statistic").agg(F.count(F.lit(1)).alias("cells"), F.min("value").alias("example"))


def stat_label_map(entries: DataFrame) -> DataFrame:
    """Every distinct label: normalised form, mapped column (or null), entries and match-period entries."""
    agg = (
        entries.filter(F.col("stat_name").isNotNull())
        .groupBy("stat_name")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("stat_period") == "match", 1)).alias("match_entries"),
        )
    )
    return agg.select(
        "stat_name",
        normalize_label("stat_name").alias("normalised"),
        stat_column_for(F.col("stat_name")).alias("column_name"),
        "entries",
        "match_entries",
    )


def percent_to_number_values(long: DataFrame) -> DataFrame:
    """Numeric reading of each distinct non-null raw statistic value."""
    values = long.filter(F.col("value").isNotNull()).select("value").distinct()
    return values.select("value", percent_to_number("value").alias("number"))


def stats_decode_failures(fixtures: DataFrame, python_fallback: bool = True) -> DataFrame:
    """Rows whose statistics text is present, non-blank and not ``[]`` yet yields no entries, by kind."""
    rows = fixtures.select("src_ord", "event_key", "statistics")
    decoded = with_decoded_list(rows, "statistics", "_elements", python_fallback)
    kind = failure_kind(F.col("statistics"), F.col("_elements"), F.col("_elements_kind"))
    return (
        decoded.select("src_ord", "event_key", kind.alias("kind"), F.length("statistics").cast("int").alias("length"))
        .filter(F.col("kind").isNotNull())
    )


def drop_null_keys(fixtures: DataFrame, long_all: DataFrame, players_offers_first: DataFrame) -> DataFrame:
    """Counts of what the builders discard: empty slots, keyless statistic entries, unnamed players."""
    slots = F.array(F.col("first_player_key"), F.col("second_player_key"))
    slot_rows = fixtures.select("event_key", F.explode(slots).alias("player_id"))
    dropped_slots = slot_rows.filter(F.col("player_id").isNull() | F.col("event_key").isNull()).agg(
        F.count(F.lit(1)).alias("rows")
    )
    dropped_entries = long_all.filter(F.col("player_id").isNull() | F.col("match_id").isNull()).agg(
        F.count(F.lit(1)).alias("rows")
    )
    unnamed = players_offers_first.filter(F.col("full_name").isNull()).agg(F.count(F.lit(1)).alias("rows"))
    return (
        dropped_slots.select(F.lit("participant_slot").alias("kind"), "rows")
        .unionByName(dropped_entries.select(F.lit("stat_entry").alias("kind"), "rows"))
        .unionByName(unnamed.select(F.lit("unnamed_player").alias("kind"), "rows"))
    )


# ---------------------------------------------------------------- landings


def daily_match_counts(fixtures: DataFrame, python_fallback: bool = True) -> DataFrame:
    """Per feed date, over its newest run: matches, decided matches and matches with usable statistics."""
    batch = latest_batches(fixtures)
    keyed = batch.filter(F.col("event_key").isNotNull())
    decided = F.col("event_winner").isin(FIRST_PLAYER, SECOND_PLAYER)
    per_match = keyed.groupBy("feed_date", "event_key").agg(F.max(decided.cast("int")).alias("decided"))
    counts = per_match.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("decided").cast("bigint").alias("decided")
    )
    stats = model.build_match_player_stats(batch, python_fallback, keys=("feed_date",))
    with_stats = stats.select("feed_date", "match_id").distinct().groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("with_stats")
    )
    dates = batch.select("feed_date").distinct()
    out = dates.join(counts, "feed_date", "left").join(with_stats, "feed_date", "left")
    return out.select(
        "feed_date",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"),
        F.coalesce("with_stats", F.lit(0)).cast("bigint").alias("with_stats"),
    )


def late_landings(fixtures: DataFrame) -> DataFrame:
    """Per feed date: rows, rows landed by runs on later (UTC) days, and the largest delay in days."""
    delay = F.datediff(utc_date("snapshot_ts"), F.col("feed_date"))
    return fixtures.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 0, 1)).alias("late_rows"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    )


# Every landed column except the landing order.
OTHER_THAN_ORDER = (
    "feed_date",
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


def content_digest(*cols: str) -> Column:
    """128-bit digest of the columns' values, null-safe (nulls equal to nulls, null distinct from text).

    Change detection, not security: lets comparisons of whole rows move 16
    bytes per row through a shuffle instead of the statistics text.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


def duplicate_landings(fixtures: DataFrame) -> DataFrame:
    """Per (run, match key) landed more than once: rows, distinct orders, exact copies, and whether rows differ.

    Rows differ when the smallest and largest digest of all columns but the
    order are not equal.
    """
    content = content_digest(*OTHER_THAN_ORDER)
    agg = (
        fixtures.filter(F.col("event_key").isNotNull())
        .groupBy("snapshot_ts", "event_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("src_ord").alias("distinct_ord"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .filter(F.col("rows") > 1)
    )
    return agg.select(
        "snapshot_ts",
        "event_key",
        "rows",
        "distinct_ord",
        (F.col("rows") - F.col("distinct_ord")).alias("exact_copies"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"),
    )


def score_history(fixtures: DataFrame) -> DataFrame:
    """Per match key: landings, distinct scores, first and last score, last status, winner changes."""
    return (
        fixtures.filter(F.col("event_key").isNotNull())
        .groupBy("event_key")
        .agg(
            F.count_distinct("src_ord").alias("landings"),
            F.count_distinct("event_final_result").alias("scores"),
            F.min_by("event_final_result", "src_ord").alias("first_score"),
            F.max_by("event_final_result", "src_ord").alias("last_score"),
            F.max_by("event_status", "src_ord").alias("last_status"),
            (F.count_distinct("event_winner") > 1).alias("winner_changed"),
        )
    )


def rescheduled_matches(fixtures: DataFrame) -> DataFrame:
    """Matches landed with two or more valid event dates: first and last date seen, date and feed-date counts."""
    day = parse_iso_date("event_date")
    dated = fixtures.filter(F.col("event_key").isNotNull()).select("event_key", "src_ord", "feed_date", day.alias("d"))
    dated = dated.filter(F.col("d").isNotNull())
    agg = dated.groupBy("event_key").agg(
        F.min_by("d", "src_ord").alias("first_date"),
        F.max_by("d", "src_ord").alias("last_date"),
        F.count_distinct("d").alias("dates"),
        F.count_distinct("feed_date").alias("feed_dates"),
    )
    return agg.filter(F.col("dates") >= 2)


def snapshot_changes(fixtures: DataFrame) -> DataFrame:
    """Matches whose score, status, winner or statistics changed from the previous run of the same feed date.

    Each run's first row per match is reduced to a digest of the four
    compared fields, so the self join moves digests, not statistics text.
    """
    tracked = ("event_final_result", "event_status", "event_winner", "statistics")
    first = keep_first(
        fixtures.filter(F.col("event_key").isNotNull()).select(
            "feed_date", "snapshot_ts", "event_key", "src_ord", content_digest(*tracked).alias("_digest")
        ),
        ["feed_date", "snapshot_ts", "event_key"],
        "src_ord",
    )
    runs = fixtures.select("feed_date", "snapshot_ts").distinct()
    runs = runs.withColumn("prev_ts", F.lag("snapshot_ts").over(Window.partitionBy("feed_date").orderBy("snapshot_ts")))
    current = first.join(runs.filter(F.col("prev_ts").isNotNull()), ["feed_date", "snapshot_ts"])
    previous = first.select(
        "feed_date", F.col("snapshot_ts").alias("prev_ts"), "event_key", F.col("_digest").alias("_prev_digest")
    )
    both = current.join(previous, ["feed_date", "prev_ts", "event_key"])
    return both.filter(F.col("_digest") != F.col("_prev_digest")).select("feed_date", "event_key", "snapshot_ts", "prev_ts")


def key_format_anomalies(fixtures: DataFrame) -> DataFrame:
    """Identifier values that are not plain ASCII digit strings, per column, with row counts."""
    id_cols = ("event_key", "tournament_key", "first_player_key", "second_player_key")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in id_cols])
    cells = fixtures.select(F.inline(pairs)).filter(F.col("value").isNotNull() & ~F.col("value").rlike(DIGITS_ONLY))
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def player_name_variants(offers: DataFrame, players: DataFrame) -> DataFrame:
    """Player keys offered under two or more distinct names: each name, its offers, and the chosen one."""
    named = offers.filter(F.col("player_id").isNotNull() & F.col("full_name").isNotNull())
    per_name = named.groupBy("player_id", "full_name").agg(F.count(F.lit(1)).alias("offers"))
    names_per_player = per_name.groupBy("player_id").agg(F.count(F.lit(1)).alias("_names")).filter("_names >= 2")
    variants = per_name.join(names_per_player.select("player_id"), "player_id", "left_semi")
    chosen = players.select("player_id", F.col("full_name").alias("_chosen"))
    out = variants.join(chosen, "player_id", "left")
    return out.select(
        "player_id", "full_name", "offers", F.coalesce(F.col("full_name") == F.col("_chosen"), F.lit(False)).alias("is_chosen")
    )


def tournament_player_counts(participation: DataFrame, matches: DataFrame) -> DataFrame:
    """Per (tournament, feed date): distinct players and participation rows.

    ``participation`` carries the ``feed_date`` of its fixture row.  Rows are
    first reduced per (match, feed date, player), so the join with matches
    moves one row per distinct player and match instead of every repeat.
    """
    reduced = participation.groupBy("match_id", "feed_date", "player_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = reduced.join(matches.select("match_id", "tournament_id"), "match_id")
    per_player = joined.groupBy("tournament_id", "feed_date", "player_id").agg(F.sum("_n").alias("_n"))
    return per_player.groupBy("tournament_id", "feed_date").agg(
        F.count(F.lit(1)).alias("players"), F.sum("_n").cast("bigint").alias("rows")
    )


def approx_distinct_opponents(fixtures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct opponents per player (HyperLogLog++, relative standard deviation ``rsd``)."""
    p1, p2 = F.col("first_player_key"), F.col("second_player_key")
    pairs = fixtures.filter(p1.isNotNull() & p2.isNotNull() & (p1 != p2)).select(
        F.inline(
            F.array(
                F.struct(p1.alias("player_id"), p2.alias("opponent")),
                F.struct(p2.alias("player_id"), p1.alias("opponent")),
            )
        )
    )
    return pairs.groupBy("player_id").agg(F.approx_count_distinct("opponent", rsd).alias("opponents"))


def parse_event_times(fixtures: DataFrame) -> DataFrame:
    """Every distinct raw (event_date, event_time) pair with its parsed day and zone-less start."""
    pairs = fixtures.select("event_date", "event_time").distinct()
    return pairs.select(
        "event_date",
        "event_time",
        parse_iso_date("event_date").alias("event_day"),
        combine_date_time("event_date", "event_time").alias("start_ts"),
    )


def orphan_references(
    built: dict[str, DataFrame], player_dim: DataFrame, tournament_dim: DataFrame, match_dim: DataFrame
) -> DataFrame:
    """Fact references to keys missing from both the built and the loaded dimensions (exact text)."""
    fact_players = (
        built["match_players"].select("player_id").unionByName(built["match_player_stats"].select("player_id"))
    ).distinct()
    players = fact_players.join(built["players"].select("player_id"), "player_id", "left_anti").join(
        player_dim.select(F.col("player_id").cast("string")), "player_id", "left_anti"
    )
    tournaments = (
        built["matches"]
        .select("tournament_id")
        .filter(F.col("tournament_id").isNotNull())
        .distinct()
        .join(built["tournaments"].select("tournament_id"), "tournament_id", "left_anti")
        .join(tournament_dim.select(F.col("tournament_id").cast("string")), "tournament_id", "left_anti")
    )
    matches = (
        built["match_player_stats"]
        .select("match_id")
        .distinct()
        .join(built["matches"].select("match_id"), "match_id", "left_anti")
        .join(match_dim.select(F.col("match_id").cast("string")), "match_id", "left_anti")
    )
    return (
        players.select(F.lit("player").alias("kind"), F.col("player_id").alias("key_value"))
        .unionByName(tournaments.select(F.lit("tournament").alias("kind"), F.col("tournament_id").alias("key_value")))
        .unionByName(matches.select(F.lit("match").alias("kind"), F.col("match_id").alias("key_value")))
    )



# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements of the reports over ``fixture_snapshots``, written from
# the rules; the tests compare each report with its statement.

_DUCK_DAY = "CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(event_date AS DATE) END"

LATEST_MATCH_STATE_SQL = """
SELECT event_key, src_ord, feed_date, tournament_key, first_player_key, second_player_key,
       event_final_result, event_status,
       coalesce(event_winner IN ('First Player', 'Second Player'), false) AS decided,
       CASE WHEN event_winner = 'First Player' THEN first_player_key
            WHEN event_winner = 'Second Player' THEN second_player_key END AS winner_id
FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord DESC) AS rn
      FROM fixture_snapshots WHERE event_key IS NOT NULL)
WHERE rn = 1
"""

PLAYER_WIN_LOSS_SQL = """
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord DESC) AS rn
                 FROM fixture_snapshots WHERE event_key IS NOT NULL) WHERE rn = 1
    AND event_winner IN ('First Player', 'Second Player')
), slots AS (
  SELECT first_player_key AS player_id, event_winner = 'First Player' AS won FROM last
  UNION ALL
  SELECT second_player_key, event_winner = 'Second Player' FROM last
)
SELECT player_id, count(*) AS matches, sum(CAST(won AS BIGINT)) AS wins,
       count(*) - sum(CAST(won AS BIGINT)) AS losses, sum(CAST(won AS BIGINT)) / count(*) AS win_rate
FROM slots WHERE player_id IS NOT NULL GROUP BY player_id
"""

HEAD_TO_HEAD_SQL = f"""
WITH s AS ({LATEST_MATCH_STATE_SQL})
SELECT least(first_player_key, second_player_key) AS player_a, greatest(first_player_key, second_player_key) AS player_b,
       count(*) AS meetings,
       count(*) FILTER (WHERE winner_id = least(first_player_key, second_player_key)) AS wins_a,
       count(*) FILTER (WHERE winner_id = greatest(first_player_key, second_player_key)) AS wins_b,
       max(feed_date) AS last_feed_date
FROM s
WHERE decided AND first_player_key IS NOT NULL AND second_player_key IS NOT NULL AND first_player_key <> second_player_key
GROUP BY 1, 2
"""

TOURNAMENT_SUMMARY_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord DESC) AS rn
                 FROM fixture_snapshots WHERE event_key IS NOT NULL) WHERE rn = 1
), players AS (
  SELECT tournament_key, count(DISTINCT p) AS players FROM (
    SELECT tournament_key, first_player_key AS p FROM last UNION ALL SELECT tournament_key, second_player_key FROM last)
  WHERE p IS NOT NULL GROUP BY tournament_key
)
SELECT l.tournament_key, count(*) AS matches, coalesce(any_value(p.players), 0) AS players,
       count(*) FILTER (WHERE event_winner IN ('First Player', 'Second Player')) AS decided,
       min({_DUCK_DAY}) AS first_day, max({_DUCK_DAY}) AS last_day
FROM last l LEFT JOIN players p ON l.tournament_key IS NOT DISTINCT FROM p.tournament_key
GROUP BY l.tournament_key
"""

LATE_LANDINGS_SQL = """
SELECT feed_date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', snapshot_ts) AS DATE) > feed_date) AS late_rows,
       CAST(coalesce(max(date_diff('day', feed_date, CAST(timezone('UTC', snapshot_ts) AS DATE)))
            FILTER (WHERE CAST(timezone('UTC', snapshot_ts) AS DATE) > feed_date), 0) AS INTEGER) AS max_delay_days
FROM fixture_snapshots GROUP BY feed_date
"""

DUPLICATE_LANDINGS_SQL = """
SELECT snapshot_ts, event_key, count(*) AS rows, count(DISTINCT src_ord) AS distinct_ord,
       count(*) - count(DISTINCT src_ord) AS exact_copies,
       count(DISTINCT row(feed_date, tournament_key, tournament_name, event_type_type, tournament_season,
                          tournament_round, event_date, event_time, event_final_result, first_player_key,
                          second_player_key, event_first_player, event_second_player, event_winner,
                          event_status, statistics)) > 1 AS differing
FROM fixture_snapshots WHERE event_key IS NOT NULL
GROUP BY snapshot_ts, event_key HAVING count(*) > 1
"""

SCORE_HISTORY_SQL = """
SELECT event_key, count(DISTINCT src_ord) AS landings, count(DISTINCT event_final_result) AS scores,
       max(event_final_result) FILTER (WHERE src_ord = lo) AS first_score,
       max(event_final_result) FILTER (WHERE src_ord = hi) AS last_score,
       max(event_status) FILTER (WHERE src_ord = hi) AS last_status,
       count(DISTINCT event_winner) > 1 AS winner_changed
FROM (SELECT *, min(src_ord) OVER (PARTITION BY event_key) AS lo, max(src_ord) OVER (PARTITION BY event_key) AS hi
      FROM fixture_snapshots WHERE event_key IS NOT NULL)
GROUP BY event_key
"""

RESCHEDULED_MATCHES_SQL = f"""
WITH d AS (SELECT event_key, src_ord, feed_date, {_DUCK_DAY} AS day FROM fixture_snapshots WHERE event_key IS NOT NULL),
v AS (SELECT *, min(src_ord) OVER (PARTITION BY event_key) AS lo, max(src_ord) OVER (PARTITION BY event_key) AS hi
      FROM d WHERE day IS NOT NULL)
SELECT event_key, max(day) FILTER (WHERE src_ord = lo) AS first_date, max(day) FILTER (WHERE src_ord = hi) AS last_date,
       count(DISTINCT day) AS dates, count(DISTINCT feed_date) AS feed_dates
FROM v GROUP BY event_key HAVING count(DISTINCT day) >= 2
"""

KEY_FORMAT_ANOMALIES_SQL = """
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'event_key' AS column_name, event_key AS value FROM fixture_snapshots
  UNION ALL SELECT 'tournament_key', tournament_key FROM fixture_snapshots
  UNION ALL SELECT 'first_player_key', first_player_key FROM fixture_snapshots
  UNION ALL SELECT 'second_player_key', second_player_key FROM fixture_snapshots)
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]+')
GROUP BY column_name, value
"""

PARSE_EVENT_TIMES_SQL = f"""
SELECT event_date, event_time, {_DUCK_DAY} AS event_day,
       CASE WHEN regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
            THEN try_cast(event_date || ' ' || event_time AS TIMESTAMP) END AS start_ts
FROM (SELECT DISTINCT event_date, event_time FROM fixture_snapshots)
"""

SNAPSHOT_CHANGES_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_date, snapshot_ts, event_key ORDER BY src_ord) AS rn
                 FROM fixture_snapshots WHERE event_key IS NOT NULL) WHERE rn = 1
), runs AS (
  SELECT feed_date, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY feed_date ORDER BY snapshot_ts) AS prev_ts
  FROM (SELECT DISTINCT feed_date, snapshot_ts FROM fixture_snapshots)
)
SELECT c.feed_date, c.event_key, c.snapshot_ts, r.prev_ts
FROM firsts c JOIN runs r ON c.feed_date = r.feed_date AND c.snapshot_ts = r.snapshot_ts
JOIN firsts p ON p.feed_date = c.feed_date AND p.snapshot_ts = r.prev_ts AND p.event_key = c.event_key
WHERE c.event_final_result IS DISTINCT FROM p.event_final_result OR c.event_status IS DISTINCT FROM p.event_status
   OR c.event_winner IS DISTINCT FROM p.event_winner OR c.statistics IS DISTINCT FROM p.statistics
"""

PLAYER_NAME_VARIANTS_SQL = """
WITH offers AS (
  SELECT first_player_key AS player_id, event_first_player AS full_name, 1 AS slot, src_ord FROM fixture_snapshots
  UNION ALL SELECT second_player_key, event_second_player, 2, src_ord FROM fixture_snapshots
), chosen AS (
  SELECT player_id, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY slot, src_ord) AS rn FROM offers WHERE player_id IS NOT NULL)
  WHERE rn = 1
), per_name AS (
  SELECT player_id, full_name, count(*) AS offers FROM offers
  WHERE player_id IS NOT NULL AND full_name IS NOT NULL GROUP BY 1, 2
)
SELECT n.player_id, n.full_name, n.offers, coalesce(n.full_name = c.full_name, false) AS is_chosen
FROM per_name n LEFT JOIN chosen c USING (player_id)
WHERE n.player_id IN (SELECT player_id FROM per_name GROUP BY player_id HAVING count(*) >= 2)
"""

TOURNAMENT_PLAYER_COUNTS_SQL = """
WITH mp AS (
  SELECT event_key AS match_id, first_player_key AS player_id, feed_date FROM fixture_snapshots
  WHERE event_key IS NOT NULL AND first_player_key IS NOT NULL
  UNION ALL
  SELECT event_key, second_player_key, feed_date FROM fixture_snapshots
  WHERE event_key IS NOT NULL AND second_player_key IS NOT NULL
), m AS (
  SELECT event_key AS match_id, tournament_key AS tournament_id FROM (
    SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord) AS rn FROM fixture_snapshots) WHERE rn = 1
)
SELECT m.tournament_id, mp.feed_date, count(DISTINCT mp.player_id) AS players, count(*) AS rows
FROM mp JOIN m ON mp.match_id = m.match_id GROUP BY 1, 2
"""

APPROX_DISTINCT_OPPONENTS_SQL = """
SELECT player_id, count(DISTINCT opponent) AS opponents FROM (
  SELECT first_player_key AS player_id, second_player_key AS opponent FROM fixture_snapshots
  WHERE first_player_key IS NOT NULL AND second_player_key IS NOT NULL AND first_player_key <> second_player_key
  UNION ALL
  SELECT second_player_key, first_player_key FROM fixture_snapshots
  WHERE first_player_key IS NOT NULL AND second_player_key IS NOT NULL AND first_player_key <> second_player_key)
GROUP BY player_id
"""


def player_season_stats(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Per player and season: matches with statistics and mean aces, double faults, first-serve and points won.

    The season comes from the match (its first landed row); statistics rows
    whose match has no season form their own null-season group.  The join
    is on the match key, one matches row per key, so no row multiplies.
    """
    seasons = matches.select("match_id", "season")
    joined = stats.join(seasons, "match_id", "left")
    return joined.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("ace").alias("avg_ace"),
        F.avg("df").alias("avg_df"),
        F.avg("`1st_serve_percentage`").alias("avg_first_serve_pct"),
        F.avg("total_points_won").alias("avg_total_points_won"),
    )
