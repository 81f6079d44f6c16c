"""What was known about both players when a match began: their form and their earlier meetings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.text import FIRST_PLAYER, SECOND_PLAYER, combine_date_time
from courtline.operators.reshape import keep_last


def pre_match_form(fixtures: DataFrame) -> DataFrame:
    """Two rows per decided match, one for each player, with the player's record before it started.

    Matches count in their latest landed state, and only those with a start
    and two different players.  Matches that start at the same time do not
    count for each other, so a row never depends on later results.
    """
    cols = ("event_key", "src_ord", "first_player_key", "second_player_key", "event_winner", "event_date", "event_time")
    last = keep_last(fixtures.filter(F.col("event_key").isNotNull()).select(*cols), "event_key", "src_ord")
    first, second, winner = F.col("first_player_key"), F.col("second_player_key"), F.col("event_winner")
    start = combine_date_time("event_date", "event_time")
    sides = F.array(
        F.struct(first.alias("player_id"), second.alias("opponent_id"), (winner == FIRST_PLAYER).alias("won")),
        F.struct(second.alias("player_id"), first.alias("opponent_id"), (winner == SECOND_PLAYER).alias("won")),
    )
    rows = (
        last.withColumn("start_ts", start)
        .filter(winner.isin(FIRST_PLAYER, SECOND_PLAYER) & (first != second) & F.col("start_ts").isNotNull())
        .select(F.col("event_key").alias("match_id"), "start_ts", F.inline(sides))
    )
    # Seconds on the zone-less clock, so that no time zone's clock change reorders matches.
    day = F.unix_date(F.to_date("start_ts")).cast("long")
    clock = F.hour("start_ts") * 3600 + F.minute("start_ts") * 60 + F.second("start_ts")
    rows = rows.withColumn("_at", day * 86400 + clock)
    earlier = Window.partitionBy("player_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    meetings = Window.partitionBy("player_id", "opponent_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    return rows.select(
        "match_id",
        "player_id",
        "opponent_id",
        "start_ts",
        "won",
        F.count(F.lit(1)).over(earlier).alias("matches"),
        F.count(F.when(F.col("won"), 1)).over(earlier).alias("wins"),
        F.max("start_ts").over(earlier).alias("last_start_ts"),
        F.count(F.lit(1)).over(meetings).alias("meetings"),
        F.count(F.when(F.col("won"), 1)).over(meetings).alias("meeting_wins"),
    )


PRE_MATCH_FORM_SQL = """
WITH last AS (
  SELECT event_key, first_player_key AS p1, second_player_key AS p2, event_winner = 'First Player' AS first_won,
         CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN try_cast(event_date || ' ' || event_time AS TIMESTAMP) END AS start_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY event_key ORDER BY src_ord DESC) AS rn
        FROM fixture_snapshots WHERE event_key IS NOT NULL)
  WHERE rn = 1 AND event_winner IN ('First Player', 'Second Player') AND first_player_key <> second_player_key
), sides AS (
  SELECT event_key AS match_id, p1 AS player_id, p2 AS opponent_id, start_ts, first_won AS won FROM last WHERE start_ts IS NOT NULL
  UNION ALL
  SELECT event_key, p2, p1, start_ts, NOT first_won FROM last WHERE start_ts IS NOT NULL
)
SELECT s.match_id, s.player_id, s.opponent_id, s.start_ts, s.won,
       count(e.match_id) AS matches, count(*) FILTER (WHERE e.won) AS wins, max(e.start_ts) AS last_start_ts,
       count(*) FILTER (WHERE e.opponent_id = s.opponent_id) AS meetings,
       count(*) FILTER (WHERE e.opponent_id = s.opponent_id AND e.won) AS meeting_wins
FROM sides s LEFT JOIN sides e ON e.player_id = s.player_id AND e.start_ts < s.start_ts
GROUP BY ALL
"""
