"""Small hand-made inputs for the golden tests.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from courtline.sources.tables import FIXTURE_COLUMNS

FIXTURE_SCHEMA = "src_ord bigint, snapshot_ts timestamp, feed_date date, " + ", ".join(
    f"{c} string" for c in FIXTURE_COLUMNS[3:]
)

RUN = dt.datetime(2025, 10, 27, 6, 0, 0)
DAY = dt.date(2025, 10, 27)

# Row 1's statistics, as a Python literal: null value, other period, the
# winning Aces value, a percentage, a fraction that wins and then parses to
# null, its losing rival, an unknown label, an entry without a player, and a
# bare number that is not an object.
ROW1_STATS_LITERAL = (
    "[{'player_key': 7, 'stat_period': 'match', 'stat_name': 'Aces', 'stat_value': None}, "
    "{'player_key': 7, 'stat_period': 'set1', 'stat_name': 'Aces', 'stat_value': '2'}, "
    "{'player_key': 7, 'stat_period': 'match', 'stat_name': 'Aces', 'stat_value': '5'}, "
    "{'player_key': 7, 'stat_period': 'match', 'stat_name': '1st Serve Percentage', 'stat_value': '64%'}, "
    "{'player_key': '8', 'stat_period': 'match', 'stat_name': 'Break Points Saved', 'stat_value': '3/5'}, "
    "{'player_key': '8', 'stat_period': 'match', 'stat_name': 'Break Points Saved', 'stat_value': '60%'}, "
    "{'player_key': 8, 'stat_period': 'match', 'stat_name': 'Winners', 'stat_value': '20'}, "
    "{'player_key': None, 'stat_period': 'match', 'stat_name': 'Aces', 'stat_value': '1'}, 42]"
)
ROW1_STATS_JSON = (
    ROW1_STATS_LITERAL.replace("'", '"').replace("None", "null")
)
ROW4_STATS = "[{'player_key': 7, 'stat_period': 'match', 'stat_name': 'Aces', 'stat_value': '99'}]"


def fixture_row(src_ord, event, tournament, name, round_, date, time, p1, n1, p2, n2, winner, result, stats):
    return (
        src_ord,
        RUN,
        DAY,
        event,
        tournament,
        name,
        "Singles",
        "2025",
        round_,
        date,
        time,
        result,
        p1,
        p2,
        n1,
        n2,
        winner,
        "Finished",
        stats,
    )


def golden_rows(stats_text: str = ROW1_STATS_LITERAL):
    return [
        fixture_row(1, "001", "10", "Harbor Open", "Final", "2025-10-27", "14:30", "7", "A. Stone", "8", "B. Rivera",
                    "First Player", "2 - 0", stats_text),
        fixture_row(2, "002", "10", "Harbor Open II", None, "2025-10-28", None, "8", "Bo Rivera", "9", "C. Okafor",
                    None, "-", "[]"),
        fixture_row(3, "003", "11", "Hill Cup", "R1", "junk", "09:00", "9", None, None, None,
                    "Second Player", "0 - 2", "not a list"),
        fixture_row(4, "001", "10", "Harbor Open", "Final", "2025-10-27", "14:30", "7", "A. Stone", "8", "B. Rivera",
                    "First Player", "2 - 1", ROW4_STATS),
    ]


def golden_fixtures(spark, stats_text: str = ROW1_STATS_LITERAL):
    return spark.createDataFrame(golden_rows(stats_text), FIXTURE_SCHEMA)


REGISTRY_SCHEMA = "player_id bigint, name_first string, name_last string, dob string, hand string, ioc string, height double"
REGISTRY_ROWS = [
    (100, "  Alex ", "Stone", "19900215", "R", "AUS", 185.0),
    (101, "Ari", "Stone", "19950101", "L", "USA", 190.0),
    (102, "Bo", "Rivera", "19880000", "L", "ESP", None),
    (103, None, "Vale", "19910303", "R", "FRA", 180.0),
]
PLAYER_DIM_SCHEMA = (
    "player_id string, full_name string, registry_id bigint, height double, nationality string, hand string, "
    "birth_date date"
)
PLAYER_DIM_ROWS = [
    ("7", "A. Stone", None, 183.0, None, None, None),
    ("8", "b. RIVERA", None, None, None, None, None),
    ("9", "B. Rivera", 999, None, None, None, None),
    ("10", "N. Vale", None, None, None, None, None),
    ("11", "Bo Rivera", None, None, None, None, None),
]
