"""Jobs that start from the feed's responses, against plain-Python readings of the same responses."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from python_rules import as_text, explode, wide
from test_feed_bruteforce import accept
from test_loads_on_samples import SAMPLES

from courtline import jobs
from courtline.operators.stats import STAT_COLUMNS
from courtline.plans import model
from courtline.sources import tables
from courtline.streaming import feed, live

FIELDS = ("event_key", "tournament_key", "tournament_name", "event_type_type", "tournament_season", "tournament_round", "event_date", "event_time")
FIELDS += ("event_final_result", "first_player_key", "second_player_key", "event_first_player", "event_second_player", "event_winner", "event_status")


def plain_records(folder):
    """``(feed_date, run_ts, response_id, position, record)`` of every fixture record, scalars as text."""
    path = os.path.join(folder, "fixture_responses.parquet")
    query = f"SELECT response_id, feed_date, run_ts AT TIME ZONE 'UTC', http_status, body FROM read_parquet('{path}')"
    for response_id, day, run, status, body in duckdb.sql(query).fetchall():
        for position, record in enumerate(accept(status, body)[1]):
            if isinstance(record, dict):
                yield day, run, response_id, position, {f: as_text(record.get(f)) for f in FIELDS} | {"statistics": json.dumps(record.get("statistics"))}


def plain_batches(folder):
    """The records of each feed date's newest run, in order."""
    by_run = defaultdict(list)
    for day, run, response_id, position, record in plain_records(folder):
        by_run[day, run].append((response_id, position, record))
    newest = {day: max(r for d, r in by_run if d == day) for day, _ in by_run}
    return {day: [r for _, _, r in sorted(by_run[day, run], key=lambda x: x[:2])] for day, run in newest.items()}


def _date(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def _start(day, time):
    try:
        return dt.datetime.fromisoformat(f"{day} {time}") if _date(day) and re.fullmatch(r"\d\d:\d\d(:\d\d)?", time or "") else None
    except ValueError:
        return None


def _first(rows, key):
    found = {}
    for row in rows:
        found.setdefault(row[key], row)
    return found


def _names(rows):
    offers = [(r[f"{slot}_player_key"], r[f"event_{slot}_player"]) for slot in ("first", "second") for r in rows]
    found = {}
    for player, name in offers:
        if player is not None:
            found.setdefault(player, name)
    return found


def _participation(rows):
    for r in rows:
        for slot, label in (("first", "First Player"), ("second", "Second Player")):
            if r["event_key"] is not None and r[f"{slot}_player_key"] is not None:
                yield r["event_key"], r[f"{slot}_player_key"], r["event_winner"] == label


@pytest.mark.parametrize("sample", SAMPLES)
def test_participation_sheet(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    expected = Counter()
    for day, rows in plain_batches(folder).items():
        matches, tournaments, names = _first(rows, "event_key"), _first(rows, "tournament_key"), _names(rows)
        stats = wide(explode([(i, r["event_key"], r["statistics"]) for i, r in enumerate(rows)]))
        for match, player, won in _participation(rows):
            m = matches[match]
            t = tournaments[m["tournament_key"]] if m["tournament_key"] is not None else defaultdict(lambda: None)
            told = stats.get((match, player), {})
            expected[
                (day, match, player, won, names[player], m["tournament_key"], t["tournament_name"], t["event_type_type"], _date(t["event_date"]))
                + (m["tournament_season"], m["tournament_round"], m["event_final_result"], _start(m["event_date"], m["event_time"]))
                + tuple(told.get(c) for c in STAT_COLUMNS)
            ] += 1
    got = jobs.fixture_batch_from_responses(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == expected


# Two made-up fixtures without keys: one page spells the missing match and tournament as '', the next as null.
BLANK_FIRST = [{"event_key": "", "tournament_key": "", "tournament_name": "first"}, {"event_key": None, "tournament_name": "second"}]


def _page(spark, records):
    body = json.dumps({"success": 1, "result": records})
    row = (1, dt.date(2025, 9, 1), dt.datetime(2025, 9, 1, 6), 1, 200, body)
    return spark.createDataFrame([row], "response_id long, feed_date date, run_ts timestamp, page int, http_status int, body string")


def test_builders_accept_absent_fields(spark):
    rows = spark.createDataFrame([(1, "m1", 7)], "src_ord long, event_key string, other int")
    built = model.normalise_fixtures(rows)
    assert {name: table.count() for name, table in built.items()} == {
        "players": 0,
        "tournaments": 1,
        "matches": 1,
        "match_players": 0,
        "match_player_stats": 0,
    }
    assert dict(built["match_player_stats"].dtypes)["ace"] == "double" and dict(built["matches"].dtypes)["start_ts"] == "timestamp_ntz"


@pytest.mark.parametrize("sample", ["odd"])
def test_live_matches_in_any_order(spark, data_root, sample, scratch):
    folder = os.path.join(data_root, sample)
    newest = {}
    for day, run, response_id, position, r in plain_records(folder):
        if r["event_key"] is not None and (run, response_id, position) > newest.get(r["event_key"], ((dt.datetime.min, 0, 0),))[0]:
            winner = {"First Player": r["first_player_key"], "Second Player": r["second_player_key"]}.get(r["event_winner"])
            players = (r["tournament_key"], r["first_player_key"], r["second_player_key"])
            newest[r["event_key"]] = ((run, response_id, position), (day, run, *players, r["event_final_result"], r["event_status"], winner))
    responses = tables.fixture_responses(spark, folder)
    source, root = os.path.join(scratch, "arrived"), os.path.join(scratch, "live")
    for arriving in ("response_id % 3 <> 1", "response_id % 3 > 0"):  # a third arrives twice
        responses.filter(arriving).orderBy(responses.body).repartition(4).write.mode("append").parquet(source)
        live.start_match_stream(spark, source, root, files_per_batch=3).awaitTermination()
    assert {r[0]: tuple(r)[1:] for r in live.live_matches(spark, root).collect()} == {k: v[1] for k, v in newest.items()}
    rejected = {r.response_id for r in responses.collect() if accept(r.http_status, r.body)[0]}
    assert sorted(r.response_id for r in live.quarantined(spark, root).collect()) == sorted(rejected)


def test_scan_in_three_sittings(spark, scratch):
    # Made-up responses: bodies that hold the key, an empty and a null one, and a date that is asked for but never answered.
    days = [dt.date(2025, 9, 1) + dt.timedelta(days=i) for i in (0, 1, 3, 4)]
    bodies = ['{"success": 1, "url": "?key=Secret1&x", "again": "Secret1"}', "", None, "<html>secret1 Secret1</html>"]
    at = dt.datetime(2025, 9, 1, 6, 0, 0, 123456)
    rows = [(i, ("odds", "players")[i % 2], days[i % 4], None, "p", at, 500 if i % 3 else 200, bodies[i % 4]) for i in range(16)]
    schema = "response_id long, dataset string, feed_date date, req_tournament_key string, req_player_key string, fetched_at timestamp, http_status int, body string"
    recorded, root = os.path.join(scratch, "recorded"), os.path.join(scratch, "scan")
    spark.createDataFrame(rows, schema).write.partitionBy("dataset", "feed_date").parquet(recorded)
    options = {"start": "2025-09-01", "datasets": "odds,players", "endpoint": f"recorded://{recorded}", "secretKey": "Secret1", "maxPartitions": "3"}
    sizes = []
    for end in ("2025-09-02", "2025-09-02", "2025-09-05"):
        feed.start_scan(spark, root, {**options, "end": end}).awaitTermination()
        sizes.append(feed.scanned(spark, root).count())
    assert sizes == [8, 8, 16]
    expected = {(*r[:7], r[7] and r[7].replace("Secret1", "***")) for r in rows}
    assert {tuple(r) for r in feed.scanned(spark, root).collect()} == expected
    for folder, _, files in os.walk(root):
        assert not any(b"Secret1" in open(os.path.join(folder, f), "rb").read() for f in files)
