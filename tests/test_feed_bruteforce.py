"""Feed queries against plain-Python readings of the recorded responses."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from courtline import jobs

SAMPLES = ["odd", "sf0.01"]


def responses(folder):
    path = os.path.join(folder, "feed_responses.parquet")
    return duckdb.sql(
        f"SELECT response_id, dataset, feed_date, req_player_key, http_status, body FROM read_parquet('{path}')"
    ).fetchall()


def accept(status, body):
    """(reason, records) for one response, by the acceptance rules."""
    if status != 200:
        return "http", []
    try:
        payload = json.loads(body)
    except (TypeError, ValueError):
        return "json", []
    if not isinstance(payload, dict) or payload.get("success") not in (1, True) or isinstance(payload.get("success"), str):
        return "success", []
    result = payload.get("result")
    if result is None:
        return None, []
    if isinstance(result, dict):
        return None, [result]
    if isinstance(result, list):
        return None, result
    return None, []


def records(folder, dataset=None):
    out = []
    for rid, ds, day, req_player, status, body in responses(folder):
        reason, recs = accept(status, body)
        if reason is None and (dataset is None or ds == dataset):
            out.extend((rid, ds, day, req_player, pos, rec) for pos, rec in enumerate(recs))
    return out


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")


def number(raw):
    return float(raw) if raw is not None and NUMBER.fullmatch(raw) else None


def instant(raw):
    if raw is None or not INSTANT.fullmatch(raw):
        return None
    s = raw.replace("Z", "+00:00")
    try:
        value = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@pytest.mark.parametrize("sample", SAMPLES)
def test_ingest_and_health(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    expected = Counter((rid, ds, day, pos) for rid, ds, day, _, pos, _ in records(folder))
    got_rows = jobs.feed_ingest(spark, folder).collect()
    assert Counter((r["response_id"], r["dataset"], r["feed_date"], r["position"]) for r in got_rows) == expected
    by_key = {(rid, pos): rec for rid, _, _, _, pos, rec in records(folder)}
    for r in got_rows:
        original = by_key[(r["response_id"], r["position"])]
        assert json.loads(r["record"]) == original
        if isinstance(original, dict):
            assert list(json.loads(r["record"])) == list(original)
    health = defaultdict(lambda: [0] * 7)
    for rid, ds, day, _, status, body in responses(folder):
        reason, recs = accept(status, body)
        h = health[(ds, day)]
        h[0] += 1
        h[1] += reason is None
        h[2] += reason == "http"
        h[3] += reason == "json"
        h[4] += reason == "success"
        h[5] += reason is None and not recs
        h[6] += len(recs) if reason is None else 0
    got = {
        (r["dataset"], r["feed_date"]): [r["calls"], r["accepted"], r["http_rejects"], r["json_rejects"], r["success_rejects"], r["empty"], r["records"]]
        for r in jobs.feed_health(spark, folder).collect()
    }
    assert got == dict(health)


@pytest.mark.parametrize("sample", SAMPLES)
def test_odds_views(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = []
    for rid, _, _, _, pos, rec in records(folder, "odds"):
        market = rec.get("market") or {}
        book = (market.get("book") or {}) if isinstance(market, dict) else {}
        raw_price, raw_at = text(rec.get("price")), text(rec.get("updated_at"))
        rows.append((rid, pos, text(rec.get("match_id")), text(market.get("name")), text(book.get("id")), raw_price, number(raw_price), raw_at, instant(raw_at)))
    got = {(r["response_id"], r["position"]): (r["raw_price"], r["price"], r["raw_updated_at"], r["updated_at"]) for r in jobs.coerce_feed_values(spark, folder).collect()}
    assert got == {(r[0], r[1]): (r[5], r[6], r[7], r[8]) for r in rows}

    latest = {}
    for rid, pos, m, mk, bk, _, price, _, at in rows:
        if None in (m, mk, bk, price, at):
            continue
        k = (m, mk, bk)
        cur = latest.get(k)
        order = (at, rid, pos)
        if cur is None or order > cur[0]:
            latest[k] = (order, price, (cur[2] if cur else 0) + 1)
        else:
            latest[k] = (cur[0], cur[1], cur[2] + 1)
    got = {(r["match_id"], r["market"], r["book"]): (r["price"], r["updated_at"], r["quotes"]) for r in jobs.latest_odds(spark, folder).collect()}
    assert got == {k: (v[1], v[0][0], v[2]) for k, v in latest.items()}

    groups = defaultdict(list)
    for rid, pos, m, mk, bk, _, price, _, at in rows:
        if None in (m, mk, price, at):
            continue
        groups[(m, mk)].append((at, bk, rid, pos, price))
    expected = {}
    for k, items in groups.items():
        opening = min(items, key=lambda x: (x[0], x[1] is not None, x[1] or "", x[2], x[3]))
        closing = min(items, key=lambda x: (-x[0].timestamp(), x[1] is not None, x[1] or "", -x[2], -x[3]))
        books = len({x[1] for x in items if x[1] is not None})
        expected[k] = (opening[4], closing[4], closing[4] / opening[4] - 1, books)
    got = {(r["match_id"], r["market"]): (r["open_price"], r["close_price"], r["change"], r["books"]) for r in jobs.odds_movement(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][:2] == expected[k][:2] and got[k][3] == expected[k][3]
        assert abs(got[k][2] - expected[k][2]) < 1e-12


@pytest.mark.parametrize("sample", SAMPLES)
def test_players_and_fixture_records(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    expected = {
        (rid, pos): (text(rec.get("player_key")), text(rec.get("player_bday")), text(rec.get("player_country")), text(rec.get("player_name")), text(rec.get("stats")), req)
        for rid, _, _, req, pos, rec in records(folder, "players")
        if isinstance(rec, dict)
    }
    got = {
        (r["response_id"], r["position"]): (r["player_key"], r["player_bday"], r["player_country"], r["player_name"], r["stats"], r["req_player_key"])
        for r in jobs.players_flatten(spark, folder).collect()
    }
    assert got == expected
    fixtures = jobs.fixtures_from_responses(spark, folder).collect()
    expected = {
        (rid, pos): (day, text(rec.get("event_key")), text(rec.get("statistics")))
        for rid, _, day, _, pos, rec in records(folder, "fixtures")
        if isinstance(rec, dict)
    }
    assert {(r["response_id"], r["position"]): (r["feed_date"], r["event_key"], r["statistics"]) for r in fixtures} == expected
    ordered = jobs.feeds.fixtures_from_responses(jobs.tables.feed_responses(spark, folder)).select("response_id", "position", "src_ord").collect()
    by_order = [(r["response_id"], r["position"]) for r in sorted(ordered, key=lambda r: r["src_ord"])]
    assert by_order == sorted(by_order)


def flat_names(rec, prefix="", level=0, max_level=2):
    names = []
    for k, v in rec.items():
        name = f"{prefix}{k}"
        if isinstance(v, dict) and v and level < max_level:
            names.extend(flat_names(v, name + ".", level + 1, max_level))
        elif isinstance(v, dict) and not v and level < max_level:
            continue
        else:
            names.append(name)
    return names


PREFERRED = ["event_id", "match_id", "fixture_id", "tournament_key", "player_key", "date", "date_start", "date_stop", "time", "utc_timestamp"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_column_order(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    names = defaultdict(set)
    for _, ds, _, _, _, rec in records(folder):
        if isinstance(rec, dict):
            names[ds].update(flat_names(rec))
    expected = set()
    for ds, cols in names.items():
        head = [p for p in PREFERRED if p in cols]
        tail = sorted(c for c in cols if c not in head)
        expected.update((ds, i + 1, c) for i, c in enumerate(head + tail))
    got = {(r["dataset"], r["ordinal"], r["column_name"]) for r in jobs.order_columns(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("sample", SAMPLES)
def test_run_counts_add_up(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    got = {r["name"]: r["rows"] for r in jobs.run_counts(spark, folder).collect()}
    recs = Counter(ds for _, ds, *_ in records(folder))
    rejects = sum(1 for rid, ds, day, _, status, body in responses(folder) if accept(status, body)[0] is not None)
    assert got["fixtures_records"] == recs["fixtures"] and got["odds_records"] == recs["odds"]
    assert got["players_records"] == recs["players"] and got["rejects"] == rejects
    assert got["players"] == jobs.build_players(spark, folder).count()
    assert got["match_player_stats"] == jobs.build_match_player_stats(spark, folder).count()


@pytest.mark.parametrize("sample", SAMPLES)
def test_set_scores(spark, data_root, sample):
    folder = os.path.join(data_root, sample)

    def whole(v):
        v = text(v)
        return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) else None

    expected = Counter()
    for rid, _, day, _, pos, rec in records(folder, "fixtures"):
        if not isinstance(rec, dict) or not isinstance(rec.get("scores"), list):
            continue
        for i, s in enumerate(rec["scores"]):
            s = s if isinstance(s, dict) else {}
            expected[(rid, pos, day, text(rec.get("event_key")), i, whole(s.get("score_set")), whole(s.get("score_first")), whole(s.get("score_second")))] += 1
    got = Counter(tuple(r) for r in jobs.set_scores(spark, folder).collect())
    assert got == expected
