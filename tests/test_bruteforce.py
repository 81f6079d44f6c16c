"""Queries without a SQL statement, checked against plain-Python versions on the samples."""

from __future__ import annotations

import ast
import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest
import python_rules as ref

from courtline import jobs
from courtline.operators.stats import STAT_COLUMNS

SAMPLES = ["odd", "sf0.01"]


def fetch(folder, table, cols):
    path = os.path.join(folder, f"{table}.parquet")
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{path}')").fetchall()


def entries_of(folder):
    return ref.explode(fetch(folder, "fixture_snapshots", "src_ord, event_key, statistics"))


def usable(entries):
    out = []
    for src_ord, key, pos, player, period, name, value in entries:
        if period != "match" or name is None:
            continue
        stat = ref.LABELS.get(name.lower().replace(" ", "_"))
        if stat is None or player is None or key is None:
            continue
        out.append((src_ord, pos, key, player, stat, value))
    return out


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("sample", SAMPLES)
def test_stats_long_and_raw_pivot(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    long = usable(entries_of(folder))
    assert multiset(jobs.stats_long(spark, folder)) == Counter(long)
    best = {}
    for src_ord, pos, key, player, stat, value in long:
        if value is None:
            continue
        k = (key, player, stat)
        if k not in best or (src_ord, pos) < best[k][0]:
            best[k] = ((src_ord, pos), value)
    expected = defaultdict(dict)
    for (key, player, stat), (_, value) in best.items():
        expected[(key, player)][stat] = value
    got = {(r["match_id"], r["player_id"]): {c: r[c] for c in STAT_COLUMNS if r[c] is not None} for r in jobs.pivot_first(spark, folder).collect()}
    assert got == dict(expected)
    numbers = {v: ref.number(v) for *_, v in long if v is not None}
    got_numbers = {r["value"]: r["number"] for r in jobs.percent_to_number(spark, folder).collect()}
    assert got_numbers == numbers
    failures = defaultdict(list)
    for (key, player, stat), (_, value) in best.items():
        if ref.number(value) is None:
            failures[stat].append(value)
    got_fail = {r["statistic"]: (r["cells"], r["example"]) for r in jobs.stat_value_failures(spark, folder).collect()}
    assert got_fail == {s: (len(v), min(v)) for s, v in failures.items()}


@pytest.mark.parametrize("sample", SAMPLES)
def test_label_map(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    entries = entries_of(folder)
    counts, match_counts = Counter(), Counter()
    for *_, period, name, _value in entries:
        if name is None:
            continue
        counts[name] += 1
        match_counts[name] += period == "match"
    expected = {
        n: (n.lower().replace(" ", "_"), ref.LABELS.get(n.lower().replace(" ", "_")), counts[n], match_counts[n])
        for n in counts
    }
    got = {r["stat_name"]: (r["normalised"], r["column_name"], r["entries"], r["match_entries"]) for r in jobs.stat_label_map(spark, folder).collect()}
    assert got == expected


def classify(text):
    stripped = text.strip() if text is not None else None
    if text is None or stripped in ("", "[]"):
        return None
    value = None
    for reader in (json.loads, ast.literal_eval):
        try:
            value = reader(text)
            break
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
    else:
        return "unparseable"
    if not isinstance(value, list):
        return "not_list"
    if not any(isinstance(v, dict) for v in value):
        return "no_objects"
    return None


@pytest.mark.parametrize("sample", SAMPLES)
def test_decode_failures(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = fetch(folder, "fixture_snapshots", "src_ord, event_key, statistics")
    expected = Counter((o, k, classify(t), len(t)) for o, k, t in rows if classify(t) is not None)
    assert multiset(jobs.stats_decode_failures(spark, folder)) == expected


@pytest.mark.parametrize("sample", SAMPLES)
def test_serve_profile_leaders_quantiles_and_storage_types(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    wide = ref.wide(entries_of(folder))
    per_player = defaultdict(list)
    for (m, p), stats in wide.items():
        per_player[p].append(stats)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    expected = {
        p: (len(rows), mean([r.get("ace") for r in rows]), mean([r.get("df") for r in rows]), mean([r.get("1st_serve_percentage") for r in rows]))
        for p, rows in per_player.items()
    }
    got = {r["player_id"]: (r["matches"], r["avg_ace"], r["avg_df"], r["avg_first_serve_pct"]) for r in jobs.player_serve_profile(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for p in got:
        assert got[p][0] == expected[p][0]
        for a, b in zip(got[p][1:], expected[p][1:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9

    totals = {}
    for p, rows in per_player.items():
        aces = [r["ace"] for r in rows if r.get("ace") is not None]
        if aces:
            totals[p] = (sum(aces), len(aces))
    top = sorted(totals.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got = [(r["rank"], r["player_id"], r["total_aces"], r["matches"]) for r in jobs.stat_leaders(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, p, t, n) for i, (p, (t, n)) in enumerate(top)]

    quantiles = {r["statistic"]: r for r in jobs.approx_stat_quantiles(spark, folder).collect()}
    assert set(quantiles) == set(STAT_COLUMNS)
    for stat in STAT_COLUMNS:
        values = sorted(v[stat] for v in wide.values() if v.get(stat) is not None)
        row = quantiles[stat]
        assert row["n"] == len(values)
        if not values:
            assert row["p50"] is None and row["p90"] is None
            continue
        for q, got_value in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = q * len(values)
            ranks = [i for i, v in enumerate(values) if v == got_value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values)) + 1

    def small(v):
        if v is None or v != v or not (-32769 < v < 32768):
            return None
        return int(v)

    expected_types = {k: {c: small(s.get(c)) for c in STAT_COLUMNS} for k, s in wide.items()}
    got_types = {(r["match_id"], r["player_id"]): {c: r[c] for c in STAT_COLUMNS} for r in jobs.conform_stats_types(spark, folder).collect()}
    assert got_types == expected_types


@pytest.mark.parametrize("sample", SAMPLES)
def test_distinct_opponents_within_tolerance(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    opponents = defaultdict(set)
    for a, b in fetch(folder, "fixture_snapshots", "first_player_key, second_player_key"):
        if a is not None and b is not None and a != b:
            opponents[a].add(b)
            opponents[b].add(a)
    got = {r["player_id"]: r["opponents"] for r in jobs.approx_distinct_opponents(spark, folder).collect()}
    assert got.keys() == opponents.keys()
    for p, s in opponents.items():
        exact = len(s)
        allowed = 1 if exact < 20 else 0.05 * exact
        assert abs(got[p] - exact) <= allowed, (p, exact, got[p])


@pytest.mark.parametrize("sample", SAMPLES)
def test_daily_match_counts(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = fetch(folder, "fixture_snapshots", "feed_date, snapshot_ts, src_ord, event_key, event_winner, statistics")
    newest = {}
    for d, ts, *_ in rows:
        newest[d] = max(newest.get(d, ts), ts)
    expected = {}
    for d in newest:
        batch = [r for r in rows if r[0] == d and r[1] == newest[d]]
        keys = {r[3] for r in batch if r[3] is not None}
        decided = {r[3] for r in batch if r[3] is not None and r[4] in ("First Player", "Second Player")}
        wide = ref.wide(ref.explode([(r[2], r[3], r[5]) for r in batch]))
        expected[d] = (len(keys), len(decided), len({m for m, _ in wide}))
    got = {r["feed_date"]: (r["matches"], r["decided"], r["with_stats"]) for r in jobs.daily_match_counts(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("sample", SAMPLES)
def test_drop_null_keys(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    rows = fetch(folder, "fixture_snapshots", "src_ord, event_key, first_player_key, second_player_key, event_first_player, event_second_player")
    slots = 0
    for _, key, p1, p2, _n1, _n2 in rows:
        slots += (p1 is None or key is None) + (p2 is None or key is None)
    entries = 0
    for src_ord, key, pos, player, period, name, value in entries_of(folder):
        if period == "match" and name is not None and ref.LABELS.get(name.lower().replace(" ", "_")) and (player is None or key is None):
            entries += 1
    first = {}
    for src_ord, _key, p1, p2, n1, n2 in rows:
        for slot, p, n in ((1, p1, n1), (2, p2, n2)):
            if p is not None and (p not in first or (slot, src_ord) < first[p][0]):
                first[p] = ((slot, src_ord), n)
    unnamed = sum(1 for _, n in first.values() if n is None)
    got = {r["kind"]: r["rows"] for r in jobs.drop_null_keys(spark, folder).collect()}
    assert got == {"participant_slot": slots, "stat_entry": entries, "unnamed_player": unnamed}


@pytest.mark.parametrize("sample", SAMPLES)
def test_player_season_stats(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    wide = ref.wide(entries_of(folder))
    rows = fetch(folder, "fixture_snapshots", "src_ord, event_key, tournament_season")
    first = {}
    for src_ord, key, season in rows:
        if key is not None and (key not in first or src_ord < first[key][0]):
            first[key] = (src_ord, season)
    groups = defaultdict(list)
    for (m, p), s in wide.items():
        groups[(p, first[m][1] if m in first else None)].append(s)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    expected = {
        k: (len(v), mean([s.get("ace") for s in v]), mean([s.get("df") for s in v]),
            mean([s.get("1st_serve_percentage") for s in v]), mean([s.get("total_points_won") for s in v]))
        for k, v in groups.items()
    }
    got = {
        (r["player_id"], r["season"]): (r["matches"], r["avg_ace"], r["avg_df"], r["avg_first_serve_pct"], r["avg_total_points_won"])
        for r in jobs.player_season_stats(spark, folder).collect()
    }
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0]
        for a, b in zip(got[k][1:], expected[k][1:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9
