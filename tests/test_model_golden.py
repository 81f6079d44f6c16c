"""The five normalised tables on hand-traced fixture rows."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import ROW1_STATS_JSON, ROW1_STATS_LITERAL, golden_fixtures

from courtline.operators.stats import STAT_COLUMNS
from courtline.plans import model


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_players_first_slot_wins_and_unnamed_first_offer_drops(spark):
    players = model.build_players(golden_fixtures(spark))
    assert rows(players, "player_id", "full_name") == [("7", "A. Stone"), ("8", "Bo Rivera")]


def test_tournaments_take_first_row_and_parse_date(spark):
    t = model.build_tournaments(golden_fixtures(spark))
    assert rows(t, "tournament_id", "name", "tournament_type", "event_date") == [
        ("10", "Harbor Open", "Singles", dt.date(2025, 10, 27)),
        ("11", "Hill Cup", "Singles", None),
    ]


def test_matches_keep_nulls_and_combine_start(spark):
    m = model.build_matches(golden_fixtures(spark))
    assert rows(m, "match_id", "tournament_id", "season", "round", "score", "start_ts") == [
        ("001", "10", "2025", "Final", "2 - 0", dt.datetime(2025, 10, 27, 14, 30)),
        ("002", "10", "2025", None, "-", None),
        ("003", "11", "2025", "R1", "0 - 2", None),
    ]


def test_match_players_keep_repeats(spark):
    mp = model.build_match_players(golden_fixtures(spark))
    assert rows(mp, "match_id", "player_id", "is_winner") == sorted(
        [
            ("001", "7", True),
            ("001", "7", True),
            ("001", "8", False),
            ("001", "8", False),
            ("002", "8", False),
            ("002", "9", False),
            ("003", "9", False),
        ],
        key=repr,
    )


@pytest.mark.parametrize("stats_text", [ROW1_STATS_LITERAL, ROW1_STATS_JSON], ids=["literal", "json"])
def test_stats_first_non_null_raw_value_wins(spark, stats_text):
    stats = model.build_match_player_stats(golden_fixtures(spark, stats_text))
    got = {(r["match_id"], r["player_id"]): r.asDict() for r in stats.collect()}
    assert set(got) == {("001", "7"), ("001", "8")}
    p7 = got[("001", "7")]
    assert p7["ace"] == 5.0 and p7["1st_serve_percentage"] == 64.0
    assert all(p7[c] is None for c in STAT_COLUMNS if c not in ("ace", "1st_serve_percentage"))
    assert all(got[("001", "8")][c] is None for c in STAT_COLUMNS)
    assert stats.columns == ["match_id", "player_id", *STAT_COLUMNS]


def test_missing_source_column_reads_as_null(spark):
    df = golden_fixtures(spark).drop("tournament_round")
    out = model.project_fixture_fields(df)
    assert out.schema["round"].dataType.simpleString() == "string"
    assert {r["round"] for r in out.collect()} == {None}


def test_empty_batch_gives_typed_empty_tables(spark):
    empty = golden_fixtures(spark).limit(0)
    for name, df in model.normalise_fixtures(empty).items():
        assert df.count() == 0, name
    assert model.build_match_player_stats(empty).columns == ["match_id", "player_id", *STAT_COLUMNS]


def test_null_policy_turns_text_nulls_into_empty_text(spark):
    m = model.apply_null_policy(model.build_matches(golden_fixtures(spark)))
    got = {r["match_id"]: r for r in m.collect()}
    assert got["002"]["round"] == "" and got["002"]["start_ts"] is None


def test_conform_stats_truncates_and_nulls_out_of_range(spark):
    df = spark.createDataFrame(
        [("m", "p", 66.7, -3.9, 40000.0, float("nan"))], "match_id string, player_id string, ace double, df double, svpt double, x double"
    )
    for c in STAT_COLUMNS[3:]:
        df = df.withColumn(c, df["x"] if c == "1st_serve_percentage" else df["ace"])
    out = model.conform_stats_types(df.drop("x")).first()
    assert (out["ace"], out["df"], out["svpt"]) == (66, -3, None)
    assert out["1st_serve_percentage"] is None


def test_conform_stats_rejects_wide_ids(spark):
    df = spark.createDataFrame([("m" * 51, "p", 1.0)], "match_id string, player_id string, ace double")
    for c in STAT_COLUMNS[1:]:
        df = df.withColumn(c, df["ace"])
    with pytest.raises(Exception, match="longer than 50"):
        model.conform_stats_types(df).collect()


def test_shuffle_sizing_from_input_volume():
    from courtline.session import settings_for_input

    conf = settings_for_input(100 * 2**40)
    assert conf["spark.sql.shuffle.partitions"] == str(-(-int(100 * 2**40 * 0.1) // (256 * 2**20)))
    assert settings_for_input(10 * 2**50)["spark.sql.shuffle.partitions"] == "50000"
    assert settings_for_input(1)["spark.sql.shuffle.partitions"] == "1"
