"""Texts that look almost right: parsers accept a value only if it is the whole text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.functions import literals, text
from courtline.operators.stats import explode_stats


@pytest.mark.parametrize(
    ("parse", "good"),
    [
        (text.plain_number, "5"),
        (text.json_number, "5e1"),
        (text.percent_to_number, "64%"),
        (text.parse_iso_date, "2025-09-01"),
        (text.utc_instant, "2025-09-01T10:00:00Z"),
    ],
)
def test_a_trailing_line_break_makes_a_value_unreadable(spark, parse, good):
    rows = spark.createDataFrame([(good,), (good + "\n",)], "v string").select(parse("v").alias("p")).collect()
    assert rows[0].p is not None
    assert rows[1].p is None


def test_list_texts_are_read_whole_and_exactly(spark):
    # Made-up statistics texts: Python escapes, text after the list, JSON after a line break.
    texts = {
        "hex": r"[{'a': '5\xa0'}]",
        "unicode": r"[{'a': 'é'}]",
        "trailing": "[{'a': '1'}] junk]",
        "json": '\n[{"a": null}, {"a": "2"}]',
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, t string")
    found = {r.name: r.o for r in literals.with_decoded_objects(rows, "t", "o", "struct<a:string>").collect()}
    assert [e.a for e in found["hex"]] == ["5\xa0"]
    assert [e.a for e in found["unicode"]] == ["é"]
    assert not found["trailing"]
    assert [e.a for e in found["json"]] == [None, "2"]
    listed = literals.with_decoded_list(rows, "t", "o")
    kinds = {r.name: r.k for r in listed.select("name", literals.failure_kind(F.col("t"), F.col("o"), F.col("o_kind")).alias("k")).collect()}
    assert kinds == {"hex": None, "unicode": None, "trailing": "unparseable", "json": None}


def test_text_after_a_list_makes_it_unreadable(spark):
    # Made-up broken texts: a list followed by another field or another list.
    texts = ["[{'stat_name': 'a'}]", "[{'stat_name': 'a'}], \"x\": []", "[{'stat_name': 'a'}], [1]", "[{'stat_name': 'a'}, 5]"]
    rows = spark.createDataFrame([(i, "m", t) for i, t in enumerate(texts)], "src_ord long, event_key string, statistics string")
    assert sorted(r.src_ord for r in explode_stats(rows).collect()) == [0, 3]
