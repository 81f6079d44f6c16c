"""Streaming loads: restart on the same checkpoint, result equal to the batch tables."""

from __future__ import annotations

import os

from fixtures import golden_fixtures

from courtline.plans import model
from courtline.streaming import loads as streaming


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stats_stream_equals_batch_table(spark, scratch):
    fixtures = golden_fixtures(spark)
    source, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    root = os.path.join(scratch, "stats")
    _land(fixtures.filter("src_ord <= 1"), source)
    streaming.start_stats_stream(spark, source, root, checkpoint).awaitTermination()
    _land(fixtures.filter("src_ord > 1"), source)
    streaming.start_stats_stream(spark, source, root, checkpoint).awaitTermination()
    got = streaming.current_stats(spark, root)
    expected = model.build_match_player_stats(fixtures)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
