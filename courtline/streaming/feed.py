"""Collecting the feed's responses in as many sittings as it takes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtline.sources.feed_scan import RESPONSE_SCHEMA, register


def start_scan(spark: SparkSession, root: str, options: dict[str, str]) -> StreamingQuery:
    """Ask the feed for all dates of ``options`` that earlier sittings have not finished, then stop.

    ``options`` are those of the ``courtline_feed`` source.  Responses and
    progress are kept under ``root``.  A sitting that fails leaves no
    responses behind, and the next one asks for its dates again.
    """
    register(spark)
    responses = spark.readStream.format("courtline_feed").options(**options).load()
    writer = responses.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "progress"))
    return writer.trigger(availableNow=True).start(os.path.join(root, "responses"))


def scanned(spark: SparkSession, root: str) -> DataFrame:
    """All responses collected so far."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(os.path.join(root, "responses"))
