"""Reading a landed copy of the public player registry (CSV).

The registry file is read with a declared schema; its missing-value tokens
(``NA``, ``N/A``, ``null``, ``None``, ``nan`` and empty fields) read as
null, unlike the feed snapshots, where only an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.text import NULL_TOKENS, null_tokens_to_null

REGISTRY_CSV_COLUMNS = ("player_id", "name_first", "name_last", "hand", "dob", "ioc", "height")


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows typed as ``registry_players``: ids BIGINT, height DOUBLE, missing tokens null."""
    raw = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
    cols = []
    for name in REGISTRY_CSV_COLUMNS:
        c = null_tokens_to_null(F.col(name), NULL_TOKENS) if name in raw.columns else F.lit(None).cast("string")
        if name == "player_id":
            c = F.regexp_replace(c, r"\.0\z", "").try_cast("bigint")
        elif name == "height":
            c = c.try_cast("double")
        cols.append(c.alias(name))
    return raw.select(*cols).filter(F.col("player_id").isNotNull())
