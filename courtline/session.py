"""Session settings and shared working folders.

Jobs that write (loads, exports, snapshots, streams) need a folder every
executor can reach.  They use the cluster's shared checkpoint folder, read
from the session setting ``spark.checkpoint.dir``; a fresh, uniquely named
sub-folder is taken per run so runs never clear each other's files.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders that ``stored`` wrote in this process, by the table that reads them.
_stored_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Settings the jobs rely on: UTC session time, adaptive execution (skew
# splitting and partition coalescing at run time).
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get(CHECKPOINT_SETTING, None)
    if value:
        return value
    checkpoint = spark.sparkContext.getCheckpointDir()
    return checkpoint or None


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured.

    Intended for single-machine runs (tests, local development): on a
    cluster ``spark.checkpoint.dir`` is set and is used unchanged.
    """
    folder = shared_folder(spark)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="courtline-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_folder(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and read from there.

    Cuts the lineage as a checkpoint does.  A checkpoint also keeps the size
    that Spark estimated for the plan above it; in a loop of joins these
    estimates multiply until planning takes longer than the work.  Files
    have their true size, so small tables are broadcast without a shuffle.
    """
    folder = run_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _stored_folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned; nothing that is still to be computed may read them.

    Loops discard each round's tables once the next round's are written, so
    that the disk they take does not grow with the rounds.
    """
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_stored_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def observed_values(observation: Observation) -> dict:
    """The values that a finished job observed; none if Spark found its rows to be empty while planning and dropped them."""
    try:
        return observation.get
    except Py4JJavaError as error:
        if "AssertionError" in str(error.java_exception):
            return {}
        raise


def apply_recommended_settings(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, value)


def settings_for_input(
    input_bytes: int,
    partition_bytes: int = 256 * 1024 * 1024,
    shuffle_fraction: float = 0.1,
    max_partitions: int = 50_000,
) -> dict[str, str]:
    """Shuffle sizing for a job reading ``input_bytes``.

    The jobs combine on the map side, so a shuffle carries a fraction of the
    input (``shuffle_fraction``); partitions are sized to about
    ``partition_bytes`` of shuffled data and capped, since every map task
    writes one block per reduce partition.  Adaptive execution then
    coalesces small partitions toward the advisory size and splits skewed
    ones.
    """
    partitions = max(1, min(max_partitions, -(-int(input_bytes * shuffle_fraction) // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 * 1024 * 1024)),
    }
