"""Spark session setup for the CLI, and task size tuning for any session."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.apron.maxTaskBytes"
TASK_ROWS_SETTING = "spark.apron.maxTaskRows"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Rows are several times larger in a shuffle than in Parquet.
_SHUFFLE_EXPANSION = 4

SETTINGS = {
    # The jobs rely on adaptive query execution to handle skewed joins and to size output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages compress well and are slow to parse, so even small inputs benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # A micro-batch or iteration reuses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "apron",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_task_size(table: DataFrame) -> None:
    """Configure the session to split a stored table into tasks of ``spark.apron.maxTaskBytes``.

    Spark sizes tasks by compressed bytes, but the raw tables expand more than 20x in a sort or
    hash table, so the 128 MB default would need gigabytes per task. Spark has no per-read limit,
    so this changes the session config. Partition sizes are only lowered and the shuffle partition
    count is only raised. This is a no-op if the table fits within the byte limit.

    Highly compressed tables hold more rows per byte, so larger tables are also limited to about
    ``spark.apron.maxTaskRows`` rows per task, based on the row counts in the file footers.
    """
    spark = table.sparkSession
    conf = table.sparkSession.conf
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = parse_bytes(conf.get(TASK_BYTES_SETTING, "16m"))
    table_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if table_bytes <= max_bytes:
        return
    num_tasks = max(
        math.ceil(table.count() / int(conf.get(TASK_ROWS_SETTING, "500000"))), 1
    )
    split_bytes = min(max_bytes, math.ceil(table_bytes / num_tasks))
    for setting, limit in (
        (_SPLIT_SETTING, split_bytes),
        (_ADVISORY_SETTING, max_bytes),
    ):
        if parse_bytes(conf.get(setting)) > limit:
            conf.set(setting, limit)
    num_partitions = max(_SHUFFLE_EXPANSION * table_bytes // max_bytes, num_tasks)
    current = conf.get(_PARTITIONS_SETTING, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    if num_partitions > int(current):
        conf.set(_PARTITIONS_SETTING, num_partitions)
