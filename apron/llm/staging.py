"""Staging tables in shared scratch storage, and global row numbering built on them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apron.functions.columns import ColumnOrName
from apron.workspace import new_scratch_path, resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# ``monotonically_increasing_id`` stores the row number in these low bits, below the partition id.
_ROW_BITS = 33


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory as Parquet and read it back.

    This truncates the lineage, so upstream shuffle files are freed immediately instead of at a
    later garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a new scratch directory that is deleted when the application exits."""
    scratch_dir = new_scratch_path(df.sparkSession, "scratch")
    staged_df = materialize_table(df, scratch_dir)
    file_system, path = resolve_hadoop_path(df.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    return staged_df


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` in a new scratch directory that is deleted when the context exits."""
    scratch_dir = new_scratch_path(df.sparkSession, "scratch")
    staged_df = materialize_table(df, scratch_dir)
    try:
        yield staged_df
    finally:
        file_system, path = resolve_hadoop_path(df.sparkSession, scratch_dir)
        file_system.delete(path, True)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers a plain list would start."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_position(
    df: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    weight: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the count, or total ``weight``, of preceding rows in ``order``.

    Rows are range-partitioned, sorted and staged. Only one sum per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged_df = stage(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sums = dict(
        staged_df.groupBy(partition_id)
        .agg(F.sum(F.lit(1) if weight is None else weight))
        .collect()
    )
    offsets = accumulate(
        (sums.get(index, 0) for index in range(max(sums, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    if weight is None:
        return staged_df.withColumn(name, offset + F.col(name) % 2**_ROW_BITS)
    running_total = F.sum(weight).over(Window.partitionBy(partition_id).orderBy(name))
    return staged_df.withColumn(name, offset + running_total - weight)
