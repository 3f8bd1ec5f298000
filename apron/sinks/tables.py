"""Stage, append to and replace Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.schemas import conform_to_schema
from apron.sinks.partitions import Partitions, rebalance_for_write, overwrite_partitions
from apron.sources.tables import partition_name, scan_or_empty, scan_table
from apron.workspace import exists

# Full-refresh tables store all their rows in this single partition.
_CURRENT_PARTITION = ("version", "current")


def stage_parquet(
    df: DataFrame, root: str, partition_cols: Sequence[str], covering: Partitions = ()
) -> None:
    """Overwrite partitions with ``df``, rebalancing first to produce well-sized files."""
    overwrite_partitions(
        rebalance_for_write(df, partition_cols), root, partition_cols, covering
    )


def append_table(
    df: DataFrame,
    table: str,
    schema: StructType | None = None,
    partition_cols: Sequence[str] = (),
    batch_id: int | None = None,
    **options: str,
) -> None:
    """Append ``df`` to the table, casting it to ``schema`` if given.

    With a ``batch_id``, the append is idempotent: each batch has its own partitions, so a retry
    overwrites its rows instead of duplicating them. ``options`` are passed to the Parquet writer.
    """
    output_df = df if schema is None else conform_to_schema(df, schema)
    if batch_id is None:
        output_df.write.partitionBy(*partition_cols).options(**options).parquet(
            table, "append"
        )
    else:
        output_df = output_df.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(output_df, table, [*partition_cols, "batch_id"], **options)


def append_new_keys(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Append only the rows whose ``keys`` aren't already in the table, e.g. for a quarantine."""
    existing_df = scan_or_empty(df.sparkSession, table, df.schema)
    append_table(
        rebalance_for_write(df.join(existing_df, [*keys], "left_anti"), keys), table
    )


def write_partition(df: DataFrame, root: str, column: str, value: object) -> DataFrame:
    """Overwrite a single partition with ``df`` and read it back."""
    spark = df.sparkSession
    path = f"{root}/{partition_name([column], [value])}"
    overwrite_partitions(df.withColumn(column, F.lit(value)), root, [column], [[value]])
    if not exists(spark, path):
        df.filter("false").write.parquet(path)
    return scan_table(spark, path, df.schema)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite the whole table with ``df`` and read it back.

    The old rows stay readable until the write completes, so ``df`` can be derived from them.
    """
    return write_partition(df, table, *_CURRENT_PARTITION)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows last written by ``replace_table``."""
    return scan_table(spark, table).drop(_CURRENT_PARTITION[0])
