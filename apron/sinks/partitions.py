"""Partition-level overwrites, which make every job idempotent.

Spark's dynamic partition overwrite writes to a staging directory and commits the partitions only
after all tasks succeed. Other partitions and files in the table directory are left untouched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from apron.sources.tables import partition_name, scan_table
from apron.workspace import exists, list_names, touch

Partitions = Sequence[Sequence]


def get_rerun_partitions(partitions_df: DataFrame, root: str) -> Partitions:
    """Collect the distinct partition values, or return an empty list if ``root`` doesn't exist."""
    return (
        partitions_df.distinct().collect()
        if exists(partitions_df.sparkSession, root)
        else []
    )


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` to avoid small files. Large partitions are still split across tasks."""
    return df.hint("rebalance", *partition_cols)


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    covering: Partitions = (),
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions present in ``df``.

    Partitions listed in ``covering`` are truncated if ``df`` has no rows for them. Dynamic
    partition overwrite alone would leave their stale rows in place.
    """
    spark = df.sparkSession
    paths = [f"{root}/{partition_name(partition_cols, values)}" for values in covering]
    files_before = {path: list_names(spark, path) for path in paths}

    writer = df.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(root, file_format, "overwrite", **options)

    for path, files in files_before.items():
        if files and files == list_names(spark, path):
            empty_df = df.drop(*partition_cols).filter("false")
            empty_df.write.save(path, file_format, "overwrite", **options)


def stage_rewrite(
    df: DataFrame, root: str, partition_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Write ``df`` to staging unless the batch is already staged, and return the staged rows."""
    spark = df.sparkSession
    staging_path = f"{root}.staging"
    if not exists(spark, _marker_path(root, "staged", batch_id)):
        rebalance_for_write(df, partition_cols).write.parquet(staging_path, "overwrite")
        touch(spark, _marker_path(root, "staged", batch_id))
    return scan_table(spark, staging_path, df.schema)


def rewrite_partitions_once(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    covering: Partitions,
    batch_id: int,
) -> None:
    """Overwrite the ``covering`` partitions with ``df``, which is derived from their existing rows.

    The new rows are staged first. A batch replayed after a failure reads the staged rows instead
    of recomputing them from a partially updated table, so it is applied exactly once.
    """
    spark = df.sparkSession
    applied_marker = _marker_path(root, "applied", batch_id)
    has_work = covering or exists(spark, _marker_path(root, "staged", batch_id))
    if has_work and not exists(spark, applied_marker):
        staged_df = stage_rewrite(df, root, partition_cols, batch_id)
        overwrite_partitions(staged_df, root, partition_cols, covering)
        touch(spark, applied_marker)


def _marker_path(root: str, step: str, batch_id: int) -> str:
    return f"{root}.staging/_{step}_{batch_id}"
