"""Shared incremental load logic: landed CSV to staged Parquet to the raw table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.schemas import (
    DATE,
    DATETIME,
    LONG,
    TEXT,
    conform_to_schema,
    extend_schema,
    build_schema,
)
from apron.sinks.partitions import overwrite_partitions
from apron.sinks.tables import append_table, stage_parquet
from apron.sources.landing import (
    parse_csv_records,
    filter_completed_files,
    find_rejected_lines,
    scan_landing_csv,
)
from apron.sources.tables import (
    distinct_values,
    scan_or_empty,
    scan_partitions,
    table_path,
)
from apron.workspace import list_names, materialize

_LEDGER_SCHEMA = build_schema(path=TEXT)


@dataclass(frozen=True)
class LandedDataset:
    """CSV read settings and target raw table for a landed dataset."""

    name: str
    record: StructType
    table: str
    schema: StructType
    partition_cols: tuple[str, ...] = ("folder_date",)
    quoted: bool = True

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus audit columns for file landing time, folder date and batch ID."""
        return extend_schema(
            self.schema, loaded_at=DATETIME, folder_date=DATE, batch_id=LONG
        )


@dataclass(frozen=True)
class LandingConfig:
    """Configuration for loading a landing directory into a raw table.

    ``folders`` holds the landing partition columns, including ``run_date``. On a rerun, a landing
    job overwrites whole partitions or, if ``only_adds`` is set, appends only rows not yet landed.
    """

    name: str
    record: StructType
    folders: StructType
    table: str
    partition_cols: tuple[str, ...]
    only_adds: bool = False


def load_landing(
    spark: SparkSession,
    config: LandingConfig,
    transform: Callable[[DataFrame], DataFrame],
    root: str,
) -> str:
    """Stage and load unprocessed landing files, and return the raw table's path.

    A rewritten landing partition replaces its existing rows, which prevents duplicates. As in
    ``load_new_files``, the ledger of processed paths is written last.
    """
    landing_path = f"{root}/landing/{config.name}"
    staging_path = f"{root}/stage/landed_{config.name}"
    ledger_path = f"{root}/ledgers/landed_{config.name}"
    raw_path = table_path(f"{root}/collected", config.table)
    if not list_names(spark, landing_path):
        return raw_path

    file_path = F.col("_metadata.file_path")
    files = (
        spark.read.format("binaryFile").load(landing_path).withColumn("path", file_path)
    )
    new_files = files.join(
        scan_or_empty(spark, ledger_path, _LEDGER_SCHEMA), "path", "left_anti"
    )
    pending = materialize(
        conform_to_schema(new_files, extend_schema(config.folders, path=TEXT))
    )
    affected_partitions = pending.drop("path").distinct().collect()
    if not affected_partitions:
        return raw_path

    landed = scan_landing_csv(
        spark, landing_path, StructType([*config.record, *config.folders])
    )
    is_affected_date = F.col("run_date").isin(
        {row.run_date for row in affected_partitions}
    )
    records = (
        landed.withColumn("path", file_path)
        .filter(is_affected_date)
        .join(pending, "path", "semi")
    )
    batch_id = len(list_names(spark, ledger_path))
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    audit_cols = {"loaded_at": now, "batch_id": F.lit(batch_id)}
    rows = transform(records.drop("path")).withColumns(audit_cols)

    daily_partition_cols = config.partition_cols[
        : config.partition_cols.index("run_date") + 1
    ]
    stage_parquet(rows, staging_path, ["batch_id", *daily_partition_cols])
    staged = scan_partitions(
        spark, staging_path, rows.schema, "batch_id", [batch_id]
    ).drop("batch_id")
    if config.only_adds:
        append_table(
            staged, raw_path, partition_cols=config.partition_cols, batch_id=batch_id
        )
    else:
        overwrite_partitions(
            staged,
            raw_path,
            config.partition_cols,
            affected_partitions if batch_id else (),
        )
    append_table(pending.select("path"), ledger_path, batch_id=batch_id)
    return raw_path


def _filter_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files not in the ledger. File contents are never read for dates with no new files."""
    pending = files.join(ledger, "path", "left_anti")
    return pending.filter(
        F.col("folder_date").isin(distinct_values(pending, "folder_date"))
    )


def load_new_files(
    files: DataFrame,
    dataset: LandedDataset,
    transform: Callable[[DataFrame], DataFrame],
    root: str,
) -> DataFrame:
    """Load unprocessed files and return the full raw table.

    ``transform`` converts string records to typed rows. The ledger of processed paths is written
    last, so after a failure the next run reuses the batch ID and overwrites any partial output.
    """
    spark = files.sparkSession
    stored_schema = dataset.stored_schema
    ledger_path = f"{root}/ledgers/{dataset.name}"
    staging_path = f"{root}/stage/{dataset.name}"
    raw_path = table_path(f"{root}/raw", dataset.table)

    batch_id = len(list_names(spark, ledger_path))
    pending = filter_completed_files(files, dataset.name)
    if batch_id:
        pending = _filter_new_files(
            pending, scan_or_empty(spark, ledger_path, _LEDGER_SCHEMA)
        )

    rejected_lines = find_rejected_lines(pending, dataset.record, dataset.quoted)
    append_table(
        rejected_lines, f"{root}/quarantine/{dataset.name}_lines", batch_id=batch_id
    )

    records = parse_csv_records(pending, dataset.record, dataset.quoted)
    audit_cols = {"loaded_at": F.col("landed_at"), "batch_id": F.lit(batch_id)}
    rows = transform(records.filter("NOT rejected")).withColumns(audit_cols)
    stage_parquet(
        conform_to_schema(rows, stored_schema),
        staging_path,
        ["batch_id", *dataset.partition_cols],
    )
    staged = scan_partitions(spark, staging_path, stored_schema, "batch_id", [batch_id])
    append_table(
        staged, raw_path, partition_cols=dataset.partition_cols, batch_id=batch_id
    )

    append_table(pending.select("path"), ledger_path, batch_id=batch_id)
    return scan_or_empty(spark, raw_path, stored_schema).select(dataset.schema.names)
