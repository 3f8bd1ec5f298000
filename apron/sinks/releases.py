"""Write dated table snapshots and publish the latest one to all Spark readers.

Each snapshot write creates an immutable release in its own directory:
``snapshots/<table>/run_date=<date>/release=<number>``. The published table is a view in the session
catalog, repointed to a release only once it is complete. A failure at any point therefore leaves
the previous data readable, and no row is written twice.

The view's DDL is also saved as the last file in ``analytics/<table>``, so sessions that don't
share the catalog can recreate the view.
"""

import re
import uuid
import zlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from apron.sources.tables import scan_table
from apron.workspace import exists, list_names, rename, touch, write_text

DATABASE_SETTING = "spark.apron.database"
_COMPLETE = "_complete"


def analytics_table_path(root: str, table: str) -> str:
    """Return the path of a published table under the output root."""
    return f"{root}/analytics/{table}"


def get_database_name(spark: SparkSession, root: str) -> str:
    """The database of an output folder's views: ``spark.apron.database``, or one named after it."""
    stem = re.sub(r"[^a-z0-9]+", "_", root.lower().rpartition("/")[2])
    return spark.conf.get(
        DATABASE_SETTING, f"apron_{stem}_{zlib.crc32(root.encode()):08x}"
    )


def write_snapshot(df: DataFrame, root: str, table: str, run_date: date) -> DataFrame:
    """Write ``df`` as the table's snapshot for ``run_date`` and read it back.

    Rows are written to a hidden staging directory, which is then renamed to the release path. A
    partitioned write would be equivalent but copies every row an extra time. Staged output from
    an interrupted run is kept and stays hidden.
    """
    spark = df.sparkSession
    base_dir = _snapshot_path(root, table, run_date)
    release_ids = [
        int(name.removeprefix("release=")) for name in list_names(spark, base_dir)
    ]
    staging_dir = f"{base_dir}/_draft"
    release_dir = f"{base_dir}/release={max(release_ids, default=0) + 1:06d}"
    if exists(spark, staging_dir):
        rename(spark, staging_dir, f"{base_dir}/_stopped-{uuid.uuid4().hex}")
    df.write.parquet(staging_dir)
    rename(spark, staging_dir, release_dir)
    touch(spark, f"{release_dir}/{_COMPLETE}")
    return scan_table(spark, release_dir, df.schema)


def read_snapshot(
    spark: SparkSession, root: str, table: str, run_date: date
) -> DataFrame:
    """Read the table's latest complete snapshot for ``run_date``."""
    return scan_table(spark, _get_latest_release(spark, root, table, run_date))


def publish_snapshot(df: DataFrame, root: str, table: str, run_date: date) -> DataFrame:
    """Write a dated snapshot, publish it as the current table and read it back.

    A snapshot dated before the published one is a backfill: it is written but not published.
    """
    spark = df.sparkSession
    snapshot = write_snapshot(df, root, table, run_date)
    if run_date < (get_published_date(spark, root, table) or run_date):
        return snapshot
    path = _get_latest_release(spark, root, table, run_date)
    name = f"{run_date}_{path.rpartition('=')[2]}.sql"
    write_text(
        spark,
        f"{analytics_table_path(root, table)}/{name}",
        _create_view_sql(table, path),
    )
    return register_published_view(spark, root, table)


def register_published_view(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Point the catalog view at the table's published release and return its rows."""
    database = get_database_name(spark, root)
    location = f"{root}/catalog".replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(
        _create_view_sql(
            f"{database}.{table}", _get_published_release(spark, root, table)[1]
        )
    )
    return spark.table(f"{database}.{table}")


def get_published_date(spark: SparkSession, root: str, table: str) -> date | None:
    """Return the run date of the published snapshot, or ``None`` if there is none yet."""
    return _get_published_release(spark, root, table)[0]


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Read the published snapshot, bypassing the catalog. Return ``None`` if there is none yet."""
    _, path = _get_published_release(spark, root, table)
    return scan_table(spark, path) if path else None


def _snapshot_path(root: str, table: str, run_date: date | str) -> str:
    return f"{root}/snapshots/{table}/run_date={run_date}"


def _get_latest_release(
    spark: SparkSession, root: str, table: str, run_date: date
) -> str:
    base_dir = _snapshot_path(root, table, run_date)
    for name in reversed(list_names(spark, base_dir)):
        if exists(spark, f"{base_dir}/{name}/{_COMPLETE}"):
            return f"{base_dir}/{name}"
    raise FileNotFoundError(f"There is no snapshot of {table} for {run_date}")


def _get_published_release(
    spark: SparkSession, root: str, table: str
) -> tuple[date, str] | tuple[None, None]:
    ddl_files = list_names(spark, analytics_table_path(root, table))
    if not ddl_files:
        return None, None
    day, release_id = ddl_files[-1].removesuffix(".sql").split("_")
    return (
        date.fromisoformat(day),
        f"{_snapshot_path(root, table, day)}/release={release_id}",
    )


def _create_view_sql(name: str, path: str) -> str:
    return f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}`\n"
