"""Write feed records to the landing zone as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from apron.sinks.partitions import Partitions, overwrite_partitions
from apron.sources.landing import CSV_DIALECT

_OPTIONS = {**CSV_DIALECT, "header": "true", "lineSep": "\n"}


def write_landing_csv(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = ("run_date",),
    covering: Partitions = (),
) -> None:
    """Write partitioned UTF-8 CSV with headers. A rerun overwrites only its own partitions."""
    overwrite_partitions(df, root, partition_cols, covering, "csv", **_OPTIONS)


def append_csv(df: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Append UTF-8 CSV files with headers to partitions shared by multiple runs."""
    df.write.partitionBy(*partition_cols).save(root, "csv", "append", **_OPTIONS)
