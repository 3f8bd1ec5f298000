"""Day-partitioned tables that are updated incrementally, a few partitions per batch."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apron.operators.dedupe import keep_first_per_key, get_rows_to_upsert
from apron.schemas import LONG, conform_to_schema, extend_schema
from apron.sinks.partitions import (
    rebalance_for_write,
    rewrite_partitions_once,
    stage_rewrite,
)
from apron.sinks.tables import append_table
from apron.sources.tables import distinct_values, scan_or_empty, scan_partitions

Days = Iterable[date | None]
DayCounts = Mapping[date | None, int]

_MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class _DayPartitionedTable:
    """A Parquet table partitioned by the ``day`` column, which holds a date or a bucket number."""

    spark: SparkSession
    path: str
    schema: StructType
    day: str

    @classmethod
    def like(cls, df: DataFrame, path: str, day: str, **kwargs) -> Self:
        """Return a table at ``path`` with the same schema as ``df``."""
        return cls(df.sparkSession, path, df.schema, day, **kwargs)

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct partition values in ``df``."""
        return distinct_values(df, self.day)

    def _scan(self, schema: StructType, days: Days | None) -> DataFrame:
        if days is None:
            return scan_or_empty(self.spark, self.path, schema)
        return scan_partitions(self.spark, self.path, schema, self.day, days)


class DailyOverwriteTable(_DayPartitionedTable):
    """A table where each batch overwrites the day partitions it changes."""

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the given day partitions, or the whole table if ``days`` is ``None``."""
        return self._scan(self.schema, days)

    def stage(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Stage the batch's rows for ``rewrite`` without modifying the table."""
        return stage_rewrite(df, self.path, [self.day], batch_id)

    def rewrite(self, df: DataFrame, days: Days, batch_id: int) -> None:
        """Overwrite the given day partitions with ``df``. Idempotent per ``batch_id``."""
        rewrite_partitions_once(
            df, self.path, [self.day], [[day] for day in days], batch_id
        )


@dataclass(frozen=True)
class VersionedDays(_DayPartitionedTable):
    """A merge-on-read table where each batch appends new versions of only the changed rows.

    For each ``key``, the row with the highest ``batch_id`` is current. The key must determine the
    day partition. A batch reads only the output of earlier batches, so a replay just appends
    identical rows. A partition is compacted once more than ``max_batches`` have appended to it.
    """

    key: Sequence[str]
    max_batches: int = 16

    def read(self) -> DataFrame:
        """Return the latest version of each row."""
        return self._latest(self._versions().read()).drop("batch_id")

    def before(self, batch_id: int, days: Days, lookup_df: DataFrame) -> DataFrame:
        """Return the rows in ``days`` that match ``lookup_df``, as they were before ``batch_id``.

        All columns of ``lookup_df`` form the join key, and the table's key must determine them.
        The result is partitioned by the join key, so aggregating by it shuffles little data.
        """
        join_keys = lookup_df.select(F.struct("*").alias("_wanted"))
        versions = self._earlier(batch_id, days).withColumn(
            "_wanted", F.struct(*lookup_df.columns)
        )
        matched = versions.join(join_keys, "_wanted", "left_semi").repartition(
            "_wanted"
        )
        return self._latest(matched, "_wanted").drop("batch_id", "_wanted")

    def touched_by(self, batch_id: int, days: Days, *columns: str) -> DataFrame:
        """Return the distinct values of ``columns`` in the rows the batch wrote to ``days``."""
        versions = self._versions().read(days).filter(F.col("batch_id") == batch_id)
        return versions.select(*columns).distinct()

    def compact(self, days: Days, batch_id: int) -> None:
        """Drop superseded versions from partitions over ``max_batches``. Call before reading them."""
        appends = (
            self._earlier(batch_id, days)
            .groupBy(self.day)
            .agg(F.count_distinct("batch_id"))
        )
        counts = appends.collect() if batch_id > self.max_batches else []
        days_to_compact = [
            day for day, num_batches in counts if num_batches > self.max_batches
        ]
        compacted = self._latest(self._earlier(batch_id, days_to_compact))
        self._versions().rewrite(
            self._stamped(compacted, batch_id - 1), days_to_compact, batch_id
        )

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch's row versions. ``df`` must have one row per key."""
        versions = rebalance_for_write(self._stamped(df, batch_id), [self.day])
        append_table(versions, self.path, partition_cols=[self.day])

    def rows_per_day(self, df: DataFrame) -> DayCounts:
        """Return the row count for each day in ``df``."""
        return dict(df.groupBy(self.day).count().collect())

    def put_greatest(
        self, df: DataFrame, counts: DayCounts, batch_id: int, *order_by: str
    ) -> None:
        """Upsert the highest-sorting row per key, unless a stored version sorts at least as high.

        ``counts`` is ``rows_per_day(df)``. A single shuffle both deduplicates ``df`` and compares
        it with the stored versions, so the latest version of a key also sorts highest.
        """
        existing = self._earlier_near(df, counts, batch_id).drop("batch_id")
        self.put(get_rows_to_upsert(df, existing, self.key, *order_by), batch_id)

    def changes_of(self, batch_id: int, counts: DayCounts) -> DataFrame:
        """Return a batch's changelog: ``sign`` is 1 for new versions and -1 for replaced ones."""
        is_new = F.col("batch_id") == batch_id
        added = self._versions().read(counts).filter(is_new)
        key_window = Window.partitionBy(F.xxhash64(*self.key), *self.key)
        next_batch = F.lag("batch_id").over(key_window.orderBy(F.desc("batch_id")))
        sign = F.when(is_new & next_batch.isNull(), 1).when(
            ~is_new & (next_batch == batch_id), -1
        )
        versions = added.unionByName(self._earlier_near(added, counts, batch_id))
        return (
            versions.withColumn("sign", sign)
            .filter("sign IS NOT NULL")
            .drop("batch_id")
        )

    def _earlier_near(
        self, df: DataFrame, counts: DayCounts, batch_id: int
    ) -> DataFrame:
        """Return a superset of the earlier versions of the keys in ``df``, without a shuffle.

        The days with the fewest rows are filtered by a size-limited broadcast semi join on key
        hashes. Larger days are read in full, since filtering them would need an extra shuffle.
        """
        by_size = sorted(counts, key=counts.get)
        cutoff = sum(
            total <= _MAX_BROADCAST_KEYS
            for total in accumulate(map(counts.get, by_size))
        )
        small_days = by_size[:cutoff]
        large_days = by_size[cutoff:]
        is_small_day = F.coalesce(F.col(self.day).isin(small_days), F.lit(False))
        is_small_day |= F.col(self.day).isNull() & F.lit(None in small_days)
        key_hash = F.xxhash64(*self.key)
        hashes = (
            conform_to_schema(df, self.schema)
            .filter(is_small_day)
            .select(key_hash.alias("_wanted"))
        )
        filtered = self._earlier(batch_id, small_days).join(
            F.broadcast(hashes), key_hash == F.col("_wanted"), "left_semi"
        )
        return self._earlier(batch_id, large_days).unionByName(filtered)

    def _versions(self) -> DailyOverwriteTable:
        return DailyOverwriteTable(
            self.spark, self.path, extend_schema(self.schema, batch_id=LONG), self.day
        )

    def _earlier(self, batch_id: int, days: Days) -> DataFrame:
        return self._versions().read(days).filter(F.col("batch_id") < batch_id)

    def _latest(self, versions: DataFrame, *dependent_cols: str) -> DataFrame:
        return keep_first_per_key(
            versions, [*self.key, *dependent_cols], [F.desc("batch_id")]
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return conform_to_schema(
            df.withColumn("batch_id", F.lit(batch_id)), self._versions().schema
        )


class DailyAppendTable(_DayPartitionedTable):
    """A table where each batch writes its own ``batch_id`` subpartition under each day."""

    def read(self, max_batch_id: int, days: Days | None = None) -> DataFrame:
        """Read the rows added up to and including ``max_batch_id``, with their ``batch_id``."""
        df = self._scan(extend_schema(self.schema, batch_id=LONG), days)
        return df.filter(F.col("batch_id") <= max_batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch's rows. Idempotent per ``batch_id``."""
        append_table(
            rebalance_for_write(df, [self.day]),
            self.path,
            self.schema,
            [self.day],
            batch_id,
        )

    def retract(
        self,
        keys: DataFrame,
        batch_id: int,
        days: Days,
        batch_ids: Sequence[int] | None = None,
    ) -> None:
        """Delete rows matching ``keys`` from earlier batches by rewriting the affected partitions.

        The scan is limited to ``days`` and, if given, ``batch_ids``.
        """
        existing = self.read(batch_id - 1, days)
        columns = [self.day, "batch_id"]
        if batch_ids is not None:
            existing = existing.filter(F.col("batch_id").isin(batch_ids))
        affected = (
            existing.join(keys, keys.columns, "left_semi").select(columns).distinct()
        )
        partition = F.struct(*columns)
        affected_rows = existing.join(
            affected.select(partition.alias("affected")),
            partition == F.col("affected"),
            "left_semi",
        )
        remaining_rows = affected_rows.join(keys, keys.columns, "left_anti")
        rewrite_partitions_once(
            remaining_rows, self.path, columns, affected.collect(), batch_id
        )


def with_adjacent_days(days: Iterable[date], offset_days: int) -> set[date]:
    """Return ``days`` plus each day shifted by ``offset_days``, skipping out-of-range dates."""
    ordinals = {day.toordinal() + offset for day in days for offset in (0, offset_days)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}
