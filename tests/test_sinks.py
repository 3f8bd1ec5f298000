"""Tests for sink round trips, idempotent reruns and recovery from failed writes."""

import random
from collections import Counter
from datetime import date
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from apron.schemas import LONG, TEXT, build_schema
from apron.sinks import releases, tables
from apron.sinks.daily import DailyOverwriteTable, VersionedDays
from apron.sinks.landing import write_landing_csv
from apron.sources.landing import scan_landing_csv
from apron.sources.tables import scan_table
from apron.workspace import get_shared_folder
from tests.building import row_multiset, make_df

FIRST, SECOND, THIRD = (date(2024, 6, day) for day in (1, 2, 3))


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails after other tasks have written their output."""
    return spark.range(0, 4, 1, 4).filter(
        F.assert_true(F.col("id") < 3, "stopped").isNull()
    )


def test_landing_csv_round_trip_preserves_text(spark, tmp_path):
    rng = random.Random(0)

    def random_text() -> str | None:
        # Sample from characters that need special handling in CSV.
        return "".join(rng.choices(' \t",\\\n\r#0인', k=rng.randrange(5))) or None

    rows = [(random_text(), random_text(), FIRST) for _ in range(2000)]
    source_df = make_df(spark, "a string, b string, run_date date", rows)
    write_landing_csv(source_df, str(tmp_path))
    assert row_multiset(
        scan_landing_csv(spark, str(tmp_path), source_df.schema)
    ) == Counter(rows)


def test_rerun_overwrites_covered_partitions_even_without_rows(spark, tmp_path):
    schema = "a string, run_date date"
    write_landing_csv(
        make_df(spark, schema, [("old", day) for day in (FIRST, SECOND, THIRD)]),
        str(tmp_path),
    )
    rerun_df = make_df(spark, schema, [("new", SECOND)])
    write_landing_csv(rerun_df, str(tmp_path), covering=[[SECOND], [THIRD]])
    landed_df = scan_landing_csv(spark, str(tmp_path), rerun_df.schema)
    assert row_multiset(landed_df) == Counter([("old", FIRST), ("new", SECOND)])


def test_staging_writes_one_file_per_small_partition(spark, tmp_path):
    tables.stage_parquet(
        spark.range(0, 100, 1, 8).withColumn("day", F.col("id") % 2),
        str(tmp_path),
        ["day"],
    )
    assert len(list(tmp_path.glob("*/*.parquet"))) == 2


def test_append_is_idempotent_only_with_batch_id(spark, tmp_path):
    df = make_df(spark, "a int", [(1,)])
    schema = build_schema(a=LONG, b=TEXT)
    for batch_id, expected_count in ((None, 2), (7, 1)):
        table = str(tmp_path / str(batch_id))
        for _ in range(2):
            tables.append_table(df, table, schema, batch_id=batch_id)
        assert row_multiset(scan_table(spark, table, schema)) == Counter(
            {(1, None): expected_count}
        )


def test_replace_table_is_atomic(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("not the library's")
    initial_df = tables.replace_table(spark.range(3), str(tmp_path))
    assert tables.replace_table(initial_df.filter("id > 0"), str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="stopped"):
        tables.replace_table(make_failing_df(spark), str(tmp_path))
    assert row_multiset(tables.read_current_table(spark, str(tmp_path))) == Counter(
        [(1,), (2,)]
    )
    assert tables.replace_table(spark.range(0), str(tmp_path)).isEmpty()
    assert (tmp_path / "_notes.txt").exists()


def test_publish_retains_snapshots_and_survives_failed_write(spark, tmp_path):
    root = str(tmp_path)
    assert releases.read_published(spark, root, "t") is None
    for day, row_count in ((FIRST, 1), (SECOND, 5), (SECOND, 2)):
        assert (
            releases.publish_snapshot(spark.range(row_count), root, "t", day).count()
            == row_count
        )
    for day in (SECOND, THIRD):
        with pytest.raises(Exception, match="stopped"):
            releases.publish_snapshot(make_failing_df(spark), root, "t", day)
    assert releases.read_published(spark, root, "t").count() == 2
    assert releases.read_snapshot(spark, root, "t", FIRST).count() == 1


def test_publish_preserves_sort_order(spark, tmp_path):
    releases.publish_snapshot(
        spark.range(0, 500, 1, 4).orderBy(F.desc("id")), str(tmp_path), "t", FIRST
    )
    stored_ids = [
        n
        for path in sorted(tmp_path.rglob("*.parquet"))
        for n in pq.read_table(path)["id"].to_pylist()
    ]
    assert stored_ids == list(range(499, -1, -1))


def test_interrupted_rewrite_resumes_from_staged_rows(spark, tmp_path):
    counts_df = make_df(spark, "n int, day date", [(1, FIRST), (1, SECOND)])
    days = [FIRST, SECOND]
    table = DailyOverwriteTable.like(counts_df, str(tmp_path / "table"), "day")
    table.rewrite(counts_df, days, batch_id=0)

    def increment_counts():
        return table.read(days).withColumn("n", F.col("n") + 1)

    first_day_df = table.stage(increment_counts(), batch_id=1).filter(
        F.col("day") == FIRST
    )
    tables.stage_parquet(first_day_df, table.path, ["day"])
    for _ in range(2):
        table.rewrite(increment_counts(), days, batch_id=1)
        assert row_multiset(table.read()) == Counter([(2, FIRST), (2, SECOND)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_rerun_interrupted_before_commit_keeps_previous_rows(spark, tmp_path):
    root = str(tmp_path)
    releases.publish_snapshot(spark.range(3), root, "t", FIRST)
    for step in ("touch", "write_text"):
        with mock.patch.object(releases, step, side_effect=OSError), pytest.raises(
            OSError
        ):
            releases.publish_snapshot(spark.range(5), root, "t", FIRST)
        assert spark.table(f"{releases.get_database_name(spark, root)}.t").count() == 3

    (ddl_file,) = (tmp_path / "analytics" / "t").glob("*.sql")
    reader_session = spark.newSession()
    reader_session.sql(ddl_file.read_text().replace("VIEW", "TEMPORARY VIEW"))
    assert reader_session.table("t").count() == 3


def test_uncommitted_snapshot_files_are_retained_but_not_read(spark, tmp_path):
    root = str(tmp_path)
    with mock.patch.object(releases, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        releases.write_snapshot(spark.range(5), root, "t", FIRST)
    staged_files = {path.name for path in tmp_path.rglob("*.parquet")}

    assert releases.write_snapshot(spark.range(3), root, "t", FIRST).count() == 3
    assert spark.read.parquet(f"{root}/snapshots/t").count() == 3
    assert staged_files and staged_files < {
        path.name for path in tmp_path.rglob("*.parquet")
    }


def test_empty_snapshot_preserves_columns(spark, tmp_path):
    published_df = releases.publish_snapshot(
        spark.range(3).filter("false"), str(tmp_path), "t", FIRST
    )
    assert (published_df.columns, published_df.count()) == (["id"], 0)


def test_compaction_over_max_batches_preserves_latest_rows(spark, tmp_path):
    def make_batch(batch_id: int):
        return make_df(
            spark,
            "k int, n int, day date",
            [(min(batch_id, 1) or None, batch_id, FIRST)],
        )

    table = VersionedDays.like(
        make_batch(0), str(tmp_path / "table"), "day", key=["k"], max_batches=2
    )
    for batch_id in (0, 1, 2, 3, 3):
        table.compact([FIRST], batch_id)
        table.put(make_batch(batch_id), batch_id)
    assert row_multiset(table.read(), "k", "n") == Counter([(None, 0), (1, 3)])
    assert set(row_multiset(scan_table(spark, table.path), "n")) == {(0,), (2,), (3,)}
