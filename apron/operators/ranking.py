"""Running totals and range counts that avoid sorting all rows of a key in a single task."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add the ``running_total`` and overall ``total`` of ``value_col`` within each key.

    Rows are sorted by ``bucket`` and then by ``order``, which must leave no ties. Each bucket is
    sorted independently and then offset by the sums of the preceding buckets.
    """
    bucketed = df.withColumn("_band", bucket)
    key_window = Window.partitionBy(*keys)
    bucket_totals = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(value_col).alias("_sum"))
        .withColumn(
            "_offset", F.sum("_sum").over(key_window.orderBy("_band")) - F.col("_sum")
        )
        .withColumn("total", F.sum("_sum").over(key_window))
    )
    bucket_cumsum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_band").orderBy(*order)
    )
    return (
        bucketed.withColumn("_in_band", bucket_cumsum)
        .join(bucket_totals, [*keys, "_band"])
        .select(
            *df.columns,
            (F.col("_offset") + F.col("_in_band")).alias("running_total"),
            "total",
        )
    )


def _aligned_blocks(
    first: int, last: int, widths: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Split an inclusive range into the fewest (start, width) blocks, each aligned to its width."""
    while first <= last:
        width = max(w for w in widths if first % w == 0 and first + w - 1 <= last)
        yield first, width
        first += width


def count_in_range(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    offset_range: tuple[int, int],
    widths: Sequence[int] = (1, 5, 15, 45),
) -> DataFrame:
    """Count the points in each probe's range, and those with a smaller y, without a range join.

    Both tables have integer ``x`` and ``y``, and points have a ``weight``. A point is in range of a
    probe with the same key if its x minus the probe's lies within ``offset_range``, inclusive. Each
    probe yields a few rows of partial counts: ``near`` sums to the weight of the points in range,
    and ``below`` sums to the weight of those with a smaller y.

    Each probe's range is split into aligned blocks, and each point is assigned to one block per
    width. A single pass over a block, ordered by y, then handles all its probes. Each of the
    ``widths`` must divide the next, and the first must be 1.
    """
    period = widths[-1]
    block_arrays = []
    for x in range(period):
        blocks = _aligned_blocks(x + offset_range[0], x + offset_range[1], widths)
        entries = [
            f"struct({start - x} AS _start, {width} AS _width)"
            for start, width in blocks
        ]
        block_arrays.append(f"array({', '.join(entries)})")
    probe_blocks = probes.selectExpr(
        "*", f"inline(array({', '.join(block_arrays)})[int(pmod(x, {period}))])"
    )
    probe_blocks = probe_blocks.withColumn("_start", F.col("x") + F.col("_start"))

    point_blocks = points.withColumn("_width", F.explode(F.lit(list(widths)))).select(
        *keys,
        "y",
        "_width",
        (F.col("x") - F.pmod("x", "_width")).alias("_start"),
        F.col("weight").alias("_weight"),
    )
    is_probe = F.col("_weight").isNull()
    block_window = Window.partitionBy("_start", "_width", *keys).orderBy(
        "y", F.col("_weight")
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "near": F.sum("_weight").over(full_window),
        "below": F.sum("_weight").over(running_window),
    }
    return (
        probe_blocks.unionByName(point_blocks, allowMissingColumns=True)
        .withColumns(sums)
        .filter(is_probe & F.col("near").isNotNull())
        .select(*probes.columns, "near", F.zeroifnull("below").alias("below"))
    )
