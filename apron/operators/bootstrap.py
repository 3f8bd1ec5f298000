"""Block bootstrap confidence intervals for correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.operators.correlation import pearson_from_summary
from apron.operators.moments import pool_summaries, summarise
from apron.operators.ranking import with_running_total
from apron.workspace import materialize

_NUMBERING_BANDS = 256
# Maximum blocks per slab (an array of about 12 MB), and the number of tasks that resample each one.
_SLAB_BLOCKS, _LANES = 2**17, 8


def bootstrap_correlation(
    df: DataFrame,
    key: str,
    block_cols: Sequence[str],
    x: str,
    y: str,
    resamples: int = 600,
    confidence: float = 0.95,
    min_blocks: int = 5,
) -> DataFrame:
    """Return ``blocks``, ``rows``, ``correlation``, ``conf_low`` and ``conf_high`` for each key.

    Each resample draws as many blocks as the key has, with replacement. Blocks are pre-aggregated
    to their moments, so the cost of resampling doesn't depend on the row count. Sampling is
    hash-based, so it is deterministic across task retries and reruns.
    """
    blocks = materialize(
        df.groupBy(key, *block_cols).agg(summarise(x, y).alias("summary"))
    )
    key_stats = pool_summaries(blocks, [key], 2).join(
        blocks.groupBy(key).agg(F.count("*").alias("blocks")), key
    )
    key_stats = materialize(
        key_stats.select(
            key,
            "blocks",
            F.col("summary.n").alias("rows"),
            pearson_from_summary(F.col("summary")).alias("correlation"),
            F.col("summary.mean_0").alias("centre_x"),
            F.col("summary.mean_1").alias("centre_y"),
        )
    )
    eligible = key_stats.filter(
        F.col("correlation").isNotNull() & (F.col("blocks") >= min_blocks)
    )
    block_sums = materialize(_block_sums(blocks.join(eligible, key), key, block_cols))

    tail = (1 - confidence) / 2
    bounds = F.percentile("resampled", [tail, 1 - tail])
    intervals = (
        _resampled_correlations(block_sums, key, resamples)
        .groupBy(key)
        .agg(bounds[0].alias("conf_low"), bounds[1].alias("conf_high"))
    )
    return key_stats.drop("centre_x", "centre_y").join(intervals, key, "left")


def _block_sums(blocks: DataFrame, key: str, block_cols: Sequence[str]) -> DataFrame:
    """Return each block's zero-based ``number`` and sums of products centred on the key's means."""
    bucket = F.pmod(F.xxhash64(*block_cols), _NUMBERING_BANDS)
    indexed = with_running_total(
        blocks.withColumn("one", F.lit(1)), [key], bucket, block_cols, "one"
    )
    return (
        indexed.select(
            key, "blocks", "running_total", "centre_x", "centre_y", "summary.*"
        )
        .selectExpr("*", "mean_0 - centre_x AS dx", "mean_1 - centre_y AS dy")
        .selectExpr(
            f"`{key}`",
            "blocks",
            "running_total - 1 AS number",
            *("n", "low_0", "high_0", "low_1", "high_1"),
            "n * dx AS sx",
            "n * dy AS sy",
            "n * (cov_0_0 + dx * dx) AS sxx",
            "n * (cov_0_1 + dx * dy) AS sxy",
            "n * (cov_1_1 + dy * dy) AS syy",
        )
    )


def _resampled_correlations(
    block_sums: DataFrame, key: str, resamples: int
) -> DataFrame:
    """Return the correlation per key and resample, or null where either variable is constant.

    A key's blocks are packed into bounded-size arrays (slabs). Each slab regenerates the key's
    draws and aggregates those that select its own blocks, so the draws are never shuffled.
    """

    def sample_block(draw_index: Column) -> Column:
        block_index = F.pmod(F.xxhash64(key, draw_index, "resample"), "blocks")
        return F.get("slab", (block_index - F.col("first")).cast("int"))

    n_partitions = block_sums.sparkSession.sparkContext.defaultParallelism
    salt = F.col("lane")
    slab_start = F.col("number") - F.col("number") % _SLAB_BLOCKS
    sums = F.struct("number", *block_sums.drop(key, "blocks", "number").columns)
    draws = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), sample_block
    )
    # The lambda makes Spark explode row by row; otherwise it would buffer one slab per resample.
    resample_ids = F.filter(
        F.sequence(F.lit(1), F.lit(resamples)), lambda r: r % _LANES == salt
    )
    resampled = (
        block_sums.groupBy(key, "blocks", slab_start.alias("first"))
        .agg(F.sort_array(F.collect_list(sums)).alias("slab"))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1))))
        .repartition(n_partitions, key, "first", "lane")
        .withColumn("resample", F.explode(resample_ids))
        .select(key, "resample", F.inline(F.array_compact(draws)))
    )
    correlation = """
        IF(min(low_0) < max(high_0) AND min(low_1) < max(high_1),
           try_divide(sum(sxy) - sum(sx) * sum(sy) / sum(n),
                      sqrt((sum(sxx) - sum(sx) * sum(sx) / sum(n))
                           * (sum(syy) - sum(sy) * sum(sy) / sum(n)))),
           NULL)"""
    return resampled.groupBy(key, "resample").agg(
        F.expr(correlation).alias("resampled")
    )
