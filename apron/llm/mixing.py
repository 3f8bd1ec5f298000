"""Mix sources at target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks of rows. Block j of a source with weight w is released
at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released
block with the earliest deadline, which meets all deadlines. After any t slots, each source's block
count therefore differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel,
"Proportionate progress").
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, batched, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName
from apron.llm.staging import create_small_df, with_position
from apron.schemas import DOUBLE, LONG, build_schema

PLACEMENT_COLUMNS = (
    "position",
    "slot",
    "release",
    "deadline",
    "block",
    "epoch",
    "target_weight",
)
MAX_SOURCES = 100_000
_SCHEDULE_SCHEMA = build_schema(
    slot=LONG, number=LONG, block=LONG, release=LONG, deadline=LONG, start=LONG
)


def count_rows_by_source(docs: DataFrame, source: str = "source") -> dict:
    """Return the row count per source, sorted by source. Null is treated as its own source."""
    sizes = docs.select(F.col(source).alias("source")).groupBy("source").count()
    rows = sizes.orderBy("source").take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources")
    return dict(rows)


def tempered_weights(sizes: Mapping, alpha: float = 0.5) -> dict:
    """Weight sources linearly by size up to the mean size, and with exponent ``alpha`` above it."""
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        name: min(size, mean * (size / mean) ** alpha) for name, size in sizes.items()
    }


def pfair_slots(shares: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
    """Yield the source index, block index, release and deadline scheduled in each slot.

    Weights are proportional to the positive ``shares``. Deadline ties go to the lowest source index.
    """
    total = sum(shares)

    def compute_window(source: int, block: int) -> tuple[int, int, int, int]:
        share = shares[source]
        return block * total // share, -(-(block + 1) * total // share), source, block

    pending = sorted(compute_window(source, 0) for source in range(len(shares)))
    ready = []
    for slot in count():
        while pending and pending[0][0] <= slot:
            release, deadline, source, block = heapq.heappop(pending)
            heapq.heappush(ready, (deadline, source, block, release))
        deadline, source, block, release = heapq.heappop(ready)
        heapq.heappush(pending, compute_window(source, block + 1))
        yield source, block, release, deadline


def mix_sources(
    docs: DataFrame,
    weights: Mapping,
    source: str = "source",
    key: ColumnOrName = "doc_id",
    epochs: int = 1,
    block_size: int = 4,
    max_blocks: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Build the largest mix at the given weights that uses each row at most ``epochs`` times.

    Adds ``PLACEMENT_COLUMNS``, overwriting any columns of the same name; ``position`` is a
    contiguous zero-based index. A source, including null, is used if it has rows and a positive
    weight. Its rows are ordered by a hash of ``key``. Duplicate rows count separately, and the
    relative order of rows with equal or null keys is undefined. Empty input gives an empty mix.

    Each block has ``block_size`` rows, except a source's last. The schedule is broadcast and must
    stay small, so the block size is increased if the mix would exceed ``max_blocks``.
    """
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    sizes = count_rows_by_source(docs, source)
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0), strict=False))
    exact_weights = {
        name: Fraction(str(weights[name])) for name in sizes if weights.get(name)
    }
    scale = min(
        (epochs * sizes[name] / weight for name, weight in exact_weights.items()),
        default=0,
    )
    quotas = [math.ceil(weight * scale) for weight in exact_weights.values()]
    block_size = max(block_size, math.ceil(sum(quotas) / max_blocks))

    total_weight = sum(exact_weights.values())
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        _shuffle_key(key, seed),
    )
    source_plans = [
        (
            name,
            source_id,
            offsets[name],
            sizes[name],
            quotas[source_id],
            float(weight / total_weight),
        )
        for source_id, (name, weight) in enumerate(exact_weights.items())
    ]
    long_fields = dict.fromkeys(["number", "first", "size", "quota"], LONG)
    plan_schema = build_schema(
        name=rows.schema["source"].dataType, **long_fields, target_weight=DOUBLE
    )
    sources = create_small_df(docs.sparkSession, source_plans, plan_schema)
    schedule = _build_schedule(
        docs.sparkSession, list(exact_weights.values()), quotas, block_size
    )

    mixed = (
        with_position(rows, "rank", ["source", "lot"])
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("epoch", F.expr("explode(sequence(0, (quota - 1) div size))"))
        .withColumn("drawn", F.expr("epoch * size + rank - first"))
        .filter("drawn < quota")
        .withColumn("block", F.expr(f"drawn div {block_size}"))
        .join(F.broadcast(schedule), ["number", "block"])
        .withColumn("position", F.col("start") + F.col("drawn") % block_size)
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in PLACEMENT_COLUMNS
    ]
    return mixed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        *PLACEMENT_COLUMNS,
    )


def _shuffle_key(key: ColumnOrName, seed: int) -> Column:
    return F.xxhash64(key, F.lit(seed)).alias("lot")


def _build_schedule(
    spark: SparkSession, weights: list[Fraction], quotas: list[int], block_size: int
) -> DataFrame:
    """Return one row per block, with its source index (``number``) and ``start`` position."""
    denominator = math.lcm(*(weight.denominator for weight in weights))
    shares = [int(weight * denominator) for weight in weights]

    def iter_blocks() -> Iterator[tuple[int, ...]]:
        start = 0
        end = sum(quotas)
        slots = enumerate(pfair_slots(shares))
        while start < end:
            slot, (source_id, block, release, deadline) = next(slots)
            size = min(block_size, quotas[source_id] - block * block_size)
            if size > 0:
                yield slot, source_id, block, release, deadline, start
                start += size

    def iter_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_blocks(), 10_000):
            yield pa.record_batch(list(zip(*rows, strict=True)), _SCHEDULE_SCHEMA.names)

    return spark.range(0, 1, 1, 1).mapInArrow(iter_batches, _SCHEDULE_SCHEMA)
