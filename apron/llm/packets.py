"""Distributed counts and lookups of integer keys that shuffle only a few bytes per key.

A corpus has about as many n-grams as words, so shuffling one Spark row per n-gram would cost
several times the size of the text. Instead, each corpus block emits one packet per shard with its
distinct keys for that shard, sorted and varint-encoded. A hot key is therefore shuffled only once
per block, and shards stay balanced even on skewed data.

Keys are matrices of non-negative integers with one row per component and one column per key.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from apron.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    extend_hashes,
    lengths_to_offsets,
    splitmix64_finalize,
)

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]

_PACKET_SCHEMA = "block long, shard long, size long, packet binary"
_PACK_BATCH_ROWS = 500_000


def pack_varints(values: np.ndarray, sizes: Sequence[int]) -> pa.Array:
    """Encode non-negative integers as base-128 varints, one binary value per run in ``sizes``."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 2**bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = values
    while len(remaining):
        has_more = remaining >= 128
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> 7
    return to_binary_array(data, offsets[lengths_to_offsets(sizes)])


def unpack_varints(packets: pa.Array) -> np.ndarray:
    """Decode the varints in all packets into one flat array."""
    data, _ = get_bytes_and_offsets(packets)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] >= 128)
    offset_from_end = 1
    while len(pending):
        positions = ends[pending] - offset_from_end
        values[pending] = (values[pending] << 7) | (data[positions] & 127)
        pending = pending[data[positions - 1] >= 128]
        offset_from_end = offset_from_end + 1
    return values


def _sort_codes(keys: np.ndarray) -> np.ndarray:
    """Encode each composite key as a single integer, preserving sort order."""
    codes = keys[0]
    for component in keys[1:]:
        radix = int(component.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * radix + component
    return codes


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` several times faster by packing indices into the low bits."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << index_bits | np.arange(len(values))) & (2**index_bits - 1)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    order = _stable_argsort(keys[-1])
    for component in keys[-2::-1]:
        order = order[_stable_argsort(component[order])]
    sorted_keys = keys.take(order, axis=1)
    is_new = np.ones(len(order), bool)
    is_new[1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_keys.compress(is_new, axis=1), inverse


def _distinct_key_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts, in one sort if a key fits in an int64."""
    bits = int(keys.max(initial=0)).bit_length()
    if bits * len(keys) > 63:
        distinct, inverse = distinct_keys(keys)
        return distinct, np.bincount(inverse)
    shifts = bits * np.arange(len(keys))[::-1, None]
    codes, counts = np.unique((keys << shifts).sum(axis=0), return_counts=True)
    return codes >> shifts & (2**bits - 1), counts


def _order_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition keys and return the stable sort order by shard, with the sorted shard ids."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for component in keys:
        hashes = extend_hashes(hashes, component.astype(np.uint64))
    shard_ids = (splitmix64_finalize(hashes) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _encode_packets(
    block_id: int, rows: np.ndarray, key_width: int, n_shards: int
) -> pa.RecordBatch:
    """Encode ``rows`` (key components followed by values) as one packet per shard.

    The input must be sorted by the first key component, which is delta-encoded.
    """
    order, shard_ids = _order_by_shard(rows[:key_width], n_shards)
    used_shards, sizes = np.unique(shard_ids, return_counts=True)
    records = rows.T.take(order, axis=0)
    starts = lengths_to_offsets(sizes)[:-1]
    deltas = np.diff(records[:, 0], prepend=0)
    deltas[starts] = records[starts, 0]
    records[:, 0] = deltas
    return pa.record_batch(
        {
            "block": np.full(len(used_shards), block_id),
            "shard": used_shards.astype(np.int64),
            "size": sizes,
            "packet": pack_varints(records.ravel(), sizes * len(rows)),
        }
    )


def _decode_packets(packets: pa.Table, width: int) -> np.ndarray:
    """Decode and concatenate packets produced by ``_encode_packets``."""
    rows = unpack_varints(packets["packet"].combine_chunks()).reshape(-1, width).T
    sizes = packets["size"].to_numpy()
    prefix_sums = lengths_to_offsets(rows[0])
    rows[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    return rows


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, batch.slice(index, 1)


def count_keys(
    blocks: DataFrame, key_fn: KeyExtractor, key_cols: Sequence[str], n_shards: int
) -> DataFrame:
    """Return each distinct key across all blocks, in columns ``key_cols``, with its ``count``."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, row in _iter_blocks(batches):
            yield _encode_packets(
                block_id,
                np.vstack(_distinct_key_counts(key_fn(row))),
                len(key_cols),
                n_shards,
            )

    def merge_counts(packets: pa.Table) -> pa.Table:
        rows = _decode_packets(packets, len(key_cols) + 1)
        keys, inverse = distinct_keys(rows[:-1])
        return pa.table(
            [*keys, np.bincount(inverse, rows[-1]).astype(np.int64)],
            [*key_cols, "count"],
        )

    schema = ", ".join(f"{name} long" for name in [*key_cols, "count"])
    partial_counts = blocks.mapInArrow(count_per_block, _PACKET_SCHEMA)
    return partial_counts.groupBy("shard").applyInArrow(merge_counts, schema)


def lookup_keys(
    blocks: DataFrame,
    key_fn: KeyExtractor,
    table: DataFrame,
    key_width: int,
    n_shards: int,
) -> DataFrame:
    """Look up each ``block``'s keys in ``table``, returning packets for ``read_lookup_results``.

    The table's first ``key_width`` columns are a unique key. The others are non-negative longs or
    doubles; doubles are serialized as their raw bits.
    """
    width = len(table.columns)

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, row in _iter_blocks(batches):
            yield _encode_packets(
                block_id, _distinct_key_counts(key_fn(row))[0], key_width, n_shards
            )

    def encode_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, _PACK_BATCH_ROWS):
            rows = np.vstack(
                [column.to_numpy().view(np.int64) for column in chunk.columns]
            )
            yield _encode_packets(
                0, rows.take(_stable_argsort(rows[0]), axis=1), key_width, n_shards
            )

    def lookup_in_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        rows = _decode_packets(entries, width)
        codes = _sort_codes(
            np.hstack([rows[:key_width], _decode_packets(requests, key_width)])
        )
        entry_codes, request_codes = map(pa.array, np.split(codes, [rows.shape[1]]))
        indices = (
            pc.index_in(request_codes, entry_codes)
            .fill_null(len(entry_codes))
            .to_numpy()
        )
        values = np.pad(rows[key_width:].T, ((0, 1), (0, 0))).take(indices, axis=0)
        packets = pack_varints(
            values.ravel(), requests["size"].to_numpy() * (width - key_width)
        )
        return requests.drop_columns("packet").append_column("packet", packets)

    requests_by_shard = blocks.mapInArrow(encode_requests, _PACKET_SCHEMA).groupBy(
        "shard"
    )
    entries_by_shard = table.mapInArrow(encode_entries, _PACKET_SCHEMA).groupBy("shard")
    return requests_by_shard.cogroup(entries_by_shard).applyInArrow(
        lookup_in_shard, _PACKET_SCHEMA
    )


def read_lookup_results(
    keys: np.ndarray, results: pa.Table, n_shards: int
) -> np.ndarray:
    """Decode a block's ``lookup_keys`` results in the order of ``keys``; missing keys get 0."""
    distinct, inverse = distinct_keys(keys)
    order, _ = _order_by_shard(distinct, n_shards)
    result_positions = np.empty_like(order)
    result_positions[order] = np.arange(len(order))
    values = unpack_varints(
        results.sort_by("shard")["packet"].combine_chunks()
    ).reshape(len(order), -1)
    return values.T.take(result_positions[inverse], axis=1)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
