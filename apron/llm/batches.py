"""Array helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# The text that a task analyses at a time; its working arrays are some ten times as large.
CHUNK_BYTES = 2 * 2**20


class Tokens(NamedTuple):
    """The tokens of some texts, end to end, as indexes into the distinct ones."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, which run it is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of some consecutive runs of values, or of rows; 0 for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as a column of lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of bytes between neighbouring offsets as a column, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and each value's offsets in them."""
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    column = column.cast(pa.binary())
    _, starts, data = column.buffers()
    first = np.frombuffer(starts, np.int32, 1, 4 * column.offset)[0]
    return np.frombuffer(data, np.uint8, offsets[-1], first), offsets


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about ``limit``; no row is ever cut."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (slice(start, stop) for start, stop in pairwise([0, *cuts, len(sizes)]))


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices that hold about ``limit`` bytes of text each."""
    return iter_chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def text_udf(analyse: Callable[..., list], result: StructType) -> Callable[..., Column]:
    """A column function from one that maps texts, and further arrays, to the result's fields."""
    fields = list(to_arrow_type(result))

    @F.arrow_udf(result)
    def analyse_texts(*columns: pa.Array) -> pa.Array:
        parts = [
            pa.StructArray.from_arrays(
                analyse(*(c[rows] for c in columns)), fields=fields
            )
            for rows in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays(parts)

    return analyse_texts


def split_words(texts: pa.Array) -> Tokens:
    """The stretches between ASCII white space, with A-Z in lower case; none in a null text."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = pc.dictionary_encode(words if filled.all() else words.filter(filled))
    lengths = segment_sums(filled, pieces.value_lengths().to_numpy())
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Well-mixed hashes of unsigned 64-bit values, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The polynomial hashes of some sequences after one more value is appended to each."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + values
