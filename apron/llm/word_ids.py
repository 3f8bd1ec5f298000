"""Encode a corpus as blocks of word ids, with a vocabulary that may be as large as the corpus.

The vocabulary is never broadcast. Each block's distinct words are joined to it, so a frequent word
contributes only one row per block. Frequent words get small ids, which encode as short varints.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from apron.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
)
from apron.llm.packets import pack_varints, unpack_varints
from apron.llm.staging import stage, staged, with_position
from apron.schemas import LONG, TEXT, build_schema

UNKNOWN, START, _FIRST_WORD = 0, 1, 2
# Appended to every text. Words are never empty, so this token can't collide with one.
END_OF_TEXT = ""
_BLOCK_BYTES = 8 * 2**20


class EncodedCorpus(NamedTuple):
    """A corpus encoded as word ids.

    Each row of ``blocks`` holds complete texts: their passthrough columns (``kept``), training
    flags (``learned``), ``lengths`` and varint-packed ``ids``. The ``vocabulary`` has the columns
    ``word``, ``id`` and ``count``.
    """

    blocks: DataFrame
    vocabulary: DataFrame
    n_tokens: int


def encode_corpus(
    docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    text: str = "text",
    learn: Column | bool = True,
    vocabulary: DataFrame | None = None,
) -> EncodedCorpus:
    """Tokenize each text into lower-case words plus an end token, and encode them as ids.

    If no ``vocabulary`` is given, one is built from the rows where ``learn`` is true.
    Out-of-vocabulary words map to ``UNKNOWN``. Null is treated as empty text.
    """
    is_training = F.coalesce(F.lit(learn), F.lit(False))
    input_df = docs.select(F.struct(*keep_cols), is_training, text).toDF(
        "kept", "learned", "text"
    )
    fields = {
        "kept": ArrayType(input_df.schema["kept"].dataType),
        "learned": ArrayType(BooleanType()),
        "lengths": ArrayType(LONG),
        "ids": BinaryType(),
    }
    block_schema = build_schema(**fields, words=ArrayType(TEXT), counts=ArrayType(LONG))
    tokenized = input_df.mapInArrow(_split_into_blocks, block_schema)
    with staged(
        tokenized.withColumn("block", F.monotonically_increasing_id())
    ) as blocks:
        if vocabulary is None:
            vocabulary = _build_vocabulary(blocks)
        words = blocks.select(
            F.col("block").alias("user"), F.posexplode("words").alias("code", "word")
        )
        id_map = words.join(vocabulary.hint("shuffle_hash"), "word").select(
            "user", "code", "id"
        )
        cogrouped = (
            blocks.select(*fields, "block")
            .groupBy("block")
            .cogroup(id_map.groupBy("user"))
        )
        encoded = stage(
            cogrouped.applyInArrow(_remap_ids, build_schema(**fields, block=LONG))
        )
    n_tokens = (
        encoded.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0]
    )
    return EncodedCorpus(encoded, vocabulary, n_tokens or 0)


def extract_ngrams(block: pa.RecordBatch, order: int) -> np.ndarray:
    """Return a block's n-grams as a matrix in which row i holds the token ids lagged by i.

    Each text is left-padded with ``START``.
    """
    ids = unpack_varints(block["ids"])
    starts = lengths_to_offsets(block["lengths"].flatten().to_numpy())[:-1]
    ngrams = np.empty((order, len(ids)), np.int64)
    ngrams[0] = ids
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, starts] = START
    return ngrams


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield dictionary-encoded blocks whose ids index into their own distinct ``words``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _BLOCK_BYTES):
            passthrough, is_training, texts = batch[row_slice].columns
            words, codes, lengths = split_words(texts)
            codes = np.insert(codes, lengths_to_offsets(lengths)[1:], len(words))
            words = pa.concat_arrays([words, pa.array([END_OF_TEXT], words.type)])
            training_mask = np.repeat(
                is_training.to_numpy(zero_copy_only=False), lengths + 1
            )
            counts = np.bincount(codes[training_mask], minlength=len(words))
            yield pa.record_batch(
                {
                    "kept": to_list_array(passthrough, [len(texts)]),
                    "learned": to_list_array(is_training, [len(texts)]),
                    "lengths": to_list_array(lengths + 1, [len(texts)]),
                    "ids": pack_varints(codes, [len(codes)]),
                    "words": to_list_array(words, [len(words)]),
                    "counts": to_list_array(counts, [len(words)]),
                }
            )


def _build_vocabulary(blocks: DataFrame) -> DataFrame:
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    counts = block_counts.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    with staged(counts) as words:
        ranked = with_position(words, "id", [F.desc("count"), "word"])
    return ranked.select("word", (F.col("id") + _FIRST_WORD).alias("id"), "count")


def _remap_ids(block: pa.Table, numbers: pa.Table) -> pa.Table:
    codes = unpack_varints(block["ids"].combine_chunks())
    ids = np.full(codes.max() + 1, UNKNOWN)
    ids[numbers["code"].to_numpy()] = numbers["id"].to_numpy()
    packed = pack_varints(ids[codes], [len(codes)])
    return block.set_column(block.schema.get_field_index("ids"), "ids", packed)
