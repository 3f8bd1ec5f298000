"""Digests of formatted conversations, for auditing a dataset against its source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from apron.llm.batches import iter_text_slices
from apron.llm.chat import extract_loss_texts, parse_chat
from apron.schemas import LONG, TEXT, build_schema

_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_escaped")


def digest_chats(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation by parsing ``format_chats`` output.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a line feed.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 must be
    computed sequentially, so the parts are streamed through it in order.
    """
    parsed_df = parts_df.withColumns(
        {
            "turns": parse_chat("formatted"),
            "loss": F.array_join(extract_loss_texts("formatted", "loss_spans"), ""),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    digest_input_df = parsed_df.select(
        "conv_id",
        "part",
        F.array_join(lines, "").cast("binary").alias("transcript"),
        F.col("loss").cast("binary"),
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        "n_escaped",
    )
    schema = build_schema(
        conv_id=parts_df.schema["conv_id"].dataType,
        n_turns=LONG,
        turns_sha256=TEXT,
        loss_chars=LONG,
        loss_sha256=TEXT,
        formatted_chars=LONG,
        n_escaped=LONG,
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["transcript"])
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    sorted_df = digest_input_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash, sums = (
        hashlib.sha256(),
        hashlib.sha256(),
        dict.fromkeys(_SUM_COLUMNS, 0),
    )
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["loss"])
        sums = {name: total + part[name] for name, total in sums.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **sums, **digests}
