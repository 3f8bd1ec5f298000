"""Synthetic texts and DataFrame helpers for the text operator tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "123 456 !!!",
    "  two  spaces  and\ttabs\r\n",
    "no break em\x1cseparator\x85next",
    "﻿École ÉCOLE école İ ß",
    "인천 공항 😀😀 𝒳 梦 é",
    "▁literal ▁ marks▁",
    "nul\x00byte <s> </s> <0x41>",
]
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def generate_text(
    seed: int, n_words: int, syllables: str = "ta re mi so la du ke vo pin gar"
) -> str:
    """Generate random words of one to four syllables; shorter words repeat more often."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def run_reference_sql(input_dir: str, query: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the text tables in ``input_dir`` and any extra ``tables``."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def has_native_plan(df: DataFrame) -> bool:
    """Return whether the physical plan is free of Python, pandas and Arrow operators."""
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
