"""End-to-end tests for every stage of the corpus pipeline, including edge-case rows."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from apron.llm.piece_sampling import decode
from apron.llm.pieces import load_pieces
from tests.llm.texts import generate_text

SYLLABLES = {
    "aa": "ta re mi so la",
    "bb": "schu grö pfi zwe ung",
    "cc": "кра бо ви жу ле",
}
COLUMNS = {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
EXTRA_COLUMNS = ("n_chars", "score", "position", "secrets", "row")


def generate_language_text(lang, seed, n_words=80):
    return generate_text(seed, n_words, SYLLABLES[lang])


def run_pipeline(spark, folder, rows):
    records = [
        dict(zip(COLUMNS, row, strict=True)) | dict.fromkeys(EXTRA_COLUMNS, 7)
        for row in rows
    ]
    schema = pa.schema(COLUMNS | dict.fromkeys(EXTRA_COLUMNS, "int64"))
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    return corpus_pipeline.run(spark, str(folder), str(folder / "out"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    sources = ["web"] * 72 + ["books"] * 9 + [None] * 9
    langs = [*SYLLABLES] * 30
    clean = [
        (i, generate_language_text(langs[i], i), langs[i], sources[i])
        for i in range(90)
    ]
    multilingual = " ".join(generate_language_text(lang, 200, 30) for lang in SYLLABLES)
    rejected = [
        (100, None, "aa", "web"),
        (101, "12 34", None, None),
        (102, multilingual, None, "web"),
    ]
    uppercased = clean[3][1].upper()
    extended = f"{clean[2][1]} ле"
    duplicates = [
        clean[0],
        (110, uppercased, None, "web"),
        (111, extended, "cc", "news"),
    ]
    # The password is a dummy test value.
    edge_cases = [
        (120, f"{generate_language_text('aa', 300)} password=hunter2x", None, "books")
    ]
    edge_cases.append((None, generate_language_text("bb", 301, 20_000), "bb", "books"))

    result = run_pipeline(spark, tmp_path, clean + rejected + duplicates + edge_cases)
    identified, deduplicated, redacted, mixed = (
        pq.read_table(tmp_path / "out" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:4]
    )

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert count_ids(identified) == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == Counter(row[0] for row in clean + edge_cases)
    )
    (changed,) = [row for row in redacted if row not in deduplicated]
    text = f"{generate_language_text('aa', 300)} password=[REDACTED]"
    assert list(changed.values()) == [120, text, "aa", "books", len(text), 7, 7, 7, 7]
    assert Counter(row["source"] for row in mixed) == {"web": 47, "books": 11, None: 9}
    assert all(row in redacted for row in mixed)
    decoded = result.select("doc_id", decode("piece_ids", load_pieces())).filter(
        "lossless"
    )
    assert dict(decoded.collect()) == {row["doc_id"]: row["text"] for row in mixed}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).collect() == []
