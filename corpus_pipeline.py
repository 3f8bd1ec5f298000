"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the columns of ``docs``, including any extra ones. Empty input produces
empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.llm.jobs import encode_and_count, read_table
from apron.llm.language_id import fit_language_model, identify_language
from apron.llm.mixing import mix_sources, count_rows_by_source, tempered_weights
from apron.llm.near_duplicates import drop_near_duplicates
from apron.llm.secret_scan import compute_fdr_thresholds, redact, scan_secrets
from apron.llm.staging import materialize_table
from apron.workspace import resolve_output_folder

# Minimum fraction of a document's words that must be in a single language.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill null ``lang`` values.

    The model is trained on the documents' own labels. If no document is labelled, only those
    whose text is null or contains no letters are dropped.
    """
    model = fit_language_model(docs)
    predictions = identify_language(_with_row_struct(docs, "text"), model)
    if not model.languages:
        return predictions.filter("n_words > 0").select("row.*")
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    accepted = predictions.filter(F.col("score") >= MIN_LANGUAGE_SHARE)
    return accepted.withColumn("row", row_with_lang).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest-ID document in each near-duplicate group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``; other rows are unchanged."""
    scanned = scan_secrets(_with_row_struct(docs, "text"), compute_fdr_thresholds(docs))
    redacted = scanned.withColumn("text", redact("text", "secrets"))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted.withColumn("row", row).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample larger-than-average sources and interleave all evenly; null counts as a source."""
    rows = _with_row_struct(docs, "doc_id", "source")
    mixed = mix_sources(rows, tempered_weights(count_rows_by_source(docs)))
    return mixed.orderBy("position").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled ``piece_ids``, decoding them as a round-trip check."""
    return encode_and_count(docs).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_to_target_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet."""
    folder = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


def _with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest all columns in ``row`` so operators can't overwrite them."""
    return docs.select(F.struct("*").alias("row"), *input_cols)
