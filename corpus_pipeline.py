"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input columns. Documents are keyed by id, so rows with a null id are dropped and rows
that share an id are deduplicated. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    octet_length,
    size,
    struct,
    substring,
    when,
)

from slipgauge.llm.exact_dedup import find_exact_duplicates
from slipgauge.llm.inputs import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from slipgauge.llm.language_id import identify_languages, train_language_model
from slipgauge.llm.near_dedup import find_near_duplicates
from slipgauge.llm.packing import pack_documents
from slipgauge.llm.passage_dedup import remove_repeated_passages
from slipgauge.sources.files import fingerprint
from slipgauge.sources.warehouse import Warehouse

# Accepts an even mix of two known languages, but rejects unknown scripts and gibberish.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or no dominant known language.

    If there are no labelled documents to train on, the input is returned unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    scored_docs = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    return scored_docs.where(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return _filter_kept_docs(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return _filter_kept_docs(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document; drop documents this empties."""
    doc_template = struct("*").withField("text", substring("text", 1, 0))
    rows = docs.select("doc_id", "text", doc_template.alias("document"))
    cleaned = remove_repeated_passages(rows, whole_characters=True, carry=("document",))
    # The template's text is null if the original was null, so concat preserves nulls.
    text = concat("carried.document.text", col("remainder").cast("string"))
    document = col("carried.document").withField("text", text)
    is_modified = size("spans") > 0
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length(text)).otherwise(document["n_chars"])
        document = document.withField("n_chars", length)
    retained_docs = cleaned.where(~is_modified | (octet_length("remainder") > 0))
    return retained_docs.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences, one row per chunk with its token ids."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to a table named after it.

    A rerun with the same input and ``output_dir`` resumes after the last completed stage.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint(spark, [f"{sf_dir}/documents.parquet"])
    for name, stage in STAGES:
        if not warehouse.is_labelled(name, input_fingerprint):
            warehouse.write(name, stage(spark, docs, sf_dir), label=input_fingerprint)
        docs = warehouse.read(name)
    return docs


def _filter_kept_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    kept_ids = dedup_results.where("kept").selectExpr("doc_id AS kept_id")
    retained_docs = docs.join(
        kept_ids, docs["doc_id"] == kept_ids["kept_id"], "left_semi"
    )
    return retained_docs.dropDuplicates(["doc_id"])
