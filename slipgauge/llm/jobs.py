"""Jobs that run the corpus operators on the ``documents``, ``embeddings`` and ``pages`` tables.

Each job reports on every row of its input table. Large outputs are replaced by digests, which can
be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from slipgauge.llm import bpe
from slipgauge.llm.batches import sanitise_text
from slipgauge.llm.embedding_dedup import find_similar_vectors
from slipgauge.llm.exact_dedup import find_exact_duplicates
from slipgauge.llm.html_extraction import extract_articles
from slipgauge.llm.inputs import (
    BYTE_TOKENIZER,
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    resolve_tokenizer_path,
)
from slipgauge.llm.language_id import identify_languages, train_language_model
from slipgauge.llm.near_dedup import find_near_duplicates
from slipgauge.llm.packing import pack_documents
from slipgauge.llm.passage_dedup import remove_repeated_passages
from slipgauge.llm.sharding import assign_shards
from slipgauge.llm.token_counts import count_tokens

# DuckDB SQL reference implementations of two of the jobs, written for clarity rather than scale.
EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER equal_texts AS keep_id,
       count(*) OVER equal_texts AS group_size,
       doc_id = max(doc_id) OVER equal_texts AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW equal_texts AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
                     lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT src, dst
    FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, dst FROM reachable JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label by cosine similarity >= 0.93, and keep one per group."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, and keep the largest id per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on 75% of the documents and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by four-word shingle Jaccard similarity >= 0.8, and keep the smallest id."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte passage found in an earlier document, and summarise what remains."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating identical texts.

    Balancing by bytes reassigns documents when a shard is added, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", crc32(sanitise_text("text")))
    return assign_shards(docs, shards, carry=["text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of each web page as plain text."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
