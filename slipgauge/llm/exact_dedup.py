"""Exact deduplication using a sharded cuckoo filter of text digests.

Texts are equal if they are identical after ASCII lower-casing. Only digests are indexed. A digest
that misses the filter is guaranteed to be new. Texts that hit are grouped by digest and compared in
full, so neither a false positive nor a hash collision can merge different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode, lit, pmod, size, xxhash64

from slipgauge.llm.batches import (
    select_id_and_text,
    map_batches,
    map_groups,
    map_partitions,
)
from slipgauge.llm.cuckoo import CuckooFilter, RefCountedKeySet
from slipgauge.llm.ragged import Ragged, lengths_to_offsets, stable_argsort
from slipgauge.operators.skew import broadcast_if_small, salted_join, shuffle_partitions
from slipgauge.operators.tables import join_null_safe
from slipgauge.session import checkpoint

# A shard of this many digests uses tens of megabytes of task memory.
DIGESTS_PER_SHARD = 250_000

# Digests are inserted in batches of this size; each batch sees the keys from earlier ones.
_KEY_BATCH_SIZE = 1024

_SHARD_SCHEMA = (
    "shard long, slots binary, keys array<long>, holders array<long>, hits array<long>"
)


@dataclass(frozen=True)
class DigestIndex:
    """An incremental index of corpus digests. ``shards`` can be persisted as a regular table.

    Each row holds a filter's ``slots``, the stored ``keys``, their reference counts (``holders``)
    and the ``hits`` from the last insert. Size ``shard_count`` using ``DIGESTS_PER_SHARD``.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, shard_count: int) -> DigestIndex:
        return cls(spark.createDataFrame([], _SHARD_SCHEMA).limit(0), shard_count)

    def insert(self, digests: DataFrame) -> DigestIndex:
        """Return a new index with these ``digest_texts`` rows. Full filters double in size."""

        def insert_keys(
            shard: int, stored: pa.RecordBatch, batch: pa.RecordBatch
        ) -> list:
            key_set = _open(stored)
            keys = batch["key"].to_numpy()
            counts = batch["n"].to_numpy()
            hits = set()
            for start in range(0, len(keys), _KEY_BATCH_SIZE):
                chunk = slice(start, start + _KEY_BATCH_SIZE)
                hits.update(key_set.insert(keys[chunk], counts[chunk]).tolist())
            return _serialise_shard(shard, key_set, sorted(hits))

        return self._changed(digests, insert_keys)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Return a new index without these rows. A digest remains while any document has it."""

        def delete_keys(
            shard: int, stored: pa.RecordBatch, batch: pa.RecordBatch
        ) -> list:
            key_set = _open(stored)
            key_set.delete(batch["key"].to_numpy(), batch["n"].to_numpy())
            return _serialise_shard(shard, key_set, [])

        return self._changed(digests, delete_keys)

    def probe(self, digests: DataFrame) -> DataFrame:
        """Return each input ``key`` that may be indexed. Reads the filters, not the stored keys."""

        def probe_keys(
            shard: int, stored: pa.RecordBatch, batch: pa.RecordBatch
        ) -> list:
            keys = np.unique(batch["key"].to_numpy())
            return [keys[_deserialise_filter(stored).contains(keys)]]

        inputs = [self.shards.select("shard", "slots"), self._tallies(digests)]
        return map_groups(inputs, "shard", probe_keys, "key long")

    def hits(self) -> DataFrame:
        """Return each ``key`` that the last insert flagged as a possible duplicate."""
        return self.shards.select(explode("hits").alias("key"))

    def _changed(self, digests: DataFrame, update: Callable) -> DigestIndex:
        shards = map_groups(
            [self.shards, self._tallies(digests)], "shard", update, _SHARD_SCHEMA
        )
        return DigestIndex(checkpoint(shards), self.shard_count)

    def _tallies(self, digests: DataFrame) -> DataFrame:
        """Pre-aggregate key counts per partition, so that hot keys shrink before the shuffle."""
        key_counts = map_partitions(
            digests.select("key"), _count_keys, "key long, n long"
        )
        return key_counts.withColumn("shard", pmod("key", lit(self.shard_count)))


def digest_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, the ``text_sha256`` of the normalised text, and the index ``key``."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], _sha256(pc.ascii_lower(batch["text"]))]

    texts = select_id_and_text(docs, id_col, text_col)
    digests = map_batches(texts, hash_batch, "doc_id long, text_sha256 string")
    return checkpoint(digests.withColumn("key", xxhash64("text_sha256")))


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The largest id in each group of equal texts is kept, regardless of text length. Null text is
    treated as empty. Duplicate rows each count towards the group size and get the same result. Null
    ids rank lowest, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    spark = docs.sparkSession
    digests = digest_texts(texts)
    shard_count = max(shuffle_partitions(spark), digests.count() // DIGESTS_PER_SHARD)
    candidate_ids = _find_ids_by_keys(
        digests, DigestIndex.empty(spark, shard_count).insert(digests).hits()
    )

    contents = _fetch_contents(texts, candidate_ids)
    verified = _match_by_content(contents, contents)
    unique = join_null_safe(digests, candidate_ids, ["doc_id"], "left_anti").selectExpr(
        "doc_id", "text_sha256", "doc_id AS keep_id", "1L AS group_size"
    )
    return verified.unionByName(unique).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def find_indexed_duplicates(
    new_docs: DataFrame,
    index: DigestIndex,
    corpus: DataFrame,
    corpus_digests: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``copy_of`` for each new document whose text is already indexed.

    ``copy_of`` is the largest corpus id with an equal text. ``corpus_digests`` is the output of
    ``digest_texts`` for the corpus, used to look up the texts that hits are verified against.
    """
    new_docs, corpus = (
        select_id_and_text(docs, id_col, text_col) for docs in (new_docs, corpus)
    )
    new_digests = digest_texts(new_docs)
    hits = checkpoint(index.probe(new_digests))
    queries = _fetch_contents(new_docs, _find_ids_by_keys(new_digests, hits))
    stored = _fetch_contents(corpus, _find_ids_by_keys(corpus_digests, hits))
    return _match_by_content(queries, stored).selectExpr("doc_id", "keep_id AS copy_of")


def _sha256(texts: pa.Array) -> list[str]:
    data = Ragged.from_binary(texts)
    return [hashlib.sha256(data[row]).hexdigest() for row in range(len(data))]


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    if keys := [batch["key"].to_numpy() for batch in batches]:
        yield np.unique(np.concatenate(keys), return_counts=True)


def _deserialise_filter(stored: pa.RecordBatch) -> CuckooFilter:
    if not stored.num_rows:
        return CuckooFilter.empty()
    return CuckooFilter(Ragged.from_binary(stored["slots"], np.uint16).values)


def _open(stored: pa.RecordBatch) -> RefCountedKeySet:
    keys, ref_counts = (
        stored[name].flatten().to_pylist() for name in ("keys", "holders")
    )
    return RefCountedKeySet(_deserialise_filter(stored), dict(zip(keys, ref_counts)))


def _serialise_shard(shard: int, key_set: RefCountedKeySet, hits: list[int]) -> list:
    row = (
        shard,
        key_set.filter.slots.tobytes(),
        list(key_set.holders),
        list(key_set.holders.values()),
        hits,
    )
    return [[value] for value in row]


def _find_ids_by_keys(digests: DataFrame, keys: DataFrame) -> DataFrame:
    ids = salted_join(digests, keys, "key", spread_by="doc_id").select("doc_id")
    return broadcast_if_small(checkpoint(ids))


def _fetch_contents(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents' normalised ``content``, deduplicated per batch, with their ``ids``."""

    def group_by_content(batch: pa.RecordBatch) -> list:
        encoded = pc.ascii_lower(batch["text"]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        grouped_ids = batch["doc_id"].take(stable_argsort(codes))
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(codes)), grouped_ids
        )
        return [id_lists, _sha256(encoded.dictionary), encoded.dictionary]

    selected = join_null_safe(texts, ids, ["doc_id"], "left_semi")
    schema = "ids array<long>, text_sha256 string, content string"
    return checkpoint(map_batches(selected, group_by_content, schema))


def _match_by_content(queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Join each query document to the stored group with the same digest and identical content."""
    groups = stored.groupBy("text_sha256", col("content").alias("stored")).agg(
        F.max(array_max("ids")).alias("keep_id"), F.sum(size("ids")).alias("group_size")
    )
    candidates = salted_join(
        queries, checkpoint(groups), "text_sha256", spread_by="ids"
    )
    # Unlike an equality predicate, this does not make the full text part of the shuffle key.
    matches = candidates.where(
        "startswith(content, stored) AND startswith(stored, content)"
    )
    return matches.select(
        explode("ids").alias("doc_id"), "text_sha256", "keep_id", "group_size"
    )
