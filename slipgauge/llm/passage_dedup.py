"""Remove passages that occur in an earlier document, using a partitioned suffix array.

A window is a substring of the minimum match length. Its anchor (minimiser) is its q-gram with the
smallest hash. Equal windows share an anchor, so each anchor defines an independent bucket:

1. Count the anchors in each chunk of documents. Most occur only once and need no further work.
2. Shuffle the text around the remaining anchors by bucket, one snippet per run of windows. Snippets
   are deduplicated within each chunk, and skewed buckets are split by the hash of the whole window.
3. Sort the snippet suffixes by bucket-pointer refinement to group equal windows and find the first
   document that contains each.
4. Remove the later occurrences from each chunk.

Hashes are used only for partitioning; equality is checked on the window bytes. Between stages, all
data sent from one task to another is packed into a single row of arrays, called a message.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from slipgauge.llm.batches import BATCH_BYTES, select_id_and_text, map_groups
from slipgauge.llm.ragged import (
    Ragged,
    mark_run_starts,
    splitmix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    stable_argsort,
)
from slipgauge.llm.suffixes import view_64bit_windows, find_min_owners
from slipgauge.llm.words import is_continuation
from slipgauge.operators.skew import shuffle_partitions

# Number of windows hashed per batch, chosen so that the arrays fit in the CPU cache.
_HASHED_WINDOWS = 1 << 15

# The windows at chunk offset ``start`` are duplicates if those at ``source`` are, or
# unconditionally if ``source`` is the sentinel value.
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("windows", "u1"), ("source", "<u4")])
_UNCONDITIONAL_SOURCE = 0xFFFFFFFF

_MAX_ID = np.iinfo(np.int64).max
_ROUTING_SCHEMA = "task long, sender long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, starts array<long>, ends array<long>, remainder binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carry: tuple[str, ...] = (),
    chunk_bytes: int = BATCH_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``), the
    ``remainder`` as bytes, and the ``carry`` columns in the struct ``carried``. Matches are found
    in the original input and never cross document boundaries. With ``whole_characters``, partially
    matched characters are kept so that the remainder is valid UTF-8. ``chunk_bytes`` does not
    affect the result.

    Null text is treated as empty, and long text is not truncated. Duplicates within a document or
    between rows with the same id are kept. Null ids sort last. Empty input yields empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    totals = docs.agg(F.sum(octet_length(text_col)), count("*")).first()
    num_chunks = ((totals[0] or 0) + min_bytes * totals[1]) // chunk_bytes + 1
    num_partitions = shuffle_partitions(docs.sparkSession)
    dedup = _PassageDeduplicator(
        min_bytes, num_chunks, chunk_bytes // 512, whole_characters
    )

    def apply_stage(func: Callable, schema: str, *dfs: DataFrame) -> DataFrame:
        # A fixed partition count lets every stage reuse the same shuffle of the texts.
        repartitioned = [df.repartition(num_partitions, "task") for df in dfs]
        return map_groups(repartitioned, "task", func, schema)

    carry_cols = [struct(*carry).alias("carried")] if carry else []
    texts = select_id_and_text(docs, id_col, text_col, *carry_cols)
    result_schema = (
        ", ".join([_RESULT_SCHEMA, texts.select("carried").schema.toDDL()])
        if carry
        else _RESULT_SCHEMA
    )
    texts = texts.withColumn(
        "task", pmod(xxhash64("doc_id", "text"), lit(dedup.chunks))
    )
    anchor_counts = apply_stage(
        dedup.count_anchors, f"{_ROUTING_SCHEMA}, tags binary, counts binary", texts
    )
    shared_anchors = apply_stage(
        dedup.find_shared,
        f"{_ROUTING_SCHEMA}, tags binary, crowded binary",
        anchor_counts,
    )
    snippets = apply_stage(
        dedup.cut_snippets,
        f"{_ROUTING_SCHEMA}, snippets binary, echoes binary",
        texts,
        shared_anchors,
    )
    matches = apply_stage(
        dedup.judge_snippets, f"{_ROUTING_SCHEMA}, verdicts binary", snippets
    )
    spans = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    cleaned = apply_stage(dedup.cut_repeats, result_schema, texts, matches)
    return cleaned.withColumn("spans", spans).drop("starts", "ends")


@dataclass(frozen=True)
class _PassageDeduplicator:
    """Per-task logic for each stage. A bucket with more than ``crowd`` snippets is skewed."""

    length: int
    chunks: int
    crowd: int
    whole_characters: bool

    @property
    def gram(self) -> int:
        return max(self.length // 16, 1) * 8

    @property
    def longest_run(self) -> int:
        return min(self.length - self.gram + 1, 255)

    @property
    def snippet(self) -> np.dtype:
        """Snippet record dtype. ``content`` holds the window count, then the zero-padded bytes."""
        width = self.length + self.longest_run
        return np.dtype([("start", "<u4"), ("doc_id", "<i8"), ("content", "u1", width)])

    def count_anchors(self, chunk_id: int, docs: pa.RecordBatch) -> list:
        _, _, anchors = self._runs(Ragged.from_binary(_sort_by_doc_id(docs)["text"]))
        anchors, counts = np.unique(anchors, return_counts=True)
        counts = np.minimum(counts, 0xFFFF).astype("<u2")
        return _pack_messages(chunk_id, anchors >> 32, anchors.astype("<u4"), counts)

    def find_shared(self, task_id: int, messages: pa.RecordBatch) -> list:
        tags, senders = _unpack_messages(messages, "tags", "<u4")
        counts = Ragged.from_binary(messages["counts"], "<u2").values
        order = stable_argsort(tags)
        offsets = run_offsets(mark_run_starts(tags[order]))
        totals = np.repeat(
            np.diff(lengths_to_offsets(counts[order])[offsets]), np.diff(offsets)
        )
        shared = order[totals > 1]
        is_skewed = totals[totals > 1] > min(self.crowd, 0xFFFE)
        return _pack_messages(task_id, senders[shared], tags[shared], is_skewed)

    def cut_snippets(
        self, chunk_id: int, docs: pa.RecordBatch, messages: pa.RecordBatch
    ) -> list:
        docs = _sort_by_doc_id(docs)
        texts = Ragged.from_binary(docs["text"])
        doc_ids = docs["doc_id"].fill_null(_MAX_ID).to_numpy()
        starts, window_counts, anchors = self._runs(texts)
        tags, anchor_tasks = _unpack_messages(messages, "tags", "<u4")
        shared_idx = pd.Index(anchor_tasks << 32 | tags).get_indexer(anchors)
        runs = np.flatnonzero(shared_idx >= 0)
        snippets, first_idx, run_matches = self._distinct_snippets(
            texts, doc_ids, starts[runs], window_counts[runs]
        )

        runs = runs[first_idx]
        is_skewed = Ragged.from_binary(messages["crowded"], bool).values[
            shared_idx[runs]
        ]
        positions = ranges(starts[runs[is_skewed]], window_counts[runs[is_skewed]])
        window_snippets, _, window_matches = self._distinct_snippets(
            texts, doc_ids, positions, np.ones_like(positions)
        )
        factors = splitmix64(np.arange(window_snippets["content"].shape[1]))
        window_hashes = np.einsum("ij,j->i", window_snippets["content"], factors)
        partition_keys = np.concatenate(
            [splitmix64(anchors[runs[~is_skewed]]), splitmix64(window_hashes)]
        )
        snippets = np.concatenate([snippets[~is_skewed], window_snippets])
        tasks, senders, packed = _pack_messages(
            chunk_id, partition_keys % (4 * self.chunks), snippets
        )
        # Local matches need no further comparison. Attach them to one message so that they are
        # passed back to this chunk with its response.
        local_matches = [b""] * len(tasks)
        if local_matches:
            local_matches[chunk_id % len(local_matches)] = (
                run_matches.tobytes() + window_matches.tobytes()
            )
        # Snippets overlap and dominate the shuffle; Spark's default codec compresses them poorly.
        return [
            tasks,
            senders,
            _recode_column(packed, zstandard.ZstdCompressor(1).compress),
            local_matches,
        ]

    def judge_snippets(self, bucket_id: int, messages: pa.RecordBatch) -> list:
        decompressed = _recode_column(
            messages["snippets"], zstandard.ZstdDecompressor().decompress
        )
        snippets, senders = _unpack_messages(
            messages.append_column("plain", decompressed), "plain", self.snippet
        )
        codes, first_idx = _factorise_snippets(snippets)
        snippet_min_ids = np.full(len(first_idx), _MAX_ID)
        np.minimum.at(snippet_min_ids, codes, snippets["doc_id"])

        content = snippets["content"][first_idx]
        window_counts = content[:, 0].astype(np.int64)
        padded = content[:, 1:]
        sizes = window_counts + self.length - 1
        data = padded[np.arange(padded.shape[1]) < sizes[:, None]]
        starts = ranges(lengths_to_offsets(sizes)[:-1], window_counts)
        window_min_ids = np.full((len(first_idx), self.longest_run + 1), _MAX_ID)
        is_window = np.arange(window_min_ids.shape[1]) < window_counts[:, None]
        window_min_ids[is_window] = find_min_owners(
            data, starts, np.repeat(snippet_min_ids, window_counts), self.length
        )

        run_starts, run_ends = _find_true_runs(
            (window_min_ids[codes] < snippets["doc_id"][:, None]).ravel()
        )
        rows, window_offsets = np.divmod(run_starts, window_min_ids.shape[1])
        matches = _build_match_records(
            snippets["start"][rows] + window_offsets,
            run_ends - run_starts,
            _UNCONDITIONAL_SOURCE,
        )
        local_matches, local_senders = _unpack_messages(
            messages, "echoes", _MATCH_DTYPE
        )
        chunk_ids = np.concatenate([senders[rows], local_senders])
        return _pack_messages(
            bucket_id, chunk_ids, np.concatenate([matches, local_matches])
        )

    def cut_repeats(
        self, chunk_id: int, docs: pa.RecordBatch, messages: pa.RecordBatch
    ) -> list:
        docs = _sort_by_doc_id(docs)
        texts = Ragged.from_binary(docs["text"])
        matches, _ = _unpack_messages(messages, "verdicts", _MATCH_DTYPE)
        starts, ends, doc_idx = self._spans(
            texts, _mark_repeated_windows(matches, len(texts.values))
        )

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), texts.offsets[-1:]]
        )
        retained = Ragged(texts.values, bounds).take(np.arange(0, len(bounds), 2))
        span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
        remainder = Ragged(
            retained.values,
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        spans = (
            Ragged(positions - texts.offsets[doc_idx], span_offsets).to_lists()
            for positions in (starts, ends)
        )
        carry_cols = docs.drop_columns(["task", "doc_id", "text"]).columns
        return [
            docs["doc_id"],
            texts.lengths,
            *spans,
            remainder.to_binary(),
            *carry_cols,
        ]

    def _runs(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor.

        An anchor's high bits identify the task that counts it, and its low 32 bits are a tag.
        """
        windows_per_doc = np.maximum(texts.lengths - self.length + 1, 0)
        mask_lengths = np.column_stack(
            [windows_per_doc, texts.lengths - windows_per_doc]
        ).ravel()
        is_valid_start = np.repeat(np.tile([True, False], len(texts)), mask_lengths)
        num_windows = max(len(is_valid_start) - self.length + 1, 0)
        starts, hashes = [], [np.zeros(0, np.uint64)]
        for start in range(0, num_windows, _HASHED_WINDOWS):
            end = min(start + _HASHED_WINDOWS, num_windows)
            min_hashes = (
                self._least_hashes(texts.values[start : end + self.length - 1]) | 1
            )
            min_hashes[~is_valid_start[start:end]] = 0
            run_starts = np.flatnonzero(mark_run_starts(min_hashes))
            starts.append(start + run_starts)
            hashes.append(min_hashes[run_starts])
        bounds = np.concatenate([*starts, [num_windows]])
        hashes = np.concatenate(hashes)

        # Split runs that exceed the maximum length, which only happens in repetitive text.
        split_counts = -(-np.diff(bounds) // self.longest_run) * (hashes != 0)
        runs = np.repeat(np.arange(len(hashes)), split_counts)
        starts = (
            bounds[runs]
            + ranges(np.zeros_like(split_counts), split_counts) * self.longest_run
        )
        anchors = splitmix64(hashes[runs]) % (-(-self.chunks // 2) << 32)
        window_counts = np.minimum(bounds[runs + 1] - starts, self.longest_run)
        return starts, window_counts, anchors.view(np.int64)

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the minimum q-gram hash in each sliding window of ``data``."""
        words = view_64bit_windows(data, "<u8")
        num_grams = len(data) - self.gram + 1
        factors = splitmix64(np.arange(self.gram // 8)) | 1
        min_hashes = sum(
            words[8 * n : 8 * n + num_grams] * factor
            for n, factor in enumerate(factors)
        )
        covered = 1
        grams_per_window = self.length - self.gram + 1
        while step := min(covered, grams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def _distinct_snippets(
        self,
        texts: Ragged,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct snippets, their first indices, and match records for duplicates."""
        snippets = np.zeros(len(starts), self.snippet)
        snippets["start"] = starts
        snippets["doc_id"] = snippet_doc_ids = doc_ids[
            np.searchsorted(texts.offsets, starts, "right") - 1
        ]
        width = snippets["content"].shape[1] - 1
        snippet_bytes = sliding_window_view(np.pad(texts.values, (0, width)), width)[
            starts
        ]
        snippet_bytes *= np.tri(self.longest_run + 1, width, self.length - 2, np.uint8)[
            window_counts
        ]
        snippets["content"][:, 0], snippets["content"][:, 1:] = (
            window_counts,
            snippet_bytes,
        )

        codes, first_idx = _factorise_snippets(snippets)
        canonical_idx = first_idx[codes]
        sources = np.where(
            snippet_doc_ids[canonical_idx] < snippet_doc_ids,
            _UNCONDITIONAL_SOURCE,
            starts[canonical_idx],
        )
        local_matches = np.delete(
            _build_match_records(starts, window_counts, sources), first_idx
        )
        return snippets.take(first_idx), first_idx, local_matches

    def _spans(self, texts: Ragged, is_repeated: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge repeated windows into maximal spans; return starts, ends and document indices."""
        starts, ends = _find_true_runs(is_repeated)
        ends = ends + self.length - 1
        doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        merge_offsets = run_offsets(
            mark_run_starts(doc_idx) | (starts > np.roll(ends, 1))
        )
        starts = starts[merge_offsets[:-1]]
        ends = ends[merge_offsets[1:] - 1]
        doc_idx = doc_idx[merge_offsets[:-1]]
        if self.whole_characters:
            is_mid_char = np.append(is_continuation(texts.values), False)
            while is_mid_char[starts].any() or is_mid_char[ends].any():
                starts = starts + is_mid_char[starts]
                ends = ends - is_mid_char[ends]
        return starts, ends, doc_idx


def _sort_by_doc_id(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Sort a chunk by id and text so that byte offsets are stable across stages and retries."""
    return docs.take(
        pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")])
    )


def _pack_messages(sender: int, tasks: np.ndarray, *columns: np.ndarray) -> list:
    """Build one row per destination task, with its values from each column packed into bytes."""
    order = stable_argsort(tasks)
    tasks = tasks[order].astype(np.int64)
    offsets = run_offsets(mark_run_starts(tasks))
    packed = (Ragged(column.take(order), offsets).to_binary() for column in columns)
    return [tasks[offsets[:-1]], np.full(len(offsets) - 1, sender), *packed]


def _unpack_messages(
    messages: pa.RecordBatch, column: str, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values packed in a message column and the sender of each value."""
    values = Ragged.from_binary(messages[column], dtype)
    return values.values, np.repeat(messages["sender"].to_numpy(), values.lengths)


def _recode_column(column: pa.Array, recode: Callable[[bytes], bytes]) -> pa.Array:
    return pa.array(map(recode, column.to_pylist()), pa.large_binary())


def _factorise_snippets(snippets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode contents in order of appearance; return codes and their first indices."""
    content = snippets["content"]
    rows = Ragged(content.ravel(), np.arange(len(content) + 1) * content.shape[1])
    codes = rows.to_binary().dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))


def _build_match_records(
    starts: np.ndarray, window_counts: np.ndarray, sources: np.ndarray | int
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["windows"], matches["source"] = (
        starts,
        window_counts,
        sources,
    )
    return matches


def _mark_repeated_windows(matches: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the byte offsets in a chunk whose window occurs in an earlier document."""
    is_repeated = np.zeros(size, bool)
    is_unconditional = matches["source"] == _UNCONDITIONAL_SOURCE
    is_repeated[
        ranges(matches["start"][is_unconditional], matches["windows"][is_unconditional])
    ] = True
    backrefs = matches[~is_unconditional]
    targets, sources = (
        ranges(backrefs[field], backrefs["windows"]) for field in ("start", "source")
    )
    # Two passes: a snippet can reference another whose individual windows are back-references too.
    for _ in range(2):
        is_repeated[targets] = is_repeated[sources]
    return is_repeated


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
