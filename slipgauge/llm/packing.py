"""Pack lexically similar documents together into training sequences.

The BM25 index is sharded by document. Documents are assigned to shards by their MinHash term, so
those with similar vocabularies tend to be co-located. Term weights are computed over the whole
corpus. Within each shard, a seed document retrieves the top-scoring unused documents until its
window is full. The document that overflows is split, and its remainder seeds the next window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    lit,
    struct,
)

from slipgauge.llm.batches import (
    select_id_and_text,
    map_batches,
    map_groups,
    map_partitions,
)
from slipgauge.llm.bm25 import (
    TERM_SLOTS,
    InvertedIndex,
    TermExtractor,
    compute_idf,
    build_postings,
)
from slipgauge.llm.ragged import Ragged, lengths_to_offsets
from slipgauge.llm.token_counts import build_merge_encoder
from slipgauge.llm.vocabulary import load_vocabulary
from slipgauge.session import checkpoint

# Number of hash buckets (cells) for MinHash terms. Bounds the size of the broadcast layout table.
_NUM_CELLS = 1 << 16

# Each document reserves at least this many tokens, which bounds the number of documents per shard.
_MIN_RESERVED_TOKENS = 256

_TOKENISED_SCHEMA = "doc_id long, ids binary, room long, n_terms long, cell int"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = 2_000_000,
    query_terms: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its
    token ``ids`` as little-endian uint32 values. Shards hold about ``shard_tokens`` tokens, and
    only the last sequence in each can be short. Each query uses the ``query_terms``
    highest-weighted terms of its seed document.

    A null or empty text produces only the end id, and a long text spans several sequences. Ties are
    broken by smallest id. Duplicate rows and rows with a null id are packed like any other. The
    result is independent of input partitioning. Empty input returns no rows.
    """
    if min(window, shard_tokens, query_terms) < 1:
        raise ValueError("window, shard_tokens and query_terms must be positive.")
    vocabulary = load_vocabulary(tokenizer_file)
    encode = build_merge_encoder(vocabulary)
    extract_terms = TermExtractor(vocabulary)
    id_dtype = np.min_scalar_type(vocabulary.size)

    def tokenise(batch: pa.RecordBatch) -> list:
        token_ids = encode(batch["text"])
        terms = extract_terms(token_ids)
        id_bytes = Ragged(
            token_ids.values.astype(id_dtype), token_ids.offsets
        ).to_binary()
        reserved_tokens = np.maximum(token_ids.lengths + 1, _MIN_RESERVED_TOKENS)
        return [
            batch["doc_id"],
            id_bytes,
            reserved_tokens,
            terms.lengths,
            _assign_minhash_cells(terms),
        ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(TERM_SLOTS, np.int64)
        for batch in batches:
            terms, _, _ = build_postings(
                extract_terms(Ragged.from_binary(batch["ids"], id_dtype))
            )
            np.add.at(counts, terms & TERM_SLOTS - 1, 1)
        slots = np.flatnonzero(counts)
        yield [slots, counts[slots]]

    tokenised_df = checkpoint(
        map_batches(
            select_id_and_text(docs, id_col, text_col), tokenise, _TOKENISED_SCHEMA
        )
    )
    agg_exprs = (
        F.sum("room").alias("room"),
        F.sum("n_terms").alias("terms"),
        count("*").alias("n"),
    )
    cell_stats = tokenised_df.groupBy("cell").agg(*agg_exprs).toArrow().sort_by("cell")
    num_docs = int(cell_stats["n"].to_numpy().sum())
    mean_length = max(cell_stats["terms"].to_numpy().sum(), 1) / max(num_docs, 1)
    counts_df = map_partitions(
        tokenised_df.select("ids"), count_terms, "slot int, n long"
    )
    idf = compute_idf(_sum_by_slot(counts_df), num_docs)
    idf_broadcast = docs.sparkSession.sparkContext.broadcast(idf)

    def pack_shard(shard_id: int, batch: pa.RecordBatch) -> list:
        batch = batch.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        token_ids = Ragged.from_binary(batch["ids"], id_dtype)
        index = InvertedIndex(
            extract_terms(token_ids), idf_broadcast.value, mean_length
        )
        order = _order_by_retrieval(
            index, (token_ids.lengths + 1).tolist(), window, query_terms
        )
        return _split_into_pieces(
            shard_id, batch["doc_id"].take(order), token_ids.take(order), end_id, window
        )

    return map_groups(
        [_assign_cells_to_shards(tokenised_df, cell_stats, shard_tokens)],
        "shard",
        pack_shard,
        _PIECE_SCHEMA,
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def _assign_minhash_cells(terms: Ragged) -> np.ndarray:
    """Assign each document a cell by its minimum term hash, or cell 0 if it has no terms."""
    cells = np.zeros(len(terms), np.int32)
    has_terms = terms.lengths > 0
    cells[has_terms] = (
        np.minimum.reduceat(terms.values, terms.offsets[:-1][has_terms]) % _NUM_CELLS
    )
    return cells


def _sum_by_slot(counts_df: DataFrame) -> np.ndarray:
    sums = counts_df.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(sums["slot"].to_numpy(), sums["n"].to_numpy(), TERM_SLOTS)


def _assign_cells_to_shards(
    tokenised_df: DataFrame, cell_stats: pa.Table, shard_tokens: int
) -> DataFrame:
    """Range-partition cells by cumulative size, spreading skewed cells across several shards."""
    starts = lengths_to_offsets(cell_stats["room"].to_numpy())[:-1]
    layout = pa.table(
        {"cell": cell_stats["cell"], "begin": starts, "width": cell_stats["room"]}
    )
    joined_df = tokenised_df.join(
        broadcast(tokenised_df.sparkSession.createDataFrame(layout)), "cell"
    )
    salt_expr = f"if(width * 8 > {shard_tokens}, pmod(xxhash64(doc_id, ids), width), 0)"
    return joined_df.selectExpr(
        f"(begin + {salt_expr}) div {shard_tokens} AS shard", "doc_id", "ids"
    )


def _order_by_retrieval(
    index: InvertedIndex, lengths: list[int], window: int, query_terms: int
) -> np.ndarray:
    """Return document indices in packing order, filling each window greedily by BM25 score."""
    is_unused = np.ones(len(lengths), bool)
    order, filled_tokens = [], 0
    for _ in lengths:
        if filled_tokens % window == 0:
            next_doc, scores = int(is_unused.argmax()), None
        else:
            if scores is None or filled_tokens > window:
                scores = np.where(is_unused, index.scores(order[-1], query_terms), -1)
            next_doc = int(scores.argmax())
            scores[next_doc] = -1
        is_unused[next_doc] = False
        order.append(next_doc)
        filled_tokens = filled_tokens % window + lengths[next_doc]
    return np.array(order)


def _split_into_pieces(
    shard_id: int, doc_ids: pa.Array, token_ids: Ragged, end_id: int, window: int
) -> list:
    """Append ``end_id`` to each document and split the stream at document and window boundaries."""
    stream = np.insert(token_ids.values.astype("<u4"), token_ids.offsets[1:], end_id)
    doc_offsets = lengths_to_offsets(token_ids.lengths + 1)
    piece_offsets = np.union1d(doc_offsets, np.arange(0, len(stream), window))
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return [
        doc_ids.take(doc_indices),
        starts - doc_offsets[doc_indices],
        np.diff(piece_offsets),
        np.diff(doc_offsets)[doc_indices],
        (shard_id << 32) + starts // window,
        starts % window,
        Ragged(stream, piece_offsets).to_binary(),
    ]
