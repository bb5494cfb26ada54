"""Stupid-backoff language model scoring via a join with hash-partitioned n-gram counts.

A word's score is the count of the longest known n-gram ending in it, divided by the count of that
n-gram's context, times 0.4 for each backoff step (Brants et al., "Large language models in
machine translation", 2007). The model is as large as the corpus, so it is stored as a table:

    blocks   dictionary-encoded documents, a few megabytes of text per row
    n-grams  the blocks exploded into n-grams of every order, by block and hash shard
    counts   the n-gram counts aggregated by shard
    matched  the n-grams joined to the counts, by shard
    scores   the matched counts regrouped by block, scored and summed per document

Each block emits an n-gram once, however often it occurs there, so frequent words do not skew the
shards. See :mod:`ngram_shards` for the count table and the join.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import ngram_shards, packing
from tillhouse.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    to_list_array,
    concat_ranges,
    sanitise_text,
)
from tillhouse.llm.ngram_shards import Route, ShardedNgrams, run_starts
from tillhouse.llm.words import split_words, window_hashes, same_text_mask, xxh64
from tillhouse.session import PARTITIONS_SETTING, unique_scratch_path
from tillhouse.sources.folder import IncompleteTableError, TableFolder

_MIN_SHARDS = 256


@dataclass(frozen=True)
class BackoffConfig:
    """Model parameters, and the block and shard sizes that bound per-task memory.

    A block is routed directly to at most ``max_fan_out`` shards, and through relays beyond that.
    """

    order: int = 3
    penalty: float = 0.4
    block_bytes: int = 6 * 1024 * 1024
    ngrams_per_shard: int = 2**20
    max_fan_out: int = 2**16


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts with one ``table`` row per shard. Save them to score several corpora."""

    table: DataFrame
    shards: int
    n_words: int
    settings: BackoffConfig

    def save(self, path: str) -> None:
        """Write the model to a folder. Fails if the folder already contains a model."""
        folder = TableFolder(self.table.sparkSession, path)
        self.table.write.parquet(folder.path("counts"))
        metadata = {
            "shards": self.shards,
            "n_words": self.n_words,
            "settings": asdict(self.settings),
        }
        folder.write_note("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramCounts":
        """Load a saved model. Raises ``IncompleteTableError`` if it was only partially written."""
        folder = TableFolder(spark, path)
        if not (metadata := folder.read_note("model.json")):
            raise IncompleteTableError(
                f"There is no complete language model at {path}."
            )
        table = spark.read.parquet(folder.path("counts"))
        return cls(
            table,
            metadata["shards"],
            metadata["n_words"],
            BackoffConfig(**metadata["settings"]),
        )


def score_within_corpus(
    docs: DataFrame, settings: BackoffConfig = BackoffConfig()
) -> DataFrame:
    """Score each document with leave-one-out counts, as its own n-grams would inflate its score.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``log10_score`` (the sum over
    its words), ``perplexity`` (``10 ** -mean``), ``n_backoffs`` (words whose full n-gram is
    unseen) and ``n_unknown`` (out-of-vocabulary words, which are scored as if seen once).

    The whole text is lower-cased and split on whitespace. The first words of a document use the
    shorter context available, with no penalty. A null or empty text has no words, a score of 0
    and a null perplexity. Each row is a separate document regardless of its id, so duplicate rows
    contribute to each other's counts. Only ``doc_id`` and ``text`` are read.
    """
    blocks = _build_blocks(docs, settings)
    n_words, n_shards = _measure_corpus(blocks, settings)
    ngrams = _shard_ngrams(blocks, n_words, n_shards, settings)
    # An n-gram that occurs once is unseen in all other documents, so its count is never needed.
    counts = NgramCounts(ngrams.added_up(min_count=2), n_shards, n_words, settings)
    return _score_documents(blocks, ngrams, counts, leave_own_out=True)


def count_ngrams(
    docs: DataFrame, settings: BackoffConfig = BackoffConfig()
) -> NgramCounts:
    """Count every n-gram of every document, for use with :func:`score_against`."""
    blocks = _build_blocks(docs, settings)
    n_words, n_shards = _measure_corpus(blocks, settings)
    table = _shard_ngrams(blocks, n_words, n_shards, settings).added_up(min_count=1)
    return NgramCounts(table, n_shards, n_words, settings)


def score_against(docs: DataFrame, counts: NgramCounts) -> DataFrame:
    """Score documents like :func:`score_within_corpus`, using a reference corpus's counts."""
    blocks = _build_blocks(docs, counts.settings)
    n_words, _ = _measure_corpus(blocks, counts.settings)
    ngrams = _shard_ngrams(blocks, n_words, counts.shards, counts.settings)
    return _score_documents(blocks, ngrams, counts, leave_own_out=False)


def _build_blocks(docs: DataFrame, settings: BackoffConfig) -> DataFrame:
    """Encode and materialise the blocks, so their ids and contents are stable across task retries.

    Blocks are bucketed by id, so joining the counts back does not shuffle them. Bucketed writes
    require a catalog table, which is dropped immediately while its files remain.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"ids array<{id_type}>, lengths array<long>, vocabulary binary, codes binary"
    )
    blocks = texts.mapInArrow(
        partial(_encode_blocks, block_bytes=settings.block_bytes), schema
    )
    spark = docs.sparkSession
    table_name = f"ngram_blocks_{uuid.uuid4().hex}"
    writer = blocks.withColumn("block", F.monotonically_increasing_id()).write
    writer = writer.bucketBy(int(spark.conf.get(PARTITIONS_SETTING)), "block")
    writer.saveAsTable(
        table_name, "parquet", path=unique_scratch_path(spark), compression="zstd"
    )
    bucketed_blocks = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_blocks


def _measure_corpus(blocks: DataFrame, settings: BackoffConfig) -> tuple[int, int]:
    """Return the corpus word count and the number of shards to use for its n-grams."""
    n_words = (
        blocks.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    )
    return n_words, min(
        max(_required_shards(n_words, settings), _MIN_SHARDS), ngram_shards.MAX_SHARDS
    )


def _required_shards(n_words: int, settings: BackoffConfig) -> int:
    return math.ceil(n_words * settings.order / settings.ngrams_per_shard)


def _shard_ngrams(
    blocks: DataFrame, n_words: int, n_shards: int, settings: BackoffConfig
) -> ShardedNgrams:
    route = Route.to(
        n_shards, _required_shards(n_words, settings), settings.max_fan_out
    )
    explode = partial(_explode_blocks, order=settings.order, route=route)
    return ShardedNgrams(
        blocks.drop("ids").mapInArrow(explode, ngram_shards.NGRAM_FIELDS), route
    )


def _score_documents(
    blocks: DataFrame, ngrams: ShardedNgrams, counts: NgramCounts, leave_own_out: bool
) -> DataFrame:
    matched_counts = ngrams.joined_to(counts.table)
    route = ngrams.route
    n_words = counts.n_words
    settings = counts.settings

    def score_group(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            block, block_counts, route, n_words, settings, leave_own_out
        )

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, n_words long, log10_score double, n_backoffs long, n_unknown long"
    scores = (
        blocks.groupBy("block")
        .cogroup(matched_counts.groupBy("sender"))
        .applyInArrow(score_group, schema)
    )
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words")).alias(
        "perplexity"
    )
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity, "n_backoffs", "n_unknown"
    )


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into blocks of about ``block_bytes``, regardless of Spark's batch size."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        pending = [rows[chunk] for chunk in iter_chunks(rows["text"], block_bytes)]
        while len(pending) > 1:
            yield pending.pop(0)
    yield from pending


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block, giving its most frequent words the shortest codes."""
    for docs in _rebatch_into_blocks(batches, block_bytes):
        words = split_words(pc.utf8_lower(docs["text"]))
        vocabulary, codes = words.encoded()
        by_frequency = np.argsort(-np.bincount(codes), kind="stable")
        hashes = xxh64(vocabulary)[by_frequency]
        codes = np.argsort(by_frequency)[codes]
        yield pa.record_batch(
            {
                "ids": to_list_array(docs["doc_id"], [len(docs)]),
                "lengths": to_list_array(words.counts, [len(docs)]),
                "vocabulary": packing.pack_fixed(hashes, np.array([0, len(hashes)]), 8),
                "codes": packing.pack_varint(codes, np.array([0, len(codes)])),
            }
        )


def _ngram_addresses(
    block: pa.RecordBatch, order: int, n_shards: int
) -> Iterator[tuple]:
    """Yield n-gram start positions and addresses (shard and key in one integer) for each width."""
    lengths = block["lengths"].flatten().to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    vocabulary, _ = packing.unpack_fixed(block["vocabulary"], 8)
    hashes = vocabulary[packing.unpack_varint(block["codes"])]
    for width, ngram_hashes in enumerate(window_hashes(hashes, order), start=1):
        starts = np.flatnonzero(same_text_mask(doc_indices, width))
        yield starts, ngram_shards.compute_addresses(ngram_hashes[starts], n_shards)


def _explode_blocks(
    batches: Iterator[pa.RecordBatch], order: int, route: Route
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        addresses = np.concatenate(
            [addrs for _, addrs in _ngram_addresses(block, order, route.shards)]
        )
        addresses, counts = np.unique(addresses, return_counts=True)
        yield ngram_shards.partition_by_shard(
            block["block"][0].as_py(), addresses, counts, route.span
        )


def _counts_by_width(
    block: pa.RecordBatch,
    block_counts: pa.Table,
    doc_indices: np.ndarray | None,
    order: int,
    route: Route,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return n-gram starts and counts per width, leave-one-out if ``doc_indices`` is given."""
    starts, addresses = zip(*_ngram_addresses(block, order, route.shards))
    addresses = np.concatenate(addresses)
    sort_order = np.argsort(addresses)
    ngram_ids = np.zeros(len(sort_order), np.int64)
    group_starts = run_starts(addresses[sort_order])
    ngram_ids[group_starts[1:]] = 1
    # Re-sort by n-gram id and then position, so duplicates within a document are adjacent.
    sorted_keys = np.sort((np.cumsum(ngram_ids) << 32) | sort_order)
    ngram_ids = sorted_keys >> 32
    sort_order = sorted_keys & 0xFFFFFFFF

    totals = ngram_shards.lookup_counts(
        block_counts, addresses[sort_order[group_starts]], route.span
    )[ngram_ids]
    if doc_indices is not None:
        ngram_docs = np.concatenate([doc_indices[positions] for positions in starts])[
            sort_order
        ]
        in_doc_counts = np.diff(
            run_starts(ngram_ids, ngram_docs), append=len(ngram_ids)
        )
        totals = np.maximum(totals - np.repeat(in_doc_counts, in_doc_counts), 0)
    counts = np.empty_like(totals)
    counts[sort_order] = totals
    return zip(
        starts, np.split(counts, np.cumsum([len(positions) for positions in starts]))
    )


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    route: Route,
    n_words: int,
    settings: BackoffConfig,
    leave_own_out: bool,
) -> pa.Table:
    (block,) = block.combine_chunks().to_batches()
    lengths = block["lengths"].flatten().to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    by_width = _counts_by_width(
        block,
        block_counts,
        doc_indices if leave_own_out else None,
        settings.order,
        route,
    )

    _, context_counts = next(by_width)
    is_unknown = context_counts == 0
    corpus_words = np.maximum(n_words - lengths * leave_own_out, 1)
    rel_freqs = np.maximum(context_counts, 1) / corpus_words[doc_indices]
    widths = np.ones(len(doc_indices), np.int8)
    for width, (starts, counts) in enumerate(by_width, start=2):
        known_starts = starts[counts > 0]
        counts = counts[counts > 0]
        rel_freqs[known_starts + width - 1] = counts / np.maximum(
            context_counts[known_starts], counts
        )
        widths[known_starts + width - 1] = width
        context_counts = np.zeros(len(doc_indices), np.int64)
        context_counts[known_starts] = counts

    backoff_steps = (
        np.minimum(concat_ranges(np.ones_like(lengths), lengths), settings.order)
        - widths
    )
    log_scores = np.log10(rel_freqs) + backoff_steps * math.log10(settings.penalty)
    sum_by_doc = partial(np.bincount, minlength=len(lengths))
    return pa.table(
        {
            "doc_id": block["ids"].flatten(),
            "n_words": lengths,
            "log10_score": sum_by_doc(doc_indices, log_scores).astype(np.float64),
            "n_backoffs": sum_by_doc(doc_indices[backoff_steps > 0]),
            "n_unknown": sum_by_doc(doc_indices[is_unknown]),
        }
    )
