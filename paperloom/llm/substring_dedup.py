"""Exact substring deduplication: remove long passages found in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so data is sharded by content.
A window's anchor is the minimum hash of its n-grams (winnowing, Schleimer et al. 2003), and a segment is a
run of consecutive windows with the same anchor. Identical windows have identical anchors, so a segment is
only searched in its anchor's shard, and is skipped if no other document has that anchor.
Anchors are only used for routing; removal is based on exact word matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paperloom.llm.batches import Words, slice_by_bytes, offsets, concat_ranges
from paperloom.llm.columns import WHITE_SPACE, let, encode_utf8, hash_128
from paperloom.llm.fm_index import FMIndex
from paperloom.llm.joins import ROW_KEY, apply_findings, row_key, salted_join
from paperloom.llm.scratch import workspace
from paperloom.settings import get_parallelism
from paperloom.sources.storage import materialize

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("spans", _SPANS_TYPE), ("n_removed", pa.int64())]
)


def drop_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 300_000,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also appears in a document with a smaller id.

    Windows are matched against the original input, without normalizing words. Each word is removed with its
    trailing whitespace; the rest of the text is unchanged. Adds ``removed_spans``, as zero-based ``(start, stop)``
    word offsets, and ``n_removed``. ``shard_words`` controls index size and does not affect the result.

    Null, empty and short texts are unchanged. Repeats within a document, or between rows with the same id, are
    ignored. Rows with a null id are neither modified nor matched against. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = documents.sparkSession
    key_columns = row_key(id_column, text_column)
    texts = documents.where(F.isnotnull(id_column)).select(
        *key_columns, encode_utf8(text_column).alias("text")
    )
    with workspace(spark) as scratch:
        segment_metadata = scratch.keep(_build_segment_metadata(texts, min_words))
        anchors = scratch.keep(
            _find_shared_anchors(segment_metadata, min_words, shard_words)
        )
        candidates = salted_join(
            segment_metadata.drop("variant"),
            anchors.select("anchor", "crowded"),
            ["anchor"],
            counts=anchors,
        )
        segments = scratch.keep(_extract_segments(texts, candidates, min_words))
        n_shards = max(
            get_parallelism(spark),
            math.ceil((anchors.agg(F.sum("n_words")).first()[0] or 0) / shard_words),
        )
        matches = scratch.keep(_search_shards(segments, n_shards, min_words))

        matched_segments = salted_join(
            segments.drop("route", "words"),
            matches.drop("n_rows"),
            ["high", "low"],
            counts=matches,
        )
        match = F.when(
            F.col("id") == F.col("first_id"), F.col("first_match")
        ).otherwise(F.col("later_match"))
        span = F.transform(match, lambda word_idx: F.col("start") + word_idx)
        duplicate_spans = (
            matched_segments.where(match.isNotNull())
            .groupBy(*ROW_KEY)
            .agg(F.collect_set(span).alias("finding"))
        )
        return apply_findings(
            documents,
            key_columns,
            materialize(duplicate_spans),
            lambda spans: _remove_spans(text_column, spans),
        )


def _build_segment_metadata(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one narrow row per segment with its position, anchor, and a weak checksum of its words (``variant``)."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_pair_hashes = np.random.default_rng(0).integers(
            1 << 64, size=1 << 16, dtype=np.uint64
        )
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                text_idx, columns = _compute_segments(
                    Words.of(batch["text"][row_slice].to_pylist()),
                    window_size,
                    byte_pair_hashes,
                )
                yield pa.record_batch(
                    {name: batch[name][row_slice].take(text_idx) for name in ROW_KEY}
                    | columns
                )

    schema = f"{texts.select(ROW_KEY).schema.toDDL()}, anchor long, variant int, start int, n_windows int"
    return texts.mapInArrow(segment_batches, schema)


def _compute_segments(
    words: Words, window_size: int, byte_pair_hashes: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    data = np.frombuffer(b" " + words.data, np.uint8).astype(np.uint16)
    word_hashes = np.add.reduceat(
        byte_pair_hashes[data[:-1] << 8 | data[1:]], words.starts[:-1]
    )
    ngram_size = max(1, window_size // 4)
    ngram_hashes = word_hashes
    for _ in range(ngram_size - 1):
        ngram_hashes = np.roll(ngram_hashes, -1) * _ODD_MULTIPLIER + word_hashes
    rolling_min, n_covered = ngram_hashes, 1
    while step := min(n_covered, window_size - ngram_size + 1 - n_covered):
        rolling_min = np.minimum(rolling_min, np.roll(rolling_min, -step))
        n_covered = n_covered + step

    n_windows = np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], n_windows)
    text_idx = np.repeat(np.arange(len(n_windows)), n_windows)
    anchors = rolling_min[window_starts]
    run_starts = np.flatnonzero(
        (anchors != np.roll(anchors, 1)) | (window_starts == words.bounds[text_idx])
    )
    # The anchor never changes in periodic text, so cap each segment at ``window_size`` windows.
    n_segments = -(-np.diff(run_starts, append=len(anchors)) // window_size)
    first_windows = np.repeat(run_starts, n_segments) + window_size * concat_ranges(
        np.zeros_like(run_starts), n_segments
    )
    window_counts = np.diff(first_windows, append=len(anchors))
    starts = window_starts[first_windows]
    prefix_sums = offsets(word_hashes.view(np.int64))
    return text_idx[first_windows], {
        "anchor": anchors[first_windows].view(np.int64),
        "variant": (
            prefix_sums[starts + window_counts + window_size - 1] - prefix_sums[starts]
        ).astype(np.int32),
        "start": (starts - words.bounds[text_idx[first_windows]]).astype(np.int32),
        "n_windows": window_counts.astype(np.int32),
    }


def _find_shared_anchors(
    segment_metadata: DataFrame, window_size: int, shard_words: int
) -> DataFrame:
    """Find anchors that occur in multiple documents and estimate how many words each adds to the indexes.

    An anchor is flagged as skewed (``crowded``) if its distinct segments would exceed a quarter of a shard.
    """
    anchors = segment_metadata.groupBy("anchor").agg(
        (F.min("id") < F.max("id")).alias("shared"),
        F.count("*").alias("n_rows"),
        F.count_distinct("variant").alias("n_variants"),
        F.max("n_windows").alias("n_windows"),
    )
    n_segment_words = F.col("n_variants") * (F.col("n_windows") + window_size - 1)
    is_skewed = n_segment_words > shard_words // 4
    n_words = F.when(
        is_skewed, F.col("n_variants") * F.col("n_windows") * window_size
    ).otherwise(n_segment_words)
    return anchors.where("shared").select(
        "anchor", "n_rows", is_skewed.alias("crowded"), n_words.alias("n_words")
    )


def _extract_segments(
    texts: DataFrame, segment_metadata: DataFrame, window_size: int
) -> DataFrame:
    """Extract each candidate segment's ``words``, along with their hash and the shard key (``route``).

    Segments with a skewed anchor are split into individual windows, each sharded by the hash of all its words.
    """

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], (16 << 20) // window_size):
                words = Words.of(batch["text"][row_slice].to_pylist())
                metadata_lists = batch["marks"][row_slice]
                fields = metadata_lists.flatten().flatten()
                anchor, start, n_windows, is_skewed = (
                    field.to_numpy(zero_copy_only=False) for field in fields
                )
                n_splits = np.where(is_skewed, n_windows, 1)
                text_idx = np.repeat(
                    np.repeat(
                        np.arange(len(metadata_lists)), metadata_lists.value_lengths()
                    ),
                    n_splits,
                )
                starts = concat_ranges(start, n_splits)
                sizes = np.repeat(n_windows - n_splits + window_size, n_splits)
                columns = {
                    "route": pa.array(
                        np.repeat(anchor, n_splits), mask=np.repeat(is_skewed, n_splits)
                    ),
                    "start": starts,
                    "words": pa.array(
                        words.phrases(words.bounds[text_idx] + starts, sizes),
                        pa.binary(),
                    ),
                }
                keys = {name: batch[name][row_slice].take(text_idx) for name in ROW_KEY}
                yield from pa.table(keys | columns).to_batches(10_000)

    metadata_struct = F.struct("anchor", "start", "n_windows", "crowded")
    # collect_set limits the array to one text's segments, no matter how many times the row is duplicated.
    texts_with_metadata = texts.join(
        segment_metadata.groupBy(*ROW_KEY).agg(
            F.collect_set(metadata_struct).alias("marks")
        ),
        ROW_KEY,
    )
    segments = texts_with_metadata.mapInArrow(
        extract_from_batches,
        f"{texts.select(ROW_KEY).schema.toDDL()}, route long, start long, words binary",
    )
    return segments.select("*", *hash_128("words")).withColumn(
        "route", F.coalesce("route", "high")
    )


def _search_shards(segments: DataFrame, n_shards: int, window_size: int) -> DataFrame:
    """Find the ``[start, stop]`` span of each distinct segment that also appears in earlier documents.

    ``first_match`` applies to the first document containing the segment, and ``later_match`` to all others.
    Duplicate segments are aggregated map-side before the shuffle, no matter how many there are.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        words = pc.split_pattern(shard["words"].combine_chunks(), b" ")
        encoded = words.flatten().dictionary_encode()
        sizes = words.value_lengths().to_numpy()
        symbols = encoded.indices.to_numpy() + 1
        doc_ranks = (
            pc.rank(shard["first_id"], tiebreaker="dense").to_numpy().astype(np.int64)
        )
        index = FMIndex(symbols, sizes, doc_ranks, len(encoded.dictionary) + 1)

        # All other documents containing a segment come after the first, so one extra query covers them all.
        duplicated_rows = np.flatnonzero(shard["copied"].to_numpy())
        query_rows = np.concatenate([np.arange(len(shard)), duplicated_rows])
        query_symbols = symbols[
            concat_ranges(offsets(sizes)[query_rows], sizes[query_rows])
        ]
        match_lengths = index.matching_statistics(
            query_symbols,
            sizes[query_rows],
            np.concatenate([doc_ranks, doc_ranks[duplicated_rows] + 1]),
            window_size,
        )
        spans = _matched_spans(match_lengths, sizes[query_rows])
        later_match_idx = pc.index_in(np.arange(len(shard)), pa.array(duplicated_rows))
        result = shard.select(["high", "low", "first_id", "n_rows"]).append_column(
            "first_match", spans[: len(shard)]
        )
        return result.append_column(
            "later_match", spans[len(shard) :].take(later_match_idx)
        )

    distinct_segments = segments.groupBy("route", "words").agg(
        F.min("id").alias("first_id"),
        (F.min("id") < F.max("id")).alias("copied"),
        F.count("*").alias("n_rows"),
    )
    sharded = distinct_segments.select(
        "*",
        *hash_128("words"),
        F.pmod(F.xxhash64("route"), F.lit(n_shards)).alias("shard"),
    )
    passthrough_schema = sharded.select(
        "high", "low", "first_id", "n_rows"
    ).schema.toDDL()
    matches = sharded.groupBy("shard").applyInArrow(
        search_shard,
        f"{passthrough_schema}, first_match array<long>, later_match array<long>",
    )
    return matches.where("first_match IS NOT NULL OR later_match IS NOT NULL")


def _matched_spans(match_lengths: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return each segment's matched span, or null if it has no match.

    A segment is shorter than two windows, so its matches always overlap and merge into a single span.
    """
    word_idx = concat_ranges(np.zeros_like(sizes), sizes)
    segment_starts = offsets(sizes)[:-1]
    starts = np.minimum.reduceat(
        np.where(match_lengths > 0, word_idx, sizes.max()), segment_starts
    )
    stops = np.maximum.reduceat(
        np.where(match_lengths > 0, word_idx + match_lengths, 0), segment_starts
    )
    endpoints = np.column_stack([starts, stops])[stops > 0].ravel()
    return pa.ListArray.from_arrays(
        offsets(2 * (stops > 0)), endpoints, mask=pa.array(stops == 0)
    )


def _remove_spans(text_column: str, spans: Column) -> Column:
    """Remove ``spans`` from the text column. Only texts with spans to remove are sent to the Python worker."""

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            [
                (
                    _remove_spans_from_text(text.as_py(), text_spans.as_py())
                    if text_spans.is_valid
                    else None
                )
                for text, text_spans in pairs
            ],
            _REMOVAL_RESULT_TYPE,
        )

    return let(
        remove_spans_udf(F.when(spans.isNotNull(), encode_utf8(text_column)), spans),
        lambda result: F.struct(
            F.coalesce(result["text"].cast("string"), text_column).alias(text_column),
            F.coalesce(result["spans"], F.array()).alias("removed_spans"),
            F.coalesce(result["n_removed"], F.lit(0)).alias("n_removed"),
        ),
    )


def _remove_spans_from_text(
    text: bytes, spans: list[list[int]]
) -> tuple[bytes, list[tuple[int, int]], int]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    is_whitespace = np.isin(
        np.frombuffer(b" " + text, np.uint8), list(WHITE_SPACE.encode()), kind="sort"
    )
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    boundaries = [0, *word_starts[np.ravel(merged)], len(text)]
    cleaned_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return cleaned_text, merged, sum(stop - start for start, stop in merged)
