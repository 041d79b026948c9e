"""Near-duplicate detection with SimHash (Charikar 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d have matching bytes in at least 8 - d positions. Each distinct
fingerprint is indexed by its (position, byte) pairs. Within a posting list, matching bytes are counted
per pair; candidate pairs with enough matches are verified by exact Hamming distance.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.batches import Words, slice_by_bytes, offsets, concat_ranges
from paperloom.llm.columns import unique_column_name, encode_utf8
from paperloom.llm.components import label_components, find_local_roots
from paperloom.llm.joins import ROW_KEY, row_key
from paperloom.llm.scratch import Workspace, workspace
from paperloom.llm.tiles import compare_in_buckets

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    is treated as a single shingle. Returns 0 for a null text or a text with no words.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_bytes(texts):
            fingerprints[row_slice] = _compute_fingerprints(
                Words.of(map(bytes.lower, texts[row_slice].to_pylist())), shingle_words
            )
        return pa.array(fingerprints)

    return simhash(encode_utf8(text))


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    list_rows: int = 512,
) -> DataFrame:
    """Group near-duplicates and return each document's id, ``fingerprint``, ``component_id`` and ``kept`` flag.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Each connected
    component is labelled with its minimum id, and that document is kept. ``list_rows`` only affects task size.

    Null and empty texts have fingerprint 0 and are matched like any other. Null ids sort last, so ``component_id``
    is null only if all ids in the component are null. Duplicate rows get identical results; ties between different
    texts with the same id are broken by the smallest text hash. Empty input returns no rows.
    """
    groups = _build_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column, list_rows
    )
    return groups.select(
        F.col("id").alias(id_column),
        F.col("node").alias("fingerprint"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    list_rows: int = 512,
) -> DataFrame:
    """Keep exactly one input row per ``find_simhash_duplicates`` group, even if that row has exact duplicates."""
    groups = _build_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column, list_rows
    )
    join_key = unique_column_name(documents, "row_key")
    kept_keys = groups.filter("kept").select(F.struct(*ROW_KEY).alias(join_key))
    # With identical key types, the join reuses the dropDuplicates shuffle, so texts are shuffled only once.
    keyed_documents = documents.withColumn(
        join_key,
        F.struct(*row_key(id_column, text_column)).cast(
            kept_keys.schema[join_key].dataType
        ),
    )
    return (
        keyed_documents.dropDuplicates([join_key])
        .join(kept_keys.hint("merge"), join_key, "left_semi")
        .drop(join_key)
    )


def _build_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    list_rows: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"A shingle needs a word, and the distance must be from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    with workspace(documents.sparkSession) as scratch:
        node = fingerprint(text_column, shingle_words).alias("node")
        members = scratch.keep(documents.select(*row_key(id_column, text_column), node))
        edges = _find_duplicate_edges(
            scratch.keep(members.select("node").distinct()),
            max_distance,
            list_rows,
            scratch,
        )
        return label_components(members, scratch.keep(edges), scratch, "text_hash")


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    n_words = np.diff(words.bounds)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], n_shingles),
        np.repeat(shingle_sizes, n_shingles),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        np.uint64,
        len(shingles),
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [
            text_bits.sum(axis=0, dtype=np.int32)
            for text_bits in np.split(bits, offsets(n_shingles)[1:-1])
        ]
    )
    return np.packbits(bit_counts > n_shingles[:, None] // 2).view(np.int64)


def _find_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, list_rows: int, scratch: Workspace
) -> DataFrame:
    """Return a spanning forest of the near-duplicate graph within each posting list."""
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance

    def verify_candidates(
        postings: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        nodes = postings["node"].to_numpy()
        n_matching_bytes = np.zeros((len(left), len(right)), np.uint8)
        for byte_values in nodes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T:
            n_matching_bytes += byte_values[left, None] == byte_values[right]
        rows, columns = np.nonzero(n_matching_bytes >= min_matching_bytes)
        src, dst = left[rows], right[columns]
        is_match = (src < dst) & (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= max_distance
        )
        roots = nodes[find_local_roots(len(nodes), src[is_match], dst[is_match])]
        return pa.table({"node": nodes, "link": roots}).filter(nodes != roots)

    bucket_keys = _posting_list_keys(
        max(1, math.ceil(fingerprints.count() / list_rows)), max_distance
    )
    postings = fingerprints.select("node", F.explode(bucket_keys).alias("bucket"))
    return compare_in_buckets(
        postings, verify_candidates, "node long, link long", 2 * list_rows, scratch
    )


def _posting_list_keys(n_lists: int, max_distance: int) -> Column:
    """Build posting list keys such that any two fingerprints within ``max_distance`` share at least one.

    A single byte gives only 256 distinct keys. When that makes the lists too long, several byte positions form a
    composite key: fingerprints within distance d match in at least k of the first d + k positions. A larger k
    gives shorter lists but more of them, so k is chosen to minimize the estimated number of comparisons.
    """

    def estimate_comparisons(n_key_bytes: int) -> float:
        return math.comb(max_distance + n_key_bytes, n_key_bytes) * max(
            1, n_lists / 256**n_key_bytes
        )

    n_key_bytes = min(
        range(1, _FINGERPRINT_BYTES - max_distance + 1), key=estimate_comparisons
    )
    byte_columns = [
        F.shiftrightunsigned("node", 8 * position).bitwiseAND(255)
        for position in range(max_distance + n_key_bytes)
    ]
    keys = [
        F.pmod(F.xxhash64(*key_columns), F.lit(n_lists))
        for key_columns in combinations(byte_columns, n_key_bytes)
    ]
    return F.array(*(key + i * n_lists for i, key in enumerate(keys)))
