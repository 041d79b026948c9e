"""Split texts into chunks at sentence boundaries.

Spark splits the sentences. Sentence encoding and boundary detection run in the same task, so
neither texts nor sentence embeddings are ever shuffled.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.functions.ids import chunk_id
from paperloom.functions.matrices import (
    list_lengths,
    list_parent_indices,
    positions_within_runs,
    iter_slices,
)
from paperloom.functions.scores import to_millionths_array
from paperloom.functions.text import is_blank, sentences
from paperloom.models.encoders import Encoder, HashingEncoder
from paperloom.operators.pages import (
    assemble_pages,
    assemble_sections,
    latest_pages,
    find_long_papers,
)

CHUNK_COLUMNS = (
    "paper_id",
    "chunk_id",
    "section_title",
    "text",
    "start_page",
    "end_page",
)

_SENTENCE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Chunker:
    """Settings for chunk boundary detection, based on TextTiling (Hearst 1997).

    A segment starts where the cosine similarity between a sentence and the sum of the previous
    ``window`` sentences is below ``threshold``, unless that segment would have fewer than
    ``min_chars`` characters. Sentences that start in the same ``target_chars``-sized bucket of a
    segment form a chunk, so a chunk is shorter than twice ``target_chars``. Without an encoder,
    each text is a single segment.

    The default threshold suits the hashing encoder. A neural encoder needs a higher one.
    """

    encoder: Encoder | None = HashingEncoder()
    window: int = 3
    threshold: float = 0.05
    min_chars: int = 100
    target_chars: int = 500


SIZE_CHUNKER = Chunker(encoder=None)


def chunk_texts(
    texts: DataFrame,
    key_col: str,
    text_col: str,
    chunker: Chunker = Chunker(),
    skip_failures: bool = False,
) -> DataFrame:
    """Return one row per chunk of each non-blank text. Concatenating the chunks reproduces the text.

    The output has the key column, chunk_no, start_char and end_char (0-based, end exclusive),
    start_page, end_page and text. Page numbers require a ``page_lengths`` column in ``texts``, and
    start at 1 unless ``page_nos`` is also present. An encoder error fails the job. With
    ``skip_failures``, the failure is logged and the text produces no chunks instead; the caller
    must report texts that have no chunks.
    """
    return _build_chunks(
        texts.filter(~is_blank(text_col)),
        key_col,
        text_col,
        chunker,
        ["page_lengths", "page_nos"],
        skip_failures,
    )


def chunk_page_texts(page_texts: DataFrame, target_chars: int = 500) -> DataFrame:
    """Run size-based ``chunk_texts`` on a table of pages, splitting very long papers across tasks."""
    chunker = Chunker(encoder=None, target_chars=target_chars)
    long_papers = find_long_papers(page_texts)
    chunks = chunk_texts(
        assemble_pages(latest_pages(long_papers.cold_rows(page_texts))),
        "paper_id",
        "raw_text",
        chunker,
    )
    if not long_papers:
        return chunks
    sections = assemble_sections(latest_pages(long_papers.hot_rows(page_texts)))
    partial_chunks = _build_chunks(
        sections,
        "paper_id",
        "raw_text",
        chunker,
        ["page_lengths", "page_nos", "offset"],
    )
    # No sentence exceeds target_chars, so the bucket index of a chunk's start offset is its chunk number.
    merged_chunks = partial_chunks.groupBy(
        "paper_id", F.expr(f"int(start_char div {target_chars}) AS chunk_no")
    ).agg(
        F.expr("min(start_char) AS start_char"),
        F.expr("max(end_char) AS end_char"),
        F.expr("min(start_page) AS start_page"),
        F.expr("max(end_page) AS end_page"),
        F.expr(
            "array_join(sort_array(collect_list(struct(start_char, text))).text, '') AS text"
        ),
    )
    return chunks.unionByName(merged_chunks)


def as_chunk_table(chunks: DataFrame) -> DataFrame:
    """Convert numbered paper chunks to CHUNK_COLUMNS. Missing titles default to ``Chunk <number>``."""
    title_sql = "section_title" if "section_title" in chunks.columns else "NULL"
    derived_cols = {
        "chunk_id": chunk_id("paper_id", "chunk_no"),
        "section_title": F.expr(f"coalesce({title_sql}, concat('Chunk ', chunk_no))"),
    }
    return chunks.withColumns(derived_cols).select(*CHUNK_COLUMNS)


def chunks_from_pieces(pieces: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Explode any chunker's ``pieces`` arrays into CHUNK_COLUMNS, optionally filtered to the papers in ``only``.

    Rows are deduplicated by paper_id. A piece is a plain string or a struct. Field names vary between
    chunkers, so the text and the title each use the first non-empty value of two candidate fields.
    """
    piece_type = pieces.schema["pieces"].dataType.elementType
    field_exprs = {"text": "piece"}
    if isinstance(piece_type, StructType):
        field_exprs = {name: f"piece.{name}" for name in piece_type.names}

    def coalesce_non_empty(*names: str) -> str:
        return "coalesce({})".format(
            ", ".join(f"nullif({field_exprs.get(name, 'NULL')}, '')" for name in names)
        )

    unique_papers = pieces.dropDuplicates(["paper_id"])
    if only is not None:
        unique_papers = unique_papers.join(only.select("paper_id"), "paper_id")
    exploded = unique_papers.selectExpr(
        "paper_id", "posexplode(pieces) AS (chunk_no, piece)"
    )
    return as_chunk_table(
        exploded.selectExpr(
            "paper_id",
            "chunk_no",
            f"{coalesce_non_empty('title', 'section_title')} AS section_title",
            f"coalesce({coalesce_non_empty('text', 'chunk')}, '') AS text",
            *(
                f"int({field_exprs.get(name, 'NULL')}) AS {name}"
                for name in ("start_page", "end_page")
            ),
        )
    )


def _build_chunks(
    texts: DataFrame,
    key_col: str,
    text_col: str,
    chunker: Chunker,
    optional_cols: list[str],
    skip_failures: bool = False,
) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            try:
                yield _chunk_batch(batch, key_col, chunker)
            except _EncoderError:
                if not skip_failures:
                    raise
                # Health check: an encoder that fails on trivial input is broken and should fail the job.
                chunker.encoder.encode(["A plain sentence."])
                yield from _chunk_row_by_row(batch, key_col, chunker)

    sentences_df = texts.select(
        key_col,
        sentences(text_col, chunker.target_chars).alias("sentences"),
        *(name for name in optional_cols if name in texts.columns),
    )
    schema = f"""{key_col} {texts.schema[key_col].dataType.simpleString()}, chunk_no int,
        start_char int, end_char int, start_page int, end_page int, text string"""
    return sentences_df.mapInArrow(chunk_batches, schema)


class _EncoderError(Exception):
    pass


def _chunk_row_by_row(
    batch: pa.RecordBatch, key_col: str, chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for row in range(batch.num_rows):
        try:
            yield _chunk_batch(batch.slice(row, 1), key_col, chunker)
        except _EncoderError:
            logging.getLogger(__name__).exception(
                "Could not chunk %s", batch[key_col][row]
            )


def _chunk_batch(
    batch: pa.RecordBatch, key_col: str, chunker: Chunker
) -> pa.RecordBatch:
    """Chunk all texts in the batch at once, using a flattened array of their sentences.

    ``sentence_offsets`` holds the character offsets of the sentence boundaries, and ``paper_starts``
    holds the start offset of each sentence's paper. A new chunk starts wherever the text, segment
    or size bucket changes.
    """
    flat_sentences = batch["sentences"].flatten()
    parent_rows = list_parent_indices(batch["sentences"])
    first_sentence_idx = np.searchsorted(parent_rows, np.arange(batch.num_rows))
    sentence_offsets = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(flat_sentences).to_numpy(), dtype=np.int64)]
    )
    section_offsets = (
        batch["offset"].to_numpy() if "offset" in batch.schema.names else 0
    )
    paper_starts = (sentence_offsets[first_sentence_idx] - section_offsets)[parent_rows]

    segment_starts = paper_starts
    if chunker.encoder is not None:
        segment_starts = _find_segment_starts(
            flat_sentences,
            positions_within_runs(parent_rows),
            sentence_offsets,
            chunker,
        )
    chunk_keys = np.stack(
        [
            parent_rows,
            segment_starts,
            (sentence_offsets[:-1] - segment_starts) // chunker.target_chars,
        ]
    )
    chunk_start_idx = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
    boundaries = np.append(chunk_start_idx, len(flat_sentences))

    rows = parent_rows[chunk_start_idx]
    starts = sentence_offsets[chunk_start_idx]
    ends = sentence_offsets[boundaries[1:]]
    numeric_cols = {
        "chunk_no": pa.array(positions_within_runs(rows)),
        "start_char": pa.array(starts - paper_starts[chunk_start_idx]),
        "end_char": pa.array(ends - paper_starts[chunk_start_idx]),
        "start_page": _lookup_page_numbers(
            batch, sentence_offsets[first_sentence_idx], rows, starts
        ),
        "end_page": _lookup_page_numbers(
            batch, sentence_offsets[first_sentence_idx], rows, ends - 1
        ),
    }
    chunk_text = pc.binary_join(
        pa.ListArray.from_arrays(boundaries.astype(np.int32), flat_sentences),
        pa.scalar("", flat_sentences.type),
    )
    int_cols = {name: values.cast(pa.int32()) for name, values in numeric_cols.items()}
    return pa.record_batch(
        {key_col: batch[key_col].take(rows), **int_cols, "text": chunk_text}
    )


def _find_segment_starts(
    flat_sentences: pa.Array,
    sentence_no: np.ndarray,
    sentence_offsets: np.ndarray,
    chunker: Chunker,
) -> np.ndarray:
    """Return the start offset of each sentence's segment."""
    similarity = np.concatenate(
        [
            _compute_window_similarity(
                flat_sentences, sentence_no, batch_slice, chunker
            )
            for batch_slice in iter_slices(len(flat_sentences), _SENTENCE_BATCH_SIZE)
        ]
    )
    candidate_idx = np.flatnonzero(
        (sentence_no == 0)
        | (to_millionths_array(similarity) < round(chunker.threshold * 1e6))
    )
    segment_lengths = np.diff(
        sentence_offsets[candidate_idx], append=sentence_offsets[-1]
    )
    start_idx = candidate_idx[
        (sentence_no[candidate_idx] == 0) | (segment_lengths >= chunker.min_chars)
    ]
    return np.repeat(
        sentence_offsets[start_idx], np.diff(start_idx, append=len(flat_sentences))
    )


def _compute_window_similarity(
    flat_sentences: pa.Array,
    sentence_no: np.ndarray,
    batch_slice: slice,
    chunker: Chunker,
) -> np.ndarray:
    """Return the cosine similarity of each sentence in ``batch_slice`` to the sum of its preceding window in the same text."""
    lookback_slice = slice(max(batch_slice.start - chunker.window, 0), batch_slice.stop)
    try:
        vectors = np.asarray(
            chunker.encoder.encode(np.asarray(flat_sentences[lookback_slice]).tolist()),
            np.float64,
        )
    except Exception as error:
        raise _EncoderError(f"The encoder failed: {error!r}") from error
    context = np.zeros_like(vectors)
    for lag in range(1, chunker.window + 1):
        same_text = sentence_no[lookback_slice][lag:, None] >= lag
        np.add(context[lag:], vectors[:-lag], out=context[lag:], where=same_text)
    dot_products, sentence_sq_norms, context_sq_norms = (
        np.einsum("ij,ij->i", left, right)
        for left, right in ((vectors, context), (vectors, vectors), (context, context))
    )
    norm_products = np.sqrt(sentence_sq_norms * context_sq_norms)
    return (dot_products / np.where(norm_products > 0, norm_products, 1))[
        batch_slice.start - lookback_slice.start :
    ]


def _lookup_page_numbers(
    batch: pa.RecordBatch,
    text_starts: np.ndarray,
    rows: np.ndarray,
    char_offsets: np.ndarray,
) -> pa.Array:
    """Return the page number for each character offset. The newline between two pages belongs to the first."""
    if (
        "page_lengths" not in batch.schema.names
        or not list_lengths(batch["page_lengths"]).any()
    ):
        return pa.nulls(len(rows))
    parent_rows = list_parent_indices(batch["page_lengths"])
    first_page_idx = np.searchsorted(parent_rows, parent_rows)
    page_sizes = batch["page_lengths"].flatten().to_numpy().astype(np.int64) + 1
    page_offsets = np.cumsum(page_sizes) - page_sizes
    page_starts = text_starts[parent_rows] + page_offsets - page_offsets[first_page_idx]
    has_page_nos = "page_nos" in batch.schema.names
    page_nos = (
        batch["page_nos"].flatten().to_numpy()
        if has_page_nos
        else np.arange(len(parent_rows)) - first_page_idx + 1
    )
    page_idx = np.searchsorted(page_starts, char_offsets, side="right") - 1
    return pa.array(
        page_nos[page_idx], mask=list_lengths(batch["page_lengths"])[rows] == 0
    )
