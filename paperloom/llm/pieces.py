"""SentencePiece encoding using a DataFrame-based lattice, and decoding.

Texts are split into words at boundaries that no piece can span, and each distinct word is segmented once, in
``piece_lattice``. The token ids match those of the sentencepiece library.

Texts are never shuffled. Each block of texts is dictionary-encoded, replacing words with slots (indices into
the block's dictionary). Only the dictionaries are shuffled to and from the lattice, so even the most frequent
word costs one row per block.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paperloom.functions.matrices import iter_slices
from paperloom.llm.batches import slice_by_bytes, offsets
from paperloom.llm.piece_lattice import Piece, find_best_paths
from paperloom.llm.scratch import BucketSpec, get_shuffle_partitions, workspace
from paperloom.settings import get_parallelism
from paperloom.sources.storage import materialize, new_scratch_path, read_file

# Maximum model file size, which also bounds everything broadcast by this module.
MAX_MODEL_BYTES = 16 << 20

# The fold copies its trellis at each step, so longer words (such as one letter repeated for pages) are
# encoded directly by the sentencepiece library instead.
MAX_LATTICE_CHARS = 512

# A word's edges are hundreds of times larger than the word, and each task sorts the edges of all its words.
_LATTICE_WORDS_PER_TASK = 8000

# Join the dictionaries to their token ids in this many sequential passes, so only one shuffle is on disk at a time.
_JOIN_WAVES = 2

_SPACE_MARKER = "▁"
_SPARK_HASH_SEED = 42
_PIECE_TYPE = ModelProto.SentencePiece


@dataclass(frozen=True)
class _Decoder:
    """Token id decoder. ``surfaces`` maps each id to its bytes, with a final empty entry for null or invalid ids."""

    surfaces: pa.Array
    adds_space: bool

    def texts(self, id_lists: pa.Array) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self.surfaces) - 1,
        )
        bounds = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                bounds, self.surfaces.take(ids), mask=id_lists.is_null()
            ),
            b"",
        )
        if not self.adds_space:
            return joined
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


@dataclass(frozen=True)
class Vocabulary:
    """A unigram or BPE SentencePiece model with byte fallback and no user-defined pieces."""

    model: bytes
    word_model: bytes
    pieces: list[Piece]
    is_bpe: bool
    first_byte_id: int
    decoder: _Decoder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a model from any file system Spark supports. Executors do not need access to the file."""
        return cls.parse(read_file(spark, path, MAX_MODEL_BYTES))

    @classmethod
    def parse(cls, model: bytes) -> "Vocabulary":
        proto = ModelProto.FromString(model)
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        piece_types = [piece.type for piece in proto.pieces]
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not trainer.byte_fallback
        ):
            raise ValueError(
                "Only unigram and BPE models with byte fallback are supported"
            )
        if trainer.treat_whitespace_as_suffix or {
            _PIECE_TYPE.USER_DEFINED,
            _PIECE_TYPE.UNUSED,
        } & set(piece_types):
            raise ValueError(
                "User-defined pieces, unused pieces and spaces as suffixes are not supported"
            )
        pieces, surfaces = [], []
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == _PIECE_TYPE.NORMAL:
                pieces.append((entry.piece, piece_id, entry.score))
                surfaces.append(entry.piece.replace(_SPACE_MARKER, " ").encode())
            elif entry.type == _PIECE_TYPE.BYTE:
                surfaces.append(bytes.fromhex(entry.piece[3:5]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if entry.type == _PIECE_TYPE.UNKNOWN
                    else b""
                )
        piece_texts = {piece for piece, _, _ in pieces}
        if not piece_texts.issuperset("".join(piece_texts)):
            raise ValueError("Every character of a piece must be a piece itself")
        is_bpe = trainer.model_type == TrainerSpec.BPE
        decoder = _Decoder(pa.array([*surfaces, b""]), normalizer.add_dummy_prefix)
        # Build a copy of the model with normalisation disabled, for words that are already normalised.
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        normalizer.precompiled_charsmap = b""
        word_model = ModelProto(
            pieces=proto.pieces, trainer_spec=trainer, normalizer_spec=normalizer
        )
        return cls(
            model,
            word_model.SerializeToString(),
            pieces,
            is_bpe,
            piece_types.index(_PIECE_TYPE.BYTE),
            decoder,
        )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[Column | str] = ("doc_id",),
    text_column: str = "text",
    verify: bool = False,
    block_bytes: int = 48 << 20,
) -> DataFrame:
    """Return one row per document with the ``carry`` columns (at least one) and the full text's ``token_ids``.

    If ``verify`` is set, the ids are decoded and ``round_trip`` reports whether the result matches the input.

    Null text produces null, and empty text an empty array. Out-of-vocabulary characters fall back to byte
    pieces, and control piece names are treated as plain text. Document ids are not used, so null ids and
    duplicate rows are encoded normally. Empty input returns no rows. ``block_bytes`` controls task size and
    does not affect the result.
    """
    spark = documents.sparkSession
    row = F.struct(
        F.struct(*carry).alias("carried"), F.xxhash64(text_column).alias("text_hash")
    )
    texts = documents.select(
        row.alias("row"), F.make_valid_utf8(text_column).alias("text")
    )
    with workspace(spark) as scratch:
        bucket_spec = BucketSpec(get_shuffle_partitions(spark), ("block",))
        dict_encoded = bucket_spec.write(
            _dictionary_encode_words(texts, vocabulary, block_bytes),
            new_scratch_path(spark, "words"),
        )
        block_words = dict_encoded.selectExpr(
            "block", "first_slot", "posexplode(new_words) AS (step, word)"
        )
        encodings = scratch.keep(
            _encode_words(
                scratch.keep(block_words.select("word").distinct()), vocabulary
            )
        )
        slots = block_words.selectExpr("block", "first_slot + step AS slot", "word")
        joined = slots.join(encodings, "word")
        wave_id = F.pmod(F.xxhash64("word"), F.lit(_JOIN_WAVES))
        wave_results = [
            materialize(joined.filter(wave_id == wave).drop("word"))
            for wave in range(_JOIN_WAVES)
        ]

    ids_by_slot = reduce(DataFrame.union, wave_results)
    blocks = (
        dict_encoded.select("block", "row", "slots")
        .groupBy("block")
        .cogroup(ids_by_slot.groupBy("block"))
    )
    schema = f"{dict_encoded.select('row').schema.toDDL()}, token_ids array<int>, decoded_hash long"
    encoded = blocks.applyInArrow(
        partial(_expand_slots_to_ids, vocabulary.decoder if verify else None), schema
    )
    result = F.col("row.carried").withField("token_ids", F.col("token_ids"))
    if verify:
        result = result.withField(
            "round_trip", F.expr("token_ids IS NULL OR decoded_hash = row.text_hash")
        )
    return encoded.select(result.alias("result")).select("result.*")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to the normalised text, replacing U+2581 with a space.

    A null array produces null. Control pieces, null ids and out-of-vocabulary ids are skipped, and byte
    pieces that are not valid UTF-8 decode to U+FFFD.
    """
    decoder = vocabulary.decoder

    @F.arrow_udf("binary")
    def join_pieces(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decoder.texts(id_lists[rows]) for rows in iter_slices(len(id_lists), 256)]
        )

    ids = F.col(token_ids) if isinstance(token_ids, str) else token_ids
    return F.make_valid_utf8(join_pieces(ids.try_cast("array<int>")).cast("string"))


def _encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(word, ids)`` for materialized distinct words. Each out-of-vocabulary character is its own word."""
    word_model = vocabulary.word_model
    lattice_words = words.filter(F.length("word") <= MAX_LATTICE_CHARS)
    n_partitions = max(
        get_parallelism(words.sparkSession), words.count() // _LATTICE_WORDS_PER_TASK
    )
    paths = find_best_paths(
        lattice_words.repartition(n_partitions, "word"),
        vocabulary.pieces,
        vocabulary.is_bpe,
    )

    vocab_chars = "".join(piece for piece, _, _ in vocabulary.pieces if len(piece) == 1)
    byte_ids = F.transform(
        F.regexp_extract_all(F.hex("word"), F.lit(".."), 0),
        lambda hex_byte: F.conv(hex_byte, 16, 10).cast("int")
        + vocabulary.first_byte_id,
    )
    oov_chars = words.filter(
        (F.length("word") == 1) & ~F.lit(vocab_chars).contains(F.col("word"))
    )

    @F.arrow_udf("array<int>")
    def encode_long_words(word_batch: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=word_model)
        return pa.array(
            processor.encode(word_batch.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )

    long_words = words.filter(F.length("word") > MAX_LATTICE_CHARS)
    return paths.union(oov_chars.select("word", byte_ids)).union(
        long_words.select("word", encode_long_words("word"))
    )


def _release_arrow_memory() -> None:
    """Release freed memory retained by Arrow, which would otherwise double worker memory while a block is held."""
    pa.default_memory_pool().release_unused()


class _PreTokenizer:
    """Normalise texts and split them between any two characters that are never adjacent within a piece."""

    def __init__(self, model: bytes, pieces: Iterable[str]):
        self.model = model
        pairs = np.array(
            sorted({pair for piece in pieces for pair in pairwise(map(ord, piece))}),
            int,
        )
        self.alphabet, char_indices = np.unique(pairs, return_inverse=True)
        self.pairs = char_indices.reshape(-1, 2) + 1

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches of ``(row, text)`` into small batches of ``(row, words)``, each with its own dictionary."""
        processor = SentencePieceProcessor(model_proto=self.model)
        char_to_id = np.zeros(0x110000, np.int32)
        char_to_id[self.alphabet] = np.arange(1, width := len(self.alphabet) + 1)
        is_known_pair = np.zeros(width * width, bool)
        is_known_pair[self.pairs @ [width, 1]] = True
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                texts = batch["text"][rows]
                normalized = [
                    processor.normalize(text or "") for text in texts.to_pylist()
                ]
                joined_text = "".join(normalized)
                text_offsets = offsets(np.fromiter(map(len, normalized), np.int64))
                char_ids = char_to_id[
                    np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
                ]
                is_boundary = np.ones(len(joined_text) + 1, bool)
                is_boundary[1:-1] = ~is_known_pair[char_ids[:-1] * width + char_ids[1:]]
                is_boundary[text_offsets] = True
                splits = np.flatnonzero(is_boundary)
                utf8 = np.frombuffer(joined_text.encode() + b" ", np.uint8)
                byte_offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)[splits].astype(
                    np.int32
                )
                words = pa.StringArray.from_buffers(
                    len(splits) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
                )
                bounds = np.searchsorted(splits, text_offsets)
                word_lists = pa.ListArray.from_arrays(
                    bounds, words.dictionary_encode(), mask=texts.is_null()
                )
                yield pa.record_batch({"row": batch["row"][rows], "words": word_lists})
                _release_arrow_memory()


def _dictionary_encode_words(
    texts: DataFrame, vocabulary: Vocabulary, block_bytes: int
) -> DataFrame:
    """Encode each text's words as packed ``slots``, along with the ``new_words`` it adds to its block's dictionary."""
    pre_tokenizer = _PreTokenizer(
        vocabulary.model, (piece for piece, _, _ in vocabulary.pieces)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        block = []
        buffered_bytes = 0
        for batch in pre_tokenizer.cut(batches):
            block.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield from _dictionary_encode_block(block, block_id)
                block_id = block_id + 1
                block = []
                buffered_bytes = 0
        if block:
            yield from _dictionary_encode_block(block, block_id)

    schema = f"{texts.select('row').schema.toDDL()}, block long, slots binary, first_slot int, new_words array<string>"
    return texts.mapInArrow(encode_partition, schema)


def _bytes_per_slot(n_words: int) -> int:
    """Return a block's slot width in bytes. Each text's slots are packed in byte planes, least significant first."""
    return n_words.bit_length() // 8 + 1


def _dictionary_encode_block(
    batches: list[pa.RecordBatch], block_id: int
) -> Iterator[pa.RecordBatch]:
    dictionaries = [batch["words"].values.dictionary for batch in batches]
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    n_seen = 0
    for batch, dict_offset in zip(
        batches, offsets(np.array([len(dictionary) for dictionary in dictionaries]))
    ):
        _release_arrow_memory()
        words = batch["words"]
        slots, bounds = (
            merged.indices[dict_offset:].take(words.values.indices).to_numpy(),
            words.offsets.to_numpy(),
        )
        # Slots are numbered in order of first appearance.
        new_word_offsets = np.maximum.accumulate(
            np.concatenate([[n_seen], slots + 1], dtype=np.int32)
        )[bounds]
        planes = (
            slots.astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T[: _bytes_per_slot(len(merged.dictionary))]
        )
        packed = [planes[:, start:stop].tobytes() for start, stop in pairwise(bounds)]
        n_seen = new_word_offsets[-1]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "block": np.full(len(batch), block_id),
                "slots": pa.array(
                    packed,
                    pa.binary(),
                    mask=words.is_null().to_numpy(zero_copy_only=False),
                ),
                "first_slot": new_word_offsets[:-1],
                "new_words": pa.ListArray.from_arrays(
                    new_word_offsets, merged.dictionary
                ),
            }
        )


def _expand_slots_to_ids(
    decoder: _Decoder | None, texts: pa.Table, words: pa.Table
) -> pa.Table:
    """Replace each slot in a block's texts with the token ids of its word."""
    ids_by_slot = words.sort_by("slot")["ids"].combine_chunks()
    id_chunks = []
    hashes = []
    slot_width = _bytes_per_slot(len(words))
    for packed in (
        chunk[rows] for chunk in texts["slots"].chunks for rows in slice_by_bytes(chunk)
    ):
        row_planes = [
            np.frombuffer(data or b"", np.uint8).reshape(slot_width, -1)
            for data in packed.to_pylist()
        ]
        ids = ids_by_slot.take(
            sum(
                plane.astype(np.int32) << 8 * i
                for i, plane in enumerate(np.hstack(row_planes))
            )
        )
        bounds = offsets(ids.value_lengths().to_numpy())[
            offsets(np.array([planes.shape[1] for planes in row_planes]))
        ]
        id_chunks.append(
            pa.ListArray.from_arrays(bounds, ids.flatten(), mask=packed.is_null())
        )
        decoded = (
            decoder.texts(id_chunks[-1]).to_pylist()
            if decoder
            else [None] * len(packed)
        )
        hashes += [
            xxhash.xxh64_intdigest(text or b"", _SPARK_HASH_SEED) for text in decoded
        ]
        _release_arrow_memory()
    token_ids = pa.chunked_array(id_chunks, pa.list_(pa.int32()))
    decoded_hash = np.array(hashes, np.uint64).view(np.int64)
    return pa.table(
        {"row": texts["row"], "token_ids": token_ids, "decoded_hash": decoded_hash}
    )
