import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from paperloom.llm import queries
from paperloom.llm.pieces import Vocabulary, decode, encode
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpora import documents, prose, table, with_clashing_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tfeed\r\n\r\r\rnull\x00",
    "<s> <unk> <0x41>",
    "ｆｕｌｌ ﬁ é 😀🫠 中文字符 русский العربية",
    "x" * 511,
    "a" * 50_000,
    prose(1, 300_000),
    *(f"a{' ' * size}b{'=' * size}{'.' * size}" for size in range(70)),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_vocabulary(spark)


def make_texts_from_pieces(vocabulary, n_texts):
    """Concatenate random vocabulary pieces to exercise competing merges across piece boundaries."""
    rng = random.Random(0)
    pieces = [piece.replace("▁", " ") for piece, _, _ in vocabulary.pieces]
    return [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, len(pieces)])], k=20))
        for _ in range(n_texts)
    ]


def assert_matches_library(spark, vocabulary, texts, **options):
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    encoded_df = encode(docs_df, vocabulary, **options).withColumn(
        "decoded", decode("token_ids", vocabulary)
    )
    rows = sorted(collect_rows(encoded_df), key=lambda row: row["doc_id"])
    expected = SentencePieceProcessor(model_proto=vocabulary.model).encode(texts)
    assert [
        text
        for text, row, ids in zip(texts, rows, expected, strict=True)
        if row["token_ids"] != ids
    ] == []
    assert [text for text, row in zip(texts, rows) if row["decoded"] != text] == []


def test_sample_matches_sentencepiece_and_round_trips(spark, sample_dir, vocabulary):
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    rows = collect_rows(queries.sentencepiece_round_trip(spark, sample_dir))
    expected = {
        row["doc_id"]: processor.encode(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    assert len(rows) == len(expected) and all(
        row["token_ids"] == expected[row["doc_id"]] for row in rows
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_edge_cases_and_competing_merges_match_sentencepiece(spark, vocabulary):
    assert_matches_library(
        spark,
        vocabulary,
        EDGE_CASE_TEXTS + make_texts_from_pieces(vocabulary, 3000),
        block_bytes=1,
    )


def test_unigram_model_selects_most_likely_segmentation(spark, vocabulary):
    # Synthetic scores are multiples of 1/8 so their sums are identical in single and double precision.
    proto = ModelProto.FromString(vocabulary.model)
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(8, 100) / 8
    unigram_vocabulary = Vocabulary.parse(proto.SerializeToString())
    assert_matches_library(
        spark,
        unigram_vocabulary,
        EDGE_CASE_TEXTS[:7] + make_texts_from_pieces(vocabulary, 300),
    )


def test_handles_nulls_and_duplicate_rows(spark, vocabulary):
    rows = [(1, None), (None, "a"), (2, "the"), (2, "the"), (2, "")]
    actual = [
        tuple(row.values())
        for row in collect_rows(
            encode(documents(spark, rows, partitions=5), vocabulary)
        )
    ]
    assert sorted(actual, key=str) == sorted(
        [(1, None), (None, [264]), (2, [272]), (2, [272]), (2, [])], key=str
    )


def test_verify_flags_round_trip_failure_for_literal_whitespace_marker(
    spark, vocabulary
):
    encoded_df = encode(
        documents(spark, enumerate(["a▁b", " a b", "", None])), vocabulary, verify=True
    )
    assert [
        row["doc_id"] for row in collect_rows(encoded_df) if not row["round_trip"]
    ] == [0]


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    ids_df = table(
        spark,
        [([1, 272, 2],), ([272, None, -4, 10**6],), ([3 + 0xFF],), (None,), ([],)],
        "ids array<long>",
    )
    decoded = collect_rows(ids_df.select(decode("ids", vocabulary).alias("text")))
    assert [row["text"] for row in decoded] == ["the", "the", "�", None, ""]


def test_handles_empty_input_and_rejects_unsupported_model_type(spark, vocabulary):
    assert collect_rows(encode(documents(spark, []), vocabulary)) == []
    proto = ModelProto.FromString(vocabulary.model)
    proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError):
        Vocabulary.parse(proto.SerializeToString())
