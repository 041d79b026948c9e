import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from paperloom.operators.chunking import (
    SIZE_CHUNKER,
    Chunker,
    chunk_page_texts,
    chunk_texts,
    chunks_from_pieces,
)
from paperloom.sources.tables import SCHEMAS
from tests.helpers import AT_SCALE_CONF, assert_same_rows, configured, collect_rows


def collect_chunks(spark, text, chunker, page_lengths=None):
    texts_df = spark.createDataFrame(
        [(1, text, page_lengths)], "key int, text string, page_lengths array<int>"
    )
    return chunk_texts(texts_df, "key", "text", chunker).orderBy("chunk_no").collect()


def test_topic_change_starts_new_chunk(spark):
    text = "Cats purr. Cats nap.\nSpark joins. Spark sorts."
    chunks = collect_chunks(spark, text, Chunker(min_chars=0))
    assert [(chunk.start_char, chunk.end_char) for chunk in chunks] == [
        (0, 21),
        (21, 46),
    ]
    assert [chunk.text for chunk in collect_chunks(spark, text, Chunker())] == [text]


def test_supports_custom_encoder(spark):
    class LetterCaseEncoder:
        def encode(self, texts):
            return np.array(
                [[text.isupper(), text.islower()] for text in texts], np.float32
            )

    chunks = collect_chunks(
        spark,
        "one. two. THREE. FOUR. five",
        Chunker(LetterCaseEncoder(), window=1, threshold=0.5, min_chars=0),
    )
    assert [chunk.text for chunk in chunks] == ["one. two. ", "THREE. FOUR. ", "five"]


def test_missing_encoder_model_fails_job(spark):
    class MissingModelEncoder:
        def encode(self, texts):
            raise FileNotFoundError("no such model")

    with pytest.raises(PythonException, match="no such model"):
        collect_chunks(spark, "Some text.", Chunker(MissingModelEncoder()))


def test_encoder_error_on_single_text_is_propagated(spark):
    class OutOfMemoryEncoder:
        def encode(self, texts):
            if "Huge." in texts:
                raise MemoryError
            return np.ones((len(texts), 2))

    with pytest.raises(PythonException, match="MemoryError"):
        collect_chunks(spark, "Huge.", Chunker(OutOfMemoryEncoder()))


def test_long_text_is_chunked_without_truncation(spark):
    # There are no feature hash collisions between the words of the two topics.
    topic_texts = [
        "Cats purr and nap all day long. " * 7,
        "Spark joins or sorts its many tables. " * 7,
    ]
    chunks = collect_chunks(spark, "".join(topic_texts) * 1500, Chunker())
    assert [chunk.text for chunk in chunks] == topic_texts * 1500


def test_pages_are_one_indexed_and_include_trailing_newline(spark):
    pages = ["ab", "", "cd. ef", ""]
    chunks = collect_chunks(
        spark, "\n".join(pages), Chunker(None, target_chars=4), list(map(len, pages))
    )
    assert [(c.text, c.start_page, c.end_page) for c in chunks] == [
        ("ab\n\n", 1, 2),
        ("cd. ", 3, 3),
        ("ef\n", 3, 3),
    ]
    assert [
        (c.start_page, c.end_page) for c in collect_chunks(spark, "ab", SIZE_CHUNKER)
    ] == [(None, None)]


def test_splitting_paper_across_tasks_preserves_chunk_boundaries(spark):
    rng = random.Random(3)
    pages = [
        (
            f"p{paper_no}v1",
            page_no,
            9,
            "".join(rng.choices(["a", "bc", ".", " ", ". ", "\n"], k=rng.randrange(6))),
        )
        for paper_no in range(60)
        for page_no in rng.sample(range(1, 30), rng.randint(1, 20))
    ]
    page_texts_df = spark.createDataFrame(
        pages, "paper_id string, page_no int, page_count int, text string"
    ).selectExpr("*", "timestamp '2024-01-01' AS extracted_at")
    expected = collect_rows(chunk_page_texts(page_texts_df, target_chars=5))
    with configured(spark, AT_SCALE_CONF):
        assert_same_rows(
            collect_rows(chunk_page_texts(page_texts_df, target_chars=5)), expected
        )


def test_chunk_numbers_can_exceed_zero_padding_width(spark):
    pieces_df = spark.createDataFrame(
        [("pv1", [None] * 10_001)], SCHEMAS["chunker_pieces"]
    )
    chunks_by_id = {
        row["chunk_id"]: row for row in collect_rows(chunks_from_pieces(pieces_df))
    }
    assert len(chunks_by_id) == 10_001
    assert (
        chunks_by_id["pv1::chunk_10000"]["section_title"],
        chunks_by_id["pv1::chunk_10000"]["text"],
    ) == ("Chunk 10000", "")


@pytest.mark.parametrize(
    "piece", ["'words'", "named_struct('chunk', 'words', 'title', '')"]
)
def test_accepts_string_pieces_and_structs_with_missing_fields(spark, piece):
    chunks_df = chunks_from_pieces(
        spark.sql(f"SELECT 'pv1' AS paper_id, array({piece}) AS pieces")
    )
    assert chunks_df.collect() == [
        ("pv1", "pv1::chunk_0000", "Chunk 0", "words", None, None)
    ]
