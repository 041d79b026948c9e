import re
import sys
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperloom.functions import ids, text, times, vectors
from paperloom.functions.scores import top_k_indices, to_millionths, to_millionths_array
from paperloom.models.encoders import HashingEncoder


def apply(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_whitespace_handling_matches_python(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    assert apply(spark, text.is_blank("x"), characters) == [
        character.isspace() for character in characters
    ]
    spaces = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    samples = ["", spaces, f"{spaces}a{spaces}b{spaces}", "a" + " " * 200_000 + "b\n"]
    assert apply(spark, text.strip("x"), samples) == [
        sample.strip() for sample in samples
    ]
    assert apply(spark, text.is_blank("x"), [None, ""]) == [True, True]


def test_spark_tokenization_matches_python(spark):
    samples = [
        None,
        "",
        "a_b it's",
        "ÉTÉ e\u0301te\u0301",
        "x² ½ Ⅷ",
        "ΟΔΟΣ İstanbul",
        "森波語🙂𝒩",
        "Straße ǅ",
    ]
    assert [set(terms) for terms in apply(spark, text.terms("x"), samples)] == list(
        map(text.term_set, samples)
    )


def test_sentence_splitting_preserves_all_characters(spark):
    samples = ["One. Two!  Three\n\nFour", ". . \n", "a.b", "𝒩" * 9 + "\r\n"]
    expected_sentences = [
        re.findall(r"(?s).+?(?:[.!?] +|\n+|\Z)", sample) for sample in samples
    ]
    assert apply(spark, text.sentences("x"), samples) == expected_sentences
    expected_segments = [
        [
            sentence[i : i + 4]
            for sentence in sentences
            for i in range(0, len(sentence), 4)
        ]
        for sentences in expected_sentences
    ]
    assert apply(spark, text.sentences("x", 4), samples) == expected_segments


def test_format_byte_size_rounds_half_to_even(spark):
    sizes = {
        None: None,
        0: "0.0B",
        1023: "1023.0B",
        1024: "1.0KB",
        1280: "1.2KB",
        1792: "1.8KB",
    }
    sizes |= {2**20 - 1: "1024.0KB", 3 * 2**30: "3.0GB", 2**51: "2048.0TB"}
    assert apply(spark, text.format_byte_size(F.col("x")), sizes, "bigint") == list(
        sizes.values()
    )


def test_identifiers(spark):
    assert apply(
        spark, ids.paper_id_from_entry_id("x"), ["http://h/abs/nav/abs/1v2"]
    ) == ["nav/abs/1v2"]
    assert apply(
        spark, F.struct(ids.base_id("x"), ids.version("x")), ["nav1/v2v10"]
    ) == [("nav1/v2", 10)]
    assert apply(spark, ids.file_stem("x"), ["cs/01 é/2v1"]) == ["cs_01_2v1"]
    assert apply(spark, ids.chunk_id(F.lit("p"), "x"), [0, 12345], "int") == [
        "p::chunk_0000",
        "p::chunk_12345",
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = {
        "2024-01-01T00:30:00+01:00": datetime(2023, 12, 31, 23, 30),
        "2024-01-01T10:00Z": datetime(2024, 1, 1, 10),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
    }
    assert apply(spark, times.parse_iso_timestamp("x"), timestamps) == list(
        timestamps.values()
    )
    assert (
        apply(
            spark,
            times.parse_iso_timestamp("x"),
            ["2024-01-01", "2024-01-01T10:00:00", "now", None],
        )
        == [None] * 4
    )
    dates = apply(spark, times.utc_date(times.parse_iso_timestamp("x")), timestamps)
    assert dates == [date(2023, 12, 31), date(2024, 1, 1), date(1969, 12, 31)]


def test_vector_expressions(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        *([1.0, float(x)] for x in ("nan", "inf", "-inf")),
    ]
    is_valid = apply(
        spark,
        vectors.is_valid_vector("x", 2),
        [[-1.0, 0.0], *invalid_vectors],
        "array<float>",
    )
    assert is_valid == [True] + [False] * len(invalid_vectors)
    assert apply(
        spark, vectors.l2_normalize("x"), [[3.0, 4.0], [0.0, 0.0]], "array<float>"
    ) == [[0.6, 0.8], [0.0, 0.0]]
    assert apply(
        spark, vectors.cosine("x", "x"), [[3e38, 3e38], [0.0, 0.0]], "array<float>"
    ) == [pytest.approx(1), 0]


def test_spark_rounding_matches_numpy(spark):
    scores = [1 / 128, -1 / 128, 0.1234564, 0.0, 1e-9]
    assert apply(spark, to_millionths("x"), scores, "double") == [
        7813,
        -7813,
        123456,
        0,
        0,
    ]
    assert to_millionths_array(np.array(scores)).tolist() == [7813, -7813, 123456, 0, 0]


@given(
    st.lists(
        st.sampled_from([-np.inf, -1.0, 0.5, 0.5000001, 0.4999996, 0.5000006, 2.0]),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 6),
    st.integers(0, 3),
)
def test_top_k_indices_match_full_sort(scores, k, group_size):
    groups = np.arange(len(scores)) // max(group_size, 1) + 1
    best_by_group = {}
    for column in sorted(
        np.flatnonzero(np.isfinite(scores)),
        key=lambda column: -round(scores[column], 6),
    ):
        best_by_group.setdefault(groups[column], column)
    _, columns = top_k_indices(
        np.array([scores, scores]), k, groups if group_size else None
    )
    assert columns.tolist() == list(best_by_group.values())[:k] * 2


def test_hashing_encoder():
    embeddings = HashingEncoder().encode(["Cats purr, cats! ÉTÉ", "", "?"])
    assert {int(i): embeddings[0, i] for i in np.flatnonzero(embeddings[0])} == {
        32: 1,
        56: -1,
        30: -1,
    }
    assert not embeddings[1:].any() and not HashingEncoder().encode([""]).any()
