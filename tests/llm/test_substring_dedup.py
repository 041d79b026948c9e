import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperloom.llm import queries
from paperloom.llm.fm_index import FMIndex
from paperloom.llm.substring_dedup import drop_repeated_passages
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
    split_words,
)

TEXTS = st.lists(
    st.tuples(st.binary(min_size=1, max_size=25), st.integers(0, 3)),
    min_size=1,
    max_size=6,
)


def brute_force_dedup(rows, window):
    """Yield each row's words, excluding those covered by an n-gram that also occurs in a row with a lower doc_id."""
    ngrams_by_row = [
        list(zip(*(split_words(text)[offset:] for offset in range(window))))
        for _, text in rows
    ]
    min_id_by_ngram = {}
    for (doc_id, _), ngrams in zip(rows, ngrams_by_row):
        for ngram in ngrams if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for (doc_id, text), ngrams in zip(rows, ngrams_by_row):
        starts = [
            start
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, window, **options):
    cleaned = collect_rows(
        drop_repeated_passages(
            with_clashing_columns(documents(spark, rows)), window, **options
        )
    )
    actual = [
        {"id": row["doc_id"], "words": split_words(row["text"]), "n": row["n_removed"]}
        for row in cleaned
    ]
    expected = [
        {"id": doc_id, "words": words, "n": len(split_words(text)) - len(words)}
        for (doc_id, text), words in zip(rows, brute_force_dedup(rows, window))
    ]
    assert_same_rows(actual, expected)
    assert_clashing_columns_preserved(cleaned)
    assert any(row["n"] for row in expected)


@settings(max_examples=200, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 5), st.integers(1, 4))
def test_matching_statistics(indexed_texts, query_texts, alphabet_size, min_length):
    indexed_texts, query_texts = (
        [
            (bytes(1 + byte % alphabet_size for byte in text), rank)
            for text, rank in texts
        ]
        for texts in (indexed_texts, query_texts)
    )

    def to_arrays(texts):
        symbols = np.array([byte for text, _ in texts for byte in text])
        return (
            symbols,
            np.array([len(text) for text, _ in texts]),
            np.array([rank for _, rank in texts]),
        )

    def get_longest_match_length(suffix, rank):
        earlier_texts = [
            text for text, indexed_rank in indexed_texts if indexed_rank < rank
        ]
        match_lengths = [
            n
            for n in range(min_length, len(suffix) + 1)
            if any(suffix[:n] in text for text in earlier_texts)
        ]
        return max(match_lengths, default=0)

    lengths = FMIndex(*to_arrays(indexed_texts), alphabet_size + 1).matching_statistics(
        *to_arrays(query_texts), min_length
    )
    assert lengths.tolist() == [
        get_longest_match_length(text[i:], rank)
        for text, rank in query_texts
        for i in range(len(text))
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(split_words(text)),
            "n_removed": len(split_words(text)) - len(words),
            "kept_sha256": hashlib.sha256(" ".join(words).encode()).hexdigest(),
        }
        for (doc_id, text), words in zip(rows, brute_force_dedup(rows, 50))
    ]
    assert_same_rows(
        collect_rows(
            queries.substring_dedup_report(spark, sample_dir).drop("removed_spans")
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    window_text = prose(1, 50)
    short_text = prose(2, 49)
    long_text = prose(3, 40_000)
    rows = [
        (1, f"x {window_text} y {short_text} z"),
        (2, f"p {window_text.replace(' ', chr(10))} q {short_text} r"),
        (3, window_text.upper()),
    ]
    rows += [
        (4, None),
        (5, ""),
        (6, "one"),
        (-7, long_text),
        (8, f"é {long_text} ü"),
        (9, "la " * 400),
        (10, "la " * 60),
    ]
    rows += [(11, prose(4, 70))] * 2 + [
        (None, prose(4, 70)),
        (None, prose(5, 70)),
        (12, f"{prose(5, 70)} " * 2),
    ]
    assert_matches_brute_force(
        spark, rows + [(13, window_text)] * 2 + [(13, short_text)], 50
    )


@pytest.mark.parametrize("window", [1, 9])
def test_random_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(80))))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, rows, window, shard_words=4000)


def test_deduplicates_common_passage_across_shards(spark):
    passage = prose(0, 55)
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {passage} {prose(-doc_id - 0.5, 40)}")
        for doc_id in range(1, 200)
    ]
    assert_matches_brute_force(spark, rows, 50, shard_words=20_000)


def test_heavily_duplicated_row_does_not_cause_join_explosion(spark):
    passage = prose(0, 60)
    duplicates_df = spark.range(20_000).selectExpr(
        "2L AS doc_id", f"'{passage} end' AS text"
    )
    cleaned_df = drop_repeated_passages(
        duplicates_df.union(documents(spark, [(1, passage)]).select("doc_id", "text"))
    )
    row_counts = cleaned_df.groupBy("doc_id", "text", "n_removed").count().collect()
    assert sorted(row_counts) == [(1, passage, 0, 1), (2, "end", 60, 20_000)]


def test_preserves_whitespace_outside_removed_passages(spark):
    rows = [(1, "a b c"), (2, "\tx  y\na\tb c\n z\n\nw a b c"), (3, None)]
    cleaned = sorted(
        collect_rows(drop_repeated_passages(documents(spark, rows), 3)),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in cleaned] == ["a b c", "\tx  y\nz\n\nw ", None]
    assert [row["removed_spans"] for row in cleaned] == [
        [],
        [{"start": 2, "stop": 5}, {"start": 7, "stop": 10}],
        [],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert [
        row["n_removed"]
        for row in collect_rows(drop_repeated_passages(documents(spark, rows)))
    ] == [0] * len(rows)
