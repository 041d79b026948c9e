import random
from itertools import combinations

import pytest
import xxhash

from paperloom.llm import queries, simhash
from tests.helpers import assert_same_rows, configured, collect_rows, read_table_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    compute_component_ids,
    get_executed_plan,
    prose,
    table,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for doc_id, fingerprint, component_id in zip(
            doc_ids, fingerprints, compute_component_ids(doc_ids, edges)
        )
    ]


def make_edge_case_rows():
    base_text = prose(1, 300)
    rows = [(100 + i, f"{base_text} {prose(i, 1 + i % 9)}") for i in range(300)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE\t"),
        (6, "É a"),
        (7, "é a"),
        (8, "a b c d e"),
    ]
    rows += [
        (None, prose(2, 40)),
        (9, prose(2, 40)),
        (None, prose(3, 40)),
        (-5, prose(4, 30_000)),
    ]
    return (
        rows
        + [(10, prose(5, 40))] * 2
        + [(10, prose(5, 40).upper()), (10, prose(6, 40))]
    )


def test_sample_matches_brute_force(spark, sample_dir):
    expected = reference_components(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ]
    )
    assert_same_rows(
        collect_rows(queries.simhash_duplicates(spark, sample_dir).drop("kept")),
        expected,
    )
    assert len({row["component_id"] for row in expected}) < len(
        {row["fingerprint"] for row in expected}
    )


def test_handles_edge_case_rows_and_oversized_posting_lists(spark):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = reference_components(rows)
    components_df = simhash.find_simhash_duplicates(docs_df, list_rows=16)
    actual_df = components_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_dedup_keeps_one_row_per_component(spark):
    deduped = collect_rows(
        simhash.drop_near_duplicates(
            with_clashing_columns(documents(spark, make_edge_case_rows()[300:]))
        )
    )
    assert sorted(str(row["doc_id"]) for row in deduped) == sorted(
        map(str, [1, 4, 6, 7, 8, 9, None, -5, 10, 10])
    )
    assert_clashing_columns_preserved(deduped)


@pytest.mark.parametrize("n_lists", [200, 60_000, 10**7, 10**12])
def test_similar_fingerprints_share_a_posting_list_for_any_list_count(spark, n_lists):
    rng = random.Random(n_lists)
    base_fingerprint = rng.getrandbits(62)
    flip_masks = [
        sum(1 << 8 * i + rng.randrange(7) for i in byte_indices)
        for byte_indices in combinations(range(8), 4)
    ]
    nodes_df = table(
        spark, [(base_fingerprint ^ mask,) for mask in [0, *flip_masks]], "node long"
    )
    postings = collect_rows(
        nodes_df.withColumn("lists", simhash._posting_list_keys(n_lists, 4))
    )
    keys_by_node = {row["node"]: set(row["lists"]) for row in postings}
    assert all(keys_by_node[base_fingerprint] & keys for keys in keys_by_node.values())


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert collect_rows(simhash.drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError):
        simhash.find_simhash_duplicates(documents(spark, []), max_distance=8)


def test_texts_are_shuffled_once(spark):
    docs_df = documents(spark, [(i // 2, prose(i // 4, 60)) for i in range(8)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = simhash.drop_near_duplicates(docs_df)
        shuffles = [
            line
            for line in get_executed_plan(deduped_df).splitlines()
            if "Exchange" in line and "row_key" in line
        ]
        assert len(shuffles) == 2, "one of the documents and one of the kept keys"
        assert sorted(row["doc_id"] for row in collect_rows(deduped_df)) == [0, 2]
