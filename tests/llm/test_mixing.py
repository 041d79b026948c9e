import math
import re
from collections import Counter

import pytest

from paperloom.llm import queries
from paperloom.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import assert_same_rows, group_rows_by, collect_rows, read_table_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    with_clashing_columns,
    split_words,
)

ROWS = [(i, "w " * (1 + i % 37), "hot") for i in range(600)]
ROWS += [(1000 + i, "x\ty\n" * (i % 9), "Zéa"[i % 3]) for i in range(90)]
ROWS += [
    (2000, None, "void"),
    (2001, "", "void"),
    (2002, "a b c", None),
    (None, "d e", None),
    (None, "f g", None),
]
ROWS += [(3000, "same row", "a")] * 3 + [
    (3000, "other text", "a"),
    (3001, "long " * 2000, "a"),
]


def compute_capped_targets(sizes, weights, scale, max_repeats):
    """Allocate target sizes by weight, capping sources and redistributing the excess until none exceeds its limit."""
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights[source]
    }
    budget = scale * sum(sizes.values())
    while uncapped_sources:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        sources_over_cap = {
            source
            for source in uncapped_sources
            if targets[source] > max_repeats * sizes[source]
        }
        if not sources_over_cap:
            break
        targets |= {source: max_repeats * sizes[source] for source in sources_over_cap}
        budget -= sum(targets[source] for source in sources_over_cap)
        uncapped_sources -= sources_over_cap
    return targets


def assert_plan_matches_recipe(plan, recipe):
    rows_by_source = group_rows_by(plan, "source")
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(recipe.weights, dict):
        weights = {source: recipe.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = {
            source: recipe.weights[i % len(recipe.weights)]
            for i, source in enumerate(sorted_sources)
        }
    targets = compute_capped_targets(sizes, weights, recipe.scale, recipe.max_repeats)
    for source, rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source] if sizes[source] else 0
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert {row["copies"] for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row["copies"] for row in rows) - sampling_rate * len(rows)) < 1
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - targets[source]) <= max(row["size"] for row in rows)


def test_sample_mix_meets_target_sizes(spark, sample_dir):
    plan = collect_rows(queries.mix_sources(spark, sample_dir))
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in plan) == sorted(sizes.items())
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 2 * row["size"] for row in plan
    )
    assert_plan_matches_recipe(plan, queries.TRAINING_MIX)


@pytest.mark.parametrize(
    "recipe",
    [
        queries.TRAINING_MIX,
        MixConfig({"hot": 1, None: 5, "Z": 0.01}, 0.4, 3.5, seed=7),
        MixConfig((1,), scale=9),
    ],
)
def test_handles_edge_case_rows(spark, recipe):
    plan = collect_rows(
        plan_mix(
            with_clashing_columns(documents(spark, ROWS)).selectExpr(
                "*", "'old' AS target"
            ),
            recipe,
        )
    )
    assert len(plan) == len(ROWS)
    assert all(row["size"] == len(split_words(row["text"])) for row in plan)
    assert_plan_matches_recipe(plan, recipe)
    assert_clashing_columns_preserved(plan)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(spark, ROWS)
    plan = collect_rows(plan_mix(docs_df, queries.TRAINING_MIX))
    mixed_df = mix_sources(
        documents(spark, ROWS[::-1]).repartition(5), queries.TRAINING_MIX
    )
    expected = [
        {name: row[name] for name in docs_df.columns}
        for row in plan
        for _ in range(row["copies"])
    ]
    assert_same_rows(collect_rows(mixed_df), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed_df))


def test_different_seeds_produce_different_samples(spark):
    docs_df = documents(spark, ROWS[:600])
    sample_a, sample_b = (
        collect_rows(mix_sources(docs_df, MixConfig((1,), 0.5, seed=seed)))
        for seed in (1, 2)
    )
    overlap = Counter(row["doc_id"] for row in sample_a) & Counter(
        row["doc_id"] for row in sample_b
    )
    assert len(sample_a) == len(sample_b) == 300 and 100 < len(overlap) < 200


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert collect_rows(mix_sources(documents(spark, []), queries.TRAINING_MIX)) == []
    with pytest.raises(ValueError):
        MixConfig((1, -1))
