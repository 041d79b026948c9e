import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paperloom.llm import queries
from paperloom.llm.toxicity import (
    ToxicityTrainingConfig,
    distribute_round_robin,
    train_toxicity,
)
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpora import documents, prose, with_clashing_columns

# Invented words used as placeholders for real insults.
INSULTS = ["grobnik", "grobniks", "zarquat", "flenth"]


def abusive(seed):
    return f"{prose(seed, 60)} {INSULTS[seed % 4]}! {prose(-seed - 0.5, 60)}, {INSULTS[seed // 4 % 4].title()}"


def score_texts(spark, model, texts):
    scored_df = with_clashing_columns(documents(spark, enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, large_dir))
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 9 * false_negatives
        and true_positives >= 9 * false_positives
        and true_positives > 100
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = read_table_rows(sample_dir, "labels")
    for row in labels:
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2:
            row["toxic"] = 1 - row["toxic"]
    pq.write_table(
        pa.Table.from_pylist([*labels, {"doc_id": -1, "toxic": None}]),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert_same_rows(
        *(
            collect_rows(queries.toxicity_scores(spark, data_dir))
            for data_dir in (sample_dir, str(tmp_path))
        )
    )


def test_trains_without_negative_labels_and_scores_edge_case_texts(spark):
    corpus = [
        abusive(seed) if seed < 120 else prose(seed, 120) for seed in range(800)
    ] + [None, "", "", "?!"]
    positive_df = documents(
        spark, [(None, text) for text in [*corpus[:50], corpus[0], None]]
    )
    unlabeled_df = with_clashing_columns(documents(spark, enumerate(corpus)))
    model = train_toxicity(
        positive_df,
        unlabeled_df,
        0.15,
        ToxicityTrainingConfig(max_examples=45, shard_texts=300),
    )
    long_toxic_text = f"{prose(1000, 200_000)} {' '.join(INSULTS * 4)}"
    toxic_scores = score_texts(
        spark,
        model,
        [*map(abusive, range(2000, 2020)), long_toxic_text, "«ZARQUAT», “flenth”"],
    )
    clean_scores = score_texts(
        spark,
        model,
        [*(prose(seed, 120) for seed in range(3000, 3020)), None, "", " \n", "😀"],
    )
    assert min(toxic_scores) >= 0.3 > max(clean_scores)


def test_scores_are_independent_of_row_order_and_partitioning(spark):
    corpus = [
        abusive(seed) if seed < 60 else prose(seed, 120) for seed in range(400)
    ] + [prose(500, 120)] * 200
    positive_df = documents(spark, enumerate(corpus[:30]))
    eval_texts = [abusive(2000), f"{prose(3000, 300)} flenth", ""]
    unlabeled_dfs = [
        documents(spark, enumerate(corpus), 1),
        documents(spark, enumerate(corpus[::-1])).repartition(7),
    ]
    model_a, model_b = (
        train_toxicity(positive_df, df, 0.1, ToxicityTrainingConfig(shard_texts=150))
        for df in unlabeled_dfs
    )
    assert score_texts(spark, model_a, eval_texts) == pytest.approx(
        score_texts(spark, model_b, eval_texts), abs=1e-9
    )


def test_hot_key_is_distributed_evenly_across_shards(spark):
    sharded_rows = collect_rows(
        distribute_round_robin(
            spark.range(1102).selectExpr("least(id, 100) AS value"), 4
        )
    )
    hot_key_counts = {
        row["shard"]: row["copies"] for row in sharded_rows if row["value"] == 100
    }
    assert sorted(hot_key_counts) == [0, 1, 2, 3] and sorted(
        hot_key_counts.values()
    ) == [250, 250, 251, 251]
    assert sorted(
        (row["value"], row["copies"]) for row in sharded_rows if row["value"] < 100
    ) == [(n, 1) for n in range(100)]


@pytest.mark.parametrize(
    "confirmed, unlabelled",
    [([], ["a"]), (["a b", "a c"], []), ([], []), ([None], [None])],
)
def test_scores_fall_back_to_prior_with_insufficient_training_data(
    spark, confirmed, unlabelled
):
    model = train_toxicity(
        documents(spark, enumerate(confirmed)),
        documents(spark, enumerate(unlabelled)),
        0.2,
    )
    assert score_texts(spark, model, ["a", None]) == pytest.approx([0.2, 0.2])
    assert score_texts(spark, model, []) == []
