"""Predefined queries that run each operator on a full standard table with production settings.

Each takes a SparkSession and the directory containing ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm import (
    embedding_dedup,
    html_extraction,
    line_dedup,
    mixing,
    pieces,
    quality,
    simhash,
    substring_dedup,
    toxicity,
)
from paperloom.llm.columns import word_count, words
from paperloom.operators.skew import repartition_small_scan
from paperloom.sources.storage import materialize

# Source weights cycle through 3, 1 and 2. The total budget is 1.5x the corpus, with at most two epochs per source.
TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), scale=1.5, max_repeats=2)

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    spark: SparkSession, model_path: str | None = None
) -> pieces.Vocabulary:
    """Load the model at ``model_path``, defaulting to ``PIECE_MODEL`` in the local directory ``$TOKENIZER_DIR``."""
    path = (
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{PIECE_MODEL}"
    )
    return pieces.Vocabulary.load(spark, path)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(sizes, TRAINING_MIX, F.col("size"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 50 or more words that appear in an earlier document."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    cleaned = substring_dedup.drop_repeated_passages(
        documents, min_words=50
    ).withColumn("words", words("text"))
    return cleaned.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "words"), 256).alias("kept_sha256"),
        "removed_spans",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of embeddings connected by a cosine similarity of at least 0.9."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate groups using SimHash with four-word shingles and a maximum Hamming distance of 4."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups = simhash.find_simhash_duplicates(documents, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in ten or more documents."""
    cleaned = line_dedup.drop_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and compression ratios, and whether it passes the quality rules."""
    evaluated = quality.evaluate_quality(
        repartition_small_scan(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    ratio_columns = ["ratio", "repetitive_share", "incompressible_share"]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", *ratio_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for evaluation.

    In the training split, toxic labels supply the positive examples; non-toxic labels only help estimate the prior.
    """
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    positive_labels = (
        train_labels.filter("toxic = 1")
        .orderBy(F.xxhash64("doc_id"))
        .limit(toxicity.ToxicityTrainingConfig.max_examples)
    )
    positives = documents.join(F.broadcast(positive_labels), "doc_id", "left_semi")
    model = toxicity.train_toxicity(
        positives, documents, prior=train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether its token ids decode to the original text."""
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded = pieces.encode(documents, load_vocabulary(spark, model_path), verify=True)
    return encoded.selectExpr(
        "*", "bigint(coalesce(array_size(token_ids), 0)) AS n_tokens"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    texts = html_extraction.extract_main_text(
        pages, html_extraction.default_extractor(spark)
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
