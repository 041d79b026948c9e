"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages but the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm import line_dedup, mixing, pieces, quality, simhash
from paperloom.llm.queries import TRAINING_MIX, load_vocabulary, read_table
from paperloom.operators.skew import repartition_small_scan
from paperloom.sources.storage import new_scratch_path, save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible texts. Null and empty texts count as short; duplicates are kept."""
    return quality.filter_by_quality(repartition_small_scan(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update ``n_chars`` where the text changed.

    No rows are dropped, even if their text ends up empty. Null texts stay null.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = line_dedup.drop_common_lines(
        docs.select("doc_id", "text", row_without_text), min_documents=10
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each row 0, 1 or 2 times. Null is treated as a separate source."""
    return mixing.mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``token_ids`` (null for null text) and ``n_tokens``. Duplicates are kept."""
    encoded = pieces.encode(
        repartition_small_scan(docs), load_vocabulary(spark), carry=["doc_id", "source"]
    )
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes Parquet under ``out_dir`` for the next to read."""
    out_dir = out_dir or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs
