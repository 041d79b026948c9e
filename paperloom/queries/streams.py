"""Queries that read a table as a stream, process all available data, and return the stored result.

Rerunning with the same ``out_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from paperloom.plans.corpus import Tools
from paperloom.queries.inputs import load_recorded_host
from paperloom.sources.storage import new_scratch_path
from paperloom.sources.tables import read_table, stream_table
from paperloom.streaming.corpus import CorpusAppend, TextAssembly
from paperloom.streaming.metadata import FeedIngest, HarvestMonitor, PaperUpsert
from paperloom.streaming.search import HitMerge, PassageIndexing, TopicMonitor


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming feed pages, storing each distinct revision of a paper once."""
    job = FeedIngest(spark, out_dir or new_scratch_path(spark, "feed-stream"))
    job.catch_up(stream_table(spark, data_dir, "feed_pages"))
    return job.entries().selectExpr(
        "entry_id",
        "updated",
        "title",
        "published",
        "fetched_at AS first_fetched_at",
        "n_deliveries",
    )


def stream_upsert_papers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert harvested entries and return each paper's current metadata."""
    job = PaperUpsert(spark, out_dir or new_scratch_path(spark, "paper-stream"))
    job.catch_up(stream_table(spark, data_dir, "paper_entries"))
    return job.papers().select(
        "base_id",
        "paper_id",
        "title",
        "summary",
        "primary_category",
        "updated",
        "harvested_at",
    )


def stream_daily_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count harvested rows, distinct versions and late arrivals per day and category."""
    job = HarvestMonitor(spark, out_dir or new_scratch_path(spark, "harvest-stream"))
    entries = stream_table(spark, data_dir, "paper_entries")
    job.catch_up(
        entries.select("entry_id", "primary_category", "updated", "harvested_at")
    )
    return job.counts()


def stream_build_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append to a corpus as requested IDs arrive, and return each paper's processing outcome."""
    out_dir = out_dir or new_scratch_path(spark, "corpus-stream")
    entries = read_table(spark, data_dir, "paper_entries")
    components = Tools(load_recorded_host(spark, data_dir))
    job = CorpusAppend(f"{out_dir}/corpus", entries, components, f"{out_dir}/cache")
    job.catch_up(stream_table(spark, data_dir, "id_lines"))
    return job.outcomes().select(
        "paper_id", "outcome", "n_chars", "n_chunks", "chunk_chars"
    )


def stream_assemble_texts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the pages received for each paper, and assemble its text once all pages have arrived."""
    job = TextAssembly(spark, out_dir or new_scratch_path(spark, "text-stream"))
    job.catch_up(stream_table(spark, data_dir, "page_texts"))
    return job.texts()


def stream_index_passages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index passages incrementally and return the index's term statistics."""
    job = PassageIndexing(spark, out_dir or new_scratch_path(spark, "index-stream"))
    job.catch_up(
        stream_table(spark, data_dir, "passages").select(
            "chunk_id", "text", "stored_at"
        )
    )
    return job.index.terms().select(
        "term",
        "df",
        "total_tf",
        job.index.stats().idf().alias("idf"),
        "first_stored_at",
    )


def stream_topic_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten papers for each standing query as passages arrive."""
    job = TopicMonitor(
        out_dir or new_scratch_path(spark, "topic-stream"),
        read_table(spark, data_dir, "eval_topics"),
    )
    job.catch_up(
        stream_table(spark, data_dir, "passages").select(
            "chunk_id", "paper_id", "embedding"
        )
    )
    return job.matches().withColumnRenamed("id", "chunk_id")


def stream_merge_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the two retrievers' logged hits into candidates per query and day."""
    job = HitMerge(spark, out_dir or new_scratch_path(spark, "hit-stream"))
    job.catch_up(stream_table(spark, data_dir, "retrieval_hits"))
    return job.candidates()
