"""Readers that adapt the standard tables to the schemas the operators expect."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.functions.ids import base_id
from paperloom.operators.metadata import current_entries, with_search_text
from paperloom.operators.skew import repartition_small_scan
from paperloom.sources.hosts import RecordedHost
from paperloom.sources.storage import materialize
from paperloom.sources.tables import read_table


def read_with_document_id(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a passage-level table, renaming ``chunk_id`` to the document ``id``."""
    return read_table(spark, data_dir, table_name).withColumnRenamed("chunk_id", "id")


def load_recorded_host(spark: SparkSession, data_dir: str) -> RecordedHost:
    return RecordedHost(read_table(spark, data_dir, "fetch_responses"))


def read_passage_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_with_document_id(spark, data_dir, "passages").select("id", "text"), "id"
    )


def read_passage_paper_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_document_id(spark, data_dir, "passages").select(
        "id", base_id("paper_id").alias("base_id")
    )


def load_current_papers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load ``columns`` of the current entries as documents, materialized for jobs that read them repeatedly."""
    papers = with_search_text(
        current_entries(read_table(spark, data_dir, "paper_entries"))
    )
    return repartition_small_scan(materialize(papers.select(*columns)), columns[0])
