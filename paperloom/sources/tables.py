"""The standard input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from paperloom.settings import STREAM_BATCH_BYTES

_VECTORS = "embedding array<float>, token_vectors array<array<float>>"

SCHEMAS = {
    # Raw harvested metadata: one row each time a paper version is received.
    "paper_entries": """entry_id string, title string, authors array<struct<name:string>>, summary string,
        primary_category string, categories array<string>, published timestamp, updated timestamp,
        pdf_url string, harvested_at timestamp""",
    # Raw, unparsed responses from the metadata service.
    "feed_pages": "page_id bigint, harvest_id bigint, start_index int, fetched_at timestamp, body string",
    # Lines from a file of requested paper IDs.
    "id_lines": "line_no bigint, line string",
    # Document host responses, one row per download attempt.
    "fetch_responses": "pdf_url string, attempt int, http_status int, fault string, body binary",
    # A cache folder, one row per file.
    "cache_files": "file_path string, content binary, modified_at timestamp",
    # Page text from an external extractor.
    "page_texts": "paper_id string, page_no int, page_count int, text string, extracted_at timestamp",
    # The output of an external chunker.
    "chunker_pieces": """paper_id string, pieces array<struct<text:string, chunk:string, title:string,
        section_title:string, start_page:int, end_page:int>>""",
    # The chunks that search jobs index.
    "passages": f"""chunk_id string, paper_id string, chunk_no int, section_title string, text string,
        start_page int, end_page int, {_VECTORS}, stored_at timestamp""",
    # Manually curated evaluation queries, with optional filters.
    "eval_topics": f"query_id bigint, text string, category string, published_from timestamp, {_VECTORS}",
    # Logged queries and their hits from a lexical and a dense retriever.
    "search_queries": f"query_id bigint, text string, {_VECTORS}, asked_at timestamp",
    "retrieval_hits": "query_id bigint, retriever string, chunk_id string, score double, logged_at timestamp",
    # Relevance grades from 0 to 3.
    "judgments": "query_id bigint, chunk_id string, assessor string, grade int",
    # Long documents and benchmark questions about them.
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a streaming file source."""
    # By default Spark would ignore a file that is a week older than the newest one it has seen.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": STREAM_BATCH_BYTES.get(spark),
    }
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")
