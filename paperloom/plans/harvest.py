"""Harvest metadata from a live service, by search query or by a list of IDs.

Each harvest writes three tables: ``feed_pages``, which includes an error row for each failed page
request; ``rejects``; and ``paper_entries``, which can be passed directly to a corpus build.
"""

from dataclasses import dataclass
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import decode_utf8
from paperloom.operators.documents import download
from paperloom.operators.metadata import get_latest_entries, parse_requests
from paperloom.operators.skew import repartition_small_scan
from paperloom.plans.cache import PaperCache
from paperloom.sources.feed import (
    ENTRY_FIELDS,
    FeedFormat,
    to_paper_entries,
    parse_pages,
    rejects,
    filter_valid_entries,
)
from paperloom.sources.hosts import Host, HttpHost, RetryPolicy
from paperloom.sources.storage import (
    Materializer,
    materialize,
    save,
    staging,
    run_concurrently,
)

# Row numbers are assigned within hash buckets of about this many IDs to avoid a single-partition window.
_IDS_PER_GROUP = 10_000


@dataclass(frozen=True)
class MetadataService:
    """An endpoint that returns feed pages. By default, requests are sent one at a time, 3 seconds apart."""

    url: str
    host: Host = HttpHost(RetryPolicy(backoff=3.0), connections=1)
    feed: FeedFormat = FeedFormat()
    page_size: int = 100
    ids_per_page: int = 25


def harvest_query(
    spark: SparkSession, service: MetadataService, query: str, limit: int, out_dir: str
) -> DataFrame:
    """Harvest the ``limit`` most recent entries matching a query. The first page provides the total result count."""
    query_string = urlencode(
        {"search_query": query, "sortBy": "submittedDate", "sortOrder": "descending"}
    )

    def build_page_requests(start: int, end: int) -> DataFrame:
        page_size = F.expr(f"least({service.page_size}, {limit} - id)")
        url = F.format_string(
            "%s&start=%d&max_results=%d",
            F.lit(f"{service.url}?{query_string}"),
            "id",
            page_size,
        )
        offsets = spark.range(start, max(start, end), service.page_size).withColumn(
            "page_url", url
        )
        return offsets.selectExpr(
            "id AS page_id", "0L AS harvest_id", "int(id) AS start_index", "page_url"
        )

    with staging(spark) as persist:
        first_page = _fetch_and_parse_pages(build_page_requests(0, 1), service, persist)
        total_results = first_page.parsed.agg(F.max("total_results")).first()[0]
        if total_results is None:
            raise RuntimeError(
                f"The service gave no usable first page: {first_page.pages.first()['message']}"
            )
        remaining_pages = _fetch_and_parse_pages(
            build_page_requests(service.page_size, min(total_results, limit)),
            service,
            persist,
        )
        return _store(first_page, remaining_pages, out_dir)


def harvest_ids(lines: DataFrame, service: MetadataService, out_dir: str) -> DataFrame:
    """Harvest the entries for the IDs in ``lines``, requesting them in batches of one page each.

    One malformed ID can make the service reject a whole batch, so the IDs of any batch that returns
    no valid entries are retried individually.
    """

    def build_page_requests(batches: DataFrame) -> DataFrame:
        query_string_expr = "concat('?id_list=', url_encode(array_join(ids, ',')), '&max_results=', size(ids))"
        return batches.withColumn(
            "page_url", F.concat(F.lit(service.url), F.expr(query_string_expr))
        ).selectExpr(
            "xxhash64(ids) AS page_id",
            "xxhash64(ids) AS harvest_id",
            "0 AS start_index",
            "page_url",
            "ids",
        )

    requests = parse_requests(lines).distinct()
    bucket_expr = f"pmod(xxhash64(request), {requests.count() // _IDS_PER_GROUP + 1})"
    batch_expr = f"(row_number() OVER (PARTITION BY id_group ORDER BY request) - 1) div {service.ids_per_page}"
    batches = (
        requests.selectExpr("request", f"{bucket_expr} AS id_group")
        .selectExpr("*", f"{batch_expr} AS batch")
        .groupBy("id_group", "batch")
        .agg(F.expr("sort_array(collect_list(request)) AS ids"))
    )
    with staging(lines.sparkSession) as persist:
        batch_results = _fetch_and_parse_pages(
            build_page_requests(batches), service, persist
        )
        failed_batches = batch_results.pages.filter("size(ids) > 1").join(
            filter_valid_entries(batch_results.parsed), "page_id", "left_anti"
        )
        retry_batches = failed_batches.selectExpr("explode(ids) AS request").selectExpr(
            "array(request) AS ids"
        )
        return _store(
            batch_results,
            _fetch_and_parse_pages(
                build_page_requests(retry_batches), service, persist
            ),
            out_dir,
        )


def harvest_documents(entries: DataFrame, host: Host, cache_dir: str) -> DataFrame:
    """Download the harvested papers that are not yet cached, and return the outcome of each download."""
    papers = materialize(
        get_latest_entries(entries).select("paper_id", "title", "pdf_url")
    )
    downloads = PaperCache(entries.sparkSession, cache_dir).download_missing(
        papers, host
    )
    return downloads.withColumn("n_bytes", F.expr("bigint(length(content))")).drop(
        "content"
    )


@dataclass(frozen=True)
class _FetchedPages:
    pages: DataFrame
    parsed: DataFrame


def _fetch_and_parse_pages(
    requests: DataFrame, service: MetadataService, persist: Materializer
) -> _FetchedPages:
    responses = download(requests, service.host, "page_url").withColumn(
        "body", decode_utf8("content")
    )
    pages = persist(
        responses.selectExpr(
            *requests.columns,
            "current_timestamp() AS fetched_at",
            "body",
            "error_class",
            "message",
        )
    )
    bodies = repartition_small_scan(
        pages.select("page_id", "fetched_at", "body"), "page_id"
    )
    return _FetchedPages(pages, persist(parse_pages(bodies, service.feed)))


def _store(
    first_fetch: _FetchedPages, second_fetch: _FetchedPages, out_dir: str
) -> DataFrame:
    parsed = first_fetch.parsed.union(second_fetch.parsed)
    entries = to_paper_entries(filter_valid_entries(parsed)).select(
        *ENTRY_FIELDS, "harvested_at"
    )
    saved_entries, _, _ = run_concurrently(
        parsed.sparkSession,
        lambda: save(entries, f"{out_dir}/paper_entries"),
        lambda: save(
            first_fetch.pages.union(second_fetch.pages), f"{out_dir}/feed_pages"
        ),
        lambda: save(rejects(parsed), f"{out_dir}/rejects"),
    )
    return saved_entries
