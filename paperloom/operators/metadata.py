"""Filter, deduplicate, flatten and look up harvested entries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import ids
from paperloom.functions.text import strip
from paperloom.functions.times import utc_timestamp_literal
from paperloom.operators.ranking import first_per_group, top_k
from paperloom.operators.skew import HotKeys

DEFAULT_SOURCE = "preprints"

# Sort key for the revisions of a paper. Higher values are newer.
REVISION_COLUMNS = ("version", "updated", "harvested_at")

PAPER_COLUMNS = (
    "paper_id",
    "title",
    "authors",
    "abstract",
    "primary_category",
    "categories",
    "published",
    "updated",
    "pdf_url",
    "entry_id",
    "source",
)


def with_base_id_and_version(df: DataFrame) -> DataFrame:
    """Add the base_id and version columns, parsed from ``paper_id``."""
    return df.withColumns(
        {"base_id": ids.base_id("paper_id"), "version": ids.version("paper_id")}
    )


def with_paper_ids(entries: DataFrame) -> DataFrame:
    """Add the paper_id, base_id and version columns."""
    return with_base_id_and_version(
        entries.withColumn("paper_id", ids.paper_id_from_entry_id("entry_id"))
    )


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str] = REVISION_COLUMNS
) -> DataFrame:
    """Return the latest row per key. Nulls are not filled from older rows."""
    return first_per_group(df, [key], [F.desc(name) for name in order_by])


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each version of each paper."""
    return get_latest_per_key(with_paper_ids(entries), "paper_id")


def current_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for the highest version of each paper."""
    return get_latest_per_key(with_paper_ids(entries), "base_id")


def deduplicate_with_counts(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of the current entry per base_id, with distinct version and row counts, in one pass."""
    grouped = with_paper_ids(entries).groupBy("base_id")
    current = F.max_by(F.struct(*columns), F.struct(*REVISION_COLUMNS)).alias("current")
    n_versions = F.expr("bigint(size(collect_set(version))) AS n_versions")
    aggregated = grouped.agg(current, n_versions, F.expr("count(*) AS n_rows"))
    return aggregated.select("base_id", "current.*", "n_versions", "n_rows")


def filter_entries(
    entries: DataFrame,
    categories: Sequence[str] | None = None,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
) -> DataFrame:
    """Keep entries in any of ``categories`` published between ``start`` (inclusive) and ``end`` (exclusive)."""
    if categories is not None:
        category_array = F.array(*map(F.lit, categories)).cast("array<string>")
        entries = entries.filter(F.arrays_overlap("categories", category_array))
    if start is not None:
        entries = entries.filter(F.col("published") >= utc_timestamp_literal(start))
    if end is not None:
        entries = entries.filter(F.col("published") < utc_timestamp_literal(end))
    return entries


def _order_by_published_desc() -> list[Column]:
    return [F.desc_nulls_last("published"), F.asc("entry_id")]


def get_most_recent(entries: DataFrame, limit: int) -> DataFrame:
    """Return the most recently published entries. Materialise them before further steps, or Spark may sort all rows."""
    return entries.orderBy(*_order_by_published_desc()).limit(limit)


def get_most_recent_per_category(entries: DataFrame, limit: int) -> DataFrame:
    """Return the most recently published entries per ``category``, with a ``rank`` column."""
    exploded = entries.withColumn(
        "category", F.explode(F.array_distinct(F.array_compact("categories")))
    )
    return top_k(exploded, ["category"], _order_by_published_desc(), limit)


def to_papers(
    entries: DataFrame, source: str = DEFAULT_SOURCE, also: Sequence[str] = ()
) -> DataFrame:
    """Flatten entries to PAPER_COLUMNS and ``also``, concatenating authors and categories in order without nulls."""
    derived_columns = {
        "paper_id": ids.paper_id_from_entry_id("entry_id"),
        "authors": F.concat_ws(", ", "authors.name"),
        "abstract": F.col("summary"),
        "categories": F.concat_ws(", ", "categories"),
        "source": F.lit(source),
    }
    return entries.withColumns(derived_columns).select(*PAPER_COLUMNS, *also)


def with_search_text(entries: DataFrame) -> DataFrame:
    """Add the columns required for indexing: ``id`` and ``text`` (title plus abstract)."""
    return entries.selectExpr(
        "*",
        "paper_id AS id",
        "concat(coalesce(title, ''), ' ', coalesce(summary, '')) AS text",
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Return one ``request`` per non-blank line, preserving duplicates."""
    return lines.select(strip("line").alias("request")).filter("request != ''")


def resolve_requests(
    requests: DataFrame, entries: DataFrame, hot_keys: HotKeys = HotKeys("request")
) -> DataFrame:
    """Left join each request to the entry it identifies.

    A paper_id resolves to its latest entry and a base_id to its current entry; an unknown version does not
    fall back to another. Pass ``hot_keys`` unless the requests are distinct. Unrequested entries are
    filtered out first; if the requests are a small stored table, this happens during the scan.
    """
    keyed_entries = with_paper_ids(entries).selectExpr(
        "*", "posexplode(array(paper_id, base_id)) AS (_vagueness, request)"
    )
    candidates = keyed_entries.join(
        requests.select("request").distinct() if hot_keys else requests,
        "request",
        "left_semi",
    )
    resolved = first_per_group(
        candidates, ["request"], ["_vagueness", *map(F.desc, REVISION_COLUMNS)]
    ).drop("_vagueness")
    return hot_keys.join(requests, resolved, "left")
