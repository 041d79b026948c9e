"""Parsing of XML feed pages returned by a metadata service."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import null_if_empty, strip
from paperloom.functions.times import parse_iso_timestamp

ENTRY_FIELDS = (
    "entry_id",
    "title",
    "summary",
    "authors",
    "primary_category",
    "categories",
    "published",
    "updated",
    "pdf_url",
)

# Whitespace, comments and processing instructions, which XML allows before and after the root element.
_MISC = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_PROLOG = rf"(?s)\A\uFEFF?(?>(?:<\?xml\s.*?\?>)?){_MISC}(?:<!DOCTYPE[^>\[]*+(?>(?:\[.*?\])?)\s*>{_MISC})?"
_FEED_START_PATTERN = rf"{_PROLOG}<feed[\s/>]"
_FEED_END_PATTERN = rf"(?s)<(?:/feed\s*|feed(?:\s[^<]*)?/)>{_MISC}\z"


@dataclass(frozen=True)
class FeedFormat:
    """Service-specific feed settings: the entry ID prefix and the tags of two extension elements."""

    id_prefix: str = "http://papers.example/abs/"
    total_tag: str = "x:totalResults"
    primary_category_tag: str = "x:primary_category"

    @property
    def schema(self) -> str:
        """The declared schema of a ``feed`` element. Attributes start with an underscore."""
        return f"""struct<
            `{self.total_tag}`: array<string>,
            entry: array<struct<
                id: string, updated: string, published: string, title: string, summary: string,
                author: array<struct<name: array<string>>>,
                category: array<struct<_term: string>>,
                `{self.primary_category_tag}`: struct<_term: string>,
                link: array<struct<_title: string, _href: string>>>>>"""


def parse_pages(pages: DataFrame, feed_format: FeedFormat = FeedFormat()) -> DataFrame:
    """Parse each page's ``body`` into one row per ``entry`` element, or a single row if it has none.

    Preserves the page's other columns and adds:

    sound: whether the page is well-formed XML with root ``feed``. Invalid pages yield no entries.
    total_results: the total result count of the harvest, as reported by the page.
    entry_no: the entry's 1-based position on the page.
    ENTRY_FIELDS: decoded and trimmed; null if missing or empty.
    reason: the rejection reason for the page or entry; null if valid.

    Parsing is expensive, so materialize the result before deriving multiple DataFrames from it.
    """
    passthrough_cols = [name for name in pages.columns if name != "body"]
    # from_xml stops at the end of the root element. Wrapping the body forces it to validate all of it.
    wrapped_xml = F.concat(
        F.lit("<page>"), F.regexp_replace("body", _PROLOG, ""), F.lit("<end/></page>")
    )
    parsed_page = F.from_xml(
        wrapped_xml,
        f"feed array<{feed_format.schema}>, end string",
        {"ignoreSurroundingSpaces": "false"},
    )
    page_error = (
        F.when(F.expr("body IS NULL OR body = ''"), "no_body")
        .when(~F.col("body").rlike(_FEED_START_PATTERN), "not_a_feed")
        .when(F.expr("page.end IS NULL OR NOT size(page.feed) <=> 1"), "malformed_xml")
        .when(~F.col("body").rlike(_FEED_END_PATTERN), "malformed_xml")
    )
    feeds = (
        pages.withColumn("page", parsed_page)
        .withColumn("page_problem", page_error)
        .selectExpr(
            *passthrough_cols,
            "page_problem",
            "if(page_problem IS NULL, get(page.feed, 0), NULL) AS feed",
        )
        .withColumn(
            "total_results",
            F.array_max(
                F.transform(f"feed.`{feed_format.total_tag}`", _parse_non_negative_int)
            ),
        )
    )
    entries = feeds.select(
        *passthrough_cols,
        "page_problem",
        "total_results",
        F.posexplode_outer("feed.entry").alias("position", "entry"),
    ).withColumns(_build_entry_columns(feed_format))
    has_valid_id = F.regexp_like(
        "entry_id", F.lit(rf"\A\Q{feed_format.id_prefix}\E.+v[0-9]+\z")
    )
    reject_reason = (
        F.when(F.isnull("position"), F.col("page_problem"))
        .when(~F.coalesce(has_valid_id, F.lit(False)), "bad_id")
        .when(F.isnull("updated"), "bad_updated")
    )
    return entries.withColumn("reason", reject_reason).selectExpr(
        *passthrough_cols,
        "page_problem IS NULL AS sound",
        "total_results",
        "position + 1 AS entry_no",
        *ENTRY_FIELDS,
        "reason",
    )


def is_valid_entry() -> Column:
    """Return a predicate matching ``parse_pages`` entries with a valid ID and ``updated`` timestamp."""
    return F.expr("entry_no IS NOT NULL AND reason IS NULL")


def filter_valid_entries(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_valid_entry()).drop("sound", "total_results", "reason")


def rejects(parsed: DataFrame) -> DataFrame:
    """Return invalid pages and entries with their rejection reasons. ``entry_no`` is null for pages."""
    return parsed.filter("reason IS NOT NULL").select(
        "page_id", "entry_no", "entry_id", "reason"
    )


def to_paper_entries(entries: DataFrame) -> DataFrame:
    """Add or convert the columns that valid feed entries need for the ``paper_entries`` schema."""
    authors = F.expr("transform(authors, name -> named_struct('name', name))")
    return entries.withColumns(
        {"authors": authors, "harvested_at": F.col("fetched_at")}
    )


def _clean_string(text: Column | str) -> Column:
    return null_if_empty(strip(text))


def _clean_string_array(texts: Column | str) -> Column:
    return F.coalesce(
        F.filter(F.transform(texts, strip), lambda text: text != ""), F.array()
    )


def _parse_non_negative_int(text: Column) -> Column:
    return F.regexp_extract(strip(text), r"\A[0-9]+\z", 0).try_cast("bigint")


def _build_entry_columns(feed_format: FeedFormat) -> dict[str, Column]:
    return {
        "entry_id": _clean_string("entry.id"),
        "title": _clean_string("entry.title"),
        "summary": _clean_string("entry.summary"),
        "authors": _clean_string_array(F.flatten(F.array_compact("entry.author.name"))),
        "primary_category": _clean_string(
            f"entry.`{feed_format.primary_category_tag}`._term"
        ),
        "categories": _clean_string_array("entry.category._term"),
        "published": parse_iso_timestamp(strip("entry.published")),
        "updated": parse_iso_timestamp(strip("entry.updated")),
        "pdf_url": _clean_string(
            F.expr("get(filter(entry.link, link -> link._title = 'pdf'), 0)._href")
        ),
    }
