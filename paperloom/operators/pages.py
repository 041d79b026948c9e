"""Assemble extracted pages into document texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.text import is_blank
from paperloom.operators.documents import join_pages
from paperloom.operators.skew import HotKeys
from paperloom.settings import BLOCK_PAGES

# Weight for skew detection: one page costs as much to process as this many ordinary rows.
_ROWS_PER_PAGE = 25


def find_long_papers(pages: DataFrame) -> HotKeys:
    return HotKeys.find(pages, "paper_id", weight=_ROWS_PER_PAGE)


def latest_pages(page_texts: DataFrame) -> DataFrame:
    """Deduplicate by paper and page, keeping the latest text (empty if null) and the highest ``page_count``."""
    return page_texts.groupBy("paper_id", "page_no").agg(
        F.expr("max(page_count) AS page_count"),
        F.expr("coalesce(max_by(text, extracted_at), '') AS text"),
        F.expr("max(extracted_at) AS extracted_at"),
    )


def assemble_pages(
    pages: DataFrame, group_keys: Sequence[str] = ("paper_id",)
) -> DataFrame:
    """Concatenate each paper's ``latest_pages`` in order with newlines. Missing pages are silently skipped.

    Returns raw_text, the reported page_count, and page_nos, page_lengths and page_starts in page order.
    The result is a single value per paper, and no intermediate aggregate is larger than that value.
    """
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregated = (
        pages.withColumn(
            "start", F.expr("sum(length(text) + 1)").over(preceding_window)
        )
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(page_no, int(coalesce(start, 0)) AS start, text))) AS pages"
            ),
            F.expr("max(page_count) AS page_count"),
        )
    )
    return join_pages(
        aggregated.selectExpr(
            *group_keys,
            "page_count",
            "pages.page_no AS page_nos",
            "pages.start AS page_starts",
            "pages.text AS pages",
        )
    )


def assemble_complete(pages: DataFrame) -> DataFrame:
    """Return each paper's n_expected and n_received page counts, and its raw_text (null if pages are missing)."""
    hot_keys = find_long_papers(pages)
    short_papers = _collect_then_count(hot_keys.cold_rows(pages))
    return (
        short_papers.unionByName(
            _count_then_collect(hot_keys.hot_rows(pages), hot_keys)
        )
        if hot_keys
        else short_papers
    )


def _collect_then_count(pages: DataFrame) -> DataFrame:
    aggregated = pages.groupBy("paper_id").agg(
        F.expr("max(page_count) AS n_expected"),
        F.expr("sort_array(collect_list(struct(page_no, text))) AS pages"),
    )
    in_range = aggregated.withColumn(
        "pages", F.expr("filter(pages, page -> page.page_no <= n_expected).text")
    )
    return in_range.selectExpr(
        "paper_id",
        "n_expected",
        "size(pages) AS n_received",
        r"if(size(pages) = n_expected, array_join(pages, '\n'), NULL) AS raw_text",
    )


def _count_then_collect(pages: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Check completeness first. This adds steps but avoids collecting the pages of incomplete long papers."""
    expected_counts = pages.groupBy("paper_id").agg(
        F.expr("max(page_count) AS n_expected")
    )
    counts = (
        hot_keys.join(pages.select("paper_id", "page_no"), expected_counts)
        .groupBy("paper_id", "n_expected")
        .agg(F.expr("int(count_if(page_no <= n_expected)) AS n_received"))
    )
    complete_paper_pages = hot_keys.join(
        pages, counts.filter("n_received = n_expected"), spread_by=["page_no"]
    )
    texts = assemble_pages(complete_paper_pages.filter("page_no <= n_expected")).select(
        "paper_id", "raw_text"
    )
    return counts.join(texts, "paper_id", "left")


def assemble_sections(pages: DataFrame) -> DataFrame:
    """Like ``assemble_pages``, but split each non-blank paper into sections that can be processed in parallel.

    A section consists of consecutive page blocks starting at character ``offset``, and a paper's sections
    concatenate to its full text. Sections start only at guaranteed sentence boundaries: the
    newline between two pages ends a sentence unless a space precedes it or a newline follows it.
    """
    pages_with_block = pages.withColumn(
        "block", F.expr(f"page_no div {BLOCK_PAGES.get(pages.sparkSession)}")
    )
    blocks = (
        pages_with_block.withColumn("blank", is_blank("text"))
        .groupBy("paper_id", "block")
        .agg(
            F.expr("sum(length(text) + 1) AS n_chars"),
            F.expr("every(blank) AS blank"),
            F.expr(
                r"min_by(text != '' AND NOT startswith(text, '\n'), page_no) AS opens"
            ),
            F.expr("max_by(text != '' AND NOT endswith(text, ' '), page_no) AS closes"),
        )
    )
    window_sql = "OVER (PARTITION BY paper_id ORDER BY block)"
    section_offsets = (
        blocks.selectExpr(
            "paper_id",
            "block",
            f"sum(n_chars) {window_sql} - n_chars AS start",
            f"opens AND lag(closes) {window_sql} AS opens",
            "every(blank) OVER (PARTITION BY paper_id) AS blank",
        )
        .filter("NOT blank")
        .selectExpr(
            "paper_id",
            "block",
            f"max(if(opens, start, 0)) {window_sql} AS offset",
            "max(if(opens, start, 0)) OVER (PARTITION BY paper_id) AS last_offset",
        )
    )
    sections = assemble_pages(
        pages_with_block.join(section_offsets, ["paper_id", "block"]),
        ["paper_id", "offset", "last_offset"],
    )
    text = F.expr(r"concat(raw_text, if(offset < last_offset, '\n', ''))")
    return sections.withColumn("raw_text", text).drop("last_offset")
