"""Download documents and extract their pages. Errors are recorded as rows and never fail the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.models.extractors import Extractor, form_feed_pages
from paperloom.sources.hosts import Host, is_successful_response

_FETCH_ERROR_SQL = """CASE
    WHEN ok THEN NULL
    WHEN url IS NULL THEN 'no_url'
    WHEN fault IS NOT NULL THEN fault
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status != 200 THEN concat('http_', http_status)
    ELSE 'no_body' END"""


def download(requests: DataFrame, host: Host, url_col: str = "pdf_url") -> DataFrame:
    """Download each row's URL and add the result columns.

    ok, content: whether an attempt succeeded, and its response body.
    attempts, wait_seconds: the number of attempts, and the total wait required by the host's policy.
    error_class, message: the error from the last attempt, or null on success.
    """
    policy = host.policy
    responses = (
        host.answer(requests.withColumnRenamed(url_col, "url"))
        .withColumns(
            {
                "ok": is_successful_response(),
                "attempts": F.expr(f"coalesce(attempt, {policy.attempts})"),
            }
        )
        .withColumn("error_class", F.expr(_FETCH_ERROR_SQL))
        .withColumnRenamed("url", url_col)
    )
    return responses.selectExpr(
        *requests.columns,
        "ok",
        "if(ok, body, NULL) AS content",
        "attempts",
        f"double({policy.backoff}) * attempts * (attempts - 1) / 2 + if(ok, {policy.delay}, 0) AS wait_seconds",
        "error_class",
        f"""if({url_col} IS NULL, 'there is no URL to download',
               concat({url_col}, ' gave ', error_class, ' on try ', attempts)) AS message""",
    )


def extract(documents: DataFrame, extractor: Extractor = form_feed_pages) -> DataFrame:
    """Replace ``content`` with ``pages``, or with an error_class and a message if extraction fails."""
    passthrough_cols = [name for name in documents.columns if name != "content"]
    # The generator blocks predicate pushdown, which would make downstream filters rerun the extractor.
    return documents.select(
        *passthrough_cols, F.inline(F.array(extractor(F.col("content"))))
    )


def explode_pages(extracted: DataFrame, key_col: str) -> DataFrame:
    """Return one row per page of each successfully extracted document, numbered from 1."""
    pages = extracted.selectExpr(key_col, "size(pages) AS n_pages", "pages")
    exploded = pages.selectExpr(
        key_col, "n_pages", "posexplode(pages) AS (position, text)"
    )
    return exploded.selectExpr(key_col, "position + 1 AS page_no", "n_pages", "text")


def join_pages(extracted: DataFrame) -> DataFrame:
    """Replace ``pages`` with newline-joined ``raw_text`` and the corresponding ``page_lengths``."""
    derived_cols = {
        "raw_text": F.array_join("pages", "\n", ""),
        "page_lengths": F.transform("pages", F.length),
    }
    return extracted.withColumns(derived_cols).drop("pages")


def select_errors(results: DataFrame, key_col: str, stage: str) -> DataFrame:
    """Return the failed rows from ``download`` or ``extract`` in the errors table schema."""
    return results.filter("error_class IS NOT NULL").selectExpr(
        key_col, f"'{stage}' AS stage", "error_class", "message"
    )
