"""Extractors parse a column of document bytes into ``struct<pages, error_class, message>``.

Either ``pages`` or the two error fields are null: a corrupt document never yields partial results.
"""

import importlib.util
import io
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Extractor = Callable[[Column], Column]

_RESULT_TYPE = pa.struct(
    [
        ("pages", pa.list_(pa.string())),
        ("error_class", pa.string()),
        ("message", pa.string()),
    ]
)


def form_feed_pages(content: Column) -> Column:
    """Split UTF-8 text into pages on form feeds. Runs entirely in the JVM."""

    def build_result(
        pages: Column | None = None,
        error_class: str | None = None,
        message: str | None = None,
    ) -> Column:
        return F.named_struct(
            *map(
                F.lit, ("pages", pages, "error_class", error_class, "message", message)
            )
        )

    text = content.cast("string")
    return (
        F.when(
            F.coalesce(F.length(content), F.lit(0)) == 0,
            build_result(None, "empty_document", "there are no bytes"),
        )
        .when(F.is_valid_utf8(text), build_result(F.split(text, "\f", -1)))
        .otherwise(build_result(None, "bad_encoding", "the bytes are not valid UTF-8"))
    )


def python_extractor(read_pages: Callable[[bytes], Iterable[str]]) -> Extractor:
    """Create an extractor UDF from a function that yields a document's pages or raises."""

    def read_document(content: bytes | None) -> dict:
        if not content:
            return {"error_class": "empty_document", "message": "there are no bytes"}
        try:
            return {
                "pages": [
                    _sanitize_surrogates(page or "") for page in read_pages(content)
                ]
            }
        except ImportError:
            # A missing dependency should fail the job rather than be recorded as an error on every document.
            raise
        except Exception as error:
            return {
                "error_class": type(error).__name__,
                "message": _sanitize_surrogates(str(error)),
            }

    def read_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [read_document(content.as_py()) for content in contents], _RESULT_TYPE
        )

    return F.arrow_udf(read_batch, from_arrow_type(_RESULT_TYPE))


def pdf_pages(content: Column) -> Column:
    """Extract plain text from PDF files. Requires PyMuPDF or pypdf on the executors."""
    return python_extractor(read_pdf)(content)


def read_pdf(content: bytes) -> list[str]:
    if importlib.util.find_spec("pymupdf"):
        with importlib.import_module("pymupdf").open(
            stream=content, filetype="pdf"
        ) as document:
            return [page.get_text() for page in document]
    reader = importlib.import_module("pypdf").PdfReader(io.BytesIO(content))
    return [page.extract_text() for page in reader.pages]


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which parsers emit for broken fonts and UTF-8 cannot encode."""
    return text.encode("utf-8", "replace").decode("utf-8")
