"""Identifier expressions. A paper_id is ``<base_id>v<version>``; a chunk_id is ``<paper_id>::chunk_<number>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def paper_id_from_entry_id(entry_id: Column | str) -> Column:
    """Extract everything after ``/abs/``, including the version and any slash."""
    return F.regexp_extract(entry_id, r"(?s)/abs/(.*)", 1)


def paper_id_from_chunk_id(chunk_id_col: Column | str) -> Column:
    return F.regexp_replace(chunk_id_col, r"::chunk_[0-9]+\z", "")


def base_id(paper_id: Column | str) -> Column:
    return F.regexp_replace(paper_id, r"v[0-9]+\z", "")


def version(paper_id: Column | str) -> Column:
    """Extract the version as an integer, so that v10 sorts after v2."""
    return F.regexp_extract(paper_id, r"v([0-9]+)\z", 1).try_cast("bigint")


def file_stem(paper_id: Column | str) -> Column:
    """Sanitise the paper_id for use as a file name. Different papers can map to the same stem."""
    return F.regexp_replace(paper_id, r"[^a-zA-Z0-9._-]+", "_")


def chunk_id(paper_id: Column | str, chunk_no: Column | str) -> Column:
    """Build a chunk_id. The chunk number is zero-padded to four digits and never truncated."""
    return F.format_string("%s::chunk_%04d", paper_id, chunk_no)
