"""Match the files in a cache folder, ``pdfs/<stem>.pdf`` and ``texts/<stem>.txt``, to papers.

A stem is ambiguous if several paper_ids map to it. Its files are never used, since their text could be
attributed to the wrong paper.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.ids import file_stem, paper_id_from_entry_id
from paperloom.operators.metadata import get_latest_entries


@dataclass(frozen=True)
class FileKind:
    folder: str
    extension: str

    def path(self, stem_column: str) -> Column:
        return F.concat(
            F.lit(f"{self.folder}/"), stem_column, F.lit(f".{self.extension}")
        )

    def files(self, files_df: DataFrame) -> DataFrame:
        """Filter to files of this kind and add their ``stem`` column."""
        pattern = rf"\A{self.folder}/([^/]+)\.{self.extension}\z"
        return (
            files_df.filter(f"startswith(file_path, '{self.folder}/')")
            .withColumn("stem", F.regexp_extract("file_path", pattern, 1))
            .filter("stem != ''")
        )


DOCUMENTS = FileKind("pdfs", "pdf")
TEXTS = FileKind("texts", "txt")


def resolve_stems(entries_df: DataFrame) -> DataFrame:
    """Return one row per stem with an ``ambiguous`` flag and its ``paper_id``, which is null if ambiguous."""
    return (
        entries_df.select(paper_id_from_entry_id("entry_id").alias("paper_id"))
        .groupBy(file_stem("paper_id").alias("stem"))
        .agg(F.expr("min(paper_id) AS lowest"), F.expr("max(paper_id) AS highest"))
        .selectExpr(
            "stem",
            "lowest != highest AS ambiguous",
            "if(lowest = highest, lowest, NULL) AS paper_id",
        )
    )


def match_files(
    files_df: DataFrame, entries_df: DataFrame, kind: FileKind
) -> DataFrame:
    """Return the files of one kind with a ``status``: matched (with a ``paper_id``), ambiguous or orphan."""
    status = F.expr(
        "CASE WHEN ambiguous THEN 'ambiguous' WHEN NOT ambiguous THEN 'matched' ELSE 'orphan' END"
    )
    joined_df = kind.files(files_df).join(resolve_stems(entries_df), "stem", "left")
    return joined_df.withColumn("status", status).drop("stem", "ambiguous")


def plan_jobs(entries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each paper's two cache paths and whether it needs fetching or extraction. Only file names are read."""
    jobs_df = (
        get_latest_entries(entries_df)
        .select("paper_id", "pdf_url", file_stem("paper_id").alias("stem"))
        .join(resolve_stems(entries_df).drop("paper_id"), "stem")
        .join(
            DOCUMENTS.files(files_df).selectExpr("stem", "file_path AS document"),
            "stem",
            "left",
        )
        .join(
            TEXTS.files(files_df).selectExpr("stem", "file_path AS text"),
            "stem",
            "left",
        )
    )
    return jobs_df.select(
        "paper_id",
        "pdf_url",
        DOCUMENTS.path("stem").alias("pdf_path"),
        TEXTS.path("stem").alias("txt_path"),
        "ambiguous",
        F.expr("ambiguous OR document IS NULL AS need_fetch"),
        F.expr("ambiguous OR text IS NULL AS need_extract"),
    )
