"""Audit paginated harvests for malformed, missing and overlapping pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.operators.skew import HotKeys
from paperloom.sources.feed import is_valid_entry


def audit_harvests(parsed: DataFrame) -> DataFrame:
    """Summarise the output of ``parse_pages`` per harvest, including its gaps and the offset to resume from."""
    counts = (
        parsed.withColumn("valid_id", F.when(is_valid_entry(), F.col("entry_id")))
        .groupBy("harvest_id")
        .agg(
            F.expr("count_if(coalesce(entry_no, 1) = 1) AS n_pages"),
            F.expr("count_if(NOT sound) AS n_unsound"),
            F.expr("max(total_results) AS total_results"),
            F.expr("count(valid_id) AS n_entries"),
            F.expr("count(DISTINCT valid_id) AS n_distinct"),
        )
    )
    return counts.join(_count_gaps(parsed), "harvest_id", "left")


def _count_gaps(parsed: DataFrame) -> DataFrame:
    """Count the positions not covered by any page, without sorting the harvest or enumerating its gaps.

    A gap can only start at 0 or right after a covered position, so only those candidates need checking.
    """
    markers = parsed.selectExpr(
        "harvest_id",
        """stack(3, bigint(start_index) + entry_no - 1, true, bigint(start_index) + entry_no, false, 0L, false)
           AS (position, covered)""",
    )
    positions = (
        markers.filter("position >= 0")
        .groupBy("harvest_id", "position")
        .agg(F.expr("any(covered) AS covered"))
    )
    totals = parsed.groupBy("harvest_id").agg(F.expr("max(total_results) AS total"))
    return (
        HotKeys.find(parsed, "harvest_id")
        .join(positions, totals)
        .groupBy("harvest_id")
        .agg(
            F.expr("max(total) - count_if(covered AND position < total) AS n_missing"),
            F.expr(
                "min(position) FILTER (WHERE NOT covered AND position < total) AS resume_at"
            ),
        )
    )
