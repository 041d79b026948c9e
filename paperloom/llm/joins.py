"""Joins that stay even when one key holds a large share of the rows. All are built-in DataFrame operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.columns import unique_column_name, with_struct_fields
from paperloom.llm.scratch import get_shuffle_partitions

# Only so many of the heaviest keys are salted, which bounds the broadcast. Each other key holds
# less than one in HOT_KEYS rows and is joined as it is.
HOT_KEYS = 10_000
ROWS_PER_SALT = 128

# The most rows, of a few numbers each, that ``checked_join`` sends to every executor.
BROADCAST_ROWS = 500_000

ROW_KEY = ["id", "text_hash"]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Joins ``rows`` to a table with one row per key. A hot key's rows are dealt out over many tasks.

    ``counts`` has the keys and their ``n_rows``; without it ``rows`` is read twice.
    """
    if counts is None:
        counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    heaviest = (
        counts.filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(HOT_KEYS)
    )
    wanted = F.least(
        F.ceil(F.col("n_rows") / ROWS_PER_SALT),
        F.lit(4 * get_shuffle_partitions(rows.sparkSession)),
    )
    hot = F.broadcast(heaviest.select(*keys, wanted.cast("int").alias("_salts")))

    def salted(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot, list(keys), "left").withColumn("_salt", salt).drop("_salts")
        )

    salts = F.coalesce("_salts", F.lit(1))
    dealt = salted(rows, F.pmod(F.hash(*rows.columns), salts))
    copied = salted(lookup, F.explode(F.sequence(F.lit(0), salts - 1)))
    return dealt.join(copied, [*keys, "_salt"], how).drop("_salt")


def join_key_counts(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Adds ``n_rows``, or null, from a stored table of counts: by broadcast if it is small, else with salts."""
    if counts.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(counts), key, "left")
    return salted_join(rows, counts, [key], "left", counts)


def row_key(id_column: str, text_column: str) -> list[Column]:
    """The ``ROW_KEY`` columns, which tell documents apart even if ids are null or repeated."""
    return [F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")]


def apply_findings(
    documents: DataFrame,
    key: list[Column],
    findings: DataFrame,
    change: Callable[[Column], Column],
) -> DataFrame:
    """Adds the fields of ``change(finding)`` to each document.

    ``findings`` has at most one ``finding`` per ``ROW_KEY``; other documents get null.
    """
    key_name = unique_column_name(documents, "row_key")
    finding = unique_column_name(documents, "finding")
    found = findings.select(
        F.struct(*ROW_KEY).alias(key_name), F.col("finding").alias(finding)
    )
    # Findings grow with the corpus and compress so well that their stored size would invite a broadcast.
    joined = documents.withColumn(key_name, F.struct(*key)).join(
        found.hint("merge"), key_name, "left"
    )
    return with_struct_fields(joined, change(F.col(finding))).drop(key_name, finding)
