"""Pack top-ranked passages into a size-limited context and generate answers from it."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.functions.matrices import iter_slices
from paperloom.models.answerers import Answerer
from paperloom.operators.skew import HotKeys

SEPARATOR = "\n\n"


def pack_contexts(
    run: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    max_chars: int,
    hot_documents: HotKeys = HotKeys("id"),
) -> DataFrame:
    """Return one row per query with its ``question``, ``context`` and source ``chunk_ids``.

    ``run`` holds a few ranked documents per query. The context is the longest prefix of the ranking
    whose texts fit in ``max_chars``, including separators; no text is truncated or skipped.
    ``hot_documents`` identifies skewed join keys: documents retrieved by very many queries.
    """
    cumulative_chars_sql = f"sum(length(text) + {len(SEPARATOR)}) OVER (PARTITION BY query_id ORDER BY rank) - {len(SEPARATOR)}"
    packed = (
        hot_documents.join(
            run.select("query_id", "rank", "id"), documents.select("id", "text")
        )
        .withColumn("used", F.expr(cumulative_chars_sql))
        .filter(f"used <= {max_chars}")
        .groupBy("query_id")
        .agg(F.expr("sort_array(collect_list(struct(rank, id, text))) AS sources"))
    )
    return (
        queries.selectExpr("query_id", "text AS question")
        .join(packed, "query_id", "left")
        .select(
            "query_id",
            "question",
            F.concat_ws(SEPARATOR, "sources.text").alias("context"),
            F.expr("coalesce(sources.id, array()) AS chunk_ids"),
        )
    )


def with_answers(
    contexts: DataFrame, answerer: Answerer | None, batch_size: int = 32
) -> DataFrame:
    """Add an ``answer`` column generated from each question and context, or null if ``answerer`` is None."""
    if answerer is None:
        return contexts.selectExpr("*", "string(NULL) AS answer")

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.num_rows, batch_size):
                sub_batch = batch[batch_slice]
                answers = answerer(
                    sub_batch["question"].fill_null("").to_pylist(),
                    sub_batch["context"].to_pylist(),
                )
                yield sub_batch.append_column("answer", pa.array(answers, pa.string()))

    return contexts.mapInArrow(
        answer_batches, StructType(list(contexts.schema)).add("answer", "string")
    )
