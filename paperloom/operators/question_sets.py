"""Sample questions from the corpus to evaluate search without human labels.

Rows are sampled by the MD5 hash of a seed and their key, so samples are independent of row order and partitioning.
The questions reuse the wording of their source documents, which biases evaluation towards lexical search.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.text import TOKEN_PATTERN, sentences, strip, tokens


def sample_sentence_questions(
    documents: DataFrame, n: int, seed: int, min_tokens: int = 5
) -> DataFrame:
    """Sample up to n sentences, at most one per document, as ``(query_id, text, id, sentence_no)`` rows."""

    def build_candidate(sentence: Column, sentence_no: Column) -> Column:
        sample_hash = F.md5(F.concat_ws(":", F.lit(str(seed)), "id", sentence_no))
        return F.struct(
            sample_hash.alias("ticket"),
            sentence_no.alias("sentence_no"),
            sentence.alias("sentence"),
        )

    candidates = F.transform(sentences("text"), build_candidate)
    eligible = F.filter(
        candidates,
        lambda candidate: F.size(tokens(candidate["sentence"])) >= min_tokens,
    )
    sampled = (
        documents.select("id", F.inline(F.slice(F.sort_array(eligible), 1, 1)))
        .orderBy("ticket", "id")
        .limit(n)
    )
    query_id = F.row_number().over(Window.orderBy("ticket", "id")).cast("bigint")
    return sampled.select(
        query_id.alias("query_id"), strip("sentence").alias("text"), "id", "sentence_no"
    )


def sample_title_questions(papers: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample up to n titles from papers with tokens in both title and summary, using paper_id as the query_id."""
    eligible = papers.filter(
        F.lower("title").rlike(TOKEN_PATTERN) & F.lower("summary").rlike(TOKEN_PATTERN)
    )
    questions = eligible.selectExpr("paper_id AS query_id", "title AS text")
    return questions.orderBy(
        F.expr(f"md5(concat('{seed}:', query_id))"), "query_id"
    ).limit(n)
