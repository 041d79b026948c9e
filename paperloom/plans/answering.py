"""Batch question answering over top-ranked passages."""

from pyspark.sql import DataFrame

from paperloom.models.answerers import Answerer
from paperloom.operators.contexts import pack_contexts, with_answers
from paperloom.operators.fusion import fuse_by_rank, merge_candidates
from paperloom.operators.hits import candidates_from_hits
from paperloom.operators.skew import HotKeys, estimate_num_tasks
from paperloom.plans.search import Retriever
from paperloom.settings import get_parallelism
from paperloom.sources.storage import materialize, save


def answer_questions(
    documents: DataFrame,
    questions: DataFrame,
    out_dir: str,
    answerer: Answerer | None = None,
    k: int = 5,
    max_chars: int = 2000,
    depth: int = 50,
    retriever: Retriever | None = None,
) -> DataFrame:
    """Retrieve each question's top k documents by hybrid search and write ``answers`` with their sources."""
    retriever = retriever or Retriever.scanning(documents)
    top_hits = materialize(
        fuse_by_rank(merge_candidates(*retriever.retrieve(questions, depth)), k)
    )
    contexts = pack_contexts(
        top_hits, questions, documents, max_chars, HotKeys.find(top_hits, "id")
    )
    return write_answers(contexts, answerer, out_dir)


def build_logged_contexts(
    hits: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    k: int = 5,
    max_chars: int = 2000,
) -> DataFrame:
    """Build each logged question's context from the top k fused hits whose documents still exist."""
    hot_docs = HotKeys.find(hits, "id")
    n_tasks = estimate_num_tasks(hits)
    candidates = hot_docs.join(
        candidates_from_hits(hits),
        documents.select("id"),
        spread_by=["query_id"],
        n_tasks=n_tasks,
    )
    return pack_contexts(
        fuse_by_rank(candidates, k), queries, documents, max_chars, hot_docs
    )


def write_answers(
    contexts: DataFrame, answerer: Answerer | None, out_dir: str
) -> DataFrame:
    """Generate and write answers. Answering is slow per row, so even small inputs are repartitioned across all cores."""
    repartitioned = (
        contexts.repartition(get_parallelism(contexts.sparkSession))
        if answerer
        else contexts
    )
    return save(with_answers(repartitioned, answerer), f"{out_dir}/answers")
