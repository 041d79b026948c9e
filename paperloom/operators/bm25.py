"""BM25 scoring (Robertson and Zaragoza 2009) for a block of documents within a task.

A block contains each document's ``tokens`` and its length ``dl``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.matrices import lookup_term_indices
from paperloom.operators.matching import BlockScorer


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: k1 controls term frequency saturation and b controls document length normalisation."""

    k1: float = 1.2
    b: float = 0.75

    def saturation(self, tf, relative_length):
        """Return a term's weight in a document, excluding the IDF factor. Accepts columns or NumPy arrays."""
        return (
            tf
            * (self.k1 + 1)
            / (tf + self.k1 * (1 - self.b + self.b * relative_length))
        )


@dataclass(frozen=True)
class CorpusStats:
    """Corpus-wide document and token counts. ``n_docs`` includes documents with no tokens."""

    n_docs: int
    n_tokens: int

    @property
    def avgdl(self) -> float:
        return self.n_tokens / self.n_docs if self.n_tokens else 1.0

    def idf(self) -> Column:
        """Compute the IDF from the document frequency column ``df``."""
        return F.expr(f"ln(1 + ({self.n_docs} - df + 5e-1) / (df + 5e-1))")

    def idf_array(self, doc_freq: np.ndarray) -> np.ndarray:
        return np.log(1 + (self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


class _BlockPostings:
    """A block's postings for a vocabulary of ``(term, df)``, sorted by term index and then by document."""

    def __init__(self, documents: pa.Table, vocabulary: pa.Table, stats: CorpusStats):
        doc_idx, term_idx = lookup_term_indices(documents["tokens"], vocabulary["term"])
        keys, self._tf = np.unique(
            term_idx * documents.num_rows + doc_idx, return_counts=True
        )
        posting_terms, self.holder = np.divmod(keys, documents.num_rows)
        self.starts = np.searchsorted(posting_terms, np.arange(vocabulary.num_rows + 1))
        self._idf = stats.idf_array(vocabulary["df"].to_numpy())[posting_terms]
        self._relative_length = documents["dl"].to_numpy()[self.holder] / stats.avgdl

    def weights(self, bm25: Bm25) -> np.ndarray:
        return self._idf * bm25.saturation(self._tf, self._relative_length)


def bm25_scorer(vocabulary: pa.Table, stats: CorpusStats) -> BlockScorer:
    """Create a block scorer that scores every document against queries with ``terms``, ``k1`` and ``b`` columns."""

    def prepare(documents: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        postings = _BlockPostings(documents, vocabulary, stats)
        weights_cache = {}

        def score(queries: pa.Table) -> np.ndarray:
            query_params = list(
                zip(queries["k1"].to_pylist(), queries["b"].to_pylist())
            )
            for params in set(query_params) - weights_cache.keys():
                weights_cache[params] = postings.weights(Bm25(*params))
            scores = np.zeros((queries.num_rows, documents.num_rows))
            for query_idx, term_idx in zip(
                *lookup_term_indices(queries["terms"], vocabulary["term"])
            ):
                term_slice = slice(
                    postings.starts[term_idx], postings.starts[term_idx + 1]
                )
                scores[query_idx][postings.holder[term_slice]] += weights_cache[
                    query_params[query_idx]
                ][term_slice]
            return np.where(scores > 0, scores, -np.inf)

        return score

    return prepare
