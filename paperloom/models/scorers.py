"""Scorers judge a question and a passage together, for reranking."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.matrices import (
    MATRIX_CELLS,
    list_lengths,
    iter_slices,
    to_matrix,
    normalize_rows,
)
from paperloom.functions.text import terms


class PairScorer(Protocol):
    # Whether a pair takes so long that even a few megabytes of them should be shared among all cores.
    costly: bool

    def features(self) -> Column:
        """What the scorer needs of a question or passage. It is computed once for each, before they pair up."""

    def score(self, question: Column, passage: Column) -> Column:
        """The score of two sets of features; higher is better."""


class TokenOverlap:
    """The distinct tokens in both texts over those in either. It needs no model and stays in the JVM."""

    costly = False

    def features(self) -> Column:
        return terms("text")

    def score(self, question: Column, passage: Column) -> Column:
        shared = F.size(F.array_intersect(passage, question))
        return shared / F.greatest(
            F.size(question) + F.size(passage) - shared, F.lit(1)
        )


@dataclass(frozen=True)
class TextPairModel:
    """Scores with any picklable function of a batch of questions and a batch of passages."""

    predict: Callable[[Sequence[str], Sequence[str]], Sequence[float]]
    batch_size: int = 256
    costly: bool = True

    def features(self) -> Column:
        return F.expr("coalesce(text, '')")

    def score(self, question: Column, passage: Column) -> Column:
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for questions, passages in batches:
                for part in iter_slices(len(questions), self.batch_size):
                    scores = self.predict(
                        questions[part].to_pylist(), passages[part].to_pylist()
                    )
                    yield pa.array(np.asarray(scores, np.float64))

        return F.arrow_udf(score_batches, "double")(question, passage)


class LateInteraction:
    """The sum, over the question's token vectors, of the best cosine with one of the passage's
    (Khattab and Zaharia 2020). Zero vectors have cosine 0, and null or empty lists score 0.
    """

    costly = False

    def features(self) -> Column:
        return F.col("token_vectors")

    def score(
        self, question: Column | pa.Array, passage: Column | pa.Array
    ) -> Column | pa.Array:
        """Takes columns or, inside a task, Arrow arrays."""
        if isinstance(question, pa.Array):
            return _max_similarity(question, passage)
        return F.arrow_udf(_max_similarity, "double")(question, passage)


def _max_similarity(questions: pa.Array, passages: pa.Array) -> pa.Array:
    """Pairs with the same numbers of tokens are stacked and multiplied at once, so nothing is padded."""
    n_asked = list_lengths(questions)
    n_offered = list_lengths(passages)
    asked, offered = (
        normalize_rows(to_matrix(side.flatten())) for side in (questions, passages)
    )
    first_asked = np.cumsum(n_asked) - n_asked
    first_offered = np.cumsum(n_offered) - n_offered

    scores = np.zeros(len(questions))
    shapes = n_asked << 32 | n_offered
    for shape in np.unique(shapes[(n_asked > 0) & (n_offered > 0)]):
        alike = np.flatnonzero(shapes == shape)
        height = n_asked[alike[0]]
        length = n_offered[alike[0]]
        for part in iter_slices(len(alike), MATRIX_CELLS // (height * length)):
            pairs = alike[part]
            left = asked[first_asked[pairs, None] + np.arange(height)]
            right = offered[first_offered[pairs, None] + np.arange(length)]
            scores[pairs] = (left @ right.swapaxes(1, 2)).max(axis=2).sum(axis=1)
    return pa.array(scores)
