"""Learned fusion of lexical and dense retrieval results, trained on relevance judgments."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.matrices import to_matrix
from paperloom.operators.fusion import RANK_CONSTANT, RETRIEVERS
from paperloom.operators.ranking import top_k_by_score
from paperloom.operators.summation import sum_over_batches
from paperloom.sources.storage import save

_RETRIEVER_FEATURES = {
    "found": "sign({side}_rank)",
    "scaled": "{side}_scaled",
    "scaled_squared": "pow({side}_scaled, 2)",
    "reciprocal_rank": f"{RANK_CONSTANT} / ({RANK_CONSTANT} + {{side}}_rank)",
    "discount": "1 / log2(1 + {side}_rank)",
}

# SQL expressions for the model's features. Nulls are treated as 0. No feature depends on a retriever's score range.
FEATURES = {
    "constant": "1",
    **{
        f"{side}_{name}": expr.format(side=side)
        for side in RETRIEVERS
        for name, expr in _RETRIEVER_FEATURES.items()
    },
    "both_found": "sign(lexical_rank) * sign(dense_rank)",
    "both_scaled": "lexical_scaled * dense_scaled",
}


@dataclass(frozen=True)
class FusionRanker:
    """Linear ranking model over FEATURES. Candidates need ranks and scaled scores from both retrievers."""

    weights: Mapping[str, float]

    @classmethod
    def train(
        cls, candidates: DataFrame, relevant: DataFrame, ridge: float = 1.0
    ) -> "FusionRanker":
        """Fit a ridge regression of each candidate's gain on its features. Unjudged candidates have zero gain.

        Ordering by expected gain maximises expected DCG (Cossock and Zhang 2006), and the normal
        equations need a single pass. ``ridge`` regularises the weights towards reciprocal rank fusion,
        so the model falls back to that when there are few or no training examples.
        """
        values_sql = ", ".join(
            f"coalesce({expr}, 0d)"
            for expr in [*FEATURES.values(), "pow(2, grade) - 1"]
        )
        examples = candidates.join(relevant, ["query_id", "id"], "left").selectExpr(
            f"array({values_sql}) AS example"
        )

        def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            matrix = to_matrix(batch["example"])
            total += matrix[:, :-1].T @ matrix

        moments = sum_over_batches(
            examples, add_batch, (len(FEATURES), len(FEATURES) + 1)
        )
        gram = moments[:, :-1]
        gain_moments = moments[:, -1]
        weights = prior = np.array(
            [name.endswith("reciprocal_rank") for name in FEATURES], float
        )
        if gain_moments.any():
            weights = np.linalg.solve(
                gram + ridge * np.eye(len(FEATURES)), gain_moments + ridge * prior
            )
        return cls(dict(zip(FEATURES, weights.tolist())))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FusionRanker":
        return cls(
            dict(
                spark.read.schema("feature string, weight double")
                .parquet(path)
                .take(len(FEATURES))
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        save(spark.createDataFrame(table).coalesce(1), path)

    def rank(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return the top k candidates per query by predicted gain."""
        terms = (
            f"{weight!r}d * coalesce({FEATURES[name]}, 0d)"
            for name, weight in self.weights.items()
        )
        return top_k_by_score(
            candidates.withColumn(
                "score", F.expr(f"rint(({' + '.join(terms)}) * 1e6) / 1e6")
            ),
            k,
        )
