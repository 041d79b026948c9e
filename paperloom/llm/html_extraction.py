"""Main-text extraction from web pages: boosted trees score each DOM node, then the best valid labelling is decoded.

A node is labelled positive if its subtree contains main text. A positive child requires a positive parent, and a
positive parent requires at least one positive child, so the most likely labelling is found by dynamic programming.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm.batches import slice_by_bytes
from paperloom.llm.boosting import BoostedTrees, BoostingConfig
from paperloom.llm.columns import encode_utf8
from paperloom.llm.dom import Forest
from paperloom.llm.dom_features import compute_node_features
from paperloom.llm.page_layouts import compose_page


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    def main_text(self, html: Column | str) -> Column:
        """Extract the article's text blocks in page order, decoding HTML entities and collapsing whitespace.

        Null pages, empty pages and pages without an article return an empty string. Malformed markup is parsed
        on a best-effort basis, with no length or depth limit. Pages are processed independently, without a shuffle.
        """

        @F.arrow_udf("string")
        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                [
                    text
                    for forest in _parse_forests(pages)
                    for text in self.extract(forest)
                ],
                pa.string(),
            )

        return extract(encode_utf8(html))

    def choose(self, forest: Forest) -> list[bool]:
        return decode_tree(forest, self.trees.logits(compute_node_features(forest)))

    def extract(self, forest: Forest) -> list[str]:
        blocks = [
            text if keep else ""
            for text, keep in zip(forest.texts, self.choose(forest))
        ]
        return [
            " ".join(filter(None, blocks[root : forest.end[root]]))
            for root in np.flatnonzero(forest.depth == 0)
        ]


def extract_main_text(
    pages: DataFrame, extractor: Extractor, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column using ``Extractor.main_text``. Duplicate rows are kept; empty input returns no rows."""
    return pages.withColumn("text", extractor.main_text(html_column))


@lru_cache(maxsize=1)
def default_extractor(spark: SparkSession) -> Extractor:
    """Return an extractor trained only on ``generate_synthetic_pages`` output, cached for the session."""
    return train_extractor(generate_synthetic_pages(spark))


def train_extractor(
    labelled: DataFrame,
    max_nodes: int = 150_000,
    config: BoostingConfig = BoostingConfig(),
    html_column: str = "html",
) -> Extractor:
    """Train an extractor on pages whose main text is inside elements with a ``data-main`` attribute.

    All pages are parsed in Spark. The model is fitted on at most ``max_nodes`` nodes, sampled by hash.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest in _parse_forests(batch["html"]):
                has_text = np.array([bool(text) for text in forest.texts])
                labels = forest.subtree_sums(has_text & (forest.marked > 0)) > 0
                rows = np.column_stack([labels, compute_node_features(forest)])[
                    forest.subtree_sums(has_text) > 0
                ]
                yield pa.record_batch(
                    {"node": pa.array(map(np.ndarray.tobytes, rows), pa.binary())}
                )

    nodes = labelled.select(encode_utf8(html_column).alias("html")).mapInArrow(
        featurize, "node binary"
    )
    sample = (
        nodes.orderBy(F.xxhash64("node")).limit(max_nodes).toArrow()["node"].to_pylist()
    )
    if not sample:
        raise ValueError("The labelled pages have no text")
    rows = np.frombuffer(b"".join(sample), np.float32).reshape(len(sample), -1)
    return Extractor(BoostedTrees.fit(rows[:, 1:].copy(), rows[:, 0], config))


def generate_synthetic_pages(
    spark: SparkSession, count: int = 2200, first_seed: int = 0
) -> DataFrame:
    """Generate labelled ``html`` in varied synthetic layouts. Add your own labelled pages to adapt to your sites."""

    @F.arrow_udf("string")
    def generate_html(seeds: pa.Array) -> pa.Array:
        return pa.array(map(compose_page, seeds.to_pylist()), pa.string())

    return spark.range(first_seed, first_seed + count).select(
        generate_html("id").alias("html")
    )


def decode_tree(forest: Forest, logits: np.ndarray) -> list[bool]:
    """Return the node selection mask that maximizes the sum of logits.

    Each selected node's parent must also be selected, and each selected element must have a selected child.
    """
    parents = forest.parent.tolist()
    depths = forest.depth.tolist()
    scores = logits.tolist()
    positive_sum = [0.0] * len(scores)
    best_score = [-np.inf] * len(scores)
    best_child = [-1] * len(scores)
    for node in reversed(range(len(scores))):
        if not forest.texts[node]:
            scores[node] += positive_sum[node] or best_score[node]
        if depths[node]:
            parent, score = parents[node], scores[node]
            positive_sum[parent] += max(score, 0.0)
            if score >= best_score[parent]:
                best_score[parent], best_child[parent] = score, node
    selected = []
    for node, (parent, depth, score) in enumerate(zip(parents, depths, scores)):
        selected.append(
            selected[parent] and (score > 0 or best_child[parent] == node)
            if depth
            else score > 0
        )
    return selected


def _parse_forests(pages: pa.Array) -> Iterator[Forest]:
    for rows in slice_by_bytes(pages, 1 << 19):
        yield Forest.parse(
            html.decode(errors="replace") for html in pages[rows].to_pylist()
        )
