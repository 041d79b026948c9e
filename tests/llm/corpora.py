"""Small synthetic test corpora and reference implementations of shared logic."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er ing on st".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CLASHING_COLUMNS = """id text_hash node link row record finding row_key origin slice draw content count before place high low
    line key anchor start words block slots word bucket share vector usable component directory depth""".split()


def prose(seed, n_words):
    """Generate text from synthetic words, where short words are frequent and long words are rare."""
    rng = random.Random(seed)
    return " ".join(
        VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, rows, schema):
    """Create a DataFrame via Arrow, so that reading it does not need a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (doc_id, text, "en", rest[0] if rest else "web", len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return table(spark, full_rows, SCHEMA).coalesce(partitions)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", "'extra' AS `a.b`", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def assert_clashing_columns_preserved(rows):
    assert rows and all(
        row[name] == "extra" for row in rows for name in ["a.b", *CLASHING_COLUMNS]
    )


def compute_component_labels(n_nodes, edges):
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component, using union-find."""
    parent = list(range(n_nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parent[high] = low
    return [find(node) for node in range(n_nodes)]


def compute_component_ids(ids, edges):
    """Return the minimum non-null ID in each row's connected component."""
    roots = compute_component_labels(len(ids), edges)
    min_id_by_root = {}
    for root, row_id in zip(roots, ids):
        if row_id is not None:
            min_id_by_root[root] = min(row_id, min_id_by_root.get(root, row_id))
    return [min_id_by_root.get(root) for root in roots]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
