"""Ranking metrics computed from relevance judgments: nDCG (Järvelin and Kekäläinen 2002) and recall.

A run has ``(query_id, id, rank)`` rows. To evaluate several runs at once, add identifying columns, such as
``retriever``, and list their values in ``variants``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.operators.skew import repartition_by_key

Variants = Mapping[str, Sequence]

_PAIR_KEYS = ["query_id", "id"]
_GAIN_TOLERANCE = 1e-6


def get_relevant_grades(judgments: DataFrame, n_partitions: int = 1) -> DataFrame:
    """Return the relevant ``(query_id, id)`` pairs, each with its highest ``grade``."""
    return (
        repartition_by_key(judgments.filter("grade > 0"), n_partitions, *_PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg(F.expr("max(grade) AS grade"))
    )


def grade_run(
    run: DataFrame,
    relevant: DataFrame,
    queries: DataFrame,
    variants: Variants,
    depth: int,
    n_partitions: int = 1,
) -> DataFrame:
    """Build the input for ``with_ndcg`` and ``with_recall``: one row per variant and query with a relevant document.

    Rows hold ``n_relevant``, plus the ``ideal`` grades and the relevant hits ``found``, both truncated to ``depth``.
    Queries without results are kept with an empty ``found``. ``n_partitions`` is passed to ``repartition_by_key``.
    """

    def repartition(df: DataFrame, *keys: str) -> DataFrame:
        return repartition_by_key(df, n_partitions, *keys)

    # A query may have very many judgments, so salt the grade counts to avoid skew.
    salted = relevant.selectExpr(
        "query_id", "grade", f"pmod(xxhash64(id), {max(n_partitions, 1)}) AS share"
    )
    grade_counts = (
        repartition(salted, *salted.columns)
        .groupBy(*salted.columns)
        .agg(F.expr("count(*) AS n"))
    )
    sorted_counts_sql = "sort_array(collect_list(struct(grade, n)), false)"
    grades_sql = f"transform({sorted_counts_sql}, level -> array_repeat(level.grade, int(least(level.n, {depth}))))"
    judged_queries = (
        repartition(grade_counts, "query_id")
        .groupBy("query_id")
        .agg(
            F.expr("sum(n) AS n_relevant"),
            F.expr(f"slice(flatten({grades_sql}), 1, {depth}) AS ideal"),
        )
        .join(
            repartition(queries.select("query_id"), "query_id"), "query_id", "left_semi"
        )
    )
    join_keys = ["query_id", *variants]
    hits = repartition(run.filter(f"rank <= {depth}"), *_PAIR_KEYS).join(
        repartition(relevant, *_PAIR_KEYS), _PAIR_KEYS
    )
    hits_per_query = (
        repartition(hits, *join_keys)
        .groupBy(*join_keys)
        .agg(F.expr("sort_array(collect_list(struct(rank, grade))) AS found"))
    )
    graded = repartition(expand_variants(judged_queries, variants), *join_keys).join(
        hits_per_query, join_keys, "left"
    )
    return graded.withColumn("found", F.expr("coalesce(found, array())"))


def with_ndcg(graded: DataFrame, k: int | str) -> DataFrame:
    """Add dcg, ideal_dcg and ndcg at cut-off k (a number or a column name). The gain is 2^grade - 1."""

    def build_dcg_sql(hits_sql: str) -> str:
        gain = f"if(hit.rank <= {k}, (pow(2, hit.grade) - 1) / log2(hit.rank + 1), 0d)"
        return f"aggregate({hits_sql}, 0d, (total, hit) -> total + {gain})"

    ideal_hits_sql = "transform(ideal, (grade, place) -> named_struct('rank', place + 1, 'grade', grade))"
    dcg_scores = graded.selectExpr(
        "*",
        f"{build_dcg_sql('found')} AS dcg",
        f"{build_dcg_sql(ideal_hits_sql)} AS ideal_dcg",
    )
    return dcg_scores.selectExpr("*", "dcg / ideal_dcg AS ndcg")


def with_recall(graded: DataFrame, k: int | str) -> DataFrame:
    """Add n_found and recall at cut-off k (a number or a column name)."""
    hit_counts = graded.selectExpr(
        "*", f"bigint(size(filter(found, hit -> hit.rank <= {k}))) AS n_found"
    )
    return hit_counts.selectExpr("*", "n_found / n_relevant AS recall")


def compute_mean_metrics(
    per_query: DataFrame, variants: Variants, metrics: Sequence[str]
) -> DataFrame:
    """Return n_queries and the mean of each metric per variant. Means are null if there are no queries."""
    all_variants = expand_variants(
        per_query.sparkSession.sql("SELECT NULL AS query_id"), variants
    )
    return (
        per_query.select("query_id", *variants, *metrics)
        .unionByName(all_variants, allowMissingColumns=True)
        .groupBy(*variants)
        .agg(
            F.expr("count(query_id) AS n_queries"),
            *(F.expr(f"avg({name}) AS {name}") for name in metrics),
        )
    )


def pivot_by_variant(
    per_query: DataFrame, variant: str, values: Sequence[str], metric: str
) -> DataFrame:
    """Pivot to one row per query, with a ``<metric>_<value>`` column for each value of the variant."""
    columns = (
        F.expr(
            f"max({metric}) FILTER (WHERE {variant} = '{value}') AS {metric}_{value}"
        )
        for value in values
    )
    return per_query.groupBy("query_id").agg(*columns)


def compute_paired_gains(
    per_query: DataFrame,
    variant: str,
    challenger: str,
    baselines: Sequence[str],
    metric: str,
) -> DataFrame:
    """Return the challenger's wins, losses, mean gain and standard error against each ``baseline``."""

    def build_summary_sql(baseline: str) -> str:
        gain = f"{metric}_{challenger} - {metric}_{baseline}"
        return f"""struct(
            '{baseline}' AS baseline,
            count(*) AS n_queries,
            count_if({gain} > {_GAIN_TOLERANCE}) AS wins,
            count_if({gain} < -{_GAIN_TOLERANCE}) AS losses,
            avg({gain}) AS mean_gain,
            try_divide(stddev_samp({gain}), sqrt(count(*))) AS std_error)"""

    paired = pivot_by_variant(per_query, variant, [challenger, *baselines], metric)
    return paired.selectExpr(
        f"inline(array({', '.join(map(build_summary_sql, baselines))}))"
    )


def expand_variants(df: DataFrame, variants: Variants) -> DataFrame:
    """Replicate each row once per combination of variant values."""
    for name, values in variants.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df
