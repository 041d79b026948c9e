"""Mix sources to target weights by systematic sampling, using only built-in DataFrame operations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.llm.columns import word_count
from paperloom.llm.scratch import workspace
from paperloom.sources.storage import materialize

# Each source's documents are ordered by size, then by a random sort key. A cell is a small contiguous
# range of that order, so a skewed source or size is never summed in a single task.
_CELL_KEY = ["origin", "size", "slice"]
_SLICE_BITS = 12

# Sampling offsets are multiples of 1 / _OFFSET_STEPS, so adding one to an integer has no rounding error.
_OFFSET_STEPS = 1 << 14


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled
    over the sources in ascending order, nulls last. A budget of ``scale`` times the corpus size is split
    by weight. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.scale, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row of ``documents`` by the copy count from ``plan_mix``, without adding columns."""
    sampled = _sample(documents, config, size, id_column, source_column)
    return sampled.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size`` and sampled ``copies``, plus its source's ``source_size`` and ``target``.

    Each document's expected copy count is target / source_size. The cumulative sum of these counts within
    a source is shifted by one random offset, and a document is sampled once per integer its interval crosses.
    Because documents are ordered by size, a source deviates from its target by less than its largest document.
    The result depends on the seed but not on partitioning.

    ``size`` defaults to the word count of ``text``; null counts as 0. A null source is treated like any
    other source. Sources of size 0 get no copies. Rows with null or duplicate ids, and duplicate rows,
    count as separate documents. Empty input returns no rows.
    """
    sampled = _sample(documents, config, size, id_column, source_column)
    row = F.col("row")
    for name in ("size", "source_size", "target", "copies"):
        row = row.withField(name, F.col(name))
    return sampled.select(row.alias("row")).select("row.*")


def _sample(
    documents: DataFrame,
    config: MixConfig,
    size: Column | None,
    id_column: str,
    source_column: str,
) -> DataFrame:
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    sampling_key = F.when(F.isnull(id_column), content_hash).otherwise(
        F.xxhash64(id_column)
    )
    # Wrap the source in a struct to make the join key null-safe.
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source_column).alias("source")).alias("origin"),
        size.alias("size"),
        F.xxhash64(F.lit(config.seed), sampling_key).alias("draw"),
        content_hash.alias("content"),
    ).withColumn("slice", F.shiftright("draw", 64 - _SLICE_BITS))

    with workspace(documents.sparkSession) as scratch:
        cell_offsets = materialize(
            _compute_cell_offsets(
                scratch.keep(keyed_docs.groupBy(*_CELL_KEY).count()), config
            )
        )

    position = F.col("before") + F.row_number().over(
        Window.partitionBy(*_CELL_KEY).orderBy("draw", "content")
    )
    sample_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "origin"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    )
    n_crossings = F.floor(offset + sample_rate * F.col("place")) - F.floor(
        offset + sample_rate * (F.col("place") - 1)
    )
    copies = F.least(n_crossings, F.ceil(sample_rate)).cast("int")
    return (
        keyed_docs.join(cell_offsets, _CELL_KEY)
        .withColumn("place", position)
        .withColumn("copies", copies)
    )


def _compute_cell_offsets(cell_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return each cell with its source's target and the count of preceding documents in that source (``before``)."""

    def count_preceding(order_by: str, *partition_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("count")

    # A source with w words has at most about sqrt(2w) distinct document sizes.
    size_counts = cell_counts.groupBy("origin", "size").agg(
        F.sum("count").alias("count")
    )
    sources = size_counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    size_offsets = size_counts.select(
        "origin", "size", count_preceding("size", "origin").alias("smaller")
    )
    cell_offset = F.col("smaller") + count_preceding("slice", "origin", "size")
    joined = cell_counts.join(
        size_offsets.join(_compute_source_targets(sources, config), "origin"),
        ["origin", "size"],
    )
    return joined.select(
        *_CELL_KEY, "source_size", "target", cell_offset.alias("before")
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling over one row per source: target = min(weight * shared level, cap).

    Sources reach their caps in order of cap / weight. Assuming the first k are capped gives a lower bound
    on the true level that is exact for the correct k, so the maximum over all k is used.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_repeats)
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    capped_size = F.coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    capped_weight = F.sum(weight).over(cap_window) - weight
    budget = F.sum("source_size").over(global_window) * float(config.scale)
    level = F.try_divide(
        budget - capped_size, F.sum(weight).over(global_window) - capped_weight
    )
    source_levels = sources.withColumn("weight", _source_weight(config)).withColumn(
        "level", F.when(weight > 0, level)
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    )
    return source_levels.select("origin", "source_size", target.alias("target"))


def _source_weight(config: MixConfig) -> Column:
    source = F.col("origin.source")
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        return F.coalesce(*weight_cases, F.lit(0.0))
    weight_index = (
        F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    ) % len(config.weights)
    return F.lit([float(weight) for weight in config.weights])[weight_index]
