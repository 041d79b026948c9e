"""Text quality filters based on word counts, repetition, and zstandard compression ratio."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paperloom.llm.columns import (
    WHITE_SPACE,
    let,
    encode_utf8,
    hash_128,
    with_struct_fields,
)

# Each band is (text length in bytes, min ratio, max ratio), where ratio is compressed size / uncompressed size.
Bands = tuple[tuple[int, float, float], ...]

# Corpus-independent hard limits: from about half the typical ratio of prose to just below that of random Base64.
OUTER_BANDS = (
    (64, 0.50, 1.25),
    (256, 0.34, 0.91),
    (512, 0.29, 0.83),
    (1024, 0.25, 0.77),
    (4096, 0.18, 0.70),
    (16_384, 0.15, 0.66),
    (65_536, 0.12, 0.64),
    (1_048_576, 0.08, 0.64),
)

_SYMBOLS = b"#*$%&|<>"
# Stripping whitespace and UTF-8 continuation bytes leaves one byte per non-whitespace code point.
_NON_WORD_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_TYPE = pa.struct(
    [(name, pa.int64()) for name in _COUNT_COLUMNS]
    + [
        (name, pa.float64())
        for name in (
            "ratio",
            "min_ratio",
            "max_ratio",
            "repetitive_share",
            "incompressible_share",
        )
    ]
)
_PARTS_TYPE = pa.list_(
    pa.struct(
        {
            "is_chunk": pa.bool_(),
            "size": pa.int64(),
            "ratio": pa.float64(),
            "weight": pa.int64(),
        }
    )
)

_BINS_PER_DOUBLING = 2
# Weight of one text in a bin. Integer weights make sums independent of aggregation order.
_TEXT_WEIGHT = 1 << 20
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MAX_TEXT_BYTES = 1 << 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text must have at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated trigrams.

    Its compression ratio must fall within the band for its length. It is also split into chunks of ``chunk_bytes``,
    each checked against the band for its own length, and at most ``max_odd_share`` of its bytes may be in outlier
    chunks. This catches a mix of padding and noise whose overall ratio looks like prose.

    Bands are fitted to the corpus. In each length bin with at least ``min_bin_texts`` texts, they extend
    ``deviations_below`` and ``deviations_above`` robust standard deviations from the median ratio, and at least
    ``min_margin`` times the median, so that a low-variance bin does not reject small differences. The upper margin
    is wider because prose with a richer vocabulary has a higher ratio. Other lengths are interpolated on a log
    scale. ``bands`` sets hard limits that always apply, and is the fallback when no bin has enough texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = OUTER_BANDS
    chunk_bytes: int = 2048
    max_odd_share: float = 0.3
    level: int = 3
    deviations_below: float = 3.5
    deviations_above: float = 7.0
    min_margin: float = 0.05
    min_bin_texts: int = 30


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics, ``base_failed``, ``kept`` and the rejection ``reason``, without shuffling any text.

    The count metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words``. The compression metrics are the full text's ``ratio``, its bounds
    ``min_ratio`` and ``max_ratio``, and the fractions of its bytes in chunks below and above their bands.

    A null or empty text has zero counts and a null ratio, and is rejected as too short. The input is scanned twice,
    first by ``fit_bands``. Duplicate rows, partitioning and other columns do not affect the result. Empty input
    returns no rows.
    """
    return with_struct_fields(
        documents, _build_quality_column(documents, rules, text_column)
    )


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding columns."""
    return documents.where(_build_quality_column(documents, rules, text_column)["kept"])


def fit_bands(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> tuple[Bands, Bands]:
    """Fit compression ratio bands for full texts and for chunks from the quartiles of each length bin.

    Each distinct text counts once per bin, regardless of how many duplicates or chunks it has. Texts already
    rejected by the word rules or ``rules.bands`` are excluded.
    """

    @F.arrow_udf(from_arrow_type(_PARTS_TYPE))
    def compute_ratios(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        return pa.array(
            [
                _compute_weighted_ratios(text.as_py(), compressor, rules)
                for text in texts
            ],
            _PARTS_TYPE,
        )

    deduplicated = documents.select(
        *hash_128(text_column), compute_ratios(encode_utf8(text_column)).alias("parts")
    ).distinct()
    # Use inline_outer: with inline, Spark would infer a filter that evaluates the UDF again for every text.
    # Rounding caps the number of distinct values that percentile tracks, regardless of corpus size.
    bins = (
        deduplicated.select(F.inline_outer("parts"))
        .groupBy("is_chunk", F.floor(F.log2("size") * _BINS_PER_DOUBLING).alias("bin"))
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr(
                "pow(2, percentile(floor(log2(size) * 256) / 256, 0.5, weight)) AS size"
            ),
            F.expr(
                "percentile(rint(ratio * 2000) / 2000, array(0.25, 0.5, 0.75), weight) AS quartiles"
            ),
        )
        .where(F.col("weight") >= rules.min_bin_texts * _TEXT_WEIGHT)
        .collect()
    )
    bins.sort(key=lambda row: row.bin)
    return tuple(
        _bands_from_bins([row for row in bins if row.is_chunk == is_chunk], rules)
        for is_chunk in (False, True)
    )


def _bands_from_bins(bins: list[Row], rules: QualityRules) -> Bands:
    if not bins:
        return rules.bands
    sizes = [round(row.size) for row in bins]
    q1, medians, q3 = np.array([row.quartiles for row in bins]).T
    stddevs = (q3 - q1) / _NORMAL_IQR
    min_margins = rules.min_margin * medians
    lower_margins, upper_margins = (
        np.maximum(n * stddevs, min_margins)
        for n in (rules.deviations_below, rules.deviations_above)
    )
    bounds = np.column_stack([medians - lower_margins, medians + upper_margins])
    # A median filter over each bin and its two neighbours corrects bins dominated by one group of near-duplicates.
    bounds[1:-1] = np.median([bounds[:-2], bounds[1:-1], bounds[2:]], axis=0)
    bands = [(size, *pair) for size, pair in zip(sizes, bounds.tolist())]
    # Extend the first band to the lower edge of its bin.
    if (bin_start := math.ceil(2 ** (bins[0].bin / _BINS_PER_DOUBLING))) < sizes[0]:
        bands.insert(0, (bin_start, *bands[0][1:]))

    # Longer texts compress better, so extrapolate the lower bound past the last bin using the trend of the medians.
    middle = (len(bins) - 1) // 2
    trend = (
        [*zip(sizes, medians)][middle:]
        if sizes[-1] >= 2 * sizes[middle]
        else OUTER_BANDS
    )
    (first_size, first_ratio, *_), (last_size, last_ratio, *_) = trend[0], trend[-1]
    decay_per_doubling = min(
        1.0, float(last_ratio / first_ratio) ** (1 / math.log2(last_size / first_size))
    )
    while bands[-1][0] < _MAX_TEXT_BYTES:
        size, low, high = bands[-1]
        bands.append((2 * size, low * decay_per_doubling, high))
    return tuple(bands)


def _build_quality_column(
    documents: DataFrame, rules: QualityRules, text_column: str
) -> Column:
    fitted_bands = fit_bands(documents, rules, text_column)

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            [
                _compute_text_counts(text)
                + _compute_compression_metrics(text, compressor, rules, *fitted_bands)
                for text in raw_texts
            ],
            _METRICS_TYPE,
        )

    def apply_rules(metrics: Column) -> Column:
        too_short, too_many_repeats = _check_word_rules(metrics, rules)
        outlier_share = metrics["repetitive_share"] + metrics["incompressible_share"]
        reason = (
            F.when(too_short, "too_short")
            .when(too_many_repeats, "repeated_words")
            .when(metrics["ratio"] < metrics["min_ratio"], "repetitive")
            .when(metrics["ratio"] > metrics["max_ratio"], "incompressible")
            .when(outlier_share > rules.max_odd_share, "odd_chunks")
        )
        fields = {name: metrics[name] for name in _METRICS_TYPE.names}
        fields |= {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return let(compute_metrics(encode_utf8(text_column)), apply_rules)


def _check_word_rules(
    counts: Column | dict[str, int], rules: QualityRules
) -> tuple[Column | bool, Column | bool]:
    """Return whether the text is too short and whether it has too many repeated words."""
    n_words = counts["n_words"]
    return (
        n_words < rules.min_words,
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words,
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        [start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
        if len(trigram_counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def _compute_compression_ratios(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and compression ratios of the full text (index 0) and of each chunk."""
    parts = [
        text,
        *(
            text[start : start + rules.chunk_bytes]
            for start in range(0, len(text), rules.chunk_bytes)
        ),
    ]
    sizes = np.array([len(part) for part in parts])
    return sizes, np.array([len(compressor.compress(part)) for part in parts]) / sizes


def _get_ratio_bounds(
    sizes: np.ndarray, *all_bands: Bands
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tightest lower and upper ratio bounds across ``all_bands`` for each size."""
    low, high = 0, np.inf
    for bands in all_bands:
        lengths, lows, highs = zip(*bands)
        # Any ratio passes below the first band, where data is too sparse or the zstd frame header dominates the size.
        low = np.maximum(low, np.interp(np.log(sizes), np.log(lengths), lows, left=0))
        high = np.minimum(
            high, np.interp(np.log(sizes), np.log(lengths), highs, left=np.inf)
        )
    return low, high


def _compute_weighted_ratios(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> list[tuple]:
    if not text or any(
        _check_word_rules(dict(zip(_COUNT_COLUMNS, _compute_text_counts(text))), rules)
    ):
        return []
    sizes, ratios = _compute_compression_ratios(text, compressor, rules)
    low, high = _get_ratio_bounds(sizes[:1], rules.bands)
    if not low[0] <= ratios[0] <= high[0]:
        return []
    text_stats, *chunk_stats = zip(sizes.tolist(), ratios.tolist())
    size_counts = Counter(size for size, _ in chunk_stats)
    weighted_chunks = [
        (True, size, ratio, math.ceil(_TEXT_WEIGHT / size_counts[size]))
        for size, ratio in chunk_stats
    ]
    return [(False, *text_stats, _TEXT_WEIGHT), *weighted_chunks]


def _compute_compression_metrics(
    text: bytes,
    compressor: zstandard.ZstdCompressor,
    rules: QualityRules,
    text_bands: Bands,
    chunk_bands: Bands,
) -> tuple[float | None, ...]:
    if not text:
        return None, None, None, 0.0, 0.0
    sizes, ratios = _compute_compression_ratios(text, compressor, rules)
    (min_ratio,), (max_ratio,) = _get_ratio_bounds(sizes[:1], text_bands, rules.bands)
    # A single chunk is the full text, so it uses the full-text bounds.
    low, high = (
        _get_ratio_bounds(sizes[1:], chunk_bands, rules.bands)
        if len(sizes) > 2
        else (min_ratio, max_ratio)
    )
    outlier_shares = [
        sizes[1:][is_outlier].sum() / len(text)
        for is_outlier in (ratios[1:] < low, ratios[1:] > high)
    ]
    return ratios[0], min_ratio, max_ratio, *outlier_shares
