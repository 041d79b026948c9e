"""Per-file license detection by TF-IDF cosine similarity to templates, falling back to the nearest license file."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.columns import encode_utf8
from paperloom.llm.joins import salted_join
from paperloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    UNRECOGNIZED,
)
from paperloom.llm.scratch import workspace
from paperloom.sources.storage import materialize

# A candidate header must contain one of these keywords. License files are always compared in full as well.
_LICENSE_KEYWORDS = (
    "licen",
    "released under",
    "distributed under",
    "redistribut",
    "permission",
    "rights",
    "public domain",
    "cc0",
)
# A candidate header is a sentence, a line, or up to this many consecutive paragraphs.
_HEADER_PARAGRAPHS = 8

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w-]+(\.\d+)?|\.lesser|\.lib)?(\.(txt|md|rst))?$"
_TOKEN_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_DIGIT_PATTERN = re.compile(r"\d")
_ARTICLES = {"a", "an", "the"}
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.;!])\s+(?=\D)")
_COMMENT_PREFIXES = ("#", "//", "/*", "*", "--", ";", "%")


class _TemplateMatch(NamedTuple):
    """A text span, the index of its best-matching template, and their cosine similarity."""

    start: int
    stop: int
    number: int
    cosine: float


class TemplateIndex:
    """An inverted index of the templates' L2-normalized TF-IDF vectors over unigrams and bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.licenses = [spdx for spdx, _ in templates]
        self.counts = counts = [_count_ngrams(text) for _, text in templates]
        # Document frequency counts licenses, so a name keeps a high IDF however many templates repeat it.
        self.used = term_license_pairs = {
            (term, spdx) for spdx, terms in zip(self.licenses, counts) for term in terms
        }
        n_licenses = len(set(self.licenses))
        frequencies = Counter(term for term, _ in term_license_pairs)
        self.idf = {
            term: math.log(1 + n_licenses / frequency)
            for term, frequency in frequencies.items()
        }
        self.unknown_idf = math.log(1 + n_licenses)
        vectors = [self._weigh(terms) for terms in counts]
        self.norms = [math.hypot(*vector.values()) for vector in vectors]
        postings = defaultdict(dict)
        for template_id, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings[term][template_id] = weight / self.norms[template_id]
        self.postings = {
            term: (np.array([*entries]), np.array([*entries.values()]))
            for term, entries in postings.items()
        }

    def nearest(self, text: str) -> tuple[int, float]:
        """Return the index and cosine similarity of the best-matching template. Ties go to the lowest index."""
        vector = self._weigh(_count_ngrams(text))
        dot_products = np.zeros(len(self.licenses))
        for term, weight in vector.items():
            if term in self.postings:
                template_ids, weights = self.postings[term]
                dot_products[template_ids] += weight * weights
        best = int(dot_products.argmax())
        return best, min(1.0, dot_products[best] / (math.hypot(*vector.values()) or 1))

    def may_mean(self, text: str, template_id: int, spdx: str) -> bool:
        """Return whether ``text`` omits the template's version and matches only on terms that ``spdx`` also uses."""
        shared = _count_ngrams(text).keys() & self.counts[template_id].keys()
        versions = set(filter(_DIGIT_PATTERN.search, self.counts[template_id]))
        return (
            bool(versions)
            and not versions & shared
            and all((term, spdx) in self.used for term in shared)
        )

    def _weigh(self, terms: Counter) -> dict[str, float]:
        return {
            term: (1 + math.log(count)) * self.idf.get(term, self.unknown_idf)
            for term, count in terms.items()
        }


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_cosine: float = 0.7,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each file's id, path, ``is_license_file``, ``license``, ``cosine`` and ``inherited_from``.

    Declared licenses are detected by matching headers anywhere in the text to their nearest templates, with a
    similarity of at least ``min_cosine``. Where headers overlap, the longest template takes precedence. The
    licenses are sorted and joined with " AND ", and ``cosine`` is their minimum similarity. A license file
    with no match is ``UNRECOGNIZED``. A file with no declared license inherits from the license files in the
    nearest ancestor directory that has any, also joined with " AND ". ``inherited_from`` is that directory,
    or "" for the root.

    Paths are split on slashes, ignoring empty and "." segments. A file with a null path neither inherits nor
    propagates a license, and null or empty text declares none. Duplicate rows get identical results.
    ``license`` is null if none is declared or inherited. Empty input returns no rows.
    """
    parts = F.filter(F.split(path_column, "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.coalesce(
        F.try_element_at(parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    annotated = files.select(
        F.col(id_column).alias("id"),
        F.col(path_column).alias("path"),
        F.array_join(
            F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        _detect_declared_licenses(
            encode_utf8(text_column),
            is_license_file,
            TemplateIndex(templates),
            min_cosine,
        ).alias("own"),
    )
    with workspace(files.sparkSession):
        scanned = materialize(
            annotated.withColumn(
                "directory", F.struct(F.col("directory").alias("name"))
            )
        )
        directories = materialize(
            scanned.groupBy("directory").agg(F.count("*").alias("n_rows"))
        )
        inherited_licenses = materialize(
            _find_inherited_licenses(directories, scanned.filter("is_license_file"))
        )

    should_inherit = F.isnull("own.license")
    return salted_join(
        scanned, inherited_licenses, ["directory"], "left", directories
    ).select(
        F.col("id").alias(id_column),
        F.col("path").alias(path_column),
        "is_license_file",
        F.coalesce("own.license", "nearest.license").alias("license"),
        F.when(should_inherit, F.col("nearest.cosine"))
        .otherwise(F.col("own.cosine"))
        .alias("cosine"),
        F.when(should_inherit, F.col("nearest.ancestor")).alias("inherited_from"),
    )


def _find_inherited_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the licenses of each directory's deepest ancestor (including itself) that contains license files."""
    spdx_ids = F.array_distinct(
        F.flatten(F.collect_set(F.split("own.license", " AND ")))
    )
    licensed_dirs = license_files.groupBy(
        F.col("directory.name").alias("ancestor")
    ).agg(
        F.array_join(F.sort_array(spdx_ids), " AND ").alias("license"),
        F.min("own.cosine").alias("cosine"),
    )
    ancestors = (
        directories.filter("directory.name IS NOT NULL")
        .selectExpr("directory", "split(directory.name, '/') AS parts")
        .selectExpr("*", "explode(sequence(0, size(parts))) AS depth")
        .selectExpr(
            "directory", "depth", "array_join(slice(parts, 1, depth), '/') AS ancestor"
        )
    )
    deepest = F.max(F.struct("depth", "ancestor", "license", "cosine")).alias("nearest")
    return (
        salted_join(ancestors, licensed_dirs, ["ancestor"])
        .groupBy("directory")
        .agg(deepest)
    )


def _detect_declared_licenses(
    text: Column, is_license_file: Column, index: TemplateIndex, min_cosine: float
) -> Column:
    @F.arrow_udf("struct<license: string, cosine: double>")
    def detect(texts: pa.Array, license_file_flags: pa.Array) -> pa.Array:
        find_nearest = lru_cache(maxsize=1024)(index.nearest)
        results = []
        for value, match_full_text in zip(texts, license_file_flags.to_pylist()):
            body = value.as_py().lower().decode(errors="replace")
            if cosines := _match_licenses(
                body, match_full_text, index, find_nearest, min_cosine
            ):
                results.append((" AND ".join(sorted(cosines)), min(cosines.values())))
            else:
                results.append((UNRECOGNIZED if match_full_text else None, None))
        return pa.array(
            results, pa.struct([("license", pa.string()), ("cosine", pa.float64())])
        )

    return detect(text, is_license_file)


def _match_licenses(
    text: str,
    match_full_text: bool,
    index: TemplateIndex,
    find_nearest: Callable[[str], tuple[int, float]],
    min_cosine: float,
) -> dict[str, float]:
    """Map each license declared in a separate span of lowercased ``text`` to its top match's cosine similarity."""

    def score_match(match: _TemplateMatch) -> float:
        return match.cosine**2 * index.norms[match.number]

    def improves_without(owner: _TemplateMatch, match: _TemplateMatch) -> bool:
        """Check whether ``owner`` fits its template better without ``match``, as when it spans an adjacent notice."""
        template_id, cosine = find_nearest(
            f"{text[owner.start : match.start]} {text[match.stop : owner.stop]}"
        )
        return template_id == owner.number and cosine > owner.cosine

    spans = dict.fromkeys(
        [*_find_header_spans(text), *[(0, len(text))] * match_full_text]
    )
    candidates = (
        _TemplateMatch(start, stop, *find_nearest(text[start:stop]))
        for start, stop in spans
    )
    matches = sorted(
        (match for match in candidates if match.cosine >= min_cosine),
        key=score_match,
        reverse=True,
    )
    matches = [
        match
        for match in matches
        if index.licenses[match.number] != ALL_RIGHTS_RESERVED
    ] or matches
    if not matches:
        return {}
    cosines = {}
    owners = np.full(len(text), -1, np.int32)
    for rank, match in enumerate(matches):
        if all(
            owner < 0 or improves_without(matches[owner], match)
            for owner in np.unique(owners[match.start : match.stop])
        ):
            owners[match.start : match.stop] = rank
            # License texts repeat their title without a version, which matches other versions equally well.
            if not any(
                index.may_mean(text[match.start : match.stop], match.number, spdx)
                for spdx in cosines
            ):
                cosines.setdefault(index.licenses[match.number], match.cosine)
    return cosines


def _count_ngrams(text: str) -> Counter:
    words = [
        word
        for word in _TOKEN_PATTERN.findall(text.lower().replace("licenc", "licens"))
        if word not in _ARTICLES
    ]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _has_license_keyword(text: str) -> bool:
    unwrapped = " ".join(text.splitlines())
    return any(keyword in unwrapped for keyword in _LICENSE_KEYWORDS)


def _find_keyword_sentence_spans(
    text: str, start: int, stop: int
) -> Iterator[tuple[int, int]]:
    """Return the spans of sentences between ``start`` and ``stop`` that contain a license keyword."""
    bounds = [
        start,
        *(
            pos
            for gap in _SENTENCE_END_PATTERN.finditer(text, start, stop)
            for pos in gap.span()
        ),
        stop,
    ]
    return (
        span
        for span in zip(bounds[::2], bounds[1::2])
        if _has_license_keyword(text[slice(*span)])
    )


def _find_header_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` offsets of candidate license headers in lowercased ``text``."""
    if not _has_license_keyword(text):
        return
    starts = accumulate(map(len, text.splitlines(keepends=True)), initial=0)
    lines = [
        (line, start, start + len(line))
        for line, start in zip(text.splitlines(), starts)
    ]
    # Split paragraphs at lines with no tokens and wherever a comment block starts or ends.
    blocks = groupby(
        lines,
        lambda line: _TOKEN_PATTERN.search(line[0])
        and line[0].lstrip().startswith(_COMMENT_PREFIXES),
    )
    text_blocks = (
        list(block) for is_comment, block in blocks if is_comment is not None
    )
    paragraphs = [(block[0][1], block[-1][2]) for block in text_blocks]
    for line, start, stop in lines:
        if _has_license_keyword(line):
            yield start, stop
            yield from _find_keyword_sentence_spans(text, start, stop)
    for i, (start, stop) in enumerate(paragraphs):
        if _has_license_keyword(text[start:stop]):
            yield from _find_keyword_sentence_spans(text, start, stop)
            yield from (
                (start, end) for _, end in paragraphs[i : i + _HEADER_PARAGRAPHS]
            )
