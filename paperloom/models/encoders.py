"""Encoders convert a batch of texts to vectors. Neither implementation here needs a pretrained model."""

import hashlib
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperloom.functions.matrices import list_parent_indices, sum_rows_by_label
from paperloom.functions.text import TOKEN_CHARACTERS


class Encoder(Protocol):
    """A picklable text encoder. Vectors are compared by cosine similarity and need not be normalised."""

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row per text. A row must not depend on the other texts in the batch."""


class TokenEncoder(Protocol):
    """An encoder that also exposes per-token vectors, for late interaction."""

    def encode_tokens(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return a matrix for each text, with one row per token."""

    def pool(self, token_vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Pool token vectors into one row per text."""


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing (Weinberger et al. 2009), which captures lexical overlap rather than semantics.

    Each distinct token adds 1 or -1 to one component. The first four bytes of its MD5 choose the
    component and the next bit chooses the sign. The values are small integers, so dot products are exact.
    """

    width: int = 256

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        terms, text_idx, term_idx = _distinct_terms(texts)
        digests = b"".join(
            [hashlib.md5(term).digest() for term in np.asarray(terms.cast(pa.binary()))]
        )
        hashes = np.frombuffer(digests, ">u4").reshape(-1, 4)
        components = hashes[:, 0] % self.width
        signs = np.where(hashes[:, 1] < 1 << 31, 1.0, -1.0)
        sums = np.bincount(
            text_idx * self.width + components[term_idx],
            signs[term_idx],
            len(texts) * self.width,
        )
        return sums.reshape(len(texts), self.width)


@dataclass(frozen=True, eq=False)
class TermVectorEncoder:
    """Sums one learned vector per distinct token whose CRC-32 maps to one of the known ``buckets``."""

    n_buckets: int
    buckets: pa.Array
    vectors: np.ndarray

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        terms, text_idx, term_idx = _distinct_terms(texts)
        hashes = np.fromiter(
            map(zlib.crc32, np.asarray(terms.cast(pa.binary()))), np.int64
        )
        vector_idx = (
            pc.index_in(hashes % self.n_buckets, self.buckets)
            .fill_null(-1)
            .to_numpy()[term_idx]
        )
        # Sum in a fixed order so that identical texts get bit-identical vectors.
        order = np.lexsort((vector_idx, text_idx))
        known_idx = order[vector_idx[order] >= 0]
        return sum_rows_by_label(
            text_idx[known_idx], self.vectors[vector_idx[known_idx]], len(texts)
        )


def _distinct_terms(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the sorted, distinct (text index, term index) pairs as two parallel arrays."""
    lowercased = pa.array([text.lower() for text in texts], pa.string())
    words = pc.ascii_split_whitespace(
        pc.replace_substring_regex(lowercased, f"[^{TOKEN_CHARACTERS} ]+", " ")
    )
    encoded = words.flatten().dictionary_encode()
    is_term = pc.binary_length(words.flatten()).to_numpy() > 0
    pairs = np.sort(
        (list_parent_indices(words) << 32 | encoded.indices.to_numpy())[is_term]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF
