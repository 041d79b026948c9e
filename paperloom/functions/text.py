"""Text helpers for whitespace handling, tokenisation and sentence splitting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four information separators: the characters that str.strip() removes.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
TOKEN_CHARACTERS = r"\p{L}\p{N}"
TOKEN_PATTERN = f"[{TOKEN_CHARACTERS}]+"
# Matches one character, then everything through the next terminator and its spaces, or the next run of newlines.
# Avoids a lazy quantifier, which would test every delimiter at every character.
SENTENCE_PATTERN = r"(?s).(?:[^.!?\n]++|[.!?](?! ))*+(?:[.!?] ++|\n++)?"

_PYTHON_TOKEN_PATTERN = re.compile(r"[^\W_]+")


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return ~F.coalesce(F.regexp_like(text, F.lit(f"[^{WHITE_SPACE}]")), F.lit(False))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. The lookbehind avoids rescanning long runs of inner whitespace."""
    space = f"[{WHITE_SPACE}]"
    return F.regexp_replace(
        text, rf"\A{space}++|{space}(?<!{space}{space}){space}*+\z", ""
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8. Invalid input returns null rather than being replaced or repaired."""
    content = F.col(content) if isinstance(content, str) else content
    return F.try_validate_utf8(content.cast("string"))


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def terms(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokens(text))


def term_set(text: str | None) -> set[str]:
    """Return the distinct tokens as a set. Equivalent to ``terms``, for plugins that run in Python."""
    return set(_PYTHON_TOKEN_PATTERN.findall(text.lower())) if text else set()


def sentences(text: Column | str, max_chars: int | None = None) -> Column:
    """Split the text into sentences, keeping delimiters so that concatenating them restores the text.

    If ``max_chars`` is set, longer sentences are split into segments of at most that length.
    """
    matches = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    if max_chars is None:
        return matches

    def split_long_sentence(sentence: Column) -> Column:
        segments = F.regexp_extract_all(sentence, F.lit(f"(?s).{{1,{max_chars}}}+"), 0)
        return F.when(F.octet_length(sentence) > max_chars, segments).otherwise(
            F.array(sentence)
        )

    return F.flatten(F.transform(matches, split_long_sentence))


def format_byte_size(n_bytes: Column) -> Column:
    """Format a byte count in powers of 1024 with one decimal, rounding half to even: 1280 becomes ``1.2KB``."""
    units = ["B", "KB", "MB", "GB", "TB"]
    power = F.least(
        ((F.length(F.bin(n_bytes)) - 1) / 10).cast("int"), F.lit(len(units) - 1)
    )
    amount = F.bround(n_bytes / F.pow(F.lit(1024), power), 1).cast("decimal(20,1)")
    return F.concat(amount.cast("string"), F.get(F.lit(units), power))
