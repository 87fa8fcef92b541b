"""Tokenization and Unicode helpers for post text.

Text is split only on the space character U+0020, so tabs, line breaks and other whitespace stay
inside tokens. Tokenization preserves case, punctuation and Unicode normalization form.
"""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, as_column

HASHTAG_PREFIX = "#"
MENTION_PREFIX = "@"


def _extract_matching_tokens(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(f" ({pattern})"), 1)


def pieces(text: ColumnOrName) -> Column:
    """Split text into non-empty tokens, preserving order."""
    return _extract_matching_tokens(text, "[^ ]+")


def tags(text: ColumnOrName, prefix: str = HASHTAG_PREFIX) -> Column:
    """Extract tokens that start with ``prefix``, including duplicates and the bare prefix."""
    return _extract_matching_tokens(text, f"{re.escape(prefix)}[^ ]*")


def words(text: ColumnOrName) -> Column:
    """Extract non-empty tokens that are not hashtags."""
    return _extract_matching_tokens(text, f"[^ {HASHTAG_PREFIX}][^ ]*")


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def utf16_length(text: ColumnOrName) -> Column:
    """Count UTF-16 code units as browsers do: characters above U+FFFF count twice, null is 0."""
    num_bytes = F.octet_length(F.encode(text, "UTF-16BE"))
    return F.zeroifnull(F.shiftright(num_bytes, 1)).cast("long")


def base_tag(tag: ColumnOrName) -> Column:
    """Normalize a tag to lowercase NFKC and strip trailing punctuation and whitespace.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct tags.
    """

    def normalize_tag(raw_tag: str) -> str:
        normalized = unicodedata.normalize("NFKC", raw_tag).lower()
        end = len(normalized)
        while end > 1 and (
            normalized[end - 1] in " \t\n\r"
            or unicodedata.category(normalized[end - 1]).startswith("P")
        ):
            end -= 1
        return normalized[:end]

    @F.pandas_udf("string")
    def normalize_tags(raw_tags: pd.Series) -> pd.Series:
        return raw_tags.map(normalize_tag, na_action="ignore")

    return normalize_tags(tag)
