"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with replacement characters for invalid UTF-8, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which gives the same result as ``translate`` much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def content_hash(content: Column) -> Column:
    """Return the MD5 hash as 16 bytes. It is non-nullable, so joins do not recompute it for a null check."""
    return F.coalesce(F.unhex(F.md5(content)), F.lit(b""))


def collision_resistant_hash(content: Column) -> Column:
    """Return the SHA-256 hash truncated to 16 bytes, which, unlike MD5, has no known collisions.

    Use this instead of :func:`content_hash` when hash matches are not verified by comparing the content.
    """
    return F.coalesce(F.unhex(F.substring(F.sha2(content, 256), 1, 32)), F.lit(b""))


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal column from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
