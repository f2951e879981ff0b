"""Small test corpora. All texts, languages and addresses are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "ka": ["ka", "ki", "ku", "ta", "to", "mi", "na", "shi", "ro", "yu"],
    "ol": ["ol", "berg", "schw", "und", "eich", "ü", "pf", "er", "heit", "öz"],
    "zh": ["же", "ст", "во", "ни", "ка", "ро", "ль", "да", "по", "ми"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Ünï ÇODE İ ß ſ \u212a 😀 漢字 e\u0301",
    "no\u00a0break\u2003em\u0085next\x1cfile \u00a0 \u3000",
    "\x00 nul \x7f",
    "  lead and trail  \r\n\r\nline\nline\n\n",
    "12 345 #*$%&|<> ...",
    "it's we'll 'd <|endoftext|>",
]

# Two different texts with the same MD5 digest, as published by Marc Stevens.
MD5_COLLISION_PAIR = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]

# Column names that collide with the operators' output and temporary columns, or that need quoting.
CLASHING_NAMES = """
    row row_number content digest count suspect keeper kept keep_id group_size node component component_id n_shingles
    score held_out label word words ids start length offset pool key turn n_words lang_pred _word _bits _block a.b
""".split()


def generate_prose(seed: int, n_words: int, lang: str = "ka") -> str:
    """Generate synthetic text. About a third of the words are single syllables, which act as stop words."""
    rng = random.Random(f"{lang}{seed}")
    syllable_counts = rng.choices([1, 3, 4], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) + "." * (rng.random() < 0.08)
        for count in syllable_counts
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding columns to test name collisions."""
    records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        partitions
    )
    extra_cols = [
        F.lit(name if len(name) % 2 else None).cast("string").alias(name)
        for name in CLASHING_NAMES
    ]
    return df.select("*", *extra_cols)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and null ids."""
    texts = [*EDGE_CASE_TEXTS, generate_prose(-1, 30_000), generate_prose(-2, 40)]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_prose(-3, 40)), (None, None)]


def make_tokenizer_fuzz_texts(count: int = 3000) -> list[str]:
    """Generate short random strings that exercise the boundaries of a tokenizer's split pattern."""
    rng = random.Random(count)
    fragments = [
        *"   \n\t\r\v\x1c\u00a0\u0085\u2003\u2028\u3000\u180e'sdéà漢😀1²!.",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]
