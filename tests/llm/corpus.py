"""Helpers for building small test corpora. All texts, addresses and labels are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flagfall.cluster import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded   on both sides  ",
    "line\nline\n\nline\r\n \n \nline",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße ǅ e\u0301 ﬁ",
    "no\u00a0break\u2028and\x85next\x1cfield\u3000wide\x00nul",
    "漢字かな交じり文 😀👩‍👩‍👧 \U0010ffff ١٢٣ ½ 2024",
    "it's WE'LL #*$%&|<> a|b <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> <unk> <0x41>",
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text, lower=False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWER) if lower else text or "",
    )


def random_text(seed, n_words=120) -> str:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) pairs or plain texts, which use their index as doc_id."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: F.lit("decoy") for name in names})


def read_table_rows(data_dir, table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}
