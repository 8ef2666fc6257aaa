"""Spark text expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row for `body`. Spark otherwise re-evaluates it at each use in an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Assign each row a deterministic fold: the CRC-32 of the key as a string, modulo `n_folds`."""
    return F.crc32(null_to_empty(key_col).cast("binary")) % n_folds
