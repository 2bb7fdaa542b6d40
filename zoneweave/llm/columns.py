"""Column expressions shared by multiple operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a reproducible pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / float(1 << 52)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the first of ``n_folds`` folds; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
