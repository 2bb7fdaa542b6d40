"""Column name validation and normalization."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def clean_header(header: str) -> str:
    """Trim a header and replace each remaining space with an underscore, preserving case."""
    return header.strip().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names, raising ``ValueError`` on case-insensitive duplicates."""
    names = [clean_header(name) for name in df.columns]
    lowercase_names = [name.lower() for name in names]
    duplicates = sorted(
        {name for name in names if lowercase_names.count(name.lower()) > 1}
    )
    if duplicates:
        raise ValueError(f"Headers clash once cleaned: {', '.join(duplicates)}")
    return df.toDF(*names)
