"""Bounded samples of rows, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share(*keys: str | Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone and looks random."""
    return (F.xxhash64(F.lit("sample"), *keys) / F.lit(2.0 ** 64)) + F.lit(0.5)


def fold(doc_id: str | Column, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by the crc32 of its id as text."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def about(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Of many rows a random share of about ``rows``; of fewer, all."""
    count = df.count()
    return df if count <= rows else df.where(share(*keys) < rows / count)
