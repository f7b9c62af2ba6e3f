"""Words and word n-grams as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.exact_dedup import folded

#: ASCII characters that are neither letters nor digits; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-case words of a text; null has none."""
    return F.array_remove(F.split(folded(text), SEPARATORS), "")


def grams(words: Column, width: int) -> Column:
    """Every run of ``width`` consecutive words, as an array of structs; shorter texts have none."""
    count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(words, k + 1, count).alias(f"w{k}") for k in range(width)))


def broadcast_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Broadcast a table of short rows after counting them; a longer table takes part in an ordinary join."""
    return F.broadcast(df) if df.count() <= rows else df
