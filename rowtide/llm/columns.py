"""Column expressions and projections shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

from rowtide.frames import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_bytes(text: Column) -> Column:
    """Encode text as UTF-8, treating null as empty. UDFs take bytes to tolerate malformed text."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in temp_columns.items())
    )


def unnest_columns(rows: DataFrame, result_columns: dict[str, Column]) -> DataFrame:
    """Undo :func:`nest_columns` and add the result columns, replacing any with the same name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(quoted(name), column)
    return rows.select(row.alias("row")).select("row.*")


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame as the build side of a shuffle hash join with documents. This avoids
    sorting the document text or broadcasting data that grows with the corpus."""
    return narrow_df.hint("shuffle_hash")
