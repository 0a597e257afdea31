"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from panelspark.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or spaces."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with the caller's other columns."""
    return docs.select(
        quoted_col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, used to choose the shard count for a corpus."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as written in a schema string."""
    return df.schema[name].dataType.simpleString()


def row_hash(df: DataFrame) -> Column:
    """Hash all columns to distinguish rows with the same id. The hash does not depend on partitioning."""
    hash_inputs = []
    for field in df.schema:
        value = quoted_col(field.name)
        is_hashable = isinstance(field.dataType, (NumericType, TimestampType))
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return F.xxhash64(*hash_inputs)
