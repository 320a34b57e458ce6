"""Document keys and key-based filtering shared by the operators.

IDs may be duplicated or null. A document is identified by a composite key of its ID and a hash of its
text (``variant``), so rows with the same ID but different text never get each other's results. Rows with
the same ID and text are duplicates of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnLike) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def sanitize_text(text: ColumnLike) -> Column:
    """Convert null to an empty string and replace invalid UTF-8, so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(text))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the join key ``(doc_id, variant)``. Using a struct lets it match even when the ID is null."""
    text_hash = F.xxhash64(text_or_empty(text_col))
    return F.struct(F.col(id_col).alias("doc_id"), text_hash.alias("variant")).alias(
        "document"
    )


def row_struct() -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each key in the ``document`` column of ``keys_df``.

    Rows are partially deduplicated before the shuffle, which the join then reuses. If duplicates differ in
    other columns, a hash of those columns is the tiebreaker, so the result is deterministic.
    """
    # Match the key types exactly: an implicit cast in the join would shuffle the rows a second time.
    join_key = (
        document_key(id_col, text_col)
        .cast(keys_df.schema["document"].dataType)
        .alias("document")
    )
    dedup_window = Window.partitionBy("document").orderBy("precedence")
    return (
        docs.select(join_key, row_struct())
        .withColumn(
            "precedence", F.xxhash64(F.col("row").dropFields(text_col).cast("string"))
        )
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
        .join(keys_df.select("document"), "document", "left_semi")
        .select("row.*")
    )
