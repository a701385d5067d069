"""Helpers and column expressions shared by all operators that read document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

_MAX_DOC_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(col_name: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` cleaned by ``sanitize_text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def doc_order_key() -> Column:
    """Return a sort key that orders documents by ``doc_id``, nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def document_key() -> Column:
    """Return a 64-bit hash of ID and text, for use as a join key when IDs may repeat or be null."""
    return xxhash64(doc_order_key(), sanitize_text())


def in_fold(n_folds: int, fold: int) -> Column:
    """Check fold membership by CRC-32 of ``doc_id`` as a string. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def in_sample(sample_size: Column | int, total_docs: Column | int) -> Column:
    """Return a deterministic filter selecting about ``sample_size`` of ``total_docs`` documents."""
    return pmod(document_key(), greatest(lit(total_docs), lit(1))) < sample_size
