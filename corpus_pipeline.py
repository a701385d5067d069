"""Pipeline that turns raw documents into a cleaned corpus and packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. ``sf_dir`` is the directory containing the ``documents``
and ``benchmark`` tables. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fundwatch.llm.corpus import read_table
from fundwatch.llm.decontamination import drop_contaminated
from fundwatch.llm.language_id import (
    filter_by_language_margin,
    train_language_classifier,
)
from fundwatch.llm.near_dedup import drop_near_duplicates
from fundwatch.llm.queries import build_packing_layout, build_sequences_from_layout
from fundwatch.llm.secret_scan import redact_secrets
from fundwatch.sources.files import publishing, write_table
from fundwatch.sources.folders import Scratch, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the ``lang`` labels and drop documents that match no known language.

    Texts that are null, empty or have no letters are dropped. Documents with a null ``lang`` are
    still classified by their text. If no document is labeled, all texts with a letter are kept.
    """
    classifier = train_language_classifier(docs)
    if not classifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language_margin(docs, classifier)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if that column exists.

    All rows are preserved, including duplicates. A null text stays null and has a null length.
    """
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return redact_secrets(docs).withColumns(length_cols)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its assigned sequence and offset.

    A null or empty text yields only the end token. A text longer than one sequence is split into
    full-length chunks and a remainder. Duplicate rows are each packed.
    """
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packing layout.

    Each stage's result is materialized to shared storage. The cleaned ``documents``, ``layout`` and
    training ``sequences`` are written to ``output``, which defaults to a new scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_cleaning_stage, packing_stage = (stage for _, stage in STAGES)
    with publishing(spark, output):
        with Scratch(spark) as scratch:
            for stage in filter_stages:
                docs = scratch.save(stage(spark, docs, sf_dir))
            docs = write_table(
                final_cleaning_stage(spark, docs, sf_dir), f"{output}/documents"
            )
        layout = write_table(packing_stage(spark, docs, sf_dir), f"{output}/layout")
        write_table(build_sequences_from_layout(docs, layout), f"{output}/sequences")
    return layout
