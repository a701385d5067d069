"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import zlib
from itertools import batched
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int64()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

SYLLABLES = {
    "aa": "ka ri to mu na se lo vi pe da".split(),
    "bb": "sch ung ber ach lich ö tz pf ei ge".split(),
    "cc": "ра то ми ло не ск вы жу да по".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row node label span start end cuts segment slot term score tree findings partial count "
    "size is guess offset sequence_id class_id n_words n_tokens ids pattern height leaf"
).split()


def generate_text(
    seed: int, n_words: int, lang: str = "aa", sentence_words: int = 9
) -> str:
    """Generate sentences of synthetic words. Different seeds share no long word n-grams."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words)]
    return " ".join(
        " ".join(sentence) + "." for sentence in batched(words, sentence_words)
    )


def generate_chinese_text(seed: int, n_sentences: int) -> str:
    """Generate sentences of twelve random Chinese characters, with no whitespace."""
    code_points = random.Random(seed).choices(range(0x4E00, 0x9FA6), k=12 * n_sentences)
    return "".join(
        "".join(map(chr, sentence)) + "。" for sentence in batched(code_points, 12)
    )


def edge_case_documents() -> list[tuple]:
    """Return nulls, blanks, duplicate rows and ids, non-Latin scripts and a multi-chunk text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "12 345 ... !!"),
        (9005, "Ünï 😀 日本語\r\nTAB\there\x00nul nbsp"),
        (None, generate_text(9006, 40)),
        (None, None),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9008, 40)),
        (-(2**62), "x" * 5000),
        (2**62, generate_text(9009, 170_000)),
    ]


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build a corpus table from tuples of its leading columns. The other columns are null."""
    schema = CORPUS_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame with extra columns that test name collisions and quoting."""
    extra_columns = [lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    return table(spark, "documents", rows).select("*", *extra_columns)


def write_corpus(data_dir: Path, **rows_by_table) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in CORPUS_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def assert_agrees_with_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the DuckDB query on the query's columns, ignoring row order."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).to_view(name)
    expected = connection.sql(sql).to_arrow_table()
    actual = result.select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    sort_keys = [(name, "ascending") for name in expected.column_names]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        is_float = pa.types.is_floating(expected_col.type)
        assert actual_col.to_pylist() == (pytest.approx if is_float else list)(
            expected_col.to_pylist()
        )
