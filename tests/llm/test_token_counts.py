import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit
from tokenizers import Tokenizer

from fundwatch.llm import queries
from fundwatch.llm.bpe_prefixes import PrefixCounter, joining_characters
from fundwatch.llm.token_counts import (
    budget_report,
    index_prefixes,
    prefix_token_count,
    truncate,
)
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
    tokenizer_file,
    write_corpus,
)
from tests.support import collect_multiset, collect_by_key, get_physical_plan

# Fragments that trigger splitting, normalization or merge edge cases when concatenated.
FRAGMENTS = [
    *"a a a e l l r s t v A İ Σ ß ǅ ﬁ 1 ٣ ½ . . ! ' ' ' < > | = _ 日 本 。 😀 ก".split(),
    *"ing the tion aaaa 're 'LL 've <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|end".split(),
    *"\u0301\u0301\u0323\u0338\u0344\u0f73\u0e48\u1100\u1161\u11a8\u09c7\u09be\u212b\ufe0f\u200d",
    *" \n\t\xa0\u2003\x85\x1c\x00",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_edge_case_texts(n_texts: int, max_fragments: int) -> list[str]:
    rng = random.Random(1)
    sizes = [rng.randint(1, max_fragments) for _ in range(n_texts)]
    return ["".join(rng.choices(FRAGMENTS, k=size)) for size in sizes]


def test_word_prefix_counts_match_tokenizer(count):
    words = generate_edge_case_texts(6000, 7)
    words += [c * n + "s" for c in "ax!😀\u0301" for n in (63, 64, 65, 200)]
    words = sorted(
        {
            *words,
            *generate_text(1, 300, "bb").split(),
            "e\u0301" * 80,
            "internationalisation",
        }
    )
    counter = PrefixCounter(Path(tokenizer_file()).read_bytes(), joining_characters())
    prefixes = [word[:end] for word in words for end in range(1, len(word) + 1)]
    prefix_counts = zip(prefixes, counter.counts(words), strict=True)
    assert [
        prefix for prefix, n_tokens in prefix_counts if n_tokens != count(prefix)
    ] == []


def test_saved_index_supports_any_budget_without_retokenizing(spark, count, tmp_path):
    texts = [
        *generate_edge_case_texts(60, 25),
        "",
        "  ",
        " understanding  everything ",
        generate_text(1, 20, "cc"),
    ]
    docs_df = make_documents(spark, enumerate(texts))
    index_prefixes(docs_df, tokenizer_file()).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    counts_by_doc = [
        [count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]
    assert collect_by_key(index_df, "doc_id", "prefix_tokens") == dict(
        enumerate(counts_by_doc)
    )
    assert any(counts != sorted(counts) for counts in counts_by_doc)

    budgets = [0, 1, 2, 3, 5, 8, 13, 21, 2**40]
    expected = Counter()
    totals = {budget: [0, 0, 0, 0] for budget in budgets}
    for doc_id, (text, counts) in enumerate(zip(texts, counts_by_doc)):
        for budget in budgets:
            end = max(end for end, n_tokens in enumerate(counts) if n_tokens <= budget)
            expected[doc_id, text[:end], counts[end], end < len(text)] += 1
            metrics = (end < len(text), counts[end], end, len(text) - end)
            totals[budget] = tuple(map(sum, zip(totals[budget], metrics)))

    truncated_df = truncate(
        index_df.withColumn("room", explode(lit(budgets))), col("room")
    )
    assert collect_multiset(
        truncated_df
    ) == expected and "Python" not in get_physical_plan(truncated_df)
    report_df = budget_report(index_df, budgets)
    assert collect_by_key(report_df, *report_df.columns) == totals
    out_of_range_df = index_df.select(
        "doc_id",
        prefix_token_count(-3).alias("none"),
        prefix_token_count(10**6).alias("all"),
    )
    assert collect_multiset(out_of_range_df) == {
        (doc_id, 0, counts[-1]): 1 for doc_id, counts in enumerate(counts_by_doc)
    }


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_report_matches_tokenizer(spark, count, sample_dir, tmp_path, corpus):
    edge_case_rows = [
        *edge_case_documents(),
        (1, "a " * 2048),
        (2, "a " * 2049),
        (3, "日本語" * 50_000),
    ]
    rows = edge_case_rows if corpus == "odd" else []
    data_dir = (
        sample_dir if corpus == "sample" else write_corpus(tmp_path, documents=rows)
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), n_tokens := count(text), n_tokens > 2048)
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    )
    report_rows = queries.document_token_counts(spark, data_dir).collect()
    assert Counter(row[:4] for row in report_rows) == expected
    assert all(row.kept_tokens <= min(row.n_tokens, 2048) for row in report_rows)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end marks"):
        index_prefixes(make_documents(spark, []), tokenizer_file("byte_bpe_50k.json"))
