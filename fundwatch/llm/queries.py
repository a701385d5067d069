"""Predefined reports that run each operator with default settings on a directory of corpus tables.

The directory holds ``documents`` (``doc_id, text, lang, source``), ``benchmark``
(``item_id, text``) and ``labels`` (``doc_id, toxic``). Models are trained with one fold of the
documents excluded and flagged ``held_out``, so each report also shows performance on unseen text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from fundwatch.llm.corpus import in_fold, read_table
from fundwatch.llm.decontamination import measure_contamination
from fundwatch.llm.language_id import identify_languages, train_language_classifier
from fundwatch.llm.lm_scoring import score_documents, train_language_model
from fundwatch.llm.near_dedup import cluster_near_duplicates
from fundwatch.llm.packing import assemble_sequences, pack_pieces
from fundwatch.llm.prefix_trie import PrefixTrie
from fundwatch.llm.secret_scan import LITERAL, PATTERNS, scan_secrets
from fundwatch.llm.sentence_dedup import remove_repeated_spans
from fundwatch.llm.source_divergence import audit_sources
from fundwatch.llm.token_counts import (
    max_prefix_chars,
    index_prefixes,
    token_count,
    prefix_token_count,
)
from fundwatch.llm.tokens import SEQUENCE_TOKENS, token_pieces
from fundwatch.llm.toxicity import score_toxicity, train_toxicity_classifier
from fundwatch.relational import lookup

TOKENIZER_FILE = "word_bpe_49k.json"

BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT side, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'doc' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)),
texts AS MATERIALIZED (SELECT * FROM split),
placed AS (
    SELECT side, id, line, len(words) AS n, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts),
widths AS (SELECT DISTINCT least(n, 10) AS width FROM placed WHERE side = 'item'),
phrases AS (
    SELECT side, id, line, n, place, width, string_agg(word, ' ') OVER (
        PARTITION BY line, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM placed, widths
    QUALIFY place + width - 1 <= n),
covered AS (
    SELECT d.line, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE d.side = 'doc' AND i.side = 'item' AND i.width = least(i.n, 10)),
hits AS (
    SELECT line, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM covered GROUP BY line)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.line IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.line = texts.line WHERE side = 'doc'
"""

# DuckDB has no built-in crc32, so it must be registered on the connection.
UNIGRAM_SCORES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line,
           coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           list_append(regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), ' end') AS tokens
    FROM documents),
tokens AS (SELECT doc_id, line, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY line, doc_id, held_out, n
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
used AS (SELECT line, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM used GROUP BY ALL HAVING count(DISTINCT line) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM used GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM texts),
shares AS (
    SELECT lang, source, term, coalesce(counts.n, 0) AS uses,
           1 + 1000000000::HUGEINT * (uses + 5) // sum(uses + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (kept.n + 5) // sum(kept.n + 5) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)),
gaps AS (
    SELECT a.lang, a.source, b.source AS peer, sum(abs(a.p - b.p)) AS gap
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(gap, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN gaps g ON (g.lang, g.source, g.peer) = (a.lang, a.source, b.source)
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("nearby_item_ids").cast("long").alias("n_nearby_items"),
    )


def repeated_spans_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with sentence spans seen earlier in the corpus removed."""
    return remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of pattern matches, plus all spans."""

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    pattern_findings = F.filter("findings", lambda finding: finding["kind"] != LITERAL)
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *map(count_findings, PATTERNS),
        sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram model."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a sequence and offset, replacing its token ids with a CRC-32."""
    pieces = token_pieces(docs, get_tokenizer_path(tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_sequences_from_layout(
    docs: DataFrame, layout: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble sequences from a stored ``build_packing_layout`` result for these documents.

    The texts are re-tokenized here so that the packing step does not have to carry token ids.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    pieces = token_pieces(docs, get_tokenizer_path(tokenizer_dir))
    token_ids = pieces.withColumn("ids_crc32", crc32("ids")).select(join_key, "ids")
    joined = lookup(
        layout.select(join_key, "doc_id", "sequence_id", "offset"), token_ids, "key"
    )
    deduplicated = joined.repartition("sequence_id").dropDuplicates(
        ["sequence_id", "offset"]
    )
    return assemble_sequences(deduplicated)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout that packs all documents into sequences of at most 2048 tokens."""
    return build_packing_layout(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(
        docs, train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lead"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = in_fold(3, 1)
    classifier = train_toxicity_classifier(
        docs.filter(~held_out), labels.filter(~held_out)
    )
    scores = score_toxicity(docs, classifier)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each source's distance to the other sources and its overused terms, per language."""

    def label_part(name: str, df: DataFrame) -> DataFrame:
        items = df.toDF("lang", "source", "item", "value", "rank")
        return items.select(
            "lang", "source", lit(name).alias("part"), "item", "value", "rank"
        )

    audit = audit_sources(read_table(spark, sf_dir, "documents"))
    return label_part("pair", audit.distances).union(label_part("term", audit.overused))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and how much of it fits in 2048 tokens."""
    kept_chars = max_prefix_chars(SEQUENCE_TOKENS)
    return index_prefixes(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path()
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > SEQUENCE_TOKENS).alias("over_limit"),
        kept_chars.alias("kept_chars"),
        prefix_token_count(kept_chars).alias("kept_tokens"),
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return nodes keyed by smallest member id and depth, with a digest of the ids ending there."""
    return trie.nodes.join(trie.end_digests(), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )
