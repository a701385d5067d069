"""Text scoring with a hidden Markov model (HMM) trained on the corpus itself.

Every word frequent enough to estimate its state distribution gets its own emission parameters, with
no cap on vocabulary size. Tasks keep those of the most frequent words in memory; the rest stay in a
table and are joined to the blocks that use them. Rare words are emitted in two steps: a state emits
the word's suffix class, and the class emits the word in proportion to its exact count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from fundwatch.llm.arrays import BufferPool, to_list_array, sum_segments
from fundwatch.llm.batches import map_chunks, release_memory, small_batches, sum_by_key
from fundwatch.llm.corpus import select_id_and_text
from fundwatch.llm.hidden_markov import (
    END,
    HiddenMarkov,
    fit_to_bigrams,
    estimate_emission_probs,
    estimate_transition_probs,
)
from fundwatch.llm.token_blocks import (
    BUCKETS,
    END_TOKEN,
    OWN_BUCKETS,
    WORD_CLASSES,
    Block,
    make_block_encoder,
    build_token_blocks,
)
from fundwatch.llm.words import WHITE_SPACE, split_words
from fundwatch.relational import lookup
from fundwatch.sources.folders import Scratch, materialize

STATES = 8
TOLERANCE = 0.005
MAX_PASSES = 30
OCCURRENCES_PER_STATE = 4
FREQUENT_WORDS = 500_000

_TOKENS_PER_TASK = 2**26
_LOG_PROBABILITY_ROW = -1
_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
    "unlisted array<string>"
)


@dataclass(frozen=True)
class ExpectedStateCounts:
    """Expected transition and emission counts per state, kept in memory by each task.

    ``emitted`` has one row per block symbol. ``totals`` and ``n_symbols`` exclude the end token and
    include the words whose emissions are joined from a table.
    """

    moves: np.ndarray
    emitted: np.ndarray
    totals: np.ndarray
    n_symbols: int

    def chain_for(
        self, block: Block, row: pa.RecordBatch, pool: BufferPool
    ) -> HiddenMarkov:
        """Return the HMM reindexed to use the block's token ids as its symbols."""
        hmm = self._chain.for_symbols(block.symbols, pool)
        token_ids, counts = _unpack_word_emissions(
            block, row, len(self.emitted) - WORD_CLASSES
        )
        emissions = counts.reshape(-1, len(self.moves))
        hmm.emission[token_ids] = estimate_emission_probs(
            emissions, self.totals, self.n_symbols
        )
        return hmm

    @cached_property
    def _chain(self) -> HiddenMarkov:
        emission_probs = estimate_emission_probs(
            self.emitted, self.totals, self.n_symbols
        )
        emission_probs[END] = np.eye(len(self.moves))[0]
        return HiddenMarkov(
            estimate_transition_probs(self.moves), np.asfortranarray(emission_probs)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM language model.

    ``token_counts`` has ``token, occurrences`` for every training token, and ``frequent`` has the
    same for the in-memory vocabulary. ``other_words`` has ``token, emitted`` for the remaining
    tokens with at least ``own_from`` occurrences, if there are any. ``history`` is the log10
    probability per training token after each pass except the last.
    """

    token_counts: DataFrame
    n_tokens: int
    n_distinct: int
    own_from: int
    frequent: pa.RecordBatch
    held: ExpectedStateCounts
    other_words: DataFrame | None
    history: list[float]


def train_language_model(
    docs: DataFrame,
    states: int = STATES,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Count all tokens and run Baum-Welch over the full corpus until convergence.

    Training converges when a pass improves the log10 probability per token by less than
    ``tolerance``. Each pass accumulates expected counts per task, then sums them by symbol in
    Spark. The initial model is fitted to all bigram counts, so there is no sampling.
    ``frequent_words`` is the number of words each task keeps in memory and does not affect results.
    With no documents, the model reduces to its smoothing prior.
    """
    if states < 1 or max_passes < 1:
        raise ValueError("A model needs at least one state and one pass")
    texts = select_id_and_text(docs).select("text")
    counts = materialize(
        sum_by_key(texts, _count_tokens, "token string, occurrences bigint"), "tokens"
    )
    min_count = OCCURRENCES_PER_STATE * states
    occurrences = col("occurrences")
    is_end = col("token") == END_TOKEN
    in_vocab = ~is_end & (occurrences >= min_count)
    n_distinct, vocab_size, n_tokens, n_texts = counts.agg(
        count("*"),
        count_if(in_vocab),
        zeroifnull(F.sum(occurrences)),
        zeroifnull(F.sum(when(is_end, occurrences))),
    ).first()

    vocab = counts.filter(in_vocab).orderBy(desc(occurrences), "token")
    end_row = pa.table({"token": [END_TOKEN], "occurrences": [n_texts]})
    top_words = (
        vocab.limit(max(frequent_words, OWN_BUCKETS)).toArrow().cast(end_row.schema)
    )
    ranked = pa.concat_batches(pa.concat_tables([end_row, top_words]).to_batches())
    frequent = ranked.slice(0, 1 + frequent_words)

    with Scratch(docs.sparkSession) as scratch, small_batches(docs.sparkSession):
        blocks, emissions_df = (
            build_token_blocks(docs, ranked["token"], len(frequent)).drop("doc_ids"),
            None,
        )
        if vocab_size > frequent_words:
            emissions_df = counts.filter(in_vocab).select(
                "token", lit([0.0]).alias("emitted")
            )
        else:
            blocks = blocks.withColumn("unlisted", F.slice("unlisted", 1, 0))
        # Use a few large partitions, because each task shuffles its entire count table.
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_tokens // _TOKENS_PER_TASK, n_cores)
        trainer = _Trainer(
            scratch.save(blocks), n_tasks, len(frequent), states + 1, scratch
        )

        state_counts, emissions_df, _ = trainer.counted(trainer.start(), emissions_df)
        history = []
        for _ in range(max_passes - 1):
            state_counts, emissions_df, log_prob = trainer.counted(
                state_counts.chain_for, emissions_df
            )
            history.append(log_prob / max(n_tokens, 1))
            if len(history) > 1 and history[-1] - history[-2] < tolerance:
                break
        emissions_df = (
            None
            if emissions_df is None
            else materialize(emissions_df, "word-emissions")
        )
    return LanguageModel(
        counts,
        n_tokens,
        n_distinct,
        min_count,
        frequent,
        state_counts,
        emissions_df,
        history,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score`` for each row.

    ``score`` is the exact log10 probability of the full text under the model, where each word class
    reserves one count for unseen words. ``unigram_score`` is the same under a unigram baseline with
    add-one smoothing. A null or empty text is scored as just the end token.
    """
    occurrences = col("occurrences")
    frequent_tokens = model.frequent["token"]
    encode = make_block_encoder(frequent_tokens)
    score = _make_partial_scorer(model)
    with Scratch(docs.sparkSession) as scratch, small_batches(docs.sparkSession):
        if model.other_words is None:
            scored = map_chunks(
                select_id_and_text(docs),
                lambda batches: score(encode(batches)),
                _PARTIAL_SCORE_SCHEMA,
            )
        else:
            blocks = _join_word_emissions(
                scratch.save(build_token_blocks(docs, frequent_tokens)),
                model.other_words,
            )
            scored = blocks.mapInArrow(score, _PARTIAL_SCORE_SCHEMA)
        scored = scratch.save(scored.withColumn("row", monotonically_increasing_id()))
        unlisted = scored.select("row", explode("unlisted").alias("token"))
        unlisted_stats = (
            lookup(unlisted, model.token_counts, "token")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(log10(occurrences + 1)).alias("more_log_counts"),
                F.sum(when(occurrences < model.own_from, log10(occurrences))).alias(
                    "in_class"
                ),
            )
        )
        log_total = log10(lit(model.n_tokens + model.n_distinct + 1))
        log_counts = col("log_counts") + zeroifnull("more_log_counts")
        result = scored.join(unlisted_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
            (col("score") + zeroifnull("in_class")).alias("score"),
        )
        return materialize(result, "text-scores")


_HmmFactory = Callable[[Block, pa.RecordBatch, BufferPool], HiddenMarkov]


@dataclass(frozen=True)
class _Trainer:
    """Trains an HMM with ``size`` states and ``n_listed`` in-memory tokens on stored blocks."""

    blocks: DataFrame
    n_tasks: int
    n_listed: int
    size: int
    scratch: Scratch

    def start(self) -> _HmmFactory:
        """Fit the initial HMM to bucket bigram counts; each word uses its bucket's emissions."""

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bigram_counts = np.zeros(BUCKETS**2, np.int64)
            for block, _ in _iter_blocks(batches):
                bucket_ids = block.buckets[block.codes]
                np.add.at(
                    bigram_counts, np.roll(bucket_ids, 1) * BUCKETS + bucket_ids, 1
                )
            yield pa.record_batch(
                {
                    "pair": np.flatnonzero(bigram_counts),
                    "n": bigram_counts[bigram_counts > 0],
                }
            )

        partial_counts = self.blocks.coalesce(self.n_tasks).mapInArrow(
            count_bigrams, "pair long, n long"
        )
        bigram_ids, counts = partial_counts.groupBy("pair").sum("n").toArrow().columns
        bigram_counts = np.bincount(
            bigram_ids.to_numpy(), counts.to_numpy(), BUCKETS**2
        )
        hmm = fit_to_bigrams(bigram_counts.reshape(BUCKETS, BUCKETS), self.size - 1)
        return lambda block, _, pool: hmm.for_symbols(block.buckets, pool)

    def counted(
        self, hmm_factory: _HmmFactory, emissions_df: DataFrame | None
    ) -> tuple[ExpectedStateCounts, DataFrame | None, float]:
        """Run one E-step over the blocks.

        Returns the in-memory counts, the joined words' emission counts and the log10 probability.
        """
        n_states, n_listed = self.size, self.n_listed
        state_cols = [f"state_{i}" for i in range(n_states)]
        shape = (n_states + n_listed + WORD_CLASSES + 1, n_states)

        def build_batch(
            row_indices: np.ndarray | None, tokens: pa.Array | None, counts: np.ndarray
        ):
            keys = {
                "row": (
                    pa.nulls(len(counts), pa.int64())
                    if row_indices is None
                    else row_indices
                ),
                "token": (
                    pa.nulls(len(counts), pa.string()) if tokens is None else tokens
                ),
            }
            return pa.record_batch(keys | dict(zip(state_cols, counts.T)))

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = np.zeros(shape, order="F")
            pool = BufferPool()
            for block, row in _iter_blocks(batches):
                counts, log_prob = hmm_factory(block, row, pool).expected_counts(
                    block.codes
                )
                transitions, emissions = np.split(counts, [n_states])
                token_ids, _ = _unpack_word_emissions(block, row, n_listed)
                if len(token_ids):
                    positions = np.cumsum(block.symbols >= n_listed)[token_ids] - 1
                    yield build_batch(
                        None, block.unlisted.take(positions), emissions[token_ids]
                    )
                    emissions[token_ids] = 0
                acc[:n_states] += transitions
                acc[_LOG_PROBABILITY_ROW, 0] += log_prob
                for state in range(n_states):
                    np.add.at(acc[n_states:, state], block.symbols, emissions[:, state])
            nonzero_rows = np.flatnonzero(acc.any(axis=1))
            yield build_batch(nonzero_rows, None, acc[nonzero_rows])

        blocks = (
            self.blocks
            if emissions_df is None
            else _join_word_emissions(self.blocks, emissions_df)
        )
        schema = ", ".join(
            ["row bigint", "token string", *(f"{name} double" for name in state_cols)]
        )
        partial_counts = blocks.coalesce(self.n_tasks).mapInArrow(
            aggregate_partition, schema
        )
        sum_exprs = [F.sum(name).alias(name) for name in state_cols]
        summed = self.scratch.save(
            partial_counts.groupBy("row", "token").agg(*sum_exprs)
        )

        row_indices, *columns = (
            summed.filter("row IS NOT NULL").drop("token").toArrow().columns
        )
        count_matrix = np.zeros(shape)
        count_matrix[row_indices.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in columns]
        )
        transitions, emissions, log_prob_row = np.split(
            count_matrix, [n_states, _LOG_PROBABILITY_ROW]
        )
        totals = emissions[1:].sum(axis=0)
        n_symbols = len(emissions) - 1
        if emissions_df is not None:
            emissions_df = summed.filter("token IS NOT NULL")
            n_joined, *joined_totals = emissions_df.agg(count("*"), *sum_exprs).first()
            totals = totals + joined_totals
            n_symbols = n_symbols + n_joined
            emissions_df = emissions_df.select(
                "token", array(*state_cols).alias("emitted")
            )
        return (
            ExpectedStateCounts(transitions, emissions, totals, n_symbols),
            emissions_df,
            log_prob_row[0, 0],
        )


def _count_tokens(docs: pa.RecordBatch) -> pa.Table:
    words = split_words(docs["text"], WHITE_SPACE)
    tokens = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    return pa.table(
        {"token": tokens, "occurrences": np.append(words.counts(), len(docs))}
    )


def _join_word_emissions(blocks: DataFrame, emissions_df: DataFrame) -> DataFrame:
    """Add ``joined``: the ``place`` and ``emitted`` of each unlisted token in ``emissions_df``."""
    unlisted = blocks.select("block", posexplode("unlisted").alias("place", "token"))
    matches = collect_list(struct("place", "emitted")).alias("joined")
    return blocks.join(
        lookup(unlisted, emissions_df, "token").groupBy("block").agg(matches),
        "block",
        "left",
    )


def _unpack_word_emissions(
    block: Block, row: pa.RecordBatch, n_listed: int
) -> tuple[np.ndarray, ...]:
    """Return the token ids and flattened emission counts of the words joined to a block."""
    if "joined" not in row.column_names or not row["joined"][0].is_valid:
        return np.zeros(0, np.int64), np.zeros(0)
    positions, emissions = row["joined"][0].values.flatten()
    return (
        np.flatnonzero(block.symbols >= n_listed)[positions],
        emissions.flatten().to_numpy(),
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Block, pa.RecordBatch]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            yield Block.of(row), row
    release_memory()


def _make_partial_scorer(model: LanguageModel):
    """Build a scorer that omits unlisted words' counts and outputs the words for a later lookup."""
    state_counts = model.held
    n_listed = len(model.frequent)
    pool = BufferPool()
    counts = np.pad(model.frequent["occurrences"].to_numpy(), (0, WORD_CLASSES))
    class_sizes = np.pad(
        state_counts.emitted[n_listed:].sum(axis=1).round(), (n_listed, 0)
    )

    def score_block(block: Block, row: pa.RecordBatch) -> pa.RecordBatch:
        codes = block.codes
        offsets = block.bounds
        is_unlisted = block.symbols >= n_listed
        log_class_sizes = np.log10(class_sizes[block.symbols] + 1)
        log_class_sizes[_unpack_word_emissions(block, row, n_listed)[0]] = 0
        log_probs = state_counts.chain_for(block, row, pool).log_probabilities(codes)
        unlisted_positions = np.flatnonzero(is_unlisted[codes])
        unlisted = block.unlisted.take(
            np.cumsum(is_unlisted)[codes[unlisted_positions]] - 1
        )
        return pa.record_batch(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": sum_segments(np.sign(counts[block.symbols])[codes], offsets),
                "log_counts": sum_segments(
                    np.log10(counts[block.symbols] + 1)[codes], offsets
                ),
                "score": sum_segments(log_probs - log_class_sizes[codes], offsets),
                "unlisted": to_list_array(
                    unlisted, np.searchsorted(unlisted_positions, offsets)
                ),
            }
        )

    return lambda batches: (
        score_block(block, row) for block, row in _iter_blocks(batches)
    )
