import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fundwatch.llm import queries
from fundwatch.llm.bin_evolution import Island
from fundwatch.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from fundwatch.llm.tokens import Encoder, token_pieces
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    read_rows,
    tokenizer_file,
    write_corpus,
)
from tests.support import collect_multiset

EDGE_CASE_FRAGMENTS = [
    *"aJİßΣé.,'$=_|s1 \n\x0b\x1c ̌́😀語",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def group_and_check_sequences(rows, capacity: int) -> dict:
    """Group rows by sequence, asserting that pieces are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    encoder = Encoder(tokenizer)
    assert encoder.by_word == request.param.startswith("word")
    return tokenizer, encoder


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoder_ids_match_tokenizer(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, tmp_path, sample_dir
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text") + edge_case_documents()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected[
                doc_id,
                piece,
                start,
                len(piece_tokens),
                zlib.crc32(piece_tokens.tobytes()),
            ] += 1

    packed = queries.packed_pieces(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert Counter(row[:5] for row in packed) == expected
    min_sequences = math.ceil(sum(row.length for row in packed) / 2048)
    assert len(group_and_check_sequences(packed, 2048)) <= min_sequences + 1


def test_crossover_preserves_items_and_respects_bin_capacity():
    rng = np.random.default_rng(1)
    island = Island(rng.integers(1, 100, 300), 100, rng)
    packings = island.founders(3)
    for _ in range(50):
        packings.append(island.crossover(packings[-1], packings[-3]))
        loads = np.bincount(packings[-1], island.sizes)
        assert (
            loads.min() > 0 and loads.max() <= 100 and loads.sum() == island.sizes.sum()
        )


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = np.random.default_rng(2).integers(25, 50, 240)
    n_greedy_bins = (
        Island(sizes, 100, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    pieces = spark.createDataFrame(
        pa.table({"length": sizes, "key": sizes, "offset": sizes})
    )
    packed = pack_pieces(
        pieces, 100, EvolutionConfig(shard_pieces=120, generations=150)
    )
    rows = packed.collect()
    assert packed.columns == ["length", "key", "sequence_id", "offset"]
    assert sorted(row.length for row in rows) == sorted(sizes)
    assert len(group_and_check_sequences(rows, 100)) < n_greedy_bins
    assert collect_multiset(packed.select("*")) == Counter(map(tuple, rows))


def test_sequence_count_matches_exhaustive_search_on_small_inputs(spark):
    def find_min_bins(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(loads)
        size, *remaining = sizes
        feasible_bins = [i for i, load in enumerate(loads) if load + size <= 100]
        candidates = [
            (*loads[:i], loads[i] + size, *loads[i + 1 :]) for i in feasible_bins
        ]
        return min(
            find_min_bins(remaining, candidate)
            for candidate in [*candidates, (*loads, size)]
        )

    # Best-fit decreasing uses one more sequence than the optimum in the first two cases.
    for sizes in (
        [44, 44, 32, 32, 24, 24],
        [50, 40, 40, 35, 35, 30, 25, 25, 20],
        [51, 51, 50, 9],
    ):
        packed = pack_pieces(spark.createDataFrame(pa.table({"length": sizes})), 100)
        assert len(group_and_check_sequences(packed.collect(), 100)) == find_min_bins(
            sizes
        )


def test_assembled_sequences_contain_each_document_at_its_offset(spark):
    texts = {n: generate_text(n, n) for n in range(1, 12)}
    pieces = token_pieces(
        make_documents(spark, texts.items()), tokenizer_file(), 64, end_id=7
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokens_by_doc = {}
    for row in assemble_sequences(pack_pieces(pieces, 64)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        tokens_by_doc |= {
            doc_id: ids.tolist() for doc_id, ids in zip(row.doc_ids, parts)
        }
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text).ids, 7] for n, text in texts.items()
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length between 1 and 10"):
        pack_pieces(spark.range(1).select(lit(length).cast("int").alias("length")), 10)
