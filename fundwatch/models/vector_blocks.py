"""Matrix operations for the nearest-neighbour search, run by tasks on blocks of bounded size.

This module is shipped to the executors with each task, so it imports nothing from the package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CODE_SCHEMA = "id bigint, code binary"
SEAT_SCHEMA = "id bigint, group bigint"
MATCH_SCHEMA = "id bigint, neighbour bigint, similarity double"

# Round similarities so that identical vectors tie regardless of which block they are in.
_SIMILARITY_DECIMALS = 12

_CODE_TYPE = np.dtype("<i2")
_CODE_STEPS = 32_767

# Number of rows of a group's similarity matrix to compute at a time.
_SLICE_ROWS = 128


def encoded(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Quantise each vector's direction into a ``code`` of 16-bit integers."""
    vectors = _as_matrix(pa.table(batch))
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True) * _CODE_STEPS
    codes = [row.tobytes() for row in scaled.round().astype(_CODE_TYPE)]
    return pa.record_batch({"id": batch["id"], "code": pa.array(codes, pa.binary())})


def max_quantisation_error(dimensions: int) -> float:
    """Return an upper bound on the cosine similarity error caused by quantisation."""
    return dimensions**0.5 / _CODE_STEPS


def assign_lsh_buckets(
    batch: pa.RecordBatch, projections: int, bits: int
) -> pa.RecordBatch:
    """Assign each vector to one LSH bucket per projection, using ``bits`` random hyperplanes.

    The first projection has a single bucket, so that outliers also get candidate neighbours.
    """
    vectors = _as_matrix(pa.table(batch))
    hyperplanes = np.random.default_rng(0).normal(
        size=(projections, vectors.shape[1], bits)
    )
    hyperplanes[0] = 0
    buckets = (vectors @ hyperplanes > 0) @ (1 << np.arange(bits))
    groups = buckets * projections + np.arange(projections)[:, None]
    return pa.record_batch(
        {"id": np.tile(batch["id"], projections), "group": groups.ravel()}
    )


def best_matches(members: pa.Table, count: int) -> pa.Table:
    """Find each vector's top ``count`` neighbours in its ``(group, part)`` by quantised similarity.

    A match is returned only if its similarity exceeds the vector's ``to_beat`` threshold and at
    least one side is flagged ``is_new``.
    """
    members = members.sort_by([(name, "ascending") for name in ("group", "part", "id")])
    ids, groups, parts, to_beat, is_new = (
        members[name].to_numpy()
        for name in ("id", "group", "part", "to_beat", "is_new")
    )
    codes = np.frombuffer(b"".join(members["code"].to_numpy()), _CODE_TYPE).reshape(
        len(ids), -1
    )
    boundaries = 1 + np.flatnonzero(
        (groups[1:] != groups[:-1]) | (parts[1:] != parts[:-1])
    )
    match_chunks = [
        (start + rows, start + cols, similarity)
        for start, end in zip([0, *boundaries], [*boundaries, len(ids)])
        for rows, cols, similarity in _best_in_group(
            codes[start:end], to_beat[start:end], count
        )
    ]
    rows, cols, similarity = map(np.concatenate, zip(*match_chunks))
    matches = pa.table(
        {"id": ids[rows], "neighbour": ids[cols], "similarity": similarity}
    )
    return matches.filter(is_new[rows] | is_new[cols])


def true_similarities(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the exact cosine similarity between ``vector`` and ``other`` for each pair."""
    pairs = pa.table(batch)
    cosines = (_as_matrix(pairs) * _as_matrix(pairs, "other")).sum(axis=1)
    similarity = pa.array(cosines.round(_SIMILARITY_DECIMALS))
    return batch.select(["id", "neighbour"]).append_column("similarity", similarity)


def _best_in_group(
    codes: np.ndarray, to_beat: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield rows, top neighbours and similarities per slice, breaking ties by lowest index."""
    # These integer sums are exact in float64, so a pair has the same cosine in every group.
    codes = codes.astype(np.float64)
    norms = np.sqrt((codes * codes).sum(axis=1))
    for start in range(0, len(codes), _SLICE_ROWS):
        row_slice = slice(start, start + _SLICE_ROWS)
        similarity = codes[row_slice] @ codes.T / (norms[row_slice, None] * norms)
        np.fill_diagonal(similarity[:, row_slice], -np.inf)
        is_candidate = similarity > to_beat[row_slice, None]
        if len(codes) > count:
            is_candidate &= (
                similarity >= np.partition(similarity, -count, axis=1)[:, -count, None]
            )
        rows, cols = np.nonzero(is_candidate)
        scores = similarity[rows, cols]
        rank = np.arange(len(rows)) - rows.searchsorted(rows)
        top_indices = np.lexsort((-scores, rows))[rank < count]
        yield start + rows[top_indices], cols[top_indices], scores[top_indices]


def _as_matrix(block: pa.Table, column: str = "vector") -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector. The block must not be empty."""
    return (
        block[column].combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)
    )
