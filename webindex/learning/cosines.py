"""Exact cosine similarity between two blocks of sparse vectors, computed in batches of rows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A block's most frequent terms use dense matrix multiplication; the rest use an inverted index.
DENSE_TERMS = 32
MAX_ELEMENTS_PER_BATCH = 1 << 20
# Round similarities so that values differing only by summation order count as ties.
DECIMALS = 9
# Tolerance for rounding error in similarity bounds.
SIMILARITY_TOLERANCE = 1e-6

MATCHES_SCHEMA = "leader string, other string, best_rank double, similarity double"


def find_top_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` most similar candidates per query vector, breaking ties by highest rank.

    Both inputs have (leader, best_rank, terms, weights). The result follows :data:`MATCHES_SCHEMA`.
    """
    candidates = candidates.sort_by(
        [("best_rank", "descending"), ("leader", "ascending")]
    )
    matches = [
        _top_k_per_row(offset, cosines, k)
        for offset, cosines in _iter_cosine_blocks(queries, candidates)
    ]
    rows, columns, similarity = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "leader": queries["leader"].take(rows),
            "other": candidates["leader"].take(columns),
            "best_rank": candidates["best_rank"].take(columns),
            "similarity": similarity,
        }
    )


def _to_normalized_coo(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors as (row, term, weight) arrays in COO format."""
    row = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    term, weight = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return row, term, weight / np.sqrt(np.bincount(row, weight**2))[row]


def _to_dense_matrix(
    row: np.ndarray, term_rank: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((row[-1] + 1, DENSE_TERMS))
    is_dense = term_rank < DENSE_TERMS
    matrix[row[is_dense], term_rank[is_dense]] = weight[is_dense]
    return matrix


def _iter_cosine_blocks(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the cosine similarity matrix in batches of rows, as (row offset, block) pairs."""
    (row, term, weight), (column, cand_term, cand_weight) = _to_normalized_coo(
        queries
    ), _to_normalized_coo(candidates)
    doc_freq = np.bincount(cand_term, minlength=term.max() + 1)
    term_rank = np.argsort(np.argsort(-doc_freq))
    left = _to_dense_matrix(row, term_rank[term], weight)
    right = _to_dense_matrix(column, term_rank[cand_term], cand_weight).T

    term_order = np.argsort(cand_term, kind="stable")
    column = column[term_order]
    cand_weight = cand_weight[term_order]
    posting_offsets = np.cumsum(doc_freq) - doc_freq
    posting_counts = np.where(term_rank < DENSE_TERMS, 0, doc_freq)[term]
    batch_ids = (
        np.cumsum(np.bincount(row, posting_counts) + len(candidates))
        // MAX_ELEMENTS_PER_BATCH
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(queries)]
    ):
        batch = slice(*np.searchsorted(row, [start, end]))
        counts = posting_counts[batch]
        posting_idx = np.repeat(
            posting_offsets[term[batch]] - np.cumsum(counts) + counts, counts
        )
        posting_idx += np.arange(len(posting_idx))
        flat_idx = (
            np.repeat((row[batch] - start) * len(candidates), counts)
            + column[posting_idx]
        )
        cosines = left[start:end] @ right
        np.add.at(
            cosines.ravel(),
            flat_idx,
            np.repeat(weight[batch], counts) * cand_weight[posting_idx],
        )
        yield start, cosines


def _top_k_per_row(
    row_offset: int, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, column, value) of each row's top ``k`` positive cosines, leftmost first on ties."""
    num_cols = cosines.shape[1]
    chunk_maxima = np.maximum.reduceat(
        cosines, np.arange(0, num_cols, max(1, num_cols // (8 * k))), axis=1
    )
    # Values below a row's k-th largest chunk maximum cannot be in its top k, so skip sorting them.
    lower_bound = np.sort(chunk_maxima)[:, -k:][:, :1]
    row, column = np.divmod(
        np.flatnonzero(cosines > np.maximum(lower_bound - SIMILARITY_TOLERANCE, 0)),
        num_cols,
    )
    value = cosines[row, column].round(DECIMALS)
    position_in_row = np.arange(len(row)) - np.searchsorted(row, row)
    top_idx = np.lexsort((-value, row))[position_in_row < k]
    return row_offset + row[top_idx], column[top_idx], value[top_idx]
