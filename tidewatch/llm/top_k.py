"""Exact top-k inner-product search using the threshold algorithm.

Candidates are partitioned into bounded-size blocks, each with one sorted list per dimension. Each
list is scanned from the end that scores highest for the query, and every new candidate is fully
scored. The values at the current depth give an upper bound on all unseen scores, and a query
terminates once that bound cannot beat its kth result. See Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware" (2003). The search terminates early when dimensions are few,
sparse or skewed; with many uniform dimensions nearly all candidates are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.plans.scratch import materialize

# Vector components per query or candidate block, and the maximum scores held in memory at once.
BLOCK_CELLS = 1 << 19
MAX_SCORE_CELLS = 1 << 21
LONG_MAX = np.iinfo(np.int64).max
NO_SCORE = -LONG_MAX


def quantise(vector_col: str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``; null for a null or non-finite vector."""
    values = F.col(vector_col).cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, id and ``score``.

    Ids and components are integers, and scores are exact. Ties are broken by ascending id, and a
    query with fewer than ``k`` candidates returns them all. With ``exclude_self``, a query does not
    match its own id. Rows with a null id, vector or component are dropped. Short and empty vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and no rows are returned if either input is empty. An error is
    raised if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_query_blocks = _partition_into_blocks(
        queries, id_col, vector_col, "query_block"
    )
    candidates, n_candidate_blocks = _partition_into_blocks(
        candidates, id_col, vector_col, "candidate_block"
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        n_dims = max(
            _max_vector_length(query_block), _max_vector_length(candidate_block)
        )
        index = SortedLists.of(
            candidate_block["id"].to_numpy(), _to_matrix(candidate_block, n_dims)
        )
        query_ids = query_block["id"].to_numpy()
        ids, scores, _ = index.search(
            _to_matrix(query_block, n_dims), k, query_ids if exclude_self else None
        )
        valid = scores != NO_SCORE
        query_id_matrix = np.broadcast_to(query_ids[:, None], valid.shape)
        return pa.table(
            {
                "query_id": query_id_matrix[valid],
                "id": ids[valid],
                "score": scores[valid],
            }
        )

    def explode_block_ids(name: str, n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long"))).alias(
            name
        )

    block_keys = ("query_block", "candidate_block")
    query_groups = queries.select(
        "*", explode_block_ids("candidate_block", n_candidate_blocks)
    ).groupBy(*block_keys)
    candidate_groups = candidates.select(
        "*", explode_block_ids("query_block", n_query_blocks)
    ).groupBy(*block_keys)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search_block, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


@dataclass(frozen=True, eq=False)
class SortedLists:
    """Candidate block index. ``order[d, j]`` is the row with dimension j's d-th smallest value."""

    ids: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> SortedLists:
        id_order = np.argsort(ids)
        return cls(
            ids[id_order], vectors[id_order], np.argsort(vectors[id_order], axis=0)
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k ids and scores, and the total number of scores computed.

        Missing scores are padded with ``NO_SCORE``. Queries scan the lists as a batch, so random
        access becomes a matrix product. A query stays active while the upper bound equals its kth
        score, because an unseen tied candidate may have a smaller id.
        """
        n_candidates, n_dims = self.vectors.shape
        dtype = _select_exact_dtype(queries, self.vectors)
        ids = np.zeros((len(queries), min(k, n_candidates)), np.int64)
        scores = np.full(ids.shape, NO_SCORE)
        active = np.arange(len(queries))
        seen = np.zeros(n_candidates, bool)
        depth = n_scored = 0
        while len(active) and not seen.all():
            depth_slice = slice(depth, depth := min(2 * depth + 1, n_candidates))
            weights = queries[active]
            from_top = self.order[::-1][depth_slice]
            from_bottom = self.order[depth_slice]
            visited = np.union1d(
                from_top[:, (weights >= 0).any(axis=0)],
                from_bottom[:, (weights < 0).any(axis=0)],
            )
            new_idx = visited[~seen[visited]]
            seen[new_idx] = True
            n_scored += len(new_idx) * len(active)
            new_ids = self.ids[new_idx]
            new_vectors = self.vectors[new_idx].T.astype(dtype)
            for batch in np.array_split(
                active, 1 + len(active) * len(new_idx) // MAX_SCORE_CELLS
            ):
                new_scores = (queries[batch].astype(dtype) @ new_vectors).astype(
                    np.int64
                )
                if excluded_ids is not None:
                    new_scores[excluded_ids[batch, None] == new_ids] = NO_SCORE
                ids[batch], scores[batch] = _merge_top_k(
                    ids[batch], scores[batch], new_ids, new_scores
                )

            max_unseen = self.vectors[from_top[-1], np.arange(n_dims)]
            min_unseen = self.vectors[from_bottom[-1], np.arange(n_dims)]
            upper_bound = (
                weights.clip(min=0) @ max_unseen + weights.clip(max=0) @ min_unseen
            )
            active = active[upper_bound >= scores[active, -1]]
        return ids, scores, n_scored


def _merge_top_k(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``new`` scores into each row's top k. ``new_ids`` must be sorted ascending."""
    k = ids.shape[1]
    if len(new_ids) > k:
        kth_score = np.partition(new, -k, axis=1)[:, -k, None]
        above, tied = new > kth_score, new == kth_score
        remaining_slots = k - above.sum(axis=1, keepdims=True)
        selected = above | (
            tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        new_ids = new_ids[np.nonzero(selected)[1]].reshape(-1, k)
        new = new[selected].reshape(-1, k)
    ids = np.hstack((ids, np.broadcast_to(new_ids, new.shape)))
    scores = np.hstack((scores, new))
    top_k_idx = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(ids, top_k_idx, 1), np.take_along_axis(
        scores, top_k_idx, 1
    )


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum exactly."""
    max_abs = [
        np.abs(matrix.astype(float)).max(axis=0, initial=0)
        for matrix in (queries, vectors)
    ]
    score_bound = max_abs[0] @ max_abs[1]
    if score_bound >= LONG_MAX / 2:
        raise ValueError("the vectors are too long for their scores to fit in 64 bits")
    return (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else np.int64
    )


def _partition_into_blocks(
    rows: DataFrame, id_col: str, vector_col: str, name: str
) -> tuple[DataFrame, int]:
    """Return valid rows hashed by id into blocks of about ``BLOCK_CELLS``, and the block count."""
    vector = F.col("vector")
    rows = materialize(
        rows.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
        .toDF("id", "vector")
        .filter(F.col("id").isNotNull() & F.forall(vector, lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.min(vector).alias("vector"))
    )
    n_rows, n_dims = rows.agg(F.count("*"), F.max(F.size(vector))).first()
    n_blocks = 1 + n_rows * (n_dims or 1) // BLOCK_CELLS
    return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n_blocks))), n_blocks


def _max_vector_length(rows: pa.Table) -> int:
    return pc.max(pc.list_value_length(rows["vector"])).as_py() or 1


def _to_matrix(rows: pa.Table, n_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix
