"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

The tree is small and is serialised with each task. The vectors stay in Spark, in equally sized
shards of a few leaves each; an oversized leaf spans several shards. Each query is routed to the
leaves it should probe. A shard is replicated once per block of queries that probe it, so a hot
shard is scanned by many tasks and an unprobed shard is not shuffled at all.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from flightlake.llm.arrays import (
    sizes_to_offsets,
    concatenated_ranges,
    flatten_lists,
    list_array,
)
from flightlake.llm.frames import long_array, checkpoint_frame
from flightlake.llm.kmeans_tree import KMeansTree

log = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 1024
_PROBE_GROWTH_FACTOR = 1.1

# Well above the rounding difference between a matrix product and the exact cosine formula.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, checkpointed ``(vec_id, vector, leaf, shard)`` rows, and counts per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray
    shard_rows: int


def build_index(
    vectors: DataFrame,
    *,
    sample_size: int = 20_000,
    branching: int = 32,
    leaf_size: int = 32,
    shard_rows: int = 4096,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> VectorIndex:
    """Fit a tree on a hash sample of at most ``sample_size`` vectors, then index all vectors.

    A row is dropped if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one (the larger on ties). Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    vectors = _select_id_and_vector(vectors, vec_id, embedding)
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("vector"))
        .count()
        .toDF("dimension", "rows")
    )
    dim, _ = dim_counts.orderBy(desc("rows"), desc("dimension")).first() or (1, 0)
    valid_vectors = _deduplicate_by_id(vectors, dim)

    sample = valid_vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
    tree = KMeansTree.fit(
        _l2_normalize(_to_scaled_matrix(sample["vector"], dim)), branching, leaf_size
    )

    @arrow_udf("int")
    def assign_leaf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_l2_normalize(_to_scaled_matrix(batch, dim))))

    rows = checkpoint_frame(valid_vectors.withColumn("leaf", assign_leaf("vector")))
    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, count in rows.groupBy("leaf").count().collect():
        sizes[leaf] = count
    offset, size = (
        long_array(values)[col("leaf")] for values in (sizes_to_offsets(sizes), sizes)
    )
    shard = floor((offset + pmod(xxhash64("vec_id", "leaf"), size)) / shard_rows)
    return VectorIndex(tree, rows.withColumn("shard", shard), sizes, shard_rows)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    calibration_queries: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    The number of probed leaves is increased until a hash sample of ``calibration_queries`` queries
    reaches the target ``recall``. Each query scans enough rows to return ``k`` neighbours, or all
    other rows if there are fewer. The row with the query's own id is excluded. Scores are exact
    cosine similarities in double precision, with ties broken by the smaller id. Queries are
    filtered and deduplicated in the same way as indexed rows.
    """
    dim = index.tree.centres.shape[1]
    queries = checkpoint_frame(
        _deduplicate_by_id(_select_id_and_vector(queries, vec_id, embedding), dim)
    )
    sample = checkpoint_frame(
        queries.orderBy(xxhash64("vec_id", lit(1))).limit(calibration_queries)
    )
    visits = calibrate_probes(index, sample, k, recall)
    return search(index, queries, k, visits).drop("leaf")


def calibrate_probes(
    index: VectorIndex, sample: DataFrame, k: int, recall: float
) -> int:
    """Return how many leaves to probe to reach ``recall`` on a ``(vec_id, vector)`` sample."""
    true_leaves: dict[int, list[int]] = {}
    for row in search(index, sample, k, visits=len(index.sizes)).collect():
        true_leaves.setdefault(row.query_id, []).append(row.leaf)

    table, probe_ranks = sample.toArrow(), []
    unit_vectors = _l2_normalize(
        _to_scaled_matrix(table["vector"], index.tree.centres.shape[1])
    )
    for query_id, vector in zip(table["vec_id"].to_pylist(), unit_vectors, strict=True):
        probe_order = list(index.tree.best_bins_first(vector))
        probe_ranks += [
            probe_order.index(leaf) for leaf in true_leaves.get(query_id, ())
        ]

    visits = 1
    while sum(rank < visits for rank in probe_ranks) < min(recall, 1) * len(
        probe_ranks
    ):
        visits = int(visits * _PROBE_GROWTH_FACTOR) + 1
    log.info(
        "visiting %d of %d leaves for recall %g",
        visits,
        (index.sizes > 0).sum(),
        recall,
    )
    return visits


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Probe each query's first ``visits`` leaves and return the top ``k`` with their ``leaf``."""
    probes, shards = assign_search_blocks(index, queries, k, visits)
    dim = index.tree.centres.shape[1]

    def scan_block(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        return _scan_shard(query_table, shard_table, dim, k)

    candidates = (
        probes.groupBy("shard", "block")
        .cogroup(shards.groupBy("shard", "block"))
        .applyInArrow(
            scan_block, "query_id bigint, vec_id bigint, score double, leaf int"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked.filter(col("rank") <= k)


def assign_search_blocks(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    block_queries: int = _QUERIES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Replicate the queries and the indexed rows to each ``(shard, block)`` that needs them."""
    route = partial(
        _route_queries, index.tree, index.sizes, index.shard_rows, visits, k
    )
    vector_type = queries.schema["vector"].dataType.simpleString()
    schema = f"vec_id bigint, vector {vector_type}, shard bigint, leaves array<bigint>"
    probes = checkpoint_frame(
        queries.select("vec_id", "vector").mapInArrow(route, schema)
    )
    num_blocks = ceil(F.count("*") / block_queries).alias("blocks")
    block_counts = checkpoint_frame(probes.groupBy("shard").agg(num_blocks))
    query_block = pmod(xxhash64("vec_id"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    return (
        probes.join(block_counts, "shard")
        .withColumn("block", query_block)
        .drop("blocks"),
        index.rows.join(block_counts, "shard")
        .withColumn("block", all_blocks)
        .drop("blocks"),
    )


def _select_id_and_vector(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Select ``vec_id`` and ``vector``, casting vectors to double unless they are float.

    Float vectors take half the space, so they are upcast only when a task computes with them.
    """
    df = vectors.select(col(vec_id).cast("bigint"), embedding).toDF("vec_id", "vector")
    if df.schema["vector"].dataType.simpleString() == "array<float>":
        return df
    return df.withColumn("vector", col("vector").cast("array<double>"))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _deduplicate_by_id(df: DataFrame, dim: int) -> DataFrame:
    """Return the smallest valid vector of dimension ``dim`` for each id.

    Only vectors with duplicate ids need to be compared.
    """
    dup_ids = checkpoint_frame(
        df.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    )
    valid = _filter_valid_vectors(df).filter(F.size("vector") == dim)
    deduplicated = (
        valid.join(dup_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.min("vector"))
    )
    return valid.join(dup_ids, "vec_id", "left_anti").union(deduplicated)


def _route_queries(
    tree: KMeansTree,
    sizes: np.ndarray,
    shard_rows: int,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target shard, listing the leaves to probe in that shard."""
    offsets = sizes_to_offsets(sizes)
    first_shard = offsets[:-1] // shard_rows
    num_shards = np.where(
        sizes > 0, (offsets[1:] - 1) // shard_rows - first_shard + 1, 0
    )
    for batch in batches:
        for row, vector in enumerate(
            _l2_normalize(_to_scaled_matrix(batch["vector"], tree.centres.shape[1]))
        ):
            leaves, num_candidates = [], 0
            for leaf in tree.best_bins_first(vector):
                leaves.append(leaf)
                num_candidates += sizes[leaf]
                if len(leaves) >= visits and num_candidates > k:
                    break
            leaves.sort()
            leaf_shards = concatenated_ranges(first_shard[leaves], num_shards[leaves])
            shards, shard_idx = np.unique(leaf_shards, return_inverse=True)
            by_shard = list_array(
                np.repeat(leaves, num_shards[leaves]), shard_idx, len(shards)
            )
            probes = batch.take(np.full(len(shards), row))
            yield probes.append_column("shard", pa.array(shards)).append_column(
                "leaves", by_shard
            )


def _scan_shard(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates from the leaves it probes in one shard."""
    # Keep k + 1 duplicates because a query's own row is excluded from its results.
    rows = _limit_duplicate_vectors(rows, dim, k + 1)
    query_vecs = _to_scaled_matrix(queries["vector"], dim)
    row_vecs = _to_scaled_matrix(rows["vector"], dim)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    probe_leaves, probe_queries = flatten_lists(queries["leaves"].combine_chunks())
    probe_leaves = probe_leaves.to_numpy()
    leaves = rows["leaf"].to_numpy()

    similarity = np.full((len(query_vecs), max(len(row_vecs), k)), -np.inf)
    unit_queries = _l2_normalize(query_vecs)
    unit_rows = _l2_normalize(row_vecs)
    for leaf in np.unique(leaves):
        query_idx = probe_queries[probe_leaves == leaf]
        row_idx = np.flatnonzero(leaves == leaf)
        products = unit_queries[query_idx] @ unit_rows[row_idx].T
        products[query_ids[query_idx, None] == row_ids[row_idx]] = -np.inf
        similarity[np.ix_(query_idx, row_idx)] = products
    query, row = np.nonzero(
        similarity > np.partition(similarity, -k)[:, [-k]] - _ROUNDING_TOLERANCE
    )

    # Rescore every pair with the same summation order, so that identical vectors tie exactly.
    dots, query_squares, row_squares = np.zeros((3, len(query)))
    for axis in range(dim):
        x = query_vecs[query, axis]
        y = row_vecs[row, axis]
        dots += x * y
        query_squares += x * x
        row_squares += y * y
    scores = dots / (np.sqrt(query_squares) * np.sqrt(row_squares))

    order = np.lexsort([row_ids[row], -scores, query])
    top_k = order[_positions_in_runs(query) < k]
    columns = [
        query_ids[query[top_k]],
        row_ids[row[top_k]],
        scores[top_k],
        leaves[row[top_k]],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])


def _limit_duplicate_vectors(rows: pa.Table, dim: int, max_copies: int) -> pa.Table:
    """Keep the ``max_copies`` smallest ids for each distinct vector in a leaf.

    Ties are broken by id, so the remaining duplicates can never appear in the results.
    """
    keys = np.column_stack(
        [rows["leaf"].to_numpy(), _to_scaled_matrix(rows["vector"], dim)]
    )
    _, group_ids = np.unique(
        keys.view(f"V{8 * (dim + 1)}").ravel(), return_inverse=True
    )
    order = np.lexsort([rows["vec_id"].to_numpy(), group_ids])
    return rows.take(order[_positions_in_runs(group_ids[order]) < max_copies])


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each sorted value's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two.

    The scaling is exact and prevents overflow when components are squared.
    """
    matrix = pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dim)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
