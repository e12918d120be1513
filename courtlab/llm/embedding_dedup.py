"""Near-duplicate embedding detection using product quantisation and exact cosine verification."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.llm.batches import add_columns, broadcast_model, to_byte_buffer
from courtlab.llm.components import label_components, union_edges
from courtlab.llm.quantiser import Quantiser
from courtlab.llm.tiles import TILE_KEY_COLUMNS, assign_tiles
from courtlab.operators.lookup import salted_join
from courtlab.session import default_settings
from courtlab.workspace import materialize, scratch_dir

_LINKS_SCHEMA = "node binary, other binary, n_links long"
_QUERY_BATCH_SIZE = 256
_SAMPLES_PER_LIST = 8
# Allows for rounding error in the single-precision distance tables.
_TOLERANCE = 1e-4
# Below this many vectors, a separate pass is not worth the overhead.
_MIN_PASS_SIZE = 2**17
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 65536,
    n_subspaces: int = 8,
    tile_shape: tuple[int, int] = (2048, 8192),
    pass_size: int | None = None,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.
    Candidate pairs are linked if their cosine similarity is at least ``threshold``. The smallest
    ``vec_id`` in a component is its id and is marked as kept.

    The index is fitted on at most ``sample_size`` vectors. Each distinct vector is assigned to one
    of about sqrt(n) inverted lists and probes enough lists to reach the target ``recall`` for pairs
    at the threshold; recall is higher for closer pairs. There are no false negatives within a
    probed list, and every link is verified with the exact cosine similarity.

    Each vector is replicated to every list it searches. To limit disk usage, the search runs in
    passes that shuffle about ``pass_size`` vectors each, by default twice the number of distinct
    vectors. The pass size does not affect the result.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Duplicate rows link to each other and each produce
    an output row. A null id is never marked as kept. Empty input gives an empty result, and extra
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold and the recall must be above 0 and at most 1")
    if pass_size is not None and pass_size < 1:
        raise ValueError("a pass must hold at least one vector")
    embedding = F.col("embedding")
    vector_hash = F.when(
        _is_valid_vector(embedding), F.unhex(F.md5(embedding.cast("string")))
    )
    hashed = vectors.select("vec_id", vector_hash.alias("node"), "embedding")
    id_to_node = materialize(hashed.drop("embedding"))
    distinct = (
        hashed.dropna(subset="node")
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    with scratch_dir(vectors.sparkSession, "vectors") as temp_dir:
        distinct = _materialise(distinct, f"{temp_dir}/distinct")
        nodes = materialize(distinct.drop("embedding"))
        if n_nodes := nodes.count():
            sample = _sample_unit_vectors(distinct, n_nodes, sample_size)
            n_lists = max(1, min(math.isqrt(n_nodes), len(sample) // _SAMPLES_PER_LIST))
            index = Quantiser.fit(sample, n_lists, n_subspaces, threshold, recall)
            pass_size = pass_size or max(2 * n_nodes, _MIN_PASS_SIZE)
            search_nodes = distinct.drop("first_id")
            links = _search_neighbours(
                search_nodes, index, threshold, tile_shape, pass_size, temp_dir
            )
        else:
            links = create_small_dataframe(vectors.sparkSession, [], _LINKS_SCHEMA)

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = label_components(nodes.join(degrees, "node", "left"), links)
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(id_to_node, labelled, ["node"]).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet path and read it back, freeing its shuffle files immediately."""
    spark = df.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of rescaled vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(rows))
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_unit_vectors(
    nodes: DataFrame, n_nodes: int, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` unit vectors by hash, keeping only the most common dimension."""
    modulus = max(1, n_nodes // (2 * sample_size + 64))
    candidates = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(modulus)) == 0)
    sample = candidates.orderBy("node").limit(sample_size).select("embedding").toArrow()
    return _l2_normalise(
        max((matrix for _, matrix in _group_by_dimension(sample["embedding"])), key=len)
    )


def _search_neighbours(
    nodes: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    tile_shape: tuple[int, int],
    pass_size: int,
    temp_dir: str,
) -> DataFrame:
    """Return one row per tile and linked node, with the node's root and link count in that tile."""
    broadcast_index = broadcast_model(nodes.sparkSession, quantiser)

    def encode(vectors: pa.Array) -> tuple:
        index, n = broadcast_index.value, len(vectors)
        probes = np.empty((n, index.n_probes), np.int32)
        errors = np.empty(n)
        codes = np.empty((n, len(index.codebooks)), np.uint8)
        for rows, matrix in _group_by_dimension(vectors):
            points = index.project(_l2_normalise(matrix))
            probes[rows] = index.probes(points)
            codes[rows], errors[rows] = index.encode(points, probes[rows, 0])
        return list(probes), [code.tobytes() for code in codes], errors

    def search_tile(tile: pa.Table) -> pa.Table:
        groups = _group_by_dimension(tile["embedding"])
        return pa.concat_tables(
            _find_tile_links(tile.take(rows), matrix, broadcast_index.value, threshold)
            for rows, matrix in groups
        )

    schema = "probes array<int>, code binary, error double"
    encoded = _materialise(
        add_columns(nodes, ["embedding"], schema, encode, 2**19), f"{temp_dir}/codes"
    )
    home, bucket = F.col("home"), F.col("bucket")
    encoded = encoded.withColumn("home", F.col("probes")[0])
    # Probe each pair of lists in one direction only, so that vector pairs are counted once.
    # Choosing the direction by parity balances the queries across lists.
    should_probe = (bucket == home) | ((home < bucket) == ((home + bucket) % 2 == 0))
    probe_rows = (
        encoded.withColumn("bucket", F.explode("probes"))
        .drop("probes")
        .filter(should_probe)
    )
    bucket_sizes = probe_rows.groupBy("bucket").agg(
        F.count_if(bucket == home).alias("n_residents"),
        F.count("*").alias("n_visitors"),
    )
    indexed, queries = assign_tiles(
        probe_rows.filter(bucket == home),
        probe_rows.drop("code", "error"),
        bucket_sizes,
        tile_shape,
    )
    tile_rows = indexed.unionByName(queries, allowMissingColumns=True)
    # Assign passes by tile rather than by list, so that a skewed list is spread across all passes.
    n_passes = math.ceil(tile_rows.count() / pass_size)
    for pass_id in range(n_passes):
        tiles = tile_rows.filter(
            F.pmod(F.xxhash64(*TILE_KEY_COLUMNS), F.lit(n_passes)) == pass_id
        ).groupBy(TILE_KEY_COLUMNS)
        _materialise(
            tiles.applyInArrow(search_tile, _LINKS_SCHEMA),
            f"{temp_dir}/links/pass={pass_id}",
        )
    links = nodes.sparkSession.read.schema(_LINKS_SCHEMA).parquet(f"{temp_dir}/links")
    return materialize(links.drop("pass"))


def _find_tile_links(
    tile: pa.Table, matrix: np.ndarray, index: Quantiser, threshold: float
) -> pa.Table:
    """Match a tile's query vectors against its indexed vectors (rows with a non-null ``code``)."""
    node_ids, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    list_id = tile["bucket"][0].as_py()
    copy_counts = tile["copies"].to_numpy()
    is_indexed = pc.is_valid(tile["code"]).to_numpy()
    is_cross_list = tile["home"].to_numpy() != list_id
    indexed_rows = np.flatnonzero(is_indexed)
    query_rows = np.flatnonzero(~is_indexed)
    codes = to_byte_buffer(tile["code"].combine_chunks())[0].reshape(
        -1, len(index.codebooks)
    )
    squared_norms = np.square(matrix).sum(axis=1)
    points = index.project(_l2_normalise(matrix))
    # A matching query is no further from a code than the threshold distance plus quantisation error.
    max_sq_dist = (
        np.square(math.sqrt(2 - 2 * threshold) + tile["error"].to_numpy()[indexed_rows])
        + _TOLERANCE
    )

    roots = np.arange(len(node_ids))
    n_links = np.zeros(len(node_ids), np.int64)
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        is_candidate = (
            index.squared_distances(points[batch], list_id, codes)
            <= max_sq_dist[:, None]
        )
        is_candidate &= is_cross_list[batch] | (
            node_idx[indexed_rows, None] < node_idx[batch]
        )
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        targets = indexed_rows[row_mask]
        queries = batch[col_mask]
        norm_products = np.sqrt(
            np.outer(squared_norms[targets], squared_norms[queries])
        )
        is_match = is_candidate[row_mask][:, col_mask] & (
            matrix[targets] @ matrix[queries].T / norm_products >= threshold
        )
        n_links[node_idx[targets]] += is_match @ copy_counts[queries]
        n_links[node_idx[queries]] += copy_counts[targets] @ is_match
        target_idx, query_idx = np.nonzero(is_match)
        union_edges(roots, node_idx[targets][target_idx], node_idx[queries][query_idx])
    linked_idx = np.flatnonzero(n_links)
    endpoints = [
        pa.array(node_ids[idx], tile["node"].type)
        for idx in (linked_idx, roots[linked_idx])
    ]
    return pa.table(
        [*endpoints, n_links[linked_idx]], names=["node", "other", "n_links"]
    )
