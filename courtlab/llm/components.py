"""Distributed connected components."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.operators.lookup import salted_join
from courtlab.workspace import materialize, scratch_dir


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges into the task-local union-find array ``roots``, in place.

    ``roots`` maps each node to the smallest node in its component. This lets a task emit one edge
    per node, to its root, regardless of how many pairs it found.
    """
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the minimum over its component.

    ``nodes`` has one row per ``node``, and ``edges`` connects ``node`` to ``other``. Also adds
    ``root``, the component's smallest node, which identifies it even when ids are not unique.
    """
    with_roots = materialize(
        nodes.join(_find_component_roots(edges), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(with_roots, component_ids, ["root"]).drop("first_id")


def _find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Based on Kiveris et al. (2014). Alternates their large-star step with a per-partition union-find,
    which replaces their small-star step and contracts at least as much. Neither step increases the
    edge count, and even a chain converges in a logarithmic number of iterations.
    """
    spark = input_edges.sparkSession
    edges = input_edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    with scratch_dir(spark, "components") as temp_dir:
        for iteration in count():
            # Partition by the larger endpoint so that a huge component does not cause skew.
            contracted = edges.repartition("node").mapInArrow(
                _contract_local_edges, edges.schema
            )
            contracted.write.parquet(f"{temp_dir}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(f"{temp_dir}/{iteration}")
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _large_star(edges)


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node to the smallest node reachable through this partition's edges."""
    if not (batch_list := list(batches)):
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("node", "root") for batch in batch_list]
    )
    node_ids = endpoints.unique().sort()
    roots = np.arange(len(node_ids))
    union_edges(roots, *pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1))
    children = np.flatnonzero(roots != np.arange(len(node_ids)))
    yield pa.record_batch(
        {"node": node_ids.take(children), "root": node_ids.take(roots[children])}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("degree") > 1)).count() == 0
