"""SimHash near-duplicate detection, bucketed by the anchor points of a covering code.

Two fingerprints within Hamming distance d differ in at most d // 2 bits of their low half, or
else in at most (d - 1) // 2 of their high half. The anchors of a half are the 2**26 codewords of
the Hamming code on 31 of its bits, which has covering radius 1. Each fingerprint is indexed at its
nearest anchor (``residents``) and probes every anchor within that radius plus the half's threshold
(``visitors``). By the triangle inequality, every matching pair shares a bucket, so none is missed.

At d = 4 this takes 172 probes. A code on all 64 bits with as many anchors would need thousands.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtlab.llm.batches import add_columns, to_bytes_list
from courtlab.llm.components import label_components, union_edges
from courtlab.llm.tiles import TILE_KEY_COLUMNS, assign_tiles
from courtlab.operators.lookup import salted_join
from courtlab.workspace import materialize

SHINGLE_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**20
# Bucket sizes are estimated by sampling one fingerprint in this many.
_SIZE_SAMPLE_MODULUS = 128


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_shape: tuple[int, int] = (2048, 16384),
) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` and a ``component_id`` for each (``doc_id``, ``text``) row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is labelled with its smallest ``doc_id``. If ids are null or duplicated,
    ``text_hash`` distinguishes rows and ``root``, the smallest fingerprint, identifies components.

    A text shorter than a shingle is treated as one shingle. A null text or one without words has
    fingerprint 0 and is matched normally. Duplicate rows are preserved. A component's id is null
    only if all its document ids are. Empty input gives empty output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 7"
        )

    def hash_batch(texts: pa.Array) -> list:
        return [
            [_compute_simhash(text, shingle_words) for text in to_bytes_list(texts)]
        ]

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    fingerprints = materialize(
        add_columns(texts, ["text"], "node long", hash_batch).drop("text")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    labelled = label_components(
        nodes, find_anchor_links(nodes, max_distance, tile_shape)
    )
    return salted_join(fingerprints, labelled, ["node"]).select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        "component_id",
        "root",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component from ``find_simhash_components``, with all its columns.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    row_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    components = find_simhash_components(docs, shingle_words, max_distance)
    representatives = materialize(
        components.groupBy("root").agg(F.min(row_key).alias("identity"))
    )
    distinct_docs = (
        docs.select(
            F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")
        )
        .select("doc", row_key.alias("identity"))
        .dropDuplicates(["identity"])
    )
    return distinct_docs.join(representatives.hint("shuffle_hash"), "identity").select(
        "doc.*"
    )


def find_anchor_links(
    nodes: DataFrame, max_distance: int, tile_shape: tuple[int, int]
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """
    thresholds = [
        bits for bits in (max_distance // 2, (max_distance - 1) // 2) if bits >= 0
    ]
    zero_thresholds = [0] * len(thresholds)
    sample = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(_SIZE_SAMPLE_MODULUS)) == 0)
    bucket_sizes = (
        _replicate_to_anchors(sample, thresholds)
        .groupBy("bucket")
        .agg(
            (F.count_if("resides") * _SIZE_SAMPLE_MODULUS).alias("n_residents"),
            (F.count("*") * _SIZE_SAMPLE_MODULUS).alias("n_visitors"),
        )
    )
    # Replication multiplies the row count, so the input size must not determine the task count.
    repartitioned = nodes.repartition(
        2 * nodes.sparkSession.sparkContext.defaultParallelism, "node"
    )
    index_rows, probe_rows = assign_tiles(
        _replicate_to_anchors(nodes, zero_thresholds),
        _replicate_to_anchors(repartitioned, thresholds),
        bucket_sizes,
        tile_shape,
    )
    index_tiles = index_rows.groupBy(TILE_KEY_COLUMNS).agg(
        F.collect_list("node").alias("residents")
    )
    candidate_tiles = (
        probe_rows.join(index_tiles.hint("shuffle_hash"), TILE_KEY_COLUMNS, "left_semi")
        .groupBy(TILE_KEY_COLUMNS)
        .agg(F.collect_list("node").alias("visitors"))
        .join(index_tiles.hint("shuffle_hash"), TILE_KEY_COLUMNS)
        .filter((F.size("residents") > 1) | (F.col("visitors") != F.col("residents")))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_spanning_links(
                    indexed.values.to_numpy(), probes.values.to_numpy(), max_distance
                )
                for indexed, probes in zip(
                    batch["residents"], batch["visitors"], strict=True
                )
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["node", "other"]
            )

    return candidate_tiles.select("residents", "visitors").mapInArrow(
        compare_tiles, "node long, other long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the strict bitwise majority of the shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _replicate_to_anchors(nodes: DataFrame, thresholds: list[int]) -> DataFrame:
    """Copy nodes to every anchor (``bucket``) within the covering radius plus a half's threshold."""
    halves = []
    for half, threshold in enumerate(thresholds):
        bits = (
            F.shiftrightunsigned("node", 32 * half)
            .bitwiseAND(2**_CODE_BITS - 1)
            .cast("int")
        )
        flip_masks = _flips_by_syndrome(_COVERING_RADIUS + threshold)[_syndrome(bits)]
        anchor = bits.bitwiseXOR(F.col("flip"))
        halves.append(
            nodes.select("node", F.explode(flip_masks).alias("flip")).select(
                "node",
                (F.bitwise_not(anchor) if half else anchor).alias("bucket"),
                (F.bit_count("flip") <= _COVERING_RADIUS).alias("resides"),
            )
        )
    return reduce(DataFrame.union, halves)


def _syndrome(bits: Column) -> Column:
    """Return the syndrome: the XOR of the 1-based positions of the set bits, 0 for a codeword."""
    masks = [
        sum(
            1 << position
            for position in range(_CODE_BITS)
            if (position + 1) >> check_bit & 1
        )
        for check_bit in range(_CHECK_BITS)
    ]
    parities = (F.bit_count(bits.bitwiseAND(mask)) % 2 for mask in masks)
    return sum(parity * 2**check_bit for check_bit, parity in enumerate(parities))


def _flips_by_syndrome(radius: int) -> Column:
    """Return, per syndrome, all XOR masks of at most ``radius`` bits that produce a codeword."""
    masks = [[] for _ in range(2**_CHECK_BITS)]
    for n_flipped in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), n_flipped):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return F.from_json(F.lit(json.dumps(masks)), "array<array<int>>")


def _find_spanning_links(
    indexed: np.ndarray, probes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compare all pairs in a tile and return at most one edge per fingerprint, in shape (2, n)."""
    nodes = np.concatenate((indexed, probes))
    roots = np.arange(len(nodes))
    batch_size = max(1, _PAIR_BATCH_SIZE // len(probes))
    for start in range(0, len(indexed), batch_size):
        diff_bits = (indexed[start : start + batch_size, None] ^ probes).view(np.uint64)
        rows, cols = np.nonzero(
            (np.bitwise_count(diff_bits) <= max_distance) & (diff_bits != 0)
        )
        union_edges(roots, rows + start, cols + len(indexed))
    is_non_root = nodes != nodes[roots]
    return np.array([nodes[is_non_root], nodes[roots[is_non_root]]])
