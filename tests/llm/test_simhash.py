"""Test SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from courtlab.frames import create_small_dataframe
from courtlab.llm.components import label_components
from courtlab.llm.simhash import find_anchor_links, find_simhash_components
from tests.helpers import assert_rows
from tests.llm.corpus import generate_text, reference_component_ids, make_documents_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def test_fingerprints_and_components_match_reference(spark):
    texts = [generate_text(seed % 8, 400) + f" edit {seed}" for seed in range(30)]
    texts += [
        None,
        "",
        " \x0b\n",
        "One two",
        "one\tTWO",
        "É\x1c\xa0x",
        "é",
        generate_text(99, 40_000),
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[4]),
        (None, "alone"),
        (5, "shared id"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    component_ids = reference_component_ids(
        ids, lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= 4
    )

    result = find_simhash_components(
        make_documents_df(spark, rows, "node", "fingerprint", "text_hash")
    )

    assert len(set(component_ids)) < len(set(fingerprints))
    assert_rows(
        result.drop("text_hash", "root"),
        zip(ids, fingerprints, component_ids, strict=True),
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_shape"), [(4, (64, 50)), (3, (2048, 16384))]
)
def test_anchor_links_yield_same_components_as_all_pairs(
    spark, max_distance, tile_shape
):
    rng = random.Random(max_distance)

    def flip_bits(bits, n_flips):
        return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))

    centres = [rng.getrandbits(64) for _ in range(300)]
    neighbours = [
        flip_bits(centre, max_distance + rng.choice([-1, 0, 0, 1]))
        for centre in centres
    ]
    dense_cluster = [flip_bits(centres[0], rng.randrange(6)) for _ in range(600)]
    fingerprints = sorted(
        {to_signed_int64(bits) for bits in centres + neighbours + dense_cluster}
    )

    nodes_df = create_small_dataframe(spark, zip(fingerprints), "node long")
    edges = set(
        map(frozenset, find_anchor_links(nodes_df, max_distance, tile_shape).collect())
    )

    actual = reference_component_ids(
        fingerprints,
        lambda i, j: frozenset((fingerprints[i], fingerprints[j])) in edges,
    )
    expected = reference_component_ids(
        fingerprints,
        lambda i, j: hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance,
    )
    assert actual == expected


def test_label_components_handles_long_chain_and_large_star(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, leaf) for leaf in range(100, 300)),
    ]
    nodes = [(node, -node) for node in (*chain, 50, *range(100, 300))]
    labelled_df = label_components(
        create_small_dataframe(spark, nodes, "node long, first_id long"),
        create_small_dataframe(spark, edges, "node long, other long"),
    )
    expected = [(node, -39) for node in chain] + [
        (node, -299) for node in range(100, 300)
    ]
    assert_rows(labelled_df.drop("root"), [*expected, (50, -50)])
