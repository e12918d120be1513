"""Test sharding against a sequential longest-processing-time (LPT) reference scheduler."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from courtlab.frames import create_small_dataframe
from courtlab.llm.sharding import assign_shards, allocate_groups, write_shards

SCHEMA = "id long, group string, size long, shard string"


def reference_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 300), st.integers(1, 40), max_size=8),
    st.integers(1, 9),
)
def test_batched_allocation_matches_sequential_lpt(counts_by_size, n_shards):
    loads = [0] * n_shards
    for size, counts_by_shard in allocate_groups(
        sorted(counts_by_size.items(), reverse=True), n_shards
    ):
        assert counts_by_shard.total() == counts_by_size[size]
        for shard, count in counts_by_shard.items():
            loads[shard] += size * count
    assert loads == reference_shard_loads(Counter(counts_by_size).elements(), n_shards)


def test_allocation_scales_to_trillions_of_equal_size_groups():
    _, (_, counts_by_shard) = allocate_groups([(10**12, 1), (1, 5 * 10**12)], 3)
    assert counts_by_shard == {0: 10**12, 1: 2 * 10**12, 2: 2 * 10**12}


def test_colocates_groups_in_balanced_shards_with_contiguous_slots(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (n, str(rng.randrange(150)), rng.choice([5, 5, 40, 90]), "old")
        for n in range(200)
    ]
    rows += [(7, "hot", 9, None)] * 100 + [
        (None, None, 3, None),
        (None, None, None, None),
    ]
    rows += [(1, "", -4, None), (2, "long" * 100_000, 8, None)]

    sharded_df = assign_shards(
        create_small_dataframe(spark, rows, SCHEMA), "group", "size", "id", 4
    )

    result = write_shards(sharded_df, str(tmp_path)).collect()
    assert Counter(row[:3] for row in result) == Counter(row[:3] for row in rows)
    group_sizes, loads = Counter(), [0] * 4
    for row in result:
        group_sizes[row.group] += max(row.size or 0, 0)
        loads[row.shard] += max(row.size or 0, 0)
    assert len({(row.group, row.shard) for row in result}) == len(group_sizes)
    assert loads == reference_shard_loads(group_sizes.values(), 4)
    for shard in range(4):
        slots = sorted(row.slot for row in result if row.shard == shard)
        assert slots == list(range(len(slots)))
