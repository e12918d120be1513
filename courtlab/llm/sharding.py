"""Size-balanced sharding that co-locates groups, using longest-processing-time scheduling."""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators.lookup import lookup_join, salted_join
from courtlab.operators.numbering import add_row_number
from courtlab.sources.store import Store
from courtlab.workspace import materialize


def assign_shards(
    df: DataFrame, group_col: str, size_col: str, order_col: str, n_shards: int
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, numbered consecutively from 0.

    Rows with the same ``group_col`` value share a shard. Groups are assigned to the least-loaded
    shard in descending order of total ``size_col``. Groups of equal size are interchangeable, so
    the heap only needs a count per size. There are at most sqrt(2T) + 1 distinct sizes for a total
    size of T, regardless of the number of groups.

    Null keys form an ordinary group, and null or negative sizes count as 0. Ties go to the lower
    shard number. Slots are ordered by group hash, then ``order_col``; duplicate rows get separate
    slots. Empty input gives empty output. Other columns are preserved, except that existing
    ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.unhex(F.sha2(F.to_json(F.struct(group_col)), 256)).alias("group"),
            F.greatest(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("arrival"),
        )
    )
    group_sizes = packed.groupBy("group").agg(F.sum("size").alias("size"))
    assigned = salted_join(
        packed, _place(materialize(group_sizes), n_shards), ["group"]
    )
    numbered = add_row_number(
        assigned, ["shard"], ["group", F.col("row")[order_col], "arrival"], "slot"
    )
    input_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered.select(*input_cols, "shard", "slot")


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write and commit the ``shards`` table, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with Store(assigned.sparkSession, output_dir).commit() as commit:
        return commit.write("shards", ordered, ["shard"])


def allocate_groups(
    size_counts: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield the groups allocated per shard for each (size, group count), given largest first."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, n_remaining in size_counts:
        allocation = Counter()
        while n_remaining:
            # Assign round-robin to shards within one group of the minimum load, until they reach
            # the load of the next shard.
            active_shards = [heapq.heappop(heap)]
            min_load = active_shards[0][0]
            while (
                heap
                and heap[0][0] < min_load + size
                and len(active_shards) < n_remaining
            ):
                active_shards.append(heapq.heappop(heap))
            n_rounds = n_remaining // len(active_shards)
            if heap and size:
                n_rounds = min(n_rounds, max(1, (heap[0][0] - min_load) // size))
            for load, shard in active_shards:
                heapq.heappush(heap, (load + n_rounds * size, shard))
                allocation[shard] += n_rounds
            n_remaining -= n_rounds * len(active_shards)
        yield size, allocation


def _place(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign each group to a shard. Groups of equal size fill the shard quotas in hash order."""
    size_counts = sorted(groups.groupBy("size").count().collect(), reverse=True)
    quotas = create_small_dataframe(
        groups.sparkSession,
        (
            (size, list(allocation), list(accumulate(allocation.values())))
            for size, allocation in allocate_groups(size_counts, n_shards)
        ),
        "size long, shards array<int>, ends array<long>",
    )
    ranked = lookup_join(
        add_row_number(groups, ["size"], ["group"], "rank"), quotas, ["size"]
    )
    shard_index = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    return ranked.select("group", F.col("shards")[shard_index].alias("shard"))
