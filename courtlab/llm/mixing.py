"""Mix sources to target weights by upsampling or downsampling their documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlab.llm.words import word_count
from courtlab.operators.lookup import lookup_join
from courtlab.operators.numbering import add_row_number
from courtlab.workspace import materialize

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``text``, ``source``) to sample.

    A budget of ``budget_share`` times the total word count is allocated in proportion to
    ``weights`` (``source``, ``weight``). A source's ``target`` is capped at ``max_repeats`` times
    its ``source_size``, and the excess is redistributed among the other sources. Its sampling
    ``rate`` is ``target / source_size``. A document gets floor(rate) copies, plus one if its seeded
    hash falls below the fractional part of the rate.

    A null source forms its own group. Null or empty text has ``size`` 0, and a source with no words
    has rate 0. Missing, null or negative weights count as 0, and weights for the same source are
    summed. Duplicate rows are all counted and get the same number of copies. Empty input gives
    empty output. Input columns are preserved unless they share a name with the five added columns.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "the budget cannot be negative, and at least one copy must be allowed"
        )
    docs_with_size = docs.select(
        F.struct("*").alias("doc"),
        F.struct("source").alias("origin"),
        word_count(F.col("text")).alias("size"),
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = docs_with_size.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(source_weights, "origin", "left")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = _compute_source_targets(sources, budget_share, max_repeats)

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 11)
        / 2**53
    )
    copies = F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")
    return lookup_join(docs_with_size, targets, ["origin"]).select(
        *(F.col("doc")[name].alias(name) for name in docs.drop(*_PLAN_COLUMNS).columns),
        "size",
        "source_size",
        "target",
        rate.alias("rate"),
        copies.cast("int").alias("copies"),
    )


def emit_copies(plan: DataFrame) -> DataFrame:
    """Explode each ``plan_mix`` row into ``copies`` rows, with a zero-based ``copy`` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return plan.withColumn("copy", F.explode(copy_indices))


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to ``period`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = add_row_number(sources, [], [F.col("source").asc_nulls_last()], "rank")
    return ranked.select("source", (F.col("rank") % period + 1).alias("weight"))


def _compute_source_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate words by water-filling until the budget is used up or every source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        candidate = (
            (budget_share * total - (allocated or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if candidate <= words_per_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = candidate
