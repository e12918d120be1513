"""Report queries, one per corpus operator, over the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.llm.embedding_dedup import find_embedding_components
from courtlab.llm.mixing import assign_cyclic_weights, plan_mix
from courtlab.llm.pieces import Vocabulary, encode_pieces
from courtlab.llm.quality import apply_quality_rules
from courtlab.llm.secret_scan import GENERIC_RULES, scan_secrets
from courtlab.llm.sharding import assign_shards
from courtlab.llm.simhash import find_simhash_components
from courtlab.llm.substring_dedup import remove_duplicate_substrings
from courtlab.llm.toxicity import fit_toxicity, score_toxicity
from courtlab.llm.warc import read_archives, resolve_revisits, write_archives
from courtlab.operators.sizing import repartition_if_small
from courtlab.sources.tables import table_path
from courtlab.workspace import new_shared_path

N_SHARDS = 8
HOLDOUT_BUCKETS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``pages`` or ``labels`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate that is true for the 20% of ids in the test split, false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_BUCKETS).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    return assign_shards(doc_sizes, "digest", "size", "doc_id", N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate component."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_simhash_components(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count, component, and whether it is the representative."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after line-first cleaning."""
    return apply_quality_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each document with merge dropout and report whether it decodes to the same text."""
    encoded = encode_pieces(_read_texts(spark, data_dir), Vocabulary())
    n_pieces = F.zeroifnull(F.array_size("piece_ids")).cast("long").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "round_trip", "piece_ids")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each record."""
    output_dir = output_dir or new_shared_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = resolve_revisits(read_archives(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing all duplicate substrings of 400 bytes or more."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", n_passages)
