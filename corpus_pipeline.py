"""Five-stage pipeline that converts raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are written to shared storage and read back, so losing an executor recomputes at most part of one
stage.

All stages accept nulls in any column, empty and very long texts, duplicate rows and empty input;
see each stage's docstring for details. Columns not listed in ``DOCUMENT`` are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.llm.mixing import assign_cyclic_weights, emit_copies, plan_mix
from courtlab.llm.pieces import Vocabulary, encode_pieces
from courtlab.llm.queries import read_corpus_table, read_training_labels
from courtlab.llm.secret_scan import scan_secrets
from courtlab.llm.simhash import drop_near_duplicates
from courtlab.llm.toxicity import fit_toxicity, score_toxicity
from courtlab.operators.sizing import repartition_if_small
from courtlab.workspace import new_shared_path, scratch_dir

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, using a model fitted on the labelled data in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    scored = score_toxicity(docs.select(DOCUMENT), model)
    return scored.filter(F.col("predicted") == 0).select(DOCUMENT)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    All texts that contain no words are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(DOCUMENT), shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``; other rows are unchanged."""
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    scanned = scan_secrets(docs.select(DOCUMENT))
    return scanned.withColumns({"text": F.col("redacted"), "n_chars": n_chars}).select(
        DOCUMENT
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 1, 2 and 3.

    Null counts as its own source. Upsampled copies keep the original document id.
    """
    return emit_copies(
        plan_mix(docs.select(DOCUMENT), assign_cyclic_weights(docs))
    ).select(DOCUMENT)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, tokenised with merge-dropout; null text gives null.

    ``round_trip`` indicates whether decoding the pieces reproduces the original text.
    """
    encoded = encode_pieces(docs.select(DOCUMENT), Vocabulary())
    n_pieces = F.zeroifnull(F.array_size("piece_ids")).cast("long")
    return encoded.drop("text").withColumn("n_pieces", n_pieces)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = repartition_if_small(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    with scratch_dir(spark, "stages") as staging_dir:
        paths = [f"{staging_dir}/{name}" for name, _ in PIPELINE_STAGES[:-1]] + [
            new_shared_path(spark, "corpus")
        ]
        for (_, stage), path in zip(PIPELINE_STAGES, paths, strict=True):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs
