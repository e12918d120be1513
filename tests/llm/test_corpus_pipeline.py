"""Test the corpus pipeline on synthetic cases, and all reports on sample and empty tables."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from courtlab.frames import create_small_dataframe
from courtlab.llm import queries
from courtlab.llm.pieces import Vocabulary, decode_pieces
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text

TABLES = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
REPORTS = {
    queries.source_mix: "documents",
    queries.balanced_shards: "documents",
    queries.simhash_duplicates: "documents",
    queries.embedding_duplicates: "embeddings",
    queries.quality_report: "documents",
    queries.piece_round_trip: "documents",
    queries.secret_report: "documents",
    queries.warc_round_trip: "pages",
    queries.repeated_substrings: "documents",
    queries.toxicity_scores: "documents",
}


def write_corpus(spark, data_dir, **rows_by_table):
    for name, schema in TABLES.items():
        df = create_small_dataframe(
            spark, rows_by_table.get(name, []), schema
        ).coalesce(1)
        name_collision_df = df.selectExpr("*", "1 AS predicted", "1 AS copies")
        name_collision_df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    "job", [*REPORTS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_returns_one_row_per_input_row(spark, sample_dir, report):
    result = report(spark, sample_dir)
    input_df = queries.read_corpus_table(spark, sample_dir, REPORTS[report])
    assert Counter(row[:1] for row in result.collect()) == Counter(
        input_df.select(input_df[0]).collect()
    )


def test_repeated_substrings_are_measured_in_bytes_not_words(spark, tmp_path):
    # Synthetic passages: 80 words in 399 bytes, and one word in 400 bytes.
    many_words = " ".join(f"w{n:03}" for n in range(80))
    one_word = "é" * 200
    cases = [
        (f"<{many_words}>", 401, 0, 0, f"<{many_words}>"),
        (f"[{many_words}]", 401, 0, 0, f"[{many_words}]"),
        (f"<{one_word}>", 402, 400, 1, "<>"),
        (f"[{one_word}] ({one_word})", 805, 800, 2, "[] ()"),
        (None, 0, 0, 0, ""),
    ]
    documents = [(n, text, None, None, None) for n, (text, *_) in enumerate(cases)]

    result = queries.repeated_substrings(
        spark, write_corpus(spark, tmp_path, documents=documents)
    )

    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert sorted(result.collect()) == [
        (n, *counts, sha256(retained_text.encode()).hexdigest())
        for n, (_, *counts, retained_text) in enumerate(cases)
    ]


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = {n: generate_text(n, 120) for n in range(150)}
    toxic = {n: generate_text(n, 120, insults=5) for n in range(200, 260)}
    # The password is a dummy value.
    edge_cases = {
        300: generate_text(300, 30_000),
        301: "password = not-a-real-password",
        302: None,
        None: "no id",
    }
    duplicates = {
        400: clean[0],
        401: clean[1].replace(" ", "  "),
        402: edge_cases[300] + " more",
        403: "",
    }
    texts = [
        *(clean | toxic | edge_cases | duplicates).items(),
        (2, clean[2]),
        (3, "another text, same id"),
    ]
    documents = [
        (n, text, None, None if n is None else "web", None) for n, text in texts
    ]
    labels = [(n, int(n in toxic)) for n in clean | toxic]
    data_dir = write_corpus(spark, tmp_path, documents=documents, labels=labels)

    result = decode_pieces(corpus_pipeline.run(spark, data_dir), Vocabulary())

    expected = Counter((clean | edge_cases | {301: "password = [REDACTED]"}).items())
    expected[None, "no id"], expected[3, "another text, same id"] = 3, 1
    assert Counter(result.select("doc_id", "decoded").collect()) == expected
