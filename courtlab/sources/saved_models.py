"""Save and load fitted encodings and models as Parquet tables.

Each model is written with its own copy of its encoding in the same commit to keep them consistent.
"""

from pyspark.sql import functions as F

from courtlab.frames import create_small_dataframe
from courtlab.operators.encoding import Encoding, TableEncoding
from courtlab.operators.models import LinearModel, ModelTable
from courtlab.sources.store import Commit, Store

_MODEL_SCHEMA = "intercept double, weights array<double>, numeric array<string>"


def save_encoding(
    commit: Commit, encoding: Encoding, table_name: str = "encoding"
) -> None:
    """Write one row per label to ``table_name``, with column names and sizes as metadata."""
    metadata = {"columns": list(encoding.sizes), "sizes": list(encoding.sizes.values())}
    commit.write(
        table_name,
        encoding.dictionary(commit.spark).withMetadata("column_name", metadata),
    )


def load_encoding(store: Store, table_name: str = "encoding") -> Encoding:
    """Load the latest saved encoding without collecting its labels to the driver."""
    if not store.has(table_name):
        raise FileNotFoundError(f"no encoding is saved in {store.path}")
    labels = store.latest(table_name)
    metadata = labels.schema["column_name"].metadata
    return TableEncoding(
        labels, dict(zip(metadata["columns"], metadata["sizes"], strict=True))
    )


def save_model(commit: Commit, model: LinearModel) -> None:
    """Write the ``model`` table and the model's encoding."""
    save_encoding(commit, model.encoding, "model_encoding")
    parameters = [(model.intercept, model.weights, model.numeric)]
    commit.write(
        "model", create_small_dataframe(commit.spark, parameters, _MODEL_SCHEMA)
    )


def load_model(store: Store) -> LinearModel:
    """Load the latest model written by ``save_model``."""
    encoding = load_encoding(store, "model_encoding").listed_if_few()
    intercept, weights, numeric_columns = store.latest("model", _MODEL_SCHEMA).first()
    return LinearModel(encoding, intercept, weights, tuple(numeric_columns))


def save_model_table(commit: Commit, models: ModelTable) -> None:
    """Write the ``models`` table and its encoding, tagging grouping columns in the metadata."""
    save_encoding(commit, models.encoding, "models_encoding")
    tagged_columns = {
        name: F.col(name).alias(name, metadata={"group": True}) for name in models.by
    }
    commit.write(
        "models",
        models.fits.select(*(tagged_columns.get(c, c) for c in models.fits.columns)),
    )


def load_model_table(store: Store) -> ModelTable:
    """Load the latest saved model table."""
    fits = store.latest("models")
    group_columns = tuple(
        field.name for field in fits.schema if field.metadata.get("group")
    )
    return ModelTable(
        load_encoding(store, "models_encoding").listed_if_few(), group_columns, fits
    )
