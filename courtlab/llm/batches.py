"""Helpers for running NumPy code on text columns in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2**20


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver only, as it requires a SparkSession."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Python rows to an Arrow record batch."""
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def slice_batch(
    batch: pa.RecordBatch, column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about ``size`` bytes or list elements in ``column``."""
    values = batch[column]
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    _, starts, counts = np.unique(
        (np.cumsum(lengths) - lengths) // size, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts, strict=True):
        yield batch.slice(start, count)


def add_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    schema: str,
    compute: Callable[..., Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Append the columns in ``schema``, replacing existing columns with the same name.

    ``compute`` takes one Arrow array per input column and returns one sequence per new column.
    Batches are sliced by the size of the first input column, and every slice has at least one row.
    """
    new_schema = StructType.fromDDL(schema)
    dtypes = arrow_schema(schema).types
    retained_schema = df.drop(*new_schema.names).schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, input_columns[0], slice_size):
                results = compute(*(chunk[name] for name in input_columns))
                new_arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, dtypes, strict=True)
                ]
                retained_arrays = [chunk[name] for name in retained_schema.names]
                yield pa.record_batch(
                    retained_arrays + new_arrays,
                    names=retained_schema.names + new_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType(retained_schema.fields + new_schema.fields)
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert texts to a list of UTF-8 byte strings, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_string_list(texts: pa.Array) -> list[str]:
    """Decode texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
