"""Write pages to deterministic, sharded WARC archives, and read them back."""

import gzip
import hashlib
import io
import math
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlab.llm.batches import SLICE_SIZE, arrow_schema, to_record_batch, slice_batch
from courtlab.llm.shared_files import open_location
from courtlab.llm.warc_records import Page, format_record, parse_records
from courtlab.operators.lookup import salted_join
from courtlab.sources.filesystem import FileSystem
from courtlab.sources.store import Store
from courtlab.workspace import materialize

MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string"
RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, "
    "refers_to_record string, payload binary"
)

_HEADER_BYTES = 512
_URL_CHARS_IN_KEY = 120
_MAX_RANGES = 2**14
_SAMPLES_PER_RANGE = 32
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_archives(
    pages: DataFrame,
    output_dir: str,
    file_bytes: int = 2**28,
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    compression_level: int = 4,
    n_ranges: int | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``), and return the file manifest.

    Records are range-partitioned and sorted by URL; ``n_ranges`` defaults to the square root of the
    size in MiB. Each task writes one range, with one gzip member per record, and rolls over to a
    new file after ``file_bytes``. Ranges, record ids and digests are all derived from the rows, so
    the files do not depend on the input partitioning. A file is renamed when complete and becomes
    visible when the manifest is published, so output from failed tasks or jobs is never read.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    (nulls last, ties broken by URL) is written as the response, and the others, including
    duplicates of that row, as revisit records. Null html becomes an empty payload, a null or empty
    URL becomes ``about:blank``, and payloads are never truncated. Empty input gives an empty
    manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha2("payload", 256)
    # Unique per id, URL and payload, and short enough to keep the range bounds small.
    sort_key = F.concat_ws(
        " ",
        F.substring("url", 1, _URL_CHARS_IN_KEY),
        "page_id",
        F.hex(F.xxhash64("url")),
        digest,
    )
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("key", sort_key)
    index = rows.withColumns({"digest": digest, "size": F.length("payload")})
    index = materialize(index.drop("payload"))

    bounds = _compute_range_bounds(index, n_ranges)
    # Sort each revisit target row just before its page, so that payloads are shuffled only once.
    sorted_rows = (
        rows.unionByName(
            _find_revisit_targets(index, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("range", _assign_range(spark, bounds, F.col("key")))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key", F.col("payload").isNotNull())
    )
    schema = arrow_schema(MANIFEST_SCHEMA)
    with Store(spark, output_dir).commit() as commit:
        root = FileSystem(spark, output_dir).uri(output_dir)
        subdir = f"{commit.path.rpartition('/')[2]}/archives"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk.to_pylist()
                for batch in batches
                for chunk in slice_batch(batch, "payload")
            )
            for range_id, range_rows in groupby(
                chain.from_iterable(chunks), itemgetter("range")
            ):
                members = (
                    zlib.compress(record, compression_level, _GZIP_WBITS)
                    for record in _format_records(range_rows, date)
                )
                manifest_rows = _write_rolling_files(
                    members, root, subdir, f"part-{range_id:05d}", file_bytes
                )
                yield to_record_batch(list(manifest_rows), schema)

        return commit.write(
            "manifest", sorted_rows.mapInArrow(write_partition, MANIFEST_SCHEMA)
        )


def read_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read records from the latest published archives in a directory, verifying their digests."""
    manifest = Store(spark, archive_dir).latest("manifest")
    root = FileSystem(spark, archive_dir).uri(archive_dir)
    schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_location(root)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            buffer, buffer_bytes, n_records = [], 0, 0
            with fs.open_input_stream(
                f"{path}/{entry['file']}", compression=None
            ) as stream:
                for record in parse_records(
                    io.BufferedReader(gzip.open(stream), SLICE_SIZE)
                ):
                    buffer.append(record)
                    n_records += 1
                    buffer_bytes += _HEADER_BYTES + len(record.payload or b"")
                    if buffer_bytes >= SLICE_SIZE:
                        yield to_record_batch(buffer, schema)
                        buffer, buffer_bytes = [], 0
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} of {entry['n_records']} records"
                )
            yield to_record_batch(buffer, schema)

    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes``, and add ``refers_to``, a revisit's target page id.

    A revisit takes the payload size of its response; both columns are null if that is missing.
    """
    metadata = records.withColumn("own_bytes", F.length("payload").cast("long"))
    metadata = materialize(metadata.drop("payload"))
    responses = metadata.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_record"),
        "payload_digest",
        F.col("own_bytes").alias("payload_bytes"),
        F.col("page_id").alias("refers_to"),
    )
    resolved = salted_join(metadata, responses, ["refers_to_record", "payload_digest"])
    resolved = resolved.withColumn(
        "payload_bytes", F.coalesce("own_bytes", "payload_bytes")
    )
    return resolved.drop("own_bytes")


def _find_revisit_targets(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the response's page id and URL for each key with a duplicated payload."""
    eligible = index.filter(F.col("size") >= min_bytes)
    first_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
    originals = eligible.groupBy("digest").agg(
        first_page.alias("first"), F.count("*").alias("n")
    )
    duplicates = salted_join(
        eligible, originals.filter(F.col("n") > 1), ["digest"], "inner"
    )
    return duplicates.select("key", "first.page_id", "first.url")


def _compute_range_bounds(index: DataFrame, n_ranges: int | None) -> list[str]:
    """Return boundary keys that split the records into ranges of similar size.

    Spark's range partitioner samples at random. To stay deterministic, this samples records by key
    hash, weighted by size.
    """
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    n_ranges = min(n_ranges or math.ceil(math.sqrt(total_bytes / 2**20)), _MAX_RANGES)
    bytes_per_sample = math.ceil(total_bytes / (n_ranges * _SAMPLES_PER_RANGE))
    sample = index.filter(
        F.pmod(F.xxhash64("key"), F.lit(bytes_per_sample)) < weight
    ).select("key")
    keys = sorted(key for (key,) in sample.distinct().collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def _assign_range(spark: SparkSession, bounds: list[str], key: Column) -> Column:
    bounds_broadcast = spark.sparkContext.broadcast(bounds)

    @F.arrow_udf("int")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds_broadcast.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    return find_range(key)


def _format_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield one WARC record per page from sorted page rows and revisit target rows."""
    for _, group in groupby(rows, itemgetter("key")):
        original, occurrence = None, 0
        for row in group:
            page = Page(row["page_id"], row["url"])
            if row["payload"] is None:
                original = page
                continue
            revisit_target = original if occurrence or page != original else None
            yield format_record(page, occurrence, row["payload"], date, revisit_target)
            occurrence += 1


def _write_rolling_files(
    members: Iterator[bytes], root: str, subdir: str, stem: str, file_bytes: int
) -> Iterator[tuple]:
    """Write compressed records, rolling over at ``file_bytes``; yield a manifest row per file."""
    fs, path = open_location(root)
    fs.create_dir(f"{path}/{subdir}")
    for file_index, first_member in enumerate(members):
        temp_path = f"{path}/{subdir}/.{stem}-{uuid.uuid4().hex}.open"
        digest = hashlib.sha256()
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(temp_path, None, SLICE_SIZE) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                digest.update(member)
                n_records, n_bytes = n_records + 1, n_bytes + len(member)
                if n_bytes >= file_bytes:
                    break
        relative_path = f"{subdir}/{stem}-{file_index:05d}.warc.gz"
        fs.move(temp_path, f"{path}/{relative_path}")
        yield relative_path, n_records, n_bytes, digest.hexdigest()
