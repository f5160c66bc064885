"""Write pages to WARC archives, and read archives of any size in parallel."""

import gzip
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    sequence,
    sha1,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from afterbell.execution import broadcast_if_small, materialize, get_shuffle_partitions
from afterbell.files import Folder
from afterbell.llm import task_files
from afterbell.llm.batches import SLICE_BYTES, Batches, slice_batches
from afterbell.llm.expressions import text_or_empty
from afterbell.llm.warc import records
from afterbell.llm.warc.ranges import read_records_in_range
from afterbell.llm.warc.records import PAGE_URN, Record
from afterbell.operators.skew import salted_join

MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 2**23

_COMPRESSION_LEVEL = 6
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(Record._fields, pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, one archive per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page id stores the
    payload and the others become revisit records that refer to it. A null html is written as an
    empty payload and a null URL as 'about:blank'. Rows with a null id always store their payload,
    and duplicate rows are not dropped. ``captured_at`` defaults to the current time. ``path`` must
    be new or empty.
    """
    folder = Folder(pages.sparkSession, path)
    folder.create()
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        "url",
        sha1(payload).alias("payload_sha1"),
        length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    revisits = _find_revisits(captures.where(col("payload_bytes") >= min_revisit_bytes))
    is_response = col("response").isNull()
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records_df = captures.join(
        revisits, ["page_id", "payload_sha1"], "left"
    ).withColumns(
        {
            "record_type": when(is_response, "response").otherwise("revisit"),
            "record_id": coalesce(_page_urn("page_id"), expr("'urn:uuid:' || uuid()")),
            "refers_to": _page_urn("response"),
            "captured_at": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
            "payload": when(is_response, col("payload")),
        }
    )
    written_files = records_df.select(*Record._fields).mapInArrow(
        partial(_write, folder.uri), "name string"
    )
    written_files.write.format("noop").mode("append").save()
    folder.publish_text("_SUCCESS", "")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read each record of the ``*.warc.gz`` files at ``path`` exactly once.

    The columns are ``path``, ``offset`` and the fields of :class:`Record`. Files are split into
    ranges of ``range_bytes``, so even a single large archive is read in parallel across the
    cluster. A corrupt archive fails the job.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.where(col("length") > 0).select(
        col("_metadata.file_path").alias("path"),
        "length",
        explode(start_offsets).alias("start"),
    )
    return ranges.repartitionByRange(
        get_shuffle_partitions(spark), "path", "start"
    ).mapInArrow(partial(_read, range_bytes), from_arrow_schema(_RECORD_SCHEMA))


def page_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; otherwise null."""
    return regexp_extract(record_id, f"^{PAGE_URN}(-?[0-9]+)$", 1).try_cast("long")


def _page_urn(id_column: str) -> Column:
    return concat(lit(PAGE_URN), col(id_column).cast("string"))


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``response`` page id. Only ids and digests are shuffled."""
    digests = materialize(
        captures.select("page_id", "payload_sha1").dropna(subset="page_id")
    )
    duplicate_digests = materialize(
        digests.groupBy("payload_sha1")
        .agg(F.max("page_id").alias("response"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    duplicates = salted_join(
        digests,
        duplicate_digests,
        ["payload_sha1"],
        spread_by=["page_id"],
        census=duplicate_digests,
    )
    revisits = duplicates.where(col("page_id") < col("response"))
    return broadcast_if_small(revisits.drop("count").distinct())


def _write(folder_uri: str, batches: Batches) -> Batches:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    if (first_row := next(rows, None)) is None:
        return
    file_name = task_files.partition_file_name(".warc.gz")
    with task_files.published(folder_uri, file_name) as file:
        for row in chain([first_row], rows):
            content = records.to_bytes(Record(**row))
            file.write(gzip.compress(content, _COMPRESSION_LEVEL, mtime=0))
    yield pa.record_batch({"name": [file_name]})


def _read(range_bytes: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = file_range["path"]
        file_size = file_range["length"]
        start = file_range["start"]
        with task_files.open_input(path) as file:
            for offset, record in read_records_in_range(
                file, file_size, start, start + range_bytes
            ):
                rows.append({"path": path, "offset": offset, **record._asdict()})
                buffered_bytes += len(path) + len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
