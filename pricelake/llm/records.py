"""Token ids stored as length-delimited binary records, with an offset index for shuffled reads.

A record folder contains `shard-N.rec` files and two Parquet tables. `index` locates every record and
`shards` lists the files. `shards` is written last, so its presence marks the folder as complete. The
record layout is

    uint64 length | uint32 checksum of the length | payload | uint32 checksum of the payload

and the payload is `int64 doc_id | bool doc_id is not null | uint8 bytes per id | ids`. All numbers
are little-endian. Checksums are masked (rotated and offset) CRC-32 values, because a plain CRC is
poor at detecting errors in data that itself contains CRCs.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from pricelake.llm.batches import SLICE_BYTES, slice_batches, counts_to_offsets
from pricelake.llm.rows import select_id_and_text, estimate_num_tasks
from pricelake.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from pricelake.sources.filesystem import Folder

INDEX_SCHEMA = "doc_id long, shard long, offset long, size long, n_tokens long"
SHARDS_SCHEMA = "shard long, n_records long, first_token long"

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_DOCUMENT_HEADER_FORMAT = "<q?B"
_MASK_OFFSET = 0xA282EAD8


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    bytes_per_shard: int = 2**26,
) -> None:
    """Write one record per row of `docs_df` to a new `folder`, in ascending `doc_id` order.

    A record contains the token ids of `text` followed by `end_id`, using two bytes per id if the
    vocabulary allows it. Each shard covers about `bytes_per_shard` of text, and is written to a
    temporary file and renamed when complete. Its contents depend only on its rows, so task retries
    are idempotent. `folder` must be on a file system that both Spark and pyarrow can access.

    A null or empty text yields only `end_id`, and a text of any length becomes a single record. Null
    ids sort first; rows with a duplicate id each get a record, ordered by text hash. Other columns
    are ignored, and an empty input produces a valid folder with no shards.
    """
    spark = docs_df.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    root_uri = Folder(spark, folder).qualified()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = DocumentEncoder(tokenizer_json, end_id)
        shard = TaskContext.get().partitionId()
        bytes_written = 0
        fs, path = _resolve_filesystem(root_uri)
        fs.create_dir(path)
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for batch in slice_batches(chain([first_batch], batches), "text"):
                records, n_tokens = _serialize(batch, encoder)
                offsets = bytes_written + counts_to_offsets(
                    [len(record) for record in records]
                )
                bytes_written += stream.write(b"".join(records))
                index_columns = {
                    "shard": np.full(len(batch), shard),
                    "offset": offsets[:-1],
                }
                index_columns |= {"size": np.diff(offsets), "n_tokens": n_tokens}
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"], **index_columns}
                )
        fs.move(temp_path, get_shard_path(path, shard))

    texts_df = select_id_and_text(docs_df).withColumn("tie", xxhash64("text"))
    partitioned_df = texts_df.repartitionByRange(
        estimate_num_tasks(texts_df, bytes_per_shard), "doc_id", "tie"
    )
    index_df = partitioned_df.sortWithinPartitions("doc_id", "tie").mapInArrow(
        write_shard, INDEX_SCHEMA
    )
    index_df.write.parquet(f"{root_uri}/index")

    aggregations = [count("*").alias("n_records"), F.sum("n_tokens").alias("tokens")]
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards_df = read_index(spark, root_uri).groupBy("shard").agg(*aggregations)
    shards_df.withColumn("first_token", first_token).write.parquet(f"{root_uri}/shards")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `doc_id`, `shard`, `offset` and `size` in bytes, and `n_tokens`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all shards and return `doc_id`, 32-bit `ids`, and the global token offset `start`.

    A corrupt or missing record fails the task.
    """
    root_uri = Folder(spark, folder).qualified()
    shards_df = spark.read.schema(SHARDS_SCHEMA).parquet(f"{root_uri}/shards")

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, path = _resolve_filesystem(root_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard_path = get_shard_path(path, shard["shard"])
            start = shard["first_token"]
            with fs.open_input_stream(
                shard_path, None, buffer_size=SLICE_BYTES
            ) as stream:
                for _ in range(shard["n_records"]):
                    doc_id, ids = read_record(stream)
                    yield doc_id, start, ids.tobytes()
                    start += len(ids)

    return shards_df.repartitionByRange(max(1, shards_df.count()), "shard").mapInArrow(
        lambda batches: _to_record_batches(scan_shards(batches), "start"),
        "doc_id long, start long, ids binary",
    )


def fetch_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by `index_df` and return `doc_id`, `position` and `ids`.

    `position` is passed through from `index_df`, for example to carry a training order.
    """
    root_uri = Folder(index_df.sparkSession, folder).qualified()

    def seek_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, path = _resolve_filesystem(root_uri)
        index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, entries in groupby(index_rows, key=itemgetter("shard")):
            with fs.open_input_file(get_shard_path(path, shard)) as stream:
                for entry in entries:
                    stream.seek(entry["offset"])
                    doc_id, ids = read_record(stream)
                    yield doc_id, entry["position"], ids.tobytes()

    locations_df = index_df.select("shard", "offset", col("position").cast("long"))
    return locations_df.sortWithinPartitions("shard", "offset").mapInArrow(
        lambda batches: _to_record_batches(seek_records(batches), "position"),
        "doc_id long, position long, ids binary",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index is shuffled, not the token ids."""
    position = xxhash64(lit(seed), "shard", "offset")
    index_df = read_index(spark, folder).withColumn("position", position)
    n_shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards").count()
    records_df = fetch_records(
        index_df.repartitionByRange(max(1, n_shards), "position"), folder
    )
    return records_df.sortWithinPartitions("position")


def get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.rec"


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record's `doc_id` and token ids. A trainer needs only this function."""
    length = int.from_bytes(_read_and_verify(stream, _LENGTH_BYTES), "little")
    payload = _read_and_verify(stream, length)
    doc_id, has_doc_id, bytes_per_id = struct.unpack_from(
        _DOCUMENT_HEADER_FORMAT, payload
    )
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_DOCUMENT_HEADER_FORMAT)
    )
    return doc_id if has_doc_id else None, ids.astype(TOKEN_ID_DTYPE)


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size or stream.read(_CHECKSUM_BYTES) != masked_checksum(data):
        raise CorruptRecord("a record is cut short or fails its checksum")
    return data


def _serialize(
    batch: pa.RecordBatch, encoder: DocumentEncoder
) -> tuple[list[bytes], np.ndarray]:
    ids, offsets = encoder.encode(batch["text"])
    ids = ids.astype("<u2" if encoder.id_limit <= 2**16 else TOKEN_ID_DTYPE)
    records = [
        frame_record(
            struct.pack(
                _DOCUMENT_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
            )
            + doc_tokens.tobytes()
        )
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        )
    ]
    return records, np.diff(offsets)


def _to_record_batches(
    rows: Iterable[tuple], position_column: str
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"doc_id": pa.int64(), position_column: pa.int64(), "ids": pa.binary()}
    )
    buffer, buffered_bytes = [], 0
    for row in chain(rows, [None]):
        if buffer and (row is None or buffered_bytes >= SLICE_BYTES):
            yield pa.record_batch(
                [list(column) for column in zip(*buffer)], schema=schema
            )
            buffer, buffered_bytes = [], 0
        if row is not None:
            buffer.append(row)
            buffered_bytes += len(row[-1])


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI for pyarrow. Hadoop uses unescaped `file:/path` and `s3a://` for S3."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]://", "s3://", uri))
