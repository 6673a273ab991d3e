"""Token ids of a corpus in a compact binary format: shuffled planes with a chunk index.

Written as little-endian integers, neighbouring ids share little that a general
compressor finds. Here ids are cut into blocks of a fixed size and each block is
transposed: all lowest bytes first, then all second bytes and so on (or, on
request, the same by single bits). The upper planes are nearly constant, and each
plane is compressed with zstandard on its own.

The files are two Parquet tables in one folder. ``chunks`` holds the compressed
planes. A chunk takes whole documents up to a number of ids, so any chunk can be
decoded without its neighbours. ``index`` has one row per chunk: where it stands in
the order of the corpus, its first document, its ids and their global start. A
reader finds a document or an id position there and reads only that chunk.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read, tokenizer_path
from ledgerlens.llm.wordcodes import encoded
from ledgerlens.sources.storage import fresh_path

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
END_OF_DOCUMENT = 2
_ID_BYTES = 4

_CHUNK = pa.schema([
    ("segment", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("by_bit", pa.bool_()),
    ("planes", pa.list_(pa.binary()))])
_CHUNK_SQL = ("segment int, chunk int, doc_ids array<bigint>, sizes array<bigint>, n_ids bigint, "
              "by_bit boolean, planes array<binary>")


def to_planes(ids: np.ndarray, by_bit: bool = False, block: int = BLOCK_IDS) -> list[bytes]:
    """The compressed planes of ``ids`` (unsigned 32-bit), block after block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    out = []
    for lo in range(0, len(ids), block):
        cells = ids[lo:lo + block].astype("<u4").view(np.uint8).reshape(-1, _ID_BYTES)
        if by_bit:
            cells = np.packbits(np.unpackbits(cells, axis=1), axis=0)
        out += [pack(plane.tobytes()) for plane in cells.T]
    return out


def from_planes(planes: list[bytes], n_ids: int, by_bit: bool = False,
                block: int = BLOCK_IDS) -> np.ndarray:
    """Undo :func:`to_planes`."""
    unpack = zstandard.ZstdDecompressor().decompress
    width = _ID_BYTES * (8 if by_bit else 1)
    out = np.empty(n_ids, "<u4")
    for k, lo in enumerate(range(0, n_ids, block)):
        cells = np.stack([np.frombuffer(unpack(p), np.uint8)
                          for p in planes[k * width:(k + 1) * width]], axis=1)
        size = min(block, n_ids - lo)
        if by_bit:
            cells = np.packbits(np.unpackbits(cells, axis=0, count=size), axis=1)
        out[lo:lo + size] = np.ascontiguousarray(cells).view("<u4").ravel()
    return out


def _chunks(batches: Iterator[pa.RecordBatch], path: str, by_bit: bool) -> Iterator[pa.RecordBatch]:
    segment, chunk = TaskContext.get().partitionId(), 0
    names: list[int] = []
    parts: list[np.ndarray] = []
    held = 0

    def finish() -> pa.RecordBatch:
        ids = np.concatenate(parts)
        return pa.RecordBatch.from_pylist([{
            "segment": segment, "chunk": chunk, "doc_ids": names, "sizes": [len(p) for p in parts],
            "n_ids": len(ids), "by_bit": by_bit, "planes": to_planes(ids, by_bit)}], _CHUNK)

    for batch, ids, bounds in encoded(batches, path):
        for k, name in enumerate(batch.column("doc_id").to_pylist()):
            parts.append(np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(END_OF_DOCUMENT)))
            names.append(name)
            held += len(parts[-1])
            if held >= CHUNK_IDS:
                yield finish()
                names, parts, held, chunk = [], [], 0, chunk + 1
    if parts:
        yield finish()


def write_ids(documents: DataFrame, tokenizer: str, path: str, by_bit: bool = False) -> None:
    """Encode every text and write the ids in ascending order of ``doc_id`` below ``path``.

    Each document's ids are followed by ``END_OF_DOCUMENT``; a null or empty text is that id
    alone. Rows with an equal ``doc_id`` are ordered by text and written one after the other;
    null ids come first. An empty table gives files without chunks. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select("doc_id", "text").repartitionByRange(tasks, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(functools.partial(_chunks, path=tokenizer, by_bit=by_bit), _CHUNK_SQL)
     .write.option("compression", "none").parquet(f"{path}/chunks"))

    session = documents.sparkSession
    chunks = session.read.schema(_CHUNK_SQL).parquet(f"{path}/chunks").select(
        "segment", "chunk", "n_ids", F.col("doc_ids")[0].alias("first_doc_id"))
    before = lambda window: F.coalesce(F.sum("n_ids").over(
        window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per segment, that is, per task of the write: small enough for one task.
    segments = (chunks.groupBy("segment").agg(F.sum("n_ids").alias("n_ids"))
                .select("segment", before(Window.orderBy("segment")).alias("_segment_start")))
    (chunks.withColumn("_start", before(Window.partitionBy("segment").orderBy("chunk")))
     .join(segments, "segment")
     .select("segment", "chunk", "first_doc_id", "n_ids",
             (F.col("_segment_start") + F.col("_start")).alias("start"))
     .write.parquet(f"{path}/index"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"], row["n_ids"], row["by_bit"])
            bounds = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]),
                 pa.LargeListArray.from_arrays(bounds, pa.array(ids.astype(np.int64))).cast(
                     pa.list_(pa.int64()))], ["doc_id", "start", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``: ``doc_id``, ``start`` and its ``ids``."""
    return _decoded(spark, path).mapInArrow(
        _documents, "doc_id bigint, start bigint, ids array<bigint>")


def _decoded(spark: SparkSession, path: str) -> DataFrame:
    index = spark.read.schema("segment int, chunk int, start bigint").parquet(f"{path}/index")
    return spark.read.schema(_CHUNK_SQL).parquet(f"{path}/chunks").join(index, ["segment", "chunk"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"], row["n_ids"], row["by_bit"])
            bounds = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]),
                 pa.array(row["sizes"], pa.int64()),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def file_contents(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: ``start``, ``n_tokens`` and the CRC-32 of its ids' bytes."""
    return _decoded(spark, path).mapInArrow(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of the whole corpus in ``folder`` and describe what the files hold."""
    path = fresh_path(spark, "token-planes")
    write_ids(read(spark, folder, "documents"), tokenizer_path(), path)
    return file_contents(spark, path)
