"""Store a corpus as compact binary files of token ids that a training job can read using only NumPy.

Ids are replaced by their frequency rank in the corpus, so the most frequent take one byte, and the
ranks are encoded with Stream VByte. All numbers are little-endian. Folder layout:

    ranks.u32       the token id of each rank, as unsigned 32-bit integers
    frames/*.svb    concatenated frames, each containing whole documents
    index/          Parquet, one row per frame: file, position, size, n_tokens, start

A frame consists of a header (`SVB1`, CRC-32 of the body, document count, token count), the document ids
and per-document token counts as 64-bit integers, one null-flag byte per id, the control bytes, and the
data bytes. The index is committed last and lists only files from successful tasks, so orphaned files from
failed or speculative tasks are never read.
"""

import struct
import uuid
import zlib
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.executors import Batches, map_batches
from clickledger.llm import stream_vbyte
from clickledger.llm.arrays import lengths_to_offsets, pack, slice_batches, unpack
from clickledger.llm.steps import store_step
from clickledger.llm.tokenization import Vocabulary, tokenize
from clickledger.session import get_shuffle_partitions
from clickledger.sources.paths import SharedPath
from clickledger.sources.scratch import temporary_steps

_MAGIC, _HEADER = b"SVB1", struct.Struct("<4sIqq")
_INDEX_SCHEMA = "file string, position long, size long, n_tokens long, start long"
_SLICE_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    tokens_per_file: int = 1 << 26,
    tokens_per_frame: int = 1 << 20,
) -> None:
    """Tokenize documents (`doc_id`, `text`) and write them to a new `folder` in ascending id order.

    The folder must be accessible to PyArrow on every executor: a shared mount, HDFS, S3 or GCS.
    Raises `FileExistsError` if it is not empty. Ranks are based on token counts over all documents, with
    ties broken by the smaller token id.

    Null or empty text yields only the end-of-document token, and frames grow to fit long documents. Every
    row is written: null ids sort first, and duplicate ids are ordered by a checksum of their tokens. Other
    columns are ignored, and empty input produces a folder with no frames.
    """
    spark = docs.sparkSession
    target = SharedPath(spark, folder)
    if target.names("*"):
        raise FileExistsError(folder)
    with temporary_steps():
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        tiebreakers = {
            "checksum": F.crc32("ids"),
            "row": F.monotonically_increasing_id(),
        }
        tokens = store_step(tokenize(texts, vocabulary).withColumns(tiebreakers))
        counts = _token_counts(tokens, vocabulary)
        ids_by_rank = np.argsort(-counts, kind="stable").astype("<u4")
        (target / "ranks.u32").create_bytes(ids_by_rank.tobytes())

        num_files = max(
            get_shuffle_partitions(spark), int(counts.sum()) // tokens_per_file
        )
        sorted_docs = tokens.repartitionByRange(
            num_files, "doc_id", *tiebreakers
        ).sortWithinPartitions("doc_id", *tiebreakers)
        ranks = np.argsort(ids_by_rank).astype("<u4")
        dtype = vocabulary.dtype
        write = partial(
            _write_file,
            uri=target.qualified(),
            ranks=ranks,
            dtype=dtype,
            frame_tokens=tokens_per_frame,
        )
        frames = store_step(map_batches(sorted_docs, write, _INDEX_SCHEMA))
        _with_global_offsets(frames).write.parquet((target / "index").uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, and `ids` holds little-endian unsigned 32-bit
    integers. A corrupt frame fails the read.
    """
    source = SharedPath(spark, folder)
    frames = spark.read.schema(_INDEX_SCHEMA).parquet((source / "index").uri)
    repartitioned = frames.repartition(get_shuffle_partitions(spark), "start")
    read = partial(_read_frames, uri=source.qualified())
    return map_batches(
        repartitioned, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_frame(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialize `doc_ids`, document `lengths` and token `ranks` into a frame."""
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    parts = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<i8"),
        is_null,
        *stream_vbyte.encode(ranks),
    )
    body = b"".join(part.tobytes() for part in parts)
    return _HEADER.pack(_MAGIC, zlib.crc32(body), len(doc_ids), len(ranks)) + body


def decode_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate a frame and deserialize it into document ids, document lengths and token ranks."""
    magic, checksum, num_docs, num_tokens = _HEADER.unpack_from(frame)
    body = np.frombuffer(frame, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("Damaged frame of token ids")
    sizes = [
        8 * num_docs,
        8 * num_docs,
        num_docs,
        stream_vbyte.control_size(num_tokens),
    ]
    doc_ids, lengths, is_null, control, data = np.split(body, np.cumsum(sizes))
    ranks = stream_vbyte.decode(control, data, num_tokens)
    return (
        pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
        lengths.view("<i8"),
        ranks,
    )


def _token_counts(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            counts += np.bincount(unpack(batch["ids"], dtype)[0], minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_batches(
        tokens.select("ids"), count_tokens, "id long, uses long"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("uses").collect():
        counts[token_id] = count
    return counts


def _write_file(
    batches: Batches, uri: str, ranks: np.ndarray, dtype: np.dtype, frame_tokens: int
) -> Batches:
    """Write a partition to a file unique to this task attempt and yield the index rows for its frames."""
    chunks = slice_batches(batches, "ids", frame_tokens * dtype.itemsize)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = _open_folder(uri)
    name = f"frames/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.svb"
    fs.create_dir(f"{folder}/frames")
    index_rows, position, start = [], 0, 0
    with fs.open_output_stream(f"{folder}/{name}") as stream:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = unpack(chunk["ids"], dtype)
            size = stream.write(
                encode_frame(chunk["doc_id"], np.diff(offsets), ranks.take(ids))
            )
            index_rows.append(
                {
                    "file": name,
                    "position": position,
                    "size": size,
                    "n_tokens": len(ids),
                    "start": start,
                }
            )
            position, start = position + size, start + len(ids)
    yield pa.RecordBatch.from_pylist(index_rows)


def _with_global_offsets(frames: DataFrame) -> DataFrame:
    """Convert each frame's `start` from a per-file to a global offset. Collects one total per file to the driver."""
    totals = (
        frames.groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("file")
    )
    bases = pa.table(
        {
            "file": totals["file"],
            "base": lengths_to_offsets(totals["n_tokens"].to_numpy())[:-1],
        }
    )
    joined = frames.join(frames.sparkSession.createDataFrame(bases), "file")
    return joined.withColumn("start", F.col("start") + F.col("base")).drop("base")


def _read_frames(batches: Batches, uri: str) -> Batches:
    fs, folder = _open_folder(uri)
    with fs.open_input_file(f"{folder}/ranks.u32") as stream:
        ids_by_rank = np.frombuffer(stream.read(), "<u4")
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{frame['file']}") as stream:
            doc_ids, lengths, ranks = decode_frame(
                stream.read_at(frame["size"], frame["position"])
            )
        offsets = lengths_to_offsets(lengths)
        columns = [
            doc_ids,
            frame["start"] + offsets[:-1],
            lengths,
            pack(ids_by_rank.take(ranks), offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
