"""Read and write the token ids of a corpus as Huffman-coded binary files, sorted by document id.

The whole corpus shares one Huffman code, built from its global token counts. All numbers are little-endian::

    file    "LMTK", u32 vocabulary size, u32 tokens per block, u8 code length of each token id, then frames
    frame   u32 CRC-32 of the rest, u32 document count, u32 block count, i64 id of each document,
            u32 token count of each document, u64 bit offset of each block, then the encoded tokens

Documents never span frames. The Parquet table ``frames`` next to the files indexes each frame's location and global
token offset. It is written last, so orphaned files from failed tasks are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafmill.llm import byte_bpe
from leafmill.llm.arrays import SLICE_BYTES, RaggedArray, ids_type, split_batches
from leafmill.llm.columns import select_id_and_text
from leafmill.llm.huffman import CanonicalCode, code_lengths
from leafmill.llm.ordering import add_prefix_sums
from leafmill.operators.skew import repartition_across_cores
from leafmill.sources.folders import open_file, publishing
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize, store

_MAGIC = b"LMTK"
_FILE_HEADER_FORMAT = "<4sII"
_FRAME_HEADER_FORMAT = "<II"
_CHECKSUM_BYTES = 4

_FRAME_INDEX_SCHEMA = pa.schema(
    {"file": pa.string(), "part": pa.int32()}
    | dict.fromkeys(
        ["offset", "size", "first_doc_id", "last_doc_id", "n_docs", "n_tokens"],
        pa.int64(),
    )
)
_FRAME_INDEX_DDL = ", ".join(
    [
        "file string",
        "part int",
        *(f"{name} bigint" for name in _FRAME_INDEX_SCHEMA.names[2:]),
    ]
)


class _Frame(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    checkpoints: np.ndarray
    bits: bytes

    def to_bytes(self) -> bytes:
        arrays = (
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<u4"),
            self.checkpoints.astype("<u8"),
        )
        body = b"".join(
            [
                struct.pack(
                    _FRAME_HEADER_FORMAT, len(self.doc_ids), len(self.checkpoints)
                ),
                *arrays,
                self.bits,
            ]
        )
        return _checksum(body) + body


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    max_code_bits: int = 20,
    block_tokens: int = 256,
    frame_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the tokens to a new folder, and return the frame index.

    One file is written per shuffle partition. A null or empty text produces only ``end_id``. Rows that share a document
    id are all written, sorted by the bytes of their token ids; rows with a null id cannot be ordered and are dropped.
    An empty input produces no token files. Other columns are ignored.
    """
    if folder.names():
        raise FileExistsError(f"{folder} is not empty.")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocab_size = max(byte_bpe.vocabulary_size(tokenizer_broadcast.value), end_id + 1)
    token_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches(batches, "text", 2 * SLICE_BYTES):
            encode = encode or byte_bpe.build_text_encoder(tokenizer_broadcast.value)
            ids, offsets = encode(batch["text"])
            terminated_ids = RaggedArray(ids.astype(token_dtype), offsets).enclosed(
                [], [end_id]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": terminated_ids.to_binary()}
            )

    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    tokenized = materialize(texts.mapInArrow(tokenize, "doc_id bigint, ids binary"))
    lengths = code_lengths(
        _count_ids(tokenized, token_dtype, vocab_size), max_code_bits
    )
    root = folder.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = split_batches(batches, "ids", frame_tokens * token_dtype.itemsize)
        if (first := next(frames, None)) is not None:
            yield _write_file(
                root,
                chain([first], frames),
                token_dtype,
                CanonicalCode(lengths),
                block_tokens,
            )

    sorted_docs = tokenized.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    frame_index = materialize(sorted_docs.mapInArrow(write_partition, _FRAME_INDEX_DDL))
    return store(
        add_prefix_sums(frame_index, [], "part", ["offset"], start=F.col("n_tokens")),
        folder / "frames",
    )


def read_token_files(folder: Location, packed: bool = False) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document, where ``start`` is its global token offset.

    With ``packed``, ``ids`` is binary with four bytes per token id. A corrupt frame fails the read.
    """
    root = folder.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, frame, code, block_tokens in _read_frames(root, batches):
            ids = code.decode(frame.bits, frame.checkpoints, block_tokens).ravel()[
                : entry["n_tokens"]
            ]
            doc_tokens = RaggedArray.of_lengths(ids, frame.lengths)
            columns = {
                "doc_id": frame.doc_ids,
                "start": entry["start"] + doc_tokens.offsets[:-1],
                "n_tokens": doc_tokens.lengths,
                "ids": doc_tokens.to_ids(packed),
            }
            yield pa.record_batch(columns)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type(packed)}"
    return repartition_across_cores(_read_frame_index(folder), "start").mapInArrow(
        read_partition, schema
    )


def read_token_range(folder: Location, start: int, end: int) -> DataFrame:
    """Return ``start, ids`` for the tokens at global offsets ``[start, end)``, with one row per overlapping frame.

    Only the blocks that overlap the range are decoded.
    """
    root = folder.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, frame, code, block_tokens in _read_frames(root, batches):
            first = max(start - entry["start"], 0)
            last = min(end - entry["start"], entry["n_tokens"]) - 1
            checkpoints = frame.checkpoints[
                first // block_tokens : last // block_tokens + 1
            ]
            ids = code.decode(frame.bits, checkpoints, block_tokens).ravel()[
                first % block_tokens :
            ][: last - first + 1]
            yield pa.record_batch(
                {"start": [entry["start"] + first], "ids": [ids.astype(np.int32)]}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(end)
    )
    return repartition_across_cores(
        _read_frame_index(folder).filter(overlaps), "start"
    ).mapInArrow(read_partition, "start bigint, ids array<int>")


def _read_frame_index(folder: Location) -> DataFrame:
    return folder.spark.read.schema(f"{_FRAME_INDEX_DDL}, start bigint").parquet(
        (folder / "frames").path
    )


def _count_ids(
    tokenized: DataFrame, token_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                RaggedArray.of_bytes(batch["ids"]).values.view(token_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_file(
    root: str,
    batches: Iterator[pa.RecordBatch],
    token_dtype: np.dtype,
    code: CanonicalCode,
    block_tokens: int,
) -> pa.RecordBatch:
    """Write a new file with one frame per batch, and return its frame index entries."""
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:05d}-{uuid.uuid4().hex[:12]}.bin"
    entries = []
    with publishing(f"{root}/{name}") as stream:
        offset = stream.write(
            struct.pack(_FILE_HEADER_FORMAT, _MAGIC, len(code.lengths), block_tokens)
            + code.lengths.tobytes()
        )
        for batch in batches:
            doc_ids, token_bytes = batch["doc_id"].to_numpy(), RaggedArray.of_bytes(
                batch["ids"]
            )
            ids = token_bytes.values.view(token_dtype)
            bits, checkpoints = code.encode(ids, block_tokens)
            size = stream.write(
                _Frame(
                    doc_ids,
                    token_bytes.lengths // token_dtype.itemsize,
                    checkpoints,
                    bits,
                ).to_bytes()
            )
            entries.append(
                (
                    name,
                    partition_id,
                    offset,
                    size,
                    doc_ids[0],
                    doc_ids[-1],
                    len(doc_ids),
                    len(ids),
                )
            )
            offset += size
    return pa.record_batch(list(map(list, zip(*entries))), schema=_FRAME_INDEX_SCHEMA)


def _read_frames(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, _Frame, CanonicalCode, int]]:
    """Yield each index entry and its frame, plus the corpus-wide code and block size from the first file's header."""
    code = None
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{root}/{entry['file']}") as file:
            if code is None:
                magic, vocab_size, block_tokens = struct.unpack(
                    _FILE_HEADER_FORMAT, file.read(struct.calcsize(_FILE_HEADER_FORMAT))
                )
                if magic != _MAGIC:
                    raise ValueError(f"{entry['file']} is not a token file.")
                code = CanonicalCode(np.frombuffer(file.read(vocab_size), np.uint8))
            frame_bytes = file.read_at(entry["size"], entry["offset"])
        body = frame_bytes[_CHECKSUM_BYTES:]
        if frame_bytes[:_CHECKSUM_BYTES] != _checksum(body):
            raise ValueError(
                f"The frame at byte {entry['offset']} of {entry['file']} is damaged."
            )
        yield entry, _parse_frame(body), code, block_tokens


def _parse_frame(body: bytes) -> _Frame:
    n_docs, n_blocks = struct.unpack_from(_FRAME_HEADER_FORMAT, body)
    arrays = []
    offset = struct.calcsize(_FRAME_HEADER_FORMAT)
    for dtype, count in (("<i8", n_docs), ("<u4", n_docs), ("<u8", n_blocks)):
        arrays.append(np.frombuffer(body, dtype, count, offset))
        offset += arrays[-1].nbytes
    return _Frame(*arrays, body[offset:])


def _checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")
