"""SentencePiece encoding using a distributed lookup table of distinct words, and decoding.

If no piece in a model has a whitespace marker after a non-marker character, the token ids of a text are the
concatenated token ids of its words. Each distinct word in the corpus is therefore tokenized once, in three steps:

1. Each block of texts is dictionary-encoded, and the word index at each position is written to shared storage.
2. The blocks' words are hash-partitioned. Each task tokenizes any uncached words and responds with the token ids.
3. The responses are repartitioned by block, and the token ids are joined to the positions on word index.

Words are deduplicated within each block, so frequent words cause no skew, and the texts are never shuffled. Words and
ids are shuffled as compressed columns; one row per position would take several times the size of the corpus.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leafmill.llm.arrays import (
    SLICE_BYTES,
    ChunkIndexer,
    RaggedArray,
    split_texts,
    ids_type,
    configure_arrow_batch_size,
    releasing_memory,
    split_batches,
)
from leafmill.llm.columns import select_id_and_text
from leafmill.llm.packing import pack, pack_numbers, unpack, unpack_numbers
from leafmill.sources.folders import open_file, publishing
from leafmill.sources.locations import scratch_folder
from leafmill.sources.staging import materialize_observing

WORD_MARKER = "▁"

# Appending this protobuf field to a model overrides its normalizer: no character map, no dummy prefix, no trimming.
# Words split from normalized text are then tokenized without being normalized again.
_NO_NORMALIZATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"

_BLOCK_SCHEMA = "block string, words binary, n bigint"
_REQUEST_SCHEMA = "bucket int, block string, numbers binary, words binary"
_RESPONSE_SCHEMA = "block string, numbers binary, ids binary"
_POSITIONS_SCHEMA = pa.schema({"doc_ids": pa.list_(pa.int64()), "numbers": pa.binary()})


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    *,
    add_bos: bool = True,
    add_eos: bool = True,
    packed: bool = False,
    with_decoded: bool = False,
    words_per_block: int = 400_000,
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for each row, exactly matching SentencePiece's encoding of the full text.

    With ``packed``, the ids are stored as binary, four bytes per id. ``with_decoded`` adds the decoded text as a
    ``decoded`` column. ``words_per_block`` limits the distinct words held per task and does not affect the result.

    Null text is treated as empty and yields only the BOS and EOS ids. Texts and words are never truncated. Rows are
    encoded independently, so duplicate rows and null document ids are preserved. Other columns are ignored. Models
    with pieces that cross word boundaries are rejected.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    processor = SentencePieceProcessor(model_proto=model.value)
    validate_word_boundaries(processor.id_to_piece(list(range(len(processor)))))
    prefix_ids = [processor.bos_id()] * add_bos
    suffix_ids = [processor.eos_id()] * add_eos
    if min(prefix_ids + suffix_ids, default=0) < 0:
        raise ValueError("The model has no begin or no end id.")

    root = scratch_folder(spark).qualified()
    encode_words = partial(
        _dictionary_encode_words, model=model, root=root, limit=words_per_block
    )
    blocks, metrics = materialize_observing(
        select_id_and_text(docs).mapInArrow(encode_words, _BLOCK_SCHEMA),
        asked=F.sum("n"),
    )
    buckets = max(
        spark.sparkContext.defaultParallelism,
        (metrics["asked"] or 0) // words_per_block,
    )
    requests = blocks.mapInArrow(
        partial(_build_lookup_requests, buckets=buckets), _REQUEST_SCHEMA
    )
    responses = requests.repartitionById(buckets, "bucket").mapInArrow(
        partial(_resolve_lookup_requests, model=model), _RESPONSE_SCHEMA
    )

    @releasing_memory
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model.value)
        for doc_ids, content_ids in _join_by_position(batches, root):
            ids = content_ids.enclosed(prefix_ids, suffix_ids)
            columns = {
                "doc_id": doc_ids,
                "n_tokens": ids.lengths,
                "ids": ids.to_ids(packed),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": _decode_ids(decoder, ids)} if with_decoded else {})
            )

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {ids_type(packed)}"
        + ", decoded string" * with_decoded
    )
    return (
        responses.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(join_ids, schema)
    )


def decode_pieces(spark: SparkSession, ids: Column, model_file: str | Path) -> Column:
    """Decode an array of token ids to text. Null elements are skipped, and a null array yields an empty string."""
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for id_lists in arrays:
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            yield _decode_ids(
                processor,
                RaggedArray.of_lengths(id_lists.flatten().to_numpy(), lengths),
            )

    return decode(F.array_compact(ids))


def validate_word_boundaries(pieces: list[str]) -> None:
    """Raise ``ValueError`` if a piece crosses a word boundary. Consecutive markers belong to the following word."""
    for piece in pieces:
        if re.search(f"[^{WORD_MARKER}]{WORD_MARKER}", piece):
            raise ValueError(
                f"The piece {piece!r} spans two words, so words can't be segmented one by one."
            )


@releasing_memory
def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], model: Broadcast, root: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write each block's word indices to a file named by block id, and yield a row with its distinct words."""
    processor = SentencePieceProcessor(model_proto=model.value)
    slices = split_batches(batches, "text")
    for first_batch in slices:
        block_id = uuid.uuid4().hex
        indexer = ChunkIndexer()
        with publishing(f"{root}/{block_id}") as file, pa.ipc.new_stream(
            file, _POSITIONS_SCHEMA
        ) as writer:
            for batch in chain([first_batch], slices):
                (words, word_counts), num_seen = _split_marked_words(
                    processor, batch["text"]
                ), len(indexer)
                packed_indices = pack(
                    RaggedArray(
                        _encode_word_indices(indexer.number(words), num_seen),
                        word_counts,
                    ),
                    level=1,
                )
                writer.write(
                    pa.record_batch(
                        [[batch["doc_id"].to_pylist()], [packed_indices]],
                        _POSITIONS_SCHEMA,
                    )
                )
                if len(indexer) >= limit or indexer.chunks.nbytes >= 32 * limit:
                    break
        yield pa.record_batch(
            {
                "block": [block_id],
                "words": [pack(RaggedArray.of_bytes(indexer.chunks))],
                "n": [len(indexer)],
            }
        )


def _split_marked_words(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Normalize the texts and split before each run of markers. Markers are replaced with spaces to save bytes."""
    normalized = [
        processor.normalize(text).replace(WORD_MARKER, " ")
        for text in texts.to_pylist()
    ]
    text_bytes = RaggedArray.of_bytes(pa.array(normalized, pa.large_string()))
    is_marker = text_bytes.values == ord(" ")
    return split_texts(text_bytes, is_marker & ~np.roll(is_marker, 1))


@releasing_memory
def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each block's words and their indices by word hash. A block with no words emits one empty request."""
    for row in _iter_rows(batches):
        words = unpack(row["words"], np.uint8)
        bucket_ids = (
            np.fromiter(map(zlib.crc32, words.to_binary().to_pylist()), np.uint32)
            % buckets
        )
        order = np.argsort(bucket_ids, kind="stable")
        index_groups = np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1)
        requests = {
            "bucket": pa.array(
                [bucket_ids[indices].max(initial=0) for indices in index_groups],
                pa.int32(),
            ),
            "block": [row["block"]] * len(index_groups),
            "numbers": [
                pack_numbers(np.diff(indices, prepend=0)) for indices in index_groups
            ],
            "words": [pack(words.take(indices)) for indices in index_groups],
        }
        yield pa.record_batch(requests)


@releasing_memory
def _resolve_lookup_requests(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Resolve requests from this task's partition of the lookup table, tokenizing and caching new words."""
    processor = SentencePieceProcessor(model_proto=model.value + _NO_NORMALIZATION)
    indexer, lookup_table = ChunkIndexer(), RaggedArray.of_lists([])
    for batch in split_batches(batches, "words", SLICE_BYTES // 8):
        requested_words = [
            unpack(words, np.uint8).to_binary() for words in batch["words"].to_pylist()
        ]
        num_seen = len(indexer)
        word_indices = indexer.number(pa.concat_arrays(requested_words))
        new_token_ids = processor.encode(
            indexer.chunks[num_seen:].to_pylist(), num_threads=1
        )
        lookup_table = RaggedArray.concat(
            [lookup_table, RaggedArray.of_lists(new_token_ids)]
        )
        indices_per_request = np.split(
            word_indices, np.cumsum([len(words) for words in requested_words])
        )[:-1]
        ids = pa.array(
            [pack(lookup_table.take(indices)) for indices in indices_per_request],
            pa.binary(),
        )
        yield batch.select(["block", "numbers"]).append_column("ids", ids)


def _join_by_position(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield document ids and their token ids from lookup responses, which must be sorted by block."""
    for block_id, rows in groupby(_iter_rows(batches), itemgetter("block")):
        word_indices, ids = zip(
            *(
                (np.cumsum(unpack_numbers(row["numbers"])), unpack(row["ids"]))
                for row in rows
            )
        )
        lookup_table = RaggedArray.concat(ids).take(
            np.argsort(np.concatenate(word_indices))
        )
        num_seen = 0
        with open_file(f"{root}/{block_id}") as file:
            for batch in pa.ipc.open_stream(file):
                encoded_indices, text_offsets = unpack(batch["numbers"][0].as_py())
                yield batch["doc_ids"].flatten(), lookup_table.take(
                    _decode_word_indices(encoded_indices, num_seen)
                ).regroup(text_offsets)
                num_seen += np.count_nonzero(encoded_indices == 0)


def _decode_ids(processor: SentencePieceProcessor, ids: RaggedArray) -> pa.Array:
    texts = [
        processor.decode(ids.values[start:end].tolist())
        for start, end in pairwise(ids.offsets)
    ]
    return pa.array(texts, pa.string())


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _encode_word_indices(numbers: np.ndarray, num_seen: int) -> np.ndarray:
    """Encode first occurrences as 0, since new words always get the next index, and repeats as index + 1."""
    is_new = np.diff(np.maximum.accumulate(np.append(num_seen - 1, numbers))) > 0
    return np.where(is_new, 0, numbers + 1)


def _decode_word_indices(encoded_indices: np.ndarray, num_seen: int) -> np.ndarray:
    is_new = encoded_indices == 0
    return np.where(is_new, num_seen + np.cumsum(is_new), encoded_indices) - 1
