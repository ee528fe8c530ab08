"""Encoding of full texts to token ids, using a ``tokenizer.json`` file and the tokenizers library."""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leafmill.llm.arrays import ChunkIndexer, RaggedArray, split_texts

# A task's cache is cleared once it exceeds this many chunks.
_MAX_CACHED_CHUNKS = 1_000_000
_CHUNKS_PER_STRING = 32
_STRINGS_PER_CALL = 16

_OTHER, _LETTER, _MARK, _SPACE, _SIGN = range(5)


def build_text_encoder(config_json: str) -> Callable[[pa.Array], RaggedArray]:
    """Build a batch encoder equivalent to ``encode(text, add_special_tokens=False)``, with truncation disabled."""
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingChunkEncoder(tokenizer)
        if _supports_chunking(json.loads(config_json))
        else partial(_encode_unchunked, tokenizer)
    )


def vocabulary_size(config_json: str) -> int:
    """Return the maximum token id plus one."""
    return max(Tokenizer.from_str(config_json).get_vocab().values()) + 1


def _encode_unchunked(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_lists(
        [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
    )


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, np.uint8)
    classes[0x21:0x7F] = [
        _LETTER if chr(byte).isalnum() else _SIGN for byte in range(0x21, 0x7F)
    ]
    classes[list(b".,;:!?")] = _MARK
    classes[list(b" \n")] = _SPACE
    return classes


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits, regardless of context.

    These are whitespace after a visible character, and a punctuation mark after an ASCII letter or digit.
    """
    classes = _byte_classes().take(data)
    previous, current = classes[:-1], classes[1:]
    prev_is_visible = (previous != _OTHER) & (previous != _SPACE)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    prev_is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_start = np.zeros(len(data), bool)
    is_start[1:] = (prev_is_visible & (current == _SPACE)) | (
        (previous == _LETTER) & (current == _MARK)
    )
    return is_start


def _supports_chunking(config: dict) -> bool:
    """Check for a plain byte-level BPE whose tokens reproduce the text exactly and never cross a chunk boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_chunk_safe(token: dict) -> bool:
        content = token["content"]
        is_plain = content.isascii() and not any(
            token.get(flag) for flag in ("lstrip", "rstrip", "single_word")
        )
        return (
            is_plain
            and not _chunk_starts(np.frombuffer(content.encode(), np.uint8)).any()
        )

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(is_chunk_safe, config.get("added_tokens", [])))
    )


class _CachingChunkEncoder:
    """Caches encoded chunks within a task and tokenizes only cache misses, about 10% of all chunks."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self._seen, self._ids = ChunkIndexer(), RaggedArray.of_lists([])

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if len(self._seen) > _MAX_CACHED_CHUNKS:
            self._forget()
        content = RaggedArray.of_bytes(texts)
        n_cached = len(self._seen)
        chunks, text_offsets = split_texts(content, _chunk_starts(content.values))
        chunk_ids = self._seen.number(chunks)
        self._ids = RaggedArray.concat(
            [self._ids, self._encode(self._seen.chunks[n_cached:])]
        )
        return self._ids.take(chunk_ids).regroup(text_offsets)

    def _encode(self, chunks: pa.Array) -> RaggedArray:
        # Concatenate adjacent chunks that the pre-tokenizer is guaranteed to split, since one string encodes faster.
        content = RaggedArray.of_bytes(chunks)
        starts = content.offsets[:-1]
        is_split = ~_chunk_starts(content.values)[starts] | (
            np.arange(len(starts)) % _CHUNKS_PER_STRING == 0
        )
        strings = (
            RaggedArray(
                content.values, np.append(starts[is_split], len(content.values))
            )
            .to_binary()
            .cast(pa.string())
        )
        batches = (
            strings[start : start + _STRINGS_PER_CALL]
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = RaggedArray.of_lists(
            [encode([batch.to_pylist()])[0].ids for batch in batches]
        ).values
        # Tokens cover the chunks exactly, so their cumulative byte lengths locate the end of each chunk's ids.
        byte_offsets = np.concatenate([[0], np.cumsum(self._token_bytes[ids])])
        return RaggedArray(ids, np.searchsorted(byte_offsets, content.offsets))
