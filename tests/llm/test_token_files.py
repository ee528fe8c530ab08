import heapq
import random
import zlib
from itertools import accumulate, chain, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from leafmill.llm.byte_bpe import build_text_encoder
from leafmill.llm.huffman import CanonicalCode, code_lengths
from leafmill.llm.inputs import read_corpus, tokenizer_file
from leafmill.llm.queries import BYTE_BPE_FILE, stored_token_ids
from leafmill.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def get_reference_token_ids(
    texts: list[str | None], name: str = BYTE_BPE_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("max_bits", [3, 4, 7])
def test_length_limited_codes_are_optimal(max_bits):
    counts = np.array([1, 1, 0, 2, 3, 5, 8, 21, 400])
    sorted_counts = sorted(counts[counts > 0], reverse=True)
    candidates = combinations_with_replacement(
        range(1, max_bits + 1), len(sorted_counts)
    )
    min_cost = min(
        np.dot(sorted_counts, lengths)
        for lengths in candidates
        if sum(2.0**-bits for bits in lengths) <= 1
    )
    lengths = code_lengths(counts, max_bits)
    assert (
        counts @ lengths == min_cost and lengths.max() <= max_bits and lengths[2] == 0
    )


def test_high_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 300)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert counts @ code_lengths(counts, 24) == cost
    with pytest.raises(ValueError, match="can't be coded"):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    bits, checkpoints = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and list(checkpoints) == [0, 3]


@pytest.mark.parametrize(
    "counts", [[0, 9], [1, 1], [2**power for power in range(40)], [1] * 70_000]
)
def test_blocks_decode_independently_from_checkpoints(counts):
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 150_001)
    code = CanonicalCode(code_lengths(np.array(counts), 24))
    bits, checkpoints = code.encode(ids, 100)
    assert np.array_equal(code.decode(bits, checkpoints, 100).ravel()[: len(ids)], ids)
    assert np.array_equal(code.decode(bits, checkpoints[[7]], 100)[0], ids[700:800])


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_chunk_caching_preserves_token_ids(name):
    rng = random.Random(0)
    fragments = [
        *"ab Z09.,;:!?'\n\t\r-é×日😀\u00a0\u0085\u2003\u3000\x1c",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)),
    ]
    encode = build_text_encoder(tokenizer_file(name).read_text(encoding="utf-8"))
    for batch in (texts[:2], texts[:2000], texts):
        assert encode(pa.array(batch, pa.string())).to_ids(
            packed=False
        ).to_pylist() == get_reference_token_ids(batch, name)


def test_token_files_round_trip_in_document_order(spark, out, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 40) for seed in range(40)),
    ]
    rows = [*zip(range(-5, 10**6, 997), texts), (-5, None)]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")], "ids", "start")
    frames_df = write_token_files(
        docs_df,
        out,
        tokenizer_file(BYTE_BPE_FILE),
        60_000,
        block_tokens=16,
        frame_tokens=500,
    )
    assert 1 < frames_df.select("file").distinct().count() < frames_df.count()

    rows.sort(key=lambda row: row[0])
    ids_per_doc = [
        [*ids, 60_000] for ids in get_reference_token_ids([text for _, text in rows])
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert sorted(map(tuple, read_token_files(out).collect())) == expected

    token_stream = list(chain.from_iterable(ids_per_doc))
    parts = sorted(
        read_token_range(out, len(token_stream) - 1203, len(token_stream) - 7).collect()
    )
    assert [token_id for part in parts for token_id in part.ids] == token_stream[
        -1203:-7
    ]


def test_detects_corrupt_token_file(spark, out):
    write_token_files(
        make_documents_df(spark, [(1, generate_prose(0, 50))]),
        out,
        tokenizer_file(BYTE_BPE_FILE),
        0,
    )
    (file,) = Path(out.path).glob("tokens-*.bin")
    # Flip a bit in the last byte to simulate corruption.
    file.write_bytes(file.read_bytes()[:-1] + bytes([file.read_bytes()[-1] ^ 0x80]))
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(out).collect()


def test_empty_input_writes_no_token_files(spark, out):
    assert write_token_files(
        make_documents_df(spark, []), out, tokenizer_file(BYTE_BPE_FILE), 0
    ).isEmpty()
    assert read_token_files(out).isEmpty()


def test_stores_full_corpus_well_under_two_bytes_per_token(spark, data_dir, out):
    docs = sorted(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    ids_per_doc = [
        np.array([*ids, 0], "<u4")
        for ids in get_reference_token_ids([doc.text for doc in docs])
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc.doc_id, offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, ids_per_doc)
    ]
    assert (
        sorted(map(tuple, stored_token_ids(spark, data_dir, out.path).collect()))
        == expected
    )
    assert sum(
        file.stat().st_size for file in Path(out.path).glob("*.bin")
    ) < 1.5 * sum(map(len, ids_per_doc))
