import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leafmill.llm.arrays import RaggedArray
from leafmill.llm.inputs import read_corpus, tokenizer_file
from leafmill.llm.packing import pack, unpack
from leafmill.llm.pieces import decode_pieces, encode_pieces, validate_word_boundaries
from leafmill.llm.queries import PIECE_MODEL_FILE, piece_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL_FILE)))


@pytest.mark.parametrize("words_per_block", [700, 600_000])
def test_token_ids_and_decoded_text_match_sentencepiece(
    spark, library, as_if_large, words_per_block
):
    rng = random.Random(0)
    fragments = [*"ab Z9.\n\t\r▁é日😀\u00a0", "  ", " " * 15, "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1500)),
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    docs = make_documents_df(spark, rows, "ids", "block", "words")
    encoded_df = encode_pieces(
        docs,
        tokenizer_file(PIECE_MODEL_FILE),
        with_decoded=True,
        words_per_block=words_per_block,
    )
    ids_per_doc = [
        library.encode(text or "", add_bos=True, add_eos=True) for _, text in rows
    ]
    expected = [
        (doc_id, len(ids), ids, library.decode(ids))
        for (doc_id, _), ids in zip(rows, ids_per_doc)
    ]
    assert sorted_rows(encoded_df) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_input_without_words(spark, rows):
    encoded_df = encode_pieces(
        make_documents_df(spark, rows),
        tokenizer_file(PIECE_MODEL_FILE),
        add_bos=False,
        packed=True,
    )
    assert sorted_rows(encoded_df) == [(doc_id, 1, b"\x02\0\0\0") for doc_id, _ in rows]


def test_decodes_stored_ids_to_original_text(spark, library):
    rows = [
        (library.encode(" Grüße,  世界\n", add_bos=True),),
        (None,),
        ([],),
        ([None, *library.encode("hi")],),
    ]
    text_col = decode_pieces(spark, F.col("ids"), tokenizer_file(PIECE_MODEL_FILE))
    decoded = table(spark, rows, "ids array<int>").select(text_col).collect()
    assert sorted(row[0] for row in decoded) == ["", "", " Grüße,  世界\n", "hi"]


def test_rejects_model_with_pieces_spanning_words():
    validate_word_boundaries(["▁", "▁▁▁", "▁▁of", "the"])
    with pytest.raises(ValueError, match="spans two words"):
        validate_word_boundaries(["▁of▁the"])


@pytest.mark.parametrize(
    "lists", [[], [[]], [[0, 127, 128], [], [16_383, 16_384, 2**31 - 1]]]
)
def test_packing_is_lossless(lists):
    assert (
        unpack(pack(RaggedArray.of_lists(lists))).to_ids(packed=False).to_pylist()
        == lists
    )


def test_corpus_digests_match_sentencepiece(spark, library, data_dir):
    expected = []
    for doc in read_corpus(spark, data_dir, "documents").collect():
        ids = library.encode(doc.text or "", add_bos=True, add_eos=True)
        digests = (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted_rows(piece_round_trip(spark, data_dir)) == sorted_rows(expected)
