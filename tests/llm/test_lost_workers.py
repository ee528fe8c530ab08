"""Test that operators return complete results when every file-writing task crashes on its first attempt."""

import os
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from leafmill.llm import pieces, token_files, warc
from leafmill.llm.inputs import tokenizer_file
from leafmill.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE
from leafmill.sources.folders import publishing
from tests.llm.corpus import make_documents_df, generate_prose, sorted_rows


def stored_tokens(docs, folder):
    token_files.write_token_files(docs, folder, tokenizer_file(BYTE_BPE_FILE), 0)
    return token_files.read_token_files(folder)


def encoded_pieces(docs, folder):
    return pieces.encode_pieces(docs, tokenizer_file(PIECE_MODEL_FILE))


def archived(docs, folder):
    warc.write_warc(
        docs.selectExpr(
            "map('WARC-Type', 'resource') AS headers", "binary(text) AS block"
        ),
        folder,
    )
    return warc.read_warc(folder).filter("position > 0").select("block", "problem")


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    ("module", "run"),
    [(token_files, stored_tokens), (pieces, encoded_pieces), (warc, archived)],
)
def test_worker_crash_causes_no_data_loss_or_duplicates(
    spark, out, monkeypatch, module, run, after_publishing
):
    @contextmanager
    def crash_on_first_attempt(location: str):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        with publishing(location) as stream:
            yield stream
            if is_first_attempt and not after_publishing:
                os._exit(1)
        if is_first_attempt:
            os._exit(1)

    docs = make_documents_df(
        spark, [(doc_id, generate_prose(doc_id, 30)) for doc_id in range(20)]
    )
    expected = sorted_rows(run(docs, out / "undisturbed"))
    monkeypatch.setattr(module, "publishing", crash_on_first_attempt)
    assert sorted_rows(run(docs, out / "disturbed")) == expected and len(expected) == 20
