"""The toxic word and the benchmark item in these tests are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from leafmill.llm.inputs import SCHEMAS, tokenizer_file
from leafmill.llm.queries import PIECE_MODEL_FILE
from leafmill.sources.staging import materialize
from tests.llm.corpus import generate_prose, table


def write_tables(spark, directory, **tables: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            str(directory / f"{name}.parquet")
        )
    return str(directory)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    item = generate_prose(1000, 30)
    long_text = generate_prose(0, 30_000)
    clean = {0: long_text} | {
        doc_id: generate_prose(doc_id, 70) for doc_id in range(1, 80)
    }
    toxic = {
        doc_id: generate_prose(doc_id, 70).replace(".\n", " snargle.\n")
        for doc_id in range(100, 130)
    }
    low_quality = {
        200: None,
        201: "",
        202: "Too short.",
        203: generate_prose(203, 70).replace(" ", " | "),
    }
    duplicates = {
        300: clean[1],
        301: long_text + " One more.",
        302: f"Home | News | Sport\n{clean[2]}",
    }
    contaminated = {400: f"{generate_prose(400, 42)} {item}"}
    texts = clean | toxic | low_quality | duplicates | contaminated
    labels = [
        (doc_id, 1, int(doc_id in toxic))
        for doc_id in [*range(10, 80), *range(100, 125)]
    ] + [(200, None, None)]
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    input_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, item), (None, None)]
    )

    docs = table(spark, [*rows, rows[5]], SCHEMAS["documents"]).withColumns(
        {"kept": F.lit(0), "given": F.lit("x")}
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(texts)
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, (toxic, low_quality, duplicates, contaminated)
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, input_dir)
        ), remaining_ids - set(removed)
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        )

    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL_FILE)))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()))
        for row in encoded
    ]
    assert sorted(decoded) == sorted(clean.items())


@pytest.mark.parametrize("size", [0, 1])
def test_pipeline_handles_empty_or_single_document_input(spark, tmp_path, size):
    input_dir = write_tables(
        spark, tmp_path, documents=[(1, generate_prose(1, 30), None, None, None)][:size]
    )
    assert corpus_pipeline.run(spark, input_dir).count() == size
