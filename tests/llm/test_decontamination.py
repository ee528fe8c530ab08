"""All benchmark items in these tests are synthetic."""

import random

import numpy as np
import pytest

from leafmill.llm import qgrams
from leafmill.llm.arrays import RaggedArray
from leafmill.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from leafmill.llm.inputs import read_corpus
from leafmill.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_prose,
    sorted_rows,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which river flows through the old town of Örebro, and how many bridges cross it there?"


def min_substring_edit_distance(passage: list[int], text: list[int]) -> int:
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    costs = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    for character in passage:
        best = np.append(
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (np.array(text) != character)),
        )
        costs = np.minimum.accumulate(best - offsets) + offsets
    return costs.min()


def apply_random_edits(
    rng: random.Random, passage: list[int], num_edits: int
) -> list[int]:
    edited = list(passage)
    edit_types = rng.choice([[(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]])
    for num_deleted, num_inserted in rng.choices(edit_types, k=num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + num_deleted] = [rng.randrange(5)] * num_inserted
    return edited


@pytest.mark.parametrize(
    ("q", "error_rate"), [(3, 0.25), (5, 0.15), (8, 0.1), (8, 0.0)]
)
def test_qgram_search_finds_all_matches_with_exact_edit_distances(
    monkeypatch, q, error_rate
):
    monkeypatch.setattr(qgrams, "_WINDOW_CHARS", 1500)
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", 2000)
    rng = random.Random(q)
    passages = [
        [0] * 40,
        *(rng.choices(range(4), k=rng.randint(40, 90)) for _ in range(5)),
    ]
    max_edits = np.array([int(len(passage) * error_rate) for passage in passages])
    texts = [[], passages[1][:30], passages[1][30:], [0] * 500]
    for _ in range(100):
        passage_idx = rng.randrange(len(passages))
        prefix, suffix = (
            rng.choices(range(4), k=rng.choice([0, 0, 7, 60])) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(
                rng, passages[passage_idx], max_edits[passage_idx] + rng.randint(0, 3)
            )
            + suffix
        )

    index = qgrams.PassageIndex(RaggedArray.of_lists(passages), max_edits, q)
    actual = {}
    for text, passage, edits, _ in zip(*index.search(RaggedArray.of_lists(texts))):
        actual[text, passage] = min(edits, actual.get((text, passage), edits))
    pairs = np.ndindex(len(texts), len(passages))
    distances = {
        (text, passage): min_substring_edit_distance(passages[passage], texts[text])
        for text, passage in pairs
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= max_edits[pair[1]]
    }
    assert len(actual) > 15


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_finds_leaks_despite_case_whitespace_and_edits(spark, block_bytes):
    long_item = generate_prose(0, 90)
    prefix = generate_prose(1, 100_000) + " 😀 ... "
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, long_item),
        (3, "too short to tell"),
        (4, None),
        (5, "?" * 99),
    ]
    texts = [
        f"{prefix}{QUESTION} {QUESTION}",
        QUESTION.upper().replace(" ", " \n\t"),
        QUESTION.replace("river", "rivers").replace("old", "new"),
        f"{generate_prose(2, 20)} {long_item[50:300]}",
        QUESTION[:50],
        "too short to tell",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, QUESTION), (2, texts[2]), (4, texts[4])]
    docs = make_documents_df(spark, rows, "item_id", "edits")
    benchmark = table(spark, items, ITEMS_SCHEMA)
    settings = LeakSettings(block_bytes=block_bytes)

    leaks = find_leaks(docs, benchmark, settings).collect()
    question_leaks = sorted_rows(
        (leak.doc_id, leak.edits) for leak in leaks if leak.item_id == 1
    )
    assert question_leaks == [(0, 0), (1, 0), (2, 4), (2, 4), (None, 0)]
    assert {(leak.doc_id, leak.item_id) for leak in leaks if leak.item_id != 1} == {
        (3, None)
    }
    assert [(leak.start, leak.end) for leak in leaks if leak.doc_id == 0] == [
        (len(prefix), len(prefix + QUESTION) - 1)
    ]
    clean_rows = [
        (*row, "item_id", "edits") for row in rows if row[0] not in (None, 0, 1, 2, 3)
    ]
    assert sorted_rows(drop_contaminated(docs, benchmark, settings)) == sorted_rows(
        clean_rows
    )


def test_finds_excerpt_from_any_item_offset(spark):
    item = " ".join(generate_words(0, 60))
    excerpts = [
        (
            offset,
            f"{generate_prose(1, 20)} {item[offset : offset + 100]} {generate_prose(2, 20)}",
        )
        for offset in range(len(item) - 99)
    ]
    short_excerpts = [
        (-1 - offset, item[offset : offset + 50]) for offset in range(len(item))
    ]
    leaks = find_leaks(
        make_documents_df(spark, excerpts + short_excerpts),
        table(spark, [(7, item)], ITEMS_SCHEMA),
    )
    assert sorted_rows(leaks.select("doc_id", "item_id", "edits")) == sorted_rows(
        (offset, 7, 0) for offset, _ in excerpts
    )


def test_finds_full_item_when_every_window_exceeds_max_edits(spark):
    item = "".join(generate_words(0, 40))[:100]
    docs = make_documents_df(
        spark,
        [(edits, item[:45] + "0" * edits + item[45 + edits :]) for edits in (10, 11)],
    )
    leaks = find_leaks(docs, table(spark, [(7, item)], ITEMS_SCHEMA))
    assert sorted_rows(leaks) == [(10, 7, 1, 10, 0, 100)]


def test_merges_overlapping_spans_and_keeps_distant_spans_separate(spark):
    item, other_item, filler = (
        "".join(generate_words(seed, 200))[:400] for seed in range(3)
    )
    docs = make_documents_df(
        spark, [(1, filler + item + other_item), (2, item[:160] + filler + item[240:])]
    )
    leaks = find_leaks(
        docs,
        table(spark, [(7, item), (8, other_item)], ITEMS_SCHEMA),
        LeakSettings(error_rate=0),
    )
    expected_spans = [
        (1, 7, 400, 800),
        (1, 8, 800, 1200),
        (2, 7, 0, 160),
        (2, 7, 560, 720),
    ]
    assert (
        sorted_rows(leaks.select("doc_id", "item_id", "start", "end")) == expected_spans
    )


def test_empty_inputs_return_no_leaks(spark):
    docs = make_documents_df(spark, [(1, QUESTION)])
    benchmark = table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert (
        find_leaks(docs.limit(0), benchmark).isEmpty()
        and find_leaks(docs, benchmark.limit(0)).isEmpty()
    )
    assert find_leaks(
        make_documents_df(spark, [(1, None), (2, "")]), benchmark
    ).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="below 1 / q"):
        LeakSettings(error_rate=0.2)


def test_finds_all_verbatim_corpus_leaks_with_few_extra_matches(spark, data_dir):
    docs, items = (
        read_corpus(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    actual = {
        (leak.doc_id, leak.item_id)
        for leak in benchmark_leaks(spark, data_dir).collect()
    }
    assert verbatim and verbatim <= actual and len(actual) < 1.2 * len(verbatim)
