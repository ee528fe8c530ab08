import random
import re
from collections import Counter

from pyspark.sql import functions as F

from leafmill.llm.inputs import read_corpus
from leafmill.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    filter_by_quality,
)
from leafmill.llm.queries import quality_assessments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_prose,
    sorted_rows,
    table,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile("[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    repeated_phrase = " ".join(generate_words(1, 9))
    threshold_text = (
        f"{repeated_phrase} {' '.join(f'w{i}' for i in range(42))} {repeated_phrase}"
    )
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\n"], [9, 4, 1, 1], k=size))
        for size in range(5, 90, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        threshold_text,
        "x\nx\n \n \nx\r",
        generate_prose(2, 60_000),
        "la " * 50_000,
    ]
    rows = [
        *enumerate(texts + small_vocab_texts),
        (4, "one"),
        (None, generate_prose(3, 30)),
    ]
    assessed_df = assess_quality(
        make_documents_df(spark, rows, "kept", "n_words", "given")
    )
    assert sorted_rows(assessed_df.select(BASE_COLUMNS)) == sorted_rows(
        compute_base_metrics(*row) for row in rows
    )
    assert compute_base_metrics(0, threshold_text)[-2:] == (18, False)


def test_reports_first_failed_rule_per_line(spark):
    expected = {
        "A plain sentence.": None,
        'She said "this costs $5, or 3% more."  ': None,
        "A long sentence that is followed by a short reference. [12]": None,
        "これは文です。": None,
        "The steps are these:": None,
        " \t": None,
        "A heading without a full stop": "punctuation",
        "Hi. and then a long tail that never comes to any end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big$$$ now***.": "punctuation",
        "Home | News | Sport | Contact.": "navigation",
        "Home > Books > Fiction": "navigation",
        "This site uses Cookies.": "boilerplate",
        "Home | Terms of Use | Contact": "boilerplate",
        "Courts have long argued about what a privacy policy promises. " * 4: None,
    }
    lines = table(spark, [(line,) for line in expected], "line string")
    assert (
        dict(lines.select("line", first_failed_rule(F.col("line"))).collect())
        == expected
    )


def test_removes_failed_lines_then_drops_documents_over_loss_threshold(spark):
    body = generate_prose(4, 63)
    menu = "Home | News | Sport"
    threshold_text = "".join(f"w{i:02} " for i in range(34)) + "ok.\n" + "x" * 60
    mostly_menu = f"{body}\n" + " | ".join(generate_words(5, 40))
    texts = [
        body,
        f"{menu}\n{body}\n\nClick here.",
        mostly_menu,
        threshold_text,
        threshold_text + "x",
        None,
    ]
    rows = [
        (doc_id, text, len(text or ""), None)
        for doc_id, text in [*enumerate(texts), (0, body), (None, body)]
    ]
    docs = table(
        spark, rows, "doc_id bigint, text string, n_chars bigint, `clean.text` string"
    )
    docs = docs.withColumn("kept", F.lit(0))

    filtered_df = filter_by_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (0, body),
        (0, body),
        (None, body),
        (1, body + "\n"),
        (3, threshold_text[:-61]),
    ]
    assert sorted_rows(filtered_df) == sorted_rows(
        (doc_id, text, len(text), None, 0) for doc_id, text in expected
    )
    assessment = assess_quality(docs).filter("doc_id = 1").first()
    assert (
        assessment.n_navigation_lines,
        assessment.n_boilerplate_lines,
        assessment.lost_chars,
    ) == (1, 1, len(menu) + 11)
    assert filter_by_quality(docs, QualityRules(max_lost_percent=0)).count() == 3


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_quality(make_documents_df(spark, [])).isEmpty()
        and filter_by_quality(make_documents_df(spark, [])).isEmpty()
    )


def test_assessments_match_labels_without_shuffles_or_python_udfs(spark, data_dir):
    assessed_df = quality_assessments(spark, data_dir)
    assert not re.search(
        "Exchange|Python|Arrow",
        assessed_df._jdf.queryExecution().executedPlan().toString(),
    )
    labeled_df = assessed_df.filter("n_words >= 20").join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labeled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.98
    )
