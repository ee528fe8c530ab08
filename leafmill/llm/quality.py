"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Everything is computed per row with built-in functions, so there are no shuffles or Python UDFs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.llm.columns import WORD_PATTERN, expand_struct, indices, let, words

LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Phrases that indicate web page boilerplate rather than main content.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "forgot your password",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "skip to content",
    "skip to main content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL = "[#*$%&|<>]"
_NOISE = r"[#*$%&|<>~^=]|[!?]{2,}"
_MENU_SEPARATOR = r"[|•]|\s[>/»›·]\s"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|\z)|[。！？]|:\z"""
_ASCII_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A line is flagged by the first rule that matches:

    - **boilerplate:** at most ``max_boilerplate_chars`` long and contains one of ``boilerplate_phrases``, ignoring case;
    - **navigation:** two or more menu separators, with labels of at most ``max_label_chars`` on average;
    - **punctuation:** no sentence ends in the second half of the line, or symbols and runs of ``!`` and ``?`` make up
      more than ``max_noise_percent`` of it.

    A document is rejected if flagged lines account for more than ``max_lost_percent`` of its characters. It also fails
    the base rules if, before cleaning, it has fewer than ``min_words`` words, or more than ``max_repeated_percent`` of
    its words are covered by duplicate n-grams of ``repeat_window`` words.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    max_label_chars: int = 30
    max_noise_percent: int = 15
    max_lost_percent: int = 30
    min_words: int = 20
    max_repeated_percent: int = 30
    repeat_window: int = 8


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics, the ``kept`` flag and ``clean_text`` for each input row.

    Raw text metrics: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line), ``n_repeat_words`` and ``base_failed``. Cleaning metrics:
    ``n_boilerplate_lines``, ``n_navigation_lines``, ``n_punctuation_lines`` and ``lost_chars``.

    Null or empty text has no words, fails the base rules and yields an empty ``clean_text``. Blank lines are retained.
    A value exactly at a threshold passes. Texts are never truncated. Rows are assessed independently, so duplicate rows
    and null ids are preserved. Other columns are ignored.
    """
    return docs.select("doc_id", expand_struct(_assess_text(F.col("text"), rules)))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns and the cleaned text in ``text``.

    If an ``n_chars`` column exists, it is updated for rows that had lines removed.
    """
    passed_df = docs.select(
        F.struct("*").alias("given"), expand_struct(_assess_text(F.col("text"), rules))
    ).filter("kept")
    columns = {name: F.col("given")[name] for name in docs.columns} | {
        "text": F.col("clean_text")
    }
    if "n_chars" in columns:
        length = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("lost_chars") > 0, length).otherwise(
            columns["n_chars"]
        )
    return passed_df.select(*(value.alias(name) for name, value in columns.items()))


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all rules."""
    phrase_pattern = (
        "|".join(re.escape(phrase) for phrase in rules.boilerplate_phrases) or "(?!)"
    )

    def apply_rules(trimmed: Column, length: Column) -> Column:
        is_boilerplate = (length <= rules.max_boilerplate_chars) & trimmed.rlike(
            rf"(?iu)\b(?:{phrase_pattern})\b"
        )
        is_navigation = let(
            F.regexp_count(trimmed, F.lit(_MENU_SEPARATOR)),
            lambda num_separators: (num_separators >= 2)
            & (length / (num_separators + 1) <= rules.max_label_chars),
        )
        lacks_sentence_end = ~F.right(trimmed, F.ceil(length / 2).cast("int")).rlike(
            _SENTENCE_END
        )
        is_noisy = _exceeds_percent(
            length - F.length(F.regexp_replace(trimmed, _NOISE, "")),
            length,
            rules.max_noise_percent,
        )
        return (
            F.when(length == 0, None)
            .when(is_boilerplate, "boilerplate")
            .when(is_navigation, "navigation")
            .when(lacks_sentence_end | is_noisy, "punctuation")
        )

    return let(
        F.btrim(line, F.lit(_ASCII_SPACE)),
        lambda trimmed: let(
            F.length(trimmed), lambda length: apply_rules(trimmed, length)
        ),
    )


def count_repeated_words(text_words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    starts = indices(F.size(text_words) - ngram_size + 1)

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == F.get(sorted_ngrams, i - 1).words) | (
                ngram.words == F.get(sorted_ngrams, i + 1).words
            )

        def count_newly_covered(dup_starts: Column) -> Column:
            return F.transform(
                dup_starts,
                lambda start, i: F.least(
                    start - F.get(dup_starts, i - 1), F.lit(ngram_size)
                ),
            )

        return _array_sum(
            let(
                F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
                count_newly_covered,
            )
        )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(text_words, start + 1, ngram_size)).alias("words"),
            start.alias("start"),
        )

    # Most texts have no duplicate n-grams, which hashing confirms cheaply. Build and sort strings only for the rest.
    ngram_hashes = let(
        F.transform(text_words, lambda word: F.xxhash64(word)),
        lambda word_hashes: F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, ngram_size)),
        ),
    )
    all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(starts)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)
    )


def _assess_text(text: Column, rules: QualityRules) -> Column:
    text = F.coalesce(text.cast("string"), F.lit(""))

    def compute_word_stats(text_words: Column) -> Column:
        return F.struct(
            F.size(text_words).cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", text_words)).cast("bigint").alias("word_chars"),
            count_repeated_words(text_words, rules.repeat_window).alias(
                "n_repeat_words"
            ),
        )

    def build_assessment(stats: Column, lines: Column, lost_chars: Column) -> Column:
        is_repetitive = _exceeds_percent(
            stats.n_repeat_words, stats.n_words, rules.max_repeated_percent
        )
        base_failed = (stats.n_words < rules.min_words) | is_repetitive
        lines_with_words = F.filter(
            lines["line"], lambda line: line.rlike(WORD_PATTERN)
        )
        num_duplicates = let(
            lines_with_words,
            lambda values: F.size(values) - F.size(F.array_distinct(values)),
        )
        return F.struct(
            stats.n_words.alias("n_words"),
            stats.word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            num_duplicates.cast("bigint").alias("n_dup_lines"),
            stats.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & ~_exceeds_percent(lost_chars, F.length(text), rules.max_lost_percent)
            ).alias("kept"),
            *(
                _count_occurrences(lines["rule"], rule).alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            lost_chars.alias("lost_chars"),
            F.concat_ws("\n", F.filter(lines, lambda x: x.rule.isNull())["line"]).alias(
                "clean_text"
            ),
        )

    def assess_lines(lines: Column) -> Column:
        lost_chars = _array_sum(
            F.transform(
                F.filter(lines, lambda x: x.rule.isNotNull()),
                lambda x: F.length(x.line),
            )
        )
        return let(
            let(words(text), compute_word_stats),
            lambda stats: let(
                lost_chars, lambda chars: build_assessment(stats, lines, chars)
            ),
        )

    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        )

    return let(F.transform(F.split(text, "\n"), classify_line), assess_lines)


def _exceeds_percent(count: Column, total: Column, percent: int) -> Column:
    return count.cast("bigint") * 100 > total.cast("bigint") * percent


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("bigint")
