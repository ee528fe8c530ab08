import re

import pytest

from leafmill.llm.license_templates import TEMPLATES, LicenseTemplate
from leafmill.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_prose,
    sorted_rows,
)


def shingles(text: str | None, size: int) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def match_licenses_brute_force(
    rows: list[tuple], templates: list[LicenseTemplate], size: int = 3
) -> list[tuple]:
    matches_by_doc_family = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text, size)
        for template in templates:
            template_shingles = set(shingles(template.text, size))
            if (
                doc_id is not None
                and template_shingles
                and (
                    containment := len(template_shingles.intersection(doc_shingles))
                    / len(template_shingles)
                )
                >= 0.8
            ):
                first_offset = next(
                    offset
                    for offset, shingle in enumerate(doc_shingles)
                    if shingle in template_shingles
                )
                matches_by_doc_family.setdefault((doc_id, template.family), []).append(
                    (template.license, containment, first_offset)
                )
    best_matches = {}
    for (doc_id, _), matches in matches_by_doc_family.items():
        for name, containment, first_offset in sorted(matches, reverse=True):
            if containment == max(match[1] for match in matches):
                best_matches[doc_id, name] = (doc_id, name, containment, first_offset)
    return sorted_rows(best_matches.values())


def test_finds_every_notice_at_any_position(spark):
    notices = [
        f"{generate_prose(i, i % 13)} {template.text} {generate_prose(i, i % 5)}"
        for i, template in enumerate(TEMPLATES)
    ]
    variants = [
        "ALL\nRIGHTS,  RESERVED",
        "all rights were reserved under the license of the MIT",
        f"{generate_prose(1, 30_000)} Licensed under CC BY-SA 4.0. {generate_prose(2, 9)} Released under the MIT License.",
        "Either the GNU General Public License, version 2 or the GNU General Public License, version 3.",
        TEMPLATES[-3].text.replace("person", "human"),
        TEMPLATES[-3].text[:90],
    ]
    rows = [
        *enumerate([*notices, *variants, *EDGE_CASE_TEXTS]),
        (0, notices[0]),
        (None, notices[0]),
    ]
    actual = sorted_rows(
        scan_licenses(
            make_documents_df(spark, rows, "license", "words", "key", "template")
        )
    )
    assert actual == match_licenses_brute_force(rows, TEMPLATES)
    assert {(i, template.license) for i, template in enumerate(TEMPLATES)} <= {
        row[:2] for row in actual
    }


def test_shingles_are_not_merged_across_rows_with_same_id(spark):
    words = generate_words(0, 40)
    templates = [LicenseTemplate("made-up", "made-up", " ".join(words))]
    rows = [
        (1, " ".join(words[:25])),
        (1, " ".join(words[15:])),
        (2, " ".join(words[:25])),
        (2, " ".join(words)),
    ]
    assert sorted_rows(scan_licenses(make_documents_df(spark, rows), templates)) == [
        (2, "made-up", 1.0, 0)
    ]


def test_finds_long_edited_templates_with_wide_bands_and_no_broadcast(
    spark, as_if_large
):
    templates = [
        LicenseTemplate(
            f"made-up-{seed}", str(seed), " ".join(generate_words(seed, 150))
        )
        for seed in range(3)
    ]
    templates.append(LicenseTemplate("too short", "short", "two words"))
    rows = []
    for doc_id, edit_interval in enumerate((12, 20, 28, 40, 75, 200)):
        words = templates[doc_id % 3].text.split()
        edited = [
            "changed" if position % edit_interval == 0 else word
            for position, word in enumerate(words, start=1)
        ]
        rows.append(
            (
                doc_id,
                f"{generate_prose(50 + doc_id, 200)} {' '.join(edited)} {generate_prose(60 + doc_id, 50)}",
            )
        )
    settings = ScanSettings(shingle_words=5, window=12, overlap=7, band_rows=2)
    expected = match_licenses_brute_force(rows, templates, size=5)
    assert (
        sorted_rows(scan_licenses(make_documents_df(spark, rows), templates, settings))
        == expected
    )
    assert 0 < len(expected) < len(rows)


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(window=64, overlap=31, band_rows=3)]
)
@pytest.mark.parametrize("template_shingles", [1, 2, 500])
def test_band_count_is_minimal_for_miss_probability(settings, template_shingles):
    band_miss_prob = (
        1 - settings.least_similarity(template_shingles) ** settings.band_rows
    )
    num_bands = settings.bands(template_shingles)
    assert (
        band_miss_prob**num_bands
        <= settings.miss_probability
        < band_miss_prob ** (num_bands - 1)
    )


def test_empty_inputs_return_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert scan_licenses(
        make_documents_df(spark, [(1, "All rights reserved.")]), []
    ).isEmpty()
