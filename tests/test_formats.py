"""Tests for the binary format readers. All corrupt files are synthetic."""

import gzip
import json
import random
import tracemalloc
import zlib

import pytest

from leafmill.formats import archives, png
from tests.samples import make_png, sha256, make_docx, make_zip


def assert_leaves(
    content: bytes, expected: list[tuple[list[str], bytes, bool]]
) -> None:
    actual = [
        (leaf.members, leaf.length, leaf.content_hash, leaf.damaged)
        for leaf in archives.leaves(content)
    ]
    assert actual == [
        (members, len(payload), sha256(payload), damaged)
        for members, payload, damaged in expected
    ]


def test_members_and_nested_archives_are_streamed_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(archives, "_HELD_BYTES", 1000)
    large = bytes(100 << 20)
    content = gzip.compress(make_zip(("small", "1"), ("large", large)), 1)
    tracemalloc.start()
    assert_leaves(
        content, [(["", "small"], b"1", False), (["", "large"], large, False)]
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(large) / 4


def test_archives_are_extracted_recursively():
    docx = make_docx("")
    truncated_gzip = gzip.compress(b"lost")[:-3]
    inner = make_zip(
        ("same", "1"),
        ("same", "2"),
        ("folder/", ""),
        ("letter.docx", docx),
        ("bad.gz", truncated_gzip),
    )
    expected = [
        (["", "same"], b"1", False),
        (["", "same"], b"2", False),
        (["", "letter.docx"], docx, False),
        (["", "bad.gz"], truncated_gzip, True),
    ]
    assert_leaves(gzip.compress(inner), expected)


def test_corrupt_member_marks_entire_archive_as_damaged():
    content = make_zip(("good", "sound"), ("bad", "spoilt")).replace(
        b"spoilt", b"SPOILT"
    )
    assert_leaves(content, [([], content, True)])


def test_extraction_stops_at_max_depth():
    layers = [b"core"]
    for _ in range(archives.MAX_DEPTH + 1):
        layers.append(gzip.compress(layers[-1]))
    assert_leaves(layers[-1], [([""] * archives.MAX_DEPTH, layers[1], False)])


def test_randomly_corrupted_archives_do_not_raise():
    rng = random.Random(0)
    valid_zip = make_zip(("a", "text"), ("b.gz", gzip.compress(b"more" * 50)))
    for _ in range(5_000):
        content = bytearray(valid_zip)
        for _ in range(3):
            content[rng.randrange(4, len(content))] = rng.randrange(256)
        list(archives.leaves(bytes(content)))


def test_png_text_chunks():
    parsed = json.loads(
        png.text_chunks_document(
            make_png(b"Title\0caf\xe9\0 ", b"no keyword") + b"trailing"
        )
    )
    assert [element["content"] for element in parsed["document"]["elements"]] == [
        "café\0 ",
        "",
    ]


@pytest.mark.parametrize(
    "content",
    [make_png()[:-12], make_png()[:-1], make_png(b"a\0b").replace(b"a\0b", b"a\0c")],
)
def test_corrupt_png_is_rejected(content):
    with pytest.raises(ValueError):
        png.text_chunks_document(content)
