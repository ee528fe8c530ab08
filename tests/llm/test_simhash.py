import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from leafmill.llm import golay
from leafmill.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    sorted_rows,
    table,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def groups(nodes: set[int], edges: list[tuple[int, int]]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def links(fingerprints: set[int], distance: int) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]


def test_list_decoder_returns_exact_codewords_at_each_distance():
    messages = np.arange(1 << golay.INDEX_BITS) << 11
    codewords = messages | golay.syndromes(messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(0, 1 << 23, 60)
    decoder = golay.ListDecoder(2)
    for extra_distance in range(3):
        values, offsets = decoder.nearby(words, extra_distance)
        for word, actual in zip(words, np.split(values, offsets[1:-1])):
            assert sorted(actual) == list(
                np.flatnonzero(
                    np.maximum(np.bitwise_count(codewords ^ word), 3)
                    == 3 + extra_distance
                )
            )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_connected_components_match_brute_force_for_random_bit_flips(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(500):
        base = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), distance + rng.choice([0, 0, 0, 1]))
        )
        fingerprints |= {to_signed_int64(base), to_signed_int64(base ^ flip_mask)}
    edges = link_fingerprints(
        table(spark, zip(fingerprints), "fingerprint bigint"), distance
    ).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, links(fingerprints, distance)
    )


def test_dense_cluster_in_split_buckets_produces_few_edges(spark, as_if_large):
    fingerprints = {
        (1 << first) | (1 << second)
        for first, second in combinations(range(0, 63, 2), 2)
    }
    edges = link_fingerprints(
        table(spark, zip(fingerprints), "fingerprint bigint")
    ).collect()
    assert set(groups(fingerprints, edges).values()) == {frozenset(fingerprints)}
    assert len(edges) < 10 * len(fingerprints) < len(links(fingerprints, 4)) / 10


def test_fingerprints_and_groups_match_brute_force(spark):
    base = generate_prose(0, 900)
    revisions = [
        base + "".join(f" more{i}" for i in range(size)) for size in range(0, 100, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "ÀB",
        "àb",
        *reversed(revisions),
        generate_prose(1, 20_000),
        *[generate_prose(2, 50)] * 30,
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    components = groups(
        set(fingerprints.values()), links(set(fingerprints.values()), 4)
    )
    expected = [
        (
            doc_id,
            fp,
            min(
                doc_id
                for doc_id in fingerprints
                if fingerprints[doc_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]

    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows, "fingerprint", "words", "start", "hash")
    )
    assert sorted_rows(result_df.drop("n_rows")) == sorted_rows(expected)
    assert max(map(len, components.values())) > 3


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = generate_prose(0, 2000)
    short_text = generate_prose(1, 40)
    rows = [
        (3, long_text),
        (2, long_text + " end"),
        (7, long_text.replace("a", "A")),
        (5, short_text),
        (5, short_text),
    ]
    rows += [(6, None), (8, ""), (None, short_text)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows, "is_copy", "given")
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(
        (*rows[i], "is_copy", "given") for i in (1, 3, 5, 7)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
