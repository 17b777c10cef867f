import re
import string
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.rows import values
from tradelake.llm.simhash import (
    SEGMENTS,
    drop_near_duplicates,
    grid_masks,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components_brute_force(fingerprints):
    roots = list(range(len(fingerprints)))
    for left, right in combinations(range(len(fingerprints)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3:
            low, high = sorted((roots[left], roots[right]))
            roots = [low if root == high else root for root in roots]
    return roots


@pytest.mark.parametrize("distance", range(5))
def test_every_segment_combination_is_excluded_by_a_grid_mask(distance):
    masks = grid_masks(distance)
    for segments in combinations(range(SEGMENTS), distance):
        changed_bits = sum(0b11 << 2 * segment for segment in segments)
        assert any(not mask & changed_bits for mask in masks)


def test_groups_match_brute_force_when_cells_are_split(spark, shuffled_joins):
    rng, texts = Random(1), []
    for seed in range(5):
        words = generate_text(seed, 400).split()
        for step in range(30):
            words[rng.randrange(400)] = generate_text(100 * seed + step, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    expected = find_components_brute_force(fingerprints)
    assert 5 < len(set(expected)) < len(set(fingerprints)) / 2
    groups_df = near_duplicate_groups(make_documents_df(spark, texts), cell_slice=2)
    assert values(groups_df, "doc_id", "component_id") == list(enumerate(expected))


def test_fingerprints_of_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "a b",
        "a\x0bb c d",
        "É a\xa0b \x1c",
        generate_text(1, 70_000),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts))
    )
    actual = values(groups_df, "doc_id", "fingerprint", "component_id")
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == list(
        map(plain_fingerprint, texts)
    )
    assert [component for *_, component in actual] == [0, 0, 0, 3, 3, 5, 6, 7, 8]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, [(2, "a"), (1, "A"), (1, "A"), (None, "a"), (3, "b")])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "doc_id", "text", "row") == [
        (1, "A", "row"),
        (3, "b", "row"),
        (None, "a", "row"),
    ]


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
