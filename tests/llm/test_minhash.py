"""Test MinHash deduplication against all-pairs Jaccard similarity. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import minhash, shingles
from tests.helpers import assert_rows
from tests.llm.made_up import (
    documents,
    lower_ascii,
    generate_prose,
    find_connected_components,
    split_words,
)


def plain_set(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_shingle_sets_match_reference():
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "a b c d",
        "a b c d e",
        "A\vb\fc\rd  e",
        "É b",
        "é b",
    ]
    texts += [
        "a\xa0b",
        "a b",
        "x " * 50,
        make_numbered_words(0, 30),
        make_numbered_words(9, 40),
    ]
    actual = shingles.shingle_sets(pa.array(texts), 5)
    expected = list(map(plain_set, texts))
    assert [len(np.intersect1d(a, b)) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("size", [6, 3000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    starts = [
        trial * 10 * size + shift for trial in range(40) for shift in (0, size // 3)
    ]
    texts = pa.array([make_numbered_words(start, start + size + 4) for start in starts])
    signatures = shingles.minhash_signatures(shingles.shingle_sets(texts, 5), 150)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.03)


def test_duplicate_groups_match_all_pairs_reference(shuffling_spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SIZE", 8)
    rng, texts = random.Random(1), []
    for length, num_variants in [(60, 60), (150, 150), (360, 40), (30_000, 2)]:
        variants = [generate_prose(rng, length).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants))[: rng.choice([None, -length // 20])]
            for _ in range(rng.randint(0, 2 + length // 60)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(99)}"
            variants.append(words)
        texts += map(" ".join, variants)
    # Add pairs at and just below the threshold (85 and 84 of 100 shingles shared),
    # a heavily duplicated text, and null, empty or short texts.
    texts += [
        make_numbered_words(0, 104),
        make_numbered_words(0, 89),
        make_numbered_words(500, 604),
        make_numbered_words(500, 588),
    ]
    texts += [texts[0].upper()] * 100 + [None, None, "", " ", "Hi there", "hi\nthere"]
    rng.shuffle(texts)

    shingle_sets = list(map(plain_set, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 185 * overlap >= 85 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    actual_df = minhash.near_duplicates(
        documents(shuffling_spark, enumerate(texts)), minhash.SimilarityConfig(85)
    )
    assert_rows(
        actual_df,
        [
            (doc_id, len(shingle_sets[doc_id]), components[doc_id])
            for doc_id in components
        ],
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    first = make_numbered_words(0, 99)
    second = make_numbered_words(200, 299)
    third = make_numbered_words(400, 499)
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (5, None),
        (5, None),
        (6, ""),
    ]
    duplicate_rows = [(1, first), (2, first + " more"), (None, second), (None, third)]
    conflicting_columns = ("row", "id_key", "keeper", "count")
    actual_df = minhash.drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows, *conflicting_columns)
    )
    assert_rows(
        actual_df, documents(spark, expected_rows, *conflicting_columns).collect()
    )
