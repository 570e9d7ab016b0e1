"""Test that tokenization and packing round-trip exactly with little padding. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import patterns, settings
from tallyhouse.llm.packing import pack_pieces, assemble_sequences
from tallyhouse.llm.tokenizing import tokenize_documents
from tallyhouse.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.made_up import documents, generate_prose

LENGTHS = {
    "none": [],
    "full": [512] * 9,
    "tiny": [1] * 5000,
    "thirds": [170] * 301,
    "skewed": np.random.default_rng(1).lognormal(4.5, 1, 50_000).astype(int) % 512 + 1,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(1, 30)) for _ in range(200)] + [
        generate_prose(rng, 5000),
        "a " * 63,
        "a " * 64,
    ]
    texts += [
        None,
        "",
        " \n",
        "It's 'S e\u0301 \u0301ΟΔΟΣ İ\xa0x\x1c\x85y\v12東京 a<|endoftext|>b",
        "\u2003",
    ]
    texts.append("Été, ÉTÉ... ªµß!? ... a.b, 1, x'. Don't, <|ENDOFTEXT|> I\u0307, a&&&")
    return [*enumerate(texts), (None, "no id"), (7, texts[7])]


@pytest.mark.parametrize("name", LENGTHS)
def test_layouts_pack_all_pieces_with_near_optimal_sequence_count(name):
    histogram = np.bincount(np.array(LENGTHS[name], int), minlength=513)
    layouts = patterns.plan_layouts(histogram)
    packed_counts = Counter()
    for runs, repeats in layouts:
        assert sum(length * count for length, count in runs) <= 512
        for length, count in runs:
            packed_counts[length] += count * repeats
    assert packed_counts == Counter(LENGTHS[name])
    assert (
        sum(layout.repeats for layout in layouts)
        <= 1.001 * sum(LENGTHS[name]) / 512 + 1
    )


def test_fitted_patterns_cover_most_pieces():
    histogram = np.bincount(LENGTHS["skewed"], minlength=513)
    candidates = patterns.enumerate_patterns(histogram, max_pieces=6)
    repeats = patterns.fit_repeats(candidates, histogram)
    _, residual = patterns.round_repeats(candidates, repeats, histogram)
    assert (candidates.sum(axis=1) == 512).all() and (repeats >= 0).all()
    assert residual.sum() < 0.1 * histogram.sum()


@pytest.mark.parametrize("respell", [settings.respell, None])
def test_token_ids_match_reference_tokenizer(spark, rows, respell):
    tokenizer = Tokenizer.from_file(settings.tokenizer_file())
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 64):
            piece = token_ids[start : start + 64]
            expected.append((doc_id, start // 64, start, len(piece), piece.tobytes()))
    docs_df = documents(spark, rows, "piece", "ids")
    assert_rows(
        tokenize_documents(docs_df, settings.tokenizer_file(), 64, 1, respell), expected
    )


def test_packed_sequences_preserve_all_pieces(spark, rows):
    pieces_df = tokenize_documents(
        documents(spark, rows), settings.tokenizer_file(), 64, 1
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "'replaced' AS offset"), 64
    )
    packed_rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert_rows(
        [row[:6] for row in packed_rows],
        [(*row, "mine") for row in pieces_df.collect()],
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 64
    )
    assert len(sequences) <= sum(row.length for row in packed_rows) / 64 * 1.02 + 1


def test_raises_on_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(None,), (0,), (5,), (9,)], "length long"), 8
        )
