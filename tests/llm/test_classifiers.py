"""Tests for the quality and toxicity classifiers. All texts, including junk and insults, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality, string_kernel, toxicity
from tallyhouse.llm.training import fit_in_task, sample_labelled_docs, with_scores
from tallyhouse.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.made_up import documents, generate_prose

INSULTS = ("dimwit", "blockhead", "numbskull")
EDGE_CASE_TEXTS = [None, "", " \n", "x", "\x00\ufeff𝒜", "a b c d e f", "y" * 300_000]


def make_toxic_text(rng: random.Random, *insults: str) -> str:
    return ". ".join(
        f"{generate_prose(rng, 15)} {insult} {generate_prose(rng, 15)}"
        for insult in insults
    )


@pytest.fixture(scope="module")
def machine():
    rng = random.Random(1)
    clean = [generate_prose(rng, 60) for _ in range(100)]
    toxic = [
        make_toxic_text(rng, *rng.choices(INSULTS, k=rng.randint(1, 3)))
        for _ in range(50)
    ]
    return toxicity.fit_machine(clean + toxic, np.repeat([0, 1], [100, 50]))


@pytest.fixture(scope="module")
def network():
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randint(20, 90)) for _ in range(120)]
    junk = [text.replace(" ", rng.choice([" | ", "### "])) for text in texts[:40]]
    return quality.fit_network(
        junk + texts[40:], np.repeat([0, 1], [40, 80]), steps=100
    )


def test_kernel_matches_reference_implementation():
    def extract_features(word: str) -> dict[str, float]:
        padded = f"^{word}$"
        features = {}
        window_size = string_kernel.MAX_GAP + 2
        for i in range(len(padded)):
            for j in range(i + 1, i + window_size):
                for k in range(j + 1, min(j + window_size, len(padded))):
                    trigram = padded[i] + padded[j] + padded[k]
                    features[trigram] = features.get(
                        trigram, 0
                    ) + string_kernel.GAP_DECAY ** (k - i - 2)
        norm = np.linalg.norm(list(features.values()))
        return {trigram: weight / norm for trigram, weight in features.items()}

    def cosine_similarity(a: str, b: str) -> float:
        features_b = extract_features(b)
        return sum(
            weight * features_b.get(trigram, 0)
            for trigram, weight in extract_features(a).items()
        )

    landmarks = ["banana", "é", "dimwit"]
    words = ["", "é", "ananas", "dimxwit", "dimwit", "ban" * 400]
    cosines = np.array(
        [
            [cosine_similarity(word, landmark) for landmark in landmarks]
            for word in words
        ]
    )
    kernel = string_kernel.LandmarkKernel(landmarks)
    assert kernel.values(words) == pytest.approx(
        np.hstack([cosines**2, cosines**8]), abs=1e-5
    )
    word_vectors, landmark_vectors = (
        kernel.values(batch) @ kernel.whitening() for batch in (words, landmarks)
    )
    assert word_vectors @ landmark_vectors.T == pytest.approx(
        cosines**2 + cosines**8, abs=1e-5
    )


@pytest.mark.parametrize(
    "insult",
    [
        "dimwit",
        "DIMWIT!!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dimxwit",
        "bloockhead",
        "numb*skulll",
    ],
)
def test_detects_obfuscated_insults(machine, insult):
    assert (
        machine.scorer()(pa.array([make_toxic_text(random.Random(2), insult)]))[0]
        >= 0.7
    )


def test_detects_insult_at_end_of_long_text(machine):
    clean = generate_prose(random.Random(3), 30_000)
    scores = machine.scorer()(pa.array([clean, f"{clean} you blockhead"]))
    assert scores[0] < 0.7 <= scores[1]


def test_gradients_match_finite_differences(network):
    weights = {
        name: values.astype(np.float64) / 2 for name, values in network.weights.items()
    }
    texts = [generate_prose(random.Random(4), 70), "a | b"]
    labels = np.array([0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probs = quality.QualityNetwork(
            weights | {name: weights[name] + delta}
        ).probabilities(texts)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    chunks = quality._stack_chunks(list(map(quality._chunk_text, texts)))
    for name, gradient in quality._gradients(weights, *chunks, labels).items():
        delta = 1e-7 * np.random.default_rng(1).normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_quality_network_scores_entire_text(network):
    clean = generate_prose(random.Random(5), 3000)
    junk = clean.replace(" ", " | ")
    scores = network.probabilities([clean, junk, clean + junk * 3, clean + "#"])
    assert scores[0] >= 0.7 > max(scores[1:3]) and scores[3] != scores[0]


@pytest.mark.parametrize("name", ["machine", "network"])
def test_edge_case_rows_get_valid_probabilities(spark, request, name):
    model = request.getfixturevalue(name)
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    scored = with_scores(documents(spark, rows, "score", "a.b"), model).collect()
    expected_scores = {
        text: model.scorer()(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    }
    assert [(row.doc_id, row.text, row["a.b"]) for row in scored] == [
        (*row, "mine") for row in rows
    ]
    assert [row.score for row in scored] == pytest.approx(
        [expected_scores[text] for _, text in rows], abs=1e-5
    )
    assert all(0 <= score <= 1 for score in expected_scores.values())


def test_drops_only_toxic_rows(spark, machine):
    clean_rows = [(1, None), (None, ""), (2, "the bake of tor"), (2, "the bake of tor")]
    docs_df = documents(spark, [*clean_rows, (3, "You dimwit. Numbskull!")], "score")
    assert_rows(
        toxicity.drop_toxic(docs_df, machine),
        documents(spark, clean_rows, "score").collect(),
    )


@pytest.mark.parametrize("fit", [quality.fit_network, toxicity.fit_machine])
def test_predicts_smoothed_prior_when_a_class_is_missing(fit):
    for texts, labels, prior in [
        ([], [], 0.5),
        (["a", ""], [1, 1], 0.75),
        (["a", "b"], [0, 0], 0.25),
    ]:
        scorer = fit(texts, np.array(labels, np.int64)).scorer()
        assert scorer(pa.array(["some text", None])) == pytest.approx([prior] * 2)


def test_training_sample_is_bounded_and_excludes_invalid_rows(spark):
    rows = [(doc_id, f"{doc_id:10}") for doc_id in range(100)]
    docs_df = documents(
        spark,
        [
            *rows,
            *rows,
            (None, "a"),
            (200, None),
            (201, "b"),
            (202, "c"),
            (203, "d" * 99),
        ],
    )
    edge_case_labels = [
        (None, 1),
        (200, 1),
        (201, None),
        (202, 0),
        (202, 1),
        (203, 1),
        (204, 1),
    ]
    labels = [(doc_id, int(doc_id < 3)) for doc_id in range(100)] * 2 + edge_case_labels
    sample = sample_labelled_docs(
        docs_df,
        create_small_dataframe(spark, labels, "doc_id long, label int"),
        400,
        320,
    )
    texts, sampled_labels = fit_in_task(sample, lambda texts, labels: (texts, labels))
    assert sampled_labels.tolist() == [int(text) < 3 for text in texts]
    assert np.bincount(sampled_labels).tolist() == [16, 3]
