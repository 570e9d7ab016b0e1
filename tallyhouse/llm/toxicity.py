"""Sentence-level toxicity classification using an SVM with a subsequence string kernel.

The kernel between two sentences is the sum of :mod:`~tallyhouse.llm.string_kernel` over their words. The
Nystroem method approximates it with similarities to a few hundred landmark words, so a sentence's
margin is a sum of per-word margins. A text is scored by its two highest-margin sentences, in any position.

Labels are per document. Every sentence of a clean document is a negative example, and the
sentences of a toxic document that contain indicator words are positive examples.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, compress, cycle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.string_kernel import LandmarkKernel
from tallyhouse.llm.tasks import sizes_to_indices, sizes_to_offsets
from tallyhouse.llm.training import (
    fit_in_task,
    sample_labelled_docs,
    prior_log_odds,
    sigmoid,
    with_scores,
)
from tallyhouse.llm.words import WordCache, as_list, split_words
from tallyhouse.operators.staging import temporary_stages
from tallyhouse.sources.files import generate_unique_name

#: Maximum words per sentence. Longer sentences are split into chunks.
SENTENCE_WORDS = 24

#: Minimum number of consecutive single letters to merge into one word, as in "w o r d".
SPACED_LETTERS = 4

#: Cap on a sentence's margin. The SVM scores toxic sentences at least 2 above neutral ones; the cap
#: keeps plain insults from outweighing obfuscated ones, which only just clear that margin.
CLEAR_MARGIN = 3.0

#: Length of a cue (character n-gram). Words with a cue in common share toxicity evidence.
CUE_LENGTH = 6


class Sentences:
    """Texts tokenized into sentences of lowercase words, with non-letters removed.

    Sentence ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` and belongs to
    the text ``owners[i]``.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(pc.replace_substring(texts, "\n", ". "))
        lowercased = pc.utf8_lower(words.distinct)
        normalized = pc.replace_substring_regex(
            lowercased, r"\PL+", ""
        ).dictionary_encode()
        self.vocabulary = ["", *as_list(normalized.dictionary)]
        self.codes = normalized.indices.to_numpy()[words.codes] + 1

        is_end = pc.match_substring_regex(lowercased, r"[.!?]$").to_numpy(
            zero_copy_only=False
        )
        is_start = np.roll(is_end[words.codes], 1)
        is_start[words.offsets[words.offsets < len(is_start)]] = True
        self._join_spaced_letters(is_start)
        # Mask consecutive duplicate words: they add no evidence and would amplify weak matches.
        self.codes[(self.codes == np.roll(self.codes, 1)) & ~is_start] = 0

        starts = np.flatnonzero(is_start)
        sentence_idx, chunk_idx = sizes_to_indices(
            -(-np.diff(starts, append=len(is_start)) // SENTENCE_WORDS)
        )
        starts = starts[sentence_idx] + chunk_idx * SENTENCE_WORDS
        self.offsets = np.append(starts, len(is_start))
        self.owners = np.searchsorted(words.offsets, starts, side="right") - 1
        self.text_count = len(texts)

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum ``word_scores``, which has one value per vocabulary entry, over each sentence."""
        return np.add.reduceat(word_scores[self.codes], self.offsets[:-1])

    def worst(self, word_scores: np.ndarray) -> np.ndarray:
        """Return the total of each text's top two :meth:`sums`, each clipped to ``[0, CLEAR_MARGIN]``."""
        sums = np.clip(self.sums(word_scores), 0, CLEAR_MARGIN)
        order = np.lexsort([-sums, self.owners])
        _, ranks = sizes_to_indices(np.bincount(self.owners))
        return np.bincount(self.owners, sums[order] * (ranks < 2), self.text_count)

    def words(self, sentence_idx: int) -> list[str]:
        codes = self.codes[self.offsets[sentence_idx] : self.offsets[sentence_idx + 1]]
        return [self.vocabulary[code] for code in codes.tolist()]

    def _join_spaced_letters(self, is_sentence_start: np.ndarray) -> None:
        is_single = np.fromiter(map(len, self.vocabulary), np.int64)[self.codes] == 1
        continues_run = is_single & np.roll(is_single, 1) & ~is_sentence_start
        starts = np.flatnonzero(is_single & ~continues_run)
        ends = np.flatnonzero(is_single & ~np.roll(continues_run, -1)) + 1
        is_spaced = ends - starts >= SPACED_LETTERS
        for start, end in zip(starts[is_spaced], ends[is_spaced]):
            self.vocabulary.append(
                "".join(self.vocabulary[code] for code in self.codes[start:end])
            )
            self.codes[start:end] = 0
            self.codes[start] = len(self.vocabulary) - 1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained toxicity SVM. Score a DataFrame with :func:`tallyhouse.llm.training.with_scores`."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    slope: float
    intercept: float

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        return self.kernel.weighted_sums(words, self.coefficients)

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        margin_cache = WordCache(lambda words: self.word_margins(words).tolist())

        def predict_proba(texts: pa.Array) -> np.ndarray:
            sentences = Sentences(texts)
            text_margins = sentences.worst(np.array(margin_cache(sentences.vocabulary)))
            return sigmoid(self.slope * text_margins + self.intercept)

        return predict_proba


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 12 << 20
) -> ToxicityClassifier:
    """Train a classifier on a sample of the ``docs`` whose ``doc_id`` has a ``label`` (1 for toxic).

    ``max_rows`` and ``max_bytes`` limit the sample; see :func:`sample_labelled_docs` for exclusions.
    """
    with temporary_stages():
        return fit_in_task(
            sample_labelled_docs(docs, labels, max_rows, max_bytes), fit_machine
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityClassifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. Nulls score as empty text."""
    score_col = f"score_{generate_unique_name()}"
    return (
        with_scores(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )


def fit_machine(
    texts: Sequence[str],
    labels: np.ndarray,
    landmarks: int = 320,
    examples: int = 4000,
    cost: float = 30.0,
    seed: int = 0,
) -> ToxicityClassifier:
    """Fit the SVM on at most ``examples`` toxic sentences, with hard negative mining.

    Half the ``landmarks`` are indicator words and the rest are similar clean words. If either
    class has no examples, the model predicts the smoothed toxic class prior for every text.
    """
    rng = np.random.default_rng(seed)
    sentences = Sentences(pa.array(texts, pa.string()))
    pa.default_memory_pool().release_unused()
    vocabulary = np.array(sentences.vocabulary, dtype=object)
    indicator_ids = _select_indicator_words(sentences, labels, landmarks // 2)
    kernel = LandmarkKernel(vocabulary[indicator_ids])
    model = ToxicityClassifier(
        kernel, np.ones(2 * len(indicator_ids)), 0, prior_log_odds(labels)
    )
    if not indicator_ids:
        return model

    in_toxic_text = labels[sentences.owners] == 1
    clean_rows = rng.permutation(np.flatnonzero(~in_toxic_text))
    in_clean_text = np.repeat(~in_toxic_text, np.diff(sentences.offsets))
    clean_counts = np.bincount(
        sentences.codes[in_clean_text], minlength=len(vocabulary)
    )
    margins = model.word_margins(sentences.vocabulary)

    is_indicator = np.isin(np.arange(len(vocabulary)), indicator_ids)
    toxic_rows = np.flatnonzero(
        in_toxic_text & (sentences.sums(is_indicator.astype(float)) > 0)
    )
    toxic = [sentences.words(row) for row in rng.permutation(toxic_rows)[:examples]]
    variants = _obfuscated_variants(
        kernel,
        vocabulary[_top_positive_indices(margins * (clean_counts > 0), examples)],
    )
    toxic += [
        [word, *sentences.words(row)] for word, row in zip(variants, cycle(clean_rows))
    ]

    negative_rows = set(clean_rows[: examples // 2])
    confusable_ids = []
    for _ in range(2):
        negative_rows.update(
            clean_rows[
                _top_positive_indices(
                    sentences.sums(margins)[clean_rows], examples // 2
                )
            ]
        )
        false_positive_scores = margins * np.log1p(clean_counts) ** 0.5
        false_positive_scores[indicator_ids + confusable_ids] = 0
        confusable_ids += _top_positive_indices(
            false_positive_scores, landmarks // 4
        ).tolist()
        kernel = LandmarkKernel(vocabulary[indicator_ids + confusable_ids])
        clean = [sentences.words(row) for row in sorted(negative_rows)]
        model = replace(
            model, kernel=kernel, coefficients=_fit_svm(kernel, toxic, clean, cost)
        )
        margins = model.word_margins(sentences.vocabulary)

    # Add one obfuscated word per ten toxic texts, so one alone can flag a text if clean margins allow.
    variant_margins = rng.permutation(model.word_margins(variants))[
        : labels.sum() // 10
    ]
    text_margins = np.concatenate([sentences.worst(margins), variant_margins])
    slope, intercept = _calibrate(
        text_margins, np.pad(labels, (0, len(variant_margins)), constant_values=1)
    )
    return replace(model, slope=slope, intercept=intercept)


def _select_indicator_words(
    sentences: Sentences, labels: np.ndarray, max_words: int
) -> list[int]:
    """Return the vocabulary indices of words that cover the toxic texts, using greedy set cover.

    A text is downweighted each time a selected word covers it, so incidental words in a heavily
    duplicated toxic text cannot displace the insults in other texts.
    """
    if labels.min(initial=1) == labels.max(initial=0) or not len(sentences.codes):
        return []
    vocab_size = len(sentences.vocabulary)
    bounds = sentences.offsets[
        np.searchsorted(sentences.owners, np.arange(1, len(labels)))
    ]
    codes_by_text = [pd.unique(codes) for codes in np.split(sentences.codes, bounds)]
    word_ids, clean_word_ids = (
        np.concatenate(list(compress(codes_by_text, labels == label)))
        for label in (1, 0)
    )
    text_ids = np.repeat(np.arange(len(labels)), labels * list(map(len, codes_by_text)))
    doc_freqs = (
        np.bincount(ids, minlength=vocab_size) for ids in (word_ids, clean_word_ids)
    )
    evidence = _toxicity_evidence(sentences.vocabulary, *doc_freqs)

    text_ids, word_ids = (
        text_ids[evidence[word_ids] > 0],
        word_ids[evidence[word_ids] > 0],
    )
    max_evidence = np.zeros(len(labels))
    np.maximum.at(max_evidence, text_ids, evidence[word_ids])
    is_candidate = evidence[word_ids] >= 0.5 * max_evidence[text_ids]
    text_ids, word_ids = text_ids[is_candidate], word_ids[is_candidate]

    text_weights, selected = np.ones(len(labels)), []
    while len(selected) < max_words:
        gains = evidence * np.bincount(word_ids, text_weights[text_ids], vocab_size)
        gains[selected] = 0
        if not gains.any():
            break
        selected.append(int(gains.argmax()))
        text_weights[text_ids[word_ids == selected[-1]]] *= 0.25
    return selected


def _toxicity_evidence(
    vocabulary: list[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio (nats) that each word or its best cue indicates toxicity, or zero."""
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    # Alternative hypothesis: occurrences in clean text are 50 times rarer than the baseline.
    alt_clean_rate = (1 - base_rate) / 50
    word_llr = toxic_counts * np.log(
        (1 - alt_clean_rate) / base_rate
    ) + clean_counts * np.log(alt_clean_rate / (1 - base_rate))

    cue_counts, hashes = map(
        np.concatenate, zip(*map(_hash_cues, batched(vocabulary, 20_000)))
    )
    cue_ids = pd.factorize(hashes, size_hint=len(vocabulary))[0]
    cue_llr = np.bincount(cue_ids, word_llr.repeat(cue_counts))
    max_cue_llr = np.maximum.reduceat(
        cue_llr[cue_ids], sizes_to_offsets(cue_counts)[:-1]
    )
    return (
        np.maximum(word_llr, max_cue_llr)
        * (word_llr > 0)
        * np.fromiter(map(bool, vocabulary), bool)
    )


def _hash_cues(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character n-gram count (at least one) and a flat array of the n-gram hashes."""
    lengths = np.fromiter(map(len, words), np.int64) + 2
    code_points = np.frombuffer(f"^{'$^'.join(words)}$".encode("utf-32-le"), np.uint32)
    cue_counts = np.maximum(lengths - CUE_LENGTH, 0) + 1
    offsets = sizes_to_offsets(lengths)
    word_ids, cue_starts = sizes_to_indices(cue_counts)
    hashes = np.zeros(len(word_ids), np.uint64)
    for i in range(CUE_LENGTH):
        positions = np.minimum(
            offsets[word_ids] + cue_starts + i, offsets[word_ids + 1] - 1
        )
        hashes = hashes * np.uint64(0x100000001B3) + code_points[positions]
    return cue_counts, hashes


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the largest positive values, at most ``k``."""
    return np.argsort(-values)[: min(k, np.count_nonzero(values > 0))]


def _obfuscated_variants(
    kernel: LandmarkKernel, clean_words: Sequence[str], max_positions: int = 12
) -> list[str]:
    """Return landmarks with ``*`` inserted, unless a clean word is nearly as similar to the landmark."""
    max_clean_similarity = kernel.values(clean_words).max(axis=0, initial=0)
    results = []
    for i, word in enumerate(kernel.landmarks):
        positions = range(1, len(word), len(word) // max_positions + 1)
        variants = [f"{word[:pos]}*{word[pos:]}" for pos in positions]
        results += compress(
            variants, kernel.values(variants)[:, i] > 1.5 * max_clean_similarity[i]
        )
    return results


def _fit_svm(
    kernel: LandmarkKernel, toxic: list[list[str]], clean: list[list[str]], cost: float
) -> np.ndarray:
    """Fit landmark coefficients by minimizing squared hinge loss on Nystroem features with Newton's method."""
    whitening = kernel.whitening()
    examples = toxic + clean
    features = np.ones((len(examples), whitening.shape[1] + 1))
    for i in range(0, len(examples), 250):
        batch = examples[i : i + 250]
        codes, words = pd.factorize(
            np.array([word for sentence in batch for word in sentence], dtype=object)
        )
        starts = sizes_to_offsets(list(map(len, batch)))[:-1]
        features[i : i + 250, :-1] = (
            np.add.reduceat(kernel.values(words)[codes], starts) @ whitening
        )
    features[len(toxic) :] *= -1

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / cost
            + np.square(np.maximum(1 - features @ weights, 0)).sum()
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        is_support = features @ weights < 1
        hessian = np.eye(len(weights)) / cost
        for rows in batched(np.flatnonzero(is_support), 1000):
            hessian += (support_vectors := features[list(rows)]).T @ support_vectors
        step = np.linalg.solve(hessian, is_support @ features) - weights
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights + step / 2**halvings for halvings in range(5)), key=loss)
    return whitening @ weights[:-1]


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using balanced class weights.

    A small L2 penalty keeps the slope finite when the classes are perfectly separable.
    """
    weights = 1 / np.bincount(labels)[labels]
    penalty = np.diag([3e-3, 1e-6])
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        gradient = inputs.T @ (weights * (probs - labels)) + penalty @ params
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + penalty
        params -= np.linalg.solve(hessian, gradient)
    return float(params[0]), float(params[1])
