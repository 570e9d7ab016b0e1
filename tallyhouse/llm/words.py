"""Word tokenization and dictionary encoding, so each distinct word is processed only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tasks import sizes_to_offsets


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts yield no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def as_list(words: pa.Array) -> list:
    """Convert an Arrow array to a list. Equivalent to ``to_pylist``, but several times faster."""
    return words.to_numpy(zero_copy_only=False).tolist()


class WordCache[T]:
    """Memoize a batched per-word function for the first ``capacity`` words seen.

    There is no eviction, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence[T]], capacity: int = 500_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, T] = {}

    def __call__(self, words: list[str]) -> list[T]:
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        uncached_words = [words[i] for i in miss_indices]
        computed = self._compute(uncached_words)
        for i, result in zip(miss_indices, computed, strict=True):
            results[i] = result
        if len(self._known) < self._capacity:
            self._known.update(zip(uncached_words, computed))
        return results
