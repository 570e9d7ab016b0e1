"""Production settings for the corpus jobs and the pipeline."""

import os

import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.corpus import Holdout

#: Labels held out from each classifier's training set to evaluate its accuracy.
QUALITY_HOLDOUT = Holdout(folds=4, remainder=2)
TOXICITY_HOLDOUT = Holdout(folds=3, remainder=1)

#: A classifier predicts label 1 at or above this probability.
DECISION_THRESHOLD = 0.7

#: Sampling weights, cycled over the sources in name order, and the maximum copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3

#: Number of tokens per training sequence, and the token id appended to each document.
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1

# A plain word is Latin-1 letters, optionally followed by punctuation that cannot start a contraction.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?)#$%&*"


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def respell(words: pa.Array) -> pa.Array:
    """ASCII-lowercase plain words and split off trailing punctuation, matching the tokenizer."""
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.equal(
        pc.add(*map(pc.binary_length, (stems, suffixes))), pc.binary_length(words)
    )
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(stems), suffixes, pa.scalar(" ", words.type)
    )
    return pc.if_else(is_plain, normalized, words)
