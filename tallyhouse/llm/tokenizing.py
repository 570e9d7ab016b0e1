"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from tallyhouse.llm.tasks import sizes_to_indices, map_text_batches, sizes_to_offsets
from tallyhouse.llm.words import WordCache, EncodedWords, as_list, split_words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_BATCH_SIZE = 64

#: Normalizes words without changing their token ids, to reduce the number of distinct words.
WordNormalizer = Callable[[pa.Array], pa.Array]

#: Returns the concatenated token ids of all texts, and the offsets of the text boundaries.
_Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_token_id: int,
    respell: WordNormalizer | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into pieces of up to ``max_length``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``ids`` (packed
    as little-endian uint32). ``tokenizer_file`` is a ``tokenizers`` JSON file and is only read on the
    driver. Pass ``respell`` if the tokenizer discards whitespace and handles each word independently:
    words are then encoded once and cached, which is several times faster.

    A null or empty text yields one piece containing only ``eos_token_id``. Every row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(broadcast_definition.value, respell)
        for batch in batches:
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            token_counts = np.diff(offsets) + 1
            rows, pieces = sizes_to_indices(-(-token_counts // max_length))
            lengths = np.minimum(token_counts[rows] - pieces * max_length, max_length)
            byte_offsets = (
                sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * max_length,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize_batches, schema
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, respell: WordNormalizer | None) -> _Encoder:
    """Return an encoder, cached per worker process so that its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _make_word_encoder(tokenizer, respell)
        if respell
        else _make_text_encoder(tokenizer)
    )


def _make_text_encoder(tokenizer: Tokenizer) -> _Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [_ids(tokenizer, text) for text in texts.fill_null("").to_pylist()]
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))

    return encode


def _make_word_encoder(tokenizer: Tokenizer, respell: WordNormalizer) -> _Encoder:
    # Words never contain a newline, so it can be the separator token when encoding many in one call.
    tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
    separator = tokenizer.token_to_id("\n")

    def encode_uncached(words: list[str]) -> list[bytes]:
        encoded = []
        for batch in batched(words, _WORD_BATCH_SIZE):
            ids = _ids(tokenizer, "\n".join(batch) + "\n")
            data, ends = (
                ids.tobytes(),
                (np.flatnonzero(ids == separator) * _TOKEN_ID_DTYPE.itemsize).tolist(),
            )
            starts = [0, *(end + _TOKEN_ID_DTYPE.itemsize for end in ends)]
            encoded += [data[start:end] for start, end in zip(starts, ends)]
        return encoded

    word_cache = WordCache(encode_uncached)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw_words = split_words(texts)
        normalized = split_words(respell(raw_words.distinct))
        word_bytes = pa.array(
            word_cache(as_list(normalized.distinct)), pa.large_binary()
        )
        _, byte_offsets, data = _concat_word_bytes(
            _concat_word_bytes(word_bytes, normalized), raw_words
        ).buffers()
        offsets = np.frombuffer(byte_offsets, np.int64) // _TOKEN_ID_DTYPE.itemsize
        return np.frombuffer(data or b"", _TOKEN_ID_DTYPE, offsets[-1]), offsets

    return encode


def _concat_word_bytes(word_bytes: pa.Array, words: EncodedWords) -> pa.Array:
    """Look up each word in ``word_bytes`` and concatenate the results per text."""
    _, byte_offsets, data = word_bytes.take(words.codes).buffers()
    offsets = pa.py_buffer(np.frombuffer(byte_offsets, np.int64)[words.offsets])
    return pa.Array.from_buffers(
        pa.large_binary(), len(words.offsets) - 1, [None, offsets, data]
    )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        _TOKEN_ID_DTYPE,
    )
