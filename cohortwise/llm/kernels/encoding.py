"""Encode batches of texts as token IDs using the ``tokenizers`` library."""

import json
from collections.abc import Iterable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortwise.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
)
from cohortwise.llm.kernels.words import factorize, split_on_whitespace

_CACHED_WORDS = 1 << 21
_CACHED_IDS = 1 << 23
_TEXTS_PER_CALL = 500


class Encoder:
    """A broadcastable, lazily loaded tokenizer wrapper that encodes without special tokens, truncation or padding.

    Vocabularies with an end-of-word suffix encode each word independently. For these, recent words are served
    from a fixed-size cache of about 60 MB, and only cache misses are sent to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None
        tokenizer = self._load()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        sample = "One two,  three\n\n4\t5\r\n\x0b\x0csix. "
        ignores_whitespace = np.array_equal(
            _encode(tokenizer, [sample])[0], _encode(tokenizer, sample.split())[0]
        )
        self.by_word = ignores_whitespace and bool(
            json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        if self._tokenizer is None:
            self._tokenizer = self._load()
            self._clear_cache(_CACHED_IDS)
        if not self.by_word:
            return _encode(self._tokenizer, texts.fill_null("").to_pylist())
        words = split_on_whitespace(texts)
        unique_indices, codes = factorize(words.hashes)
        hashes = words.hashes[unique_indices]
        slots = (hashes % _CACHED_WORDS).view(np.int64)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries["hash"] != hashes)
        ids, lengths = _encode(
            self._tokenizer, words.spelled(unique_indices[misses]).to_pylist()
        )
        if self._n_cached + len(ids) > len(self._ids):
            self._clear_cache(max(_CACHED_IDS, len(ids) + int(entries["length"].sum())))
            return self.encode(texts)
        entries["hash"][misses], entries["length"][misses] = hashes[misses], lengths
        entries["start"][misses] = self._n_cached + lengths_to_offsets(lengths)[:-1]
        self._entries[slots[misses]] = entries[misses]
        self._ids[self._n_cached : self._n_cached + len(ids)] = ids
        self._n_cached += len(ids)
        starts = entries["start"][codes]
        lengths = entries["length"][codes]
        return self._ids[concat_ranges(starts, lengths)], reduce_lists(
            np.add, lengths, words.bounds
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _clear_cache(self, token_capacity: int) -> None:
        self._entries = np.zeros(
            _CACHED_WORDS,
            [("hash", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._ids, self._n_cached = np.empty(token_capacity, np.uint32), 0


def _encode(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        encoding.ids
        for batch in batched(texts, _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
        map(len, encoded), np.int64
    )
