"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripflow.llm.batches import to_list_array, splitmix64, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_NON_WORD_PATTERN = r"[^\pL\pN\pM ]+"
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` spans positions ``offsets[t]:offsets[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace without normalization. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        empty_positions = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_positions),
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
        cleaned = pc.replace_substring_regex(texts, _NON_WORD_PATTERN, " ")
        return cls.split(
            pc.utf8_lower(
                pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
            )
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts() - size + 1, 0))

    def at(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions."""
        return self.vocabulary.take(self.codes[positions])

    def by_text(
        self, positions: np.ndarray, values: pa.Array | np.ndarray
    ) -> pa.ListArray:
        """Group ``values`` into one list per text by their word ``positions``, which must be ascending."""
        return to_list_array(np.searchsorted(positions, self.offsets), values)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``size`` values in linear time using prefix sums."""
    window_count = max(len(hashes) - size + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[size:] - prefix_sums[:window_count])
        * _powers(pow(_HASH_BASE, -1, 1 << 64), window_count)
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
