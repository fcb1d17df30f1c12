"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple, Self

import numpy as np

from tripflow.llm.words import window_hashes


class Tile(NamedTuple):
    """A match of ``length`` words, with its starting word index in the test item and in the document."""

    item_start: int
    doc_start: int
    length: int


class Tokens(NamedTuple):
    """A subset of a text's words, stored as ascending word positions and 64-bit hashes."""

    places: np.ndarray
    hashes: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and Karp-Rabin hashes of all windows of ``length`` consecutive words."""
        hashes = window_hashes(self.hashes, length)
        starts = np.flatnonzero(
            self.places[length - 1 :] - self.places[: len(hashes)] == length - 1
        )
        return starts, hashes[starts]

    def without(self, mask: np.ndarray) -> Self:
        """Return a copy without the words selected by ``mask``."""
        return self._replace(places=self.places[~mask], hashes=self.hashes[~mask])


def greedy_tiles(item: Tokens, document: Tokens, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked words, down to a length of ``min_match``.

    Tiles never overlap. Ties are broken by earliest position in the item, then in the document.
    Matching pairs are never enumerated, so repetitive text adds no extra cost.
    """
    tiles, max_length = [], len(item.places)
    while length := _longest_match(
        item,
        document,
        min_match,
        min(max_length, len(item.places), len(document.places)),
    ):
        item_marked = np.zeros(len(item.places), bool)
        doc_marked = np.zeros(len(document.places), bool)
        item_starts, item_hashes = item.windows(length)
        doc_starts, doc_hashes = document.windows(length)
        is_shared = np.isin(doc_hashes, item_hashes)
        candidates_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
        ):
            candidates_by_hash[window_hash].append(start)
        for item_index, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            while candidates_by_hash[window_hash] and not item_marked[item_index]:
                doc_index = candidates_by_hash[window_hash].popleft()
                is_unmarked = not (
                    doc_marked[doc_index] or doc_marked[doc_index + length - 1]
                )
                if is_unmarked and np.array_equal(
                    item.hashes[item_index:][:length],
                    document.hashes[doc_index:][:length],
                ):
                    item_marked[item_index : item_index + length] = doc_marked[
                        doc_index : doc_index + length
                    ] = True
                    tiles.append(
                        Tile(
                            int(item.places[item_index]),
                            int(document.places[doc_index]),
                            length,
                        )
                    )
        item = item.without(item_marked)
        document = document.without(doc_marked)
        max_length = length - 1
    return tiles


def _longest_match(
    item: Tokens, document: Tokens, min_length: int, max_length: int
) -> int:
    """Binary search the inclusive range for the length of the longest common window. Return 0 if there is none."""

    def has_no_match(length: int) -> bool:
        return not np.isin(item.windows(length)[1], document.windows(length)[1]).any()

    if max_length < min_length or has_no_match(min_length):
        return 0
    if not has_no_match(max_length):
        return max_length
    return min_length + bisect_left(
        range(min_length + 1, max_length), True, key=has_no_match
    )
