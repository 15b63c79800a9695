"""A byte-level BPE vocabulary loaded from a ranks file."""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank, which is both the token id and its merge priority."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a local file with a base64-encoded token and its rank on each line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def pieces(self) -> list[bytes]:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)
        ]

    def words(self) -> set[str]:
        """Return the word-initial tokens that consist of ASCII letters, lowercased."""
        word_initial_tokens = (
            token[1:] for token in self.ranks if token.startswith(b" ")
        )
        return {word.decode().lower() for word in word_initial_tokens if word.isalpha()}

    def merges(self) -> dict[tuple[int, int], int]:
        """Return a mapping from each mergeable pair of token ids to the merged token id.

        A token's bytes merge in the same order inside any word as they do in isolation. Each token
        therefore has one such pair, or none if merging its own bytes never produces it.
        """
        parts_by_rank = {
            rank: self.merge(token, down_to=2) for token, rank in self.ranks.items()
        }
        return {
            tuple(ids): rank for rank, ids in parts_by_rank.items() if len(ids) == 2
        }

    def merge(self, word: bytes, down_to: int = 1) -> list[int]:
        """Encode `word` as token ids by repeatedly merging the lowest-ranked, leftmost pair.

        Uses a heap to run in O(n log n) steps for a word of n bytes.
        """
        size = n_tokens = len(word)
        next_idx = [*range(1, size + 1), size]
        prev_idx = list(range(-1, size))
        heap = []

        def push_pair(start: int):
            end = next_idx[next_idx[start]]
            if (
                next_idx[start] < size
                and (rank := self.ranks.get(word[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_pair(start)
        while heap and n_tokens > down_to:
            _, start, end = heapq.heappop(heap)
            middle = next_idx[start]
            if middle is not None and middle < size and next_idx[middle] == end:
                next_idx[start], next_idx[middle], prev_idx[end], n_tokens = (
                    end,
                    None,
                    start,
                    n_tokens - 1,
                )
                push_pair(start)
                if start:
                    push_pair(prev_idx[start])
        return [
            self.ranks[word[start : next_idx[start]]]
            for start in range(size)
            if next_idx[start]
        ]
