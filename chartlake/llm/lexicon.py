"""Fuzzy matching of words against a lexicon (based on Schulz and Mihov, 2002).

Terms are stored in a trie, which is intersected with a Levenshtein automaton. Each state is the set
of trie nodes reachable from the input prefix, along with their minimum edit distances. States are
built lazily and cached in a transition table, so that a batch of words can be matched with
vectorized lookups.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.batches import counts_to_offsets, to_utf8_buffers

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_TABLE_SIZE = 1 << 23


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for `term`.

    Short terms require an exact match, since a single edit can produce a different word.
    """
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


class TermMatcher:
    """Matches words to the nearest term within its `max_edit_distance`; ties go to the first."""

    def __init__(self, terms: Sequence[str]):
        char_to_symbol = {
            char: symbol for symbol, char in enumerate(sorted(set("".join(terms))))
        }
        self._letters = np.array([*map(ord, char_to_symbol), sys.maxunicode + 1])
        # Per trie node: its children by symbol, and the max edit distance allowed in its subtree.
        self._children: list[dict[int, int]] = [{}]
        self._slack = [2]
        self._ending: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(
                [char_to_symbol[char] for char in term],
                term_id,
                max_edit_distance(term),
            )
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched term index (or `NO_TERM`) and the edit distance for each word."""
        if self._table.size > _MAX_TABLE_SIZE:
            self._forget_states()
        code_points = np.frombuffer(
            to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        position = 0
        while len(active):
            states[active] = self._step(
                states[active], code_points[offsets[active] + position]
            )
            position += 1
            has_more = offsets[active] + position < offsets[active + 1]
            active = active[has_more & (states[active] != _DEAD)]
        edits, term_ids = np.array(self._matches)[states].T
        return term_ids, edits

    def _insert(self, symbols: list[int], term_id: int, max_edits: int) -> None:
        node = 0
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._slack.append(0)
            self._slack[node] = max(self._slack[node], max_edits)
        self._ending.setdefault(node, (term_id, max_edits))

    def _forget_states(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._matches: list[tuple[int, int]] = []
        self._table = np.full((64, len(self._letters)), _UNKNOWN, np.int32)
        self._number_of([])
        self._number_of([(0, 0)])

    def _step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        # Characters outside the lexicon's alphabet all map to the last symbol.
        symbols = np.searchsorted(self._letters, code_points)
        num_symbols = len(self._letters)
        symbols[self._letters[symbols] != code_points] = num_symbols - 1
        flat_indices = states * num_symbols + symbols
        for flat_index in np.unique(
            flat_indices[self._table.ravel()[flat_indices] == _UNKNOWN]
        ).tolist():
            state, symbol = divmod(flat_index, num_symbols)
            next_state = self._number_of(self._moves(self._states[state], symbol))
            self._table[state, symbol] = next_state
        return self._table.ravel()[flat_indices]

    def _moves(self, state: frozenset, symbol: int) -> list[tuple[int, int]]:
        """Return the (node, edits) transitions on `symbol` by insertion, match or substitution."""
        transitions = []
        for node, edits in state:
            transitions.append((node, edits + 1))
            transitions += [
                (child, edits + (label != symbol))
                for label, child in self._children[node].items()
            ]
        return transitions

    def _number_of(self, transitions: list[tuple[int, int]]) -> int:
        """Get or create the state id for the closure of `transitions` under deletions."""
        min_edits: dict[int, int] = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < min_edits.get(node, self._slack[node] + 1):
                min_edits[node] = edits
                transitions += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = [
                (edits, *self._ending[node])
                for node, edits in state
                if node in self._ending
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            ]
            self._matches.append(min(matches, default=(0, NO_TERM)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]
