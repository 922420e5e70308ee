"""A word-level Aho-Corasick automaton, vectorized with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from delaylake.llm.arrays import distinct, lengths_to_offsets

ROOT = 0

# The input is split into chunks of this many words, which are scanned in lockstep.
_CHUNK_WORDS = 64


class WordAutomaton:
    """Multi-pattern matcher that finds all occurrences of any number of word sequences in one pass.

    Pattern i is ``words[starts[i]:starts[i] + lengths[i]]``, where a word is any 64-bit integer.
    ``pattern_states`` holds each pattern's accepting state; duplicate patterns share the same state.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._alphabet = pd.Index(distinct(words))
        self._depth = int(lengths.max(initial=1))
        symbols = self._alphabet.get_indexer(words)

        # Build the trie level by level. An edge encodes (state, symbol) as one integer; edge i leads to state i + 1.
        levels = []
        self.pattern_states = np.full(len(starts), ROOT)
        for depth in range(self._depth):
            active_patterns = np.flatnonzero(lengths > depth)
            edges = self._edge(
                self.pattern_states[active_patterns],
                symbols[starts[active_patterns] + depth],
            )
            edges, targets = np.unique(edges, return_inverse=True)
            self.pattern_states[active_patterns] = 1 + sum(map(len, levels)) + targets
            levels.append(edges)
        self._edges = pd.Index(np.concatenate(levels))

        state_count = len(self._edges) + 1
        self.match_lengths = np.zeros(state_count, np.int32)
        self.match_lengths[self.pattern_states] = lengths
        self._failure = np.full(state_count, ROOT, np.int32)
        self._shorter_match = np.full(state_count, ROOT, np.int32)
        level_starts = 1 + lengths_to_offsets(
            np.array([len(edges) for edges in levels])
        )
        for level_start, edges in zip(level_starts[1:], levels[1:], strict=False):
            parents, last_symbols = np.divmod(edges, max(1, len(self._alphabet)))
            failure_states = self._step(self._failure[parents], last_symbols)
            level = slice(level_start, level_start + len(edges))
            self._failure[level] = failure_states
            self._shorter_match[level] = self._longest_match(failure_states)

    def find(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last word index and state. Matches never cross the text boundaries in ``offsets``."""
        is_text_start = np.zeros(len(words) + 1, bool)
        is_text_start[offsets] = True
        symbols = self._alphabet.get_indexer(words)

        # A state depends only on the last ``_depth`` words, so each chunk's scan starts ``_depth - 1`` words early.
        chunk_starts = np.arange(0, len(words), _CHUNK_WORDS)
        chunk_states = np.full(len(chunk_starts), ROOT)
        states = np.empty(len(words), np.int64)
        for step in range(1 - self._depth, _CHUNK_WORDS):
            in_bounds = slice(*chunk_starts.searchsorted([-step, len(words) - step]))
            positions = chunk_starts[in_bounds] + step
            chunk_states[in_bounds] = self._step(
                np.where(is_text_start[positions], ROOT, chunk_states[in_bounds]),
                symbols[positions],
            )
            if step >= 0:
                states[positions] = chunk_states[in_bounds]

        match_ends, match_states = [], []
        ends = np.arange(len(words))
        states = self._longest_match(states)
        while not match_ends or len(ends):
            ends = ends[states != ROOT]
            states = states[states != ROOT]
            match_ends.append(ends)
            match_states.append(states)
            states = self._shorter_match[states]
        return np.concatenate(match_ends), np.concatenate(match_states)

    def _edge(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * len(self._alphabet) + symbols

    def _longest_match(self, states: np.ndarray) -> np.ndarray:
        return np.where(
            self.match_lengths[states] > 0, states, self._shorter_match[states]
        )

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links as needed. Unknown symbols reset to the root."""
        next_states = np.full(len(states), ROOT)
        pending_indices = np.flatnonzero(symbols >= 0)
        states = states[pending_indices]
        while len(pending_indices):
            next_states[pending_indices] = targets = (
                self._edges.get_indexer(self._edge(states, symbols[pending_indices]))
                + 1
            )
            needs_fallback = (targets == ROOT) & (states != ROOT)
            pending_indices = pending_indices[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states
