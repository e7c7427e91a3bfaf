"""Probabilistic automata that model credential formats, and their inference from examples.

The examples form a prefix tree with counts. States are visited breadth-first, and each is merged
into an earlier one if a Hoeffding test cannot distinguish their suffix distributions (Carrasco and
Oncina, "Learning stochastic regular grammars by means of a state merging method", 1994). Only
states of equal depth are merged, because length is a defining feature of a format (Ron, Singer and
Tishby, "On the learnability and usage of acyclic probabilistic finite automata", 1998).
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from math import log, sqrt

import numpy as np

from repeatscan.llm import ragged

# Characters that formats tend to use together. Two more classes cover other bytes and string end.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "+/",
    "-",
    "_",
    "=",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_OTHER, _END = len(_ALPHABET), len(_ALPHABET) + 1
NUM_SYMBOLS = _END + 1
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) % (_OTHER + 1) for byte in range(256))
_CLASS_SIZES = np.array([*map(len, _CHAR_CLASSES), 1, 1])
_SYMBOL_TO_CLASS = ragged.lengths_to_row_ids(_CLASS_SIZES)


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton with start state 0. Both arrays are indexed by state and symbol.

    Attributes:
        moves: The transition table, giving the next state.
        bits: The log2 probability of the symbol.
    """

    moves: np.ndarray
    bits: np.ndarray

    def log_likelihoods(self, strings: EncodedStrings) -> np.ndarray:
        """Return the log2 probability of each string, vectorized across the batch."""
        totals = np.zeros(len(strings.lengths))
        active_rows = np.arange(len(totals))
        states = np.zeros_like(active_rows)
        positions = strings.offsets[:-1]
        while len(active_rows):
            symbols = strings.symbols[positions]
            log_probs = self.bits[states, symbols]
            totals[active_rows] += log_probs
            is_active = (symbols != _END) & (log_probs > -np.inf)
            active_rows = active_rows[is_active]
            positions = positions[is_active] + 1
            states = self.moves[states[is_active], symbols[is_active]]
        return totals


class EncodedStrings:
    """Byte strings encoded as one ragged array of symbols, each terminated by the end symbol."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        self.offsets = ragged.lengths_to_offsets(self.lengths)
        joined = bytearray(b"\0").join([*strings, b""]).translate(_BYTE_TO_SYMBOL)
        self.symbols = np.frombuffer(joined, np.uint8)
        self.symbols[self.offsets[1:] - 1] = _END

    def log_likelihoods_at_random(self) -> np.ndarray:
        """Return each string's log2 likelihood under a uniform model over its character classes."""
        used_classes = np.zeros((len(self.lengths), len(_CLASS_SIZES)), bool)
        used_classes[
            ragged.lengths_to_row_ids(self.lengths), _SYMBOL_TO_CLASS[self.symbols]
        ] = True
        return -self.lengths * np.log2(used_classes @ _CLASS_SIZES)

    def pairs(self) -> np.ndarray:
        """Encode each symbol bigram as one integer. The end symbol also marks a string's start."""
        return np.roll(self.symbols, 1).astype(np.int64) * NUM_SYMBOLS + self.symbols


@dataclass(eq=False)
class _State:
    """An automaton state, with the examples that reach it and their next-symbol counts."""

    examples: list[bytes] = field(default_factory=list)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(NUM_SYMBOLS))
    moves: dict[int, int] = field(default_factory=dict)

    def absorb(self, examples: list[bytes], depth: int) -> None:
        self.examples += examples
        self.counts += _count_next_symbols(examples, depth)


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Infer an automaton from one or more examples, which may span several formats.

    The prefix tree is built one level at a time, so merging two states also merges their subtrees.
    A string longer than every example has probability 0.

    Args:
        significance: The test's significance level. Lower values merge and generalize more.
    """
    root = _State()
    root.absorb(
        [
            example.translate(_BYTE_TO_SYMBOL) + bytes([_END])
            for example in sorted(examples)
        ],
        0,
    )
    states, level, depth = [root], [root], 0
    while level:
        branches: dict[tuple[_State, int], list[bytes]] = {}
        for state in level:
            for example in state.examples:
                if example[depth] != _END:
                    branches.setdefault((state, example[depth]), []).append(example)
        level, depth = [], depth + 1
        level_lookaheads: list[np.ndarray] = []
        for (parent, symbol), branch_examples in sorted(
            branches.items(), key=lambda b: -len(b[1])
        ):
            lookahead = _count_lookahead_events(branch_examples, depth)
            index = _find_closest_state(lookahead, level_lookaheads, significance)
            if index == len(level):
                level.append(_State())
                level_lookaheads.append(np.zeros_like(lookahead))
            level[index].absorb(branch_examples, depth)
            level_lookaheads[index] += lookahead
            parent.moves[symbol] = len(states) + index
        states += level
    return _build_smoothed_automaton(states)


# Suffixes are compared by the classes of their first _LOOKAHEAD symbols and by their capped length.
_LOOKAHEAD = 4
_MAX_END_DISTANCE = 64


def _count_next_symbols(examples: list[bytes], depth: int) -> np.ndarray:
    symbols = [example[depth] if depth < len(example) else _END for example in examples]
    return np.bincount(symbols, minlength=NUM_SYMBOLS)


def _count_lookahead_events(examples: list[bytes], depth: int) -> np.ndarray:
    """Count next symbols, upcoming classes and suffix lengths. Index 0 is the example count."""
    symbol_counts = [
        _count_next_symbols(examples, depth + step) for step in range(_LOOKAHEAD)
    ]
    class_counts = [np.bincount(_SYMBOL_TO_CLASS, counts) for counts in symbol_counts]
    suffix_lengths = [
        min(len(example) - depth, _MAX_END_DISTANCE) for example in examples
    ]
    length_counts = np.bincount(suffix_lengths, minlength=_MAX_END_DISTANCE + 1)
    return np.concatenate(
        [[len(examples)], symbol_counts[0], *class_counts, length_counts]
    )


def _find_closest_state(
    lookahead: np.ndarray, candidates: list[np.ndarray], significance: float
) -> int:
    """Return the index of the closest compatible state, or ``len(candidates)`` if there is none."""
    best_index, min_distance = len(candidates), np.inf
    for index, candidate in enumerate(candidates):
        diffs = np.abs(lookahead / lookahead[0] - candidate / candidate[0])
        bound = sqrt(log(2 / significance) / 2) * (
            lookahead[0] ** -0.5 + candidate[0] ** -0.5
        )
        if diffs.max() <= bound and diffs @ diffs < min_distance:
            best_index, min_distance = index, diffs @ diffs
    return best_index


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Convert counts to probabilities, reserving probability mass for unseen symbols.

    The reserved mass grows with a state's number of distinct symbols (Witten-Bell smoothing), so a
    fixed prefix stays fixed while a random position generalizes. It is distributed over the classes
    that the format uses. An unseen symbol takes the transition of its class's most frequent symbol.
    """
    counts = np.array([state.counts for state in states])
    class_counts = np.array([np.bincount(_SYMBOL_TO_CLASS, row) for row in counts])
    class_prior = class_counts.sum(axis=0) / class_counts.sum() + 1e-4
    class_prior[_SYMBOL_TO_CLASS[_END]] = 1e-4
    smoothed = class_counts + 2 * class_prior
    backoff = (smoothed / smoothed.sum(axis=1, keepdims=True) / _CLASS_SIZES)[
        :, _SYMBOL_TO_CLASS
    ]
    n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    log_probs = np.log2(
        (counts + n_distinct * backoff)
        / (counts.sum(axis=1, keepdims=True) + n_distinct)
    )

    transitions = np.zeros(counts.shape, np.int32)
    for index, state in enumerate(states):
        if not state.moves:
            log_probs[index, :_END] = -np.inf
            continue
        symbols_by_count = sorted(state.moves, key=lambda symbol: state.counts[symbol])
        transitions[index] = state.moves[symbols_by_count[-1]]
        for symbol in symbols_by_count:
            transitions[index, _SYMBOL_TO_CLASS == _SYMBOL_TO_CLASS[symbol]] = (
                state.moves[symbol]
            )
        transitions[index, list(state.moves)] = list(state.moves.values())
    return Automaton(transitions, log_probs.astype(np.float32))
