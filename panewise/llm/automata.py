"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns are parsed with Python's own regex parser. Literals, character classes, groups,
alternation and repetition are supported, as is a leading ``(?i)`` for ASCII letters. Anchors,
lookarounds and backreferences cannot be expressed by this automaton and are rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts.
SEPARATOR = 0xFF
MAX_STATES = 50_000
# A scan splits its input into lanes of this length and vectorises across them, unless few remain.
_LANE_BYTES, _FEW_LANES = 256, 16


@dataclass(frozen=True)
class Automaton:
    """A DFA stored as a transition table, with 0 as the start state.

    ``steps[state, classes[byte]]`` is the next state, and bit ``i`` of ``accepts[state]`` is set
    if the state accepts pattern ``i``.
    """

    classes: np.ndarray
    steps: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> np.ndarray:
        """Return the bitmask of patterns accepted after reading each byte.

        Every lane first runs speculatively from the start state. Lanes with a different actual
        entry state are rerun only until they converge with their previous states, which usually
        takes a few bytes.
        """
        lanes = np.full(
            (-(-len(data) // _LANE_BYTES), _LANE_BYTES), SEPARATOR, np.uint8
        )
        lanes.reshape(-1)[: len(data)] = data
        symbols = self.classes.take(np.ascontiguousarray(lanes.T))
        transitions = self.steps.ravel()
        n_classes = self.steps.shape[1]
        trace = np.empty(symbols.shape, np.int32)
        entry_states = np.zeros(len(lanes), np.int32)
        state = entry_states
        for position, symbol in enumerate(symbols):
            state = transitions.take(
                state * n_classes + symbol, out=trace[position], mode="clip"
            )
        while (
            stale_lanes := 1 + np.flatnonzero(entry_states[1:] != trace[-1, :-1])
        ).size:
            state = entry_states[stale_lanes] = trace[-1, stale_lanes - 1]
            if stale_lanes.size < _FEW_LANES:
                for lane in stale_lanes.tolist():
                    trace[:, lane] = self._walk(
                        entry_states.item(lane), symbols[:, lane].tolist()
                    )
                continue
            for position, symbol in enumerate(symbols):
                state = transitions[state * n_classes + symbol[stale_lanes]]
                diverged = state != trace[position, stale_lanes]
                trace[position, stale_lanes] = state
                stale_lanes = stale_lanes[diverged]
                state = state[diverged]
                if not stale_lanes.size:
                    break
        return self.accepts.take(trace).T.ravel()[: len(data)]

    def _walk(self, state: int, symbols: list[int]) -> list[int]:
        return [state := self.steps.item(state, symbol) for symbol in symbols]

    def longest_match(self, data: bytes, start: int = 0) -> int:
        """Return the end offset of the longest match beginning at ``start``, or -1 if none."""
        dead_state = self.steps[0, self.classes[SEPARATOR]]
        state = 0
        end = -1
        for position in range(start, len(data)):
            state = self.steps[state, self.classes[data[position]]]
            if state == dead_state:
                break
            if self.accepts[state]:
                end = position + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that matches ``pattern``, anchored at the start of the input."""
    nfa = _NFA()
    nfa.add_pattern(pattern, backwards=False)
    return _minimise(nfa.determinise())


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans a text in reverse and accepts wherever a pattern's match starts."""
    if len(patterns) > 64:
        raise ValueError("one automaton holds at most 64 patterns")
    nfa = _NFA()
    nfa.moves.append((0, [True] * 256, 0))
    for pattern in patterns:
        nfa.add_pattern(pattern, backwards=True)
    return _minimise(nfa.determinise())


class _NFA:
    """A nondeterministic finite automaton, built incrementally by Thompson's construction."""

    def __init__(self) -> None:
        # Each transition is (source state, mask of matching bytes, target state).
        self.moves: list[tuple[int, list[bool], int]] = []
        self.free_moves: list[list[int]] = [[]]
        self.finals: list[int] = []

    def add_pattern(self, pattern: str, backwards: bool) -> None:
        parsed = _parser.parse(pattern.encode())
        if parsed.getwidth()[0] == 0:
            raise ValueError(f"{pattern!r} matches the empty text")
        self.finals.append(self._sequence(parsed, self._state(0), backwards))

    def determinise(self) -> Automaton:
        """Convert to a DFA by subset construction over byte equivalence classes."""
        sources, byte_masks, targets = zip(*self.moves)
        class_masks, classes = np.unique(
            np.transpose(byte_masks), axis=0, return_inverse=True
        )
        # A subset is identified by its outgoing transitions and the patterns it accepts.
        key_states = [*sources, *self.finals]
        closures = np.float32(
            [np.isin(key_states, self._closure(target)) for target in targets]
        )
        subsets = [np.isin(key_states, self._closure(0)).tobytes()]
        state_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            enabled = np.frombuffer(subset, bool, len(sources))
            for target in map(bytes, class_masks[:, enabled] @ closures[enabled] > 0):
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
                transitions.append(state_ids[target])
            if len(subsets) > MAX_STATES:
                raise ValueError(f"the patterns need more than {MAX_STATES} states")
        accepts = [
            sum(bit << i for i, bit in enumerate(s[len(sources) :])) for s in subsets
        ]
        return Automaton(
            classes.astype(np.uint8),
            np.array(transitions, np.int32).reshape(len(subsets), -1),
            np.array(accepts, np.min_scalar_type(2 ** len(self.finals) - 1)),
        )

    def _state(self, *sources: int) -> int:
        """Add a state with an epsilon transition from each of ``sources`` and return its id."""
        self.free_moves.append([])
        for source in sources:
            self.free_moves[source].append(len(self.free_moves) - 1)
        return len(self.free_moves) - 1

    def _sequence(
        self, subpattern: _parser.SubPattern, state: int, backwards: bool
    ) -> int:
        for opcode, args in reversed(subpattern.data) if backwards else subpattern.data:
            if opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(subpattern.state, [(opcode, args)])
                )
                byte_mask = [
                    b != SEPARATOR and bool(byte_regex.match(bytes([b])))
                    for b in range(256)
                ]
                source, state = state, self._state()
                self.moves.append((source, byte_mask, state))
            elif opcode is _parser.BRANCH:
                end_states = [
                    self._sequence(branch, self._state(state), backwards)
                    for branch in args[1]
                ]
                state = self._state(*end_states)
            elif opcode is _parser.SUBPATTERN and not (args[1] or args[2]):
                state = self._sequence(args[3], state, backwards)
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(*args, state, backwards)
            else:
                raise ValueError(f"an automaton cannot express {opcode}")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        state: int,
        backwards: bool,
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(body, state, backwards)
        if max_count == _parser.MAXREPEAT:
            loop_state = self._state(state)
            self.free_moves[
                self._sequence(body, self._state(loop_state), backwards)
            ].append(loop_state)
            return self._state(loop_state)
        for _ in range(max_count - min_count):
            state = self._state(
                state, self._sequence(body, self._state(state), backwards)
            )
        return state

    def _closure(self, start: int) -> list[int]:
        visited, stack = set(), [start]
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return list(visited)


def _minimise(automaton: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""
    signature = automaton.accepts[:, None]
    n_blocks = 0
    while True:
        _, first_states, block_ids = np.unique(
            signature, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == n_blocks:
            break
        signature = np.column_stack([block_ids, block_ids[automaton.steps]])
        n_blocks = len(first_states)
    # Blocks are numbered in the order of their first states, so the start state stays 0.
    representatives = np.sort(first_states)
    new_ids = np.searchsorted(representatives, first_states)[block_ids].astype(np.int32)
    return Automaton(
        automaton.classes,
        new_ids[automaton.steps[representatives]],
        automaton.accepts[representatives],
    )
