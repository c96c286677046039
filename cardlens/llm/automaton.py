"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's regex parser. Literals, character classes, groups, alternation,
greedy quantifiers and ``(?i:...)`` are supported, all with ASCII semantics.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# Sentinel outside the byte range that separates documents and resets the DFA to its start state.
RESTART = 256
_LANE_SYMBOLS = 512
_ALL_BYTES = frozenset(range(256))
_CLASS_ESCAPES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``table[state][byte]`` is the next state and ``accepts[state]`` the matched patterns.

    The start state is 0. ``dead`` is the non-accepting sink state, if there is one.
    """

    table: list[list[int]]
    accepts: list[tuple[int, ...]]
    dead: int | None

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none matches."""
        state, end = 0, start
        for pos in range(start, len(data)):
            state = self.table[state][data[pos]]
            if state == self.dead:
                break
            if self.accepts[state]:
                end = pos + 1
        return end

    def states_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input symbol.

        The input is split into vectorized lanes, each run speculatively from state 0. Each lane is
        then replayed from its actual start state until the states converge, usually in a few bytes.
        """
        transitions = np.pad(np.array(self.table, np.int32), [(0, 0), (0, 1)])
        lanes = np.pad(symbols, (0, -len(symbols) % _LANE_SYMBOLS)).reshape(
            -1, _LANE_SYMBOLS
        )
        lane_states = np.zeros((_LANE_SYMBOLS + 1, len(lanes)), np.int32)
        for i, column in enumerate(np.ascontiguousarray(lanes.T)):
            lane_states[i + 1] = transitions.take(
                lane_states[i] * transitions.shape[1] + column
            )
        states = lane_states[1:].T.flatten()[: len(symbols)]
        for start in range(_LANE_SYMBOLS, len(symbols), _LANE_SYMBOLS):
            for pos in range(start, len(symbols)):
                actual_state = transitions[states[pos - 1], symbols[pos]]
                if states[pos] == actual_state:
                    break
                states[pos] = actual_state
        return states


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the strings that fully match the pattern."""
    nfa = _NFA(backwards=False)
    return _minimize(*_determinize(nfa, [nfa.add_pattern(pattern)]))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts a pattern at each match start."""
    nfa = _NFA(backwards=True)
    nfa.steps[0].append((_ALL_BYTES, 0))
    return _minimize(
        *_determinize(nfa, [nfa.add_pattern(pattern) for pattern in patterns])
    )


class _NFA:
    """A nondeterministic finite automaton built by Thompson's construction, starting at node 0."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.free_steps: list[list[int]] = [[]]

    def add_pattern(self, pattern: str) -> int:
        """Add a pattern at the start node and return its accepting node."""
        parsed = syntax.parse(pattern.encode())
        return self._add_sequence(parsed, self._node_after(0), parsed.state.flags)

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of the given nodes."""
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.free_steps[node]
        return frozenset(visited)

    def _node_after(self, *predecessors: int) -> int:
        new_node = len(self.free_steps)
        self.free_steps.append([])
        for node in predecessors:
            self.free_steps[node].append(new_node)
        return new_node

    def _add_sequence(self, items: Sequence, node: int, flags: int) -> int:
        for opcode, value in reversed(items) if self.backwards else items:
            if opcode is syntax.SUBPATTERN:
                _, set_flags, cleared_flags, subpattern = value
                node = self._add_sequence(
                    subpattern, node, (flags | set_flags) & ~cleared_flags
                )
            elif opcode is syntax.BRANCH:
                node = self._node_after(
                    *[self._add_sequence(alt, node, flags) for alt in value[1]]
                )
            elif opcode is syntax.MAX_REPEAT:
                node = self._add_repeat(*value, node, flags)
            else:
                target = self._node_after()
                self.steps[node].append((_byte_set(opcode, value, flags), target))
                node = target
        return node

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Sequence,
        node: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            node = self._add_sequence(subpattern, node, flags)
        if max_count is syntax.MAXREPEAT:
            loop_node = self._node_after(node)
            self.free_steps[self._add_sequence(subpattern, loop_node, flags)].append(
                loop_node
            )
            return self._node_after(loop_node)
        for _ in range(max_count - min_count):
            node = self._node_after(node, self._add_sequence(subpattern, node, flags))
        return node


def _byte_set(opcode: int, value, flags: int) -> frozenset[int]:
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *[_byte_set(*item, flags) for item in value[negated:]]
        )
        return _ALL_BYTES - members if negated else members
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _byte_set(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CLASS_ESCAPES[value], bytes(range(256)))))
    if opcode is syntax.LITERAL:
        return _byte_set(syntax.RANGE, (value, value), flags)
    if opcode is syntax.RANGE:
        chars = bytes(range(value[0], value[1] + 1))
        return frozenset(chars + chars.swapcase() if flags & re.IGNORECASE else chars)
    raise ValueError(f"a finite automaton over bytes does not support {opcode}")


def _determinize(
    nfa: _NFA, accept_nodes: list[int]
) -> tuple[list[list[int]], list[tuple], list[int]]:
    """Convert the NFA to a DFA by subset construction.

    Return the transitions by byte class, the patterns each state accepts and each byte's class.
    """
    labels = list({label for edges in nfa.steps.values() for label, _ in edges})
    byte_classes = _factorize(
        tuple(byte in label for label in labels) for byte in range(256)
    )
    sample_bytes = [
        byte_classes.index(class_id) for class_id in range(max(byte_classes) + 1)
    ]

    states, transitions = [nfa.closure([0])], []
    state_ids = {states[0]: 0}
    for state in states:
        edges = [edge for node in state for edge in nfa.steps[node]]
        targets = [
            nfa.closure(dst for label, dst in edges if byte in label)
            for byte in sample_bytes
        ]
        for target in targets:
            if state_ids.setdefault(target, len(states)) == len(states):
                states.append(target)
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        tuple(i for i, node in enumerate(accept_nodes) if node in state)
        for state in states
    ]
    return transitions, accepts, byte_classes


def _minimize(
    transitions: list[list[int]], accepts: list[tuple], byte_classes: list[int]
) -> Automaton:
    """Minimize the DFA with Moore's algorithm, refining blocks of states until they are stable."""
    blocks, refined = [], _factorize(accepts)
    while refined != blocks:
        blocks = refined
        refined = _factorize(
            (block, *[blocks[dst] for dst in row])
            for block, row in zip(blocks, transitions)
        )
    representatives = list(
        {block: state for state, block in enumerate(blocks)}.values()
    )
    table = [
        [blocks[transitions[state][class_id]] for class_id in byte_classes]
        for state in representatives
    ]
    block_accepts = [accepts[state] for state in representatives]
    dead_states = (
        i for i, row in enumerate(table) if set(row) == {i} and not block_accepts[i]
    )
    return Automaton(table, block_accepts, next(dead_states, None))


def _factorize(values: Iterable) -> list[int]:
    """Encode values as integers, assigning one code per distinct value in order of appearance."""
    codes: dict = {}
    return [codes.setdefault(value, len(codes)) for value in values]
