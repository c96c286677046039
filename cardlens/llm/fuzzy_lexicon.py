"""Fuzzy lexicon lookup by edit distance."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

_MAX_CACHED_STATES = 100_000


@dataclass(eq=False)
class _Node:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    reach: int = 0


@dataclass(eq=False)
class _State:
    """A DFA state: the minimum edit distance to each trie node reachable from the input prefix."""

    edits: dict[_Node, int]
    match: tuple[int, str] | None
    moves: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """The intersection of the Levenshtein automaton with a trie of terms.

    The product automaton is determinized lazily, so most characters cost a single lookup. Matching
    stops early once no term can match within its allowed edit distance.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed_edits = allowed_edits
        self._root = _Node()
        for term, edits in allowed_edits.items():
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = term
            for node in path:
                node.reach = max(node.reach, edits)
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edit distance, term)`` for the closest term within its edit limit, or None.

        Ties resolve to the first term in sort order.
        """
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._add_move(state, char)
            if not state.edits:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _add_move(self, state: _State, char: str) -> _State:
        insertions = [(node, edits + 1) for node, edits in state.edits.items()]
        matches_or_substitutions = [
            (child, edits + (expected != char))
            for node, edits in state.edits.items()
            for expected, child in node.children.items()
        ]
        state.moves[char] = self._state(insertions + matches_or_substitutions)
        return state.moves[char]

    def _state(self, positions: Iterable[tuple[_Node, int]]) -> _State:
        """Get or create the state for ``positions`` and all positions reachable by deletions."""
        min_edits: dict[_Node, int] = {}
        pending = list(positions)
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, node.reach + 1):
                min_edits[node] = edits
                if edits < node.reach:
                    pending += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = [
                (edits, node.term)
                for node, edits in min_edits.items()
                if node.term is not None and edits <= self._allowed_edits[node.term]
            ]
            self._states[key] = _State(min_edits, min(candidates, default=None))
        return self._states[key]
