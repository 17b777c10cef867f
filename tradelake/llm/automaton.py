"""Fuzzy matching against all lexicon terms at once, using a Levenshtein automaton over a trie."""

from collections.abc import Sequence

# Limit the size of the state cache to bound memory usage.
_MAX_STATES = 200_000


class _AutomatonState:
    """A DFA state: the minimum edit distance to each reachable trie node, matching terms and cached transitions."""

    __slots__ = ("edits", "matches", "moves")

    def __init__(
        self, edits: tuple[tuple[int, int], ...], matches: tuple[tuple[int, int], ...]
    ):
        self.edits = edits
        self.matches = matches
        self.moves = {}


class LexiconAutomaton:
    """Matches words to terms within a per-term maximum edit distance (insertions, deletions and substitutions).

    Terms with a common prefix share states. The DFA is built lazily as words are matched. Once its transitions
    are cached, a word costs one lookup per character, and most words are rejected after a few characters.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self._children: list[dict[str, int]] = [{}]
        self._allowed = [max(max_edits, default=0)]
        self._ending: dict[int, tuple[int, int]] = {}
        for index, (term, edit_limit) in enumerate(zip(terms, max_edits, strict=True)):
            self._ending[self._insert(term, edit_limit)] = index, edit_limit
        self._forget_states()

    def matches(self, word: str) -> tuple[tuple[int, int], ...]:
        """Return the index and edit distance of each term that matches ``word``."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for character in word:
            state = state.moves.get(character) or self._move(state, character)
            if not state.edits:
                break
        return state.matches

    def _insert(self, term: str, edit_limit: int) -> int:
        node = 0
        for character in term:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
                self._allowed.append(0)
            node = self._children[node][character]
            self._allowed[node] = max(self._allowed[node], edit_limit)
        return node

    def _forget_states(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._start = self._state([(0, 0)])

    def _move(self, state: _AutomatonState, character: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.edits:
            children = self._children[node]
            if edits < self._allowed[node]:
                frontier.append((node, edits + 1))
                frontier.extend((child, edits + 1) for child in children.values())
            if character in children:
                frontier.append((children[character], edits))
        state.moves[character] = self._state(frontier)
        return state.moves[character]

    def _state(self, frontier: list[tuple[int, int]]) -> _AutomatonState:
        """Get or create the state for ``frontier`` and its epsilon closure (deletions of term characters)."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowed[node] + 1):
                min_edits[node] = edits
                if edits < self._allowed[node]:
                    frontier.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        key = tuple(sorted(min_edits.items()))
        if key not in self._states:
            candidates = (
                (*self._ending[node], edits)
                for node, edits in key
                if node in self._ending
            )
            self._states[key] = _AutomatonState(
                key,
                tuple(
                    (index, edits)
                    for index, edit_limit, edits in candidates
                    if edits <= edit_limit
                ),
            )
        return self._states[key]
