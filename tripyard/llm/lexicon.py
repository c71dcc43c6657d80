"""Fuzzy matching of words against a lexicon."""

from collections.abc import Iterable

STEM_MARK = "*"

_TRANSITION_CACHE_SIZE = 500_000

# A (trie node, minimum edit distance) pair for each node that is still reachable.
State = frozenset[tuple[int, int]]


def max_edit_distance(term: str) -> int:
    """Return the edit budget for a term. Short terms and stems get a smaller one to limit false positives."""
    effective_length = len(term) - 3 if term.endswith(STEM_MARK) else len(term)
    return 0 if effective_length < 5 else 1 if effective_length < 9 else 2


class Lexicon:
    """A trie of terms, intersected with the Levenshtein automata of all terms at once.

    A term ending in ``*`` is a stem and matches any suffix. Terms with a common prefix share states,
    and a branch is pruned as soon as it exceeds the edit budget of every term below it. The automaton
    is determinized lazily, so matching costs one lookup per character once the cache is warm.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._terms: dict[int, str] = {}
        for term in terms:
            self._add(term)
        self._start = self._reach([(0, 0)])
        self._moves: dict[tuple[State, str], State] = {}

    def match(self, word: str) -> tuple[int, str] | None:
        """Return ``(edits, term)`` for the closest term within its edit budget, or None. Ties break lexicographically."""
        state = self._start
        for char in word:
            cached_state = self._moves.get((state, char))
            state = self._move(state, char) if cached_state is None else cached_state
            if not state:
                return None
        candidates = (
            (edits, self._terms[node]) for node, edits in state if node in self._terms
        )
        return min(
            (
                (edits, term)
                for edits, term in candidates
                if edits <= max_edit_distance(term)
            ),
            default=None,
        )

    def _add(self, term: str) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budgets.append(0)
        self._terms[path[-1]] = term
        for node in path:
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))

    def _move(self, state: State, char: str) -> State:
        """Compute and cache the transition on ``char``: an insertion (free after a stem), a match or a substitution."""
        successors = []
        for node, edits in state:
            successors.append(
                (node, edits + (not self._terms.get(node, "").endswith(STEM_MARK)))
            )
            successors += [
                (child, edits + (char != expected))
                for expected, child in self._children[node].items()
            ]
        if len(self._moves) > _TRANSITION_CACHE_SIZE:
            self._moves.clear()
        return self._moves.setdefault((state, char), self._reach(successors))

    def _reach(self, stack: list[tuple[int, int]]) -> State:
        """Compute the epsilon closure by adding the nodes reachable through deleting characters from a term."""
        min_edits: dict[int, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                stack += [
                    (child, edits + (char != STEM_MARK))
                    for char, child in self._children[node].items()
                ]
        return frozenset(min_edits.items())
