"""A generalized suffix automaton over the words of benchmark items.

The automaton accepts any contiguous word sequence from any item and has at most two states per
word. While scanning a text, it tracks the longest match ending at the current word, in amortized
constant time per word.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)


class SuffixAutomaton:
    """Matches item windows: n-grams of ``window_words`` words, or the whole item if shorter."""

    def __init__(
        self, items: Iterable[tuple[str, Sequence[bytes]]], window_words: int
    ) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items, window_words)

    def search(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the word spans of matching windows and the IDs of the items that contain them."""
        spans, windows = [], set()
        for end, window in self._occurrences(words):
            spans.append((end - window[1], end))
            windows.add(window)
        return spans, set().union(*(self._items_of[window] for window in windows))

    def _occurrences(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, tuple[int, int]]]:
        edges = self._edges
        link = self._link
        longest = self._longest
        windows_at = self._windows_at
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while (next_state := edges[state].get(word)) is None and state:
                state = link[state]
                match_length = longest[state]
            if next_state is not None:
                state, match_length = next_state, match_length + 1
                if windows_at[state]:
                    yield from (
                        (end, w) for w in windows_at[state] if w[1] <= match_length
                    )

    def _extend(self, prev_state: int, word: bytes) -> int:
        """Extend the item prefix at ``prev_state`` with ``word`` and return the resulting state."""
        if word in self._edges[prev_state]:
            return self._state_after(prev_state, word)
        state = self._add_state({}, 0, self._longest[prev_state] + 1)
        while prev_state >= 0 and word not in self._edges[prev_state]:
            self._edges[prev_state][word] = state
            prev_state = self._link[prev_state]
        if prev_state >= 0:
            self._link[state] = self._state_after(prev_state, word)
        return state

    def _state_after(self, source: int, word: bytes) -> int:
        """Return the state for ``source``'s longest sequence plus ``word``, cloning if needed."""
        target = self._edges[source][word]
        if self._longest[target] == self._longest[source] + 1:
            return target
        edges = dict(self._edges[target])
        clone = self._add_state(edges, self._link[target], self._longest[source] + 1)
        self._link[target] = clone
        while source >= 0 and self._edges[source].get(word) == target:
            self._edges[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, edges: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._edges.append(edges)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _mark_windows(
        self, items: list[tuple[str, Sequence[bytes]]], window_words: int
    ) -> None:
        """Key each window by (state, length) and index the windows that end at each state."""
        states_by_length = sorted(
            range(1, len(self._link)), key=self._longest.__getitem__
        )
        window_state = list(range(len(self._link)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= window_words:
                window_state[state] = window_state[self._link[state]]

        self._items_of: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item_id, words in items:
            length, state = min(window_words, len(words)), 0
            for end, word in enumerate(words, start=1):
                state = self._edges[state][word]
                if end >= length:
                    self._items_of[window_state[state], length].add(item_id)

        self._windows_at: list[tuple[tuple[int, int], ...]] = [()] * len(self._link)
        for window in self._items_of:
            self._windows_at[window[0]] += (window,)
        for state in states_by_length:
            self._windows_at[state] += self._windows_at[self._link[state]]
