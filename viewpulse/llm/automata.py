"""Suffix automata over words: every run of words of some texts, in space that grows with them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises each run of words that occurs in one of the added texts (Blumer et al., 1985).

    A state stands for the runs that end at the same places; it keeps the length of
    the longest, the states that a further word leads to, and the state of the
    longest shorter run that also ends elsewhere.
    """

    def __init__(self):
        self.after: list[dict] = [{}]
        self.shorter = [-1]
        self.longest = [0]

    def _state(self, longest: int, shorter: int, after: dict) -> int:
        self.longest.append(longest)
        self.shorter.append(shorter)
        self.after.append(after)
        return len(self.after) - 1

    def _exact(self, state: int, word) -> int:
        """The state that ``word`` leads to, split off if it also stands for longer runs."""
        after, shorter = self.after, self.shorter
        found = after[state][word]
        if self.longest[found] == self.longest[state] + 1:
            return found
        split = self._state(self.longest[state] + 1, shorter[found], after[found].copy())
        shorter[found] = split
        while state >= 0 and after[state].get(word) == found:
            after[state][word] = split
            state = shorter[state]
        return split

    def add(self, words: Sequence) -> None:
        """Take in one text; no run reaches from one text into the next."""
        after, shorter = self.after, self.shorter
        last = 0
        for word in words:
            if word in after[last]:
                last = self._exact(last, word)
                continue
            new = self._state(self.longest[last] + 1, 0, {})
            while last >= 0 and word not in after[last]:
                after[last][word] = new
                last = shorter[last]
            if last >= 0:
                shorter[new] = self._exact(last, word)
            last = new

    def matches(self, words: Sequence) -> list[int]:
        """Matching statistics: for each word, the length of the longest known run that ends there."""
        after, shorter, longest = self.after, self.shorter, self.longest
        state = size = 0
        sizes = []
        for word in words:
            while word not in after[state]:
                state = shorter[state]
                if state < 0:
                    state, size = 0, -1
                    break
                size = longest[state]
            else:
                state = after[state][word]
            size += 1
            sizes.append(size)
        return sizes

    def spans(self, words: Sequence, least: int) -> Iterator[tuple[int, int]]:
        """The known runs of at least ``least`` words that no further word extends, as begin and end."""
        sizes = self.matches(words)
        for end, (size, following) in enumerate(zip(sizes, [*sizes[1:], 0]), 1):
            if size >= least and following <= size:
                yield end - size, end
