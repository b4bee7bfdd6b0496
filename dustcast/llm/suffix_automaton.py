"""A suffix automaton over words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of words of the passages added so far.

    States are numbers; ``longest`` is the length of a state's longest run, ``shorter`` the state
    of the longest suffix that occurs in other places too, ``following`` the next states by word.
    """

    def __init__(self) -> None:
        self.longest, self.shorter, self.following = [0], [-1], [{}]

    def _state(self, longest: int, shorter: int, following: dict) -> int:
        self.longest.append(longest)
        self.shorter.append(shorter)
        self.following.append(following)
        return len(self.longest) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for runs that end in ``word`` after ``state``, apart from longer ones."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, self.shorter[target], dict(self.following[target]))
        self.shorter[target] = copy
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = copy
            state = self.shorter[state]
        return copy

    def add(self, passage: Sequence[bytes]) -> None:
        last = 0
        for word in passage:
            if word in self.following[last]:
                last = self._split(last, word, self.following[last][word])
                continue
            new = self._state(self.longest[last] + 1, 0, {})
            state = last
            while state >= 0 and word not in self.following[state]:
                self.following[state][word] = new
                state = self.shorter[state]
            if state >= 0:
                self.shorter[new] = self._split(state, word, self.following[state][word])
            last = new

    def matching_lengths(self, passage: Sequence[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that occurs in a passage."""
        state = length = 0
        for word in passage:
            while state and word not in self.following[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.following[state]:
                state = self.following[state][word]
                length += 1
            yield length
