"""The generalised suffix automaton, which recognises every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """An automaton in which each state represents substrings with the same end positions (endpos).

    Attributes:
        places: For each state, its end positions as (sequence index, token index) pairs.
        wholes: For each state, the indices of sequences that are suffixes of its longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.wholes: list[list[int]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            for position, (state, length) in enumerate(
                self.matching_statistics(sequence)
            ):
                self.places[state].append((sequence_id, position))
                if length == len(sequence):
                    self.wholes[state].append(sequence_id)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._lengths.__getitem__
        )
        for state in states_by_length:
            self.wholes[state] += self.wholes[self._links[state]]
        for state in reversed(states_by_length):
            self.places[self._links[state]] += self.places[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = ROOT
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self._lengths[last] + 1, ROOT, {})
        while last != -1 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last != -1:
            self._links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target if no such state exists.
        """
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state != -1 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1
