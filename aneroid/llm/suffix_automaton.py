"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built from ``sequences`` (Blumer et al., 1985).

    Each state represents the substrings that share the same end positions. ``endings[state]`` lists
    those positions as (sequence index, exclusive end offset). ``wholes[state]`` lists the complete
    sequences that are a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        terminal_seq_ids: list[list[int]] = [[] for _ in self._moves]
        for seq_id, sequence in enumerate(sequences):
            state = ROOT
            for end, token in enumerate(sequence, start=1):
                state = self._moves[state][token]
                for suffix in self._suffixes(state):
                    self.endings[suffix].append((seq_id, end))
            terminal_seq_ids[state].append(seq_id)
        self.wholes = [
            [
                seq_id
                for suffix in self._suffixes(state)
                for seq_id in terminal_seq_ids[suffix]
            ]
            for state in range(len(self._moves))
        ]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _suffixes(self, state: int) -> Iterator[int]:
        while state != ROOT:
            yield state
            state = self._link[state]

    def _new_state(self, max_length: int, suffix_link: int, transitions: dict) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _direct_successor(self, state: int, token: Hashable) -> int:
        """Follow ``token``, cloning the target unless its max length is ``state``'s plus one."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        max_length = self._longest[state] + 1
        clone = self._new_state(
            max_length, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= ROOT and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self._moves[state]:
            return self._direct_successor(state, token)
        new_state = self._new_state(self._longest[state] + 1, ROOT, {})
        while state >= ROOT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= ROOT:
            self._link[new_state] = self._direct_successor(state, token)
        return new_state
