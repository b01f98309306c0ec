"""Word-level suffix automaton for a small set of passages (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Stores each state's transitions, its suffix link, the length of its longest string, and the
    length of that string's longest suffix that occurs at least twice in the passages.
    """

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    repeated: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[Sequence[bytes], int]]) -> "SuffixAutomaton":
        """Build an automaton in linear time from (words, occurrence count) pairs."""
        automaton = cls([{}], [-1], [0], [])
        last_state, repeated_states = 0, {0}
        for passage_index, (words, copies) in enumerate(passages):
            first_state = len(automaton.edges)
            # The passage index acts as a unique separator, so matches cannot span passages.
            for symbol in (*words, passage_index):
                last_state = automaton._extend(last_state, symbol)
            if copies > 1:
                repeated_states.update(range(first_state, len(automaton.edges)))
        # A state has multiple end positions if and only if it is the target of a suffix link.
        repeated_states.update(automaton.links)
        automaton.repeated.extend(
            automaton.lengths[state if state in repeated_states else link]
            for state, link in enumerate(automaton.links)
        )
        return automaton

    def _extend(self, state: int, symbol: Hashable) -> int:
        edges, links, lengths, _ = self
        new_state = len(edges)
        edges.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = links[new_state] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[new_state] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]
        return new_state

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that occurs at least twice."""
        edges, links, lengths, repeated = self
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield min(match_length, repeated[state])
