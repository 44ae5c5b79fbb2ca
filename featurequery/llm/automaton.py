"""A suffix automaton over the words of one reference shard (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the passages and tracks the lowest ``doc_id`` containing each.

    An empty word acts as a separator within a passage. Matches never cross it.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._holder = [0]
        state, interned = 0, {}
        # Insert in doc_id order, so the document that creates a state has the lowest ID of any containing its strings.
        for doc_id, words in sorted(passages):
            for word in [*words, b""]:
                state = self._extend(
                    state, interned.setdefault(word, word) or None, doc_id
                )

    def matching_statistics(
        self, words: Iterable[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with IDs below ``before_doc_id``."""
        transitions = self._moves
        link = self._link
        length = self._length
        min_doc_id = self._holder
        state = match_length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and min_doc_id[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            yield match_length

    def maximal_spans(
        self, words: Iterable[bytes], before_doc_id: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each left- and right-maximal match of at least ``min_length`` words."""
        prev_length = 0
        for end, match_length in enumerate(
            [*self.matching_statistics(words, before_doc_id), 0]
        ):
            if match_length <= prev_length >= min_length:
                yield end - prev_length, end
            prev_length = match_length

    def _extend(self, last: int, symbol: Hashable, doc_id: int) -> int:
        transitions = self._moves
        link = self._link
        length = self._length
        new_state = self._add({}, 0, length[last] + 1, doc_id)
        state = last
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = link[state]
        if state < 0:
            return new_state
        target = link[new_state] = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = self._add(
                transitions[target].copy(),
                link[target],
                length[state] + 1,
                self._holder[target],
            )
            link[target] = link[new_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
        return new_state

    def _add(
        self, transitions: dict[Hashable, int], link: int, length: int, min_doc_id: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        self._holder.append(min_doc_id)
        return len(self._moves) - 1
