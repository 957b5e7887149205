"""Cross-parse texts into the longest phrases found in a sample text (Ziv and Merhav, 1993).

The better the sample predicts a text, the longer the matches and the fewer the phrases.
"""

from collections.abc import Sequence

import numpy as np

from rankseat.llm.ragged import lengths_to_offsets, segment_ids, concat_ranges

# Phrases never cross a segment boundary, so the segments of a long text can be parsed in parallel.
# This adds at most one phrase per segment, regardless of the sample.
SEGMENT_BYTES = 1024


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the suffix automaton that recognises exactly the substrings of ``text`` from state 0.

    Returns its transitions as (state, byte, next state) rows. Uses the online construction of
    Blumer et al. (1985), which gives at most two states and three transitions per byte.
    """
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    transitions = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(transitions, np.int32).reshape(-1, 3)


class CrossParser:
    """Run several suffix automata over many texts at once, using one combined transition table.

    Each entry is twice the next state's row offset, plus one if the byte starts a new phrase. Each
    automaton has columns only for its own alphabet, and a dead state with no transitions that is
    both the initial state and the target for unknown bytes.
    """

    def __init__(self, automata: Sequence[np.ndarray]):
        self._columns = np.zeros((len(automata), 256), np.int32)
        self._dead = np.zeros((len(automata), 1), np.int32)
        tables, base_offset = [], 0
        for i, automaton in enumerate(automata):
            states, symbols, targets = automaton.T
            alphabet = np.unique(symbols)
            dead_state = targets.max(initial=0) + 1
            width = len(alphabet) + 1
            self._columns[i, alphabet] = np.arange(1, width)
            self._dead[i] = base_offset + dead_state * width
            columns = self._columns[i, symbols]
            entries = 2 * (base_offset + targets * width)

            restart_row = np.full(
                width, 2 * (base_offset + dead_state * width), np.int32
            )
            restart_row[columns[states == 0]] = entries[states == 0]
            tables.append(np.tile(restart_row + 1, dead_state + 1))
            tables[-1][states * width + columns] = entries
            base_offset += len(tables[-1])
        if base_offset >= 2**30:
            raise ValueError("The sample texts are too large for one table.")
        self._table = np.concatenate(tables)

    def phrase_counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text of a ragged array, with one column per automaton."""
        segments_per_text = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_ids = segment_ids(lengths_to_offsets(segments_per_text))
        starts = offsets[text_ids] + concat_ranges(0, segments_per_text) * SEGMENT_BYTES
        lengths = np.minimum(offsets[text_ids + 1] - starts, SEGMENT_BYTES)
        longest_first = np.argsort(-lengths)
        text_ids = text_ids[longest_first]
        starts = starts[longest_first]
        lengths = lengths[longest_first]

        row_offsets = np.repeat(self._dead, len(starts), axis=1)
        phrases_per_segment = np.zeros_like(row_offsets)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            columns = self._columns.take(data[step:].take(starts[:num_active]), axis=1)
            entries = self._table.take(row_offsets[:, :num_active] + columns)
            phrases_per_segment[:, :num_active] += entries & 1
            row_offsets = entries >> 1
        counts = np.zeros((len(segments_per_text), len(self._dead)), np.int64)
        np.add.at(counts, text_ids, phrases_per_segment.T)
        return counts
