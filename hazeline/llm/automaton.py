"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts with one state that loops on every byte, and applies each merge of ``left`` and
``right`` in priority order:

* wherever a ``left`` transition is followed by a ``right`` one, the merged token bypasses both;
* the ``left`` transitions are redirected to a copy of their target with no ``right`` transition.

All transitions on a token lead to the same state, and a state accepts most tokens. The tables
therefore store one target per token and, per state, the ranges of tokens it rejects (its gaps).

Every prefix of a word has exactly one accepted path, so a word is encoded in one pass over its
bytes: of the labels that end at a byte, only one has a transition from the state where it starts.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

START_STATE = 0
_NONE = -1
# Below this many words, vectorized operations are slower than a plain loop.
_SMALL_BATCH_WORDS = 16


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


class LabelMatcher(NamedTuple):
    """An Aho-Corasick matcher over token labels that consumes one nibble per table lookup."""

    row_by_high_half: np.ndarray
    node_by_low_half: np.ndarray
    # The longest label that ends at each node, and each token's longest proper suffix.
    longest: np.ndarray
    shorter: np.ndarray

    def advance(
        self, node: np.ndarray | int, byte: np.ndarray | int
    ) -> np.ndarray | int:
        row = self.row_by_high_half[node << 4 | byte >> 4]
        return self.node_by_low_half[row << 4 | byte & 15]


class Automaton(NamedTuple):
    """DFA transition tables. `targets`, `places` and `lengths` are indexed by token.

    `gaps` holds sorted range boundaries. State s has no transition on a token if an odd number of
    them are at or below ``s * len(places) + places[token]``.
    """

    targets: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    gaps: np.ndarray
    matcher: LabelMatcher

    def lacks(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        transitions = states * len(self.places) + self.places[tokens]
        return np.searchsorted(self.gaps, transitions, side="right") & 1 == 1

    def encode(
        self, utf8: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets`, returning token ids and per-word offsets."""
        last_tokens = self._last_tokens(utf8, offsets)
        is_token_end = np.zeros(len(utf8), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while (unfinished := ends >= starts).any():
            starts = starts[unfinished]
            ends = ends[unfinished]
            is_token_end[ends] = True
            ends -= self.lengths[last_tokens[ends]]
        return last_tokens[is_token_end], np.searchsorted(
            np.flatnonzero(is_token_end), offsets
        )

    def _last_tokens(self, utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the last token in the encoding of the word prefix ending there."""
        last = np.zeros(len(utf8), np.intp)
        starts, stops, nodes, pos = (
            offsets[:-1],
            offsets[1:],
            np.zeros(len(offsets) - 1, np.intp),
            0,
        )
        while len(active := np.flatnonzero(starts + pos < stops)) > _SMALL_BATCH_WORDS:
            starts, stops = starts[active], stops[active]
            ends = starts + pos
            nodes = self.matcher.advance(nodes[active], utf8[ends])
            last[ends] = tokens = self.matcher.longest[nodes]
            while len(ends):
                lengths = self.lengths[tokens]
                states = np.where(
                    lengths > pos, START_STATE, self.targets[last[ends - lengths]]
                )
                rejected = np.flatnonzero(self.lacks(states, tokens))
                ends = ends[rejected]
                tokens = self.matcher.shorter[tokens[rejected]]
                last[ends] = tokens
            pos += 1
        for start, stop, node in zip(
            *(arr[active].tolist() for arr in (starts, stops, nodes))
        ):
            self._finish_word(utf8[start:stop].data, last[start:stop].data, pos, node)
        return last

    def _finish_word(
        self, word: memoryview, last: memoryview, start_pos: int, node: int
    ) -> None:
        """Run the scalar equivalent of `_last_tokens` on the rest of one long word."""
        targets, places, lengths, gaps = (table.data for table in self[:4])
        matcher = LabelMatcher(*(table.data for table in self.matcher))
        for pos in range(start_pos, len(word)):
            node = matcher.advance(node, word[pos])
            token = matcher.longest[node]
            while lengths[token] <= pos:
                state = targets[last[pos - lengths[token]]]
                if bisect_right(gaps, state * len(places) + places[token]) % 2 == 0:
                    break
                token = matcher.shorter[token]
            last[pos] = token


def compile_merges(labels: Sequence[bytes], merges: Sequence[Merge]) -> Automaton:
    """Build the automaton. `labels` gives each token's bytes and must include all 256 single bytes.

    Each merge must create a new token from previously defined tokens, as BPE training does.
    """
    defined = {token for token, label in enumerate(labels) if len(label) == 1}
    if len({labels[token] for token in defined}) != 256:
        raise ValueError("the vocabulary lacks some single bytes")

    # A merged token inherits the transitions, and so the gaps, of its left token. Ordering each
    # token just before its descendants, latest first, keeps it contiguous with all future ones.
    subtree_sizes = [1] * len(labels)
    for merge in reversed(merges):
        subtree_sizes[merge.left] += subtree_sizes[merge.merged]
    places = [0] * len(labels)
    range_ends = [0] * len(labels)
    offset = 0
    for token in sorted(defined):
        places[token] = offset
        offset = range_ends[token] = offset + subtree_sizes[token]

    target_gaps = {token: array("i") for token in defined}
    for left, right, merged in merges:
        if merged in defined or not defined >= {left, right}:
            raise ValueError(
                f"the merge into {labels[merged]!r} is repeated or out of order"
            )
        defined.add(merged)
        # If earlier merges prevent the pair from being adjacent, the merged token is unreachable.
        both_reachable = left in target_gaps and right in target_gaps
        if both_reachable and bisect_right(target_gaps[left], places[right]) % 2 == 0:
            target_gaps[merged] = target_gaps[right]
            target_gaps[left] = _insert_gap(
                target_gaps[left], places[right], range_ends[right]
            )
        range_ends[merged] = range_ends[left]
        places[merged] = range_ends[left] = range_ends[left] - subtree_sizes[merged]

    targets, gaps = _compact_states(target_gaps, len(labels))
    matcher = _build_label_matcher({labels[token]: token for token in target_gaps})
    return Automaton(
        targets, np.array(places), np.array([*map(len, labels)]), gaps, matcher
    )


def _insert_gap(gaps: array, start: int, end: int) -> array:
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    bounds = [bound for bound, idx in ((start, lo), (end, hi)) if idx % 2 == 0]
    return gaps[:lo] + array("i", bounds) + gaps[hi:]


def _compact_states(
    target_gaps: dict[int, array], n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop unreachable states and deduplicate states with identical transitions."""
    state_ids = {b"": START_STATE}
    targets = np.full(n_tokens, _NONE)
    for token, gaps in target_gaps.items():
        targets[token] = state_ids.setdefault(gaps.tobytes(), len(state_ids))
    bounds = np.frombuffer(b"".join(state_ids), np.intc)
    states = np.repeat(
        np.arange(len(state_ids)), [len(key) // bounds.itemsize for key in state_ids]
    )
    return targets, states * n_tokens + bounds


def _build_label_matcher(tokens: dict[bytes, int]) -> LabelMatcher:
    """Build the matcher. Nodes inherit non-child transitions from their longest proper suffix."""
    children = defaultdict(set)
    for label in tokens:
        while label and label[-1] not in (siblings := children[label[:-1]]):
            siblings.add(label[-1])
            label = label[:-1]

    high = array("i", [0] * 16)
    low = array("i", [0] * 16)
    longest = [_NONE]
    shorter = np.full(max(tokens.values()) + 1, _NONE)
    nodes = [(b"", 0)]
    for node, (prefix, suffix) in enumerate(nodes):
        inherited = high[16 * suffix : 16 * suffix + 16]
        high[16 * node : 16 * node + 16] = inherited
        for byte in children.get(prefix, ()):
            entry = 16 * node + (byte >> 4)
            shared_row = inherited[byte >> 4]
            if high[entry] == shared_row:
                high[entry] = len(low) // 16
                low += low[16 * shared_row : 16 * shared_row + 16]
            low[16 * high[entry] + (byte & 15)] = len(nodes)
            child = prefix + bytes([byte])
            child_suffix = low[16 * shared_row + (byte & 15)]
            nodes.append((child, child_suffix))
            longest.append(tokens.get(child, longest[child_suffix]))
            if child in tokens:
                shorter[tokens[child]] = longest[child_suffix]
    return LabelMatcher(*map(np.array, (high, low, longest, shorter)))
