"""Incremental token counting with a segment tree, so an edit only re-tokenizes nearby text.

A leaf is a span of whole pre-tokens that ends before a space or newline following a non-whitespace
character. No pre-token spans or looks past such a boundary, so leaves can be counted independently.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple, Self

LEAF_CHARS = 256
_LEAF_BOUNDARY = re.compile(r"(?<=\S)[ \n]")

# Returns the token count of each text in a batch.
TokenCounter = Callable[[list[str]], list[int]]


class Edit(NamedTuple):
    """A replacement of the code points from `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    replacement: str


class Leaf(NamedTuple):
    n_chars: int
    n_tokens: int


class _Region(NamedTuple):
    leaves: range
    start: int
    end: int
    edits: list[Edit]


class _Rewrite(NamedTuple):
    """An edited text, with the replacement leaf texts for each affected range of leaves."""

    text: str
    leaves: dict[range, list[str]]


class SegmentTree(NamedTuple):
    """Code point and token sums. Node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of_leaves(cls, leaves: Sequence[Leaf]) -> Self:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        for sums, values in zip(tree, zip(*leaves)):
            sums[width : width + len(leaves)] = values
            for node in reversed(range(1, width)):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
        return tree

    def rewrite(self, text: str, edits: Sequence[Edit]) -> _Rewrite:
        """Apply sorted, non-overlapping edits and split the affected regions into leaves."""
        parts, leaves, cursor = [], {}, 0
        for region in self._regions(edits):
            rewritten = "".join(_apply_region_edits(text, region))
            parts += text[cursor : region.start], rewritten
            leaves[region.leaves], cursor = _split_into_leaves(rewritten), region.end
        return _Rewrite("".join([*parts, text[cursor:]]), leaves)

    def updated(self, new_leaves: dict[range, list[Leaf]]) -> Self:
        """Return a copy with the given leaf ranges replaced. Only their ancestors' sums change."""
        tree, overflow = self._make(map(list, self)), {}
        for nodes, leaves in new_leaves.items():
            for node, leaf in zip_longest(
                nodes, leaves[: len(nodes)], fillvalue=Leaf(0, 0)
            ):
                tree._set(node, leaf)
            if leaves[len(nodes) :]:
                overflow[nodes[-1]] = leaves[len(nodes) :]
        return tree._widened(overflow) if overflow else tree

    def _regions(self, edits: Sequence[Edit]) -> list[_Region]:
        """Return the leaf ranges covering each edit plus one character on either side."""
        regions: list[_Region] = []
        for edit in edits:
            first, start = self._leaf_at(edit.start - 1)
            last, last_start = self._leaf_at(edit.end)
            region_edits = []
            if regions and first in regions[-1].leaves:
                previous = regions.pop()
                first = previous.leaves[0]
                start = previous.start
                region_edits = previous.edits
            region_edits.append(edit)
            end = last_start + self.chars[last]
            regions.append(_Region(range(first, last + 1), start, end, region_edits))
        return regions

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the node and start offset of the leaf containing `offset`, clamped to the text."""
        offset = max(min(offset, self.chars[1] - 1), 0)
        node = 1
        start = 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _set(self, node: int, leaf: Leaf) -> None:
        char_delta = leaf.n_chars - self.chars[node]
        token_delta = leaf.n_tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _widened(self, overflow: dict[int, list[Leaf]]) -> Self:
        """Rebuild the tree with extra leaves after the given nodes, without re-tokenizing."""
        leaves = []
        for node in range(len(self.chars) // 2, len(self.chars)):
            if self.chars[node]:
                leaves += [
                    Leaf(self.chars[node], self.tokens[node]),
                    *overflow.get(node, ()),
                ]
        return self.of_leaves(leaves)


def build_trees(
    texts: Iterable[str], count_tokens: TokenCounter
) -> Iterator[SegmentTree]:
    split_texts = [_split_into_leaves(text) for text in texts]
    counts = iter(count_tokens([leaf for leaves in split_texts for leaf in leaves]))
    return (
        SegmentTree.of_leaves(_build_leaves(leaves, counts)) for leaves in split_texts
    )


def edit_trees(
    documents: Sequence[tuple[SegmentTree, str, Sequence[Edit]]],
    count_tokens: TokenCounter,
) -> Iterator[tuple[SegmentTree, str, int]]:
    """Apply sorted, non-overlapping edits and yield (tree, text, code points recounted)."""
    rewrites = [tree.rewrite(text, edits) for tree, text, edits in documents]
    counts = iter(
        count_tokens(
            [leaf for r in rewrites for span in r.leaves.values() for leaf in span]
        )
    )
    for (tree, *_), rewrite in zip(documents, rewrites, strict=True):
        leaves = {
            nodes: _build_leaves(span, counts) for nodes, span in rewrite.leaves.items()
        }
        n_recounted = sum(leaf.n_chars for span in leaves.values() for leaf in span)
        yield tree.updated(leaves), rewrite.text, n_recounted


def _build_leaves(leaf_texts: list[str], counts: Iterator[int]) -> list[Leaf]:
    return list(map(Leaf, map(len, leaf_texts), counts))


def _split_into_leaves(text: str) -> list[str]:
    leaves, start = [], 0
    while start < len(text):
        # Merge a short remainder into the last leaf so that small insertions don't add a leaf.
        boundary = _LEAF_BOUNDARY.search(
            text, start + LEAF_CHARS, len(text) - LEAF_CHARS // 2
        )
        end = boundary.start() if boundary else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


def _apply_region_edits(text: str, region: _Region) -> Iterator[str]:
    cursor = region.start
    for edit in region.edits:
        yield from (text[cursor : edit.start], edit.replacement)
        cursor = edit.end
    yield text[cursor : region.end]
