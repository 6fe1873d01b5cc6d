"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is kept. Gaps
    between anchors are aligned the same way, since a repeated word may be unique within a gap. A gap without anchors
    falls back to matching its common prefix and suffix, and the remainder is then aligned again.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        anchors = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if matches := longest_increasing_subsequence(
            anchors
        ) or _match_prefix_and_suffix(text, template, text_span, template_span):
            pairs += matches
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *matches,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, pile_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def _match_prefix_and_suffix(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_span: range,
    template_span: range,
) -> list[Pair]:
    def take_matching(text_indices: range, template_indices: range) -> list[Pair]:
        return list(
            takewhile(
                lambda pair: text[pair[0]] == template[pair[1]],
                zip(text_indices, template_indices, strict=False),
            )
        )

    prefix = take_matching(text_span, template_span)
    return (
        prefix
        + take_matching(
            text_span[len(prefix) :][::-1], template_span[len(prefix) :][::-1]
        )[::-1]
    )
