"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Words = Sequence[Hashable]
Pair = tuple[int, int]


def align(text: Words, template: Words) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur once on each side are anchors, and their longest common subsequence is kept.
    The gaps between anchors, in which more words become unique, are aligned in the same way.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        i, text_end, j, template_end = gaps.pop()
        while i < text_end and j < template_end and text[i] == template[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        if i == text_end or j == template_end:
            continue
        offsets = _longest_increasing_subsequence(
            _find_anchors(text[i:text_end], template[j:template_end])
        )
        anchors = [
            (i + text_pos, j + template_pos) for text_pos, template_pos in offsets
        ]
        for text_pos, template_pos in anchors:
            gaps.append((i, text_pos, j, template_pos))
            i, j = text_pos + 1, template_pos + 1
        if anchors:
            gaps.append((i, text_end, j, template_end))
        pairs += anchors
    return sorted(pairs)


def _find_anchors(text: Words, template: Words) -> list[Pair]:
    """Return index pairs of the words that occur exactly once on each side, in text order.

    Falls back to the first occurrence of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_positions = {
        word: pos for pos, word in enumerate(template) if template_counts[word] == 1
    }
    unique_words = template_positions.keys() & {
        word for word, count in text_counts.items() if count == 1
    }
    anchors = [
        (pos, template_positions[word])
        for pos, word in enumerate(text)
        if word in unique_words
    ]
    shared_words = [word for word in template_counts if word in text_counts]
    if anchors or not shared_words:
        return anchors
    rarest = min(
        shared_words, key=lambda word: text_counts[word] + template_counts[word]
    )
    return [(text.index(rarest), template.index(rarest))]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence with increasing template indices, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        node = (pair, top_nodes[pile - 1] if pile else None)
        pile_tops[pile : pile + 1], top_nodes[pile : pile + 1] = [pair[1]], [node]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
