"""Batched Viterbi segmentation that reuses computation across common word prefixes.

Iterating over sorted words is a depth-first traversal of their trie. A prefix's forward table
depends only on that prefix, so it is kept on a stack: moving to the next word pops the characters
that differ and pushes only the new ones.

A unigram model scores a path by the sum of its pieces' log probabilities. A BPE model has only
merge priorities, whose sum would not reproduce its encoding. For BPE, an edge scores 0 if its piece
and the previous piece would remain separate tokens, and negative infinity otherwise. This leaves
exactly one valid path to each prefix, which matches the result of applying the merges.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

_MAX_CACHE_ENTRIES = 1_000_000
# Subtracted from the lowest piece score to score an unknown character in a unigram model.
_UNKNOWN_PENALTY = 10.0


class Lattice:
    """A segmentation lattice over one model's vocabulary, with cached suffix and merge lookups."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Mapping[int, int],
        unknown_id: int,
        is_bpe: bool,
    ):
        self._ids = ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._unknown_id = unknown_id
        self._is_bpe = is_bpe
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in ids for end in range(len(piece) + 1)
        }
        self._endings: dict[str, tuple[str, tuple[str, ...]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    def _pieces_ending(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a piece prefix, and all suffixes that are pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        result = self._endings[text] = (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            tuple(suffix for suffix in suffixes if suffix in self._ids),
        )
        return result

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as those same two pieces.

        Merges are applied in priority order, with ties broken by leftmost position.
        """
        parts = list(left + right)
        get_score = self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(parts[i] + parts[i + 1], -math.inf)
                for i in range(len(parts) - 1)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        is_valid_pair = self._apart[left, right] = parts == (
            [left, right] if left else [right]
        )
        return is_valid_pair

    def _merged_edge(
        self, pieces: tuple[str, ...], forward: list[tuple]
    ) -> tuple[float, str]:
        for piece in pieces:
            pair = forward[-len(piece)][1], piece
            is_valid_pair = self._apart.get(pair)
            if is_valid_pair or is_valid_pair is None and self._stay_apart(*pair):
                return 0.0, piece
        return 0.0, ""

    def _likeliest_edge(
        self, pieces: tuple[str, ...], forward: list[tuple]
    ) -> tuple[float, str]:
        edges = [
            (forward[-len(piece)][0] + self._scores[piece], piece) for piece in pieces
        ]
        if not pieces or len(pieces[-1]) > 1:
            edges.append((forward[-1][0] + self._unknown_score, ""))
        return max(edges, key=lambda edge: edge[0])

    def _fallback(self, char: str) -> tuple[int, ...]:
        if not self._byte_ids:
            return (self._unknown_id,)
        return tuple(self._byte_ids[byte] for byte in char.encode())

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids for each word."""
        best_edge = self._merged_edge if self._is_bpe else self._likeliest_edge
        suffix_cache = self._endings
        piece_to_id = self._ids
        # Per prefix: best score, last piece (empty if unknown), longest suffix that starts a piece.
        forward, prev_word = [(0.0, "", "")], ""
        for word in sorted_words:
            if len(suffix_cache) + len(self._apart) > _MAX_CACHE_ENTRIES:
                suffix_cache.clear()
                self._apart.clear()
            common_prefix_length = 0
            for word_char, prev_char in zip(word, prev_word, strict=False):
                if word_char != prev_char:
                    break
                common_prefix_length += 1
            del forward[common_prefix_length + 1 :]
            for char in word[common_prefix_length:]:
                text = forward[-1][2] + char
                suffix, pieces = suffix_cache.get(text) or self._pieces_ending(text)
                score, piece = best_edge(pieces, forward)
                forward.append((score, piece, suffix))
            ids, end, prev_word = [], len(word), word
            while end:
                if piece := forward[end][1]:
                    ids.append(piece_to_id[piece])
                    end -= len(piece)
                else:
                    end -= 1
                    ids += self._fallback(word[end])[::-1]
            ids.reverse()
            yield ids
