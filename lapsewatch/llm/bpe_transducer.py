"""Byte-pair merges compiled into a deterministic transducer that counts tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible
(Berglund, Martens and van der Merwe 2024). This defines an unambiguous automaton over bytes, in
which each thread is a token trie node plus the tokens in its subtree that are still allowed.
The subset construction makes it deterministic. A state lists its threads with their token counts
relative to the minimum, and a transition emits the count common to all threads.

Only a tiny fraction of the possible states is ever reached, so transitions are compiled lazily
on first use. After that, each costs one lookup in a flat array.
"""

from collections.abc import Sequence

import numpy as np

from lapsewatch.llm.transducers import START

# A symbol is a byte, plus this offset if it ends a word. Tokens 0 to 511 are single symbols.
WORD_END = 256
N_SYMBOLS = 2 * WORD_END

_ROOT = 0
_CACHE_BITS = 21
_CACHE_MULTIPLIER = 0x2545F4914F6CDD1D


class Merges:
    """A merge list in which merge `i` joins two earlier tokens into token `N_SYMBOLS + i`."""

    def __init__(self, pairs: Sequence[tuple[int, int]]):
        self.n_tokens = N_SYMBOLS + len(pairs)
        sentinel_pairs = np.full((N_SYMBOLS, 2), -1)
        self._left, self._right = np.concatenate(
            [sentinel_pairs, np.array(pairs, int).reshape(-1, 2)]
        ).T
        self._order_by_left_part()
        self._build_trie(pairs)

    def _order_by_left_part(self) -> None:
        """Index tokens in preorder, with each token's left part as its parent, latest merge first."""
        left = self._left.tolist()
        subtree_sizes = [1] * self.n_tokens
        for token in range(self.n_tokens - 1, N_SYMBOLS - 1, -1):
            subtree_sizes[left[token]] += subtree_sizes[token]
        ends = np.cumsum(subtree_sizes[:N_SYMBOLS]).tolist()
        positions = [
            end - size
            for end, size in zip(ends, subtree_sizes[:N_SYMBOLS], strict=True)
        ]
        conflict_ends = [0] * N_SYMBOLS
        for token, right in enumerate(self._right.tolist()[N_SYMBOLS:], N_SYMBOLS):
            conflict_ends.append(ends[right])
            ends.append(ends[left[token]])
            ends[left[token]] -= subtree_sizes[token]
            positions.append(ends[left[token]])
        self._place = np.array(positions)
        # When a merge applies, tokens from its right part up to this index still start with that part.
        self._unfinished = np.array(conflict_ends)

    def _build_trie(self, pairs: Sequence[tuple[int, int]]) -> None:
        """Build the token trie. Each subtree is a range of `_sorted`, with its root's token first."""
        pair_to_token = {pair: token for token, pair in enumerate(pairs, N_SYMBOLS)}
        vocab = {symbol: chr(symbol) for symbol in range(N_SYMBOLS)}
        for (left, right), token in pair_to_token.items():
            if (
                left in vocab
                and right in vocab
                and _is_compatible_pair(left, right, pairs, pair_to_token)
            ):
                vocab[token] = vocab[left] + vocab[right]
        self._sorted = np.array(sorted(vocab, key=vocab.get))
        self.children: dict[int, int] = {}
        self.first, self.end, self.is_token = [0], [len(vocab)], [False]
        for sorted_index, token in enumerate(self._sorted.tolist()):
            node = _ROOT
            for char in vocab[token]:
                node = self.children.setdefault(
                    node * N_SYMBOLS + ord(char), len(self.first)
                )
                if node == len(self.first):
                    self.first.append(sorted_index)
                    self.end.append(sorted_index)
                    self.is_token.append(False)
                self.end[node] = sorted_index + 1
            self.is_token[node] = True

    def followers(self, sorted_index: int) -> int:
        """Return a bitmask of the sorted tokens that may follow the token at `sorted_index`.

        A token is excluded if a merge across the boundary would apply before both are complete.
        """
        allowed_mask = np.ones(self.n_tokens, bool)
        token = self._sorted[sorted_index]
        parent_token = self.n_tokens
        while token >= 0:
            boundary_merges = np.flatnonzero(self._left[:parent_token] == token)
            starts = self._place[self._right[boundary_merges]]
            ends = self._unfinished[boundary_merges]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                allowed_mask[start:end] = False
            token, parent_token = self._right[token], token
        bits = np.packbits(allowed_mask[self._place[self._sorted]], bitorder="little")
        return int.from_bytes(bits.tobytes(), "little")


def _is_compatible_pair(
    left: int, right: int, pairs: Sequence[tuple[int, int]], pair_to_token: dict
) -> bool:
    """Check whether two adjacent tokens are both complete before any merge crosses their boundary."""
    while max(left, right) >= N_SYMBOLS:
        if left > right:
            limit, left = left, pairs[left - N_SYMBOLS][1]
        else:
            limit = right + 1
            right = pairs[right - N_SYMBOLS][0]
        if pair_to_token.get((left, right), limit) < limit:
            return False
    return True


class BpeTransducer:
    """A token-counting transducer for a merge list. It resets to `START` after every word."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._threads: list[tuple[int, int]] = []
        self._thread_numbers: dict[tuple[int, int], int] = {}
        self._thread_after_token: dict[int, int] = {}
        self._states: list[tuple[int, ...]] = []
        self._state_numbers: dict[tuple[int, ...], int] = {}
        self._transitions: dict[int, int] = {}
        self._cache = np.full(1 << _CACHE_BITS, -1, np.int64)
        self._state((self._thread(_ROOT, (1 << merges.end[_ROOT]) - 1), 0))

    @property
    def n_bytes(self) -> int:
        """Approximate memory usage of the compiled states, threads and transitions."""
        n_entries = len(self._transitions) + 2 * (
            len(self._states) + len(self._threads)
        )
        return (
            100 * n_entries + len(self._thread_after_token) * self._merges.n_tokens // 8
        )

    def _thread(self, node: int, allowed_mask: int) -> int:
        return _get_or_assign_id(
            (node, allowed_mask), self._thread_numbers, self._threads
        )

    def _state(self, threads_and_counts: tuple[int, ...]) -> int:
        return _get_or_assign_id(threads_and_counts, self._state_numbers, self._states)

    def _thread_after(self, sorted_index: int) -> int:
        if sorted_index not in self._thread_after_token:
            self._thread_after_token[sorted_index] = self._thread(
                _ROOT, self._merges.followers(sorted_index)
            )
        return self._thread_after_token[sorted_index]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compute the next state and the emitted token count for a transition."""
        trie = self._merges
        threads_and_counts = self._states[state]
        next_threads = []
        for thread, count in zip(
            threads_and_counts[::2], threads_and_counts[1::2], strict=True
        ):
            node, allowed_mask = self._threads[thread]
            child = trie.children.get(node * N_SYMBOLS + symbol)
            if child is None:
                continue
            start = trie.first[child]
            allowed_mask = (
                allowed_mask >> start - trie.first[node]
                & (1 << trie.end[child] - start) - 1
            )
            if trie.is_token[child] and allowed_mask & 1:
                if symbol >= WORD_END:
                    return START, count + 1
                next_threads.append((self._thread_after(start), count + 1))
                allowed_mask -= 1
            if allowed_mask:
                next_threads.append((self._thread(child, allowed_mask), count))
        n_emitted = min(count for _, count in next_threads)
        flattened = (
            value
            for thread, count in sorted(next_threads)
            for value in (thread, count - n_emitted)
        )
        return self._state(tuple(flattened)), n_emitted

    def _entry(self, key: int) -> int:
        """Return a transition's key, next state and token count packed into one integer."""
        if key not in self._transitions:
            next_state, n_emitted = self._compile(*divmod(key, N_SYMBOLS))
            self._transitions[key] = key << 31 | next_state << 8 | n_emitted
        return self._transitions[key]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = states * N_SYMBOLS + symbols
        slots = (keys.view(np.uint64) * _CACHE_MULTIPLIER >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._cache.take(slots)
        cache_misses = np.flatnonzero(entries >> 31 != keys)
        if len(cache_misses):
            entries[cache_misses] = list(map(self._entry, keys[cache_misses].tolist()))
            self._cache[slots[cache_misses]] = entries[cache_misses]
        return (entries & 0x7FFFFFFF) >> 8, entries.astype(np.int8)


def _get_or_assign_id(
    item: tuple, item_to_id: dict[tuple, int], items: list[tuple]
) -> int:
    item_id = item_to_id.setdefault(item, len(items))
    if item_id == len(items):
        items.append(item)
    return item_id
