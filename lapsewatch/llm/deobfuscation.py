"""Reverse leetspeak, letter spacing and repetition by Viterbi decoding of a noisy channel.

Each input character can decode to a letter, a word boundary, or nothing. These candidates form a
lattice, and the restored text is its lowest-cost path under the channel and spelling models
combined. Unobfuscated words have a single path, so only ambiguous spans are searched, in
vectorized batches. A doubled letter or a space between letters counts as unobfuscated unless its
surprisal under the spelling model is high. A run of look-alikes with no letter is decoded as a
word if that costs less than treating it as a number or symbols.
"""

import numpy as np

from lapsewatch.llm.arrays import (
    CharacterTable,
    is_run_start,
    flatten_code_points,
    concat_ranges,
    find_true_runs,
)
from lapsewatch.llm.spelling import (
    BOUNDARY,
    SpellingModel,
    extend_contexts,
    is_letter,
    normalize_char,
)

# Maps each look-alike character to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
}
# Letters that an asterisk may replace.
MASKED_LETTERS = "aeiou"

# Channel costs: the negative log probability of each substitution or insertion.
_LOOK_ALIKE_COST = 1.5
_MASKED_LETTER_COST = 3.0
_REPEAT_COST = 0.5
_INSERTED_MARK_COST = 2.0
_INSERTED_SYMBOL_COST = 3.0
_INSERTED_SPACE_COST = 5.0
_INSERTED_DIGIT_COST = 9.0
_SPACED_TEXT_GAP_COST = 6.0
_UNEVEN_SPACING_COST = 2.0
_LITERAL_COST = 6.0
# A character has high surprisal if its spelling model cost exceeds this value.
_SURPRISAL_THRESHOLD = 5.0

_SPACE, _MARK, _LEET, _LETTER = range(4)
# Roles: _SPACER is a gap in spaced-out text, _WIDE_SPACER is one wider than an adjacent gap, and
# _BARE is a look-alike in an isolated run (no adjacent letters).
_ORDINARY, _SPACER, _WIDE_SPACER, _BARE = range(4)
_EMPTY_SYMBOL = 0
_BEAM_THRESHOLD = 16.0
# Longer than any word. Spans over this length are decoded in chunks.
_MAX_SPAN = 96
_SPAN_BATCH_SIZE = 4096


def _describe(char: str) -> int:
    normalized = normalize_char(char)
    kind = (
        _LEET if normalized in LEETSPEAK else _SPACE if normalized.isspace() else _MARK
    )
    return ord(normalized) << 2 | (_LETTER if is_letter(normalized) else kind)


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate symbols and their costs for each non-letter ASCII character.

    Column 0 is the empty symbol and column 1 a boundary. The space row applies to spaced-out text.
    """
    candidates = np.zeros((128, 2 + len(MASKED_LETTERS)), np.int32)
    costs = np.full(candidates.shape, np.inf)
    candidates[:, :2], costs[:, :2] = (_EMPTY_SYMBOL, BOUNDARY), (
        _INSERTED_MARK_COST,
        0,
    )
    costs[BOUNDARY, :2] = 0, _SPACED_TEXT_GAP_COST
    for char, letters in (LEETSPEAK | {"*": MASKED_LETTERS}).items():
        candidates[ord(char), 2 : 2 + len(letters)] = list(map(ord, letters))
        costs[ord(char), 2 : 2 + len(letters)] = (
            _LOOK_ALIKE_COST if char in LEETSPEAK else _MASKED_LETTER_COST
        )
    for char in LEETSPEAK:
        costs[ord(char), :2] = _INSERTED_DIGIT_COST, (
            _INSERTED_DIGIT_COST if char.isdigit() else _INSERTED_SYMBOL_COST
        )
    return candidates, costs


def _find_letter_separators(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, width and role of each gap in spaced-out text.

    Spaced-out text is a run of three or more single characters, such as `w. o. r`.
    """
    starts, ends = find_true_runs(kinds >= _LEET)
    gaps = np.flatnonzero(
        (ends - starts == 1)[:-1] & (kinds[starts[1:] + 1] != _LETTER)
    )
    left_text_ids, right_text_ids = np.searchsorted(
        offsets, [starts[gaps], starts[gaps + 1]], "right"
    )
    gaps = gaps[left_text_ids == right_text_ids]
    widths = np.full(len(starts), np.inf)
    widths[gaps] = starts[gaps + 1] - ends[gaps]
    is_wide = widths[gaps] > np.minimum(widths[gaps - 1], widths[gaps + 1])
    run_ids = np.cumsum(is_run_start(gaps - np.arange(len(gaps))))
    run_lengths = np.bincount(run_ids)[run_ids] + 1
    # Split a run that is too long for one span at its wide gaps, the most likely word boundaries.
    is_separator = (run_lengths >= 3) & ~(is_wide & (2 * run_lengths > _MAX_SPAN))
    gaps = gaps[is_separator]
    roles = np.where(is_wide[is_separator], _WIDE_SPACER, _SPACER)
    return ends[gaps], starts[gaps + 1] - ends[gaps], roles


def _find_isolated_look_alikes(
    chars: np.ndarray, kinds: np.ndarray, roles: np.ndarray
) -> np.ndarray:
    """Return the positions in look-alike runs with no adjacent letter, excluding trailing `!`."""
    starts, ends = find_true_runs(kinds == _LEET)
    is_isolated = (kinds[starts - 1] != _LETTER) & (kinds[ends] != _LETTER)
    end_candidates = np.append(
        -1, np.flatnonzero((kinds == _LEET) & (chars != ord("!")))
    )
    lengths = end_candidates[np.searchsorted(end_candidates, ends) - 1] + 1 - starts
    is_bare = is_isolated & (roles[starts - 1] != _SPACER) & (lengths > 1)
    return concat_ranges(starts[is_bare], lengths[is_bare])


def _find_number_positions(
    chars: np.ndarray, roles: np.ndarray, restored: np.ndarray
) -> np.ndarray:
    """Return the positions in isolated runs where at least one digit was decoded literally.

    These runs are numbers, so no part of them should be decoded as a word.
    """
    starts, ends = find_true_runs(roles == _BARE)
    positions = concat_ranges(starts, ends - starts)
    is_digit = (chars[positions] >= ord("0")) & (chars[positions] <= ord("9"))
    literal_digits = positions[is_digit & (restored[positions] == BOUNDARY)]
    run_ids = np.unique(np.searchsorted(ends, literal_digits, "right"))
    return concat_ranges(starts[run_ids], ends[run_ids] - starts[run_ids])


def _find_ambiguous_spans(
    chars: np.ndarray, kinds: np.ndarray, roles: np.ndarray, high_surprisal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of spans that have more than one possible decoding."""
    is_alpha = kinds == _LETTER
    is_word_char = kinds >= _LEET
    is_repeat = chars == np.roll(chars, 1)
    is_ambiguous = (
        (roles != _ORDINARY)
        | high_surprisal
        | (kinds == _LEET) & (np.roll(is_alpha, 1) | np.roll(is_alpha, -1))
        | (kinds == _MARK) & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
        | is_alpha & is_repeat & np.roll(is_repeat, 1)
    )
    starts, ends = find_true_runs((kinds != _SPACE) | is_ambiguous)
    spans = np.searchsorted(ends, np.flatnonzero(is_ambiguous), "right")
    spans = spans[is_run_start(spans)]
    n_chunks = -((starts[spans] - ends[spans]) // _MAX_SPAN)
    spans = np.repeat(spans, n_chunks)
    chunk_starts = starts[spans] + _MAX_SPAN * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    return chunk_starts, np.minimum(ends[spans] + 1 - chunk_starts, _MAX_SPAN)


class Deobfuscator:
    """Restores texts to lower-case alphabetic words separated by spaces."""

    def __init__(self, spelling: SpellingModel):
        self._spelling = spelling
        self._characters = CharacterTable(_describe)
        self._meanings, self._costs = _build_channel_model()

    def _surprises(self, symbols: np.ndarray) -> np.ndarray:
        """Flag doubled letters and boundaries between letters that have high surprisal."""
        is_alpha = symbols != BOUNDARY
        is_doubled = is_alpha & (symbols == np.roll(symbols, 1))
        positions = np.flatnonzero(
            is_doubled | ~is_alpha & np.roll(is_alpha, 1) & np.roll(is_alpha, -1)
        )
        high_surprisal = np.zeros(len(symbols), bool)
        high_surprisal[positions] = (
            self._spelling.costs_at(symbols, positions) > _SURPRISAL_THRESHOLD
        )
        return high_surprisal

    def _lattice(
        self,
        positions: np.ndarray,
        chars: np.ndarray,
        kinds: np.ndarray,
        roles: np.ndarray,
        high_surprisal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate symbols and channel costs for the characters at `positions`."""
        observed = chars[positions]
        kinds = kinds[positions]
        roles = roles[positions]
        is_spacer = (roles == _SPACER) | (roles == _WIDE_SPACER)
        rows = np.where(
            is_spacer | (kinds == _SPACE), BOUNDARY, np.minimum(observed, 127)
        )
        candidates = self._meanings[rows]
        costs = self._costs[rows]
        candidates[:, 1] = np.where(kinds == _LETTER, observed, BOUNDARY)
        is_gap = (kinds == _SPACE) & ~is_spacer
        costs[(kinds == _LETTER) | is_gap, :2] = np.inf, 0
        costs[is_gap & high_surprisal[positions], 0] = _INSERTED_SPACE_COST
        costs[roles == _WIDE_SPACER, :2] = _UNEVEN_SPACING_COST, 0
        costs[roles == _BARE, :2] = np.inf, _LITERAL_COST
        # In an isolated run, a doubled character counts as two; only a third may be a repeat.
        may_repeat = (roles != _BARE) | (observed == chars[positions - 2])
        costs[may_repeat & (observed == chars[positions - 1]), 0] = _REPEAT_COST
        return candidates, costs

    def _viterbi(
        self, candidates: np.ndarray, costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Decode consecutive spans, returning each character's symbol on the lowest-cost path."""
        ends = np.cumsum(lengths)
        is_last = np.zeros(len(costs), bool)
        is_edge = np.isfinite(costs)
        is_last[ends - 1] = True
        # One entry per active path: its next position, n-gram context and cumulative cost.
        pos = ends - lengths
        path_cost = np.zeros(len(lengths))
        context = np.full(len(lengths), BOUNDARY, np.uint64)
        trellis = []
        active = np.arange(len(lengths))
        while len(pos):
            parent, choice = np.nonzero(is_edge[pos])
            pos, prev_context = pos[parent], context[parent]
            symbol = candidates[pos, choice]
            ngrams, context = extend_contexts(prev_context, symbol)
            is_epsilon = (symbol == _EMPTY_SYMBOL) | (symbol == BOUNDARY) & (
                prev_context == BOUNDARY
            )
            context[is_epsilon] = prev_context[is_epsilon]
            path_cost = (
                path_cost[parent]
                + costs[pos, choice]
                + self._spelling.costs(ngrams) * ~is_epsilon
            )
            beam = _prune_beam(pos, context, path_cost)
            finished = beam[is_last[pos[beam]]]
            trellis.append(
                (pos, symbol, active[parent], finished[is_run_start(pos[finished])])
            )
            active = beam[~is_last[pos[beam]]]
            pos = pos[active] + 1
            context = context[active]
            path_cost = path_cost[active]
        decoded = np.empty(len(costs), np.int32)
        on_path = np.empty(0, np.int64)
        for pos, symbol, backpointers, best_final_states in reversed(trellis):
            on_path = np.append(on_path, best_final_states)
            decoded[pos[on_path]] = symbol[on_path]
            on_path = backpointers[on_path]
        return decoded

    def restore(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and offsets of the restored texts. Each text ends in a space."""
        code_points, offsets = flatten_code_points(texts, gap="   ")
        packed = self._characters[code_points]
        chars, kinds = packed >> 2, packed.astype(np.uint8) & 3
        gaps, widths, gap_roles = _find_letter_separators(kinds, offsets)
        roles = np.full_like(kinds, _ORDINARY)
        roles[gaps] = gap_roles
        # Collapse each gap to its first character, so it takes one lattice position at any width.
        padding = concat_ranges(gaps + 1, widths - 1)
        chars, kinds, roles = (
            np.delete(values, padding) for values in (chars, kinds, roles)
        )
        offsets = offsets - np.searchsorted(padding, offsets)
        roles[_find_isolated_look_alikes(chars, kinds, roles)] = _BARE
        restored = np.where(kinds == _LETTER, chars, BOUNDARY)
        high_surprisal = self._surprises(restored)
        starts, lengths = _find_ambiguous_spans(chars, kinds, roles, high_surprisal)
        for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
            positions = concat_ranges(starts[batch], lengths[batch])
            lattice = self._lattice(positions, chars, kinds, roles, high_surprisal)
            restored[positions] = self._viterbi(*lattice, lengths[batch])
        restored[_find_number_positions(chars, roles, restored)] = BOUNDARY
        is_empty = restored == _EMPTY_SYMBOL
        return restored[~is_empty], offsets - np.searchsorted(
            np.flatnonzero(is_empty), offsets
        )


def _prune_beam(
    pos: np.ndarray, context: np.ndarray, path_cost: np.ndarray
) -> np.ndarray:
    """Return the best path into each state within the beam threshold, sorted by span and cost."""
    is_span_start = is_run_start(pos)
    min_cost = np.minimum.reduceat(path_cost, np.flatnonzero(is_span_start))[
        np.cumsum(is_span_start) - 1
    ]
    paths = np.flatnonzero(path_cost <= min_cost + _BEAM_THRESHOLD)
    paths = paths[np.argsort(pos[paths] + 1j * path_cost[paths], kind="stable")]
    _, first_indices = np.unique(pos[paths] + 1j * context[paths], return_index=True)
    return paths[np.sort(first_indices)]
