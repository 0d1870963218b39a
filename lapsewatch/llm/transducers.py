"""Run a deterministic transducer over a long sequence, vectorised across chunks.

A chunk's result depends on its entry state, so each chunk is a map from entry states to exit states
and emitted counts. The maps of all chunks are computed in parallel for the reachable entry states,
and then composed with a parallel prefix scan.
"""

from collections.abc import Callable

import numpy as np

from lapsewatch.llm.arrays import concat_ranges

START = 0

# Vectorised transition function: (states, symbols) -> (next states, emitted counts).
Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def table_step(next_states: np.ndarray, outputs: np.ndarray) -> Step:
    """Build a transition function from next-state and output tables indexed by state and symbol."""

    def step(states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        transitions = states * next_states.shape[1] + symbols
        return next_states.take(transitions), outputs.take(transitions)

    return step


def _run(
    step: Step, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run all rows of `chunks` in lockstep, returning their exit states and emitted counts."""
    outputs = np.empty(chunks.shape[::-1], np.int8)
    for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
        states, outputs[position] = step(states, symbols)
    return states, outputs.T


def _path(successors: np.ndarray, start: int, length: int) -> np.ndarray:
    """Follow `successors` from `start` by pointer jumping, doubling the path length on each pass."""
    path = np.array([start])
    while len(path) < length:
        path = np.append(path, successors[path])
        successors = successors[successors]
    return path[:length]


def emitted_counts(
    step: Step, symbols: np.ndarray, chunk_length: int = 96
) -> np.ndarray:
    """Return the count that the transducer emits on each symbol, starting from `START`."""
    if not len(symbols):
        return np.zeros(0, np.int8)
    chunks = np.pad(symbols, (0, -len(symbols) % chunk_length), "edge").reshape(
        -1, chunk_length
    )
    n_chunks = len(chunks)
    # Predict each entry state from the tail of the previous chunk, which is almost always correct.
    predicted_states, _ = _run(
        step, np.full(n_chunks - 1, START), chunks[:-1, -chunk_length // 6 :]
    )
    pending = np.arange(n_chunks) << _STATE_BITS | np.append(START, predicted_states)
    entries = np.empty(0, np.int64)
    exits = np.empty(0, np.int64)
    outputs = []
    lookahead = 1
    while len(pending):
        states, counts = _run(
            step, pending & _STATE_MASK, chunks[pending >> _STATE_BITS]
        )
        next_entries = ((pending >> _STATE_BITS) + 1) << _STATE_BITS | states
        entries = np.append(entries, pending)
        exits = np.append(exits, next_entries)
        outputs.append(counts)
        # Missing states recur in periodic text, so speculatively try them on a growing range of chunks.
        missing = np.setdiff1d(next_entries, entries)
        range_lengths = np.minimum(lookahead, n_chunks - (missing >> _STATE_BITS))
        chunk_keys = concat_ranges(missing >> _STATE_BITS, range_lengths) << _STATE_BITS
        pending = np.setdiff1d(
            chunk_keys | np.repeat(missing & _STATE_MASK, range_lengths), entries
        )
        lookahead = min(2 * lookahead, max(1, n_chunks // max(1, len(missing))))
    order = np.argsort(entries)
    successors = order[np.searchsorted(entries, exits, sorter=order) % len(entries)]
    return np.concatenate(outputs)[_path(successors, 0, n_chunks)].ravel()[
        : len(symbols)
    ]
