"""Exchange clustering of words (Kneser and Ney, 1993) on one shard of their bigram counts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.kernels.blocks import get_string_buffers

# Unit id and class id of the boundary marker at the start and end of each text.
BOUNDARY = 0
# Placeholder for a unit or class that has yet to be resolved by a join.
UNRESOLVED = -1
UNITS_PER_SHARD = 256
SUFFIX_BUCKETS = 1021

_SUFFIX_BYTES = 3


@dataclass(frozen=True)
class Units:
    """Maps words to clustering units: one per frequent word, and suffix buckets for the rest.

    A rare word has too few neighbours to be clustered individually, and an unseen word has none.
    Bucketing by suffix gives every word a unit, so every word bigram maps to a unit bigram.

    A frequent word's unit id is its rank. The most common ``words`` are held in memory, and the
    next ``joined`` words are looked up in a table.
    """

    words: pa.StringArray
    joined: int = 0

    def __len__(self) -> int:
        return self.first_pool + SUFFIX_BUCKETS

    @property
    def first_pool(self) -> int:
        """The unit id of the first suffix bucket, after the boundary and the frequent words."""
        return 1 + len(self.words) + self.joined

    @property
    def shards(self) -> int:
        """The number of shards. Units are assigned round-robin to spread out the common words.

        Each text block emits a tile per shard, so a large vocabulary also gets larger shards.
        """
        return min(-(-len(self) // UNITS_PER_SHARD), isqrt(len(self)))

    @property
    def slots(self) -> int:
        """The number of units in the largest shard."""
        return -(-len(self) // self.shards)

    def unlisted(self) -> "Units":
        """Return the same numbering without ``words``, for tasks that look up no frequent word."""
        return Units(pa.array([], pa.string()), self.first_pool - 1)

    def of(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's unit id, or that of its suffix bucket if it is not held in memory."""
        data, offsets = get_string_buffers(words)
        suffixes = np.zeros(len(words), np.int64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(
            ranks >= 0, 1 + ranks, self.first_pool + suffixes % SUFFIX_BUCKETS
        )


def bigrams(items: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second item of every bigram; a text of n words has n + 1 bigrams."""
    return np.insert(items, offsets[:-1], BOUNDARY), np.insert(
        items, offsets[1:], BOUNDARY
    )


def mask_unresolved_bigrams(
    items: np.ndarray, offsets: np.ndarray, is_unresolved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return :func:`bigrams` with flagged items as ``UNRESOLVED``, and a mask of resolved pairs."""
    first, second = bigrams(
        np.where(is_unresolved, np.int64(UNRESOLVED), items), offsets
    )
    return first, second, (first != UNRESOLVED) & (second != UNRESOLVED)


def get_unresolved_contexts(
    items: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a (previous, item, next) row for each of the unresolved ``items`` in the bigrams."""
    return np.column_stack(
        [first[second == UNRESOLVED], items, second[first == UNRESOLVED]]
    )


def contexts_to_bigrams(
    contexts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigrams in ``contexts`` without double counting, and the source row of each.

    ``contexts`` must be the output of :func:`get_unresolved_contexts` for whole texts.
    """
    previous, current, following = contexts.T
    previous = np.where(previous == UNRESOLVED, np.roll(current, 1), previous)
    run_ends = np.flatnonzero(following != UNRESOLVED)
    context_ids = np.append(np.arange(len(current)), run_ends)
    return (
        np.append(previous, current[run_ends]),
        np.append(current, following[run_ends]),
        context_ids,
    )


def build_count_tiles(
    units: Units, first: np.ndarray, second: np.ndarray
) -> pa.RecordBatch:
    """Count bigrams into one tile per shard.

    A tile is a sparse count matrix: one row of successors per unit, then one of predecessors.
    """
    n_units = len(units)
    bigram_ids, counts = np.unique(first * n_units + second, return_counts=True)
    first, second = np.divmod(bigram_ids, n_units)
    slots, shards = np.divmod(np.concatenate([first, second]), units.shards)
    rows = slots + np.repeat([0, units.slots], len(bigram_ids))
    cells = rows * n_units + np.concatenate([second, first])
    order = np.argsort(shards * (2 * units.slots * n_units) + cells)
    split_points = np.cumsum(np.bincount(shards, minlength=units.shards))[:-1]
    cells, counts = (
        np.split(values[order], split_points) for values in (cells, np.tile(counts, 2))
    )
    return _pack_tiles(range(units.shards), cells, counts)


def merge_tiles(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum any number of tiles from one shard, using a small multiple of the result's memory."""
    buffered, n_pending = [], 0
    for shard, cells, counts in _unpack_tiles(batches):
        buffered.append((cells, counts))
        n_pending += len(cells)
        if n_pending > 2 * len(buffered[0][0]):
            buffered, n_pending = [_merge(buffered)], 0
    cells, counts = _merge(buffered)
    return _pack_tiles([shard], [cells], [counts])


def count_class_bigrams(
    units: Units, classes: np.ndarray, n_classes: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Aggregate tiles into an ``n_classes`` by ``n_classes`` matrix of class bigram counts."""
    pair_counts = np.zeros(n_classes * n_classes)
    for shard, cells, counts in _unpack_tiles(batches):
        successor_span = slice(np.searchsorted(cells, units.slots * len(units)))
        slots, neighbours = np.divmod(cells[successor_span], len(units))
        shard_classes = classes[shard :: units.shards].astype(np.int64)
        pair_ids = (shard_classes * n_classes)[slots] + classes[neighbours]
        pair_counts += np.bincount(pair_ids, counts[successor_span], len(pair_counts))
    return pair_counts.reshape(n_classes, n_classes)


def run_exchange_step(
    units: Units,
    classes: np.ndarray,
    pair_counts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Greedily reassign each tile's units, and yield its shard id and their new classes.

    Every shard starts from the same ``classes`` and class bigram ``pair_counts``, so the result
    does not depend on how shards are partitioned across tasks.
    """
    for shard, cells, counts in _unpack_tiles(batches):
        local_classes, local_pair_counts, class_totals = (
            classes.copy(),
            pair_counts.copy(),
            pair_counts.sum(axis=1),
        )
        rows, neighbours = np.divmod(cells, len(units))
        row_offsets = np.searchsorted(rows, np.arange(2 * units.slots + 1)).tolist()
        is_self_loop = neighbours == shard + rows * units.shards
        self_loops = np.bincount(rows[is_self_loop], counts[is_self_loop], units.slots)
        for slot, unit in enumerate(range(shard, len(units), units.shards)):
            successor_span, predecessor_span = (
                slice(*row_offsets[row : row + 2]) for row in (slot, units.slots + slot)
            )
            if unit == BOUNDARY or successor_span.start == successor_span.stop:
                continue
            successors, predecessors = (
                np.bincount(
                    local_classes[neighbours[span]], counts[span], len(pair_counts)
                )
                for span in (successor_span, predecessor_span)
            )
            old_class = int(local_classes[unit])
            local_classes[unit] = _reassign_unit(
                local_pair_counts,
                class_totals,
                old_class,
                successors,
                predecessors,
                self_loops[slot],
            )
        yield shard, local_classes[shard :: units.shards]


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the part of the training log-likelihood that depends on the class assignment."""
    return _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=1)).sum()


def _reassign_unit(
    pair_counts: np.ndarray,
    class_totals: np.ndarray,
    old_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: int,
) -> int:
    """Return the unit's class with the highest likelihood gain, updating the counts in place."""

    def update_counts(class_id: int, sign: int) -> None:
        pair_counts[class_id] += sign * successors
        pair_counts[:, class_id] += sign * predecessors
        pair_counts[class_id, class_id] += sign * self_loops
        class_totals[class_id] += sign * frequency

    frequency = successors.sum()
    successors[old_class] -= self_loops
    predecessors[old_class] -= self_loops
    update_counts(old_class, -1)
    # Most words co-occur with only a few classes, and only those counts can change.
    deltas = np.concatenate([successors, predecessors])
    nonzero = deltas.nonzero()[0]
    affected_counts = np.concatenate([pair_counts.T, pair_counts])[nonzero]
    gains = (
        _n_log_n(affected_counts + deltas[nonzero, None]) - _n_log_n(affected_counts)
    ).sum(axis=0)
    # Correct the diagonal, where successors, predecessors and self-loops all add to the same count.
    diagonal = pair_counts.diagonal()
    row_term = diagonal + successors
    column_term = diagonal + predecessors
    terms = [
        row_term + predecessors + self_loops,
        row_term,
        column_term,
        diagonal,
        class_totals + frequency,
        class_totals,
    ]
    joint_term, row_term, column_term, diagonal, new_total_term, old_total_term = (
        _n_log_n(np.array(terms))
    )
    gains += (
        (joint_term - row_term)
        - (column_term - diagonal)
        - 2 * (new_total_term - old_total_term)
    )
    gains[BOUNDARY] = -np.inf
    best_class = int(np.argmax(gains))
    update_counts(best_class, 1)
    return best_class


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _merge(tiles: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*tiles))
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    group_starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[group_starts], np.add.reduceat(counts[order], group_starts)


def _pack_tiles(
    shards: Sequence[int], cells: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Serialize tiles, delta-encoding the sorted cell indices for much better compression.

    Binary values pass through Spark as they are, whereas arrays are converted element by element.
    """
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "cells": [len(tile_cells) for tile_cells in cells],
            "gaps": [_compress(np.diff(tile_cells, prepend=0)) for tile_cells in cells],
            "counts": [_compress(tile_counts) for tile_counts in counts],
        }
    )


def _unpack_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.select(["shard", "cells", "gaps", "counts"]).columns):
            shard, n_cells, deltas, counts = (value.as_py() for value in row)
            yield shard, np.cumsum(_decompress(deltas, n_cells)), _decompress(
                counts, n_cells
            )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers, prefixed with the byte width of the largest value.

    Bytes of the same significance tend to be similar, so they compress better together.
    """
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress(packed: bytes, n_values: int) -> np.ndarray:
    width = packed[0]
    value_bytes = np.zeros((n_values, 8), np.uint8)
    byte_planes = np.frombuffer(
        pa.decompress(packed[1:], width * n_values, "zstd"), np.uint8
    )
    for i, plane in enumerate(byte_planes.reshape(width, n_values)):
        value_bytes[:, i] = plane
    return value_bytes.view("<i8").ravel()
