"""Arrow texts as NumPy arrays, in blocks small enough to keep a task's memory flat."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**21
BLOCK_ROWS = 2**14


def iter_blocks(
    values: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Cut strings or byte strings into consecutive runs; a longer value is a run of its own."""
    ends = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        fitting = int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
    # A worker outlives its task, and Arrow's allocator would keep the largest block's memory.
    pa.default_memory_pool().release_unused()


def to_string_array(texts: pa.Array) -> pa.StringArray:
    """The texts without nulls, and with 32-bit offsets whichever kind the session sends."""
    return pa.concat_arrays([texts]).cast(pa.string()).fill_null("")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item of the runs at ``offsets``, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of strings that are not null, without a copy, and the offsets of the strings."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    first = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset]
    return (
        np.frombuffer(strings.buffers()[2], np.uint8)[first : first + offsets[-1]],
        offsets,
    )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All runs between ASCII white space, and the offsets of each text's runs among them."""
    pieces = pc.ascii_split_whitespace(to_string_array(texts))
    flat = pieces.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    return flat.filter(filled), lengths_to_offsets(filled)[pieces.offsets.to_numpy()]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """The runs of ``values`` at ``offsets``, as one list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
