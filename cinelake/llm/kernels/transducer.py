"""A minimal acyclic transducer that maps words to token ids (Mihov and Maurel, 2001).

Words with a common prefix or suffix share states. The arcs are stored in a single Arrow file that
is memory-mapped directly, so all workers on a machine share one copy.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.kernels.blocks import (
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
)

MAX_WORD_BYTES = 128

# Words never contain spaces, so a space terminates each word and leads to the only final state.
_END_OF_WORD = " "
_FINAL_STATE = 0
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
)


def compile_transducer(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Compile a word-to-ids mapping into a transducer, serialized as an Arrow IPC file.

    Each arc emits the remaining common id prefix of all words that pass through it. Emitting ids
    as early as possible makes states with identical arcs equivalent, so deduplicating them
    minimizes the automaton.
    """
    states: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(
        words: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            arc_words = list(group)
            prefix = (
                commonprefix([ids for _, ids in arc_words])
                if arc_words[1:]
                else arc_words[0][1]
            )
            target = (
                _FINAL_STATE
                if label == ord(_END_OF_WORD)
                else build_state(arc_words, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted(
            ((word + _END_OF_WORD).encode(), tuple(ids))
            for word, ids in entries.items()
        ),
        0,
        0,
    )
    columns = {
        "key": [
            state << 8 | label for arcs, state in states.items() for label, _, _ in arcs
        ],
        "target": [target for arcs in states for _, target, _ in arcs],
        "ids": [ids for arcs in states for _, _, ids in arcs],
    }
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(pa.record_batch(columns, schema=_ARC_SCHEMA))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer memory-mapped from a local file. Arcs are sorted by state and label."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.keys = arcs["key"].to_numpy()
        self.targets = arcs["target"].to_numpy()
        self.outputs = arcs["ids"]

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their ids, advancing all words one byte per step."""
        labels, offsets = get_string_buffers(
            pc.binary_join_element_wise(words, _END_OF_WORD, "")
        )
        accepted = np.zeros(len(words), bool)
        arc_path = np.zeros(len(labels), np.int64)
        active = np.arange(len(words) if len(self.keys) else 0)
        # The start state is stored last.
        positions = offsets[active]
        states = np.repeat(self.keys[-1:] >> 8, len(active))
        while len(active):
            lookup_keys = states << 8 | labels[positions]
            arc_path[positions] = arcs = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            states = self.targets[arcs]
            accepted[active[has_arc & (states == _FINAL_STATE)]] = True
            pending = has_arc & (states != _FINAL_STATE)
            active = active[pending]
            positions = positions[pending] + 1
            states = states[pending]
        lengths = np.diff(offsets)
        emitted = self.outputs.take(arc_path[accepted.repeat(lengths)])
        word_offsets = emitted.offsets.to_numpy()[lengths_to_offsets(lengths[accepted])]
        return accepted, to_list_array(word_offsets, emitted.flatten())
