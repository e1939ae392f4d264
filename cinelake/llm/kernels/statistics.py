"""Document-level text statistics that are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.kernels.blocks import (
    iter_blocks,
    get_string_buffers,
    offsets_to_segment_ids,
    to_string_array,
    split_words,
)

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:?",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    "length",
    "word_length",
    "short_words",
    "stutter",
    "repeated_words",
    "repeated_pairs",
    *_BYTE_CLASSES,
)

_BLOCK_BYTES = 2**20


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: ratios and two log lengths on a similar scale."""
    block_stats = [
        _compute_block_statistics(to_string_array(texts[block]))
        for block in iter_blocks(texts, _BLOCK_BYTES)
    ]
    return np.concatenate([np.empty((0, len(STATISTICS))), *block_stats])


def _compute_block_statistics(texts: pa.StringArray) -> np.ndarray:
    words, offsets = split_words(texts)
    text_ids = offsets_to_segment_ids(offsets)
    word_counts = np.diff(offsets)
    word_lengths = pc.utf8_length(words).to_numpy()
    # Include the text id in the key so that word ids only match within the same text.
    word_ids = _factorize(text_ids << 32 | words.dictionary_encode().indices.to_numpy())

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(word_counts, 1)

    prev_word_ids = np.roll(word_ids, 1)
    prev_word_ids[offsets[:-1][word_counts > 0]] = len(word_ids)
    columns = [
        np.log1p(word_counts) / 10,
        np.log1p(mean_per_text(word_lengths)) / 3,
        mean_per_text(word_lengths <= 3),
        mean_per_text(word_ids == prev_word_ids),
        mean_per_text(_is_duplicate(word_ids)),
        mean_per_text(_is_duplicate(_factorize(prev_word_ids << 32 | word_ids))),
    ]
    return np.column_stack([*columns, _byte_class_ratios(texts)])


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as consecutive integers in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _byte_class_ratios(texts: pa.StringArray) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES)
    byte_to_class = np.full(256, num_classes, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(chars.encode())] = class_id
    text_bytes, offsets = get_string_buffers(texts)
    classes = np.frombuffer(
        text_bytes.tobytes().translate(byte_to_class.tobytes()), np.uint8
    )
    positions = np.flatnonzero(classes < num_classes)
    bins = (
        offsets_to_segment_ids(np.searchsorted(positions, offsets)) * num_classes
        + classes[positions]
    )
    counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]
