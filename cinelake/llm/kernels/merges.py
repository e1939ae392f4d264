"""Byte-pair encoding (BPE) with end-of-word suffixes: exact vectorized encoding and decoding."""

import json
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cinelake.llm.kernels.blocks import to_list_array, lengths_to_offsets

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


class BytePairModel:
    """BPE vocabulary and merge table loaded from a config in the ``tokenizers`` library format.

    Words are split with the config's own normalizer and pre-tokenizer, so results match that
    library for every script. The tokenizer must use an end-of-word suffix and drop whitespace;
    otherwise a word's ids would depend on adjacent words. Truncation and padding are not applied.
    """

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description["added_tokens"]
        vocab = model.get("vocab")
        suffix = model.get("end_of_word_suffix")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.rules = json.dumps(description | empty_model)
        self.added = {token["content"]: token["id"] for token in added_tokens}
        if (
            not suffix
            or description["decoder"]
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
            or _build_pre_tokenizer(self.rules)("a ß") != ["a", "ÃŁ"]
        ):
            raise ValueError(
                "need a byte-level BPE with word ends that drops white space"
            )

        alphabet = ByteLevel.alphabet()
        # Indexed by code point: each character's id within a piece and at the end of a piece.
        self.symbols = np.zeros(
            (max(map(ord, alphabet)) + 1 + len(added_tokens), 2), np.int32
        )
        for char in alphabet:
            self.symbols[ord(char)] = vocab[char], vocab[char + suffix]
        # Represent each added token as a single placeholder character outside the alphabet.
        self.stand_ins = {}
        first_placeholder = len(self.symbols) - len(added_tokens)
        for code_point, (token, token_id) in enumerate(
            self.added.items(), first_placeholder
        ):
            self.stand_ins[token], self.symbols[code_point] = [
                chr(code_point)
            ], token_id

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        self.pairs = pa.array(merges[:, 0] << 32 | merges[:, 1])
        self.merged = merges[:, 2]
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.added).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        producer_rank = np.full(len(self.tokens), -1)
        np.maximum.at(producer_rank, self.merged, np.arange(len(merges)))
        if (producer_rank[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError("a merge comes before one that makes one of its parts")

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode words as ids. Words must not contain whitespace or embedded added tokens."""
        word_pieces = [self.stand_ins.get(word) or self._split(word) for word in words]
        flat_pieces = [piece for pieces in word_pieces for piece in pieces]
        code_points = np.frombuffer("".join(flat_pieces).encode("utf-32-le"), "<u4")
        is_end = np.zeros(len(code_points), bool)
        is_end[np.cumsum(np.fromiter(map(len, flat_pieces), np.int64)) - 1] = True
        symbols, is_end = self._merge(
            self.symbols[code_points, is_end.view(np.uint8)], is_end
        )
        piece_offsets = np.concatenate([[0], np.flatnonzero(is_end) + 1])
        return to_list_array(
            piece_offsets[
                lengths_to_offsets(np.fromiter(map(len, word_pieces), np.int64))
            ],
            symbols,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each segment of ``ids`` to space-separated tokens, skipping unknown ids."""
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(offsets, tokens.drop_null()), " ")

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        return _build_pre_tokenizer(self.rules)

    def _merge(
        self, symbols: np.ndarray, is_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each piece's lowest-rank pair, left to right, until no merge applies."""
        no_merge_rank = len(self.pairs)
        keep_mask = np.ones(len(symbols), bool)
        active = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1), is_end)
        while len(active):
            end_indices = np.flatnonzero(is_end[active])
            lengths = np.diff(end_indices, prepend=-1)
            min_ranks = np.minimum.reduceat(ranks, end_indices - lengths + 1).repeat(
                lengths
            )
            still_active = min_ranks < no_merge_rank
            left_indices = _drop_overlaps(
                np.flatnonzero(still_active & (ranks == min_ranks))
            )
            # Store the merged id in the right symbol, which carries the end-of-piece flag.
            right_indices = active[left_indices + 1]
            symbols[right_indices] = self.merged[ranks[left_indices]]
            keep_mask[active[left_indices]] = still_active[left_indices] = False
            active = active[still_active]
            ranks = ranks[still_active]
            changed = np.searchsorted(active, right_indices)
            changed = np.concatenate([changed - 1, changed])
            current = active[changed]
            following = active.take(changed + 1, mode="wrap")
            ranks[changed] = self._ranks(
                symbols[current], symbols[following], is_end[current]
            )
        return symbols[keep_mask], is_end[keep_mask]

    def _ranks(
        self, left: np.ndarray, right: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        keys = pa.array(left.astype(np.int64) << 32 | right, mask=is_boundary)
        return np.array(pc.index_in(keys, self.pairs).fill_null(len(self.pairs)))


def _build_pre_tokenizer(config_json: str) -> Callable[[str], list[str]]:
    tokenizer = Tokenizer.from_str(config_json)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda word: [piece for piece, _ in pre_tokenize(normalize(word))]


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]
