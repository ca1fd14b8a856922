"""Vectorized SentencePiece BPE encoding and decoding over Arrow arrays.

Encoding starts from single characters and tracks the adjacent pairs that can merge into a piece.
The highest-scoring pair is merged first (leftmost on ties), and the two pairs that the result forms
with its neighbours become merge candidates. User-defined pieces are split out beforehand and never
merge. Out-of-vocabulary characters use byte fallback if available, or else the unknown piece.
"""

import heapq
import re
import struct
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.arrays import (
    binary_array,
    binary_buffers,
    list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices_at,
    expand_ranges,
)

# Field numbers and enum values from the SentencePiece model protobuf.
PIECES, TRAINER, NORMALIZER, DENORMALIZER = 1, 2, 3, 5
SPELLING, SCORE, KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
SPACE_MARK, DEFAULT_UNKNOWN_SURFACE = "▁", " ⁇ "

# Longer words use a heap, because rescanning their candidate pairs on every merge is quadratic.
MAX_SCANNED_SYMBOLS = 48

_NO_MERGE = 2**31 - 1
_SPACE = ord(" ")


class PieceModel:
    """The vocabulary and merge rules of a serialized SentencePiece BPE model.

    Normalisation is delegated to the sentencepiece library, for which the rules are precompiled.
    Raises ``ValueError`` if the model is not BPE, or has unused pieces, denormalisation rules,
    unescaped whitespace or whitespace as a suffix.
    """

    def __init__(self, model_bytes: bytes):
        model = _parse_protobuf(model_bytes)
        pieces = [_parse_singular_fields(piece) for piece in model[PIECES]]
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(model.get(field_number, [])))
            for field_number in (TRAINER, NORMALIZER, DENORMALIZER)
        )
        self._kinds = np.array([piece.get(KIND, NORMAL) for piece in pieces])
        if not (
            trainer.get(MODEL_TYPE) == BPE_MODEL_TYPE
            and normalizer.get(ESCAPE_SPACES, True)
            and not (trainer.get(SPACE_AS_SUFFIX) or denormalizer.get(CHARACTER_MAP))
            and set(self._kinds) <= {NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE}
        ):
            raise ValueError("this is not a BPE model of a supported kind")
        self._prefix = " " if normalizer.get(DUMMY_PREFIX, True) else ""
        self._squeezes = normalizer.get(SQUEEZE_SPACES, True)
        has_rules = self._squeezes or normalizer.get(CHARACTER_MAP)
        self._rules = (
            SentencePieceProcessor(model_proto=model_bytes) if has_rules else None
        )
        self._size = len(pieces)
        self._has_bytes = trainer.get(BYTE_FALLBACK)
        self._unknown = int(np.argmax(self._kinds == UNKNOWN))

        surfaces, user_ids, self._ids, self._byte_ids = (
            [],
            {},
            {},
            np.full(256, self._unknown),
        )
        for piece_id, (piece, kind) in enumerate(zip(pieces, self._kinds)):
            piece_text = piece[SPELLING].decode().replace(SPACE_MARK, " ")
            if kind in (NORMAL, USER_DEFINED):
                (self._ids if kind == NORMAL else user_ids)[piece_text] = piece_id
                surfaces.append(piece_text.encode())
            elif kind == BYTE:
                surfaces.append(
                    bytes.fromhex(piece_text.removeprefix("<0x").removesuffix(">"))
                )
                self._byte_ids[surfaces[-1][0]] = piece_id
            else:
                unknown_surface = trainer.get(
                    UNKNOWN_SURFACE, DEFAULT_UNKNOWN_SURFACE.encode()
                )
                surfaces.append(unknown_surface if kind == UNKNOWN else b"")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._spans_words = any(" " in piece.lstrip(" ") for piece in self._ids)
        self._fixed = pa.array([*user_ids], pa.string())
        self._fixed_ids = np.int64([*user_ids.values()])
        longest_first = sorted(user_ids, key=len, reverse=True)
        self._fixed_pattern = re.compile(
            "|".join(map(re.escape, longest_first)).encode()
        )

        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in self._ids.items()
            if len(piece) == 1
        }
        self._letters = pd.Index(char_ids)
        self._letter_ids = np.array([*char_ids.values(), 0])
        scores = [
            struct.unpack("<f", piece.get(SCORE, bytes(4)))[0] for piece in pieces
        ]
        self._list_merges(np.unique(np.negative(scores), return_inverse=True)[1])

    def _list_merges(self, priorities: np.ndarray) -> None:
        """Build the merge table from every two-symbol split of a piece. Missing pairs map to -1."""

        def get_symbol_id(text: str) -> int | None:
            return self._ids.get(
                text, self._size + ord(text) if len(text) == 1 else None
            )

        merges = {}
        for piece, piece_id in self._ids.items():
            for split in range(1, len(piece)):
                left = get_symbol_id(piece[:split])
                right = get_symbol_id(piece[split:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = (int(priorities[piece_id]), piece_id)
        self._merges, self._pairs = merges, pd.Index(merges)
        self._priorities, self._merged = np.array([*merges.values(), (_NO_MERGE, 0)]).T

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, without BOS or EOS. Empty text yields an empty list."""
        data, offsets = binary_buffers(
            pc.replace_substring(self._normalized(texts), SPACE_MARK, " ")
        )
        starts = self._word_starts(data, offsets)
        words = binary_array(starts, data).view(pa.string()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        if self._has_bytes:
            return list_array(offsets, ids.values)
        return self._with_unknowns_joined(ids.values.to_numpy(), offsets)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._rules is not None:
            return pa.array(
                map(self._rules.normalize, texts.to_pylist()), pa.large_string()
            )
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        return pc.if_else(pc.equal(texts, ""), "", prefixed)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries that no piece can span, so each distinct word is encoded only once."""
        is_start = np.zeros(len(data) + 1, dtype=bool)
        if not self._spans_words:
            is_space = data == _SPACE
            is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[offsets] = True
        for text_bounds in pairwise(offsets if self._fixed else []):
            for match in self._fixed_pattern.finditer(data, *text_bounds):
                is_start[slice(*match.span())] = False
                is_start[match.start()] = is_start[match.end()] = True
        return np.flatnonzero(is_start)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer(
            binary_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = code_points.astype(np.int64)
        char_idx = self._letters.get_indexer(code_points)
        # A merge overwrites the left symbol with the merged piece id and the right symbol with -1.
        symbols = np.where(
            char_idx < 0, self._size + code_points, self._letter_ids[char_idx]
        )

        user_defined_idx = pc.index_in(words, self._fixed).fill_null(-1).to_numpy()
        is_user_defined = user_defined_idx >= 0
        symbols[np.repeat(is_user_defined, lengths)] = -1
        symbols[offsets[:-1][is_user_defined]] = self._fixed_ids[
            user_defined_idx[is_user_defined]
        ]

        is_short = ~is_user_defined & (lengths <= MAX_SCANNED_SYMBOLS)
        self._merge_together(symbols, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_user_defined & ~is_short):
            word_slice = slice(*offsets[word_idx : word_idx + 2])
            symbols[word_slice] = self._merge_by_heap(symbols[word_slice].tolist())

        remaining = np.flatnonzero(symbols >= 0)
        return self._with_byte_fallback(
            symbols[remaining], np.searchsorted(remaining, offsets)
        )

    def _merge_together(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE to many words in place, merging each word's best pair on every iteration."""
        positions = expand_ranges(starts, lengths)
        symbols = result[positions]
        candidates = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            candidates[offsets[1:] - 1] = -1
            rank_keys = self._priorities[candidates] << 32 | np.arange(len(candidates))
            best_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
            can_merge = best_keys >> 32 != _NO_MERGE
            left = best_keys[can_merge] & 0xFFFFFFFF
            symbols[left] = result[positions[left]] = self._merged[candidates[left]]
            result[positions[left + 1]] = -1
            next_symbols = symbols.take(left + 2, mode="wrap")
            candidates[left] = self._pairs.get_indexer(
                symbols[left] << 32 | next_symbols
            )
            candidates[left - 1] = self._pairs.get_indexer(
                symbols[left - 1] << 32 | symbols[left]
            )

            is_active = np.repeat(can_merge, lengths)
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            positions = positions[active]
            symbols = symbols[active]
            candidates = candidates[active]
            lengths = lengths[can_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE to one word using a heap, skipping stale entries whose symbols have changed."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < size:
                pair = symbols[left] << 32 | symbols[right]
                if pair in self._merges:
                    heapq.heappush(heap, (self._merges[pair][0], left, right, pair))

        for pos in range(size):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merges[pair][1], -1
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        is_unknown = symbols >= self._size
        code_points = (symbols[is_unknown] - self._size).astype("<u4")
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self._size] = self._byte_ids[utf8_bytes]
        return list_array(lengths_to_offsets(widths)[offsets], ids)

    def _with_unknowns_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        is_known = ids != self._unknown
        keep_mask = np.ones(len(ids) + 1, dtype=bool)
        keep_mask[1:-1] = is_known[1:] | is_known[:-1]
        keep_mask[offsets] = True
        return list_array(lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Raises ``IndexError`` for an out-of-vocabulary id."""
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(list_lengths(ids))
        data, piece_offsets = binary_buffers(self._surfaces.take(flat_ids))
        special_pos = np.flatnonzero(
            np.isin(self._kinds, (UNKNOWN, CONTROL))[flat_ids.to_numpy()]
        )
        rows_with_special = set(parent_indices_at(offsets, special_pos).tolist())
        texts = []
        for row, utf8_bytes in enumerate(
            binary_array(piece_offsets[offsets], data).to_pylist()
        ):
            piece_ids = flat_ids.to_numpy()[offsets[row] : offsets[row + 1]]
            if row in rows_with_special:
                runs = (
                    list(run) for _, run in groupby(piece_ids, self._kinds.__getitem__)
                )
                parts = (b"".join(self._surfaces.take(run).to_pylist()) for run in runs)
                text = "".join(map(_decode_utf8, parts))
                piece_ids = piece_ids[self._kinds[piece_ids] != CONTROL]
            else:
                text = _decode_utf8(utf8_bytes)
            texts.append(self._without_prefix(text, piece_ids))
        return pa.array(texts, pa.string())

    def _without_prefix(self, text: str, ids: np.ndarray) -> str:
        """Strip the first piece's leading space.

        If the model removes extra whitespace, continue past pieces that are just a single space.
        """
        for piece_id in ids if self._prefix or self._squeezes else []:
            if self._kinds[piece_id] not in (NORMAL, USER_DEFINED):
                break
            text = text.removeprefix(" ")
            if not (self._squeezes and self._surfaces[piece_id].as_py() == b" "):
                break
        return text


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _parse_protobuf(data: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while data[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(data[start:pos]))

    while pos < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            value, pos = data[pos : pos + length], pos + length
        fields.setdefault(field_number, []).append(value)
    return fields


def _parse_singular_fields(data: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf(data).items()
    }
