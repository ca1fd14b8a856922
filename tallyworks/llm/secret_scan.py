"""Detect and redact passwords, keys and tokens using regex patterns and randomness tests."""

import re
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import (
    binary_array,
    binary_buffers,
    lengths_to_offsets,
    parent_indices_at,
    expand_ranges,
)
from tallyworks.llm.documents import text_or_empty
from tallyworks.llm.randomness import ENCODINGS, infer_encodings, randomness_p_values
from tallyworks.llm.shards import Columns, append_shard_columns, map_shards
from tallyworks.llm.words import Words

# Known secret kinds: (regex whose last group captures the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = [*PATTERNS, *ENCODINGS]

# Lower bounds of the length bins. Tokens are compared within the same encoding and bin.
LENGTH_BINS = np.array([16, 20, 24, 32, 48, 64, 128])
# Candidate minimum p-values for reporting a token as a secret, from lenient to strict.
CUTOFFS = np.array([0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1])
# Identifiers this long rarely reach any cutoff, so such bands are assumed to have at least one key.
PRESUMED_KEY_LENGTH = 32

_SEPARATORS = bytes(set(range(256)) - set("".join(ENCODINGS.values()).encode()))
_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int>>, clean_text string"
)


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Add ``secrets``, sorted by start and then :data:`KINDS` order, and redacted ``clean_text``.

    Each secret has a ``kind`` and a ``start`` and exclusive ``end`` in code points. In
    ``clean_text``, each group of overlapping secrets is replaced by one ``placeholder``.

    Every full match of one of :data:`PATTERNS` is a secret. So is any other token of 16 or more
    characters that meets the p-value cutoff for its encoding and length; its kind is that encoding.
    Cutoffs are calibrated in a first pass over the corpus; see :func:`randomness_cutoffs`.
    """
    scan = partial(_scan, randomness_cutoffs(docs, false_discovery_rate), placeholder)
    return append_shard_columns(docs, scan, _RESULT_SCHEMA, text_or_empty())


def randomness_cutoffs(docs: DataFrame, false_discovery_rate: float) -> np.ndarray:
    """Return the minimum p-value for reporting a token in each band (encoding and length bin).

    Random tokens have uniform p-values and other tokens have p-values near 0. The count of distinct
    tokens above the strictest cutoff therefore estimates the random tokens in a band (Storey,
    2002), and any excess above a lower cutoff counts as false positives. Each band uses the most
    lenient cutoff within the false discovery rate. Short tokens are hard to tell from identifiers,
    so they get strict cutoffs where identifiers are common; nearly all long keys are still found.
    """
    schema = "token binary, band int, cutoffs_reached int"
    tokens = map_shards(docs.select(text_or_empty()), _score_tokens, schema)
    histogram = tokens.groupBy("band", "cutoffs_reached").agg(
        F.count_distinct(F.xxhash64("token"))
    )
    n_passing = np.zeros((len(ENCODINGS) * len(LENGTH_BINS), len(CUTOFFS)))
    for band, cutoffs_reached, count in histogram.collect():
        n_passing[band, :cutoffs_reached] += count
    pseudocounts = np.tile(LENGTH_BINS >= PRESUMED_KEY_LENGTH, len(ENCODINGS))[:, None]
    n_random = (n_passing[:, -1:] + pseudocounts) / (1 - CUTOFFS[-1])
    is_within_fdr = n_random * (1 - CUTOFFS) >= (1 - false_discovery_rate) * n_passing
    is_within_fdr[:, -1] = True
    return CUTOFFS[is_within_fdr.argmax(axis=1)].reshape(
        len(ENCODINGS), len(LENGTH_BINS)
    )


class _CandidateTokens(NamedTuple):
    """Candidate secrets in a shard.

    ``spellings`` holds the token bytes, ``texts`` the row indices and ``chances`` the p-values.
    Each band id identifies an (encoding, length bin) pair.
    """

    spellings: pa.Array
    texts: np.ndarray
    starts: np.ndarray
    bands: np.ndarray
    chances: np.ndarray


def _extract_candidates(texts: pa.Array) -> _CandidateTokens:
    words = Words.split(texts, _SEPARATORS)
    lengths = np.diff(words.edges)[::2]
    is_long = lengths >= LENGTH_BINS[0]
    starts = words.starts[is_long]
    lengths = lengths[is_long]
    data = words.data[expand_ranges(starts, lengths)]
    offsets = lengths_to_offsets(lengths)
    encodings = infer_encodings(data, offsets)
    is_known = encodings >= 0
    tokens = binary_array(offsets, data).filter(is_known)
    starts = starts[is_known]
    lengths = lengths[is_known]
    encodings = encodings[is_known]

    doc_idx = parent_indices_at(words.text_offsets, starts)
    continuation_positions = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = np.array([starts, words.text_offsets[doc_idx]])
    token_starts, doc_starts = byte_offsets - np.searchsorted(
        continuation_positions, byte_offsets
    )
    bands = encodings * len(LENGTH_BINS) + parent_indices_at(LENGTH_BINS, lengths)
    p_values = randomness_p_values(*binary_buffers(tokens), encodings)
    return _CandidateTokens(tokens, doc_idx, token_starts - doc_starts, bands, p_values)


def _score_tokens(shard: pa.RecordBatch) -> Columns:
    tokens = _extract_candidates(shard["text"])
    cutoffs_reached = np.searchsorted(CUTOFFS, tokens.chances, side="right")
    columns = {
        "token": tokens.spellings,
        "band": tokens.bands,
        "cutoffs_reached": cutoffs_reached,
    }
    return pa.record_batch(columns).filter(cutoffs_reached > 0)


def _scan(cutoffs: np.ndarray, placeholder: str, shard: pa.RecordBatch) -> Columns:
    texts = shard["text"].to_pylist()
    findings = [[] for _ in texts]
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(shard["text"], pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row], re.ASCII):
                if len(match.groups()[-1]) >= min_length:
                    findings[row].append((match.start(), kind, match.end()))

    tokens = _extract_candidates(shard["text"])
    max_ends = {}
    for token_idx in np.flatnonzero(tokens.chances >= cutoffs.ravel()[tokens.bands]):
        row, start = tokens.texts[token_idx], tokens.starts[token_idx]
        if row not in max_ends:
            max_ends[row] = _running_max_end(findings[row], len(texts[row]))
        end = start + len(tokens.spellings[token_idx].as_py())
        if max_ends[row][start] < end:
            encoding = tokens.bands[token_idx] // len(LENGTH_BINS)
            findings[row].append((start, len(PATTERNS) + encoding, end))

    findings = [sorted(spans) for spans in findings]
    secrets = [
        [(KINDS[kind], start, end) for start, kind, end in spans] for spans in findings
    ]
    secret_type = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    )
    return {
        "secrets": pa.array(secrets, pa.list_(secret_type)),
        "clean_text": [
            _redact(text, spans, placeholder) for text, spans in zip(texts, findings)
        ],
    }


def _running_max_end(spans: list[tuple[int, int, int]], length: int) -> np.ndarray:
    """Return, for each text position, the maximum end of the spans starting at or before it."""
    ends = np.zeros(length, dtype=np.int32)
    for start, _, end in spans:
        ends[start] = max(ends[start], end)
    return np.maximum.accumulate(ends)


def _redact(text: str, spans: list[tuple[int, int, int]], placeholder: str) -> str:
    segments, pos = [], 0
    for start, _, end in spans:
        if start >= pos:
            segments.append(text[pos:start])
        pos = max(pos, end)
    return placeholder.join([*segments, text[pos:]])
