"""Extract terms from text: lowercase words and their prefix stems, such as ``idio*``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import group_start_mask, parent_indices_at, parent_indices
from tallyworks.llm.words import PUNCTUATION, Words

# Prefix stems let one term match all inflections of a word in any language that inflects by suffix.
STEM_LENGTHS = (4, 5, 6)


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (row ID, term ID) pairs as two arrays, plus the term vocabulary."""
    words, word_ids, forms = _word_forms(texts)
    encoded = forms.dictionary_encode()
    term_ids = _reshape_by_word(encoded.indices)[word_ids]
    return *_distinct_pairs(parent_indices(words.counts), term_ids), encoded.dictionary


def match_known_terms(
    texts: pa.Array, known_terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row ID, term ID) pairs for the ``known_terms`` found in ``texts``."""
    words, word_ids, forms = _word_forms(texts)
    term_ids = _reshape_by_word(pc.index_in(forms, known_terms))
    matches = np.flatnonzero((term_ids.max(axis=1) >= 0)[word_ids])
    return _distinct_pairs(
        parent_indices_at(words.offsets, matches), term_ids[word_ids[matches]]
    )


def _word_forms(texts: pa.Array) -> tuple[Words, np.ndarray, pa.Array]:
    """Return the words, their IDs, and the normalised vocabulary followed by its stems by length."""
    words = Words.split(texts, PUNCTUATION)
    word_ids, vocabulary = words.numbered()
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), "«»„“”‘’¡¿…–— ")
    lengths = pc.utf8_length(normalized).to_numpy()
    forms = [normalized]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
        )
        forms.append(pc.if_else(lengths >= length, stems, None))
    return words, word_ids, pa.concat_arrays(forms)


def _reshape_by_word(term_ids: pa.Array) -> np.ndarray:
    return term_ids.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1).T


def _distinct_pairs(
    row_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort((row_ids[:, None] << 32 | term_ids)[term_ids >= 0])
    keys = keys[group_start_mask(keys)]
    return keys >> 32, keys & 0xFFFFFFFF
