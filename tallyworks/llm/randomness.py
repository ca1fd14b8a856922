"""Statistical tests of whether tokens are uniformly random strings over their encoding alphabet."""

import math
import string

import numpy as np

from tallyworks.llm.arrays import group_start_mask, parent_indices

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "base16": string.digits + "abcdef",
    "base16_upper": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
}
_ALPHABETS = [alphabet.encode() for alphabet in ENCODINGS.values()]
_SIZES = np.array([len(alphabet) for alphabet in _ALPHABETS])
_VALUES = np.array(
    [[alphabet.find(code) for code in range(128)] for alphabet in _ALPHABETS]
)
# Character classes: 0 for digits and punctuation, 1 for uppercase, 2 for lowercase.
_CLASSES = np.array(
    [chr(code).isupper() + 2 * chr(code).islower() for code in range(128)]
)
_CLASS_PROBABILITIES = np.array(
    [np.bincount(_CLASSES[list(a)], minlength=3) / len(a) for a in _ALPHABETS]
)


def infer_encodings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the narrowest encoding that matches each token, or -1 if none does.

    Tokens with a single character class are treated as numbers or words and also get -1.
    """
    char_masks = (_VALUES >= 0).T @ (1 << np.arange(len(ENCODINGS)))
    token_masks = np.bitwise_and.reduceat(char_masks[data], offsets[:-1])
    n_classes = np.bitwise_count(
        np.bitwise_or.reduceat(1 << _CLASSES[data], offsets[:-1])
    )
    narrowest = np.bitwise_count((token_masks - 1) & ~token_masks).astype(np.int64)
    return np.where((token_masks > 0) & (n_classes > 1), narrowest, -1)


def randomness_p_values(
    data: np.ndarray, offsets: np.ndarray, encodings: np.ndarray
) -> np.ndarray:
    """Return each token's p-value under the null hypothesis that it is uniformly random.

    P-values are roughly uniform for keys and near 0 for words and identifiers. The individual
    tests are combined with Simes' method, which allows for correlation between them.
    """
    lengths = np.diff(offsets)
    sizes = _SIZES[encodings]
    token_idx = parent_indices(lengths)
    values = _VALUES[encodings[token_idx], data]
    z_scores = (values - (sizes[token_idx] - 1) / 2) / np.sqrt(
        (sizes[token_idx] ** 2 - 1) / 12
    )
    p_values = np.sort(
        [
            _symbol_uniformity_test(token_idx, values, lengths, sizes),
            _class_uniformity_test(
                token_idx, _CLASSES[data], lengths, _CLASS_PROBABILITIES[encodings]
            ),
            _runs_test(z_scores > 0, offsets),
            _serial_correlation_test(z_scores, offsets),
        ],
        axis=0,
    )
    return (p_values * len(p_values) / np.arange(1, len(p_values) + 1)[:, None]).min(
        axis=0
    )


def _symbol_uniformity_test(
    token_idx: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    alphabet_sizes: np.ndarray,
) -> np.ndarray:
    """Run Pearson's chi-squared test on each token's symbol frequencies.

    Tokens are often shorter than their alphabet, so the asymptotic distribution does not apply.
    The distribution is instead matched to the statistic's exact first three moments at each length.
    """
    cells = np.sort(token_idx << 8 | values)
    starts = np.flatnonzero(group_start_mask(cells))
    counts = np.diff(starts, append=len(cells))
    n, k = lengths.astype(float), alphabet_sizes
    statistic = np.bincount(cells[starts] >> 8, counts**2, len(lengths)) * k / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    adjusted_statistic = dof + (statistic - (k - 1)) * np.sqrt(2 * dof / variance)
    return _chi_squared_tail(adjusted_statistic, dof)


def _class_uniformity_test(
    token_idx: np.ndarray,
    classes: np.ndarray,
    lengths: np.ndarray,
    class_probs: np.ndarray,
) -> np.ndarray:
    """Run a chi-squared test on the three character classes, for more power on short tokens."""
    observed = np.bincount(3 * token_idx + classes, minlength=class_probs.size).reshape(
        -1, 3
    )
    expected = class_probs * lengths[:, None]
    statistic = (
        (observed - expected) ** 2 / np.where(class_probs > 0, expected, 1)
    ).sum(axis=1)
    return _chi_squared_tail(statistic, (class_probs > 0).sum(axis=1) - 1)


def _runs_test(is_high: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Test runs above and below the alphabet's midpoint, where a run ends with probability 1/2."""
    n_pairs = np.diff(offsets) - 1
    n_transitions = _sum_within_tokens(is_high != np.roll(is_high, -1), offsets)
    return 2 * _normal_tail(np.abs(2 * n_transitions - n_pairs) / np.sqrt(n_pairs))


def _serial_correlation_test(z_scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Test each token's symbol values for lag-1 autocorrelation."""
    products = _sum_within_tokens(z_scores * np.roll(z_scores, -1), offsets)
    return 2 * _normal_tail(np.abs(products) / np.sqrt(np.diff(offsets) - 1))


def _sum_within_tokens(pair_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum adjacent-pair values per token, excluding pairs that cross a token boundary."""
    pair_values = pair_values.astype(float)
    pair_values[offsets[1:] - 1] = 0
    return np.add.reduceat(pair_values, offsets[:-1])


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    return (
        np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float, len(z_scores)) / 2
    )
