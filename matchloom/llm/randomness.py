"""Statistical tests of whether a token is uniformly random over its alphabet (based on Knuth, vol. 2, section 3.3)."""

import math
import operator
import string
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

# Alphabets used to encode secret keys, smallest first. A token's encoding is the first that contains all its symbols.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_SYMBOL_SETS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}
_DECODE_TABLES = {
    name: bytes.maketrans(symbols.encode(), bytes(range(len(symbols))))
    for name, symbols in ENCODINGS.items()
}

_CHAR_CLASS_TABLE = str.maketrans(
    string.digits + string.ascii_letters + "+/-_",
    "0" * 10 + "a" * 26 + "A" * 26 + "+" * 4,
)
_CHAR_CLASS_PROBABILITIES = {
    name: {
        char_class: n / len(alphabet)
        for char_class, n in Counter(alphabet.translate(_CHAR_CLASS_TABLE)).items()
    }
    for name, alphabet in ENCODINGS.items()
}

# Three of the tests are cached because they depend only on a few small counts that often recur across tokens.
_CACHE_SIZE = 4_096


def infer_encoding(token: str) -> str | None:
    return next(
        (name for name, symbols in _SYMBOL_SETS.items() if symbols.issuperset(token)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests using Fisher's method.

    The result is approximately uniform for random tokens and close to 0 for structured ones.
    """
    values = token.encode().translate(_DECODE_TABLES[encoding])
    classes = token.translate(_CHAR_CLASS_TABLE)
    alphabet_size = len(ENCODINGS[encoding])
    class_probs = _CHAR_CLASS_PROBABILITIES[encoding]
    p_values = (
        symbol_uniformity_p_value(values, alphabet_size),
        class_uniformity(classes, class_probs),
        runs(classes, class_probs),
        serial_correlation_p_value(values, alphabet_size),
    )
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def symbol_uniformity_p_value(values: Sequence[int], size: int) -> float:
    """Return the p-value of a chi-squared test that all symbols of the alphabet are equally likely."""
    counts = list(map(values.count, set(values)))
    return _symbol_frequency_p_value(math.sumprod(counts, counts), len(values), size)


@lru_cache(maxsize=_CACHE_SIZE)
def _symbol_frequency_p_value(squares: int, length: int, size: int) -> float:
    return chi_squared_tail(squares * size / length - length, size - 1)


def class_uniformity(classes: str, shares: dict[str, float]) -> float:
    """Return the p-value of a chi-squared test on character classes: digit, lowercase, uppercase and punctuation.

    Unlike the per-symbol test, this has statistical power even on short tokens.
    """
    return _char_class_p_value(
        tuple(map(classes.count, shares)), len(classes), tuple(shares.values())
    )


@lru_cache(maxsize=_CACHE_SIZE)
def _char_class_p_value(
    counts: tuple[int, ...], length: int, shares: tuple[float, ...]
) -> float:
    expected_counts = (length * prob for prob in shares)
    statistic = sum(
        (observed - expected) ** 2 / expected
        for observed, expected in zip(counts, expected_counts)
    )
    return chi_squared_tail(statistic, len(shares) - 1)


def runs(classes: str, shares: dict[str, float]) -> float:
    """Return the p-value of a two-sided runs test on character classes. Words and names have too few runs."""
    return _runs_test_p_value(
        sum(map(operator.ne, classes, classes[1:])),
        len(classes) - 1,
        tuple(shares.values()),
    )


@lru_cache(maxsize=_CACHE_SIZE)
def _runs_test_p_value(changes: int, gaps: int, shares: tuple[float, ...]) -> float:
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in shares) for power in (2, 3)
    )
    variance = gaps * p_same_pair * (1 - p_same_pair) + 2 * (gaps - 1) * (
        p_same_triple - p_same_pair**2
    )
    return _two_sided_p_value(
        (changes - gaps * (1 - p_same_pair)) / math.sqrt(variance)
    )


def serial_correlation_p_value(values: Sequence[int], size: int) -> float:
    """Return the p-value of a two-sided test for lag-1 autocorrelation, as in counters and alphabetical sequences."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    current, following = values[:-1], values[1:]
    # Expanded form of sum((x - mean) * (y - mean)). Every term is a multiple of 0.25, so there is no rounding error.
    cross_sum = (
        math.sumprod(current, following)
        - mean * (sum(current) + sum(following))
        + mean * mean * len(current)
    )
    return _two_sided_p_value(cross_sum / (variance * math.sqrt(len(current))))


def chi_squared_tail(statistic: float, freedom: int) -> float:
    """Evaluate the chi-squared survival function using the finite series for integer degrees of freedom."""
    half_statistic = max(statistic, 0.0) / 2
    is_odd = freedom % 2
    tail = math.erfc(math.sqrt(half_statistic)) if is_odd else 0.0
    term = math.exp(-half_statistic) * (
        2 * math.sqrt(half_statistic / math.pi) if is_odd else 1.0
    )
    for i in range(freedom // 2):
        tail += term
        term *= half_statistic / (i + 1 + is_odd / 2)
    return min(tail, 1.0)


def _two_sided_p_value(score: float) -> float:
    return math.erfc(abs(score) / math.sqrt(2))
