"""Statistical tests for whether a token could have been randomly generated.

Each test returns a p-value under the null hypothesis that the token's symbols were drawn
independently and uniformly from the alphabet of its encoding. Secret keys fit this hypothesis;
words, identifiers, paths and counters do not.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets of common key encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_STRIP_SEPARATORS_TABLE = str.maketrans("", "", "+/-_")


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet that covers ``token``.

    Returns ``None`` for numbers, plain words and tokens that no alphabet covers.
    """
    stripped = token.translate(_STRIP_SEPARATORS_TABLE)
    has_word_casing = stripped.isupper() or stripped.lstrip(ascii_uppercase).islower()
    if stripped.isdigit() or stripped.isalpha() and has_word_casing:
        return None
    symbols = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)),
        None,
    )


def combined_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests with Simes' method, which allows for dependent tests."""
    alphabet = ALPHABETS[encoding]
    values = [alphabet.index(symbol) for symbol in token]
    p_values = [
        symbol_uniformity_p_value(values, len(alphabet)),
        class_uniformity_p_value(token, alphabet),
        runs_p_value(values, len(alphabet)),
        serial_correlation_p_value(values, len(alphabet)),
    ]
    return min(
        p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), start=1)
    )


def symbol_uniformity_p_value(values: Sequence[int], base: int) -> float:
    """Run Pearson's chi-squared test that all symbols are equally likely.

    Keys are often shorter than their alphabet, in which case the asymptotic distribution rejects
    too often. The statistic is therefore compared with a chi-squared distribution that is shifted
    and scaled to match its exact mean, variance and skewness at this sample size.
    """
    n, mean = len(values), base - 1
    statistic = base * sum(count**2 for count in Counter(values).values()) / n - n
    variance = 2 * mean * (n - 1) / n
    third_moment = 4 * mean * (n - 1) * (base + 2 * n - 6) / n**2
    scale = third_moment / (4 * variance)
    dof = variance / (2 * scale**2)
    continuity_correction = base / n
    return _chi_squared_tail(
        dof + (statistic - continuity_correction - mean) / scale, dof
    )


def class_uniformity_p_value(token: str, alphabet: str) -> float:
    """Run Pearson's test on uppercase, lowercase and other counts. Short tokens need this pooling."""
    observed = Counter(map(_character_class, token))
    class_sizes = Counter(map(_character_class, alphabet))
    expected = {
        kind: len(token) * count / len(alphabet) for kind, count in class_sizes.items()
    }
    statistic = sum(
        (observed[kind] - count) ** 2 / count for kind, count in expected.items()
    )
    return _chi_squared_tail(statistic, len(expected) - 1)


def runs_p_value(values: Sequence[int], base: int) -> float:
    """Test for too few or too many runs of symbols from the lower or upper half of the alphabet."""
    num_pairs = len(values) - 1
    transitions = sum((2 * a < base) != (2 * b < base) for a, b in pairwise(values))
    return _two_sided_p_value(
        max(abs(transitions - num_pairs / 2) - 0.5, 0) / math.sqrt(num_pairs / 4)
    )


def serial_correlation_p_value(values: Sequence[int], base: int) -> float:
    """Test for lag-1 autocorrelation between symbol values."""
    mean = (base - 1) / 2
    variance = (base**2 - 1) / 12
    cross_products = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(cross_products / (variance * math.sqrt(len(values) - 1)))


def _character_class(symbol: str) -> tuple[bool, bool]:
    return symbol.isupper(), symbol.islower()


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    z_score = ((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / math.sqrt(
        variance
    )
    return math.erfc(z_score / math.sqrt(2)) / 2
