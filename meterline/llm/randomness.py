"""Statistical tests, as column expressions, that distinguish random keys from ordinary tokens.

A token's encoding is the smallest alphabet containing all its characters. Four statistics measure
its deviation from uniform sampling of that alphabet: chi-squared over characters, chi-squared over
character classes, a runs test, and serial correlation. For a random token the combined statistic
follows a chi-squared distribution. For names, paths and prose it grows with length, so a short
token must look very random to be flagged, while a long one is allowed more deviation.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.columns import record, total
from meterline.llm.expressions import array_sum, let

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper-case hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower-case base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-case base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

# Character classes for the runs test, and finer-grained classes for the frequency test.
_SPECIAL_CHARS = "+/-_"
_RUN_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, _SPECIAL_CHARS)
_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[+/_-]+"
_CHAR_CLASSES = (
    digits,
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "aeiou",
    "hlnrst",
    "bcdfgjkmpqvwxyz",
    _SPECIAL_CHARS,
)

# Assumed minimum contribution of each character of an ordinary token to the combined statistic.
ORDINARY_EFFECT_SIZE = 1.2


def p_ordinary(token: Column) -> Column:
    """Return the p-value for the null hypothesis that a token is ordinary (not random).

    Returns 1 for plain words, plain numbers and tokens that fit no known alphabet.
    """
    encodings = F.array(*map(_alphabet_stats, ALPHABETS.values()))
    matching_encodings = F.filter(
        encodings, lambda encoding: F.btrim(token, encoding["alphabet"]) == ""
    )

    def compute_p_value(encoding: Column) -> Column:
        expected = F.sqrt(
            ORDINARY_EFFECT_SIZE * F.length(token) + encoding["freedom"] - 1
        )
        # The square root of a non-central chi-squared variable is roughly normal with variance 1.
        return _normal_cdf(F.sqrt(_nonrandomness_statistic(token, encoding)) - expected)

    is_word_or_number = token.rlike("^([0-9]+|[A-Z]+|[A-Z]?[a-z]+)$")
    p_value = F.get(F.transform(F.slice(matching_encodings, 1, 1), compute_p_value), 0)
    return F.coalesce(F.when(~is_word_or_number, p_value), F.lit(1.0))


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value significant under Benjamini-Hochberg, or null if there is none."""

    def filter_significant(sorted_p_values: Column) -> Column:
        return F.filter(
            sorted_p_values, lambda p, i: p * F.size(sorted_p_values) <= fdr * (i + 1)
        )

    return F.array_max(let(F.sort_array(p_values), filter_significant))


def _alphabet_stats(alphabet: str) -> Column:
    """Build a struct with the alphabet, its expected class probabilities and degrees of freedom."""

    def get_class_probs(char_classes: tuple[str, ...]) -> list[float]:
        return [
            len(set(chars) & set(alphabet)) / len(alphabet) for chars in char_classes
        ]

    return record(
        alphabet=F.lit(alphabet),
        shares=F.lit(get_class_probs(_CHAR_CLASSES)),
        # Degrees of freedom: the classes present minus one, plus one for each of the other 3 tests.
        freedom=F.lit(sum(prob > 0 for prob in get_class_probs(_CHAR_CLASSES)) + 2),
        two_alike=F.lit(sum(prob**2 for prob in get_class_probs(_RUN_CHAR_CLASSES))),
        three_alike=F.lit(sum(prob**3 for prob in get_class_probs(_RUN_CHAR_CLASSES))),
    )


def _nonrandomness_statistic(token: Column, encoding: Column) -> Column:
    z_scores = (
        _uniformity_z_score(token, encoding),
        _runs_z_score(token, encoding),
        _serial_correlation_z_score(token, encoding),
    )
    return total([_char_class_chi_squared(token, encoding), *(z**2 for z in z_scores)])


def _uniformity_z_score(token: Column, encoding: Column) -> Column:
    """Compute chi-squared over characters, as a z-score via the Wilson-Hilferty transformation."""
    length = F.length(token)
    alphabet_size = F.length(encoding["alphabet"])
    squared_counts = F.transform(
        F.split(encoding["alphabet"], ""),
        lambda char: (length - F.length(F.replace(token, char))) ** 2,
    )
    chi_squared = alphabet_size * array_sum(squared_counts) / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    return (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)


def _char_class_chi_squared(token: Column, encoding: Column) -> Column:
    """Compute chi-squared over character classes, a test that has power even for short tokens."""
    length = F.length(token)
    counts = F.array(
        *[length - F.length(F.translate(token, chars, "")) for chars in _CHAR_CLASSES]
    )

    def compute_term(count: Column, prob: Column) -> Column:
        return F.when(
            prob > 0, (count - length * prob) ** 2 / (length * prob)
        ).otherwise(0.0)

    return array_sum(F.zip_with(counts, encoding["shares"], compute_term))


def _runs_z_score(token: Column, encoding: Column) -> Column:
    """Compute the z-score of the number of transitions between character classes."""
    num_pairs = F.length(token) - 1
    p_same_pair = encoding["two_alike"]
    p_same_triple = encoding["three_alike"]
    transitions = F.regexp_count(token, F.lit(_RUN_PATTERN)) - 1
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair * p_same_pair
    )
    return (transitions - num_pairs * (1 - p_same_pair)) / F.sqrt(variance)


def _serial_correlation_z_score(token: Column, encoding: Column) -> Column:
    """Compute the z-score of the lag-1 autocorrelation of the characters' alphabet positions."""
    num_pairs = F.length(token) - 1
    alphabet_size = F.length(encoding["alphabet"])
    centred = F.transform(
        F.split(token, ""),
        lambda char: F.instr(encoding["alphabet"], char) - (alphabet_size + 1) / 2,
    )

    def multiply_adjacent(values: Column) -> Column:
        return F.transform(
            values, lambda value, i: value * F.zeroifnull(F.get(values, i - 1))
        )

    return array_sum(let(centred, multiply_adjacent)) / (
        (alphabet_size * alphabet_size - 1) / 12 * F.sqrt(num_pairs)
    )


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015 (logistic form, Bowling et al.)."""
    return let(z_score, lambda z: 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3)))
