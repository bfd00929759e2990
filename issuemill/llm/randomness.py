"""Statistical randomness tests for tokens, implemented as column expressions.

The null hypothesis is that a token's symbols were drawn uniformly and independently from the
alphabet of its encoding. A small p-value indicates structure, as in words and identifiers.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from issuemill.functions.literals import literal_array
from issuemill.llm.columns import array_sum, let

_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Token pattern and alphabet for each encoding; the first match is used. Base32 and base36 require a
# digit, since a single-case run of letters is far more likely to be a word.
ENCODINGS = {
    "decimal": ("[0-9]+", string.digits),
    "hex": ("[0-9a-f]+", string.digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", string.digits + "ABCDEF"),
    "base32": ("(?=.*[0-9])[A-Z2-7]+", string.ascii_uppercase + "234567"),
    "base36": ("(?=.*[0-9])[0-9a-z]+", string.digits + string.ascii_lowercase),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", string.digits + string.ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", _BASE62),
    "base64": ("[0-9A-Za-z+/]+", _BASE62 + "+/"),
    "base64url": ("[0-9A-Za-z_-]+", _BASE62 + "-_"),
    "mixed": (".+", _BASE62 + "+/-_"),
}
# Character classes, coarse enough that even a short token has usable counts per class.
SYMBOL_CLASSES = {
    "A-Z": str.isupper,
    "a-z": str.islower,
    "0-9": str.isdigit,
    "+/_-": "+/_-".count,
}
# Approximate transition probabilities between character classes in identifiers, which consist of
# single-case or capitalised words, numbers and separators.
NAME_TRANSITION_PROBS = (
    (0.45, 0.42, 0.07, 0.06),
    (0.10, 0.80, 0.04, 0.06),
    (0.08, 0.07, 0.70, 0.15),
    (0.40, 0.40, 0.18, 0.02),
)
# Probability of a vowel in a word: after a vowel, and after any other symbol.
VOWELS = "aeiouAEIOU"
VOWEL_AFTER_VOWEL = 0.2
VOWEL_ELSEWHERE = 0.5


def detect_encoding(token: Column) -> Column:
    """Return the token's encoding: ``name``, ``alphabet``, ``class_sizes`` and ``run_scores``."""
    encodings = literal_array(
        (
            {
                "name": name,
                "alphabet": alphabet,
                "class_sizes": [
                    sum(map(check, alphabet)) for check in SYMBOL_CLASSES.values()
                ],
                "run_scores": [
                    _run_scores(alphabet, with_vowels) for with_vowels in (False, True)
                ],
            }
            for name, (_, alphabet) in ENCODINGS.items()
        ),
        "struct<name string, alphabet string, class_sizes array<int>, run_scores array<struct<"
        "cells array<int>, steps array<array<double>>, variance double, covariance double>>>",
    )
    matching_indices = (
        F.when(token.rlike(f"^{pattern}$"), index)
        for index, (pattern, _) in enumerate(ENCODINGS.values())
    )
    return F.get(encodings, F.coalesce(*matching_indices))


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Combine the test p-values with a Bonferroni correction, valid under any dependence."""
    p_values = run_randomness_tests(token, encoding)
    return let(
        p_values, lambda values: F.least(F.size(values) * F.array_min(values), F.lit(1))
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return p-values for symbol uniformity, class uniformity, runs around the alphabet midpoint,
    serial correlation, and class runs (without and with separate vowel classes).
    """
    alphabet = encoding["alphabet"]
    size = F.length(alphabet)

    def run_basic_tests(centred: Column) -> Column:
        length = F.size(centred)
        products = F.zip_with(
            F.slice(centred, 1, length - 1),
            F.slice(centred, 2, length - 1),
            lambda a, b: a * b,
        )
        return let(
            products,
            lambda lag_products: F.array(
                _symbol_uniformity_p_value(token, length, alphabet),
                _class_uniformity_p_value(token, length, encoding["class_sizes"], size),
                _runs_p_value(lag_products),
                _serial_correlation_p_value(lag_products),
            ),
        )

    def run_all_tests(indices: Column) -> Column:
        centred = let(
            (size - 1) / 2,
            lambda midpoint: F.transform(indices, lambda i: i - midpoint),
        )
        class_runs = F.transform(
            encoding["run_scores"], lambda scores: _class_runs_p_value(indices, scores)
        )
        return F.concat(let(centred, run_basic_tests), class_runs)

    indices = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - 1
    )
    return let(indices, run_all_tests)


def _symbol_uniformity_p_value(
    token: Column, length: Column, alphabet: Column
) -> Column:
    """Run Pearson's test, rescaled to its exact variance and skewness since most bins are empty."""
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(length - F.octet_length(F.replace(token, symbol)), 2),
    )

    def compute_p_value(size: Column) -> Column:
        deviation = (
            array_sum(squared_counts, "double") * size / length - length - (size - 1)
        )
        scale = 2 * length / (size + 2 * length - 6)
        degrees_of_freedom = (size - 1) * (1 - 1 / length) * scale * scale
        return let(
            degrees_of_freedom,
            lambda dof: _chi_squared_tail(dof + scale * deviation, dof),
        )

    return let(F.length(alphabet), compute_p_value)


def _class_uniformity_p_value(
    token: Column, length: Column, class_sizes: Column, size: Column
) -> Column:
    """Run Pearson's test with Yates's correction over the classes present in the alphabet."""

    def compute_term(observed: Column, class_size: Column) -> Column:
        expected = length * (class_size / size)
        return F.try_divide(
            F.pow(F.greatest(F.abs(observed - expected) - 0.5, F.lit(0)), 2), expected
        )

    def compute_p_value(terms: Column) -> Column:
        dof = F.greatest(F.size(terms) - 1, F.lit(1))
        return _chi_squared_tail(array_sum(terms, "double"), dof)

    counts = [
        F.length(F.regexp_replace(token, f"[^{chars}]+", ""))
        for chars in SYMBOL_CLASSES
    ]
    return let(
        F.array_compact(F.zip_with(F.array(*counts), class_sizes, compute_term)),
        compute_p_value,
    )


def _runs_p_value(lag_products: Column) -> Column:
    """Test runs above and below the alphabet midpoint; each step ends one with probability 1/2."""
    n_steps = F.size(lag_products)
    sign_changes = F.size(F.filter(lag_products, lambda x: x < 0))
    return 2 * _normal_tail((F.abs(2 * sign_changes - n_steps) - 1) / F.sqrt(n_steps))


def _run_scores(alphabet: str, with_vowels: bool) -> dict[str, Any]:
    """Compute centred identifier log-odds per transition and their (co)variance under the null."""
    labels = [
        (_symbol_class_index(symbol), with_vowels and symbol in VOWELS)
        for symbol in alphabet
    ]
    counts = Counter(labels)
    states = sorted(set(labels))

    def transition_prob(source: tuple[int, bool], target: tuple[int, bool]) -> float:
        prob = NAME_TRANSITION_PROBS[source[0]][target[0]]
        if (target[0], True) in counts:
            vowel_prob = VOWEL_AFTER_VOWEL if source[1] else VOWEL_ELSEWHERE
            prob *= vowel_prob if target[1] else 1 - vowel_prob
        return prob / counts[target]

    state_probs = np.array([counts[state] for state in states]) / len(alphabet)
    scores = np.log(
        [[transition_prob(source, target) for target in states] for source in states]
    )
    scores -= state_probs @ scores @ state_probs
    return {
        "cells": [states.index(label) for label in labels],
        "steps": scores.tolist(),
        "variance": state_probs @ scores**2 @ state_probs,
        "covariance": (state_probs @ scores) * state_probs @ (scores @ state_probs),
    }


def _symbol_class_index(symbol: str) -> int:
    return next(
        index for index, check in enumerate(SYMBOL_CLASSES.values()) if check(symbol)
    )


def _class_runs_p_value(indices: Column, scores: Column) -> Column:
    """Test class runs, weighting each transition by how much more likely it is in an identifier."""

    def compute_p_value(states: Column) -> Column:
        n_steps = F.size(states) - 1
        weights = F.transform(
            F.slice(states, 2, n_steps),
            lambda target, i: scores["steps"][states[i]][target],
        )
        variance = (
            n_steps * scores["variance"] + 2 * (n_steps - 1) * scores["covariance"]
        )
        z = F.try_divide(array_sum(weights, "double"), F.sqrt(variance))
        return F.coalesce(_normal_tail(z), F.lit(1.0))

    return let(F.transform(indices, lambda i: scores["cells"][i]), compute_p_value)


def _serial_correlation_p_value(lag_products: Column) -> Column:
    """Test lag-1 correlation using the sum of adjacent products divided by its standard error."""
    std_error = F.sqrt(array_sum(F.transform(lag_products, lambda x: x * x), "double"))
    return 2 * _normal_tail(F.abs(array_sum(lag_products, "double")) / std_error)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability (Wilson-Hilferty cube-root approximation)."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """Return the normal upper-tail probability (Page's approximation, error below 0.0002)."""
    scale = math.sqrt(8 / math.pi)
    return let(
        z, lambda value: 1 / (1 + F.exp(scale * value * (1 + 0.044715 * value * value)))
    )
