"""Statistical tests that distinguish random strings from words and identifiers, built as Spark expressions.

Each test returns a token's p-value under the null hypothesis that its characters were drawn independently and
uniformly from the alphabet of its encoding. Random keys have p-values uniform on (0, 1); natural language has values
near zero. Each test conditions on what another measures, which keeps them nearly independent, as Fisher's method
requires.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.llm.expressions import let, total

TESTS = ("symbol_uniformity", "class_uniformity", "runs", "serial_correlation")


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character ``classes``, with a regex ``pattern`` matching the tokens that use it."""

    name: str
    pattern: str
    classes: tuple[str, ...]

    def literal(self) -> Column:
        sizes = list(map(len, self.classes))
        z_scores = [
            (index - (size - 1) / 2) / math.sqrt((size**2 - 1) / 12)
            for size in sizes
            for index in range(size)
        ]
        return F.struct(
            F.lit(self.name).alias("name"),
            F.lit("".join(self.classes)).alias("alphabet"),
            F.lit(np.array(sizes, np.int32)).alias("class_sizes"),
            F.lit(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)).alias(
                "class_of"
            ),
            F.lit(np.array(z_scores)).alias("standard_place"),
        )


# A token is assigned the first matching encoding. Single-case tokens without digits are tested against a mixed-case
# alphabet, because keys rarely have that form and words almost always do.
ENCODINGS = (
    Encoding("decimal", "[0-9]+", ("01234", "56789")),
    Encoding("hex", "[0-9a-f]+", (digits, "abcdef")),
    Encoding("hex", "[0-9A-F]+", (digits, "ABCDEF")),
    Encoding("base32", "(?=.*[2-7])[A-Z2-7]+", (ascii_uppercase, "234567")),
    Encoding("base36", "(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    Encoding("base36", "(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    Encoding("base62", "[A-Za-z0-9]+", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", ".+", (ascii_uppercase, ascii_lowercase, digits + "+/")),
)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, a p-value for each of :data:`TESTS` and the combined ``p_random``.

    The token must have at least three characters of standard or URL-safe base64. Padding is ignored.
    """

    def detect_encoding_and_score(normalized: Column) -> Column:
        detected = F.coalesce(
            *[
                F.when(normalized.rlike(f"^{enc.pattern}$"), enc.literal())
                for enc in ENCODINGS
            ]
        )
        return let(detected, lambda encoding: score_token(normalized, encoding))

    def score_token(normalized: Column, encoding: Column) -> Column:
        values = F.transform(
            F.split(normalized, ""),
            lambda character: F.instr(encoding["alphabet"], character) - 1,
        )
        return let(values, lambda bound_values: _p_values(bound_values, encoding))

    results = let(F.translate(token, "-_=", "+/"), detect_encoding_and_score)
    return let(
        results,
        lambda scores: scores.withField(
            "p_random", _fisher_combined_p_value([scores[name] for name in TESTS])
        ),
    )


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` to within 0.3% (Börjesson and Sundberg, 1979)."""

    def tail_probability(x: Column) -> Column:
        upper = (
            F.exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x >= 0, upper).otherwise(1 - upper)

    return let(z, tail_probability)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty (1931) cube-root transformation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _p_values(values: Column, encoding: Column) -> Column:
    def run_tests(classes: Column, counts: Column) -> Column:
        return F.struct(
            encoding["name"].alias("encoding"),
            _symbol_uniformity_test(values, counts, encoding).alias(
                "symbol_uniformity"
            ),
            _class_uniformity_test(counts, F.size(values), encoding).alias(
                "class_uniformity"
            ),
            _runs_test(classes, counts).alias("runs"),
            _serial_correlation_test(values, encoding["standard_place"]).alias(
                "serial_correlation"
            ),
        )

    def count_classes_and_run_tests(classes: Column) -> Column:
        counts = F.transform(
            encoding["class_sizes"],
            lambda _, class_id: _count_occurrences(classes, class_id),
        )
        return let(counts, lambda bound_counts: run_tests(classes, bound_counts))

    return let(
        F.transform(values, lambda value: encoding["class_of"][value]),
        count_classes_and_run_tests,
    )


def _count_occurrences(values: Column, target: Column) -> Column:
    return F.size(values) - F.size(F.array_remove(values, target))


def _sum_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``func`` over all pairs of adjacent values."""
    n_pairs = F.size(values) - 1
    return total(
        F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), func)
    )


def _symbol_uniformity_test(values: Column, counts: Column, encoding: Column) -> Column:
    """Return the chi-squared p-value for characters being uniformly distributed within their class."""
    sizes = encoding["class_sizes"]

    def chi_squared_term(value: Column) -> Column:
        class_id = encoding["class_of"][value]
        return (
            F.pow(_count_occurrences(values, value), 2)
            * sizes[class_id]
            / counts[class_id]
        )

    dof = total(
        F.zip_with(
            counts, sizes, lambda count, size: F.when(count > 0, size - 1).otherwise(0)
        )
    )
    return chi_squared_tail(
        total(F.transform(F.array_distinct(values), chi_squared_term)) - F.size(values),
        dof,
    )


def _class_uniformity_test(counts: Column, length: Column, encoding: Column) -> Column:
    """Return the chi-squared p-value for uppercase, lowercase and digits occurring in their expected proportions.

    Unlike per-character frequencies, class frequencies are informative even for short tokens.
    """

    def chi_squared_term(count: Column, size: Column) -> Column:
        expected = length / F.length(encoding["alphabet"]) * size
        return F.pow(count - expected, 2) / expected

    return chi_squared_tail(
        total(F.zip_with(counts, encoding["class_sizes"], chi_squared_term)),
        F.size(counts) - 1,
    )


def _runs_test(classes: Column, counts: Column) -> Column:
    """Return the p-value of the Wald-Wolfowitz (1940) runs test on the sequence of character classes.

    The test is degenerate for a single-class token, which instead gets the probability of an equally long run of
    fair coin tosses.
    """
    n = F.size(classes).cast("double")
    squares = total(F.transform(counts, lambda count: F.pow(count, 2)))
    cubes = total(F.transform(counts, lambda count: F.pow(count, 3)))
    transitions = _sum_adjacent_pairs(
        classes, lambda left, right: (left != right).cast("int")
    )
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n * n * n) / (
        n * n * (n - 1)
    )
    p_value = _two_sided_p_value(
        (transitions - (n - squares / n)) / F.sqrt(F.greatest(variance, F.lit(1e-9)))
    )
    return F.when(F.array_max(counts) == n, F.pow(0.5, n - 1)).otherwise(p_value)


def _serial_correlation_test(values: Column, z_scores: Column) -> Column:
    """Return the p-value for lag-1 autocorrelation of the characters' standardized positions within their class."""
    product_sum = _sum_adjacent_pairs(
        values, lambda left, right: z_scores[left] * z_scores[right]
    )
    return _two_sided_p_value(product_sum / F.sqrt(F.size(values) - 1))


def _two_sided_p_value(z: Column) -> Column:
    return F.least(2 * normal_tail(F.abs(z)), F.lit(1.0))


def _fisher_combined_p_value(p_values: list[Column]) -> Column:
    """Combine p-values with Fisher's method, using the closed form of its chi-squared tail."""
    neg_log_sum = reduce(add, [-F.log(F.greatest(p, F.lit(1e-300))) for p in p_values])
    powers = range(len(p_values))
    return let(
        neg_log_sum,
        lambda x: F.exp(-x)
        * reduce(add, [F.pow(x, n) / math.factorial(n) for n in powers]),
    )
