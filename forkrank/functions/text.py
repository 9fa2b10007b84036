"""Text expressions shared by the classifier, the topic model and sentiment.

All of them are native Spark expressions, so they stay inside whole-stage
code generation or the JVM-side higher-order function evaluator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the classifier's cleaning deletes: ASCII 0x21-0x40 (punctuation
# and digits), '[' (0x5B), 0x5D-0x60, 0x7B-0x7E, CR, TAB and LF.  The
# backslash (0x5C), spaces, letters and all non-ASCII characters stay.
CLEAN_PATTERN = r"[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]"

# The white-space characters the classifier's tokenizer splits at: space,
# tab, LF, CR, vertical tab and form feed.
TOKEN_SPLIT = r"[ \t\n\r\x{0B}\f]"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    The optimizer may inline a projected column into every place that uses
    it; binding through a one-element ``transform`` keeps an expensive
    value (tokens of a long text, say) from being recomputed for each use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def strip_text(text: Column) -> Column:
    """Delete punctuation, digits and line breaks; null text counts as ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CLEAN_PATTERN, "")


def tokenize(text: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Leading and inner empty tokens stay and trailing ones go, so ``''``
    gives ``['']`` and a text of only white space gives ``[]``.
    """
    def split(low: Column) -> Column:
        return let(F.regexp_replace(low, TOKEN_SPLIT + r"+\z", ""), lambda stripped: (
            F.when(low == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, TOKEN_SPLIT))))
    return let(F.lower(F.coalesce(text, F.lit(""))), split)


def ngrams(tokens: Column, n: int) -> Column:
    """Runs of ``n`` adjacent tokens joined by one space; [] when too short.

    Built from ``n`` shifted slices zipped together, so the lambda touches
    only its own element and the cost stays linear in the token count."""
    if n == 1:
        return tokens
    length = F.greatest(F.size(tokens) - n + 1, F.lit(0))
    shifted = [F.slice(tokens, k, length) for k in range(1, n + 1)]
    zipped = F.arrays_zip(*shifted)
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(n)]))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def _normalised(text: Column) -> Column:
    """Cleaned, lower-cased text with the remaining separators (vertical tab,
    form feed) turned into spaces."""
    return F.regexp_replace(F.lower(strip_text(text)), r"[\x{0B}\f]", " ")


def _grams_of_normalised(low: Column, n: int) -> Column:
    stripped = F.regexp_replace(low, r" +\z", "")
    if n == 1:
        return (F.when(low == "", F.array(F.lit("")))
                .when(stripped == "", F.array().cast("array<string>"))
                .otherwise(F.split(stripped, " ")))
    pattern = "(?:^|(?<= ))(?=([^ ]*" + "(?: [^ ]*)" * (n - 1) + "))"
    return F.regexp_extract_all(stripped, F.lit(pattern), 1)


def text_ngrams(text: Column, n: int) -> Column:
    """n-grams of the cleaned, tokenised ``text`` straight from the string.

    Equal to ``ngrams(tokenize(strip_text(text)), n)``: after cleaning, the
    only token separators left are space, vertical tab and form feed, so
    they are normalised to spaces and every run of n tokens is captured by
    a zero-width lookahead at each token start.  One JVM regex pass replaces
    the per-element array functions, several times faster on long texts."""
    return let(_normalised(text), lambda low: _grams_of_normalised(low, n))


def text_terms(text: Column, n: int) -> Column:
    """Distinct n-grams of every order 1..n of the cleaned, tokenised text;
    the text is cleaned once for all orders."""
    return let(_normalised(text), lambda low: F.array_distinct(
        F.flatten(F.array(*[_grams_of_normalised(low, k) for k in range(1, n + 1)]))))


def content_tokens(text: Column, stop_terms: Iterable[str], min_len: int = 3) -> Column:
    """Lower-case content words: split at Unicode white space, keep ASCII
    letters and digits of each piece, drop short pieces and stop words.
    Order and repeats are kept."""
    stops = sorted(set(stop_terms))
    pieces = F.split(F.coalesce(text, F.lit("")), r"(?U)\s+")
    cleaned = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, "[^A-Za-z0-9]", "")))
    stop_array = F.array(*[F.lit(s) for s in stops]) if stops else F.array().cast("array<string>")
    # The stop list is a literal, so the lambda reads only its own element.
    return F.filter(
        cleaned,
        lambda t: (F.length(t) >= min_len) & ~F.array_contains(stop_array, t),
    )


def binary_label(stars: Column, threshold: int = 3) -> Column:
    """1 when stars exceed the threshold, else 0."""
    return F.when(stars > threshold, 1).otherwise(0).cast("int")


def probability_to_stars(p: Column) -> Column:
    """Positive-class probability to 1..5 stars with upper-inclusive cuts."""
    return (
        F.when(p <= 0.2, 1).when(p <= 0.4, 2).when(p <= 0.6, 3).when(p <= 0.8, 4).otherwise(5)
    ).cast("int")


def score_to_rating(score: Column) -> Column:
    """Map a polarity in [-1, 1] to a rating in [1, 5] with neutral at 3."""
    return ((score + F.lit(1.5)) * F.lit(2.0)).cast("double")
