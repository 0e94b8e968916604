"""Tokenization of review text into words and n-grams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIONS = ("no", "not", "never", "hardly", "without")

# Letters and digits of any script, symbols such as emoji, and apostrophes.
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}\p{So}'’]"

# Matches a negation and captures the rest of its clause.
_NEGATION_SCOPE_PATTERN = rf"(?:\b(?:{'|'.join(NEGATIONS)})|n['’]t)\b([^.,;:!?\n]*)"


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0)


def extract_ngrams(text: Column, n: int) -> Column:
    """Extract all overlapping n-grams whose words are separated by single spaces and no punctuation."""
    ngram_pattern = " ".join([f"{_WORD_CHARACTER}++"] * n)
    return F.regexp_extract_all(
        text,
        F.lit(f"(?<!{_WORD_CHARACTER})(?=({ngram_pattern})){_WORD_CHARACTER}++"),
        1,
    )


def non_negated_words(text: Column) -> Column:
    """Extract the words outside any negation scope. Expects lowercase text."""
    return extract_words(F.regexp_replace(text, _NEGATION_SCOPE_PATTERN, " "))


def negated_words(text: Column) -> Column:
    """Extract the words between a negation and the end of its clause. Expects lowercase text."""
    return extract_words(
        F.array_join(F.regexp_extract_all(text, F.lit(_NEGATION_SCOPE_PATTERN), 1), " ")
    )
