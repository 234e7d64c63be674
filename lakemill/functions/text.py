"""Tokens, stop words, sentence boundaries and the sentiment lexicon."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Word scores of the chapter sentiment lexicon.
LEXICON_SCORES = {
    "good": 2, "happy": 2, "excellent": 3, "amazing": 3, "wonderful": 3,
    "bad": -2, "sad": -2, "terrible": -3, "awful": -3, "horrible": -3,
}

# End punctuation followed by whitespace closes a sentence; both are consumed.
SENTENCE_BREAK = r"[.?!]\s+"


def sentence_split_pattern() -> str:
    """The sentence break pattern (end punctuation and whitespace)."""
    return SENTENCE_BREAK


@lru_cache(maxsize=1)
def _english_stop_words() -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    SparkSession.getActiveSession()  # the default list is read through the JVM
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop list (181 words, including s, t and don)."""
    return _english_stop_words()


def tokens(text: Column) -> Column:
    """Every character but ASCII letters and digits becomes a space; lower-case; split on runs of
    spaces. Edge separators leave empty tokens, so ``Red fox!`` gives red, fox and ''."""
    return F.split(F.lower(F.regexp_replace(text, r"[^a-zA-Z0-9]", " ")), " +", -1)


def remove_stop_words(token_array: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Drop stop words from a token array, keeping order and repeats (not a set difference)."""
    stops = list(stop_words if stop_words is not None else english_stop_words())
    return F.filter(token_array, lambda t: ~t.isin(stops))


def alphabetic(token: Column) -> Column:
    """Whether a token is a content word: one or more of a to z only."""
    return token.rlike("^[a-z]+$")
