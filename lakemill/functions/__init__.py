"""Column builders: pure expressions that stay inside Spark's generated code."""

from lakemill.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS, DISTANCE_EDGES, band, band_ordinal
from lakemill.functions.categories import item_category, item_category_from_int
from lakemill.functions.geo import haversine_km
from lakemill.functions.numeric import clean_numeric_text
from lakemill.functions.text import (
    LEXICON_SCORES,
    alphabetic,
    english_stop_words,
    remove_stop_words,
    sentence_split_pattern,
    tokens,
)

__all__ = [
    "AGE_BAND_EDGES", "AGE_BAND_LABELS", "DISTANCE_EDGES", "band", "band_ordinal",
    "item_category", "item_category_from_int", "haversine_km", "clean_numeric_text",
    "LEXICON_SCORES", "alphabetic", "english_stop_words", "remove_stop_words",
    "sentence_split_pattern", "tokens",
]
