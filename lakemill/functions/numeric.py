"""Numbers stored as text by spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# At most one apostrophe at the very start, optional outer whitespace, then a decimal or E-notation number
# with an optional sign; group 1 is the number.
NUMBER_CELL = r"^'?\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def clean_numeric_text(cell: Column) -> Column:
    """Blank -> null; drop one leading apostrophe; a decimal or E-notation number -> double, else
    null. One regex extraction and one cast per cell keeps wide tables inside generated code."""
    return F.regexp_extract(cell, NUMBER_CELL, 1).try_cast("double")
