"""Item categories from item ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item id ranges [low, high) and their category; any other integer id is Books, no id is Other.
CATEGORY_RANGES = ((100, 250, "Clothing"), (250, 500, "Instruments"), (500, 750, "Electronics"))


def item_category_from_int(item_id: Column) -> Column:
    """Category of an integer item id; null gives ``Other``."""
    expr = F.when(item_id.isNull(), F.lit("Other"))
    for low, high, name in CATEGORY_RANGES:
        expr = expr.when((item_id >= low) & (item_id < high), F.lit(name))
    return expr.otherwise(F.lit("Books"))


def _integer(converted: Column) -> Column:
    """An integer beyond 64 bits converts to null; it lies in no range, just as zero does."""
    return F.coalesce(converted, F.lit(0).cast("bigint"))


def item_category(item_variant: Column) -> Column:
    """Category of an item id held in a variant (JSON) value.

    The id converts to an integer as a loose JSON reader would: numbers truncate toward zero,
    true is 1 and false 0, text of an optional sign and digits (outer spaces allowed) parses;
    anything else, or no id, is ``Other``.
    """
    as_text = F.try_variant_get(item_variant, "$", "string")
    kind = F.schema_of_variant(item_variant)
    integer = (
        F.when(kind == "STRING",
               F.when(F.trim(as_text).rlike(r"^[+-]?[0-9]+$"), _integer(F.trim(as_text).try_cast("bigint"))))
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), _integer(F.try_variant_get(item_variant, "$", "bigint")))
        .otherwise(F.try_variant_get(item_variant, "$", "bigint"))
    )
    return item_category_from_int(integer)


def item_category_of(value: Column, text: bool) -> Column:
    """Category of an item id held in a plain column: text must be an optional sign and digits
    (outer spaces allowed); numbers truncate toward zero; anything else is ``Other``."""
    if text:
        digits = F.trim(value)
        return item_category_from_int(F.when(digits.rlike(r"^[+-]?[0-9]+$"), _integer(digits.try_cast("bigint"))))
    finite = F.abs(value.try_cast("double")) < F.lit(float("inf"))
    return item_category_from_int(F.when(finite, _integer(value.try_cast("bigint"))))
