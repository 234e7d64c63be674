"""Rule-based data quality checks.

A rule is a Python value that knows its text and builds a per-row failure predicate, so a whole
rule set evaluates in one projection (row verdicts) or one aggregation (rule verdicts). Column
names match case-insensitively; a rule on a missing column fails every row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _resolve(df: DataFrame, name: str) -> str | None:
    for field in df.schema.fields:
        if field.name.lower() == name.lower():
            return field.name
    return None


def _literal(value: object) -> str:
    return json.dumps(value) if isinstance(value, str) else str(value)


@dataclass(frozen=True)
class Rule:
    """Base class: ``text`` is the rule as written; ``fails(df)`` is true where a row fails."""

    column: str

    @property
    def text(self) -> str:
        raise NotImplementedError

    def check(self, col: Column) -> Column:
        raise NotImplementedError

    def fails(self, df: DataFrame) -> Column:
        name = _resolve(df, self.column)
        if name is None:
            return F.lit(True)
        return F.coalesce(~self.check(F.col(name)), F.lit(True))


@dataclass(frozen=True)
class ColumnExists(Rule):
    @property
    def text(self) -> str:
        return f'ColumnExists "{self.column}"'

    def fails(self, df: DataFrame) -> Column:
        return F.lit(_resolve(df, self.column) is None)


@dataclass(frozen=True)
class IsComplete(Rule):
    @property
    def text(self) -> str:
        return f'IsComplete "{self.column}"'

    def check(self, col: Column) -> Column:
        return col.isNotNull()


@dataclass(frozen=True)
class ValuesBetween(Rule):
    lo: float = 0
    hi: float = 0
    inclusive: bool = False

    @property
    def text(self) -> str:
        return f'ColumnValues "{self.column}" between {_literal(self.lo)} and {_literal(self.hi)}'

    def check(self, col: Column) -> Column:
        if self.inclusive:
            return (col >= self.lo) & (col <= self.hi)
        return (col > self.lo) & (col < self.hi)


@dataclass(frozen=True)
class ValuesIn(Rule):
    values: tuple = ()

    @property
    def text(self) -> str:
        return f'ColumnValues "{self.column}" in [{", ".join(_literal(v) for v in self.values)}]'

    def check(self, col: Column) -> Column:
        return col.isin(list(self.values))


# The passenger rule set: required columns, completeness, the age range (ends excluded) and the
# allowed outcome, class and port values.
PASSENGER_RULES: tuple[Rule, ...] = (
    ColumnExists("PassengerID"), ColumnExists("Survived"), ColumnExists("Pclass"),
    ColumnExists("Sex"), ColumnExists("Embarked"),
    IsComplete("PassengerID"), IsComplete("Age"), IsComplete("Fare"), IsComplete("Embarked"),
    ValuesBetween("Age", 0, 100, inclusive=False),
    ValuesIn("Survived", (0, 1)), ValuesIn("Pclass", (1, 2, 3)), ValuesIn("Embarked", ("Q", "C", "S")),
)


def rule_outcomes(df: DataFrame, rules: Sequence[Rule] = PASSENGER_RULES) -> DataFrame:
    """One row per rule: rule text, Passed/Failed and the number of failing rows, from a single
    aggregation over the input."""
    counts = df.agg(*[F.count_if(r.fails(df)).alias(f"r{i}") for i, r in enumerate(rules)])
    rows = [F.struct(F.lit(r.text).alias("rule"), F.col(f"r{i}").alias("failed_rows"))
            for i, r in enumerate(rules)]
    return (counts.select(F.inline(F.array(*rows)))
            .select("rule",
                    F.when(F.col("failed_rows") == 0, "Passed").otherwise("Failed").alias("outcome"),
                    "failed_rows"))


def row_outcomes(df: DataFrame, rules: Sequence[Rule] = PASSENGER_RULES) -> DataFrame:
    """Each row with the texts of the rules it fails (rule order) and Passed/Failed."""
    failed = F.array_compact(F.array(*[F.when(r.fails(df), F.lit(r.text)) for r in rules]))
    return (df.withColumn("DataQualityRulesFail", failed)
            .withColumn("DataQualityEvaluationResult",
                        F.when(F.size("DataQualityRulesFail") > 0, "Failed").otherwise("Passed")))


def keep_passing_keys(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """Rows whose key has no failing row anywhere; null keys are dropped.

    Failures are reduced per key with a partially aggregated ``bool_or`` (a hot key costs one
    small row per task), then the input is semi-joined to the passing keys.
    """
    any_fail = F.exists(F.array(*[r.fails(df) for r in rules]), lambda x: x)
    return gate_by_key(df, key, any_fail)


def gate_by_key(df: DataFrame, key: str, failed: Column) -> DataFrame:
    """Rows whose key has no row where ``failed`` holds; null keys are dropped."""
    key = _resolve(df, key) or key
    passing = (df.where(F.col(key).isNotNull())
               .groupBy(key).agg(F.bool_or(failed).alias("__failed"))
               .where(~F.col("__failed")).select(key))
    return df.join(passing, on=key, how="left_semi")
