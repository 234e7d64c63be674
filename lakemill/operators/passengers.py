"""Passenger manifest cleaning, age bands and survival-rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS, band
from lakemill.operators.aggregates import outcome_rate, round_half_up

# Columns kept from the raw manifest (names resolve case-insensitively; Ticket and Cabin drop).
PASSENGER_COLUMNS = ("PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                     "Fare", "Embarked")


def clean_passengers(raw: DataFrame) -> DataFrame:
    """Ten columns plus family_size = SibSp + Parch + 1; rows without an age are dropped."""
    return (raw.select(*PASSENGER_COLUMNS)
            .where(F.col("Age").isNotNull())
            .withColumn("family_size", (F.col("SibSp") + F.col("Parch") + F.lit(1)).cast("int")))


def age_bands(df: DataFrame, column: str = "Age", name: str = "age_groups",
              edges=AGE_BAND_EDGES, labels=AGE_BAND_LABELS) -> DataFrame:
    """Label each row with its age band; an edge goes to the higher band; null stays null."""
    return df.withColumn(name, band(F.col(column), edges, labels))


def survival_by_age_band(banded: DataFrame) -> DataFrame:
    """Survivors, non-survivors, total and rate per age band."""
    return outcome_rate(banded, ["age_groups"], "Survived",
                        {"positive": "Survivors", "negative": "Non_Survivors",
                         "total": "Total_People", "rate": "Survival_Rate"})


def survival_by_class(banded: DataFrame) -> DataFrame:
    """Survival counts, mean fare and rate per class, null class first."""
    out = outcome_rate(banded, ["Pclass"], "Survived",
                       {"positive": "Survivors", "negative": "Non_Survivors",
                        "total": "Total_Class_People", "rate": "Survival_Rate"},
                       extra=[F.avg("Fare").alias("__fare")])
    return (out.withColumn("Average_Fare", round_half_up(F.col("__fare"), 4))
            .select("Pclass", "Survivors", "Non_Survivors", "Total_Class_People", "Average_Fare",
                    "Survival_Rate")
            .orderBy(F.asc_nulls_first("Pclass")))


def survival_by_sex(banded: DataFrame) -> DataFrame:
    """Total, survivors and rate per recorded sex value."""
    return outcome_rate(banded, ["Sex"], "Survived",
                        {"total": "Total", "positive": "Survivors", "rate": "Survival_Rate"}) \
        .select("Sex", "Total", "Survivors", "Survival_Rate")


def survival_by_family_size(banded: DataFrame) -> DataFrame:
    """Total, survivors and rate per family size, null first."""
    return (outcome_rate(banded, ["family_size"], "Survived",
                         {"total": "Total", "positive": "Survivors", "rate": "Survival_Rate"})
            .select("family_size", "Total", "Survivors", "Survival_Rate")
            .orderBy(F.asc_nulls_first("family_size")))
