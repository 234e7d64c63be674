"""Survey-response queries: lookups and joins, per-country groupings, counts and top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemill.operators import aggregates, joins, relational
from lakemill.session import fresh_dir, table_path
from lakemill.sources.files import read_csv_strings

# The small id-to-country lookup joined to the survey (ids are text).
COUNTRY_LOOKUP = [
    ("1", "Canada"),
    ("2", "United Kingdom of Great Britain and Northern Ireland"),
    ("3", "China"),
    ("4", "Egypt"),
    ("5", "Spain"),
    ("6", "United States of America"),
    ("7", "Germany"),
    ("8", "Brazil"),
]

LOOKUP_SCHEMA = StructType([StructField("ResponseId", StringType(), False),
                            StructField("lookup_country", StringType(), False)])

HIGH_PAY_THRESHOLD = 100_000


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "survey_responses"))


def inline_lookup(spark: SparkSession, rows=COUNTRY_LOOKUP) -> DataFrame:
    """A small literal lookup table to join to a large one."""
    return spark.createDataFrame(list(rows), LOOKUP_SCHEMA)


def respondent_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey answers inner-joined to the id-to-country lookup (shuffled join)."""
    survey = _survey(spark, tables_dir).select("ResponseId", "Country")
    return joins.inner_join(survey, inline_lookup(spark), "ResponseId")


def respondent_broadcast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same lookup join with the checked, unique lookup broadcast to every task."""
    survey = _survey(spark, tables_dir).select("ResponseId", "Country")
    return joins.broadcast_lookup(survey, inline_lookup(spark), "ResponseId") \
        .select("ResponseId", "Country", "lookup_country")


def country_name_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answer with the character length of its country."""
    survey = _survey(spark, tables_dir)
    return relational.key_by(survey, F.char_length("Country"), "name_length") \
        .select("ResponseId", "Country", F.col("name_length").cast("int"))


def country_name_length_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers joined to lookup countries whose names have the same length."""
    survey = _survey(spark, tables_dir).select("ResponseId", "Country")
    lookup = inline_lookup(spark).select("lookup_country")
    joined = joins.join_on_derived_key(survey, F.broadcast(lookup), F.char_length("Country"),
                                       F.char_length("lookup_country"), "name_length")
    return joined.select("ResponseId", "Country", "lookup_country", F.col("name_length").cast("int"))


def respondents_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per country text."""
    return relational.count_by(_survey(spark, tables_dir), "Country", "respondents")


def mean_pay_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean yearly pay per country text."""
    return relational.mean_by(_survey(spark, tables_dir), "Country", "ConvertedCompYearly", "avg_comp")


def top_country_by_mean_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country with the highest mean pay."""
    return relational.best_group(_survey(spark, tables_dir), "Country", "ConvertedCompYearly", "avg_comp")


def respondent_ids_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted response ids per country."""
    return relational.collect_by_key(_survey(spark, tables_dir), "Country", "ResponseId", "ids")


def respondent_ids_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted response ids per country joined with #."""
    return relational.concat_by_key(_survey(spark, tables_dir), "Country", "ResponseId", "#", "ids")


def count_high_earners(spark: SparkSession, tables_dir: str, threshold: float = HIGH_PAY_THRESHOLD) -> DataFrame:
    """Answers with yearly pay above the threshold."""
    return relational.count_where(_survey(spark, tables_dir), F.col("ConvertedCompYearly") > threshold,
                                  "high_earners")


def observed_count_write(spark: SparkSession, survey: DataFrame, out: str,
                         threshold: float = HIGH_PAY_THRESHOLD) -> DataFrame:
    """Write every survey row to Parquet and count high earners in the same pass."""
    observed, observation = relational.observe_count(survey, F.col("ConvertedCompYearly") > threshold,
                                                     "high_earners")
    observed.write.mode("append").parquet(out)
    value = observation.get["high_earners"]
    return spark.createDataFrame([(int(value),)], "high_earners bigint")


def observed_high_earner_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the answers to Parquet and count high earners in the same pass."""
    return observed_count_write(spark, _survey(spark, tables_dir), fresh_dir(spark, "survey_copy"))


def first_respondents(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n answers by response id, sorted as text."""
    survey = _survey(spark, tables_dir).select("ResponseId", "Country")
    return relational.first_rows(survey, n, [F.asc("ResponseId")])


def replicate_countries(spark: SparkSession, tables_dir: str, n: int = 3, flatten: bool = True) -> DataFrame:
    """Each answer's country repeated n times (as rows, or as a list)."""
    return relational.repeat_rows(_survey(spark, tables_dir), "Country", n, flatten, keep=["ResponseId"])


def pay_by_language(answers: DataFrame) -> DataFrame:
    """Respondents and exact median yearly pay per programming language; an answer counts for each of
    the languages it names, once."""
    pay = F.col("ConvertedCompYearly").try_cast("double").alias("pay")
    named = answers.select(F.explode(F.array_distinct(F.split("LanguageHaveWorkedWith", ";"))).alias("language"), pay).where("language != ''")
    medians = aggregates.exact_medians(named, ["language"], "pay", "median_comp")
    return named.groupBy("language").agg(F.count(F.lit(1)).alias("respondents")).join(medians, "language", "left")


def pay_by_language_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """Pay per language from a CSV export of the survey with a header, every column read as text."""
    return pay_by_language(read_csv_strings(spark, csv_path))


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_LOOKUP = "(VALUES " + ", ".join(f"('{i}', '{c}')" for i, c in COUNTRY_LOOKUP) + ") AS l(ResponseId, lookup_country)"

RESPONDENT_LOOKUP_JOIN_SQL = f"""
SELECT s.ResponseId, s.Country, l.lookup_country FROM survey_responses s JOIN {_LOOKUP} ON s.ResponseId = l.ResponseId"""

COUNTRY_NAME_LENGTHS_SQL = """
SELECT ResponseId, Country, CAST(length(Country) AS INTEGER) AS name_length FROM survey_responses"""

COUNTRY_NAME_LENGTH_JOIN_SQL = f"""
SELECT s.ResponseId, s.Country, l.lookup_country, CAST(length(s.Country) AS INTEGER) AS name_length
FROM survey_responses s JOIN {_LOOKUP} ON length(s.Country) = length(l.lookup_country)"""

RESPONDENTS_PER_COUNTRY_SQL = """
SELECT Country, CAST(COUNT(*) AS BIGINT) AS respondents FROM survey_responses GROUP BY 1"""

MEAN_PAY_BY_COUNTRY_SQL = """
SELECT Country, AVG(ConvertedCompYearly) AS avg_comp FROM survey_responses GROUP BY 1"""

TOP_COUNTRY_BY_MEAN_PAY_SQL = """
SELECT Country, AVG(ConvertedCompYearly) AS avg_comp FROM survey_responses WHERE Country IS NOT NULL
GROUP BY 1 HAVING AVG(ConvertedCompYearly) IS NOT NULL ORDER BY avg_comp DESC, Country LIMIT 1"""

RESPONDENT_IDS_BY_COUNTRY_SQL = """
SELECT Country, list(ResponseId ORDER BY ResponseId) AS ids FROM survey_responses GROUP BY 1"""

RESPONDENT_IDS_JOINED_SQL = """
SELECT Country, string_agg(ResponseId, '#' ORDER BY ResponseId) AS ids FROM survey_responses GROUP BY 1"""

COUNT_HIGH_EARNERS_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE ConvertedCompYearly > {HIGH_PAY_THRESHOLD}) AS BIGINT) AS high_earners
FROM survey_responses"""

FIRST_RESPONDENTS_SQL = """
SELECT ResponseId, Country FROM survey_responses ORDER BY ResponseId LIMIT 10"""

REPLICATE_COUNTRIES_SQL = """
SELECT ResponseId, Country FROM survey_responses, range(3)"""

PAY_BY_LANGUAGE_SQL = """
WITH n AS (SELECT unnest(list_distinct(string_split(LanguageHaveWorkedWith, ';'))) AS language, ConvertedCompYearly AS pay FROM survey_responses)
SELECT language, count(*) AS respondents, median(pay) AS median_comp FROM n WHERE language != '' GROUP BY language"""
