"""Book text queries and the text report job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators import text as ops
from lakemill.session import fresh_dir, run_concurrently, table_path

LINE_KEYS = ["book_id", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "book_lines"))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each content word over all lines."""
    return ops.word_frequencies(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent content words."""
    return ops.top_words(_lines(spark, tables_dir), k=k)


def mean_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length of content word occurrences."""
    return ops.mean_word_length(_lines(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content word occurrences per word length."""
    return ops.word_length_histogram(_lines(spark, tables_dir))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of each line, numbered within the line."""
    return ops.split_sentences(_lines(spark, tables_dir), LINE_KEYS)


def keyword_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences containing the default keywords."""
    return ops.keyword_sentences(ops.split_sentences(_lines(spark, tables_dir), LINE_KEYS))


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered content word pairs within five positions in a sentence."""
    return ops.word_cooccurrence(ops.split_sentences(_lines(spark, tables_dir), LINE_KEYS))


def positional_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words of every sentence with their position after stop-word removal."""
    keys = LINE_KEYS + ["sentence_no"]
    return ops.positional_words(ops.split_sentences(_lines(spark, tables_dir), LINE_KEYS), keys)


def numbered_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence with a zero-based ordinal within its book in text order."""
    return ops.number_sentences(ops.split_sentences(_lines(spark, tables_dir), LINE_KEYS)) \
        .select("book_id", "sentence_id", "line_no", "sentence_no", "sentence")


def assemble_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's lines joined with newlines."""
    return ops.assemble_documents(_lines(spark, tables_dir))


def _chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapters of the book lines, the cut pieces staged once under the shared folder."""
    return ops.split_chapters(_lines(spark, tables_dir), stage=fresh_dir(spark, "chapter_pieces"))


def book_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapters cut at Roman-numeral headings, numbered per book."""
    return _chapters(spark, tables_dir)


def chapter_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw token count and mean token length per chapter."""
    return ops.chapter_word_stats(_chapters(spark, tables_dir))


def chapter_stopword_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-word share of the raw tokens per chapter."""
    return ops.chapter_stopword_ratio(_chapters(spark, tables_dir))


def chapter_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon score sum per chapter."""
    return ops.chapter_sentiment(_chapters(spark, tables_dir))


def chapter_sentence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentence count, total and mean length per chapter."""
    return ops.chapter_sentence_stats(_chapters(spark, tables_dir))


def book_text_report_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Word, sentence, co-occurrence and chapter statistics, each written as Parquet under ``out``.

    Chapters are cut once and written; the four chapter statistics read them back, so the
    expensive cut is not recomputed per report. Returns one row per chapter with all its
    statistics.
    """
    root = out.rstrip("/")
    sentences = ops.split_sentences(lines, LINE_KEYS)
    reports = {
        "word_frequencies": ops.word_frequencies(lines),
        "top_words": ops.top_words(lines),
        "mean_word_length": ops.mean_word_length(lines),
        "word_length_histogram": ops.word_length_histogram(lines),
        "keyword_sentences": ops.keyword_sentences(sentences),
        "word_cooccurrence": ops.word_cooccurrence(sentences),
    }
    writes = [partial(frame.write.mode("overwrite").parquet, f"{root}/{name}") for name, frame in reports.items()]
    chapters = ops.split_chapters(lines, stage=f"{root}/_pieces")
    writes.append(partial(chapters.write.mode("overwrite").parquet, f"{root}/chapters"))
    run_concurrently(writes)
    chapters = spark.read.parquet(f"{root}/chapters")
    keys = ["book_id", "chapter_id"]
    stats = (ops.chapter_word_stats(chapters)
             .join(ops.chapter_stopword_ratio(chapters), keys)
             .join(ops.chapter_sentence_stats(chapters), keys)
             .join(ops.chapter_sentiment(chapters), keys, "left")
             .withColumn("chapter_emotion_scores", F.coalesce("chapter_emotion_scores", F.lit(0).cast("bigint"))))
    stats.write.mode("overwrite").parquet(f"{root}/chapter_stats")
    return spark.read.parquet(f"{root}/chapter_stats")


def book_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the text report job into a fresh folder; return the per-chapter statistics."""
    return book_text_report_job(spark, _lines(spark, tables_dir), fresh_dir(spark, "book_text_report"))


# ---- result SQL (DuckDB dialect, one view per input table) --------------------------------

_SENTENCES = r"""
    SELECT book_id, line_no, CAST(i - 1 AS INTEGER) AS sentence_no, parts[i] AS sentence
    FROM (SELECT book_id, line_no, regexp_split_to_array(text, '[.?!]\s+') AS parts FROM book_lines) p,
         range(1, len(parts) + 1) t(i)
    WHERE parts[i] <> ''"""

SPLIT_SENTENCES_SQL = _SENTENCES

KEYWORD_SENTENCES_SQL = f"""
WITH s AS ({_SENTENCES})
SELECT k.keyword, s.book_id, s.line_no, s.sentence_no, s.sentence
FROM s JOIN (VALUES ('first'), ('world'), ('day')) k(keyword) ON contains(s.sentence, k.keyword)"""

NUMBERED_SENTENCES_SQL = f"""
WITH s AS ({_SENTENCES})
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY line_no, sentence_no) - 1 AS BIGINT)
       AS sentence_id, line_no, sentence_no, sentence FROM s"""

_BOOKS = "SELECT book_id, string_agg(text, chr(10) ORDER BY line_no) AS text FROM book_lines GROUP BY 1"

ASSEMBLE_BOOKS_SQL = _BOOKS

_CHAPTERS = rf"""
    SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY i) - 1 AS INTEGER) AS chapter_id,
           piece AS chapter_text
    FROM (SELECT book_id, i, pieces[i] AS piece
          FROM (SELECT book_id, string_split(regexp_replace(text, 'Chapter\s+[IVX]+', chr(1) || '\0', 'g'), chr(1))
                       AS pieces FROM ({_BOOKS})) b,
               range(1, len(pieces) + 1) t(i))
    WHERE regexp_matches(piece, '^Chapter\s+[IVX]+') AND length(piece) > 1000"""

BOOK_CHAPTERS_SQL = _CHAPTERS

_TOKENS = "string_split_regex(lower(regexp_replace(chapter_text, '[^a-zA-Z0-9]', ' ', 'g')), ' +')"

CHAPTER_WORD_STATS_SQL = f"""
WITH c AS ({_CHAPTERS}), t AS (SELECT book_id, chapter_id, {_TOKENS} AS tok FROM c)
SELECT book_id, chapter_id, CAST(len(tok) AS BIGINT) AS word_count,
       list_sum(list_transform(tok, lambda x: length(x))) / len(tok) AS avg_word_length FROM t"""

_LEXICON_CASE = ("CASE x WHEN 'good' THEN 2 WHEN 'happy' THEN 2 WHEN 'excellent' THEN 3 WHEN 'amazing' THEN 3 "
                 "WHEN 'wonderful' THEN 3 WHEN 'bad' THEN -2 WHEN 'sad' THEN -2 WHEN 'terrible' THEN -3 "
                 "WHEN 'awful' THEN -3 WHEN 'horrible' THEN -3 END")

CHAPTER_SENTIMENT_SQL = f"""
WITH c AS ({_CHAPTERS}),
t AS (SELECT book_id, chapter_id, list_filter(list_transform({_TOKENS}, lambda x: {_LEXICON_CASE}), lambda s: s IS NOT NULL) AS sc
      FROM c)
SELECT book_id, chapter_id, CAST(list_sum(sc) AS BIGINT) AS chapter_emotion_scores FROM t WHERE len(sc) > 0"""

CHAPTER_SENTENCE_STATS_SQL = rf"""
WITH c AS ({_CHAPTERS}),
p AS (SELECT book_id, chapter_id,
             list_filter(regexp_split_to_array(chapter_text, '[.?!]\s+'), lambda s: NOT regexp_matches(s, '^\s*$')) AS parts
      FROM c)
SELECT book_id, chapter_id, CAST(len(parts) AS BIGINT) AS num_sentences,
       CAST(list_sum(list_transform(parts, lambda s: length(s))) AS BIGINT) AS sentences_length,
       list_sum(list_transform(parts, lambda s: length(s))) / len(parts) AS avg_length_sentences FROM p"""
