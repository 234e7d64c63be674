"""Corpus text statistics over lines keyed by a document id and a line number.

Nothing here needs a whole document in one row or one task: word statistics work per line,
sentences per line, and chapters are cut line by line with running heading counts, so only one
chapter at a time is ever assembled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.functions.text import (LEXICON_SCORES, SENTENCE_BREAK, alphabetic, english_stop_words,
                                     remove_stop_words, tokens)
from lakemill.operators.relational import _blocked, assign_ordinals

# Keywords searched by default in sentences (case-sensitive substrings).
DEFAULT_KEYWORDS = ("first", "world", "day")

# Chapter heading: "Chapter", whitespace, one or more Roman numeral letters I, V, X.
CHAPTER_HEADING = r"Chapter\s+[IVX]+"
# Pieces of at most this many characters (contents entries) are not chapters.
MIN_CHAPTER_CHARS = 1000


# ---- words ------------------------------------------------------------------------------------

def tokenize(df: DataFrame, text: str = "text", name: str = "tokens") -> DataFrame:
    """Add the raw token array of ``text``."""
    return df.withColumn(name, tokens(F.col(text)))


def content_words(df: DataFrame, text: str = "text", stop_words: tuple[str, ...] | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per content word occurrence: tokens minus stop words (repeats kept), purely
    alphabetic ones only."""
    words = remove_stop_words(tokens(F.col(text)), stop_words)
    exploded = df.select(*keep, F.explode(words).alias("word"))
    return exploded.where(alphabetic(F.col("word")))


def word_frequencies(df: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences per content word."""
    return content_words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, text: str = "text", k: int = 100) -> DataFrame:
    """The k most frequent content words, ties by word."""
    return word_frequencies(df, text).orderBy(F.desc("count"), F.asc("word")).limit(k)


def mean_word_length(df: DataFrame, text: str = "text") -> DataFrame:
    """One row: mean length of content word occurrences."""
    return content_words(df, text).agg(F.avg(F.length("word")).alias("avg_word_length"))


def word_length_histogram(df: DataFrame, text: str = "text") -> DataFrame:
    """Content word occurrences per length."""
    return (content_words(df, text).groupBy(F.length("word").alias("word_length"))
            .agg(F.count(F.lit(1)).alias("count")))


# ---- sentences --------------------------------------------------------------------------------

def split_sentences(lines: DataFrame, keys: Sequence[str] = ("book_id", "line_no"), text: str = "text") -> DataFrame:
    """Each line split on its own at end punctuation followed by whitespace (both consumed).
    ``sentence_no`` numbers the line's pieces, empty ones included; empty pieces are dropped."""
    pieces = lines.select(*keys, F.posexplode(F.split(F.col(text), SENTENCE_BREAK, -1)).alias("sentence_no", "sentence"))
    return pieces.where(F.col("sentence") != "").select(*keys, F.col("sentence_no").cast("int"), "sentence")


def keyword_sentences(sentences: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                      sentence: str = "sentence") -> DataFrame:
    """One row per (keyword, sentence) where the keyword is a case-sensitive substring, in one
    scan over the sentences."""
    words = F.array(*[F.lit(k) for k in keywords])
    hits = F.filter(words, lambda k: F.col(sentence).contains(k))
    return sentences.select(F.explode(hits).alias("keyword"), *sentences.columns)


def positional_words(sentences: DataFrame, keys: Sequence[str], sentence: str = "sentence") -> DataFrame:
    """Content words with their position in the sentence counted after stop-word removal but
    before dropping empty and numeric tokens (which leave gaps)."""
    arr = remove_stop_words(tokens(F.col(sentence)))
    pos = sentences.select(*keys, F.posexplode(arr).alias("pos", "word"))
    return pos.where(alphabetic(F.col("word")))


def number_sentences(sentences: DataFrame, doc: str = "book_id", line: str = "line_no",
                     piece: str = "sentence_no", name: str = "sentence_id") -> DataFrame:
    """Zero-based ordinal of every sentence within its document in text order (line, then piece),
    computed with block offsets so one huge document never lands in a single task."""
    return assign_ordinals(sentences, [doc], line, tie_break=[piece], name=name)


def word_pairs(words: Column, width: int = 5) -> Column:
    """Array of (word1, word2) structs for words 1..width positions apart in a token array that
    already had its stop words removed; both words must be content words. Each word pairs with a
    slice of the next ``width`` tokens, so a sentence costs at most width pairs per word.

    ``words`` should be a column reference: an expression would be re-evaluated for every array
    element inside the lambdas.
    """
    def partners(w: Column, p: Column) -> Column:
        later = F.filter(F.slice(words, p + 2, width), alphabetic)
        return F.transform(later, lambda v: F.struct(w.alias("word1"), v.alias("word2")))

    none = F.array().cast("array<struct<word1:string,word2:string>>")
    return F.flatten(F.transform(words, lambda w, p: F.when(alphabetic(w), partners(w, p)).otherwise(none)))


def word_cooccurrence(sentences: DataFrame, width: int = 5, sentence: str = "sentence") -> DataFrame:
    """Count ordered word pairs within ``width`` positions in a sentence."""
    words = sentences.select(remove_stop_words(tokens(F.col(sentence))).alias("__words"))
    return (words.select(F.inline(word_pairs(F.col("__words"), width)))
            .groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("count")))


# ---- documents and chapters ------------------------------------------------------------------

def assemble_documents(lines: DataFrame, doc: str = "book_id", order: str = "line_no",
                       text: str = "text") -> DataFrame:
    """Each document's lines in order, joined with newlines (one row per document)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(text).alias("t"))))
    return lines.groupBy(doc).agg(F.array_join(F.transform(ordered, lambda x: x["t"]), "\n").alias(text))


def _heading_lines(lines: DataFrame, doc: str, order: str, text: str, heading: str,
                   block_size: int) -> DataFrame:
    """Per line: its segments (cut before each heading start), whether the first segment starts a
    heading, how many headings start in earlier lines of the document, and the line counts.

    A heading may run across a line break: ``Chapter`` ends a line and the numeral starts the
    next non-blank line. Such a line gets an extra cut before that ``Chapter``. Finding the next
    non-blank line is a look-ahead; it is answered inside each block of ``block_size`` lines by a
    window and, for the last non-blank line of a block, from a small per-block table, so the
    document is never gathered in one task. Two passes over the shuffled lines: block totals,
    then rows with their block offsets.
    """
    segs = F.split(F.col(text), f"(?={heading})", -1)
    prepared = lines.select(
        doc, order, segs.alias("__segs"), F.length(F.col(text)).alias("__len"),
        segs[0].rlike(f"^{heading}").cast("int").alias("__h0"),
        (F.size(segs) - 1 + segs[0].rlike(f"^{heading}").cast("int")).alias("__same"),
        (~F.col(text).rlike(r"^\s*$")).alias("__nonblank"),
        F.col(text).rlike(r"^\s*[IVX]").alias("__numeral"),
        F.regexp_instr(F.col(text), F.lit(r"Chapter\s*$")).alias("__tail_pos"))
    base = _blocked(prepared, [doc], order, block_size)
    # Starts-with-numeral flag of the next non-blank line in the same block (null if none): the
    # last non-null over all later rows, walked in descending order so the frame only grows and
    # is evaluated in one pass (a frame ending at "unbounded following" would be re-scanned per row).
    later = Window.partitionBy("__pk", "__block").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    looked = base.withColumn("__next_numeral", F.last(F.when(F.col("__nonblank"), F.col("__numeral")),
                                                      ignorenulls=True).over(later))
    local_tail = (F.col("__tail_pos") > 0) & F.coalesce(F.col("__next_numeral"), F.lit(False))
    nonblank_no = F.when(F.col("__nonblank"), F.col(order))
    blocks = looked.groupBy("__pk", "__block").agg(
        F.sum("__same").alias("__s_same"), F.count(F.lit(1)).alias("__s_lines"),
        F.sum(local_tail.cast("int")).alias("__s_local_tails"),
        F.min_by(F.col("__numeral"), nonblank_no).alias("__first_numeral"),
        F.max_by(F.col("__tail_pos") > 0, nonblank_no).alias("__last_ends_chapter"))
    by_block = Window.partitionBy("__pk").orderBy("__block")
    after = Window.partitionBy("__pk").orderBy(F.desc("__block")).rowsBetween(Window.unboundedPreceding, -1)
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__after_numeral", F.last("__first_numeral", ignorenulls=True).over(after))
    cross = F.coalesce(F.col("__last_ends_chapter") & F.col("__after_numeral"), F.lit(False)).cast("int")
    blocks = blocks.withColumn("__heads", F.col("__s_same") + F.col("__s_local_tails") + cross)
    offsets = blocks.select(
        "__pk", "__block", "__after_numeral", "__heads", "__s_lines",
        F.coalesce(F.sum("__heads").over(before), F.lit(0)).alias("__o_heads"),
        F.coalesce(F.sum("__s_lines").over(before), F.lit(0)).alias("__o_lines"),
        F.sum("__s_lines").over(Window.partitionBy("__pk")).alias("lines_total"))
    rows = looked.join(offsets, ["__pk", "__block"])
    tail = (F.col("__tail_pos") > 0) & F.coalesce(F.col("__next_numeral"), F.col("__after_numeral"), F.lit(False))
    rows = rows.withColumn("__tail", tail).withColumn("__heads_here", F.col("__same") + F.col("__tail").cast("int"))
    # Earlier rows of the block = block total - this row - later rows; "later" uses the same
    # descending order as the look-ahead, so one sort serves every window here.
    later_heads = F.coalesce(F.sum("__heads_here").over(later), F.lit(0))
    down = Window.partitionBy("__pk", "__block").orderBy(F.desc(order))
    rows = rows.select(
        doc, order, "__segs", "__h0", "__tail", "__tail_pos", "__len", "lines_total",
        (F.col("__o_heads") + F.col("__heads") - F.col("__heads_here") - later_heads).alias("heads_before"),
        (F.col("__o_lines") + F.col("__s_lines") - F.row_number().over(down)).alias("lines_before"))
    # Cut the last segment before a trailing "Chapter" that starts a heading on the next line.
    last = F.element_at("__segs", -1)
    cut = F.col("__tail_pos") - 1 - (F.col("__len") - F.length(last))
    split_last = F.concat(F.slice("__segs", 1, F.size("__segs") - 1),
                          F.array(F.substring(last, 1, cut), F.expr("substring(element_at(__segs, -1), "
                                                                    "__tail_pos - (__len - length(element_at(__segs, -1))))")))
    return rows.withColumn("__segs", F.when(F.col("__tail"), split_last).otherwise(F.col("__segs")))


def split_chapters(lines: DataFrame, doc: str = "book_id", order: str = "line_no", text: str = "text",
                   heading: str = CHAPTER_HEADING, min_chars: int = MIN_CHAPTER_CHARS,
                   block_size: int = 1 << 16, stage: str | None = None) -> DataFrame:
    """Cut each document, as if its lines were joined with newlines, before every heading match;
    keep pieces that start with a heading and have more than ``min_chars`` characters; number the
    kept pieces of a document from 0 (``chapter_id``).

    Line by line: a line splits into segments at heading starts; running heading counts (block
    prefix sums) give every segment its piece number; each line's newline belongs to the piece
    open at the end of that line. Only pieces with a heading are grouped, so the largest group is
    one chapter. The heading pattern must be the default one or another pattern whose matches
    start with ``Chapter`` for headings that run across lines to be found.

    Only the pieces' places are numbered; their numbers are then joined to the text, which stays
    spread by chapter. So the kept pieces are read more than once. With ``stage`` (a folder on
    shared storage) the pieces are written there once and numbered from the written table, so
    the cut runs once; otherwise Spark evaluates the cut for each read.
    """
    counted = _heading_lines(lines, doc, order, text, heading, block_size)
    last_line = F.col("lines_before") == F.col("lines_total") - 1

    def piece_of(k: Column) -> Column:
        return F.col("heads_before") + k + F.col("__h0")

    seg_rows = counted.select(
        doc, order, F.col("heads_before"), F.col("__h0"), last_line.alias("__last"),
        F.size("__segs").alias("__n"), F.posexplode("__segs").alias("__k", "__seg"))
    seg_rows = seg_rows.select(
        doc, order, "__k", piece_of(F.col("__k")).alias("piece"),
        F.when((F.col("__k") == F.col("__n") - 1) & ~F.col("__last"), F.concat(F.col("__seg"), F.lit("\n")))
        .otherwise(F.col("__seg")).alias("__t"))
    pieces = (seg_rows.where(F.col("piece") >= 1)
              .groupBy(doc, "piece")
              .agg(F.sum(F.length("__t")).alias("__len"),
                   F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("__k").alias("k"),
                                                        F.col("__t").alias("t")))).alias("__parts"))
              .where(F.col("__len") > min_chars)
              .select(doc, "piece", F.array_join(F.transform("__parts", lambda x: x["t"]), "").alias("chapter_text")))
    if stage is not None:
        pieces.write.parquet(stage)
        pieces = lines.sparkSession.read.parquet(stage)
    place = F.struct(doc, "piece").alias("__place")
    numbers = assign_ordinals(pieces.select(doc, "piece"), [doc], "piece", name="chapter_id", block_size=block_size).select(place, "chapter_id")
    return pieces.select("*", place).join(numbers, "__place").select(doc, F.col("chapter_id").cast("int"), "chapter_text")


def _chapter_tokens(chapters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Chapter keys with the raw token array, computed once and referenced by name afterwards."""
    return chapters.select(*keys, tokens(F.col("chapter_text")).alias("__t"))


def chapter_word_stats(chapters: DataFrame, keys: Sequence[str] = ("book_id", "chapter_id")) -> DataFrame:
    """Raw token count and mean token length (empty tokens count, with length 0)."""
    t = F.col("__t")
    total = F.aggregate(t, F.lit(0).cast("bigint"), lambda acc, x: acc + F.length(x))
    return _chapter_tokens(chapters, keys).select(
        *keys, F.size(t).cast("bigint").alias("word_count"), (total / F.size(t)).alias("avg_word_length"))


def chapter_stopword_ratio(chapters: DataFrame, keys: Sequence[str] = ("book_id", "chapter_id"),
                           stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """Raw token count, stop-word count and their ratio per chapter."""
    stops = list(stop_words if stop_words is not None else english_stop_words())
    t = F.col("__t")
    stop_count = F.size(F.filter(t, lambda x: x.isin(stops)))
    return _chapter_tokens(chapters, keys).select(
        *keys, F.size(t).cast("bigint").alias("total_word_count"), stop_count.cast("bigint").alias("stop_word_count"),
        F.try_divide(stop_count, F.size(t)).alias("stop_word_ratio"))


def chapter_sentiment(chapters: DataFrame, lexicon: Mapping[str, int] = LEXICON_SCORES,
                      keys: Sequence[str] = ("book_id", "chapter_id")) -> DataFrame:
    """Sum of lexicon scores over token occurrences; chapters without a lexicon token are absent.
    The lexicon is a literal map, so the lookup is per row with no join."""
    scores = F.create_map(*[x for w, s in lexicon.items() for x in (F.lit(w), F.lit(int(s)))])
    hit_scores = F.transform(F.filter(F.col("__t"), lambda x: F.map_contains_key(scores, x)),
                             lambda x: F.try_element_at(scores, x))
    out = _chapter_tokens(chapters, keys).select(*keys, hit_scores.alias("__s"))
    return out.where(F.size("__s") > 0).select(
        *keys, F.aggregate("__s", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("chapter_emotion_scores"))


def chapter_sentence_stats(chapters: DataFrame, keys: Sequence[str] = ("book_id", "chapter_id")) -> DataFrame:
    """Sentences spanning lines: split at end punctuation + whitespace, drop whitespace-only
    pieces; count, total and mean untrimmed length."""
    parts = chapters.select(*keys, F.filter(F.split(F.col("chapter_text"), SENTENCE_BREAK, -1),
                                            lambda s: ~s.rlike(r"^\s*$")).alias("__p"))
    p = F.col("__p")
    total = F.aggregate(p, F.lit(0).cast("bigint"), lambda acc, s: acc + F.length(s))
    return parts.select(*keys, F.size(p).cast("bigint").alias("num_sentences"), total.alias("sentences_length"),
                        F.try_divide(total, F.size(p)).alias("avg_length_sentences"))
