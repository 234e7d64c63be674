"""Find personal data in texts of any length. DataFrame functions only.

Strict patterns find what is certainly an e-mail address, an IP address, a payment card or a phone
number. Looser generators propose anything that resembles one, such as addresses written with
"(at)" and "[dot]", numbers with unusual separators or phone numbers without a country code.
Checks refute some of them: failed card checksums, impossible IP addresses, digits inside codes,
dates and plain numbers. Gradient-boosted trees, trained on the texts' own certain finds and refuted
proposals, judge the others by their format and surroundings. What is neither certain nor refuted
never counts as a look-alike, so disguised data is found however common it is.

Patterns are possessive and start only where a run of their characters starts, so the time for a
text grows with its length alone, also for texts without any space.
"""

from __future__ import annotations

from functools import partial, reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.rows import column
from lakemill.session import fresh_dir, remove_own_dir, run_concurrently

KINDS = ("email", "ip", "card", "phone")
BYTE_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++ ?(?:@|[\[(] ?at ?[\])]) ?[a-z0-9-]++(?:(?:\.| \. ?| ?[\[(] ?dot ?[\])] ?)[a-z0-9-]++)++",
    "number": r"(?:\G|(?<![0-9]))[(]?[0-9](?:[ ()\[\]./-]{0,3}[0-9]){6,}+",
    "local": r"(?:\G|(?<![0-9(]))(?:[(][0-9]{2,4}[)]|[0-9]{2,4})[ ./-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
# every number of any kind lies inside one run of these characters, and starts no earlier than it
RUN = r"[0-9(+][0-9 ()\[\]./+-]{6,}+"
AT = r"(?i)@|[\[(] ?at ?[\])]"
NEAR = r"(?i)(?:phone|\btel|mobile|\bcall|\bfax|contact|mail|\bcard|visa|\bip|\bhost|server)[^a-z]*$"
YEAR, MONTH, DAY = "(?:1[5-9]|20)[0-9]{2}", "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])"
# dates with or without an hour, several years, decimal and round numbers
PLAIN = (rf"^[(]?(?:(?:{YEAR}[./-]{MONTH}[./-]{DAY}|(?:{DAY}[./-]{MONTH}|{MONTH}[./-]{DAY})[./-]{YEAR})(?: [0-9]{{1,2}})?"
         rf"|{YEAR}(?:[ ()./-]+{YEAR})+|[0-9]+\.[0-9]+|[0-9]{{1,3}}(?:[ .]000)+)$")
FEATURES = ("at_mark", "digits", "chars", "groups", "longest", "dots", "brackets", "luhn", "wrong_ip", "letter_before", "letter_after", "named")
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"
NONE = f"array<{SPAN}>"


def _span(start: Column, value: Column, before: Column, after: Column) -> Column:
    return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"), after.alias("after"))


def _placed(pairs: Column) -> Column:
    """Spans of (length of the text before, match) pairs that follow each other, and the characters
    they take."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(NONE).alias("out"))
    return F.aggregate(pairs, begin, lambda a, p: F.struct(
        (a["at"] + p["gap"] + F.length(p["value"])).alias("at"),
        F.array_append(a["out"], _span(a["at"] + p["gap"], p["value"], p["before"], p["after"])).alias("out")))


def matches(text: Column, pattern: str, block: int = 256) -> Column:
    """All matches from left to right, with their place in code points, up to 20 characters before
    each and the one after it. What lies between matches tells where each starts. Matches are counted
    up in blocks, as appending copies an array."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    gaps = F.transform(gaps, lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(20)).alias("before"), F.left(g, F.lit(1)).alias("first")))
    pairs = F.transform(F.arrays_zip(values.alias("value"), gaps.alias("here"), F.slice(gaps, 2, F.size(values) + 1).alias("next")), lambda p: F.struct(
        p["value"].alias("value"), p["here"]["gap"].alias("gap"), p["here"]["before"].alias("before"), p["next"]["first"].alias("after")))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    blocks = F.transform(F.array(pairs), lambda all_: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / block).cast("int")), lambda b: _placed(F.slice(all_, b * block + 1, block))))[0]
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,out:{NONE}>>").alias("out"))
    moved = F.aggregate(blocks, begin, lambda a, b: F.struct((a["at"] + b["at"]).alias("at"), F.array_append(a["out"], F.struct(a["at"].alias("at"), b["out"].alias("out"))).alias("out")), lambda a: a["out"])
    found = F.flatten(F.transform(moved, lambda o: F.transform(o["out"], lambda s: _span(s["start"] + o["at"], s["value"], s["before"], s["after"]))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(NONE))


def matches_in(run: Column, pattern: str) -> Column:
    """Matches inside a run of ASCII characters, placed in the whole text. What surrounds them is cut
    from the run's ``bytes``, where any place is found at once."""
    cut = lambda start, size: F.substring(run["bytes"], start, F.lit(size)).cast("string")
    return F.transform(matches(run["value"], pattern), lambda s: _span(
        run["start"] + s["start"], s["value"],
        F.when(s["start"] >= 20, cut(s["start"] - 19, 20)).otherwise(F.right(F.concat(run["before"], F.left(run["value"], s["start"])), F.lit(20))),
        F.when(s["end"] < F.length(run["bytes"]), cut(s["end"] + 1, 1)).otherwise(F.left(run["after"], F.lit(1)))))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_certain(kind: str, value: Column) -> Column:
    digits = digits_of(value)
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$"),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def is_wrong_ip(value: Column) -> Column:
    """Four numbers with dots between them, one of them over 255."""
    parts = F.regexp_replace(value, r"[\[( ]*\.[\]) ]*", ".")
    return parts.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") & ~is_certain("ip", parts)


def is_refuted(span: Column) -> Column:
    """Whether a proposed number is certainly no personal data, or a bare one that nothing names. Only
    Latin letters make it a part of a code, as other scripts may have no spaces."""
    value, digits = span["value"], digits_of(span["value"])
    in_code = span["before"].rlike("[A-Za-z_]$") | span["after"].rlike("[A-Za-z_]")
    no_card = (F.length(digits) > 19) | (F.length(digits) >= 13) & ~digits.startswith("00") & ~F.call_function("luhn_check", digits)
    return in_code | no_card | is_wrong_ip(value) | value.rlike(PLAIN) | value.rlike("^[0-9]{1,12}$") & ~span["before"].rlike(NEAR)


def features(span: Column) -> Column:
    """What the trees look at. The marks that make a find certain, a plus sign or an @, are left out,
    so that look-alikes without them can be recognized."""
    value = F.regexp_replace(F.regexp_replace(span["value"], r"(?i) ?[\[(] ?at ?[\])] ?", "@"), r"(?i) ?[\[(] ?dot ?[\])] ?", ".")
    digits = digits_of(value)
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    number = lambda c: c.cast("double")
    made = {"at_mark": value.contains("@"), "digits": F.length(digits), "chars": F.length(value), "groups": F.size(groups),
            "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "dots": F.length(F.regexp_replace(value, r"[^.]", "")),
            "brackets": F.length(F.regexp_replace(value, r"[^()\[\]]", "")), "luhn": (F.length(digits) >= 13) & F.call_function("luhn_check", digits), "wrong_ip": is_wrong_ip(value),
            "letter_before": span["before"].rlike("[A-Za-z_]$"), "letter_after": span["after"].rlike("[A-Za-z_]"), "named": span["before"].rlike(NEAR)}
    return F.struct(*[number(made[name]).alias(name) for name in FEATURES])


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def mask(spans: Column, origin: Column) -> Column:
    """A byte for each character from ``origin`` to the last span, 1 inside a span. Spans are in order
    and don't overlap."""
    before = lambda i: F.coalesce(F.get(spans, i - 1)["end"], origin)
    marks = F.transform(spans, lambda s, i: F.concat(F.repeat(F.lit("0"), s["start"] - before(i)), F.repeat(F.lit("1"), s["end"] - s["start"])))
    return F.array_join(marks, "").cast("binary")


def touches(span: Column, marked: Column, origin: Column) -> Column:
    """Whether a span overlaps one in the mask. Looks at the span's own characters only."""
    return F.substring(marked, span["start"] - origin + 1, span["end"] - span["start"]).cast("string").contains("1")


def first_apart(spans: Column, block: int = 256) -> Column:
    """Of (start, -end, ...) in order, those that no earlier one reaches into, so each once. Counted
    up in blocks, as appending copies an array."""
    blocks = bound(spans, lambda all_: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / block).cast("int")), lambda b: F.slice(all_, b * block + 1, block)))
    further = lambda reach, s: F.greatest(reach, -s["back"])

    def within(block: Column, reach: Column) -> Column:
        return F.aggregate(block, F.struct(reach.alias("reach"), F.slice(block, 1, 0).alias("out")), lambda a, s: F.struct(
            further(a["reach"], s).alias("reach"), F.when(s["start"] >= a["reach"], F.array_append(a["out"], s)).otherwise(a["out"]).alias("out")))

    return bound(blocks, lambda all_: F.flatten(F.aggregate(all_, F.struct(F.lit(0).alias("reach"), F.slice(all_, 1, 0).alias("out")), lambda a, b: bound(
        within(b, a["reach"]), lambda w: F.struct(w["reach"].alias("reach"), F.array_append(a["out"], w["out"]).alias("out"))), lambda a: a["out"])))


def _proposed(span: Column, certain: Column, refuted: Column) -> Column:
    return F.struct(*[span[c].alias(c) for c in ("start", "end", "value", "before", "after")], certain.alias("certain"), refuted.alias("refuted"), features(span).alias("f"))


def _numbers(run: Column) -> Column:
    """Certain finds of each kind of number in a run, and the numbers of seven digits or more and the
    local parts of phone numbers in it, which look the same with and without a country code. No part
    of a refuted number counts if that is written as one, without spaces or as four times four digits."""
    certain = lambda kind: F.filter(matches_in(run, STRICT[kind]), lambda s: is_certain(kind, s["value"]))
    numbers = F.filter(matches_in(run, LOOSE["number"]), lambda s: F.length(digits_of(s["value"])) >= 7)
    wrong = F.filter(numbers, lambda s: s["value"].rlike("^(?:[0-9.-]+|[0-9]{4}(?: [0-9]{4}){3})$") & is_refuted(s))
    found = F.struct(*[certain(k).alias(k) for k in KINDS[1:]], numbers.alias("numbers"), matches_in(run, LOOSE["local"]).alias("local"), wrong.alias("wrong"))
    touched = lambda s, marks, *kinds: reduce(lambda a, b: a | b, [touches(s, marks[k], run["start"]) for k in kinds])
    judged = lambda spans, marks, refuted: F.transform(spans, lambda s: _proposed(s, touched(s, marks, *KINDS[1:]), refuted(s)))
    masks = lambda c: F.struct(*[mask(c[k], run["start"]).alias(k) for k in (*KINDS[1:], "wrong")])
    return bound(found, lambda c: F.struct(*[c[k].alias(k) for k in KINDS[1:]], bound(masks(c), lambda marks: F.concat(
        judged(c["numbers"], marks, is_refuted), judged(c["local"], marks, lambda s: is_refuted(s) | touched(s, marks, "wrong")))).alias("proposals")))


def _addresses(text: Column) -> Column:
    """What resembles an address and ends as a host name does, unlike a price. One that holds or
    touches a certain address counts as certain."""
    named = F.filter(matches(text, LOOSE["address"]), lambda s: s["value"].rlike("(?i)[a-z][a-z0-9-]+$"))
    return F.transform(named, lambda s: _proposed(s, s["value"].rlike(STRICT["email"]) | s["before"].endswith("@") | (s["after"] == "@"), F.lit(False)))


def search(docs: DataFrame, text: Column, *kept: Column) -> DataFrame:
    """The columns ``kept``, the certain finds of each kind and, as ``_proposals``, everything that
    resembles personal data with its features."""
    runs = F.transform(matches(text, RUN), lambda r: F.struct(*[r[c].alias(c) for c in ("start", "value", "before", "after")], r["value"].cast("binary").alias("bytes")))
    read = docs.select(*kept, F.when(text.contains("@"), matches(text, STRICT["email"])).otherwise(F.array().cast(NONE)).alias("email"),
                       F.when(text.rlike(AT), _addresses(text)).alias("_addresses"), F.transform(runs, _numbers).alias("_runs"))
    others = [column(c) for c in read.columns if c not in ("_addresses", "_runs")]
    everything = F.concat(F.coalesce("_addresses", F.array()), F.flatten("_runs.proposals"))
    return read.select(*others, *[F.flatten(f"_runs.{k}").alias(k) for k in KINDS[1:]], everything.alias("_proposals"))


def tree_score(node, row: Column) -> Column:
    """One regression tree as an expression over the features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(row[FEATURES[split.featureIndex()]] <= float(split.threshold()), tree_score(node.leftChild(), row)).otherwise(tree_score(node.rightChild(), row))


class Judge:
    """Boosted trees and the score from which a proposal counts as personal data."""

    def __init__(self, model, threshold: float = 0.0):
        self.trees = [(float(w), t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]
        self.threshold = threshold

    def score(self, row: Column) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(w) * tree_score(node, row) for w, node in self.trees])


def train_judge(docs: DataFrame, text: Column, false_share: float, trees: int, parts: int = 4) -> Judge | None:
    """Fit on the proposals of all texts: those that overlap a certain find are true, refuted ones are
    look-alikes, and those that are both or neither are left out. Proposals with equal features are one
    row with a weight, so the trees learn from each and still fit fast. The threshold is the score that
    at most ``false_share`` of all look-alikes exceed, and zero (even odds) at least; each is scored by
    trees fitted without its part of the texts, unless that leaves too few examples. None: too few in
    all texts."""
    spark = docs.sparkSession
    found = search(docs, text, F.pmod(F.hash(text), F.lit(parts)).alias("part")).select("part", F.explode("_proposals").alias("p")).where("p.certain != p.refuted")
    counts = found.groupBy("part", F.col("p.certain").cast("double").alias("label"), F.col("p.f").alias("f")).agg(F.count("*").alias("times")).sort("part", "label", "f")
    folder = fresh_dir(spark, "personal-data-examples")
    try:
        # read back, as each of the many small jobs of a fit would carry the plan of the search along
        counts.write.parquet(folder)
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.read.schema(counts.schema).parquet(folder).select("*", "f.*"))
        sizes = rows.groupBy("part", "label").agg(F.sum("times").alias("times"), F.count("*").alias("rows")).collect()
        count = lambda label, without: sum(r["times"] for r in sizes if r["label"] == label and r["part"] != without)
        enough = lambda without: min(count(0.0, without), count(1.0, without)) >= 10
        # Spark looks for splits in a sample of the rows if they are more than the square of the bins
        bins = max(32, isqrt(sum(r["rows"] for r in sizes)) + 1)

        def fit(without: int | None) -> Judge:
            """Trees with ten examples or more in each leaf."""
            least = 9.5 / (count(0.0, without) + count(1.0, without))
            model = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=bins, featureSubsetStrategy="onethird", weightCol="times", minWeightFractionPerNode=least, seed=1)
            return Judge(model.fit(rows if without is None else rows.where(F.col("part") != without)))

        if not enough(None):
            return None
        apart = [k for k in range(parts) if enough(k)]
        judge, *others = run_concurrently([partial(fit, k) for k in (None, *apart)])
        scorers = dict(zip(apart, others))
        score = F.coalesce(*[F.when(F.col("part") == k, scorers.get(k, judge).score(F.col("f"))) for k in range(parts)])
        judge.threshold = max(0.0, rows.where("label = 0").agg(F.percentile(score, F.lit(1 - false_share), F.col("times"))).first()[0])
        return judge
    finally:
        remove_own_dir(spark, folder)


def _kind(value: Column) -> Column:
    """Place in ``KINDS`` of an accepted proposal."""
    return F.when(value.rlike(AT), 0).when(value.rlike(r"^[0-9]{1,3}(?:[\[( ]*\.[\]) ]*[0-9]{1,3}){3}$"), 1).when((F.length(digits_of(value)) >= 13) & ~digits_of(value).startswith("00"), 2).otherwise(3)


def _accepted(judge: Judge) -> Column:
    """Proposals that the trees accept, without those that touch an address or lie in a larger one."""
    in_address = lambda s, emails: (s["before"].rlike(r"[A-Za-z0-9._%+@-]$") | s["after"].rlike(r"[A-Za-z0-9._%+@-]")) & touches(s, emails, F.lit(0))
    new = bound(mask(F.col("email"), F.lit(0)), lambda emails: F.filter("_proposals", lambda s: ~s["certain"] & ~s["refuted"] & (judge.score(s["f"]) > judge.threshold) & ~in_address(s, emails)))
    placed = F.transform(new, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), _kind(s["value"]).alias("rank")))
    return F.transform(first_apart(F.array_sort(placed)), lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"), (-s["back"]).alias("end")))


def find_personal_data(docs: DataFrame, text: str = "text", false_share: float = 0.01, trees: int = 12) -> DataFrame:
    """Add the certain finds of each text as arrays ``email``, ``ip``, ``card`` and ``phone``, and
    ``spans``: these and the proposals that the trees accept, as (kind, start, end) by kind and start.

    Places are code points, ends exclusive. Certain finds of one kind never overlap, those of two
    kinds may; an accepted proposal overlaps none. Null and empty texts have no spans. The trees are
    fitted on what resembles personal data in all texts; without enough examples only the certain finds
    are returned. All texts are searched whole, row by row: once for the trees, which shuffles only
    counts of equal examples, and once for the result.
    """
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    kept = [column(c) for c in docs.columns if c not in (*KINDS, "spans", "_proposals", "_addresses", "_runs")]
    judge = train_judge(docs, body, false_share, trees)
    found = search(docs, body, *kept)
    typed = lambda k: F.transform(k, lambda s: F.struct(F.lit(KINDS.index(k)).alias("rank"), s["start"].alias("start"), s["end"].alias("end")))
    everything = F.concat(*[typed(k) for k in KINDS], *([_accepted(judge)] if judge else []))
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform(F.array_sort(everything), lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    plain = [F.transform(k, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "value")])).alias(k) for k in KINDS]
    return found.select(*kept, *plain, spans.alias("spans"))
