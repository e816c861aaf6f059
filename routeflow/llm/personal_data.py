"""Personal data in texts: strict patterns, and looser finds chosen by boosted trees.

Strict patterns give the *base* spans, which always stay. Looser generators
propose further spans, which may overlap: numbers run together with others,
phone numbers without a plus sign, disguised addresses. Gradient-boosted trees
judge each proposal by its format and by the words before it. They learn from
proposals that are known to be personal data, because a strict match of their
kind says so, and from those known to be something else, such as card numbers
with a wrong check digit. What only strict matches have (the plus sign, a plain
@) is not among the features, so the trees can judge the proposals of which
neither is known. For each kind, a threshold calibrated on all known proposals
not learned from selects what is added.

Everything runs on Spark SQL and ML functions, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeflow.session import stored

KINDS = ("email", "ip", "card", "phone")

# Proposals that the trees learn from, at most, of either kind of label.
MAX_LEARNED = 10_000
# Share of the selected proposals that must be personal data, where that is known.
PRECISION = 0.95

# Two control characters of equal length: the second stands for the first in texts.
_MARK, _NO_MARK = "\x01", "\x02"

# Each pattern can only start where a longest match would, and never gives back
# what it has taken: the matches are those of the plain patterns, in linear time.
_NAME = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
_HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9](?:[ -]?[0-9]){11}",
    "phone": r"\+[0-9]",
}
LOOSE = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[0-9]{8,16}|(?:[\x20-][0-9]{4}){2}[\x20-][0-9]{1,7})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9A-Za-z])",
}
_LOOSE_HINTS = _HINTS | {"email": r"@|[(\[]at[)\]]", "phone": "[0-9][ .-][0-9]{3}"}

_FEATURES = ["kind", "n_chars", "n_digits", "n_signs", "n_dots", "checksum", "near_number", "named"]


def _cut(number: int, pattern: str, hint: str) -> Column:
    """``text`` cut before and after each match of a pattern: every second piece is a match.

    Each piece has its length in code points and its text, of which the last 30
    suffice between matches. Null where nothing matches.
    """
    marked = F.regexp_replace(F.translate("text", _MARK, _NO_MARK), F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))
    pieces = F.when(F.rlike("text", F.lit(hint)), F.split(marked, _MARK))

    def piece(x: Column, i: Column) -> Column:
        text = F.when(i % 2 == 1, x).otherwise(F.right(x, F.lit(30)))
        return F.struct(F.lit(number).alias("pattern"), i.alias("i"), F.length(x).alias("n"), text.alias("match"))

    return F.when(F.size(pieces) > 1, F.transform(pieces, piece))


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((n - i) % 2 == 0, digit).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda x: F.rlike(x, F.lit("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")))
    n = F.length(digits_of(match))
    if kind == "card":
        return F.when(n.between(13, 19), passes_luhn(digits_of(match))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _spans(found: DataFrame) -> DataFrame:
    """All valid strict matches (``base``), and all proposed spans with features and label.

    The label is 1 for personal data, 0 for something else, null if unknown.
    Matches are rows, in order of their place in the text, so that the work for a
    text grows in proportion to them.
    """
    match, kind, start, end = (F.col(c) for c in ("match", "kind", "start", "end"))
    order = Window.partitionBy("row", "pattern").orderBy("i")
    each = (
        found.where(F.size("pieces") > 0).select("row", F.inline("pieces")).repartition("row")
        .withColumns({"end": F.sum("n").over(order).cast("int"), "before": F.lag("match").over(order)})
        .where("i % 2 = 1")
        .select("row", (F.col("pattern") % len(KINDS)).alias("kind"), (F.col("pattern") < len(KINDS)).alias("strict"), (end - F.col("n")).alias("start"), "end", "match", "before")
    )
    # Addresses are written plainly, so that disguised ones have the format of others.
    plain = F.regexp_replace(match, r"\x20?(?:@|[(\[]at[)\]])\x20?", "@")
    plain = F.regexp_replace(plain, r"\x20?(?:\.|[(\[]dot[)\]])\x20?", ".")
    email, ip, card, phone = (kind == i for i in range(len(KINDS)))
    each = each.withColumn("match", F.when(email, plain).otherwise(match))
    valid = F.when(email, F.rlike(match, F.lit(r"@.*\."))).when(ip, _valid("ip", match)).when(card, _valid("card", match))
    valid = valid.otherwise(F.when(F.col("strict"), _valid("phone", match)).otherwise(~F.rlike("before", F.lit(r"[$€£¥#]\x20?$"))))
    # Numbers that have the form of a card or an address, valid or not, are no phone numbers.
    number = F.col("strict") & (ip | (card & F.length(digits_of(match)).between(13, 19)))
    each = each.withColumns({"valid": valid, "number": number}).withColumn("base", F.col("strict") & F.col("valid"))
    each = each.where("base or number or not strict")

    # A span overlaps others if one that starts before it ends after its start, or the next one starts before its end.
    left, right = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))

    def overlaps(own: Column) -> Column:
        last, following = F.max(F.when(own, end)).over(left), F.min(F.when(own, start)).over(right)
        return F.coalesce(last > start, F.lit(False)) | F.coalesce(following < end, F.lit(False))

    over = {f"over_{i}": overlaps(F.col("base") & (kind == i)) for i in range(len(KINDS))}
    each = each.withColumns(over | {"over_number": overlaps(F.col("number"))}).where("base or not strict")
    known = F.when(F.get(F.array(*over), kind), 1).when(F.greatest(*over) | ~F.col("valid") | (phone & F.col("over_number")), 0)
    match, before = F.col("match"), F.col("before")
    digits = digits_of(match)
    flag = lambda c: c.cast("int")
    return each.select(
        "row", "base", "kind", "start", "end", known.alias("label"),
        F.length(match).alias("n_chars"),
        F.length(digits).alias("n_digits"),
        F.length(F.regexp_replace(match, "[A-Za-z0-9]", "")).alias("n_signs"),
        F.length(F.regexp_replace(match, r"[^.]", "")).alias("n_dots"),
        flag(F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)).alias("checksum"),
        # Up to three digits may be a country code.
        flag(F.rlike(before, F.lit("(?:[0-9]{4}|[0-9][ .-][0-9]{1,3})[ .-]?$"))).alias("near_number"),
        flag(F.rlike(F.lower(before), F.lit("mail|phone|tel|call|fax|card|visa|account|address|host|ip"))).alias("named"),
    )


def _selected(proposals: DataFrame) -> DataFrame | None:
    """Proposals that the boosted trees add; None where there is nothing to learn from."""
    proposals = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(proposals)
    order = F.xxhash64("row", "start", "kind")
    learned = F.pmod(order, F.lit(4)) != 0
    counts = {r["label"]: r["n"] for r in proposals.where(learned & F.col("label").isNotNull()).groupBy("label").agg(F.count("row").alias("n")).collect()}
    if len(counts) < 2:
        return None

    def part(label: int) -> DataFrame:
        # Weighted so that both labels keep their true shares in a bounded sample.
        weight = max(1.0, counts[label] / MAX_LEARNED)
        own = proposals.where(learned & (F.col("label") == label)).orderBy(order, "row", "start", "kind").limit(MAX_LEARNED)
        return own.select("label", F.lit(weight).alias("weight"), "features")

    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight").fit(part(0).unionAll(part(1)).checkpoint())
    score = F.round(vector_to_array("probability")[1], 2)
    bins = (
        model.transform(proposals.where(~learned & F.col("label").isNotNull()))
        .groupBy("kind", score.alias("score")).agg(F.count("label").alias("n"), F.sum("label").alias("right")).collect()
    )  # at most 101 rows for each kind
    enough = F.lit(False)
    for kind in range(len(KINDS)):
        n = right = 0
        threshold = None
        for row in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["score"]):
            n, right = n + row["n"], right + row["right"]
            if right >= PRECISION * n:
                threshold = row["score"]
        if threshold is not None:
            enough = enough | ((F.col("kind") == kind) & (F.col("score") >= threshold))
    return model.transform(proposals.where("label is null")).withColumn("score", score).where(enough).select("row", "kind", "start", "end", "score")


def _apart(added: DataFrame) -> DataFrame:
    """Of overlapping spans of a text, the ones with the best scores."""
    order = Window.partitionBy("row").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Spans that overlap, directly or through others, form a cluster; most have one span.
    clusters = added.withColumn("first", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn("cluster", F.sum("first").over(order))
    best = F.sort_array(F.collect_list(F.struct("score", "kind", "start", "end")), asc=False)
    return clusters.groupBy("row", "cluster").agg(_best_apart(best).alias("spans")).select("row", F.inline("spans"))


def _best_apart(spans: Column) -> Column:
    """The spans that overlap none before them."""
    none = F.slice(spans, 1, 0)
    overlaps = lambda kept, x: F.exists(kept, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"]))
    return F.aggregate(spans, none, lambda kept, x: F.when(overlaps(kept, x), kept).otherwise(F.concat(kept, F.array(x))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, ``base`` (spans of the strict patterns) and ``spans``
    (those and the added ones), each an array of kind (place in
    :data:`KINDS`), start and end in code points, in that order; one row for
    each row of ``docs``. A null or empty text has none. Where the strict
    patterns find nothing to learn from, nothing is added. Rows that repeat a
    doc_id, or have none, are treated like others, and further columns are left
    out. A text may hold any number of matches: the time grows with them in
    proportion.
    """
    patterns = [(STRICT[k], _HINTS[k]) for k in KINDS] + [(LOOSE[k], _LOOSE_HINTS[k]) for k in KINDS]
    none = F.from_json(F.lit("[]"), "array<struct<pattern: int, i: int, n: int, match: string>>")
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.concat(*[F.coalesce(_cut(i, *pattern), none) for i, pattern in enumerate(patterns)]).alias("pieces"),
    )
    found = stored(found, "texts")
    spans = stored(_spans(found), "spans")

    base, added = spans.where("base").select("row", "base", "kind", "start", "end"), _selected(spans.where("not base"))
    if added is not None:
        base = base.unionAll(_apart(added).select("row", F.lit(False), "kind", "start", "end"))
    span = F.struct("kind", "start", "end")
    per_row = base.groupBy(F.col("row").alias("_row")).agg(
        F.sort_array(F.collect_list(F.when(F.col("base"), span))).alias("base"), F.sort_array(F.collect_list(span)).alias("spans")
    )
    none = F.from_json(F.lit("[]"), "array<struct<kind: int, start: int, end: int>>")
    return found.join(per_row, F.col("row") == F.col("_row"), "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")
    )
