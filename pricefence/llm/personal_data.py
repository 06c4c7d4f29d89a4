"""Personal data in texts: strict patterns, and a learned judge for near misses.

Strict patterns with validity checks give the certain spans.  Wider generators
propose further spans, overlapping ones included.  Boosted trees score those by
their format and context.  They learn from certain spans rewritten as people
also write them, such as phone numbers without a country code and masked
addresses.  Other proposals may be personal data or not, so they count as
unlabelled and not as errors.
"""

from __future__ import annotations

from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefence.llm.texts import let, read_documents
from pricefence.sources.storage import materialize

# Matches of these and no others are certain, in the order in which they are listed at one place.
# Possessive repeats and the look-behind keep matching linear in very long runs of one kind.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Shorter runs of digits are no cards, and a text may hold very many.
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider patterns, whose matches need a judge.
WIDE = {
    "number": r"[+(]{0,2}[0-9](?:[\x20().,/_-]{0,2}[0-9]){6,}+",
    "handle": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+",
}
_MAY_HAVE = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]", "number": "[0-9]",
             "handle": r"@|[(\[]at[)\]]"}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_AROUND = 24
FEATURES = ("size", "digits", "groups", "longest_group", "letters", "dots", "plus", "parens", "at_sign",
            "space_before", "letter_before", "letter_after", "cue", "line_end")
_CUE = r"(?i)(?:tel|phone|fon|call|mail|contact|card|fax|mobile|ip|address)[^\n]{0,12}$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    places = F.sequence(F.lit(1), F.length(number))
    digit = lambda i: F.substr(F.reverse(number), i, F.lit(1)).cast("int")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), _passes_luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their offsets in code points, end exclusive.

    `before` and `after` are the text next to a match, up to the neighbouring
    matches.  Offsets are summed in blocks of about the root of the number of
    matches, since appending to one list copies it each time.
    """
    piece = "struct<start:int,end:int,match:string,before:string,after:string>"
    none = F.expr(f"cast(array() as array<{piece}>)")
    blocks = F.expr(f"cast(array() as array<struct<at:int,found:array<{piece}>>>)")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"),
                        F.right(piece["gap"], F.lit(_AROUND)).alias("before"), F.left(piece["next"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    def place(pieces: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        starts = F.sequence(F.lit(1), F.size(pieces), width)
        begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
        placed = F.transform(starts, lambda at: F.aggregate(F.slice(pieces, at, width), begin, add))
        shifted = F.aggregate(
            placed, F.struct(F.lit(0).alias("at"), blocks.alias("blocks")),
            lambda so_far, block: F.struct(
                (so_far["at"] + block["at"]).alias("at"),
                F.concat(so_far["blocks"], F.array(F.struct(so_far["at"].alias("at"), block["found"].alias("found")))).alias("blocks")),
            lambda end: end["blocks"])
        return F.flatten(F.transform(shifted, lambda block: F.transform(block["found"], lambda m: F.struct(
            (m["start"] + block["at"]).alias("start"), (m["end"] + block["at"]).alias("end"),
            m["match"].alias("match"), m["before"].alias("before"), m["after"].alias("after")))))

    def zipped(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        # The last gap has no match after it.
        return F.arrays_zip(F.slice(gaps, F.lit(1), F.size(gaps) - 1).alias("gap"), found.alias("match"),
                            F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))

    pieces = let(F.split(text, pattern, -1), zipped)
    placed = let(pieces, lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))
    return F.when(text.rlike(_MAY_HAVE[kind]), placed).otherwise(none)


def proposals(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row, `strict` spans that pass their checks and `wide` ones with the text around them.

    `row` is a number of its own for each row, for as long as the result is stored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # The patterns need a digit or an at sign, which most texts lack.
    rows = rows.select("key", *(_matches(F.col("text"), kind, pattern).alias(kind)
                                for kind, pattern in (STRICT | WIDE).items()))
    strict = F.concat(*(F.transform(F.filter(kind, lambda m: _valid(kind, m["match"])),
                                    lambda m: F.struct(m["start"].alias("start"), F.lit(i).alias("rank"),
                                                       m["end"].alias("end"), F.lit(kind).alias("kind")))
                        for i, kind in enumerate(STRICT)))
    wide = F.concat(*(F.transform(kind, lambda m: F.struct(
        m["start"].alias("start"), F.lit(i + len(STRICT)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["match"].alias("match"), m["before"].alias("before"), m["after"].alias("after")))
        for i, kind in enumerate(WIDE)))
    return rows.select("key", F.monotonically_increasing_id().alias("row"), F.array_sort(strict).alias("strict"), wide.alias("wide"))


def mark_certain(found: DataFrame) -> DataFrame:
    """A row for each wide proposal of `proposals`, `certain` where it overlaps a strict span.

    Sorted by start, a proposal overlaps a strict span if one before it ends
    after its start, or if the next one starts before its end.
    """
    wide = found.where(F.size("wide") > 0).select("row", F.explode("wide").alias("w")).select("row", "w.*", F.lit(None).cast("int").alias("s_end"))
    strict = (found.where((F.size("wide") > 0) & (F.size("strict") > 0)).select("row", F.explode("strict").alias("s"))
              .select("row", F.col("s.start").alias("start"), F.col("s.end").alias("s_end")))
    order = Window.partitionBy("row").orderBy("start")
    # Equal starts are peers of each other in a range frame, so they see each other.
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = wide.unionByName(strict, allowMissingColumns=True)
    both = both.withColumn("before_end", F.max("s_end").over(upto)).withColumn(
        "next_start", F.min(F.when(F.col("s_end").isNotNull(), F.col("start"))).over(later))
    certain = F.coalesce(F.col("before_end") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next_start") < F.col("end"), F.lit(False))
    return both.where("kind is not null").select(*wide.columns[:-1], certain.alias("certain"))


def _features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    has = lambda value, pattern: value.rlike(pattern).cast("double")
    size = lambda value: F.length(value).cast("double")
    groups = F.split(match, "[^0-9]+")
    return {
        "size": size(match), "digits": size(_digits(match)), "groups": F.size(groups).cast("double"),
        "longest_group": F.array_max(F.transform(groups, F.length)).cast("double"),
        "letters": size(F.regexp_replace(match, "[^A-Za-z]", "")), "dots": size(F.regexp_replace(match, "[^.]", "")),
        "plus": has(match, r"^\+"), "parens": has(match, r"[()]"), "at_sign": has(match, "@"),
        "space_before": has(before, r"(?:^|\s)$"), "letter_before": has(before, r"\p{L}$"),
        "letter_after": has(after, r"\p{L}"), "cue": has(before, _CUE), "line_end": has(after, r"^(?:\n|$)"),
    }


def _featured(wide: DataFrame) -> DataFrame:
    columns = _features(F.col("match"), F.col("before"), F.col("after"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        wide.select("*", *(column.alias(name) for name, column in columns.items()))).drop(*FEATURES, "match", "before", "after")


def _rewritten(kind: Column, match: Column) -> Column:
    """Other ways to write a certain phone number or address; none for what is neither."""
    bare = F.regexp_replace(match, r"^\+", "")
    national = F.regexp_replace(match, r"^\+[0-9]{1,3}[\x20.-]+(?=[(0-9])", "")
    name, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    masked = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
              for at, dot in ((" [at] ", " [dot] "), ("(at)", "(dot)"))]
    return (F.when((kind == "number") & match.startswith("+"), F.array_distinct(F.array(
                bare, F.when(national != match, national).otherwise(bare))))
            .when((kind == "handle") & match.contains("@"), F.array(*masked)))


def _learn(vectors: DataFrame, max_bins: int) -> GBTClassificationModel:
    """Trees that tell rewritten spans, label 1, from unlabelled ones by the counted feature vectors of both.

    All unlabelled ones of a kind weigh at most half as much as its rewritten
    ones, so a form that is common among them still scores over one half.
    """
    counts = {(r["kind"], r["label"]): r["n"] for r in vectors.groupBy("kind", "label").agg(F.sum("count").alias("n")).collect()}
    weight = F.lit(1.0)
    for kind in WIDE:
        good, open_ = counts.get((kind, 1.0), 0), counts.get((kind, 0.0), 0)
        if good and open_:
            weight = F.when((F.col("kind") == kind) & (F.col("label") == 0), min(1.0, good / 2 / open_)).otherwise(weight)
    return GBTClassifier(maxIter=8, maxDepth=4, seed=7, maxBins=max_bins, weightCol="weight").fit(
        vectors.withColumn("weight", weight * F.col("count")))


def judge_proposals(wide: DataFrame, recall: float = 0.95) -> DataFrame:
    """The proposals that overlap no strict span and look like rewritten certain ones.

    `wide` has a row for each proposal, with `certain` where it overlaps a
    strict span.  The trees learn from all of them.  Equal feature vectors are
    counted first, so training handles each only once.  A proposal passes from a
    score of one half on if it also scores like `recall` of the rewritten spans
    of its kind.  For that, trees that learned from one half of the certain
    spans score the other half.  A kind without certain spans adds nothing.
    """
    forms = F.when(F.col("certain"), _rewritten(F.col("kind"), F.col("match"))).otherwise(F.array("match"))
    half = F.when(F.col("certain"), F.pmod(F.xxhash64("match"), F.lit(2))).otherwise(-1)
    vectors, size = materialize(
        _featured(wide.withColumn("half", half).withColumn("match", F.explode(forms)))
        .groupBy("kind", F.col("certain").cast("double").alias("label"), "half", "features").count(), "proposal_vectors")
    if vectors.select("label").distinct().count() < 2:
        return wide.select("row", "start", "rank", "end", "kind").limit(0)
    # Spark places the bins by a sample of the rows unless there are this many.
    max_bins = max(32, isqrt(size) + 1)
    score = vector_to_array("probability")[1]
    unseen = [_learn(vectors.where(F.col("half") != i), max_bins).transform(vectors.where(F.col("half") == i))
              .select("kind", "count", score.alias("score")) for i in (0, 1)]
    least = (unseen[0].unionAll(unseen[1]).groupBy("kind")
             .agg(F.percentile("score", F.lit(1 - recall), F.col("count")).alias("score")).collect())
    passing = F.lit(False)
    for row in least:
        passing = passing | ((F.col("kind") == row["kind"]) & (score >= max(0.5, row["score"] - 0.01)))
    return (_learn(vectors, max_bins).transform(_featured(wide.where("not certain"))).where(passing)
            .select("row", "start", "rank", "end", "kind"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row, its key, its `strict` spans and all its `spans`, by start and then kind.

    NULL and empty texts have none.  Rows that repeat a key keep their own spans.
    """
    found, _ = materialize(proposals(docs, key, text), "proposals")
    wide, _ = materialize(mark_certain(found), "wide_proposals")
    added = (judge_proposals(wide).groupBy("row")
             .agg(F.collect_set(F.struct("start", "rank", "end", "kind")).alias("added")))
    spans = F.when(F.col("added").isNull(), F.col("strict")).otherwise(F.array_sort(F.concat("strict", "added")))
    return found.join(added, "row", "left").select(F.col("key").alias(key), "strict", spans.alias("spans"))


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by strict kind, a digest of the strict spans, and all spans."""
    found = find_personal_data(read_documents(spark, tables_dir))
    counts = (F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in STRICT)
    return found.select("doc_id", *counts, F.sha2(_span_list("strict"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))
