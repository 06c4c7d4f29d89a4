"""Benchmark questions inside documents, re-parameterised ones included.

Names, numbers and units are replaced by typed placeholders, so a question
keeps its template when its people and figures change.  Windows of template
words are joined by hash.  Windows that line up form a copy, and a copy counts
only if its slots are filled consistently: equal values stay equal, and
different ones stay different.

Windows of the plain words are joined as well, in lower case.  They find
verbatim copies however they are capitalised, and items that are too short or
too full of slots to have a template of their own.

Benchmarks repeat their instructions in many items.  Only the windows that the
fewest items hold are evidence for an item, so shared wording names no item and
does not multiply the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefence.llm.texts import let, read_documents
from pricefence.operators.joins import join_small
from pricefence.sources.storage import materialize

WINDOW = 8
MIN_LITERAL = 4
MIN_WORDS = 13
# Rows of a counted table that may be sent to every task.
BROADCAST_ROWS = 1_000_000

# Private-use characters stand for the kinds of slot; the slot's value follows.
_NAME, _NUMBER, _UNIT = "\ue001", "\ue002", "\ue003"
_SLOTS = "\ue001-\ue003"
UNITS = ("mm cm dm m km g kg mg t l ml s min h hours minutes seconds days weeks years percent dollars euros "
         "cents pounds miles feet inches meters metres kilometers kilograms grams liters litres").split()


def slotted_text(text: Column) -> Column:
    """The words of a text in lower case without punctuation, a space between them.

    Those that fill a slot begin with its placeholder.
    """
    marked = F.regexp_replace(text, f"[{_SLOTS}]", " ")
    marked = F.regexp_replace(marked, r"(?<![\p{L}\p{N}])\p{Lu}", f"{_NAME}$0")
    # A unit right after its number is set apart in any case, so that words do not depend on capitals.
    marked = F.when(marked.rlike("[0-9]"), F.regexp_replace(
        F.regexp_replace(marked, rf"(?<=[0-9])( ?)((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{N}}])", f" {_UNIT}$2"),
        r"(?<![\p{L}\p{N}.,])[0-9]", f"{_NUMBER}$0")).otherwise(marked)
    # Points and commas within a number stay.
    return F.trim(F.regexp_replace(F.lower(marked), rf"(?:[^\p{{L}}\p{{N}}{_SLOTS}.,]|[.,](?![0-9])|(?<![0-9])[.,])++", " "))


def _template(slotted: Column) -> Column:
    return F.regexp_replace(slotted, f"([{_SLOTS}])[^ ]*+", "$1")


def _plain(slotted: Column) -> Column:
    return F.regexp_replace(slotted, f"[{_SLOTS}]", "")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def _forms(slotted: Column) -> Column:
    return F.struct(_words(slotted).alias("words"), _words(_template(slotted)).alias("template"), _words(_plain(slotted)).alias("plain"))


def _each_window(forms: Column, width: int, step: int, use: Callable[[Column, Column], Column]) -> Column:
    """`use(at, window)` for the position (from 1) and hash of every `step`-th window; none for a text shorter than one.

    A `width` of 0 stands for template windows, any other for windows of so many plain words.
    """
    words, size = (forms["plain"], width) if width else (forms["template"], WINDOW)
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1), F.lit(step)))
    return F.transform(F.coalesce(starts, F.expr("cast(array() as array<int>)")), lambda at: use(
        at, F.xxhash64(F.lit(width), F.slice(words, at, size))))


def _windows(texts: DataFrame, key: str, widths: Iterable[int]) -> DataFrame:
    """(key, at, window, width, slots): all windows of the `slotted` texts, with the values of their slots.

    Only the windows leave the row that holds the text, not the text with each
    of them.  Template windows with too few words of their own are left out.
    """
    none = F.expr("cast(array() as array<string>)")

    def cut(forms: Column) -> Column:
        slots = lambda at: F.filter(F.slice(forms["words"], at, WINDOW), lambda w: w.rlike(f"^[{_SLOTS}]"))
        return F.concat(*(_each_window(forms, width, 1, lambda at, window, width=width: F.struct(
            at.alias("at"), window.alias("window"), F.lit(width).alias("width"), (none if width else slots(at)).alias("slots")))
            for width in widths))

    return (texts.select(key, F.explode(let(_forms(F.col("slotted")), cut)).alias("cut")).select(key, "cut.*")
            .where(F.size("slots") <= WINDOW - MIN_LITERAL))


def _runs(windows: DataFrame, keys: list[str]) -> DataFrame:
    """`windows` with `run`, equal for those of the same keys whose positions follow each other."""
    order = Window.partitionBy(*keys).orderBy("at")
    return windows.withColumn("run", F.col("at") - F.row_number().over(order))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The windows that are evidence for each benchmark item, and how many in a row it `needs`.

    Of items with the same words only the one with the least id has windows, and
    of those with the same template only that one has template windows.  `family`
    is its id.  An item's evidence is the windows that the fewest items hold.
    """
    items = benchmark.select(F.col(item).alias("item"), slotted_text(F.col(text)).alias("slotted")).where("slotted <> '' and item is not null")
    items = items.groupBy(_plain(F.col("slotted")).alias("plain")).agg(F.min(F.struct("item", "slotted")).alias("first")).select("plain", "first.*")
    families = items.groupBy(_template(F.col("slotted")).alias("template")).agg(F.min("item").alias("family"))
    items = items.withColumn("template", _template(F.col("slotted"))).join(families, "template").withColumn("n", F.size(_words(F.col("plain"))))
    short = [r["n"] for r in items.where(F.col("n") < WINDOW).select("n").distinct().collect()]
    parts = [_windows(items.where("item = family"), "item", [0]), _windows(items, "item", [WINDOW]),
             *(_windows(items.where(F.col("n") == width), "item", [width]) for width in short)]
    windows = reduce(DataFrame.unionByName, parts)
    holders = windows.groupBy("window").agg(F.count_distinct("item").alias("holders"))
    windows = windows.join(holders, "window").withColumn("least", F.min("holders").over(Window.partitionBy("item", "width")))
    own = _runs(windows.where("holders = least"), ["item", "width"])
    longest = (own.groupBy("item", "width", "run").count().groupBy("item", "width")
               .agg(F.least(F.max("count"), F.lit(min_words - WINDOW + 1)).cast("int").alias("needs")))
    return (own.join(longest, ["item", "width"]).join(items.select("item", "family"), "item")
            .select("window", "item", "family", "width", "at", "slots", "needs"))


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                          item: str = "item_id", item_text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a benchmark item or at least `min_words` words of its own in a row.

    Returns a row for each key and item, with the `words` matched in a row and
    `changed_slots`, the number of values that differ from the item's.  Wording
    that an item shares with more items than the rest of it is no evidence.
    Items with equal words give one row, that of the least id, and so do changed
    copies of items with one template.  An item of fewer than eight words is
    found wherever all of them follow each other.  NULL texts, items without a
    word and rows without a key match nothing.
    """
    wanted, n_wanted = materialize(benchmark_windows(benchmark, item, item_text, min_words), "benchmark_windows")
    steps = {r["width"]: r["step"] for r in wanted.groupBy("width").agg(F.min("needs").alias("step")).collect()} or {WINDOW: 1}

    # Every copy has at least as many windows in a row as the least that an item needs, so one of them is looked up.
    rows = docs.select(F.col(key).alias("key"), slotted_text(F.col(text)).alias("slotted"))
    probes = rows.select("key", F.explode(let(_forms(F.col("slotted")), lambda forms: F.concat(
        *(_each_window(forms, width, step, lambda at, window: window) for width, step in sorted(steps.items()))))).alias("window"))
    suspects, n_suspects = materialize(
        join_small(probes, wanted.select("window").distinct(), n_wanted, BROADCAST_ROWS, "window", "left_semi")
        .select("key").distinct(), "suspects")

    texts = join_small(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                       suspects, n_suspects, BROADCAST_ROWS, "key", "left_semi")
    texts = texts.select("key", slotted_text(F.col("text")).alias("slotted"))
    found = _windows(texts, "key", sorted(steps)).select("key", "window", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"))
    pairs = F.arrays_zip(F.col("slots").alias("theirs"), F.col("doc_slots").alias("ours"))
    # The windows of one copy share their shift, and an item has few of them.
    copy = ["key", "family", "item", "shift"]
    lined_up = (join_small(found, wanted, n_wanted, BROADCAST_ROWS, "window")
                .withColumn("shift", F.col("doc_at") - F.col("at")).select(*copy, "width", "needs", "at", pairs.alias("pairs")).distinct())
    all_pairs = F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")
    size = F.when(F.col("width") == 0, WINDOW).otherwise(F.col("width"))
    runs = _runs(lined_up, [*copy, "width"]).groupBy(*copy, "width", "needs", "run").agg(F.count(F.lit(1)).alias("n"), all_pairs)
    copies = runs.groupBy(*copy).agg(F.max(F.when(F.col("n") >= F.col("needs"), F.col("n") + size - 1)).alias("words"), all_pairs)
    field = lambda name: F.size(F.array_distinct(F.transform("pairs", lambda p: p[name])))
    consistent = (field("theirs") == F.size("pairs")) & (field("ours") == F.size("pairs"))
    changed = F.size(F.filter("pairs", lambda p: p["theirs"] != p["ours"]))
    by_item = copies.where(consistent & F.col("words").isNotNull()).groupBy("key", "family", "item").agg(
        F.max("words").cast("int").alias("words"), F.min(changed).alias("changed_slots"))
    # A changed copy of the family's first item may be a verbatim one of another.
    verbatim = F.max(F.col("changed_slots") == 0).over(Window.partitionBy("key", "family"))
    return (by_item.withColumn("verbatim", verbatim).where("changed_slots = 0 or not verbatim")
            .select(F.col("key").alias(key), F.col("item").alias(item), "words", "changed_slots"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_benchmark_copies(read_documents(spark, tables_dir), benchmark)
