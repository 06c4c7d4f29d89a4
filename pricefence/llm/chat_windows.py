"""Training windows from conversations.

A conversation is cut into windows of whole turns within a token budget.  The
prefix sums of the turns' tokens say where to cut.  Every window begins with
the system turns and repeats a little history.  Loss is taken on each assistant
turn once: where history repeats one, it is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256
_OPEN, _ROLE_END, _CLOSE = "### ", ": ", "</turn>\n"


def escape(text: Column) -> Column:
    """Puts a backslash into all that looks like a mark of a turn."""
    return F.regexp_replace(text, r"([\\#/:])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\#/:])", "$1")


def count_turn_tokens(text: Column) -> Column:
    """An upper estimate of a text's tokens: a quarter of its bytes, and one for each mark."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Formatted windows of each conversation (conv_id, turn, role, text).

    Returns `conv_id`, `window`, `text`, `own_from` (the turn of the text, from
    0, where repeats end) and `loss`, the spans (`start`, `end` in code points)
    of the text on which loss is taken.

    Turns go by `turn`, then role and text, so equal rows stay next to each
    other.  NULL roles and texts count as empty.  The system turns that open a
    conversation are part of each window.  A turn beyond the budget gets a
    window of its own and stays whole.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", count_turn_tokens(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    rows = rows.withColumn("at", F.row_number().over(order) - 1)
    rows = rows.withColumn("opening", F.max((F.col("role") != "system").cast("int")).over(so_far) == 0)
    fixed = F.sum(F.when(F.col("opening"), F.col("tokens")).otherwise(0)).over(whole)
    rows = rows.withColumn("room", F.greatest(F.lit(budget - history) - fixed, F.lit(budget // 4)))
    counted = F.when(F.col("opening"), 0).otherwise(F.col("tokens"))
    rows = rows.withColumn("upto", F.sum(counted).over(so_far)).withColumn("from", F.col("upto") - counted)
    # Turns that begin in the same half of the room fit together if none is longer than that half.
    half = F.col("room") / 2
    long = ~F.col("opening") & (F.col("tokens") > half)
    rows = rows.withColumn("cell", F.floor(F.col("from") / half)).withColumn("long", long)
    cut = (F.col("at") > 0) & ~F.coalesce(F.lag("opening").over(order), F.lit(False)) & (
        F.col("long") | F.lag("long").over(order) | (F.col("cell") != F.lag("cell").over(order)))
    rows = rows.withColumn("window", F.sum(cut.cast("int")).over(so_far))
    rows = rows.withColumn("last", F.max("window").over(whole))
    rows = rows.withColumn("until", F.max("upto").over(Window.partitionBy("conv_id", "window")))
    # A closing turn within the history's budget is repeated in the next window.
    repeat = (F.col("window") < F.col("last")) & (F.col("until") - F.col("from") <= history)
    windows = (F.when(F.col("opening"), F.sequence(F.lit(0).cast("long"), F.col("last")))
               .when(repeat, F.array("window", F.col("window") + 1)).otherwise(F.array("window")))
    placed = rows.select("conv_id", "at", "role", "text", F.col("window").alias("own"), F.explode(windows).alias("window"))
    turn = F.struct("at", (F.col("own") == F.col("window")).alias("own"), "role",
                    F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_ROLE_END)).alias("head"), escape(F.col("text")).alias("body"))
    grouped = placed.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        own = F.when(turn["own"] & (turn["role"] == "assistant"), F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + len(_CLOSE)).alias("at"), F.concat(so_far["loss"], F.coalesce(own, none)).alias("loss"))

    loss = F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("loss")), add, lambda end: end["loss"])
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(_CLOSE))), "")
    return grouped.select("conv_id", F.col("window").cast("long").alias("window"), text.alias("text"),
                          F.size(F.filter("turns", lambda t: ~t["own"])).alias("own_from"), loss.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """The conversations back from their windows.

    Returns `conv_id`, its `turns` (role and text, repeats left out), `learned`
    (the texts on which loss is taken) and `formatted_chars` of all its windows.
    """
    parts = F.filter(F.split("text", _CLOSE), lambda part: part != "")

    def turn(part: Column) -> Column:
        # The role ends at the first colon without a backslash.
        field = lambda i: unescape(F.regexp_extract(part, r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$", i))
        return F.struct(field(1).alias("role"), field(2).alias("text"))

    own = F.transform(F.filter(parts, lambda _, i: i >= F.col("own_from")), turn)
    learned = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", "window", own.alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))
    joined = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"),
                                         F.sum("chars").alias("formatted_chars"))
    return joined.select("conv_id", F.flatten(F.transform("all", lambda w: w["turns"])).alias("turns"),
                         F.flatten(F.transform("all", lambda w: w["learned"])).alias("learned"), "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and describes what their windows give back."""
    read = read_windows(format_windows(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       "formatted_chars")
