"""Word phrases that belong together, the best of each language.

Phrases grow from their prefixes, best first.  Counts of a prefix bound the score
of all that can grow from it: no phrase x y z scores above f(x y) / f(x), nor
above f(y z) / f(z).  A first reading of the texts counts words and pairs.  The
next ones count longer phrases, but only where the bound reaches the frontier, a
score that falls until enough phrases above it have survived.  Nothing below the
frontier can then enter the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefence.llm.texts import read_documents
from pricefence.operators.joins import join_small
from pricefence.sources.storage import materialize

UNKNOWN = "und"
SCALE = 1_000_000
# Rows of a counted table that may be sent to every task.
BROADCAST_ROWS = 1_000_000
# Words whose phrases one step counts together, and bytes of text that are cut into words at once.
_STEP_WORDS = 1 << 20
_STEP_BYTES = 1 << 18

# No UTF-8 text has this byte; it stands where a phrase cannot go on.
_STOP = b"\xff"
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _STOP)


def _blocks(text: bytes) -> Iterator[bytes]:
    """`text` in parts of about `_STEP_BYTES`, cut only at spaces; a word longer than that stays whole."""
    start = 0
    while len(text) - start > _STEP_BYTES:
        cut = text.find(b" ", start + _STEP_BYTES)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class PhraseCounter:
    """Counts phrases of given lengths in texts, as numbers for words, in steps of bounded size."""

    def __init__(self, lengths: tuple[int, ...]) -> None:
        self.lengths = lengths
        self.texts: list[bytes] = []
        self.waiting = 0
        self._begin([])

    def _begin(self, context: list[bytes]) -> None:
        self.known: dict[bytes, int] = {_STOP: 0}
        self.ids = [np.fromiter((self.known.setdefault(w, len(self.known)) for w in context), dtype=np.int32, count=len(context))]
        self.old = self.held = len(context)

    def add(self, text: bytes) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Takes in one text; yields counts whenever a step is full."""
        self.texts.append(text)
        self.waiting += len(text)
        if self.waiting >= _STEP_BYTES:
            yield from self._take_in()

    def _take_in(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        joined = b"\n".join([*self.texts, b""]).translate(_BYTES)
        self.texts, self.waiting = [], 0
        for block in _blocks(joined):
            words = pa.array(block.replace(_STOP, b" \xff ").split(), pa.binary()).dictionary_encode()
            here = np.fromiter((self.known.setdefault(w, len(self.known)) for w in words.dictionary.to_pylist()),
                               dtype=np.int32, count=len(words.dictionary))
            if len(words):
                self.ids.append(here[words.indices.to_numpy()])
                self.held += len(words)
            if self.held >= _STEP_WORDS:
                yield from self._count()

    def counts(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The phrases since the last step and how often each occurs.

        With single words comes their total, as an empty phrase.
        """
        yield from self._take_in()
        yield from self._count()

    def _count(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        ids = np.concatenate(self.ids)
        names = pa.array(self.known, pa.binary())
        size = np.uint64(len(names))
        for length in self.lengths:
            # Words kept from the last step only begin phrases that end in this one.
            first = max(self.old - length + 1, 0)
            parts = [ids[first + k:len(ids) - length + 1 + k] for k in range(length)]
            whole = np.logical_and.reduce([part > 0 for part in parts])
            code = np.zeros(int(whole.sum()), dtype=np.uint64)
            for part in parts:
                code *= size
                code += part[whole].astype(np.uint64)
            found, n = np.unique(code, return_counts=True)
            words = []
            for _ in range(length):
                found, word = np.divmod(found, size)
                words.insert(0, names.take(pa.array(word)))
            yield pc.binary_join_element_wise(*words, b" "), n
            if length == 1:
                yield pa.array([b""]), n.sum(keepdims=True)
        longest = max(self.lengths)
        self._begin(names.take(pa.array(ids[-(longest - 1):])).to_pylist() if longest > 1 else [])


def count_phrases(texts: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """(lang, phrase, n): partial counts of all phrases of these lengths in `texts` (lang, text).

    A to Z are lower-cased, and a phrase does not go on over punctuation or a
    line break.  Its words are joined by a space, which no word holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}

        def rows(lang: str, found: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for phrases, n in found:
                for at in range(0, len(n), 1 << 16):
                    part = phrases.slice(at, 1 << 16).cast(pa.string())
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(part), pa.string()), "phrase": part,
                                                      "n": n[at:at + (1 << 16)]})

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                if lang not in counters:
                    counters[lang] = PhraseCounter(lengths)
                yield from rows(lang, counters[lang].add(text.as_py() or b""))
            # Many languages share the room of one.
            if sum(c.held for c in counters.values()) >= _STEP_WORDS:
                for lang, counter in counters.items():
                    yield from rows(lang, counter.counts())
                counters = {}
        for lang, counter in counters.items():
            yield from rows(lang, counter.counts())

    return texts.mapInArrow(count, "lang string, phrase string, n long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(SCALE * a * a / (left * right)) without rounding on the way."""
    exact = lambda c: f"cast({c} as decimal(19,0))"
    return F.expr(f"cast({SCALE} * ({exact(a)} * {exact(a)}) as decimal(38,0)) div ({exact(left)} * {exact(right)})")


def _frontier(pairs: DataFrame, wanted: int) -> DataFrame:
    """(lang, least): a score that at least `wanted` pairs of the language reach, or 0.

    Scores are counted in steps of about two percent, so no task sorts them all.
    """
    steps = pairs.groupBy("lang", F.floor(F.log(F.col("score") + 1) * 50).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    above = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    reached = steps.withColumn("above", above).groupBy("lang").agg(F.max(F.when(F.col("above") >= wanted, F.col("score"))).alias("least"))
    return reached.select("lang", F.coalesce("least", F.lit(0)).alias("least"))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = 2000, min_count: int = 10,
                 inside_percent: int = 50) -> DataFrame:
    """The `top` phrases of two or three words of each language by score.

    A phrase with count a is cut in two parts with counts l and r; its score is
    floor(1000000 a a / (l r)) for the cut that scores least, the first of equals.
    Pairs that occur `inside_percent` or more of the time within one longer phrase
    are left out.  Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of
    the language) and `score`; equal scores go by count, then phrase.  NULL texts
    are empty, and NULL languages count as `und`.
    """
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    counts = count_phrases(texts, (1, 2)).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts, _ = materialize(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), "phrase_counts")
    is_pair = F.col("phrase").contains(" ")
    words = counts.where(~is_pair & (F.col("phrase") != "")).withColumnRenamed("phrase", "w1")
    pairs = (counts.where(is_pair).select("lang", *_parts("w1", "w2"), F.col("n").alias("a"))
             .join(words.select("lang", "w1", F.col("n").alias("l")), ["lang", "w1"])
             .join(words.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r")), ["lang", "w2"]))
    pairs, _ = materialize(pairs.withColumn("score", _score("a", "l", "r")), "word_pairs")

    wanted, rounds, rest = 2 * top, [], pairs
    while True:
        levels, n_levels = materialize(_frontier(rest, wanted), "frontier")
        if not n_levels:
            break
        found, _ = materialize(_above_frontier(texts, pairs, levels, n_levels, min_count, inside_percent), "phrases")
        settled = (levels.join(found.groupBy("lang").count(), "lang", "left")
                   .where((F.col("least") == 0) | (F.col("count") >= top)).select("lang"))
        settled, _ = materialize(settled, "settled_languages")
        rounds.append(found.join(settled, "lang", "left_semi"))
        rest, wanted = rest.join(settled, "lang", "left_anti"), 4 * wanted

    found = reduce(DataFrame.unionByName, rounds) if rounds else _phrases(pairs.limit(0), "w1", "w2")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where("phrase = ''").select("lang", "n")
    return (found.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _parts(*names: str) -> list[Column]:
    """The words of `phrase` as columns."""
    return [F.split_part("phrase", F.lit(" "), F.lit(i)).alias(name) for i, name in enumerate(names, 1)]


def _phrases(rows: DataFrame, *words: str) -> DataFrame:
    return rows.select("lang", F.concat_ws(" ", *words).alias("phrase"), "a", "l", "r", "score")


def _above_frontier(texts: DataFrame, pairs: DataFrame, levels: DataFrame, n_levels: int, min_count: int,
                    inside_percent: int) -> DataFrame:
    """All surviving phrases that reach the frontier `levels` of their language."""
    levelled = join_small(pairs, levels, n_levels, BROADCAST_ROWS, "lang")
    bound = lambda whole: F.expr(f"{SCALE} * cast(a as decimal(19,0)) >= least * cast({whole} as decimal(19,0))")
    # Longer phrases matter if they can score enough, or if they can replace a pair that does.
    growing = levelled.select("lang", "w1", "w2", (F.col("score") >= F.col("least")).alias("high"),
                              bound("l").alias("starts"), bound("r").alias("ends")).where("high or starts or ends")
    growing, n_growing = materialize(growing, "growing_pairs")
    pair = F.concat_ws(" ", "w1", "w2")
    begin = growing.select("lang", pair.alias("begin"), F.col("high").alias("high1"), "starts")
    end = growing.select("lang", pair.alias("end"), F.col("high").alias("high2"), "ends")
    triples = count_phrases(join_small(texts, levels, n_levels, BROADCAST_ROWS, "lang", "left_semi"), (3,))
    triples = triples.withColumn("begin", F.substring_index("phrase", " ", 2)).withColumn("end", F.substring_index("phrase", " ", -2))
    triples = join_small(triples, begin, n_growing, BROADCAST_ROWS, ["lang", "begin"], "left")
    triples = join_small(triples, end, n_growing, BROADCAST_ROWS, ["lang", "end"], "left")
    triples = (triples.where("high1 or high2 or (starts and ends)").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
               .where(F.col("a") >= min_count).select("lang", *_parts("w1", "w2", "w3"), "a"))
    begin = pairs.select("lang", "w1", "w2", F.col("a").alias("a12"), F.col("l").alias("a1"))
    end = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23"), F.col("r").alias("a3"))
    triples = triples.join(begin, ["lang", "w1", "w2"]).join(end, ["lang", "w2", "w3"])
    triples = triples.withColumn("cut1", _score("a", "a1", "a23")).withColumn("cut2", _score("a", "a12", "a3"))
    triples, _ = materialize(triples, "word_triples")

    inside = lambda pair: F.col("a") * 100 >= F.col(pair) * inside_percent
    replaced = triples.where(inside("a12")).select("lang", "w1", "w2").unionByName(
        triples.where(inside("a23")).select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"))).distinct()
    late = F.col("cut2") < F.col("cut1")
    scored = triples.select("lang", "w1", "w2", "w3", "a", F.when(late, F.col("a12")).otherwise(F.col("a1")).alias("l"),
                            F.when(late, F.col("a3")).otherwise(F.col("a23")).alias("r"), F.least("cut1", "cut2").alias("score"))
    enough = F.col("score") >= F.col("least")
    high = join_small(scored, levels, n_levels, BROADCAST_ROWS, "lang").where(enough)
    return _phrases(levelled.where(enough).join(replaced, ["lang", "w1", "w2"], "left_anti"), "w1", "w2").unionByName(
        _phrases(high, "w1", "w2", "w3"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2000 phrases of each language of the documents."""
    return mine_phrases(read_documents(spark, tables_dir))
