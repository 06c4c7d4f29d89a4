"""Text quality by weak supervision.

Each rule votes for or against a text or abstains.  How far a rule is right is
not known beforehand: expectation maximisation estimates it from how the rules
agree over the whole table.  A text is kept by its posterior probability of
being good, not by passing every rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.llm.texts import let, read_documents
from pricefence.sources.storage import materialize

_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts for each row: words and their characters, symbols and runs of them, sentence ends, repeated lines and words.

    Words lie between ASCII white space; a NULL text has none.  A word counts
    as repeated if it lies in a run of three words that occurs more than once
    in the text, first occurrence included.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    runs = let(F.col("words"), lambda words: F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "key", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]++", "")).alias("n_symbols"),
        F.length(F.regexp_replace(F.regexp_replace("text", r"[#*$%&|<>]++", "#"), r"[^#]++", "")).alias("n_marks"),
        F.length(F.regexp_replace("text", r"[^.!?]++", "")).alias("n_ends"),
        lines.alias("lines"), F.when(F.size("words") > 3, runs).alias("runs"))

    def repeated(placed: Column) -> Column:
        """Number of words in runs that have an equal neighbour in sorted order."""
        twin = lambda at, run: F.coalesce(F.get(placed, at)["run"] == run, F.lit(False))
        twice = F.filter(placed, lambda here, at: twin(at - 1, here["run"]) | twin(at + 1, here["run"]))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda here: F.array(here["i"], here["i"] + 1, here["i"] + 2)))))

    placed = F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    # Most texts repeat no run, and only the others are sorted.
    n_repeat = F.when(F.size(F.array_distinct("runs")) < F.size("runs"), let(placed, repeated)).otherwise(0)
    return rows.select(
        F.col("key").alias(key), *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_marks", "n_ends")),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_repeat.cast("long").alias("n_repeat_words"))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("int")


def quality_votes() -> dict[str, Column]:
    """The vote of each rule on the columns of `text_measures`: 1 good, -1 bad, 0 abstains."""
    per_word = lambda column: F.col(column) / F.greatest(F.col("n_words"), F.lit(1))
    rules = {
        # Equal lines are repeated words too, so they get no rule of their own.
        "few_repeats": (per_word("n_repeat_words"), None, 0.15, None, 0.4),
        "few_symbols": (per_word("n_symbols"), None, 0.05, None, 0.3),
        "few_marks": (per_word("n_marks"), None, 0.02, None, 0.15),
        "word_length": (per_word("word_chars"), 3.0, 12.0, 2.0, 20.0),
        "sentence_ends": (per_word("n_ends"), 0.01, 0.4, 0.001, 1.0),
    }
    votes = {}
    for name, (value, good_from, good_to, bad_below, bad_above) in rules.items():
        within = (F.lit(True) if good_from is None else value >= good_from) & (F.lit(True) if good_to is None else value <= good_to)
        beyond = (F.lit(False) if bad_below is None else value < bad_below) | (F.lit(False) if bad_above is None else value > bad_above)
        votes[name] = _vote(value, within, beyond)
    return votes


# How often a rule votes -1, 0 and 1 on bad and on good texts, before any text is seen.
# A bad text is mostly bad in one way, so it gets good votes as well.
_BELIEF = ((0.25, 0.1, 0.65), (0.005, 0.08, 0.915))
# The weight of that belief next to the texts, as a share of their number.
_BELIEF_SHARE = 0.2


@dataclass(frozen=True)
class VoteModel:
    """`prior` is the log-odds that a text is good; `evidence` has what each rule's votes add to it."""

    prior: float
    evidence: list[tuple[float, float, float]]

    def probability(self, votes: list[Column]) -> Column:
        odds = F.lit(self.prior)
        for (against, silent, for_), vote in zip(self.evidence, votes):
            odds = odds + F.when(vote < 0, against).when(vote > 0, for_).otherwise(silent)
        return 1 / (1 + F.exp(-odds))

    def odds(self, votes: tuple[int, ...]) -> float:
        return self.prior + sum(row[vote + 1] for row, vote in zip(self.evidence, votes))


def fit_votes(ballots: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> VoteModel:
    """Estimates how the rules vote on good and on bad texts, from the number of texts with each combination of votes.

    A vote weighs by how much more often it is cast on one sort of text than on
    the other.  There are few combinations, whatever the number of texts.
    """
    rules = len(ballots[0][0]) if ballots else 0
    total = sum(n for _, n in ballots)
    start = tuple(math.log(good / bad) for bad, good in zip(*_BELIEF))
    model = VoteModel(math.log(4), [start] * rules)
    for _ in range(rounds if ballots else 0):
        cast = [[[share * _BELIEF_SHARE * total for share in sort] for sort in _BELIEF] for _ in range(rules)]
        sorts = [0.2 * _BELIEF_SHARE * total, 0.8 * _BELIEF_SHARE * total]
        for votes, n in ballots:
            good = 1 / (1 + math.exp(-model.odds(votes)))
            for sort, share in enumerate((1 - good, good)):
                sorts[sort] += n * share
                for rule, vote in enumerate(votes):
                    cast[rule][sort][vote + 1] += n * share
        evidence = [tuple(math.log(good / sum(goods) / (bad / sum(bads))) for bad, good in zip(bads, goods))
                    for bads, goods in cast]
        model = VoteModel(math.log(sorts[1] / sorts[0]), evidence)
    return model


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The measures of each row, its `probability` of being good, `base_failed` and `kept`.

    `base_failed` marks texts that are too short or repeat too much, which no
    vote can save.  An empty table gives an empty result.
    """
    measures, _ = materialize(text_measures(docs, key, text), "measures")
    votes = quality_votes()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Texts that fail anyway would only teach the model what is known.
    ballots = measures.where(~failed).groupBy(*(vote.alias(name) for name, vote in votes.items())).count().collect()
    model = fit_votes(sorted((tuple(r)[:-1], r["count"]) for r in ballots))
    judged = measures.select("*", model.probability(list(votes.values())).alias("probability"), failed.alias("base_failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_quality(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
