"""Language identification with naive Bayes over hashed character n-grams.

The model is a table of log-probabilities, one row per hash bucket and one
column per language.  It is small and of fixed size, so every task gets a copy.
Texts are scored whole, many at a time, with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.llm.texts import read_documents, text_steps

UNDETERMINED = "und"
BUCKETS = 1 << 15
# Odd multipliers that spread character pairs and triples over the buckets.
_MIX = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # (BUCKETS + 1, languages); the last row is all zero and takes what is no n-gram.
    log_prob: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter bigrams and trigrams, and where each text's begin.

    Case is ignored and each run of other characters counts as one space.
    The first array has two rows (bigrams, trigrams) and BUCKETS where a text ends.
    """
    lowered = [f" {t.lower()} " for t in texts]
    sizes = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[first] = True
    starts = (np.cumsum(keep) - 1)[first]
    points = np.where(letter, points, 32)[keep].astype(np.uint32)
    grams = np.full((2, len(points)), BUCKETS, dtype=np.int32)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    pair = points[:-1] * _MIX[0] + points[1:] * _MIX[1]
    grams[0, :-1] = pair >> shift
    grams[1, :-2] = (pair[:-1] ^ (points[2:] * _MIX[2])) >> shift
    ends = starts[1:]
    grams[:, ends - 1] = BUCKETS
    grams[1, np.maximum(ends - 2, 0)] = BUCKETS
    return grams, starts


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    key: str = "doc_id", docs_per_language: int = 2000,
                    smoothing: float = 0.5) -> LanguageModel:
    """Fits the model on the rows with a text and a language.

    Each language with more than `docs_per_language` rows gives a sample of
    about that many, chosen by a hash of `key`, so the fit costs the same at
    every table size.  Without labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)))
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, docs_per_language / size))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("language sample"), "key"), F.lit(1 << 30)) < share * (1 << 30)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for step in text_steps(batch.column("text")):
                for name in {langs[row] for row, _ in step}:
                    grams, _ = gram_buckets([part for row, part in step if langs[row] == name])
                    seen = np.bincount(grams.ravel(), minlength=BUCKETS + 1)
                    totals[name] = totals.get(name, 0) + seen
        for name, seen in totals.items():
            used = np.flatnonzero(seen[:BUCKETS])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()),
                                              "bucket": pa.array(used, pa.int32()),
                                              "n": pa.array(seen[used], pa.int64())})

    counted = (rows.where(drawn).select("lang", "text")
               .mapInArrow(count_grams, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    counts = np.full((BUCKETS, len(languages)), smoothing)
    column = counted["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    counts[counted["bucket"].to_numpy(dtype=np.int64), column] += counted["n"].to_numpy()
    log_prob = np.log(counts / counts.sum(axis=0))
    return LanguageModel(languages, np.vstack([log_prob, np.zeros((1, len(languages)))]))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """A struct of `lang` and `score` for each text.

    `score` is the posterior probability of `lang` under equal priors.  A text
    that is NULL or has no letters gets `und` and 0.  Ties go to the language
    that sorts first.
    """
    shared = spark.sparkContext.broadcast(model)
    width = len(model.languages)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        totals = np.zeros((len(texts), width))
        grams_seen = np.zeros(len(texts), dtype=np.int64)
        for step in text_steps(texts, 1 << 18):
            row = np.fromiter((r for r, _ in step), dtype=np.int64, count=len(step))
            grams, starts = gram_buckets([part for _, part in step])
            sums = np.add.reduceat(known.log_prob[grams[0]] + known.log_prob[grams[1]], starts, axis=0)
            np.add.at(totals, row, sums)
            np.add.at(grams_seen, row, np.add.reduceat(grams[0] != BUCKETS, starts, dtype=np.int64))
        found = grams_seen > 0
        if not width:
            found[:] = False
            best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        else:
            best = totals.argmax(axis=1)
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            score = np.where(found, 1.0 / odds.sum(axis=1), 0.0)
        names = [known.languages[b] if ok else UNDETERMINED for b, ok in zip(best, found)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                          names=["lang", "score"])

    return predict(text)


def has_letter(text: Column | str) -> Column:
    """Whether a text has a letter, as the n-grams count them; false for NULL."""
    @F.arrow_udf("boolean")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], pa.bool_())

    return find(text)


def held_out(key: Column | str) -> Column:
    """True for the fixed quarter of rows that the model never learns from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the rows that are not held out."""
    docs = read_documents(spark, tables_dir)
    model = learn_languages(docs.where(~held_out("doc_id")))
    guess = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        predict_language(spark, model, "text").alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
