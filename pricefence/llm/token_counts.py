"""Token counts of whole texts under a word-level BPE vocabulary.

A tokenizer that drops white space gives a text the tokens of its words, one
after the other.  Words repeat, so each distinct word is encoded once per task
and texts only look their words up.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.llm.texts import read_documents, text_steps

TOKENIZER_DIR = "TOKENIZER_DIR"
# Unicode white space.  str.split and Arrow also cut at four control characters that are not part of it.
_WORD = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
_CONTROLS = "\x1c\x1d\x1e\x1f"
_MARKS = 1 << 24
# Letters that stay single letters in lower case and under Unicode normalization.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªºµ")
# Characters of text whose words are looked up at once.  A word that repeats among them is looked up once.
LOOK_UP_CHARS = 1 << 22
_TOGETHER = 64  # words of letters that are encoded as one text


def words_of(text: str) -> list[str]:
    """The parts of a text between white space."""
    return _WORD.findall(text) if any(c in text for c in _CONTROLS) else text.split()


def words_of_all(texts: list[str]) -> pa.ListArray:
    """The parts of each text between white space, and empty ones at its ends."""
    if any(c in text for text in texts for c in _CONTROLS):
        return pa.array(map(words_of, texts), pa.list_(pa.string()))
    return pc.utf8_split_whitespace(pa.array(texts, pa.string()))


def _parts_punctuation(tokenizer: Any) -> bool:
    """Whether letters and the punctuation behind them always get tokens of their own.

    An added token of letters, or of letters and punctuation, could span both.
    """
    if tokenizer.pre_tokenizer is None:
        return False

    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added = (token.content.rstrip(string.punctuation) for token in tokenizer.get_added_tokens_decoder().values())
    return (all(pieces("a" + mark) == pieces("a") + pieces(mark) for mark in string.punctuation)
            and all(text.strip(_LETTERS) for text in added))


def _only_lowers(tokenizer: Any) -> bool:
    """Whether all that normalization does to these letters is to put them into lower case."""
    whole = json.loads(tokenizer.to_str())["normalizer"] or {}
    steps = whole.get("normalizers", [whole])
    lower, spaces = {"type": "Lowercase"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    return lower in steps and all(step in (lower, spaces, {"type": "NFC"}) for step in steps)


class WordTokens:
    """What a tokenizer gives for each word, kept for the words seen so far.

    `keep` picks what is kept of a word's ids, such as their number; what it
    gives for two parts of a word must add up to what it gives for the word.
    Where the tokenizer allows it, words of letters are kept in lower case and
    apart from the punctuation behind them, so each is encoded once.

    At `limit` words the store starts anew with those that come up again, so memory
    stays bounded.  From then on, a new word stays only once it comes up a second
    time, as most never do.
    """

    def __init__(self, tokenizer_json: str, keep: Callable[[list[int]], Any], limit: int = 800_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep, self.limit, self.known, self.earlier = keep, limit, {}, {}
        # Marks of the words met before, by hash.
        self.met = np.zeros(_MARKS, dtype=bool)
        self.parts_punctuation = _parts_punctuation(self.tokenizer)
        self.lowers = _only_lowers(self.tokenizer)
        # Encodes words of letters.  Those in lower case need no normalization, which takes time.
        self.of_letters = Tokenizer.from_str(self.tokenizer.to_str())
        if self.lowers:
            self.of_letters.normalizer = None
        # The ids that end a word, if the vocabulary tells them apart.
        suffix = self.parts_punctuation and getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = {i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)}

    def _parts(self, words: pa.Array) -> pa.Array:
        """Of each word the letters, then of each word the punctuation behind them; any other word stays whole."""
        rest = pc.utf8_ltrim(words, _LETTERS)
        apart = pc.and_(pc.equal(pc.utf8_rtrim(rest, string.punctuation), ""), self.parts_punctuation)
        letters = pc.utf8_rtrim(words, string.punctuation)
        return pa.concat_arrays([pc.if_else(apart, pc.utf8_lower(letters) if self.lowers else letters, words),
                                 pc.if_else(apart, rest, "")])

    def _encode(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word and its ids, in any order.

        A text costs the library as much as a word does, so words of letters
        share texts.  There, each word has one id that ends it.
        """
        joined = [word for word in words if word and not word.strip(_LETTERS)] if self.ends else []
        alone = list(set(words).difference(joined))
        groups = [joined[i:i + _TOGETHER] for i in range(0, len(joined), _TOGETHER)]
        texts = [" ".join(group) for group in groups]
        for group, found in zip(groups, self.of_letters.encode_batch_fast(texts, add_special_tokens=False)):
            ids = found.ids
            ends = [at for at, i in enumerate(ids, 1) if i in self.ends]
            if len(ends) == len(group):
                yield from zip(group, (ids[a:b] for a, b in zip([0, *ends], ends)))
            else:
                alone += group
        for word, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)):
            yield word, found.ids

    def _find(self, words: list[str]) -> list[Any]:
        """What is kept of each of these distinct words."""
        if len(self.known) > self.limit:
            self.known, self.earlier = {}, self.known
            self.met[:] = False
        known, earlier = self.known, self.earlier
        found = list(map(known.get, words))
        missing = {word: at for at, word in enumerate(words) if found[at] is None}
        known.update((word, earlier[word]) for word in missing if word in earlier)
        new = [word for word in missing if word not in earlier]
        known.update((word, self.keep(ids)) for word, ids in self._encode(new))
        for word, at in missing.items():
            found[at] = known[word]
        marks = np.fromiter(map(hash, new), dtype=np.int64, count=len(new)) % _MARKS
        if earlier:
            for word in compress(new, ~self.met[marks]):
                del known[word]
        self.met[marks] = True
        return found

    def look_up(self, texts: list[str]) -> Iterator[Iterator[Any]]:
        """For each text, what is kept of each of its words."""
        words = words_of_all(texts)
        distinct = words.values.dictionary_encode()
        parts = self._parts(distinct.dictionary).dictionary_encode()
        found = self._find(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        of_parts = list(map(found.__getitem__, parts.indices.to_numpy().tolist()))
        found = list(map(add, of_parts, of_parts[len(distinct.dictionary):]))
        places, bounds = distinct.indices.to_numpy().tolist(), words.offsets.to_numpy().tolist()
        return (map(found.__getitem__, places[a:b]) for a, b in zip(bounds, bounds[1:]))


@lru_cache(maxsize=1)
def worker_words(tokenizer_json: str, keep: Callable[[list[int]], Any]) -> WordTokens:
    """The words of this Python worker, which keeps them from one task to the next."""
    return WordTokens(tokenizer_json, keep)


def share_tokenizer(spark: SparkSession, path: str | None, name: str) -> Broadcast[str]:
    """A tokenizer file's content for every task; `path` defaults to `name` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ[TOKENIZER_DIR], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def count_tokens(tokenizer_json: Broadcast[str], text: Column | str) -> Column:
    """The number of tokens of each text; a NULL text has none.

    Words are encoded in batches of about equal bytes, and long texts are cut
    at spaces, so a task never holds the encoding of a whole batch of texts.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = worker_words(tokenizer_json.value, len)
        for texts in batches:
            totals = [0] * len(texts)
            for step in text_steps(texts, LOOK_UP_CHARS):
                for (row, _), found in zip(step, sizes.look_up([part for _, part in step])):
                    totals[row] += sum(found)
            yield pa.array(totals, pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens."""
    shared = share_tokenizer(spark, tokenizer, "word_bpe_49k.json")
    docs = read_documents(spark, tables_dir)
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          count_tokens(shared, "text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
