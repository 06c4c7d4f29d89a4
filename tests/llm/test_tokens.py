"""Token operators against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from odd_rows import TEXTS, documents
from pricefence.llm import byte_bpe, token_counts, token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_ids():
    library = Tokenizer.from_file(WORDS)
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_equal_the_library(spark):
    shared = token_counts.share_tokenizer(spark, WORDS, "")
    rows = documents(spark).select("doc_id", token_counts.count_tokens(shared, "text").alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {i: len(ids) for i, ids in enumerate(word_ids())}


def test_transducer_equals_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        ranks = byte_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.WordTokens(byte_bpe.MergeTransducer(ranks, max_learned=500), limit=100)
    draw = random.Random(3)
    made = ["".join(draw.choice("aaabbe éñß1 .~中\n'st") for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    # Pieces far longer than any token, and white space runs of every kind before words.
    made += ["a" * 20_001, "ab" * 9000, "=-" * 3000, "".join(draw.choice("etaoins") for _ in range(9000)),
             " " * 3000 + "x", "a \n b", "a\n  b\x1c c", "\t \x85 c ", " \nb", "x" * 70 + " " + "x" * 70]
    for text in made + [t for t in TEXTS if t]:
        ids = tokens.encode(text)
        assert list(ids) == library.encode_ordinary(text)
        assert byte_bpe.decode(ids, tokens.transducer.bytes_of) == text


def test_encode_and_decode_all_rows(spark):
    rows = byte_bpe.encode_and_decode(documents(spark), byte_bpe.share_ranks(spark)).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert byte_bpe.encode_and_decode(documents(spark).limit(0), byte_bpe.share_ranks(spark)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 63, 64, 5000, 40_000])
def test_block_round_trip(size):
    draw = np.random.default_rng(size)
    for ids in (draw.integers(0, 50_000, size), np.full(size, 9), np.minimum(draw.zipf(1.3, size), 49_000)):
        ids = ids.astype(np.uint32)
        assert (token_files.read_block(token_files.write_block(ids)) == ids).all()


def test_damaged_block_is_refused():
    data = bytearray(token_files.write_block(np.arange(5000, dtype=np.uint32)))
    data[len(data) // 2] ^= 1
    with pytest.raises(ValueError):
        token_files.read_block(bytes(data))


def test_token_files_keep_order_and_ids(spark, scratch):
    path = f"{scratch}/ids"
    token_files.write_token_files(documents(spark).repartition(3), token_counts.share_tokenizer(spark, WORDS, ""),
                                  path, end_id=1, block_ids=2000)
    at = 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    for i, ids in enumerate(word_ids()):
        assert (found[i].start, found[i].n_tokens) == (at, len(ids) + 1)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids + [1]
        at += len(ids) + 1


def test_word_store_stays_small_and_gives_the_same_tokens(monkeypatch):
    with open(WORDS, encoding="utf-8") as file:
        store = token_counts.WordTokens(file.read(), tuple, limit=40)
    monkeypatch.setattr(token_counts, "_MARKS", 64)
    draw = random.Random(5)
    for _ in range(60):
        # Made up: few common words, many that come up once.
        texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 5000}" for _ in range(draw.randint(0, 12))) for _ in range(4)]
        found = [[i for ids in words for i in ids] for words in store.look_up(texts)]
        assert found == [store.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(store.known) <= 40 + 2 * 48


def test_words_are_encoded_once_whatever_punctuation_follows():
    with open(WORDS, encoding="utf-8") as file:
        store = token_counts.WordTokens(file.read(), tuple)
    # Made up: words with marks before, inside and behind them, special strings and letters that change in lower case.
    words = ["Rent", "RENT", "rent", "ÀÞ", "größer", "İ", "e\u0301", "don't", "a1", "<|endoftext|>", "ª", "µ", "x" * 300, "中文", "...", "ﬁ", "\x1c"]
    marks = ["", ".", ",", "'", "'s", "|>", "###", "\u0338", "=\u0338", "!1", "\u0301."]
    texts = [f" {word}{mark} {mark}{word}\n" for word in words for mark in marks]
    for some in (texts, texts[:-len(marks)]):
        found = [[i for ids in words for i in ids] for words in store.look_up(some)]
        assert found == [store.tokenizer.encode(t, add_special_tokens=False).ids for t in some]
    assert "rent" in store.known and not {"Rent", "Rent.", "rent."} & set(store.known)


def test_punctuation_stays_where_it_shares_tokens_with_letters():
    # Made up: a vocabulary that joins a letter and a full stop.
    library = Tokenizer(models.BPE({"a": 0, ".": 1, "a.": 2}, [("a", ".")]))
    library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    store = token_counts.WordTokens(library.to_str(), tuple)
    assert [list(words) for words in store.look_up(["a. a", "aa."])] == [[(2,), (0,)], [(0, 2)]]
