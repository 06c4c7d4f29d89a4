"""Compressed files of token ids that keep the order of their documents.

A file is a table of blocks.  Each block holds whole documents, starts from an
empty model and carries a checksum, so it is read without any other.  Ids are
predicted from the last two ids, from the last one and from their frequency so
far.  The mixed prediction drives a range coder.  A block is cut into lanes that
advance together, so numpy codes thousands of ids in one step.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefence.llm.texts import read_documents, text_steps
from pricefence.llm.token_counts import LOOK_UP_CHARS, share_tokenizer, worker_words
from pricefence.sources.storage import run_folder

BLOCK_IDS = 1 << 20
MAX_LANES = 2048
MAGIC = b"ids1"
_HEADER = struct.Struct("<4sIIIII")

_TOTAL_BITS = 24  # a mixed prediction shares out 2**24 slots
_RARE_BITS = 20  # the frequencies share out 2**20
_CONTEXTS = 1 << 16
_TRUST_BITS = 3
_TRUST = 1 << _TRUST_BITS  # how often a context has been right of late, at most
_REFRESH = 16  # steps between updates of the frequencies
_WORD = np.uint64(32)
_LOW_WORD = np.uint64(0xFFFFFFFF)


class _Guess:
    """The id that last followed a context, and how far such guesses can be trusted."""

    def __init__(self, contexts: int) -> None:
        self.state = np.zeros(contexts, dtype=np.int64)  # the id, then the bits of its trust
        self.right = np.ones(_TRUST, dtype=np.int64)
        self.tried = np.full(_TRUST, 4, dtype=np.int64)

    def record(self) -> np.ndarray:
        """For each trust, how often it was right, as a fraction of 2**16 above 0."""
        return np.maximum((self.right << 16) // self.tried, 1)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Guessed ids and their trust."""
        state = self.state.take(context)
        return state >> _TRUST_BITS, state & _TRUST - 1

    def learn(self, context: np.ndarray, trust: np.ndarray, ids: np.ndarray, hit: np.ndarray) -> None:
        right = trust[hit]
        self.tried += np.bincount(trust, minlength=_TRUST)
        self.right += np.bincount(right, minlength=_TRUST)
        state = ids << _TRUST_BITS
        state[hit] += np.minimum(right + 1, _TRUST - 1)
        self.state[context] = state


class _Model:
    """Mixes the guesses of two contexts with the frequency of ids.

    The guess from two ids gets slots by its record, that from one id a part of
    the rest, and all ids share what remains by frequency.  Writer and reader
    run the same steps, so both have the same model at each one.
    """

    def __init__(self, vocabulary: int, lanes: int) -> None:
        if vocabulary > 1 << (_RARE_BITS - 1):
            raise ValueError(f"ids must be below {1 << (_RARE_BITS - 1)}")
        self.pair, self.single = _Guess(_CONTEXTS), _Guess(vocabulary)
        self.seen = np.zeros(vocabulary, dtype=np.int64)
        self.last = self.before = np.zeros(lanes, dtype=np.int64)
        self.steps = 0

    def _share_out(self) -> None:
        spare = (1 << _RARE_BITS) - len(self.seen)
        slots = 1 + self.seen * spare // max(1, int(self.seen.sum()))
        slots[-1] += (1 << _RARE_BITS) - int(slots.sum())
        self.slots, self.first, self.owner = slots, np.cumsum(slots) - slots, None
        # The slots of both guesses, for each pair of their trusts.
        total = 1 << _TOTAL_BITS
        slots2 = np.minimum(self.pair.record() << (_TOTAL_BITS - 16), total * 7 // 8)[:, None]
        slots1 = (total - slots2) * np.minimum(self.single.record(), 1 << 15) >> 16
        self.of_pair, self.of_both = np.repeat(slots2, _TRUST), (slots2 + slots1).reshape(-1)

    def predict(self) -> None:
        if self.steps % _REFRESH == 0:
            self._share_out()
        self.context = self.before * 40503 + self.last * 2 + 1 & _CONTEXTS - 1
        self.guess2, self.trust2 = self.pair.look(self.context)
        self.guess1, self.trust1 = self.single.look(self.last)
        trusts = (self.trust2 << _TRUST_BITS) + self.trust1
        self.slots2, self.guessed = self.of_pair.take(trusts), self.of_both.take(trusts)
        self.rest = (1 << _TOTAL_BITS) - self.guessed

    def slots_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First slot and number of slots of each id."""
        edge = self.first.take(ids)
        inner = edge * self.rest >> _RARE_BITS
        low = self.guessed + inner
        size = ((edge + self.slots.take(ids)) * self.rest >> _RARE_BITS) - inner
        self.hit1, self.hit2 = np.flatnonzero(ids == self.guess1), np.flatnonzero(ids == self.guess2)
        slots2 = self.slots2[self.hit1]
        low[self.hit1] = slots2
        size[self.hit1] = self.guessed[self.hit1] - slots2
        low[self.hit2] = 0
        size[self.hit2] = self.slots2[self.hit2]
        return low, size

    def id_at(self, slot: np.ndarray) -> np.ndarray:
        """The id whose slots hold `slot`."""
        if self.owner is None:
            every = np.arange(len(self.slots), dtype=np.min_scalar_type(len(self.slots)))
            self.owner = np.repeat(every, self.slots)
        inner = np.maximum(slot - self.guessed, 0)
        edge = (((inner + 1) << _RARE_BITS) - 1) // self.rest
        rare = self.owner.take(edge, mode="clip")
        return np.where(slot < self.slots2, self.guess2, np.where(slot < self.guessed, self.guess1, rare))

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the ids that `slots_of` was last asked for."""
        self.pair.learn(self.context, self.trust2, ids, self.hit2)
        self.single.learn(self.last, self.trust1, ids, self.hit1)
        np.add.at(self.seen, ids, 1)
        self.before, self.last = self.last, ids
        self.steps += 1


class _Coder:
    """Low end and width of each lane's interval, in 64 bits."""

    def __init__(self, lanes: int) -> None:
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.width = np.full(lanes, 2**64 - 1, dtype=np.uint64)

    def narrow(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Narrows the intervals; returns the lanes whose upper word is now fixed.

        An interval that still spans two upper words loses its smaller end, so
        one word always suffices.
        """
        unit = self.width >> np.uint64(_TOTAL_BITS)
        self.low += first.astype(np.uint64) * unit
        self.width = size.astype(np.uint64) * unit
        small = np.flatnonzero(self.width <= _LOW_WORD)
        low, width = self.low[small], self.width[small]
        spans = (low ^ (low + width - np.uint64(1))) >> _WORD != 0
        self.width[small] = np.where(spans, -low & _LOW_WORD, width) << _WORD
        return small


def write_block(ids: np.ndarray) -> bytes:
    """The coded form of a block of ids."""
    lanes = max(1, min(MAX_LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    vocabulary = int(ids.max(initial=0)) + 1
    table = np.zeros(lanes * steps, dtype=np.uint32)
    table[:len(ids)] = ids
    table = table.reshape(lanes, steps).T.astype(np.int64, order="C")
    model, coder = _Model(vocabulary, lanes), _Coder(lanes)
    lane_of, words = [], []
    for row in table:
        model.predict()
        ready = coder.narrow(*model.slots_of(row))
        lane_of.append(ready)
        words.append(coder.low[ready] >> _WORD)
        coder.low[ready] <<= _WORD
        model.learn(row)
    every = np.arange(lanes)
    lane_of += [every, every]
    words += [coder.low >> _WORD, coder.low & _LOW_WORD]
    lane_of = np.concatenate(lane_of).astype(np.uint16)  # short numbers are sorted by radix
    stream = np.concatenate(words)[np.argsort(lane_of, kind="stable")].astype("<u4").tobytes()
    sizes = np.bincount(lane_of, minlength=lanes).astype("<u4").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _HEADER.pack(MAGIC, len(ids), lanes, steps, vocabulary, check) + sizes + stream


def read_block(data: bytes) -> np.ndarray:
    """The ids of a block.  A damaged one raises ValueError."""
    magic, count, lanes, steps, vocabulary, check = _HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    sizes = np.frombuffer(data, "<u4", lanes, _HEADER.size).astype(np.int64)
    # Two more words, as each lane looks that far ahead.
    stream = np.append(np.frombuffer(data, "<u4", offset=_HEADER.size + 4 * lanes), [0, 0]).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    if len(stream) != sizes.sum() + 2:
        raise ValueError("a block of token ids is cut short")
    code = stream[at] << _WORD | stream[at + 1]
    at += 2
    model, coder = _Model(vocabulary, lanes), _Coder(lanes)
    table = np.zeros((steps, lanes), dtype="<u4")
    for row in range(steps):
        model.predict()
        slot = (code - coder.low) // (coder.width >> np.uint64(_TOTAL_BITS))
        ids = model.id_at(np.minimum(slot, np.uint64((1 << _TOTAL_BITS) - 1)).astype(np.int64))
        ready = coder.narrow(*model.slots_of(ids))
        coder.low[ready] <<= _WORD
        code[ready] = code[ready] << _WORD | stream[np.minimum(at[ready], len(stream) - 1)]
        at[ready] += 1
        model.learn(ids)
        table[row] = ids
    ids = table.T.reshape(-1)[:count]
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids fails its checksum")
    return ids


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def write_token_files(docs: DataFrame, tokenizer_json: Broadcast[str], path: str, end_id: int,
                      key: str = "doc_id", text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of all texts to `path` in ascending order of `key`.

    Every text is followed by `end_id`; a NULL text has only that.  Rows that
    repeat a key follow each other by text.  Each task codes one range of keys
    and holds a block at a time.  A block ends with the document that fills it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_words(tokenizer_json.value, _packed)
        part, block = TaskContext.get().partitionId(), 0
        ids, keys, sizes = array("I"), [], []

        def coded() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "keys": pa.array([keys], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "data": pa.array([write_block(np.array(ids, dtype=np.uint32))], pa.binary())})

        for batch in batches:
            batch_keys = batch.column("key").to_pylist()
            found = ((row, words) for step in text_steps(batch.column("text"), LOOK_UP_CHARS)
                     for (row, _), words in zip(step, tokens.look_up([text for _, text in step])))
            for row, parts in groupby(found, key=lambda pair: pair[0]):
                before = len(ids)
                for _, words in parts:
                    ids.frombytes(b"".join(words))
                ids.append(end_id)
                keys.append(batch_keys[row])
                sizes.append(len(ids) - before)
                if len(ids) >= block_ids:
                    yield coded()
                    ids, keys, sizes, block = array("I"), [], [], block + 1
        if ids:
            yield coded()

    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(write, "part int, block int, keys array<long>, sizes array<long>, data binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """For each document of the files: its key, `start`, `n_tokens` and `ids`.

    `start` counts the ids of all documents before it.  `ids` holds unsigned
    32-bit little-endian numbers, the end id included.
    """
    blocks = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    sized = blocks.select("part", "block", size.alias("n"))
    # A row for each task that wrote, so this window stays small.
    parts = sized.groupBy("part").agg(F.sum("n").alias("n"))
    before_part = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    before_block = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = (sized.withColumn("in_part", before_block)
              .join(parts.select("part", before_part.alias("of_part")), "part")
              .select("part", "block", (F.col("in_part") + F.col("of_part")).alias("first")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, keys, sizes, data in zip(*(batch.column(c) for c in ("first", "keys", "sizes", "data"))):
                ids = read_block(data.as_py()).tobytes()
                counts = np.array(sizes.as_py(), dtype=np.int64)
                ends = np.cumsum(counts)
                bounds = np.concatenate([[0], ends * 4])
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys.as_py(), pa.int64()),
                    "start": pa.array(first.as_py() + ends - counts, pa.int64()), "n_tokens": pa.array(counts),
                    "ids": pa.array([ids[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary())})

    return (blocks.join(starts, ["part", "block"]).select("first", "keys", "sizes", "data")
            .mapInArrow(read, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", key))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                         path: str | None = None, end_id: int = 1) -> DataFrame:
    """Writes all documents as token files and returns where each lies, read back from them."""
    path = path or f"{run_folder(spark, 'token_files')}/ids"
    write_token_files(read_documents(spark, tables_dir), share_tokenizer(spark, tokenizer, "word_bpe_49k.json"),
                      path, end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
