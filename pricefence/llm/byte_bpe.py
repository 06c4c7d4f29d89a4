"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges of a rank file are compiled, state by state as texts need them,
into a deterministic transducer.  It reads a piece of text byte by byte and
emits a token as soon as no later byte can change it.

It rests on one property of BPE: a sequence of tokens is the encoding of its
bytes exactly when each two neighbours are the encoding of theirs.  Every
prefix of a piece thus has one last token, and which one depends only on the
last tokens of the positions that a token could have started from.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricefence.llm.texts import STEP_CHARS, read_documents, safe_parts

TOKENIZER_DIR = "TOKENIZER_DIR"
# How texts are cut into pieces before merging, as the rank file requires.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A piece may go on across a space only if white space stands before it.
_CUT, _RUN = re.compile(r"(?<!\s) "), re.compile(r"\s ")
# Longer words than this are not kept.
_KEPT_CHARS = 64


def parse_ranks(content: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class _State:
    """Every start of a token that may be under way, told by the longest one: `read`.

    `ends` lists the tokens that end here, longest first: their length, id, and
    what is known of the tokens that they may follow.
    """

    __slots__ = ("read", "ends", "steps")

    def __init__(self, read: bytes, ends: tuple[tuple[int, int, dict[int | None, bool]], ...]) -> None:
        self.read, self.ends, self.steps = read, ends, {}


class MergeTransducer:
    """Encodes pieces of bytes; states are built when first reached.

    What a step emits also depends on the last tokens of the open positions.
    They are kept beside the state, so there are no more states than starts of
    tokens.  Which tokens may be neighbours is worked out once per pair.  Beyond
    `max_learned` steps and pairs all are dropped and built anew, which bounds
    memory.
    """

    def __init__(self, ranks: dict[bytes, int], max_learned: int = 1_000_000) -> None:
        self.ranks, self.max_learned = ranks, max_learned
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.starts = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self.longest = max(map(len, ranks))
        self.parts: dict[int, tuple[int, int] | None] = {}
        self._reset()

    def _reset(self) -> None:
        """Starts with one state.  The old ones refer to each other, so they are taken apart first."""
        for state in getattr(self, "states", {}).values():
            state.steps.clear()
        self.start = _State(b"", ())
        self.states, self.fits, self.learned = {b"": self.start}, {}, 0

    def merge(self, piece: bytes, below: int | None = None) -> list[int]:
        """The encoding by its definition: join the neighbours of lowest rank until none join.

        `below` leaves out the merges from that rank on.
        """
        ranks, none = self.ranks, len(self.ranks) + 1 if below is None else below
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest >= none:
                break
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [ranks[p] for p in parts]

    def _parts_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens that `token` is merged from; None for a byte or for one that no merge reaches."""
        if token not in self.parts:
            found = self.merge(self.bytes_of[token], token)
            self.parts[token] = (found[0], found[1]) if len(found) == 2 else None
        return self.parts[token]

    def _follows(self, last: int | None, token: int) -> bool:
        """Whether `token` may stand after `last`: no merge joins bytes of both.

        Merges are undone from the latest on.  At each point in time the two
        tokens that touch must have no merge due before either is merged
        further.  Of equal merges the left one comes first.
        """
        if len(self.bytes_of[token]) > 1 and self._parts_of(token) is None:
            return False
        if last is None:
            return True
        left, right, due = last, token, len(self.ranks) + 1
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], due) < due:
                return False
            of_left, of_right = self._parts_of(left), self._parts_of(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or of_left is not None and left > right:
                due, left = left, of_left[1]
            else:
                due, right = right + 1, of_right[0]

    def _step(self, state: _State, byte: int) -> _State:
        read = state.read + bytes((byte,))
        while read not in self.starts:
            read = read[1:]
        after = self.states.get(read)
        if after is None:
            ends = [self.ranks[read[i:]] for i in range(len(read)) if read[i:] in self.ranks]
            after = self.states[read] = _State(read, tuple(
                (len(self.bytes_of[token]), token, self.fits.setdefault(token, {})) for token in ends))
        state.steps[byte] = after
        self.learned += 1
        return after

    def _settled(self, path: list[int | None], open_: int) -> int:
        """The latest position that the encoding passes, whichever of the last `open_` ones a token starts from."""
        ways = set(range(len(path) - 1 - open_, len(path)))
        while len(ways) > 1:
            latest = max(ways)
            ways.remove(latest)
            ways.add(latest - len(self.bytes_of[path[latest]]))
        return ways.pop()

    def _trace(self, path: list[int | None], at: int) -> list[int]:
        """The tokens that lead to position `at`."""
        tokens = []
        while at:
            tokens.append(path[at])
            at -= len(self.bytes_of[path[at]])
        return tokens[::-1]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Tokens of one piece; a piece that is a token itself is that token.

        `path` holds the last token of each position since the last emitted one.
        """
        token = self.ranks.get(piece)
        if token is not None:
            return (token,)
        if self.learned > self.max_learned:
            self._reset()
        state, out = self.start, []
        path, look_at = [None], 16 * self.longest
        for byte in piece:
            state = state.steps.get(byte) or self._step(state, byte)
            for size, token, fits in state.ends:
                last = path[-size]
                fit = fits.get(last)
                if fit is None:
                    fit = fits[last] = self._follows(last, token)
                    self.learned += 1
                if fit:
                    path.append(token)
                    break
            if len(path) > look_at:
                settled = self._settled(path, len(state.read))
                out += self._trace(path, settled)
                path = path[settled:]
                look_at = len(path) + 16 * self.longest
        return (*out, *self._trace(path, len(path) - 1))


class WordTokens(dict):
    """Tokens by word, with the space before it; started anew at `limit` words.

    A word is what stands between two cuts.  The split pattern may part it further.
    """

    def __init__(self, transducer: MergeTransducer, limit: int = 500_000) -> None:
        super().__init__()
        self.transducer, self.limit = transducer, limit
        self.pieces = regex.compile(SPLIT_PATTERN)

    def tokens_of(self, text: str) -> tuple[int, ...]:
        found = [self.transducer.encode(p.encode("utf-8", "surrogatepass")) for p in self.pieces.findall(text)]
        return found[0] if len(found) == 1 else tuple(chain.from_iterable(found))

    def __missing__(self, word: str) -> tuple[int, ...]:
        tokens = self.tokens_of(" " + word)
        if len(word) <= _KEPT_CHARS:
            self[word] = tokens
        return tokens

    def encode(self, text: str) -> array:
        """Token ids of a whole text."""
        ids = array("i")
        for part in safe_parts(text):
            if len(self) >= self.limit:
                self.clear()
            first, *words = _CUT.split(part) if _RUN.search(part) else part.split(" ")
            ids.extend(self.tokens_of(first))
            ids.extend(chain.from_iterable(map(self.__getitem__, words)))
        return ids


@lru_cache(maxsize=1)
def worker_tokens(ranks: str) -> WordTokens:
    """The encoder of this Python worker, which keeps what it has learned from one task to the next."""
    return WordTokens(MergeTransducer(parse_ranks(ranks)))


def decode(ids: array, bytes_of: dict[int, bytes]) -> str:
    """The text of a list of token ids.

    Bytes go through an incremental UTF-8 decoder a few thousand tokens at a
    time, so characters may be spread over tokens.  Bytes that form no
    character become U+FFFD.
    """
    reader, parts = codecs.getincrementaldecoder("utf-8")("replace"), []
    for at in range(0, len(ids), 8192):
        parts.append(reader.decode(b"".join(map(bytes_of.__getitem__, ids[at:at + 8192]))))
    return "".join(parts) + reader.decode(b"", True)


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """A rank file's content for every task; `path` defaults to `byte_bpe_50k.tiktoken` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ[TOKENIZER_DIR], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_and_decode(docs: DataFrame, ranks: Broadcast[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row `key`, its token `ids`, and the text `decoded` from them.

    A NULL or empty text has no ids.  Rows leave in batches of about a million
    characters, so a task never holds the ids of a whole batch of texts.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(ranks.value)
        gc.disable()  # states and tokens are kept on purpose, and looking through them takes half of the time
        try:
            for batch in batches:
                keys, ids, texts, held = [], [], [], 0
                for one, value in zip(batch.column("key"), batch.column("text")):
                    found = tokens.encode(value.as_py() or "")
                    keys.append(one.as_py())
                    ids.append(pa.array(found, pa.int32()))
                    texts.append(decode(found, tokens.transducer.bytes_of))
                    held += len(texts[-1])
                    if held >= STEP_CHARS:
                        yield result(keys, ids, texts)
                        keys, ids, texts, held = [], [], [], 0
                if keys:
                    yield result(keys, ids, texts)
        finally:
            gc.enable()

    def result(keys: list, ids: list[pa.Array], texts: list[str]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(ids))
        return pa.RecordBatch.from_arrays([pa.array(keys, key_type), lists, pa.array(texts, pa.string())],
                                          names=["key", "ids", "decoded"])

    kind = docs.schema[key].dataType
    key_type = to_arrow_type(kind)
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(convert, f"key {kind.simpleString()}, ids array<int>, decoded string")
            .withColumnRenamed("key", key))


def token_digests(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of ids, and SHA-256 of the ids in decimal and of the decoded text."""
    return encoded.select(key, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(encode_and_decode(read_documents(spark, tables_dir), share_ranks(spark, ranks)))
