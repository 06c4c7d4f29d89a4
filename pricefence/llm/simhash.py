"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits; two texts are linked when theirs differ in at most
three.  Equal fingerprints are merged first, so copies cost nothing.  Cut into
five blocks, fingerprints that close agree in two blocks at least, so only
those that share two blocks are compared.  The comparison is bit-sliced: it
measures one fingerprint against thousands at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.llm.components import least_reachable
from pricefence.llm.texts import read_documents
from pricefence.sources.storage import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints that one comparison holds; larger groups are compared part by part.
PART = 16_384
# Fingerprints in one vertical block, which is left as soon as all of it is too far.
BLOCK = 2_048
_STEP_SHINGLES = 1 << 17


def _shingles(text: str, words: int) -> Iterator[bytes]:
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if len(found) < words:
        return iter([b" ".join(found)] if found else [])
    return map(b" ".join, zip(*(found[i:] for i in range(words))))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text as a signed long; 0 for a text without words.

    A to Z are lower-cased, words lie between ASCII white space, and every
    occurrence of a shingle counts.  A bit is set if it is set in more than
    half of the shingles' hashes.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.zeros(len(texts), dtype=np.uint64)
        for row, value in enumerate(texts):
            ones, total = np.zeros(BITS, dtype=np.int64), 0
            hashes = map(xxhash.xxh64_intdigest, _shingles(value.as_py() or "", shingle_words), repeat(42))
            while len(step := np.fromiter(islice(hashes, _STEP_SHINGLES), dtype="<u8")):
                bits = np.unpackbits(step.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
                total += len(step)
            packed = np.packbits(2 * ones > total, bitorder="little")
            prints[row] = packed.view("<u8")[0]
        return pa.array(prints.view(np.int64), pa.int64())

    return simhash(text)


class BitPlanes:
    """Fingerprints stored by bit: plane i has bit i of every one of them.

    A plane is one large integer, so a bitwise operation treats all of the
    block's fingerprints at once.
    """

    def __init__(self, prints: np.ndarray) -> None:
        bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(plane.tobytes(), "little") for plane in packed]
        self.all = (1 << len(prints)) - 1

    def near(self, value: int, wanted: int, radius: int) -> int:
        """A mask of the `wanted` fingerprints within `radius` bits of `value`.

        Differences are added into vertical counters by carry-save steps.  The
        counters start so that they overflow on the first difference too many.
        """
        width = (radius + 1).bit_length() - ((radius & (radius + 1)) == 0)
        spare = (1 << width) - 1 - radius
        counters = [self.all if spare >> i & 1 else 0 for i in range(width)]
        for i, plane in enumerate(self.planes):
            carry = plane ^ self.all if value >> i & 1 else plane
            for k, counter in enumerate(counters):
                counters[k] = counter ^ carry
                carry &= counter
            wanted &= ~carry
            if not wanted:
                break
        return wanted


def _set_bits(mask: int) -> Iterator[int]:
    while mask:
        low = mask & -mask
        yield low.bit_length() - 1
        mask ^= low


def spanning_links(prints: np.ndarray, radius: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links (as positions) that connect all fingerprints connected within `radius`.

    Every fingerprint is compared with all not yet reached, but only the link
    by which one is first reached is returned, so there are fewer links than
    fingerprints.
    """
    blocks = [BitPlanes(prints[i:i + BLOCK]) for i in range(0, len(prints), BLOCK)]
    unseen = [block.all for block in blocks]
    values, links = prints.tolist(), []
    for seed in range(len(prints)):
        if not unseen[seed // BLOCK] >> seed % BLOCK & 1:
            continue
        unseen[seed // BLOCK] ^= 1 << seed % BLOCK
        reached = [seed]
        while reached:
            at = reached.pop()
            for k, block in enumerate(blocks):
                if unseen[k] and (close := block.near(values[at], unseen[k], radius)):
                    unseen[k] ^= close
                    found = [k * BLOCK + i for i in _set_bits(close)]
                    links += [(at, other) for other in found]
                    reached += found
    return links


def _shared_blocks(value: Column, radius: int) -> Column:
    """Keys under which two values within `radius` bits meet at least once.

    With two blocks more than the radius, two of them are free of differences.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [a | b if a | b < 1 << 63 else (a | b) - (1 << 64) for a, b in combinations(masks, 2)]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(signed)))


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, part: int = PART) -> DataFrame:
    """Links `a`, `b` between the nodes of distinct fingerprints that connect all within `radius` bits.

    `prints` has `node` and `print`.  A group that shares two blocks and has
    more than `part` members is dealt into parts, and each two parts are
    compared in a task of their own.
    """
    keyed = prints.select("node", "print", F.explode(_shared_blocks(F.col("print"), radius)).alias("key"))
    keyed = keyed.select("node", "print", "key.blocks", "key.bits")
    sizes = (keyed.groupBy("blocks", "bits").count().where("count > 1")
             .select("blocks", "bits", F.ceil(F.col("count") / part).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j")))
    groups = (keyed.join(sizes, ["blocks", "bits"])
              .select("blocks", "bits", "node", "print", F.explode(meetings).alias("meeting"))
              .groupBy("blocks", "bits", "meeting")
              .agg(F.collect_list(F.struct("print", "node")).alias("members"))
              .where(F.size("members") > 1).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                prints_, nodes = members.values.flatten()
                nodes = nodes.to_numpy()
                links = np.array(spanning_links(prints_.to_numpy().view(np.uint64), radius), dtype=np.int64)
                if len(links):
                    a.append(nodes[links[:, 0]])
                    b.append(nodes[links[:, 1]])
            if a:
                yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """For each row: `doc_id`, its `print` and `component_id`, the least key it is linked to.

    A row without near duplicates is its own component.  Texts without words
    have fingerprint 0 and are linked like all others.
    """
    prints, _ = materialize(docs.select(F.col(key).alias("doc_id"), fingerprint(text, shingle_words).alias("print")),
                            "fingerprints")
    distinct, _ = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    components = least_reachable(near_links(distinct, radius))
    named = distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
