"""Secrets in texts, found alone or by parts that belong together.

Some patterns are secret by themselves.  Others, such as a user name, a short
password or an address, mean little alone.  Those weak parts are reported only
where a complementary part lies close by: a secret next to an identifier or an
endpoint, and the other way round.  Both must be text of their own: the long
name of a picture in a link is a part of that link, and no key to it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefence.llm.texts import read_documents
from pricefence.sources.storage import materialize

# Secret by themselves, in the order in which spans at one place are listed.
STRONG = ("assign", "access", "hex")
# Reported only together with a complementary part.
WEAK = ("login", "short", "blob", "endpoint")
SECRET_PARTS = ("assign", "hex", "short", "blob")
# Characters between two parts that still belong together.
SCOPE = 200

_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LOGIN_WORDS = ("user", "login", "client", "account")
_LOGIN = re.compile(r"""\b(?:user(?:name|_?id)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""",
                    re.IGNORECASE | re.ASCII)
_BLOB = re.compile(r"[A-Za-z0-9+/_-]{32,}={0,2}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", re.ASCII)


def _parts(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """Start, kind, end and whether it may be evidence of each part."""
    lowered = text.lower()
    links = [m.span() for m in _ENDPOINT.finditer(text)] if "://" in text else []
    ends = [end for _, end in links]

    def free(start: int) -> bool:
        """Whether no link holds this place."""
        i = bisect_right(ends, start)
        return i == len(links) or start < links[i][0]

    if any(word in lowered for word in _ASSIGN_WORDS):
        for m in _ASSIGN.finditer(text):
            size = m.end(2) - m.start(2)
            if size >= 6:
                yield m.start(), _RANK["assign" if size >= 12 else "short"], m.end(), True
    for m in _ACCESS.finditer(text) if "AKIA" in text else ():
        if m.end() - m.start() >= 18:
            yield m.start(), _RANK["access"], m.end(), True
    for m in _HEX.finditer(text):
        yield m.start(), _RANK["hex"], m.end(), free(m.start())
    if any(word in lowered for word in _LOGIN_WORDS):
        for m in _LOGIN.finditer(text):
            yield m.start(), _RANK["login"], m.end(), True
    for m in _BLOB.finditer(text):
        found = m.group()
        if free(m.start()) and re.search("[a-z]", found) and re.search("[A-Z]", found) and re.search("[0-9]", found):
            yield m.start(), _RANK["blob"], m.end(), True
    for start, end in links:
        yield start, _RANK["endpoint"], end, True


_RANK = {kind: i for i, kind in enumerate(STRONG + WEAK)}


def credential_parts(text: Column | str) -> Column:
    """Every strong and weak part of each text, by start and then kind.

    `rank` is the place of the kind in STRONG + WEAK.  Offsets count code points
    and `end` is exclusive.  Parts of one kind do not overlap.  A part that only
    spells out a link is no `evidence` for others.
    """
    @F.arrow_udf("array<struct<start int, rank int, end int, evidence boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        fields = [("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("evidence", pa.bool_())]
        names = [name for name, _ in fields]
        return pa.array([[dict(zip(names, part)) for part in sorted(_parts(t.as_py() or ""))] for t in texts],
                        pa.list_(pa.struct(fields)))

    return find(text)


def _rank_in(kinds: tuple[str, ...]) -> Callable[[Column], Column]:
    return lambda rank: rank.isin(*(_RANK[kind] for kind in kinds))


def linked_weak_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts with a complementary part within `scope` characters in the same text.

    `parts` has `row`, `start`, `rank`, `end` and `evidence`.  The two must not
    overlap.  Both sides are dealt out by stretches of text, so a text with very
    many parts is spread over tasks, and the join only asks whether a partner exists.
    """
    cells = lambda first, last: F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope)))
    secret = _rank_in(SECRET_PARTS)(F.col("rank"))
    # A part and a partner stretched by `scope` overlap wherever the gap is small enough, so they share a cell.
    weak = parts.where(_rank_in(WEAK)(F.col("rank"))).select(
        "row", "start", "rank", "end", secret.alias("secret"), cells(F.col("start"), F.col("end")).alias("cell"))
    other = parts.where("evidence").select(
        F.col("row").alias("o_row"), F.col("start").alias("o_start"), F.col("end").alias("o_end"),
        secret.alias("o_secret"), cells(F.col("start") - scope, F.col("end") + scope).alias("o_cell"))
    near = (F.col("o_start") - F.col("end")).between(0, scope) | (F.col("start") - F.col("o_end")).between(0, scope)
    same = (F.col("row") == F.col("o_row")) & (F.col("cell") == F.col("o_cell"))
    return (weak.join(other, same & near & (F.col("secret") != F.col("o_secret")), "left_semi")
            .select("row", "start", "rank", "end").distinct())


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """For each row, its key and `spans`: strong parts, and weak parts that belong to others.

    A NULL or empty text has no spans.  Of rows that repeat a key, each keeps its own spans.
    """
    found = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), credential_parts(text).alias("parts"))
    parts, _ = materialize(found, "credentials")
    linked = (linked_weak_parts(parts.select("row", F.inline("parts")), scope).groupBy("row")
              .agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked")))
    strong = F.transform(F.filter("parts", lambda p: _rank_in(STRONG)(p["rank"])),
                         lambda p: F.struct(p["start"], p["rank"], p["end"]))
    spans = F.when(F.col("linked").isNull(), strong).otherwise(F.array_sort(F.concat(strong, "linked")))
    kinds = F.array(*map(F.lit, STRONG + WEAK))
    named = F.transform(spans, lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return parts.join(linked, "row", "left").select(F.col("key").alias(key), named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text, `kind:start:end` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column | str, spans: Column | str) -> Column:
    """Each text with its spans replaced by `[secret]`; overlapping spans count as one."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, spans_ in zip(texts, found):
            whole, parts, at = value.as_py(), [], 0
            for span in spans_.as_py() or ():
                if span["start"] >= at:
                    parts += [whole[at:span["start"]], "[secret]"]
                at = max(at, span["end"])
            out.append(whole and "".join(parts) + whole[at:])
        return pa.array(out, pa.string())

    return replace(text, spans)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by strong kind, a digest of the strong spans, and all spans."""
    found = find_secrets(read_documents(spark, tables_dir))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRONG), F.sha2(span_list(strong), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
