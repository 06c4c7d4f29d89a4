"""Decryption of stored contact details.

Values are base64 text of AES-128/ECB/PKCS#7 ciphertext over UTF-8.  The key
never appears as a literal: it travels as a column of a one-row-per-snapshot
table that is broadcast-joined on `pt`, so plan text and logs show only a
column name.  Bad base64, bad length or padding and invalid UTF-8 give NULL
for that value alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_COL = "_contact_key"

# Padded standard base64: groups of four, '=' only as the last one or two characters.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def strict_base64(text: Column) -> Column:
    """Bytes of padded standard base64 text, NULL for anything else.

    An empty text is no ciphertext, and one whose spare bits are set is not
    what encoding its bytes gives.
    """
    raw = F.when(text.rlike(_BASE64), F.try_to_binary(text, F.lit("base64")))
    return F.when((text != "") & (F.base64(raw) == text), raw)


def decrypt_text(text: Column | str, key: Column | str) -> Column:
    """Plaintext of one stored value, or NULL when it cannot be decrypted."""
    t = F.col(text) if isinstance(text, str) else text
    k = F.col(key) if isinstance(key, str) else key
    raw = F.try_aes_decrypt(strict_base64(t), k, F.lit("ECB"), F.lit("PKCS"))
    plain = raw.cast("string")
    return F.when(F.is_valid_utf8(plain), plain)


def contact_key_frame(spark: SparkSession, key: str | bytes, pts: Iterable[str]) -> DataFrame:
    """(pt, key) rows, one per snapshot; the key is data, not a plan literal."""
    kb = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(kb) not in (16, 24, 32):
        raise ValueError("AES key must be 16, 24 or 32 bytes")
    schema = T.StructType([T.StructField("pt", T.StringType(), False),
                           T.StructField(KEY_COL, T.BinaryType(), False)])
    return spark.createDataFrame([(pt, bytearray(kb)) for pt in sorted(set(pts))], schema)


def decrypt_columns(df: DataFrame, cols: Iterable[str], keys: DataFrame) -> DataFrame:
    """Replace `cols` by their plaintext, using the key of each row's snapshot.

    `keys` has one row per snapshot, so broadcasting it is bounded by the
    number of snapshot days.
    """
    cols = list(cols)
    joined = df.join(F.broadcast(keys), on="pt", how="left")
    out = joined.select(
        *[decrypt_text(c, KEY_COL).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
    return out


KEY_ENV = "PRICEFENCE_CONTACT_KEY"


def resolve_key(key: str | bytes | None) -> str | bytes:
    """The contact key: the argument, else the run-time environment variable PRICEFENCE_CONTACT_KEY."""
    import os

    if key is not None:
        return key
    value = os.environ.get(KEY_ENV)
    if not value:
        raise ValueError(f"no contact key: pass key= or set {KEY_ENV} at run time")
    return value
