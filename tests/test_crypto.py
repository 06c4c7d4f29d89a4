"""Contact decryption: exact plaintext, NULL for undecryptable values, key kept out of plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricefence.functions.crypto import contact_key_frame, decrypt_columns
from pricefence.plans import jobs
from tables import SHARED_TABLES_KEY, TEST_KEY

PT = "20240131000000"


def _encrypt(col, key):
    return F.base64(F.aes_encrypt(F.col(col).cast("binary"), F.lit(key.encode()), F.lit("ECB"), F.lit("PKCS")))


def test_round_trip_and_failures(spark):
    # made-up plaintexts and ciphertexts for the test
    plain = ["0101234567", "张三　", "  spaced  ", "", None]
    df = spark.createDataFrame([(p, PT) for p in plain], "v string, pt string")
    enc = df.select(_encrypt("v", TEST_KEY).alias("v"), "pt")
    bad = spark.createDataFrame([
        ("not-a-cipher", PT), ("QUJD", PT), ("QUJDRA", PT), ("QU JDRA==", PT),
        ("AAAAAAAAAAAAAAAAAAAAAA==", PT),
    ], "v string, pt string")
    # valid padding over bytes that are not UTF-8
    invalid_utf8 = spark.createDataFrame([(bytearray(b"\xff\xfe\x80"), PT)], "b binary, pt string").select(
        F.base64(F.aes_encrypt("b", F.lit(TEST_KEY.encode()), F.lit("ECB"), F.lit("PKCS"))).alias("v"), "pt")
    keys = contact_key_frame(spark, TEST_KEY, [PT])
    got = [r["v"] for r in decrypt_columns(enc, ["v"], keys).collect()]
    assert sorted(got, key=str) == sorted(plain, key=str)
    assert all(r["v"] is None for r in decrypt_columns(bad.unionByName(invalid_utf8), ["v"], keys).collect())


def test_shared_tables_law_reencrypt_gives_stored(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    dec = jobs.decrypted_contacts(spark, sf, key=SHARED_TABLES_KEY).withColumn("_i", F.monotonically_increasing_id())
    rows = dec.collect()
    stored = spark.read.parquet(f"{sf}/contacts.parquet")
    assert len(rows) == stored.where(F.col("pt") == rows[0]["pt"]).count()
    check = dec.where(F.col("contact_number").isNotNull()).select(
        _encrypt("contact_number", SHARED_TABLES_KEY).alias("again"), "house_code", "pt")
    again = {(r["house_code"], r["again"]) for r in check.collect()}
    orig = {(r["house_code"], r["contact_number"]) for r in stored.collect()}
    assert again <= orig
    assert any(r["contact_number"] and r["contact_number"].startswith("1") for r in rows)


def test_key_never_in_plan_text(spark, data_dir):
    df = jobs.decrypted_contacts(spark, f"{data_dir}/sf0.001", key=SHARED_TABLES_KEY)
    plan = df._jdf.queryExecution().toString()
    assert SHARED_TABLES_KEY not in plan
    assert SHARED_TABLES_KEY.encode().hex().upper() not in plan.upper()


def test_failures_are_quarantined(spark, data_dir, scratch):
    out = jobs.contact_decrypt_failures(spark, f"{data_dir}/sf0.01", key=SHARED_TABLES_KEY, output_dir=scratch)
    rows = out.collect()
    assert rows and all(r["column_name"] in ("contact_name", "contact_number") for r in rows)
    assert any(r["ciphertext"] == "not-a-cipher" for r in rows)


def test_empty_and_non_canonical_text_is_no_ciphertext(spark):
    from pricefence.functions.crypto import strict_base64
    # the last character of "QR==" has spare bits set; encoding its byte gives "QQ=="
    rows = spark.createDataFrame([("",), ("QR==",), ("QQ==",), (None,)], "t string")
    assert [r[0] for r in rows.select(strict_base64(F.col("t"))).collect()] == [None, None, b"A", None]
