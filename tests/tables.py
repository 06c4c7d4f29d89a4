"""Small hand-built input tables for the rule's hand-checkable cases.

Every value here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricefence.sources import schemas
from pricefence.sources.snapshot import Tables

PT = "20240131000000"
DATE = "20240131"
# Contact key of the shared test tables, as stated with those tables.
SHARED_TABLES_KEY = "demo-key-0x1b7e!"
# A made-up 16-byte AES key for the hand-built contacts table.
TEST_KEY = "test-key-16bytes"
ONLINE, OFFLINE = "202300000001", "202300000002"


def listing(code, price, brand="B1", area=1, status=ONLINE, pkid=None, city="110000", source="200100000002",
            house_type=107500000003, rent_type="200600000002", pt=PT):
    return (code, city, 10, area, 100, brand, source, pkid if pkid is not None else f"U{code}", house_type,
            rent_type, status, 20.0, None if price is None else float(price), "2024-01-01 00:00:00",
            "2024-01-02 00:00:00", pt)


def make_tables(spark: SparkSession, listings, units=None, code_map=None, businesses=None, brands=None,
                contacts=None, key: str = TEST_KEY) -> Tables:
    """Tables from row lists; by default every listing has one usable unit and full lookups."""
    if units is None:
        units = [(r[7], 2, r[15]) for r in listings]
    if code_map is None:
        code_map = [(r[0], 7, "AP1", r[15]) for r in listings if r[0]]
    if businesses is None:
        businesses = [(7, "Acme, Ltd", "Manager A", PT)]
    if brands is None:
        brands = [("B1", "Brand One", PT)]
    if contacts is None:
        contacts = [(r[0], r[5], r[6], f"name-{r[0]}", f"0{i:010d}", r[15]) for i, r in enumerate(listings) if r[0]]
    raw_contacts = spark.createDataFrame(contacts, schemas.CONTACTS)
    kb = F.lit(key.encode())

    def enc(c):
        return F.when(F.col(c).isNotNull(),
                      F.base64(F.aes_encrypt(F.encode(F.col(c), "UTF-8"), kb, F.lit("ECB"), F.lit("PKCS"))))

    enc_contacts = raw_contacts.select("house_code", "app_source_brand", "app_source",
                                       enc("contact_name").alias("contact_name"),
                                       enc("contact_number").alias("contact_number"), "pt")
    return Tables(
        listings=spark.createDataFrame(listings, schemas.LISTINGS),
        rent_units=spark.createDataFrame(units, schemas.RENT_UNITS),
        code_map=spark.createDataFrame(code_map, schemas.CODE_MAP),
        businesses=spark.createDataFrame(businesses, schemas.BUSINESSES),
        brands=spark.createDataFrame(brands, schemas.BRANDS),
        contacts=enc_contacts,
    )


G1_PRICES = [600, 1200, 1400, 1500, 2000, 2100, 2200, 2300, 2400, 2500, 2600, 2700, 2800, 2900, 3000,
             3100, 3200, 3500, 3600, 9000]


def one_group(prices, **kw):
    return [listing(f"BJ{i:04d}", p, **kw) for i, p in enumerate(prices)]
