"""Declared schemas of the six input tables and of the job's outputs.

Inputs are always read with these schemas, never inferred: an inferred `pt`
directory would turn into a number, and codes with leading zeros would too.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LISTINGS = _schema(
    ("house_code", S), ("hdic_city_id", S), ("hdic_district_id", L), ("hdic_bizcircle_id", L),
    ("hdic_resblock_id", L), ("app_source_brand", S), ("app_source", S), ("app_source_pkid", S),
    ("house_type", L), ("rent_type", S), ("house_status", S), ("rent_area", D),
    ("rent_price_listing", D), ("app_plat_ctime", S), ("app_plat_mtime", S), ("pt", S),
)
RENT_UNITS = _schema(("rent_unit_code", S), ("state", I), ("pt", S))
CODE_MAP = _schema(("c_rent_unit_code", S), ("business_id", L), ("b_house_or_apartment_code", S), ("pt", S))
BUSINESSES = _schema(("id", L), ("full_name", S), ("main_contacts_name", S), ("pt", S))
BRANDS = _schema(("code", S), ("name", S), ("pt", S))
CONTACTS = _schema(
    ("house_code", S), ("app_source_brand", S), ("app_source", S),
    ("contact_name", S), ("contact_number", S), ("pt", S),
)

INPUTS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "rent_units": RENT_UNITS,
    "code_map": CODE_MAP,
    "businesses": BUSINESSES,
    "brands": BRANDS,
    "contacts": CONTACTS,
}

# The 27 columns of an enriched strong hit, in output order.
ENRICHED_HITS = _schema(
    ("houseid_url", S), ("house_code", S), ("rent_unit_code", S), ("hdic_city_id", S),
    ("hdic_district_id", L), ("hdic_bizcircle_id", L), ("hdic_resblock_id", L), ("business_id", L),
    ("full_name", S), ("apartment_code", S), ("main_contacts_name", S), ("contact_name", S),
    ("contact_number", S), ("app_source_brand", S), ("brand_name", S), ("rent_area", D),
    ("rent_price_listing", D), ("app_plat_ctime", S), ("app_plat_mtime", S), ("app_source_pkid", S),
    ("house_number_brand_beijing", L), ("house_number_bizcircle_beijing", L),
    ("high_price_brand_beijing", D), ("high_price_bizcircle_beijing", D),
    ("low_price_brand_beijing", D), ("low_price_bizcircle_beijing", D), ("pt", S),
)

# The 25 columns of the low-price report (English names), in report order.
REPORT = _schema(
    ("city", S), ("rental_type", S), ("listing_url", S), ("unit_id", S), ("merchant", S),
    ("brand", S), ("store_id", S), ("manager", S), ("contact", S), ("phone", S),
    ("floor_area", D), ("price", D), ("area_low", D), ("area_high", D), ("brand_low", D),
    ("brand_high", D), ("area_low_ratio", D), ("area_high_ratio", D), ("brand_low_ratio", D),
    ("brand_high_ratio", D), ("area_count", L), ("brand_count", L), ("listed_at", S),
    ("modified_at", S), ("pt", S),
)

# The review set: the report with two flags after brand_count.
REVIEW = T.StructType(
    REPORT.fields[:22]
    + [T.StructField("in_sample", I, True), T.StructField("is_severe", I, True)]
    + REPORT.fields[22:]
)
