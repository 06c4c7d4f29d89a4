"""Reference SQL (DuckDB dialect) stating what the rule's queries return.

Each constant runs over the six tables registered as views under their own
names and computes one query for the newest snapshot (or for every snapshot
where the query spans them), with the default city, URL prefix and band
parameters.  Tests compare the Spark jobs with them.  Queries whose output
holds decrypted contacts have no reference here, since DuckDB has no AES.
"""

from __future__ import annotations

CITY = "'110000'"
URL_PREFIX = "'http://m.example.com/'"


def _scope(all_dates: bool, city: str | None = CITY) -> str:
    """CTEs: run, pop, cand, brand/area value counts, quartiles, bands, flags, hits, unit hits, enriched, ratios, low."""
    date_filter = "TRUE" if all_dates else "pt = (SELECT max(pt) FROM listings)"
    city_filter = "hdic_city_id IS NOT NULL" if city is None else f"hdic_city_id = {city}"
    parts = [f"""
run_pts AS (SELECT DISTINCT pt FROM listings WHERE {date_filter}),
pop AS (
  SELECT * FROM listings
  WHERE pt IN (SELECT pt FROM run_pts)
    AND house_type = 107500000003 AND {city_filter} AND rent_type = '200600000002'
    AND app_source_brand IS NOT NULL AND app_source_brand NOT IN ('200301001000', '200302002000')
    AND app_source IS NOT NULL AND app_source <> '200100000001'
),
cand AS (SELECT * FROM pop WHERE house_status = '202300000001')"""]
    for name, key in (("brand", "app_source_brand"), ("bizcircle", "hdic_bizcircle_id")):
        keys = f"pt, hdic_city_id, {key}"
        parts.append(f"""
{name}_vc AS (
  SELECT {keys}, x, count(*) AS w
  FROM (SELECT {keys}, CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END AS x FROM pop)
  WHERE x IS NOT NULL GROUP BY ALL
),
{name}_cum AS (
  SELECT *,
    sum(w) OVER (PARTITION BY {keys} ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
    lag(x) OVER (PARTITION BY {keys} ORDER BY x) AS xp,
    sum(w) OVER (PARTITION BY {keys}) AS n
  FROM {name}_vc
),
{name}_q AS (
  SELECT {keys},
    max(CASE WHEN c >= 0.25::DOUBLE * n AND c - w < 0.25::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.25::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q1,
    max(CASE WHEN c >= 0.75::DOUBLE * n AND c - w < 0.75::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.75::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q3
  FROM {name}_cum GROUP BY ALL
),
{name}_n AS (
  SELECT {keys}, count(*) AS house_number,
    count(CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END) AS price_count
  FROM pop GROUP BY ALL
),
{name}_stats AS (
  SELECT g.pt, g.hdic_city_id, g.{key}, g.house_number, g.price_count, q.q1, q.q3
  FROM {name}_n g LEFT JOIN {name}_q q
    ON g.pt = q.pt AND g.hdic_city_id IS NOT DISTINCT FROM q.hdic_city_id
   AND g.{key} IS NOT DISTINCT FROM q.{key}
),
{name}_band AS (
  SELECT pt, hdic_city_id, {key}, house_number AS house_number_{name}_beijing, price_count, q1, q3,
    q1 - 0.5 * (q3 - q1) AS low_price_{name}_beijing, q3 + 0.5 * (q3 - q1) AS high_price_{name}_beijing
  FROM {name}_stats WHERE 2 * (q3 - q1) > 300
)""")
    parts.append(f"""
flags AS (
  SELECT c.*,
    b.house_number_brand_beijing, b.low_price_brand_beijing, b.high_price_brand_beijing,
    a.house_number_bizcircle_beijing, a.low_price_bizcircle_beijing, a.high_price_bizcircle_beijing,
    CASE WHEN isnan(c.rent_price_listing) THEN NULL
         ELSE c.rent_price_listing < b.low_price_brand_beijing OR c.rent_price_listing > b.high_price_brand_beijing
    END AS brand_outlier,
    CASE WHEN isnan(c.rent_price_listing) THEN NULL
         ELSE c.rent_price_listing < a.low_price_bizcircle_beijing
           OR c.rent_price_listing > a.high_price_bizcircle_beijing
    END AS area_outlier
  FROM cand c
  LEFT JOIN brand_band b
    ON c.pt = b.pt AND c.hdic_city_id = b.hdic_city_id AND c.app_source_brand = b.app_source_brand
  LEFT JOIN bizcircle_band a
    ON c.pt = a.pt AND c.hdic_city_id = a.hdic_city_id AND c.hdic_bizcircle_id = a.hdic_bizcircle_id
),
hits AS (
  SELECT
    CASE WHEN house_code IS NOT NULL AND house_code <> ''
         THEN {URL_PREFIX} || substr(house_code, 1, 2) || '/zufang/' || house_code || '.html' ELSE '' END
      AS houseid_url,
    house_code, hdic_city_id, hdic_district_id, hdic_bizcircle_id, hdic_resblock_id, app_source_brand,
    rent_area, rent_price_listing, app_plat_ctime, app_plat_mtime, app_source_pkid, pt,
    house_number_brand_beijing, house_number_bizcircle_beijing, high_price_brand_beijing,
    high_price_bizcircle_beijing, low_price_brand_beijing, low_price_bizcircle_beijing
  FROM flags WHERE brand_outlier AND area_outlier
),
unit_hits AS (
  SELECT h.*, u.rent_unit_code
  FROM hits h JOIN rent_units u ON u.pt = h.pt AND u.state = 2 AND u.rent_unit_code = h.app_source_pkid
),
enriched AS (
  SELECT u.houseid_url, u.house_code, u.rent_unit_code, u.hdic_city_id, u.hdic_district_id,
    u.hdic_bizcircle_id, u.hdic_resblock_id, m.business_id, b.full_name,
    m.b_house_or_apartment_code AS apartment_code, b.main_contacts_name,
    ct.contact_name, ct.contact_number, u.app_source_brand, br.name AS brand_name, u.rent_area,
    u.rent_price_listing, u.app_plat_ctime, u.app_plat_mtime, u.app_source_pkid,
    u.house_number_brand_beijing, u.house_number_bizcircle_beijing, u.high_price_brand_beijing,
    u.high_price_bizcircle_beijing, u.low_price_brand_beijing, u.low_price_bizcircle_beijing, u.pt
  FROM unit_hits u
  LEFT JOIN code_map m ON m.pt = u.pt AND m.c_rent_unit_code = u.house_code
  LEFT JOIN businesses b ON b.pt = u.pt AND b.id = m.business_id
  LEFT JOIN brands br ON br.pt = u.pt AND br.code = u.app_source_brand
  LEFT JOIN (
    SELECT * FROM contacts
    WHERE app_source_brand IS NOT NULL AND app_source_brand NOT IN ('200301001000', '200302002000')
      AND app_source IS NOT NULL AND app_source <> '200100000001'
  ) ct ON ct.pt = u.pt AND ct.house_code = u.house_code
),
ratios AS (
  SELECT *,
    rent_price_listing / nullif(low_price_bizcircle_beijing, 0) AS price_low_bizcircle_bili,
    rent_price_listing / nullif(high_price_bizcircle_beijing, 0) AS price_high_bizcircle_bili,
    rent_price_listing / nullif(low_price_brand_beijing, 0) AS price_low_brand_bili,
    rent_price_listing / nullif(high_price_brand_beijing, 0) AS price_high_brand_bili
  FROM enriched
),
low AS (SELECT * FROM ratios WHERE price_low_bizcircle_bili < 1 AND price_low_brand_bili < 1)""")
    return "WITH " + ",".join(parts) + "\n"


NEWEST = _scope(False)
EVERY = _scope(True)

PEER_POPULATION_SQL = NEWEST + "SELECT * FROM pop"

PEER_QUARTILES_SQL = """
WITH pop AS (
  SELECT * FROM listings
  WHERE pt = (SELECT max(pt) FROM listings)
    AND house_type = 107500000003 AND hdic_city_id = '110000' AND rent_type = '200600000002'
    AND app_source_brand IS NOT NULL AND app_source_brand NOT IN ('200301001000', '200302002000')
    AND app_source IS NOT NULL AND app_source <> '200100000001'
),
v AS (SELECT hdic_city_id, hdic_district_id,
        CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END AS x FROM pop),
vc AS (SELECT hdic_city_id, hdic_district_id, x, count(*) AS w FROM v WHERE x IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT *,
    sum(w) OVER (PARTITION BY hdic_city_id, hdic_district_id ORDER BY x
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
    lag(x) OVER (PARTITION BY hdic_city_id, hdic_district_id ORDER BY x) AS xp,
    sum(w) OVER (PARTITION BY hdic_city_id, hdic_district_id) AS n
  FROM vc
),
q AS (
  SELECT hdic_city_id, hdic_district_id,
    max(CASE WHEN c >= 0.25::DOUBLE * n AND c - w < 0.25::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.25::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q1,
    max(CASE WHEN c >= 0.75::DOUBLE * n AND c - w < 0.75::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.75::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q3
  FROM cum GROUP BY ALL
),
g AS (SELECT hdic_city_id, hdic_district_id, count(x) AS price_count FROM v GROUP BY ALL)
SELECT g.hdic_city_id, g.hdic_district_id, g.price_count, q.q1, q.q3
FROM g LEFT JOIN q ON g.hdic_city_id IS NOT DISTINCT FROM q.hdic_city_id
                  AND g.hdic_district_id IS NOT DISTINCT FROM q.hdic_district_id
"""


def _price_stats_sql(name: str, key: str) -> str:
    return NEWEST + f""", moments AS (
  SELECT hdic_city_id, {key},
    CAST(round(CAST(avg(CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END)
                    AS DECIMAL(38, 9)), 1) AS DOUBLE) AS mean_price,
    CAST(round(CAST(stddev_pop(CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END)
                    AS DECIMAL(38, 9)), 1) AS DOUBLE) AS std_price
  FROM pop GROUP BY ALL
)
SELECT s.hdic_city_id, s.{key}, s.house_number, m.mean_price, m.std_price, s.q1, s.q3,
  s.q3 - s.q1 AS iqr, s.q1 - 0.5 * (s.q3 - s.q1) AS low, s.q3 + 0.5 * (s.q3 - s.q1) AS high,
  2 * (s.q3 - s.q1) AS width
FROM {name}_stats s JOIN moments m
  ON s.hdic_city_id IS NOT DISTINCT FROM m.hdic_city_id AND s.{key} IS NOT DISTINCT FROM m.{key}
"""


BRAND_PRICE_STATS_SQL = _price_stats_sql("brand", "app_source_brand")
AREA_PRICE_STATS_SQL = _price_stats_sql("bizcircle", "hdic_bizcircle_id")

BRAND_BANDS_SQL = NEWEST + """
SELECT hdic_city_id, app_source_brand, house_number_brand_beijing, q1, q3,
  low_price_brand_beijing, high_price_brand_beijing FROM brand_band"""

AREA_BANDS_SQL = NEWEST + """
SELECT hdic_city_id, hdic_bizcircle_id, house_number_bizcircle_beijing, q1, q3,
  low_price_bizcircle_beijing, high_price_bizcircle_beijing FROM bizcircle_band"""

OUTLIER_FLAGS_SQL = NEWEST + """
SELECT house_code, hdic_city_id, hdic_bizcircle_id, app_source_brand, app_source_pkid, rent_price_listing, pt,
  house_number_brand_beijing, low_price_brand_beijing, high_price_brand_beijing,
  house_number_bizcircle_beijing, low_price_bizcircle_beijing, high_price_bizcircle_beijing,
  brand_outlier, area_outlier
FROM flags"""

STRONG_HITS_SQL = NEWEST + "SELECT * FROM hits"

STRONG_HIT_SIDES_SQL = NEWEST + """
SELECT *,
  CASE WHEN rent_price_listing < low_price_brand_beijing THEN 'low'
       WHEN rent_price_listing > high_price_brand_beijing THEN 'high' END AS brand_side,
  CASE WHEN rent_price_listing < low_price_bizcircle_beijing THEN 'low'
       WHEN rent_price_listing > high_price_bizcircle_beijing THEN 'high' END AS area_side
FROM hits"""

UNIT_CHECKED_HITS_SQL = NEWEST + "SELECT * FROM unit_hits"

LISTING_URLS_SQL = f"""
SELECT house_code,
  CASE WHEN house_code IS NOT NULL AND house_code <> ''
       THEN {URL_PREFIX} || substr(house_code, 1, 2) || '/zufang/' || house_code || '.html' ELSE '' END
    AS houseid_url,
  pt
FROM listings WHERE pt = (SELECT max(pt) FROM listings)
"""

BAND_COVERAGE_SQL = NEWEST + """
SELECT
  (SELECT count(*) FROM flags) AS candidate_rows,
  (SELECT count(*) FROM flags WHERE low_price_brand_beijing IS NOT NULL) AS with_brand_band,
  (SELECT count(*) FROM flags WHERE low_price_bizcircle_beijing IS NOT NULL) AS with_area_band,
  (SELECT count(*) FROM flags WHERE low_price_brand_beijing IS NOT NULL
                                AND low_price_bizcircle_beijing IS NOT NULL) AS with_both_bands,
  (SELECT count(*) FROM hits) AS strong_hit_rows,
  (SELECT count(*) FROM unit_hits) AS unit_checked_rows
"""

NEGATIVE_FENCE_HITS_SQL = NEWEST + """
SELECT house_code, app_source_pkid, rent_price_listing, low_price_brand_beijing, low_price_bizcircle_beijing,
  price_low_brand_bili, price_low_bizcircle_bili, pt
FROM low WHERE low_price_brand_beijing <= 0 OR low_price_bizcircle_beijing <= 0"""


def _funnel_sql(key: str) -> str:
    return NEWEST + f""", tagged AS (
  SELECT hdic_city_id, {key}, 'p' AS s FROM pop
  UNION ALL SELECT hdic_city_id, {key}, 'c' FROM cand
  UNION ALL SELECT hdic_city_id, {key}, 'h' FROM hits
  UNION ALL SELECT hdic_city_id, {key}, 'e' FROM enriched
  UNION ALL SELECT hdic_city_id, {key}, 'l' FROM low
)
SELECT hdic_city_id, {key},
  count(*) FILTER (WHERE s = 'p') AS population_rows,
  count(*) FILTER (WHERE s = 'c') AS candidate_rows,
  count(*) FILTER (WHERE s = 'h') AS strong_hit_rows,
  count(*) FILTER (WHERE s = 'e') AS enriched_rows,
  count(*) FILTER (WHERE s = 'l') AS low_report_rows
FROM tagged GROUP BY ALL
"""


HIT_COUNTS_BY_BRAND_SQL = _funnel_sql("app_source_brand")
HIT_COUNTS_BY_AREA_SQL = _funnel_sql("hdic_bizcircle_id")

LOW_HITS_BY_MERCHANT_SQL = NEWEST + """
SELECT business_id, count(*) AS report_rows,
  count(DISTINCT CASE WHEN house_code <> '' THEN house_code END) AS listings,
  count(*) FILTER (WHERE price_low_bizcircle_bili < 0.8 AND price_low_brand_bili < 0.8) AS severe_rows
FROM low GROUP BY business_id"""

LOW_HITS_BY_STORE_SQL = NEWEST + """
SELECT business_id, apartment_code, count(*) AS report_rows,
  count(DISTINCT CASE WHEN house_code <> '' THEN house_code END) AS listings
FROM low GROUP BY business_id, apartment_code"""

UNIT_INTEGRITY_SQL = NEWEST + """, pairs AS (
  SELECT pt, house_code, app_source_pkid, count(*) AS candidate_rows FROM cand GROUP BY ALL
),
units AS (
  SELECT pt, rent_unit_code, count(*) FILTER (WHERE state = 2) AS valid_units, count(*) AS all_units
  FROM rent_units WHERE rent_unit_code IS NOT NULL GROUP BY ALL
)
SELECT p.house_code, p.app_source_pkid, p.candidate_rows,
  CAST(coalesce(u.valid_units, 0) AS BIGINT) AS valid_units, CAST(coalesce(u.all_units, 0) AS BIGINT) AS all_units,
  p.pt
FROM pairs p LEFT JOIN units u ON u.pt = p.pt AND u.rent_unit_code = p.app_source_pkid
WHERE coalesce(u.valid_units, 0) <> 1
"""

LISTING_QUALITY_PROFILE_SQL = """
WITH d AS (SELECT pt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listings) GROUP BY pt)
SELECT l.pt, count(*) AS row_count, any_value(d.distinct_rows) AS distinct_rows,
  count(*) FILTER (WHERE house_code IS NULL) AS null_house_code,
  count(*) FILTER (WHERE house_code = '') AS empty_house_code,
  count(*) FILTER (WHERE rent_price_listing IS NULL) AS null_price,
  count(*) FILTER (WHERE isnan(rent_price_listing)) AS nan_price,
  count(*) FILTER (WHERE rent_price_listing <= 0 AND NOT isnan(rent_price_listing)) AS nonpositive_price,
  count(*) FILTER (WHERE hdic_bizcircle_id IS NULL) AS null_bizcircle,
  count(*) FILTER (WHERE app_source_brand IS NULL) AS null_brand
FROM listings l JOIN d ON d.pt = l.pt GROUP BY l.pt
"""

DUPLICATE_LISTING_ROWS_SQL = """
SELECT *, count(*) AS copies FROM listings GROUP BY ALL HAVING count(*) > 1
"""


def _key_dup_sql(table: str, key: str, cols: str, where: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS row_count,
  count(*) AS distinct_rows
FROM (SELECT {cols}, count(*) AS n FROM {table}
      WHERE pt = (SELECT max(pt) FROM listings) AND {key} IS NOT NULL AND {where} GROUP BY ALL)
GROUP BY {key} HAVING sum(n) > 1"""


LOOKUP_KEY_DUPLICATES_SQL = " UNION ALL ".join([
    _key_dup_sql("rent_units", "rent_unit_code", "rent_unit_code, state, pt", "state = 2"),
    _key_dup_sql("code_map", "c_rent_unit_code", "c_rent_unit_code, business_id, b_house_or_apartment_code, pt",
                 "TRUE"),
    _key_dup_sql("businesses", "id", "id, full_name, main_contacts_name, pt", "TRUE"),
    _key_dup_sql("brands", "code", "code, name, pt", "TRUE"),
    _key_dup_sql("contacts", "house_code",
                 "house_code, app_source_brand, app_source, contact_name, contact_number, pt",
                 "app_source_brand IS NOT NULL AND app_source_brand NOT IN ('200301001000', '200302002000') "
                 "AND app_source IS NOT NULL AND app_source <> '200100000001'"),
])


def _sweep_sql() -> str:
    pairs = [(k, w) for k in (0.5, 1.0, 1.5) for w in (0.0, 300.0, 600.0)]
    grid = ", ".join(f"({k}::DOUBLE, {w}::DOUBLE)" for k, w in pairs)
    return NEWEST + f""", grid(k, min_width) AS (VALUES {grid}),
bq AS (SELECT * FROM brand_stats WHERE q1 IS NOT NULL),
aq AS (SELECT * FROM bizcircle_stats WHERE q1 IS NOT NULL),
joined AS (
  SELECT c.rent_price_listing AS p, b.q1 AS bq1, b.q3 AS bq3, a.q1 AS aq1, a.q3 AS aq3
  FROM cand c
  JOIN bq b ON c.pt = b.pt AND c.hdic_city_id = b.hdic_city_id AND c.app_source_brand = b.app_source_brand
  JOIN aq a ON c.pt = a.pt AND c.hdic_city_id = a.hdic_city_id AND c.hdic_bizcircle_id = a.hdic_bizcircle_id
  WHERE NOT isnan(c.rent_price_listing)
)
SELECT g.k, g.min_width,
  (SELECT count(*) FROM bq WHERE (1 + 2 * g.k) * (q3 - q1) > g.min_width) AS brand_bands,
  (SELECT count(*) FROM aq WHERE (1 + 2 * g.k) * (q3 - q1) > g.min_width) AS area_bands,
  (SELECT count(*) FROM joined j
    WHERE (1 + 2 * g.k) * (j.bq3 - j.bq1) > g.min_width AND (1 + 2 * g.k) * (j.aq3 - j.aq1) > g.min_width
      AND (j.p < j.bq1 - g.k * (j.bq3 - j.bq1) OR j.p > j.bq3 + g.k * (j.bq3 - j.bq1))
      AND (j.p < j.aq1 - g.k * (j.aq3 - j.aq1) OR j.p > j.aq3 + g.k * (j.aq3 - j.aq1))) AS strong_hit_rows
FROM grid g
"""


BAND_PARAMETER_SWEEP_SQL = _sweep_sql()

BAND_HISTORY_SQL = EVERY + """
SELECT pt, 'brand' AS band_kind, hdic_city_id, app_source_brand AS group_code,
  house_number_brand_beijing AS house_number, q1, q3, low_price_brand_beijing AS low,
  high_price_brand_beijing AS high
FROM brand_band
UNION ALL
SELECT pt, 'area', hdic_city_id, CAST(hdic_bizcircle_id AS VARCHAR), house_number_bizcircle_beijing, q1, q3,
  low_price_bizcircle_beijing, high_price_bizcircle_beijing
FROM bizcircle_band
"""

BAND_DRIFT_SQL = f"""
WITH h AS ({BAND_HISTORY_SQL}),
links AS (SELECT pt, lag(pt) OVER (ORDER BY pt) AS prev_pt FROM (SELECT DISTINCT pt FROM h))
SELECT c.pt, l.prev_pt, c.band_kind, c.hdic_city_id, c.group_code, c.low, p.low AS prev_low, c.high,
  p.high AS prev_high, c.low - p.low AS low_change, c.high - p.high AS high_change
FROM h c JOIN links l ON l.pt = c.pt
JOIN h p ON p.pt = l.prev_pt AND p.band_kind = c.band_kind AND p.hdic_city_id IS NOT DISTINCT FROM c.hdic_city_id
        AND p.group_code IS NOT DISTINCT FROM c.group_code
"""

HIT_CHANGES_SQL = EVERY + """, links AS (
  SELECT pt, lag(pt) OVER (ORDER BY pt) AS prev_pt FROM (SELECT DISTINCT pt FROM listings)
),
codes AS (SELECT DISTINCT pt, house_code FROM low WHERE house_code IS NOT NULL AND house_code <> ''),
cur AS (SELECT l.pt, l.prev_pt, c.house_code FROM links l JOIN codes c ON c.pt = l.pt WHERE l.prev_pt IS NOT NULL),
prv AS (SELECT l.pt, l.prev_pt, c.house_code FROM links l JOIN codes c ON c.pt = l.prev_pt)
SELECT coalesce(cur.pt, prv.pt) AS pt, coalesce(cur.prev_pt, prv.prev_pt) AS prev_pt,
  coalesce(cur.house_code, prv.house_code) AS house_code,
  CASE WHEN cur.house_code IS NOT NULL AND prv.house_code IS NOT NULL THEN 'persisting'
       WHEN cur.house_code IS NOT NULL THEN 'new' ELSE 'resolved' END AS status
FROM cur FULL OUTER JOIN prv ON cur.pt = prv.pt AND cur.house_code = prv.house_code
"""

HIT_HISTORY_SQL = EVERY + """
SELECT house_code, min(pt) AS first_pt, max(pt) AS last_pt, count(DISTINCT pt) AS snapshots_hit,
  min(rent_price_listing) AS min_price
FROM low WHERE house_code IS NOT NULL AND house_code <> '' GROUP BY house_code
"""

MERCHANT_LOW_SHARE_SQL = NEWEST + """, per_merchant AS (
  SELECT m.business_id, count(DISTINCT CASE WHEN c.house_code <> '' THEN c.house_code END) AS candidate_listings
  FROM cand c LEFT JOIN code_map m ON m.pt = c.pt AND m.c_rent_unit_code = c.house_code GROUP BY m.business_id
),
low_m AS (
  SELECT business_id, count(DISTINCT CASE WHEN house_code <> '' THEN house_code END) AS low_listings
  FROM low GROUP BY business_id
)
SELECT p.business_id, p.candidate_listings, coalesce(l.low_listings, 0) AS low_listings,
  CAST(coalesce(l.low_listings, 0) AS DOUBLE) / nullif(CAST(p.candidate_listings AS DOUBLE), 0) AS low_share
FROM per_merchant p LEFT JOIN low_m l ON p.business_id IS NOT DISTINCT FROM l.business_id
"""

BAIT_PRICE_LISTINGS_SQL = NEWEST + """, kinds AS (
  SELECT m.business_id, c.house_code, c.app_source_pkid, c.rent_price_listing,
    CASE WHEN isnan(c.rent_price_listing) THEN NULL WHEN c.rent_price_listing < 0 THEN 'negative'
      WHEN c.rent_price_listing = 0 THEN 'zero' WHEN c.rent_price_listing = 1 THEN 'one'
      WHEN c.rent_price_listing BETWEEN 100 AND 890 THEN 'bait' END AS price_kind, c.pt
  FROM cand c LEFT JOIN code_map m ON m.pt = c.pt AND m.c_rent_unit_code = c.house_code
),
sizes AS (
  SELECT business_id, count(DISTINCT CASE WHEN house_code <> '' THEN house_code END) AS merchant_listings
  FROM kinds WHERE price_kind IS NOT NULL GROUP BY business_id
)
SELECT k.business_id, k.house_code, k.app_source_pkid, k.rent_price_listing, k.price_kind, s.merchant_listings, k.pt
FROM kinds k JOIN sizes s ON k.business_id IS NOT DISTINCT FROM s.business_id WHERE k.price_kind IS NOT NULL
"""

BAND_WIDTH_PROFILE_SQL = EVERY + """, groups AS (
  SELECT pt, 'brand' AS band_kind, house_number, q1, q3 FROM brand_stats
  UNION ALL SELECT pt, 'area', house_number, q1, q3 FROM bizcircle_stats
),
g AS (
  SELECT pt, band_kind, count(*) AS peer_groups, count(q1) AS priced_groups,
    count(*) FILTER (WHERE 2 * (q3 - q1) > 300) AS banded_groups
  FROM groups GROUP BY ALL
),
c AS (
  SELECT pt, 'brand' AS band_kind, count(*) AS candidate_rows,
    count(low_price_brand_beijing) AS banded_candidate_rows FROM flags GROUP BY pt
  UNION ALL
  SELECT pt, 'area', count(*), count(low_price_bizcircle_beijing) FROM flags GROUP BY pt
)
SELECT g.pt, g.band_kind, g.peer_groups, g.priced_groups, g.banded_groups,
  CAST(coalesce(c.candidate_rows, 0) AS BIGINT) AS candidate_rows,
  CAST(coalesce(c.banded_candidate_rows, 0) AS BIGINT) AS banded_candidate_rows
FROM g LEFT JOIN c ON c.pt = g.pt AND c.band_kind = g.band_kind
"""

PRICE_CHANGE_HITS_SQL = EVERY + """, links AS (
  SELECT pt, lag(pt) OVER (ORDER BY pt) AS prev_pt FROM (SELECT DISTINCT pt FROM listings)
),
low_codes AS (
  SELECT pt, house_code, min(rent_price_listing) AS price FROM low
  WHERE house_code IS NOT NULL AND house_code <> '' GROUP BY ALL
),
prev AS (
  SELECT pt, house_code, min(CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END) AS prev_price
  FROM listings GROUP BY ALL
)
SELECT c.pt, l.prev_pt, c.house_code, c.price, p.prev_price
FROM low_codes c JOIN links l ON l.pt = c.pt
JOIN prev p ON p.pt = l.prev_pt AND p.house_code = c.house_code
LEFT JOIN low_codes q ON q.pt = l.prev_pt AND q.house_code = c.house_code
WHERE p.prev_price > c.price AND q.house_code IS NULL
"""

BAND_GROUP_SIZES_SQL = NEWEST + """
SELECT pt, 'brand' AS band_kind, hdic_city_id, app_source_brand AS group_code,
  house_number_brand_beijing AS house_number, price_count, low_price_brand_beijing AS low,
  high_price_brand_beijing AS high
FROM brand_band
UNION ALL
SELECT pt, 'area', hdic_city_id, CAST(hdic_bizcircle_id AS VARCHAR), house_number_bizcircle_beijing, price_count,
  low_price_bizcircle_beijing, high_price_bizcircle_beijing
FROM bizcircle_band
"""


# The jobs below return decrypted contacts, which DuckDB cannot compute; these state every other
# column, and tests compare them with the jobs' output without the two contact columns.
LOW_UNIT_HITS = """, low_unit_hits AS (
  SELECT * FROM unit_hits
  WHERE rent_price_listing / nullif(low_price_brand_beijing, 0) < 1
    AND rent_price_listing / nullif(low_price_bizcircle_beijing, 0) < 1 AND house_code <> ''
)"""

HIT_COMPARABLES_SQL = NEWEST + LOW_UNIT_HITS + """, sought AS (
  SELECT DISTINCT house_code, hdic_bizcircle_id, hdic_resblock_id,
    CASE WHEN isnan(rent_area) THEN NULL ELSE rent_area END AS rent_area, rent_price_listing
  FROM low_unit_hits
), pairs AS (
  SELECT DISTINCT s.*, f.house_code AS comparable_code, f.rent_price_listing AS comparable_price,
    CASE WHEN isnan(f.rent_area) THEN NULL ELSE f.rent_area END AS comparable_area,
    coalesce(f.hdic_resblock_id = s.hdic_resblock_id, FALSE) AS same_block
  FROM sought s JOIN flags f ON f.hdic_bizcircle_id = s.hdic_bizcircle_id AND f.house_code <> s.house_code
  WHERE f.house_code <> '' AND NOT f.area_outlier
)
SELECT house_code, hdic_bizcircle_id, hdic_resblock_id, rent_area, rent_price_listing,
  row_number() OVER (PARTITION BY house_code, hdic_bizcircle_id, hdic_resblock_id, rent_area, rent_price_listing
    ORDER BY same_block DESC, abs(rent_area - comparable_area) NULLS LAST, comparable_code,
      comparable_price NULLS LAST, comparable_area NULLS LAST) AS rank,
  comparable_code, comparable_price, comparable_area, same_block
FROM pairs QUALIFY rank <= 5"""

HIT_OUTCOMES_SQL = EVERY + LOW_UNIT_HITS + """, links AS (
  SELECT pt, lead(pt) OVER (ORDER BY pt) AS next_pt FROM (SELECT DISTINCT pt FROM listings)
), hit AS (
  SELECT pt, house_code, min(rent_price_listing) AS price FROM low_unit_hits GROUP BY ALL
), later AS (
  SELECT l.pt, l.house_code, bool_or(coalesce(house_status = '202300000001', FALSE)) AS online,
    min(rent_price_listing) FILTER (house_status = '202300000001' AND NOT isnan(rent_price_listing)) AS next_price,
    bool_or(coalesce(house_status = '202300000001', FALSE) AND EXISTS (
      FROM rent_units u WHERE u.pt = l.pt AND u.state = 2 AND u.rent_unit_code = l.app_source_pkid)) AS has_unit
  FROM listings l GROUP BY ALL
)
SELECT h.pt, k.next_pt, h.house_code, h.price, l.next_price,
  CASE WHEN l.online IS NULL THEN 'removed' WHEN NOT l.online THEN 'offline'
    WHEN EXISTS (FROM hit g WHERE g.pt = k.next_pt AND g.house_code = h.house_code) THEN 'still_reported'
    WHEN l.next_price > h.price THEN 'repriced' WHEN NOT l.has_unit THEN 'unit_lost' ELSE 'other' END AS outcome
FROM hit h JOIN links k ON k.pt = h.pt AND k.next_pt IS NOT NULL
LEFT JOIN later l ON l.pt = k.next_pt AND l.house_code = h.house_code"""

LOCAL_BAND_CHECK_SQL = NEWEST + """, placed AS (
  SELECT 1 AS place, 'block' AS level, hdic_resblock_id::VARCHAR AS code, rent_price_listing AS x FROM pop
  UNION ALL SELECT 2, 'area', hdic_bizcircle_id::VARCHAR, rent_price_listing FROM pop
  UNION ALL SELECT 3, 'district', hdic_district_id::VARCHAR, rent_price_listing FROM pop
  UNION ALL SELECT 4, 'city', hdic_city_id, rent_price_listing FROM pop
), counted AS (
  SELECT place, level, code, x, count(*) AS w FROM placed WHERE x IS NOT NULL AND NOT isnan(x) AND code IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, sum(w) OVER (PARTITION BY level, code ORDER BY x) AS c, lag(x) OVER (PARTITION BY level, code ORDER BY x) AS xp,
    sum(w) OVER (PARTITION BY level, code) AS n
  FROM counted
), quartiles AS (
  SELECT place, level, code, max(n)::BIGINT AS price_count,
    max(CASE WHEN c >= 0.25::DOUBLE * n AND c - w < 0.25::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.25::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q1,
    max(CASE WHEN c >= 0.75::DOUBLE * n AND c - w < 0.75::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.75::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q3
  FROM running GROUP BY ALL
), local_bands AS (
  SELECT *, q1 - 0.5 * (q3 - q1) AS low, q3 + 0.5 * (q3 - q1) AS high FROM quartiles
  WHERE 2 * (q3 - q1) > 300 AND price_count >= 30
), numbered AS (SELECT *, row_number() OVER () AS id FROM cand)
SELECT house_code, app_source_pkid, rent_price_listing, level, code AS group_code, price_count, low, high,
  CASE WHEN level IS NULL OR rent_price_listing IS NULL OR isnan(rent_price_listing) THEN NULL
    WHEN rent_price_listing < low THEN 'low' WHEN rent_price_listing > high THEN 'high' ELSE 'normal' END AS side, pt
FROM numbered LEFT JOIN local_bands ON (level = 'block' AND code = hdic_resblock_id::VARCHAR)
  OR (level = 'area' AND code = hdic_bizcircle_id::VARCHAR) OR (level = 'district' AND code = hdic_district_id::VARCHAR)
  OR (level = 'city' AND code = hdic_city_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1"""

LISTING_PRICE_HISTORY_SQL = """
WITH days AS (SELECT pt, row_number() OVER (ORDER BY pt) AS day FROM (SELECT DISTINCT pt FROM listings)),
states AS (
  SELECT house_code, pt, min(CASE WHEN isnan(rent_price_listing) THEN NULL ELSE rent_price_listing END) AS price,
    bool_or(coalesce(house_status = '202300000001', FALSE)) AS online
  FROM listings WHERE house_code <> '' GROUP BY ALL
), runs AS (
  SELECT *, day - row_number() OVER (PARTITION BY house_code, price, online ORDER BY day) AS run
  FROM states JOIN days USING (pt)
)
SELECT house_code, min(pt) AS from_pt, max(pt) AS to_pt, count(*) AS snapshots, price, online
FROM runs GROUP BY house_code, price, online, run"""

RULE_BACKTEST_SQL = EVERY + """, links AS (
  SELECT pt, lead(pt) OVER (ORDER BY pt) AS next_pt FROM (SELECT DISTINCT pt FROM listings)
), later AS (
  SELECT pt, house_code, min(rent_price_listing) FILTER (NOT isnan(rent_price_listing)) AS price
  FROM listings WHERE house_status = '202300000001' GROUP BY ALL
), cases AS (
  SELECT CASE WHEN isnan(c.rent_price_listing) THEN NULL ELSE c.rent_price_listing END AS p,
    b.q1 AS bq1, b.q3 AS bq3, a.q1 AS aq1, a.q3 AS aq3,
    l.pt IS NULL OR coalesce(NOT isnan(c.rent_price_listing) AND l.price > c.rent_price_listing, FALSE) AS corrected
  FROM cand c JOIN links k ON k.pt = c.pt AND k.next_pt IS NOT NULL
  LEFT JOIN later l ON l.pt = k.next_pt AND l.house_code = c.house_code
  LEFT JOIN brand_stats b ON b.pt = c.pt AND b.hdic_city_id = c.hdic_city_id AND b.app_source_brand = c.app_source_brand
  LEFT JOIN bizcircle_stats a ON a.pt = c.pt AND a.hdic_city_id = c.hdic_city_id AND a.hdic_bizcircle_id = c.hdic_bizcircle_id
  WHERE c.house_code <> ''
), settings AS (
  SELECT k, min_width, max_ratio FROM (VALUES (0.5::DOUBLE), (1.0), (1.5)) x(k), (VALUES (0.0::DOUBLE), (300.0), (600.0)) y(min_width),
    (VALUES (0.8::DOUBLE), (1.0)) z(max_ratio)
), fences AS (
  SELECT s.*, p, corrected, (1 + 2 * k) * least(bq3 - bq1, aq3 - aq1) > min_width AND bq1 IS NOT NULL AND aq1 IS NOT NULL AS banded,
    bq1 - k * (bq3 - bq1) AS bl, bq3 + k * (bq3 - bq1) AS bh, aq1 - k * (aq3 - aq1) AS al, aq3 + k * (aq3 - aq1) AS ah
  FROM settings s LEFT JOIN cases ON TRUE
), judged AS (
  SELECT *, coalesce(banded AND (p < bl OR p > bh) AND (p < al OR p > ah) AND p / nullif(bl, 0) < max_ratio AND p / nullif(al, 0) < max_ratio,
    FALSE) AS r FROM fences
)
SELECT k, min_width, max_ratio, count(*) FILTER (r) AS reported, count(*) FILTER (r AND corrected) AS reported_corrected,
  count(*) FILTER (NOT r AND corrected IS NOT NULL) AS others, count(*) FILTER (NOT r AND corrected) AS others_corrected,
  (reported_corrected::DOUBLE / nullif(reported, 0)) / nullif(others_corrected::DOUBLE / nullif(others, 0), 0) AS lift
FROM judged GROUP BY ALL"""

SNAPSHOT_READINESS_SQL = EVERY + """, sizes AS (
  SELECT 'listings' AS table_name, pt, count(*) AS n FROM listings GROUP BY pt
  UNION ALL SELECT 'rent_units', pt, count(*) FROM rent_units GROUP BY pt
  UNION ALL SELECT 'code_map', pt, count(*) FROM code_map GROUP BY pt
  UNION ALL SELECT 'businesses', pt, count(*) FROM businesses GROUP BY pt
  UNION ALL SELECT 'brands', pt, count(*) FROM brands GROUP BY pt
  UNION ALL SELECT 'contacts', pt, count(*) FROM contacts GROUP BY pt
), places AS (SELECT * FROM (SELECT DISTINCT pt FROM sizes), (SELECT DISTINCT table_name FROM sizes)
), found AS (
  SELECT pt, 'listings' AS table_name, TRUE AS hit FROM cand
  UNION ALL SELECT pt, 'rent_units', EXISTS (FROM rent_units u WHERE u.pt = c.pt AND u.state = 2 AND u.rent_unit_code = c.app_source_pkid) FROM cand c
  UNION ALL SELECT pt, 'code_map', EXISTS (FROM code_map m WHERE m.pt = c.pt AND m.c_rent_unit_code = c.house_code) FROM cand c
  UNION ALL SELECT pt, 'businesses', EXISTS (FROM code_map m JOIN businesses b ON b.pt = m.pt AND b.id = m.business_id
    WHERE m.pt = c.pt AND m.c_rent_unit_code = c.house_code) FROM cand c
  UNION ALL SELECT pt, 'brands', EXISTS (FROM brands b WHERE b.pt = c.pt AND b.code = c.app_source_brand) FROM cand c
  UNION ALL SELECT pt, 'contacts', EXISTS (FROM contacts x WHERE x.pt = c.pt AND x.house_code = c.house_code
    AND x.app_source_brand NOT IN ('200301001000', '200302002000') AND x.app_source <> '200100000001') FROM cand c
), counted AS (
  SELECT p.pt, p.table_name, coalesce(any_value(s.n), 0) AS row_count, count(f.hit) AS candidates, count(*) FILTER (f.hit) AS matched,
    count(*) FILTER (f.hit)::DOUBLE / nullif(count(f.hit), 0) AS matched_share
  FROM places p LEFT JOIN sizes s USING (pt, table_name) LEFT JOIN found f USING (pt, table_name) GROUP BY ALL
)
SELECT pt, table_name, row_count, candidates, matched, matched_share, row_count > 0 AND candidates > 0
  AND coalesce(row_count >= 0.9::DOUBLE * max(row_count) OVER before, TRUE)
  AND coalesce(matched_share >= 0.9::DOUBLE * max(matched_share) OVER before, TRUE) AS ready
FROM counted WINDOW before AS (PARTITION BY table_name ORDER BY pt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

ROLLING_BAND_HITS_SQL = EVERY + """, days AS (SELECT pt, row_number() OVER (ORDER BY pt) AS day FROM (SELECT DISTINCT pt FROM listings)),
served AS (
  SELECT w.pt, p.house_code, p.app_source_brand, p.hdic_bizcircle_id, p.rent_price_listing AS x, d.day,
    max(d.day) OVER (PARTITION BY w.pt, p.house_code) AS newest, w.day AS today
  FROM pop p JOIN days d USING (pt) JOIN days w ON d.day BETWEEN w.day - 2 AND w.day
), pooled AS (
  SELECT * FROM served WHERE NOT isnan(x) AND CASE WHEN house_code <> '' THEN day = newest ELSE day = today END
), counted AS (
  SELECT pt, 'brand' AS kind, app_source_brand AS code, x, count(*) AS w FROM pooled GROUP BY ALL
  UNION ALL SELECT pt, 'area', hdic_bizcircle_id::VARCHAR, x, count(*) FROM pooled GROUP BY ALL
), running AS (
  SELECT *, sum(w) OVER (PARTITION BY pt, kind, code ORDER BY x) AS c, lag(x) OVER (PARTITION BY pt, kind, code ORDER BY x) AS xp,
    sum(w) OVER (PARTITION BY pt, kind, code) AS n
  FROM counted
), quartiles AS (
  SELECT pt, kind, code,
    max(CASE WHEN c >= 0.25::DOUBLE * n AND c - w < 0.25::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.25::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q1,
    max(CASE WHEN c >= 0.75::DOUBLE * n AND c - w < 0.75::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.75::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q3
  FROM running GROUP BY ALL
), pooled_bands AS (
  SELECT *, q1 - 0.5 * (q3 - q1) AS low, q3 + 0.5 * (q3 - q1) AS high FROM quartiles WHERE 2 * (q3 - q1) > 300
), judged AS (
  SELECT f.pt, house_code, app_source_pkid, app_source_brand, hdic_bizcircle_id, rent_price_listing AS p,
    b.low AS brand_low, b.high AS brand_high, a.low AS area_low, a.high AS area_high,
    coalesce(NOT isnan(p) AND (p < b.low OR p > b.high) AND (p < a.low OR p > a.high), FALSE) AS by_window,
    coalesce(brand_outlier AND area_outlier, FALSE) AS by_day
  FROM flags f LEFT JOIN pooled_bands b ON b.kind = 'brand' AND b.pt = f.pt AND b.code = f.app_source_brand
  LEFT JOIN pooled_bands a ON a.kind = 'area' AND a.pt = f.pt AND a.code = f.hdic_bizcircle_id::VARCHAR
)
SELECT * RENAME (p AS rent_price_listing) FROM judged WHERE by_window OR by_day"""

INDEPENDENT_BAND_HITS_SQL = NEWEST + """, links AS (
  SELECT DISTINCT pt, c_rent_unit_code AS house_code, business_id FROM code_map WHERE business_id IS NOT NULL
), merchants AS (SELECT DISTINCT pt, business_id FROM cand JOIN links USING (pt, house_code)
), others AS (
  SELECT m.business_id, p.app_source_brand, p.hdic_bizcircle_id, p.rent_price_listing AS x FROM merchants m JOIN pop p USING (pt)
  WHERE NOT isnan(p.rent_price_listing) AND NOT EXISTS (
    FROM links l WHERE l.pt = p.pt AND l.house_code = p.house_code AND l.business_id = m.business_id)
), counted AS (
  SELECT business_id, 'brand' AS kind, app_source_brand AS code, x, count(*) AS w FROM others GROUP BY ALL
  UNION ALL SELECT business_id, 'area', hdic_bizcircle_id::VARCHAR, x, count(*) FROM others GROUP BY ALL
), running AS (
  SELECT *, sum(w) OVER (PARTITION BY business_id, kind, code ORDER BY x) AS c,
    lag(x) OVER (PARTITION BY business_id, kind, code ORDER BY x) AS xp, sum(w) OVER (PARTITION BY business_id, kind, code) AS n
  FROM counted
), quartiles AS (
  SELECT business_id, kind, code,
    max(CASE WHEN c >= 0.25::DOUBLE * n AND c - w < 0.25::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.25::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q1,
    max(CASE WHEN c >= 0.75::DOUBLE * n AND c - w < 0.75::DOUBLE * n THEN
        CASE WHEN xp IS NULL THEN x ELSE xp + (0.75::DOUBLE * n - (c - w)) * (x - xp) / w END END) AS q3
  FROM running GROUP BY ALL
), bands AS (
  SELECT *, q1 - 0.5 * (q3 - q1) AS low, q3 + 0.5 * (q3 - q1) AS high FROM quartiles WHERE 2 * (q3 - q1) > 300
), judged AS (
  SELECT f.house_code, l.business_id, app_source_brand, hdic_bizcircle_id, rent_price_listing AS p,
    b.low AS brand_low, b.high AS brand_high, a.low AS area_low, a.high AS area_high,
    coalesce(brand_outlier AND area_outlier AND p / nullif(low_price_brand_beijing, 0) < 1
      AND p / nullif(low_price_bizcircle_beijing, 0) < 1, FALSE) AS low_by_all,
    coalesce(NOT isnan(p) AND (p < b.low OR p > b.high) AND (p < a.low OR p > a.high) AND p / nullif(b.low, 0) < 1
      AND p / nullif(a.low, 0) < 1, FALSE) AS low_by_others, f.pt
  FROM flags f JOIN links l ON l.pt = f.pt AND l.house_code = f.house_code
  LEFT JOIN bands b ON b.kind = 'brand' AND b.business_id = l.business_id AND b.code = f.app_source_brand
  LEFT JOIN bands a ON a.kind = 'area' AND a.business_id = l.business_id AND a.code = f.hdic_bizcircle_id::VARCHAR
)
SELECT * RENAME (p AS rent_price_listing) FROM judged WHERE low_by_all OR low_by_others"""

_ENRICHED_COLS = """houseid_url, house_code, rent_unit_code, hdic_city_id, hdic_district_id, hdic_bizcircle_id,
  hdic_resblock_id, business_id, full_name, apartment_code, main_contacts_name, app_source_brand, brand_name,
  rent_area, rent_price_listing, app_plat_ctime, app_plat_mtime, app_source_pkid, house_number_brand_beijing,
  house_number_bizcircle_beijing, high_price_brand_beijing, high_price_bizcircle_beijing,
  low_price_brand_beijing, low_price_bizcircle_beijing, pt"""


def _report_sql(rows: str, city: str = "'北京市'") -> str:
    return f"""
SELECT {city} AS city, '合租' AS rental_type, houseid_url AS listing_url, rent_unit_code AS unit_id,
  full_name AS merchant, brand_name AS brand, apartment_code AS store_id, main_contacts_name AS manager,
  rent_area AS floor_area, rent_price_listing AS price, low_price_bizcircle_beijing AS area_low,
  high_price_bizcircle_beijing AS area_high, low_price_brand_beijing AS brand_low,
  high_price_brand_beijing AS brand_high, price_low_bizcircle_bili AS area_low_ratio,
  price_high_bizcircle_bili AS area_high_ratio, price_low_brand_bili AS brand_low_ratio,
  price_high_brand_bili AS brand_high_ratio, house_number_bizcircle_beijing AS area_count,
  house_number_brand_beijing AS brand_count, app_plat_ctime AS listed_at, app_plat_mtime AS modified_at, pt
FROM {rows}"""


ENRICHED_STRONG_HITS_WITHOUT_CONTACTS_SQL = NEWEST + f"SELECT {_ENRICHED_COLS} FROM enriched"

FENCE_RATIOS_WITHOUT_CONTACTS_SQL = NEWEST + f"""
SELECT {_ENRICHED_COLS}, price_low_bizcircle_bili, price_high_bizcircle_bili, price_low_brand_bili,
  price_high_brand_bili
FROM ratios"""

SEVERE_LOW_HITS_WITHOUT_CONTACTS_SQL = FENCE_RATIOS_WITHOUT_CONTACTS_SQL + """
WHERE price_low_bizcircle_bili < 0.8 AND price_low_brand_bili < 0.8"""

LOW_PRICE_REPORT_WITHOUT_CONTACTS_SQL = NEWEST + _report_sql("low")

HIGH_PRICE_REPORT_WITHOUT_CONTACTS_SQL = NEWEST + _report_sql(
    "ratios WHERE price_high_bizcircle_bili > 1 AND price_high_brand_bili > 1")

POSITIVE_FENCE_LOW_REPORT_WITHOUT_CONTACTS_SQL = NEWEST + _report_sql(
    "low WHERE low_price_brand_beijing > 0 AND low_price_bizcircle_beijing > 0")

REPORT_BACKFILL_WITHOUT_CONTACTS_SQL = EVERY + _report_sql("low")

ALL_CITIES = _scope(False, None)

ALL_CITY_STRONG_HITS_WITHOUT_CONTACTS_SQL = ALL_CITIES + f"SELECT {_ENRICHED_COLS} FROM enriched"

ALL_CITY_LOW_PRICE_REPORT_WITHOUT_CONTACTS_SQL = ALL_CITIES + _report_sql("low", "hdic_city_id")

LISTING_DETAILS_WITHOUT_CONTACTS_SQL = NEWEST + """
SELECT c.house_code, c.app_source_pkid, c.app_source_brand, m.business_id,
  m.b_house_or_apartment_code AS apartment_code, b.full_name, b.main_contacts_name, br.name AS brand_name, c.pt
FROM cand c
LEFT JOIN code_map m ON m.pt = c.pt AND m.c_rent_unit_code = c.house_code
LEFT JOIN businesses b ON b.pt = c.pt AND b.id = m.business_id
LEFT JOIN brands br ON br.pt = c.pt AND br.code = c.app_source_brand
LEFT JOIN (
  SELECT * FROM contacts
  WHERE app_source_brand IS NOT NULL AND app_source_brand NOT IN ('200301001000', '200302002000')
    AND app_source IS NOT NULL AND app_source <> '200100000001'
) ct ON ct.pt = c.pt AND ct.house_code = c.house_code"""
