"""Independent DuckDB statements of what the snapshot queries return.

The tests run these over the same Parquet tables (registered as views under
their table names) and compare the rows with the Spark plans.  They spell the
rules out directly: DuckDB lists are 1-based, it sorts NULL last unless told,
its plain ``trim`` also strips no-break spaces, and it rounds the double 1.005
down, so money goes through the shortest decimal text before rounding.
"""

# Line profit rounded to cents through its shortest decimal text.
_ROUNDED_PROFIT = (
    "CAST(ROUND(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"
)

# Year token: third '/'-separated piece, NULL with fewer than three pieces.
_YEAR = (
    "CASE WHEN len(string_split(order_date, '/')) >= 3 "
    "THEN string_split(order_date, '/')[3] END"
)

_FACTS = f"""
facts AS (
  SELECT order_id, order_date, {_YEAR} AS year, customer_id, product_id,
         quantity, price, discount, {_ROUNDED_PROFIT} AS profit
  FROM order_rows
)"""

_PRODUCT_DIMENSION = """
pdim AS (
  SELECT product_id, product_name, category, sub_category FROM product_rows
  WHERE product_id IS NOT NULL AND trim(product_id, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY product_name NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST) = 1
)"""

_CUSTOMER_DIMENSION = """
cdim AS (
  SELECT customer_id, customer_name, country FROM customer_rows
  WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY customer_name NULLS FIRST, country NULLS FIRST) = 1
)"""

_STAR = """
star AS (
  SELECT f.*, c.customer_name, c.country AS customer_country, p.category, p.sub_category
  FROM facts f
  LEFT JOIN cdim c ON f.customer_id = c.customer_id
  LEFT JOIN pdim p ON f.product_id = p.product_id
)"""

_AGGREGATE = """
agg AS (
  SELECT year, category, sub_category, customer_name,
         CAST(SUM(CAST(profit AS DECIMAL(38, 2))) AS DOUBLE) AS total_profit
  FROM star GROUP BY ALL
)"""

_WITH_STAR = "WITH " + ",".join([_FACTS, _PRODUCT_DIMENSION, _CUSTOMER_DIMENSION, _STAR])
_WITH_AGGREGATE = _WITH_STAR + "," + _AGGREGATE


def _report(keys: str) -> str:
    return (
        _WITH_AGGREGATE
        + f"\nSELECT {keys}, CAST(SUM(CAST(total_profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit"
        + f"\nFROM agg GROUP BY {keys}"
    )


STANDARDIZE_PRODUCTS = """
SELECT product_id, category, sub_category, product_name, state, price_per_product
FROM product_rows"""

STANDARDIZE_CUSTOMERS = """
SELECT customer_id, customer_name, email, phone, address, segment, city, state, country,
       postal_code, region
FROM customer_rows"""

STANDARDIZE_ORDERS = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
       quantity, price, discount, profit
FROM order_rows"""

PROJECT_DIMENSION = """
SELECT product_id, product_name, category, sub_category FROM product_rows"""

FILTER_VALID_KEY = """
SELECT * FROM customer_rows WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''"""

IS_BLANK = """
SELECT row_id, customer_id,
       customer_id IS NULL OR trim(customer_id, ' ') = '' AS customer_id_blank
FROM order_rows"""

YEAR_TOKEN = f"""
SELECT row_id, order_date, {_YEAR} AS year FROM order_rows"""

ROUND_MONEY = f"""
SELECT row_id, profit, {_ROUNDED_PROFIT} AS profit_rounded FROM order_rows"""

STRIP_LINE_BREAKS = """
SELECT replace(replace(customer_id, chr(13), ''), chr(10), '') AS customer_id,
       replace(replace(customer_name, chr(13), ''), chr(10), '') AS customer_name,
       replace(replace(email, chr(13), ''), chr(10), '') AS email,
       replace(replace(phone, chr(13), ''), chr(10), '') AS phone,
       replace(replace(address, chr(13), ''), chr(10), '') AS address,
       replace(replace(segment, chr(13), ''), chr(10), '') AS segment,
       replace(replace(country, chr(13), ''), chr(10), '') AS country,
       replace(replace(city, chr(13), ''), chr(10), '') AS city,
       replace(replace(state, chr(13), ''), chr(10), '') AS state,
       replace(replace(postal_code, chr(13), ''), chr(10), '') AS postal_code,
       replace(replace(region, chr(13), ''), chr(10), '') AS region
FROM customer_rows"""

FIRST_PER_KEY = """
SELECT * FROM customer_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY
  customer_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST,
  segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
  postal_code NULLS FIRST, region NULLS FIRST) = 1"""

ORDER_FACTS = "WITH " + _FACTS + "\nSELECT * FROM facts"

PRODUCT_DIMENSION = "WITH " + _PRODUCT_DIMENSION + "\nSELECT * FROM pdim"

CUSTOMER_DIMENSION = "WITH " + _CUSTOMER_DIMENSION + "\nSELECT * FROM cdim"

JOIN_CUSTOMERS = "WITH " + ",".join([_FACTS, _CUSTOMER_DIMENSION]) + """
SELECT f.*, c.customer_name, c.country AS customer_country
FROM facts f LEFT JOIN cdim c ON f.customer_id = c.customer_id"""

JOIN_PRODUCTS = "WITH " + ",".join([_FACTS, _PRODUCT_DIMENSION]) + """
SELECT f.*, p.category, p.sub_category
FROM facts f LEFT JOIN pdim p ON f.product_id = p.product_id"""

STAR_JOIN = _WITH_STAR + "\nSELECT * FROM star"

PROFIT_AGGREGATE = _WITH_AGGREGATE + "\nSELECT * FROM agg"

PROFIT_BY_YEAR = _report("year")
PROFIT_BY_YEAR_CATEGORY = _report("year, category")
PROFIT_BY_CUSTOMER = _report("customer_name")
PROFIT_BY_YEAR_CUSTOMER = _report("year, customer_name")

REPORT_PREVIEW = (
    "SELECT * FROM (" + PROFIT_BY_CUSTOMER + ") r ORDER BY customer_name NULLS FIRST LIMIT 50"
)

SQL_REPORTS = _WITH_AGGREGATE + """
SELECT 'profit_by_year' AS report, year, NULL AS category, NULL AS customer_name,
       CAST(SUM(CAST(total_profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit
FROM agg GROUP BY year
UNION ALL
SELECT 'profit_by_year_category', year, category, NULL,
       CAST(SUM(CAST(total_profit AS DECIMAL(38, 2))) AS DOUBLE)
FROM agg GROUP BY year, category
UNION ALL
SELECT 'profit_by_customer', NULL, NULL, customer_name,
       CAST(SUM(CAST(total_profit AS DECIMAL(38, 2))) AS DOUBLE)
FROM agg GROUP BY customer_name
UNION ALL
SELECT 'profit_by_year_customer', year, NULL, customer_name,
       CAST(SUM(CAST(total_profit AS DECIMAL(38, 2))) AS DOUBLE)
FROM agg GROUP BY year, customer_name"""

PROFIT_ROLLUP = _WITH_STAR + """
SELECT 3 - (CAST(GROUPING(year) AS INT) + GROUPING(category) + GROUPING(sub_category)) AS level,
       year, category, sub_category, COUNT(*) AS lines,
       CAST(SUM(CAST(profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit
FROM star GROUP BY ROLLUP (year, category, sub_category)"""

TOP_CUSTOMERS_PER_YEAR = """
SELECT year, customer_name, profit, CAST(rank AS INT) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY profit DESC) AS rank FROM (
""" + PROFIT_BY_YEAR_CUSTOMER + """
  ) r WHERE customer_name IS NOT NULL AND profit IS NOT NULL
) WHERE rank <= 10"""

YEARLY_PROFIT_CHANGE = _WITH_STAR + """,
yearly AS (
  SELECT category, CAST(year AS INT) AS year,
         CAST(SUM(CAST(profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit
  FROM star WHERE regexp_full_match(year, '[0-9]{4}') GROUP BY ALL
)
SELECT y.category, y.year, y.profit, p.profit AS prev_profit,
       CAST(ROUND(CAST(CAST(y.profit - p.profit AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS change
FROM yearly y LEFT JOIN yearly p
  ON y.category IS NOT DISTINCT FROM p.category AND p.year = y.year - 1"""

LOSS_MAKING_PRODUCTS = "WITH " + ",".join([_FACTS, _PRODUCT_DIMENSION]) + """
SELECT f.product_id, p.product_name, COUNT(*) AS lines,
       CAST(SUM(CAST(f.profit AS DECIMAL(38, 2))) AS DOUBLE) AS total_profit
FROM facts f JOIN pdim p ON f.product_id = p.product_id
GROUP BY f.product_id, p.product_name
HAVING SUM(CAST(f.profit AS DECIMAL(38, 2))) < 0"""

DISCOUNT_BAND_PROFIT = "WITH " + _FACTS + """
SELECT CASE WHEN discount = 0 THEN 'none' WHEN discount > 0 AND discount <= 0.2 THEN 'low'
            WHEN discount > 0.2 AND discount <= 0.5 THEN 'mid' WHEN discount > 0.5 THEN 'high'
       END AS band,
       COUNT(*) AS lines, COUNT(*) FILTER (WHERE profit < 0) AS loss_lines,
       CAST(SUM(CAST(profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit
FROM facts GROUP BY 1"""

CUSTOMER_ACTIVITY_SPAN = f"""
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       MIN(CASE WHEN regexp_full_match({_YEAR}, '[0-9]{{4}}') THEN CAST({_YEAR} AS INT) END) AS first_year,
       MAX(CASE WHEN regexp_full_match({_YEAR}, '[0-9]{{4}}') THEN CAST({_YEAR} AS INT) END) AS last_year
FROM order_rows WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
GROUP BY customer_id"""

PROFIT_BY_COUNTRY = _WITH_STAR + """
SELECT customer_country, COUNT(*) AS lines,
       CAST(SUM(CAST(profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit
FROM star GROUP BY customer_country"""

PROFIT_BY_CATEGORY_SUBCATEGORY = _WITH_STAR + """
SELECT category, sub_category, COUNT(*) AS lines, SUM(quantity) AS quantity,
       CAST(SUM(CAST(profit AS DECIMAL(38, 2))) AS DOUBLE) AS profit
FROM star GROUP BY category, sub_category"""

AGGREGATE_LAYER_PUBLISH = PROFIT_AGGREGATE

SCAN_TABLE = STANDARDIZE_CUSTOMERS

SINK_TABLE_OVERWRITE = STANDARDIZE_ORDERS

# A CSV round trip reads the empty string back as NULL.
SINK_CSV = """
SELECT nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
       nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(address, '') AS address,
       nullif(segment, '') AS segment, nullif(country, '') AS country, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(postal_code, '') AS postal_code,
       nullif(region, '') AS region
FROM customer_rows"""

_EXACT = "CAST(SUM(CAST({} AS DECIMAL(38, 2))) AS DOUBLE)"

RAW_LAYER_PUBLISH = """
SELECT 'products_raw' AS table_name, COUNT(*) AS row_count, 6 AS column_count FROM product_rows
UNION ALL SELECT 'customers_raw', COUNT(*), 11 FROM customer_rows
UNION ALL SELECT 'orders_raw', COUNT(*), 11 FROM order_rows"""

ENRICHED_LAYER_PUBLISH = _WITH_STAR + f"""
SELECT 'products_enriched' AS table_name, COUNT(*) AS row_count,
       COUNT(DISTINCT product_id) AS distinct_keys, CAST(NULL AS DOUBLE) AS profit_total FROM pdim
UNION ALL SELECT 'customers_enriched', COUNT(*), COUNT(DISTINCT customer_id), NULL FROM cdim
UNION ALL SELECT 'orders_custom_enriched', COUNT(*), COUNT(DISTINCT order_id),
       {_EXACT.format('profit')} FROM star"""

SINK_LAYER = _WITH_STAR + """
SELECT 'products' AS entity, 'products_enriched' AS table_name, COUNT(*) AS row_count FROM pdim
UNION ALL SELECT 'customers', 'customers_enriched', COUNT(*) FROM cdim
UNION ALL SELECT 'orders', 'orders_custom_enriched', COUNT(*) FROM star"""

SNAPSHOT_REFRESH = _WITH_AGGREGATE + f"""
SELECT 'products_raw' AS table_name, COUNT(*) AS row_count,
       CAST(NULL AS DOUBLE) AS profit_total FROM product_rows
UNION ALL SELECT 'customers_raw', COUNT(*), NULL FROM customer_rows
UNION ALL SELECT 'orders_raw', COUNT(*), {_EXACT.format('profit')} FROM facts
UNION ALL SELECT 'products_enriched', COUNT(*), NULL FROM pdim
UNION ALL SELECT 'customers_enriched', COUNT(*), NULL FROM cdim
UNION ALL SELECT 'orders_custom_enriched', COUNT(*), {_EXACT.format('profit')} FROM star
UNION ALL SELECT 'year_cat_sub_cat_cust_aggregate', COUNT(*), {_EXACT.format('total_profit')}
FROM agg"""

LAYER_RECONCILIATION = _WITH_AGGREGATE + f""",
stages AS (
  SELECT 'orders_raw' AS stage, COUNT(*) AS rows, {_EXACT.format('profit')} AS profit_total
  FROM facts
  UNION ALL SELECT 'order_facts', COUNT(*), {_EXACT.format('profit')} FROM facts
  UNION ALL SELECT 'star_join', COUNT(*), {_EXACT.format('profit')} FROM star
  UNION ALL SELECT 'profit_aggregate', COUNT(*), {_EXACT.format('total_profit')} FROM agg
  UNION ALL SELECT 'profit_by_year', COUNT(DISTINCT year) + MAX(CASE WHEN year IS NULL THEN 1 ELSE 0 END),
       {_EXACT.format('total_profit')} FROM agg
  UNION ALL SELECT 'profit_by_year_category',
       (SELECT COUNT(*) FROM (SELECT DISTINCT year, category FROM agg)), {_EXACT.format('total_profit')} FROM agg
  UNION ALL SELECT 'profit_by_customer',
       (SELECT COUNT(*) FROM (SELECT DISTINCT customer_name FROM agg)), {_EXACT.format('total_profit')} FROM agg
  UNION ALL SELECT 'profit_by_year_customer',
       (SELECT COUNT(*) FROM (SELECT DISTINCT year, customer_name FROM agg)), {_EXACT.format('total_profit')} FROM agg
)
SELECT stage, rows, profit_total,
       coalesce(profit_total = (SELECT profit_total FROM stages WHERE stage = 'orders_raw'), false) AS balanced
FROM stages"""

_VALID = "({0} IS NOT NULL AND trim({0}, ' ') <> '')"


def _key_profile(source: str, column: str) -> str:
    valid = _VALID.format("k")
    return f"""
SELECT '{source}' AS source, '{column}' AS key_column, SUM(n) AS rows,
       COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys,
       COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND trim(k, ' ') = ''), 0) AS blank_keys,
       COALESCE(SUM(n) FILTER (WHERE {valid} AND k <> trim(k, ' ')), 0) AS padded_keys,
       COUNT(*) FILTER (WHERE {valid}) AS distinct_valid,
       COUNT(*) FILTER (WHERE {valid} AND n > 1) AS repeated_valid
FROM (SELECT {column} AS k, COUNT(*) AS n FROM {source} GROUP BY 1)"""


KEY_QUALITY_PROFILE = " UNION ALL ".join([
    _key_profile("product_rows", "product_id"),
    _key_profile("customer_rows", "customer_id"),
    _key_profile("order_rows", "customer_id"),
    _key_profile("order_rows", "product_id"),
])

ORPHAN_ORDER_KEYS = "WITH " + ",".join([_PRODUCT_DIMENSION, _CUSTOMER_DIMENSION]) + f"""
SELECT 'customer' AS kind, customer_id AS key_value, COUNT(*) AS lines FROM order_rows
WHERE {_VALID.format('customer_id')} AND customer_id NOT IN (SELECT customer_id FROM cdim)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, COUNT(*) FROM order_rows
WHERE {_VALID.format('product_id')} AND product_id NOT IN (SELECT product_id FROM pdim)
GROUP BY product_id"""

DIMENSION_DUPLICATE_AUDIT = "WITH " + ",".join([_PRODUCT_DIMENSION, _CUSTOMER_DIMENSION]) + f""",
p AS (SELECT product_id, product_name, category, sub_category FROM product_rows
      WHERE {_VALID.format('product_id')}),
c AS (SELECT customer_id, customer_name, country FROM customer_rows
      WHERE {_VALID.format('customer_id')})
SELECT 'products' AS dimension, p.product_id AS key, COUNT(*) AS rows,
       COUNT(DISTINCT (p.product_name, p.category, p.sub_category)) AS variants,
       ANY_VALUE(d.product_name) AS survivor_name
FROM p JOIN pdim d USING (product_id) GROUP BY p.product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers', c.customer_id, COUNT(*),
       COUNT(DISTINCT (c.customer_name, c.country)), ANY_VALUE(d.customer_name)
FROM c JOIN cdim d USING (customer_id) GROUP BY c.customer_id HAVING COUNT(*) > 1"""

REPEATED_ORDER_LINES = """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
       quantity, price, discount, profit, COUNT(*) AS copies
FROM order_rows GROUP BY ALL HAVING COUNT(*) > 1"""

_DMY_OK = """(regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL)"""

ORDER_DATE_FORMAT_PROFILE = """
SELECT format, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders FROM (
  SELECT order_id, CASE
    WHEN order_date IS NULL THEN 'null'
    WHEN trim(order_date, ' ') = '' THEN 'empty'
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         AND try_strptime(order_date, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
    WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ')
         AND try_strptime(split_part(order_date, ' ', 1), '%d/%m/%Y') IS NOT NULL THEN 'dmy_time'
    WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
         AND try_strptime(order_date, '%d/%m/%y') IS NOT NULL THEN 'dmy_short'
    WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL THEN 'iso'
    ELSE 'other' END AS format
  FROM order_rows
) GROUP BY format"""

PROFIT_BY_SHIP_MODE = f"""
SELECT {_YEAR} AS year, ship_mode, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE {_ROUNDED_PROFIT} < 0) AS loss_lines,
       CAST(SUM(CAST({_ROUNDED_PROFIT} AS DECIMAL(38, 2))) AS DOUBLE) AS profit
FROM order_rows GROUP BY 1, 2"""

# Declared product header, lower-cased, for a case-insensitive comparison.
_PRODUCT_HEADER = "product id,category,sub-category,product name,state,price per product"

PRODUCT_HEADER_DRIFT = f"""
WITH first_delivery AS (
  SELECT file_name, arg_min(body, (landed_at, body)) AS body FROM product_files GROUP BY file_name
), headers AS (
  SELECT file_name,
         regexp_replace(regexp_replace(split_part(body, chr(10), 1), '^' || chr(65279), ''), chr(13) || '$', '')
           AS header
  FROM first_delivery
)
SELECT file_name, header, lower(header) = '{_PRODUCT_HEADER}' AS names_match FROM headers"""
