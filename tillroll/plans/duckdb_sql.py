"""DuckDB SQL stating what the queries return, used to test them.

Each constant is one complete query over the source tables registered as views under
their names (``raw_invoices``, ``country``, ``load_history``). The staging, dimension and
fact steps are shared common table expressions; surrogate keys use the same length-prefixed
MD5 encoding as the library, so keys agree value for value.
"""

# Shared steps: date parsing, staging, sale lines, dimensions and the fact.
_STAR = r"""
d0 AS (
  SELECT *, trim(InvoiceDate, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS _d FROM raw_invoices
), d1 AS (
  SELECT *,
    CASE WHEN regexp_full_match(_d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}') THEN 1
         WHEN regexp_full_match(_d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN 2
         WHEN regexp_full_match(_d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN 3 END AS _form,
    string_split_regex(_d, '[/ :-]') AS _p
  FROM d0
), d2 AS (
  SELECT *,
    CASE _form WHEN 1 THEN CASE WHEN TRY_CAST(_p[3] AS INT) < 70 THEN 2000 + TRY_CAST(_p[3] AS INT)
                                ELSE 1900 + TRY_CAST(_p[3] AS INT) END
               WHEN 2 THEN TRY_CAST(_p[3] AS INT) WHEN 3 THEN TRY_CAST(_p[1] AS INT) END AS _y,
    CASE WHEN _form = 3 THEN TRY_CAST(_p[2] AS INT) ELSE TRY_CAST(_p[1] AS INT) END AS _mo,
    CASE WHEN _form = 3 THEN TRY_CAST(_p[3] AS INT) ELSE TRY_CAST(_p[2] AS INT) END AS _dd,
    TRY_CAST(_p[4] AS INT) AS _h, TRY_CAST(_p[5] AS INT) AS _mi,
    CASE WHEN _form = 3 THEN TRY_CAST(_p[6] AS INT) ELSE 0 END AS _s
  FROM d1
), stage_invoices AS (
  SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
    CAST(Quantity AS BIGINT) AS quantity,
    CASE WHEN _form IS NOT NULL AND _h BETWEEN 0 AND 23 AND _mi BETWEEN 0 AND 59 AND _s BETWEEN 0 AND 59
      THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', _y, _mo, _dd, _h, _mi, _s), '%Y-%m-%d %H:%M:%S')
    END AS invoice_datetime,
    CAST(UnitPrice AS DOUBLE) AS unit_price, TRY_CAST(round(CustomerID) AS BIGINT) AS customer_id, Country AS country,
    InvoiceDate AS _raw_date, _form
  FROM d2
), stage_country AS (
  SELECT CAST(id AS BIGINT) AS country_id, iso, name AS country_name, nicename AS country_nicename, iso3,
    CAST(numcode AS BIGINT) AS numcode, CAST(phonecode AS BIGINT) AS phonecode
  FROM country
), invoice_lines AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country,
    quantity * unit_price AS line_total
  FROM stage_invoices
  WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL
), dim_customer AS (
  SELECT md5(concat_ws('|',
           coalesce(CAST(length(CAST(m.customer_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(m.customer_id AS VARCHAR), '~'),
           coalesce(CAST(length(m.country) AS VARCHAR) || ':' || m.country, '~'))) AS customer_key,
         m.customer_id, m.country, c.iso
  FROM (SELECT DISTINCT customer_id, country FROM invoice_lines WHERE customer_id IS NOT NULL) m
  LEFT JOIN stage_country c ON upper(m.country) = upper(c.country_name)
  UNION ALL
  SELECT '-1', CAST(NULL AS BIGINT), 'UNKNOWN', CAST(NULL AS VARCHAR)
), dim_product AS (
  SELECT md5(concat_ws('|',
           coalesce(CAST(length(stock_code) AS VARCHAR) || ':' || stock_code, '~'),
           coalesce(CAST(length(description) AS VARCHAR) || ':' || description, '~'),
           coalesce(CAST(length(CAST(price AS VARCHAR)) AS VARCHAR) || ':' || CAST(price AS VARCHAR), '~'))) AS product_key,
         stock_code, description, price
  FROM (SELECT DISTINCT stock_code, description, unit_price AS price FROM invoice_lines
        WHERE stock_code IS NOT NULL AND unit_price > 0)
), dim_datetime AS (
  SELECT invoice_datetime AS datetime_id, invoice_datetime AS datetime,
    CAST(year(invoice_datetime) AS BIGINT) AS year, CAST(month(invoice_datetime) AS BIGINT) AS month,
    CAST(day(invoice_datetime) AS BIGINT) AS day, CAST(hour(invoice_datetime) AS BIGINT) AS hour,
    CAST(minute(invoice_datetime) AS BIGINT) AS minute, CAST(dayofweek(invoice_datetime) AS BIGINT) AS weekday
  FROM (SELECT DISTINCT invoice_datetime FROM stage_invoices WHERE invoice_datetime IS NOT NULL)
), fct_invoices AS (
  SELECT l.invoice_no, d.datetime_id, p.product_key, coalesce(c.customer_key, '-1') AS customer_key,
    l.quantity, l.line_total AS total
  FROM invoice_lines l
  JOIN dim_datetime d ON l.invoice_datetime = d.datetime_id
  JOIN dim_product p ON l.stock_code = p.stock_code AND l.description = p.description AND l.unit_price = p.price
  LEFT JOIN dim_customer c ON l.customer_id = c.customer_id AND l.country = c.country
), report_customer_invoices AS (
  SELECT c.country, c.iso, CAST(count(f.invoice_no) AS BIGINT) AS total_invoices,
    CAST(sum(CAST(round(f.total, 6) AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
  FROM fct_invoices f JOIN dim_customer c ON f.customer_key = c.customer_key
  GROUP BY c.country, c.iso
), report_product_invoices AS (
  SELECT p.product_key, p.stock_code, p.description, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold
  FROM fct_invoices f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY p.product_key, p.stock_code, p.description
), report_year_invoices AS (
  SELECT d.year, d.month, CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS num_invoices,
    CAST(sum(CAST(round(f.total, 6) AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
  FROM fct_invoices f JOIN dim_datetime d ON f.datetime_id = d.datetime_id
  GROUP BY d.year, d.month
)
"""


def _with(select: str) -> str:
    return "WITH " + _STAR.strip() + "\n" + select.strip() + "\n"


STAGE_INVOICES_SQL = _with(
    "SELECT invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country "
    "FROM stage_invoices"
)
STAGE_COUNTRY_SQL = _with("SELECT * FROM stage_country")
INVOICE_LINES_SQL = _with("SELECT * FROM invoice_lines")
DIM_CUSTOMER_SQL = _with("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")
DIM_DATETIME_SQL = _with("SELECT * FROM dim_datetime")
FCT_INVOICES_SQL = _with("SELECT * FROM fct_invoices")
REPORT_CUSTOMER_INVOICES_SQL = _with(
    "SELECT * FROM report_customer_invoices ORDER BY total_revenue DESC, country, iso"
)
REPORT_PRODUCT_INVOICES_SQL = _with(
    "SELECT * FROM report_product_invoices ORDER BY total_quantity_sold DESC, stock_code, description, product_key"
)
REPORT_YEAR_INVOICES_SQL = _with("SELECT * FROM report_year_invoices ORDER BY year, month")

REVENUE_BY_COUNTRY_MONTH_SQL = _with(
    """
SELECT c.country, c.iso, d.year, d.month, CAST(count(f.invoice_no) AS BIGINT) AS lines,
  CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS invoices,
  CAST(sum(CAST(round(f.total, 6) AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM fct_invoices f
JOIN dim_customer c ON f.customer_key = c.customer_key
JOIN dim_datetime d ON f.datetime_id = d.datetime_id
GROUP BY c.country, c.iso, d.year, d.month
"""
)

UNPARSED_INVOICE_DATES_SQL = _with(
    """
SELECT _raw_date AS invoice_date, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL) AS BIGINT) AS valid_lines
FROM stage_invoices WHERE invoice_datetime IS NULL
GROUP BY _raw_date
"""
)

INVOICE_DATE_FORMATS_SQL = _with(
    r"""
SELECT CASE WHEN _raw_date IS NULL THEN 'null' WHEN _form = 1 THEN 'M/D/YY H:MM'
            WHEN _form = 2 THEN 'M/D/YYYY H:MM' WHEN _form = 3 THEN 'YYYY-MM-DD H:MM:SS' ELSE 'none' END AS form,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(invoice_datetime) AS BIGINT) AS parsed,
  CAST(count(*) FILTER (WHERE trim(_raw_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> _raw_date) AS BIGINT) AS padded
FROM stage_invoices GROUP BY 1
"""
)

CUSTOMERS_WITH_MANY_COUNTRIES_SQL = _with(
    """
SELECT customer_id,
  CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS spellings,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_country_lines
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) >= 2
"""
)

MULTI_VERSION_PRODUCTS_SQL = _with(
    """
SELECT stock_code, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS descriptions,
  min(price) AS min_price, max(price) AS max_price
FROM dim_product GROUP BY stock_code HAVING count(*) >= 2
"""
)

UNMATCHED_COUNTRIES_SQL = _with(
    """
SELECT m.country, CAST(count(DISTINCT m.customer_id) AS BIGINT) AS customers,
  CAST(count(l.customer_id) AS BIGINT) AS lines,
  CAST(coalesce(sum(CAST(round(l.line_total, 6) AS DECIMAL(38,6))), 0) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT customer_id, country FROM dim_customer WHERE customer_key <> '-1' AND iso IS NULL) m
LEFT JOIN invoice_lines l ON l.customer_id = m.customer_id AND l.country IS NOT DISTINCT FROM m.country
GROUP BY m.country
"""
)

FACT_DROP_AUDIT_SQL = _with(
    """
SELECT CASE WHEN invoice_datetime IS NULL THEN 'no_date' ELSE 'no_description' END AS reason,
  CAST(year(invoice_datetime) AS BIGINT) AS year, CAST(month(invoice_datetime) AS BIGINT) AS month,
  CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
  CAST(sum(CAST(round(line_total, 6) AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM invoice_lines WHERE invoice_datetime IS NULL OR description IS NULL
GROUP BY 1, 2, 3
"""
)

FACT_ORPHAN_KEYS_SQL = _with(
    """
SELECT 'customer_key' AS key_column, f.customer_key AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM fct_invoices f WHERE f.customer_key IS NOT NULL
  AND f.customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product_key', f.product_key, CAST(count(*) AS BIGINT)
FROM fct_invoices f WHERE f.product_key IS NOT NULL
  AND f.product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'datetime_id', CAST(f.datetime_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM fct_invoices f WHERE f.datetime_id IS NOT NULL
  AND f.datetime_id NOT IN (SELECT datetime_id FROM dim_datetime WHERE datetime_id IS NOT NULL)
GROUP BY 2
"""
)

REVENUE_RECONCILIATION_SQL = _with(
    """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM stage_invoices) AS staged_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines) AS valid_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines WHERE invoice_datetime IS NULL) AS no_date_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines WHERE invoice_datetime IS NOT NULL AND description IS NULL)
    AS no_description_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM fct_invoices) AS fact_rows,
  (SELECT CAST(sum(CAST(round(total, 6) AS DECIMAL(38,6))) AS DOUBLE) FROM fct_invoices) AS fact_revenue,
  (SELECT CAST(sum(CAST(round(total_revenue, 6) AS DECIMAL(38,6))) AS DOUBLE) FROM report_customer_invoices)
    AS country_revenue,
  (SELECT CAST(sum(CAST(round(total_revenue, 6) AS DECIMAL(38,6))) AS DOUBLE) FROM report_year_invoices)
    AS month_revenue
"""
)

REPEATED_RAW_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  CAST(count(*) AS BIGINT) AS copies
FROM raw_invoices
GROUP BY ALL
HAVING count(*) >= 2
"""

COUNTRY_NAME_CASE_CLASHES_SQL = """
SELECT upper(name) AS folded_name, CAST(count(*) AS BIGINT) AS rows, list_sort(list(CAST(id AS BIGINT))) AS ids
FROM country GROUP BY 1 HAVING count(*) >= 2
"""

LOAD_STATUS_SUMMARY_SQL = """
SELECT table_name, status, CAST(count(*) AS BIGINT) AS loads, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
  CAST(sum(row_count) AS BIGINT) AS rows_loaded, CAST(sum(row_parsed) AS BIGINT) AS rows_parsed,
  max(last_load_time) AS last_load_time
FROM (SELECT DISTINCT * FROM load_history)
GROUP BY table_name, status
"""

RAW_NULL_PROFILE_SQL = r"""
WITH t AS (SELECT * FROM raw_invoices)
SELECT 'InvoiceNo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(InvoiceNo) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE regexp_full_match(InvoiceNo, '\s*')) AS BIGINT) AS blanks,
  CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS distinct_values FROM t
UNION ALL SELECT 'StockCode', count(*), count(*) - count(StockCode),
  count(*) FILTER (WHERE regexp_full_match(StockCode, '\s*')), count(DISTINCT StockCode) FROM t
UNION ALL SELECT 'Description', count(*), count(*) - count(Description),
  count(*) FILTER (WHERE regexp_full_match(Description, '\s*')), count(DISTINCT Description) FROM t
UNION ALL SELECT 'Quantity', count(*), count(*) - count(Quantity), 0, count(DISTINCT Quantity) FROM t
UNION ALL SELECT 'InvoiceDate', count(*), count(*) - count(InvoiceDate),
  count(*) FILTER (WHERE regexp_full_match(InvoiceDate, '\s*')), count(DISTINCT InvoiceDate) FROM t
UNION ALL SELECT 'UnitPrice', count(*), count(*) - count(UnitPrice), 0, count(DISTINCT UnitPrice) FROM t
UNION ALL SELECT 'CustomerID', count(*), count(*) - count(CustomerID), 0, count(DISTINCT CustomerID) FROM t
UNION ALL SELECT 'Country', count(*), count(*) - count(Country),
  count(*) FILTER (WHERE regexp_full_match(Country, '\s*')), count(DISTINCT Country) FROM t
"""

# Pairs of products on at least one percent of all invoices.
PRODUCTS_BOUGHT_TOGETHER_SQL = _with(
    """
, b AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE invoice_no IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM b),
h AS (SELECT stock_code, count(*) AS held FROM b GROUP BY stock_code),
p AS (
  SELECT x.stock_code AS a, y.stock_code AS b, count(*) AS both_held
  FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY ALL
)
SELECT p.a AS stock_code_a, p.b AS stock_code_b, CAST(both_held AS BIGINT) AS invoices, both_held / n.n AS support,
  both_held / ha.held AS confidence_a_to_b, both_held / hb.held AS confidence_b_to_a,
  (both_held / n.n) / ((ha.held / n.n) * (hb.held / n.n)) AS lift
FROM p, n, h ha, h hb
WHERE ha.stock_code = p.a AND hb.stock_code = p.b AND 100 * both_held >= n.n
"""
)

# Prices more than half off the previous one, quantities over 50 times the usual one.
SUSPICIOUS_SALE_LINES_SQL = _with(
    """
, s AS (
  SELECT invoice_no, stock_code, invoice_datetime, quantity, unit_price,
    max({'t': invoice_datetime, 'p': unit_price}) OVER (
      PARTITION BY stock_code ORDER BY invoice_datetime
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING).p AS previous_price
  FROM invoice_lines WHERE invoice_datetime IS NOT NULL AND description IS NOT NULL
), u AS (SELECT stock_code, quantile_disc(quantity, 0.5) AS usual_quantity FROM s GROUP BY stock_code),
f AS (
  SELECT s.*, usual_quantity,
    coalesce(100 * abs(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(25,10)) - CAST(CAST(previous_price AS VARCHAR) AS DECIMAL(25,10)))
      > 50 * CAST(CAST(previous_price AS VARCHAR) AS DECIMAL(25,10)), false) AS price_suspect,
    quantity > 50 * usual_quantity AS quantity_suspect
  FROM s JOIN u USING (stock_code)
)
SELECT * FROM f WHERE price_suspect OR quantity_suspect
"""
)

REVENUE_CHANGE_BY_CAUSE_SQL = _with(
    """
    , sold AS (
      SELECT stock_code, CAST(year(invoice_datetime) AS BIGINT) AS year, CAST(month(invoice_datetime) AS BIGINT) AS month,
        sum(quantity) AS units, sum(CAST(round(line_total, 6) AS DECIMAL(38, 6))) AS revenue
      FROM invoice_lines WHERE invoice_datetime IS NOT NULL AND description IS NOT NULL GROUP BY ALL
    ), pairs AS (
      SELECT coalesce(n.year, b.year + 1) AS year, coalesce(n.month, b.month) AS month, n.revenue, b.revenue AS before,
        n.revenue - b.revenue / b.units * n.units AS price, (n.units - b.units) * (b.revenue / b.units) AS volume
      FROM sold n FULL JOIN sold b ON n.stock_code = b.stock_code AND n.year = b.year + 1 AND n.month = b.month
    )
    SELECT year, month, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(sum(before) AS DOUBLE) AS revenue_year_before,
      coalesce(round(sum(price), 6), 0) AS price_effect, coalesce(round(sum(volume), 6), 0) AS volume_effect,
      coalesce(CAST(sum(revenue) FILTER (before IS NULL) AS DOUBLE), 0) AS new_products,
      coalesce(CAST(-sum(before) FILTER (revenue IS NULL) AS DOUBLE), 0) AS dropped_products
    FROM pairs GROUP BY year, month HAVING count(revenue) > 0 AND count(before) > 0
    """
)
SALES_CUBE_SQL = _with(
    """
SELECT c.country, d.year, d.month, p.stock_code, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS num_invoices, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(CAST(round(f.total, 6) AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM fct_invoices f
JOIN (SELECT DISTINCT customer_key, country FROM dim_customer) c ON f.customer_key = c.customer_key
JOIN dim_datetime d ON f.datetime_id = d.datetime_id JOIN dim_product p ON f.product_key = p.product_key
GROUP BY CUBE (c.country, (d.year, d.month), p.stock_code)
"""
)

ALL: dict[str, str] = {
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "suspicious_sale_lines": SUSPICIOUS_SALE_LINES_SQL,
    "revenue_change_by_cause": REVENUE_CHANGE_BY_CAUSE_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "stage_invoices": STAGE_INVOICES_SQL,
    "stage_country": STAGE_COUNTRY_SQL,
    "invoice_lines": INVOICE_LINES_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_datetime": DIM_DATETIME_SQL,
    "fct_invoices": FCT_INVOICES_SQL,
    "report_customer_invoices": REPORT_CUSTOMER_INVOICES_SQL,
    "report_product_invoices": REPORT_PRODUCT_INVOICES_SQL,
    "report_year_invoices": REPORT_YEAR_INVOICES_SQL,
    "revenue_by_country_month": REVENUE_BY_COUNTRY_MONTH_SQL,
    "unparsed_invoice_dates": UNPARSED_INVOICE_DATES_SQL,
    "invoice_date_formats": INVOICE_DATE_FORMATS_SQL,
    "customers_with_many_countries": CUSTOMERS_WITH_MANY_COUNTRIES_SQL,
    "multi_version_products": MULTI_VERSION_PRODUCTS_SQL,
    "unmatched_countries": UNMATCHED_COUNTRIES_SQL,
    "fact_drop_audit": FACT_DROP_AUDIT_SQL,
    "fact_orphan_keys": FACT_ORPHAN_KEYS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "repeated_raw_lines": REPEATED_RAW_LINES_SQL,
    "country_name_case_clashes": COUNTRY_NAME_CASE_CLASHES_SQL,
    "raw_null_profile": RAW_NULL_PROFILE_SQL,
    "stream_revenue_by_month": REPORT_YEAR_INVOICES_SQL,
}
