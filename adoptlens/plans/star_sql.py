"""Reference SQL (DuckDB) for the star-schema tables."""

from adoptlens.plans.sql_common import (BRIDGE, DIM_CUSTOMER, DIM_SELLER, FACT_SALES,
                                        LAST_PURCHASE, PURCHASE_STATUS, VALID, YEAR_BEFORE_ANCHOR,
                                        ANCHOR_DAY, cycle_label, cycle_year, with_)

VALID_SALES_SQL = f"SELECT DISTINCT * FROM movements WHERE {VALID}"

FACT_SALES_SQL = with_(FACT_SALES) + "SELECT * FROM fact_sales"

DIM_CUSTOMER_SQL = with_(DIM_CUSTOMER) + "SELECT * FROM dim_customer"

DIM_SELLER_SQL = with_(DIM_SELLER) + "SELECT * FROM dim_seller"

BRIDGE_CUSTOMER_BRANCH_SQL = with_(BRIDGE) + "SELECT * FROM bridge"

LAST_PURCHASE_SQL = with_(LAST_PURCHASE) + "SELECT * FROM last_purchase"

DIM_BRANCH_SQL = """
SELECT CAST(branch_id AS INTEGER) AS branch_id,
       CASE branch_id WHEN 1 THEN 'Head office' WHEN 2 THEN 'Branch' ELSE 'No linked branch' END AS branch,
       CASE branch_id WHEN 1 THEN 'MG' WHEN 2 THEN 'GO' END AS state
FROM (SELECT 1 AS branch_id UNION SELECT 2 UNION SELECT branch_id FROM seller_links
      UNION SELECT branch_id FROM movements) b
WHERE branch_id IS NOT NULL"""

DIM_CALENDAR_SQL = with_(FACT_SALES, """b AS (SELECT min(issued_on) AS lo, max(issued_on) AS hi FROM fact_sales)""",
                         """days AS (
  SELECT CAST(d AS DATE) AS date FROM b,
  generate_series(CAST(make_date(year(b.lo), 1, 1) AS TIMESTAMP),
                  CAST(make_date(year(b.hi), 12, 31) AS TIMESTAMP), INTERVAL 1 DAY) g(d))""") + f"""
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {cycle_year('date')} AS cycle_start_year, {cycle_label('date')} AS cycle_label,
       CAST((month(date) + 5) % 12 + 1 AS INTEGER) AS cycle_month_no,
       strftime(date, '%B') AS cycle_month_name,
       CASE WHEN date BETWEEN b.lo AND b.hi THEN 1 ELSE 0 END AS in_data_range,
       CASE WHEN date > CAST(b.hi - INTERVAL 12 MONTH AS DATE) AND date <= b.hi THEN 1 ELSE 0 END
         AS in_last_12_months
FROM days, b"""

PURCHASE_STATUS_SQL = with_(FACT_SALES, LAST_PURCHASE, PURCHASE_STATUS) + "SELECT * FROM purchase_status"

LAPSED_CHANNEL_BUYERS_SQL = with_(FACT_SALES, LAST_PURCHASE) + f"""
SELECT lp.customer_id, lp.tax_id, c.legal_name, lp.channel_last_date, lp.channel_last_invoice,
       lp.any_last_date,
       CASE WHEN lp.any_last_date > {YEAR_BEFORE_ANCHOR} THEN 1 ELSE 0 END AS still_buying
FROM last_purchase lp LEFT JOIN customers c ON c.customer_id = lp.customer_id
WHERE lp.channel_bought = 1 AND lp.channel_last_date <= {YEAR_BEFORE_ANCHOR}"""

REACTIVATION_LIST_SQL = with_(FACT_SALES, LAST_PURCHASE, PURCHASE_STATUS, DIM_CUSTOMER, BRIDGE) + f"""
SELECT ps.customer_id, lp.tax_id, dc.legal_name, dc.status, lp.any_last_date, lp.any_last_invoice,
       lp.any_last_branch_id, lp.channel_bought,
       CAST({ANCHOR_DAY} - lp.any_last_date AS INTEGER) AS days_since, l.seller_id
FROM purchase_status ps
JOIN last_purchase lp ON lp.customer_id = ps.customer_id
JOIN dim_customer dc ON dc.customer_id = ps.customer_id
LEFT JOIN links l ON l.customer_id = ps.customer_id AND l.branch_id = lp.any_last_branch_id
WHERE ps.purchase_status = 'Lapsed'"""

BUILD_STAR_SCHEMA_SQL = with_(FACT_SALES, DIM_CUSTOMER, DIM_SELLER, BRIDGE, LAST_PURCHASE) + f"""
SELECT 'dim_customer' AS table_name, count(*) AS rows FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_branch', count(*) FROM ({DIM_BRANCH_SQL}) b
UNION ALL SELECT 'bridge_customer_branch', count(*) FROM bridge
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'last_purchase', count(*) FROM last_purchase
UNION ALL SELECT 'dim_calendar',
  CAST(make_date(year(max(issued_on)), 12, 31) - make_date(year(min(issued_on)), 1, 1) + 1 AS BIGINT)
  FROM fact_sales"""

CUSTOMERS_BY_BRANCH_SQL = with_(BRIDGE) + """
SELECT branch, 0 AS is_total, count(DISTINCT customer_id) AS customers FROM bridge GROUP BY branch
UNION ALL SELECT NULL, 1, count(DISTINCT customer_id) FROM bridge"""


OVERDUE_CUSTOMERS_SQL = with_(FACT_SALES, LAST_PURCHASE, BRIDGE) + f""",
days AS (SELECT DISTINCT customer_id, CAST(issued_at AS DATE) AS day FROM movements WHERE {VALID}),
gaps AS (SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days),
rhythm AS (SELECT customer_id, max(day) AS last_on, CAST({ANCHOR_DAY} - max(day) AS INTEGER) AS since, median(gap) AS usual
           FROM gaps GROUP BY customer_id),
active AS (SELECT customer_id, coalesce(sum(amount) FILTER (issued_on > {YEAR_BEFORE_ANCHOR}), 0) AS revenue
           FROM fact_sales GROUP BY customer_id)
SELECT r.customer_id, last_on, since, usual, revenue, l.seller_id
FROM rhythm r JOIN active USING (customer_id) JOIN last_purchase p USING (customer_id)
LEFT JOIN links l ON l.customer_id = r.customer_id AND l.branch_id = p.any_last_branch_id
WHERE since > 3 * usual"""
