"""Reference SQL (DuckDB) for the final state of the streaming jobs: the
same answer computed over the whole table at once."""

from adoptlens.plans.sql_common import CHANNEL, VALID, month_of

STREAM_LAST_PURCHASE_SQL = f"""
SELECT customer_id,
       max({{'t': issued_at, 'n': invoice_no}}).t AS any_last_issued_at,
       max({{'t': issued_at, 'n': invoice_no}}).n AS any_last_invoice,
       max({{'t': issued_at, 'n': invoice_no}}) FILTER (WHERE {CHANNEL}).t AS channel_last_issued_at,
       max({{'t': issued_at, 'n': invoice_no}}) FILTER (WHERE {CHANNEL}).n AS channel_last_invoice
FROM movements WHERE {VALID} GROUP BY customer_id"""

STREAM_MONTHLY_CHANNEL_TREND_SQL = f"""
WITH s AS (
  SELECT DISTINCT m.* FROM movements m
  WHERE {VALID} AND m.customer_id IN (SELECT customer_id FROM customers))
SELECT {month_of('CAST(issued_at AS DATE)')} AS month,
       sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))) AS revenue,
       coalesce(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))) FILTER (WHERE {CHANNEL}), 0)
         AS channel_revenue,
       count(DISTINCT customer_id) FILTER (WHERE {CHANNEL}) AS channel_buyers
FROM s GROUP BY 1"""
