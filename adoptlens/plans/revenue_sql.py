"""Reference SQL (DuckDB) for the channel revenue reports."""

from adoptlens.plans.sql_common import (CHANNEL, DIM_CUSTOMER, FACT_SALES, PERIOD, VALID, cycle_label, cycle_year,
                                        month_of, pct, ratio, with_)

_CH_REV = "coalesce(sum(CASE WHEN is_channel = 1 THEN amount END), 0)"
_CH_BUYERS = "count(DISTINCT CASE WHEN is_channel = 1 THEN customer_id END)"

CHANNEL_BY_PERIOD_SQL = with_(FACT_SALES) + f"""
SELECT period, invoices, revenue, channel_revenue,
       {pct('channel_revenue', 'revenue')} AS channel_share_pct, channel_buyers
FROM (SELECT {PERIOD} AS period, count(*) AS invoices, sum(amount) AS revenue,
             {_CH_REV} AS channel_revenue, {_CH_BUYERS} AS channel_buyers
      FROM fact_sales GROUP BY 1) t"""

_BY_PERIOD_BODY = CHANNEL_BY_PERIOD_SQL[len(with_(FACT_SALES)):]

PERIOD_VARIATION_SQL = with_(FACT_SALES, f"byp AS ({_BY_PERIOD_BODY})", """m AS (
  SELECT measure, max(CASE WHEN period = 'Prior' THEN v END) AS prior,
         max(CASE WHEN period = 'Current' THEN v END) AS current
  FROM (SELECT period, 'invoices' AS measure, CAST(invoices AS DECIMAL(38,2)) AS v FROM byp
        UNION ALL SELECT period, 'revenue', CAST(revenue AS DECIMAL(38,2)) FROM byp
        UNION ALL SELECT period, 'channel_revenue', CAST(channel_revenue AS DECIMAL(38,2)) FROM byp
        UNION ALL SELECT period, 'channel_share_pct', CAST(channel_share_pct AS DECIMAL(38,2)) FROM byp
        UNION ALL SELECT period, 'channel_buyers', CAST(channel_buyers AS DECIMAL(38,2)) FROM byp) u
  GROUP BY measure),
names AS (SELECT * FROM (VALUES ('invoices'), ('revenue'), ('channel_revenue'),
                                ('channel_share_pct'), ('channel_buyers')) v(measure))""") + f"""
SELECT n.measure, m.prior, m.current,
       CASE WHEN n.measure IN ('channel_share_pct', 'channel_buyers')
            THEN CAST(m.current - m.prior AS DECIMAL(38,2))
            ELSE {pct('m.current - m.prior', 'm.prior', out='DECIMAL(38,2)', zero=False)} END AS change
FROM names n LEFT JOIN m ON m.measure = n.measure"""

CHANNEL_SHARE_SQL = with_(FACT_SALES, f"""s AS (
  SELECT {cycle_year('issued_on')} AS cycle_start_year, branch_id, sum(amount) AS revenue,
         {_CH_REV} AS channel_revenue
  FROM fact_sales GROUP BY 1, 2)""") + f"""
SELECT y.cycle_start_year, b.branch_id,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(s.channel_revenue, 0) AS DECIMAL(38,2)) AS channel_revenue,
       {pct('coalesce(s.channel_revenue, 0)', 'coalesce(s.revenue, 0)')} AS channel_share_pct
FROM (SELECT DISTINCT {cycle_year('issued_on')} AS cycle_start_year FROM fact_sales) y
CROSS JOIN (VALUES (1), (2)) b(branch_id)
LEFT JOIN s ON s.cycle_start_year = y.cycle_start_year AND s.branch_id = b.branch_id"""

AVERAGE_TICKET_SQL = with_(FACT_SALES) + f"""
SELECT cycle_label, invoices, {ratio('rev', 'invoices')} AS avg_ticket, channel_invoices,
       {ratio('crev', 'channel_invoices')} AS channel_avg_ticket
FROM (SELECT {cycle_label('issued_on')} AS cycle_label, count(*) AS invoices, sum(amount) AS rev,
             count(*) FILTER (WHERE is_channel = 1) AS channel_invoices,
             coalesce(sum(amount) FILTER (WHERE is_channel = 1), 0) AS crev
      FROM fact_sales GROUP BY 1) t"""

REVENUE_PER_BUYER_SQL = with_(FACT_SALES) + f"""
SELECT period, channel_revenue, channel_buyers,
       {ratio('channel_revenue', 'channel_buyers')} AS revenue_per_buyer
FROM (SELECT {PERIOD} AS period, {_CH_REV} AS channel_revenue, {_CH_BUYERS} AS channel_buyers
      FROM fact_sales GROUP BY 1) t"""

CHANNEL_SALES_BY_SQL = with_(FACT_SALES) + f"""
SELECT f.customer_id, c.legal_name, f.channel_revenue, f.channel_invoices,
       {ratio('f.channel_revenue', 'f.channel_invoices')} AS channel_ticket
FROM (SELECT customer_id, sum(amount) AS channel_revenue, count(*) AS channel_invoices
      FROM fact_sales WHERE is_channel = 1 GROUP BY 1) f
LEFT JOIN customers c ON c.customer_id = f.customer_id"""

CHANNEL_SALES_BY_SELLER_SQL = with_(FACT_SALES) + f"""
SELECT f.seller_id, s.seller_name,
       CASE WHEN s.seller_id IS NULL THEN NULL ELSE coalesce(p.supervisor_name, 'No supervisor') END
         AS supervisor_name,
       f.channel_revenue, f.channel_invoices, f.channel_buyers,
       {ratio('f.channel_revenue', 'f.channel_invoices')} AS channel_ticket
FROM (SELECT seller_id, sum(amount) AS channel_revenue, count(*) AS channel_invoices,
             count(DISTINCT customer_id) AS channel_buyers
      FROM fact_sales WHERE is_channel = 1 GROUP BY 1) f
LEFT JOIN sellers s ON s.seller_id = f.seller_id
LEFT JOIN supervisors p ON p.supervisor_id = s.supervisor_id"""

MONTHLY_CHANNEL_TREND_SQL = with_(FACT_SALES) + f"""
SELECT {month_of('issued_on')} AS month, sum(amount) AS revenue, {_CH_REV} AS channel_revenue,
       {_CH_BUYERS} AS channel_buyers
FROM fact_sales GROUP BY 1"""

CHANNEL_BY_CYCLE_SQL = with_(FACT_SALES) + f"""
SELECT cycle_label, invoices, revenue, channel_revenue,
       {pct('channel_revenue', 'revenue')} AS channel_share_pct, channel_buyers,
       {ratio('channel_revenue', 'cinv')} AS channel_avg_ticket
FROM (SELECT {cycle_label('issued_on')} AS cycle_label, count(*) AS invoices,
             sum(amount) AS revenue, {_CH_REV} AS channel_revenue, {_CH_BUYERS} AS channel_buyers,
             count(*) FILTER (WHERE is_channel = 1) AS cinv
      FROM fact_sales GROUP BY 1) t"""

CUSTOMER_REVENUE_BY_CYCLE_SQL = with_(FACT_SALES) + f"""
SELECT customer_id, {cycle_year('issued_on')} AS cycle_start_year, count(*) AS invoices,
       sum(amount) AS revenue, {_CH_REV} AS channel_revenue
FROM fact_sales GROUP BY 1, 2"""

CHANNEL_SHARE_BY_STATE_CYCLE_SQL = with_(FACT_SALES) + f"""
SELECT state, cycle_label, revenue, channel_revenue,
       {pct('channel_revenue', 'revenue')} AS channel_share_pct, channel_buyers
FROM (SELECT c.state, {cycle_label('f.issued_on')} AS cycle_label, sum(f.amount) AS revenue,
             coalesce(sum(CASE WHEN f.is_channel = 1 THEN f.amount END), 0) AS channel_revenue,
             count(DISTINCT CASE WHEN f.is_channel = 1 THEN f.customer_id END) AS channel_buyers
      FROM fact_sales f JOIN customers c ON c.customer_id = f.customer_id
      GROUP BY 1, 2) t"""

CHANNEL_MIX_BY_LAYOUT_SQL = with_(FACT_SALES) + f"""
SELECT cycle_label, layout, invoices, revenue,
       {pct('revenue', 'sum(revenue) OVER (PARTITION BY cycle_label)')} AS share_pct
FROM (SELECT {cycle_label('issued_on')} AS cycle_label, layout, count(*) AS invoices,
             sum(amount) AS revenue
      FROM fact_sales GROUP BY 1, 2) t"""

TOP_CUSTOMERS_BY_REVENUE_SQL = with_(FACT_SALES) + f"""
SELECT CAST(rank AS INTEGER) AS rank, customer_id, legal_name, revenue, channel_revenue,
       {pct('channel_revenue', 'revenue')} AS channel_share_pct
FROM (SELECT row_number() OVER (ORDER BY f.revenue DESC, f.customer_id) AS rank, f.*, c.legal_name
      FROM (SELECT customer_id, sum(amount) AS revenue, {_CH_REV} AS channel_revenue
            FROM fact_sales GROUP BY 1) f
      LEFT JOIN customers c ON c.customer_id = f.customer_id) t
WHERE rank <= 100 ORDER BY rank"""

CHANNEL_BUYER_FLOW_SQL = with_(FACT_SALES, f"""per AS (
  SELECT customer_id,
         coalesce(sum(amount) FILTER (WHERE {PERIOD} = 'Prior'), 0) AS prior_rev,
         coalesce(sum(amount) FILTER (WHERE {PERIOD} = 'Current'), 0) AS cur_rev,
         count(*) FILTER (WHERE {PERIOD} = 'Prior') > 0 AS in_prior,
         count(*) FILTER (WHERE {PERIOD} = 'Current') > 0 AS in_cur
  FROM fact_sales WHERE is_channel = 1 GROUP BY 1)""", """g AS (
  SELECT CASE WHEN in_prior AND in_cur THEN 'retained' WHEN in_cur THEN 'new' ELSE 'lost' END AS flow,
         count(*) AS buyers, sum(prior_rev) AS p, sum(cur_rev) AS c
  FROM per GROUP BY 1)""") + """
SELECT f.flow, coalesce(g.buyers, 0) AS buyers,
       CAST(coalesce(g.p, 0) AS DECIMAL(38,2)) AS prior_channel_revenue,
       CAST(coalesce(g.c, 0) AS DECIMAL(38,2)) AS current_channel_revenue
FROM (VALUES ('retained'), ('new'), ('lost')) f(flow) LEFT JOIN g ON g.flow = f.flow"""

_MONTHS = f"""months AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min({month_of('issued_on')}) AS lo, max({month_of('issued_on')}) AS hi FROM fact_sales) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) g(m)),
monthly AS (
  SELECT m.month, {cycle_year('m.month')} AS cycle_start_year,
         CAST((month(m.month) + 5) % 12 + 1 AS INTEGER) AS cycle_month_no,
         CAST(coalesce(s.rev, 0) AS DECIMAL(38,2)) AS channel_revenue
  FROM months m
  LEFT JOIN (SELECT {month_of('issued_on')} AS month, sum(amount) AS rev FROM fact_sales
             WHERE is_channel = 1 GROUP BY 1) s ON s.month = m.month)"""

CYCLE_TO_DATE_SQL = with_(FACT_SALES, _MONTHS) + """
SELECT month, cycle_start_year, cycle_month_no, channel_revenue,
       CAST(sum(channel_revenue) OVER (PARTITION BY cycle_start_year ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ctd_channel_revenue
FROM monthly"""

SAME_PERIOD_PRIOR_CYCLE_SQL = with_(FACT_SALES, _MONTHS) + f"""
SELECT a.month, a.cycle_start_year, a.cycle_month_no, a.channel_revenue,
       b.channel_revenue AS prior_channel_revenue,
       {pct('a.channel_revenue - b.channel_revenue', 'b.channel_revenue', out='DECIMAL(38,2)', zero=False)}
         AS growth_pct
FROM monthly a LEFT JOIN monthly b
  ON b.cycle_start_year = a.cycle_start_year - 1 AND b.cycle_month_no = a.cycle_month_no"""

SUPERVISOR_CYCLE_GROWTH_SQL = with_(FACT_SALES, f"""g AS (
  SELECT s.supervisor_id, {cycle_year('f.issued_on')} AS cycle_start_year,
         CAST(coalesce(sum(CASE WHEN f.is_channel = 1 THEN f.amount END), 0) AS DECIMAL(38,2))
           AS channel_revenue
  FROM fact_sales f LEFT JOIN sellers s ON s.seller_id = f.seller_id GROUP BY 1, 2)""",
                                   f"cycles AS (SELECT DISTINCT {cycle_year('issued_on')} AS y FROM fact_sales)",
                                   """p AS (
  SELECT a.supervisor_id, a.cycle_start_year, a.channel_revenue,
         CASE WHEN b.channel_revenue IS NOT NULL THEN b.channel_revenue
              WHEN a.cycle_start_year - 1 IN (SELECT y FROM cycles) THEN CAST(0 AS DECIMAL(38,2))
         END AS prior_channel_revenue
  FROM g a LEFT JOIN g b ON b.supervisor_id IS NOT DISTINCT FROM a.supervisor_id
                        AND b.cycle_start_year = a.cycle_start_year - 1)""") + f"""
SELECT supervisor_id, cycle_start_year, channel_revenue, prior_channel_revenue,
       {pct('channel_revenue - prior_channel_revenue', 'prior_channel_revenue', out='DECIMAL(38,2)', zero=False)}
         AS growth_pct
FROM p"""

CHANNEL_SHARE_BY_GROUP_CYCLE_SQL = with_(FACT_SALES, DIM_CUSTOMER) + f"""
SELECT group_name, cycle_label, revenue, channel_revenue,
       {pct('channel_revenue', 'revenue')} AS channel_share_pct, channel_buyers
FROM (SELECT d.group_name, {cycle_label('f.issued_on')} AS cycle_label, sum(f.amount) AS revenue,
             coalesce(sum(CASE WHEN f.is_channel = 1 THEN f.amount END), 0) AS channel_revenue,
             count(DISTINCT CASE WHEN f.is_channel = 1 THEN f.customer_id END) AS channel_buyers
      FROM fact_sales f JOIN dim_customer d ON d.customer_id = f.customer_id
      GROUP BY 1, 2) t"""

FIRST_CHANNEL_PURCHASE_COHORTS_SQL = with_(FACT_SALES, f"""ch AS (
  SELECT customer_id, {month_of('issued_on')} AS month, amount FROM fact_sales WHERE is_channel = 1)""",
                                           f"""cohort AS (
  SELECT customer_id, CAST(date_trunc('month', min(issued_at)) AS DATE) AS cohort_month FROM movements
  WHERE {VALID} AND {CHANNEL} AND customer_id IN (SELECT customer_id FROM ch) GROUP BY 1)""") + """
SELECT c.cohort_month, ch.month,
       CAST(date_diff('month', c.cohort_month, ch.month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM cohort k WHERE k.cohort_month = c.cohort_month) AS cohort_customers,
       count(DISTINCT ch.customer_id) AS active_customers, sum(ch.amount) AS channel_revenue
FROM ch JOIN cohort c ON c.customer_id = ch.customer_id
GROUP BY 1, 2"""

SELLER_PORTFOLIO_CONCENTRATION_SQL = with_(FACT_SALES, """pc AS (
  SELECT seller_id, customer_id, sum(amount) AS rev FROM fact_sales GROUP BY 1, 2)""", """ps AS (
  SELECT seller_id, count(*) AS customers, sum(rev) AS revenue, max(rev) AS top,
         sum(CAST(rev AS DOUBLE) ** 2) AS sq
  FROM pc GROUP BY 1)""") + f"""
SELECT ps.seller_id, s.seller_name, ps.customers, ps.revenue,
       {pct('ps.top', 'ps.revenue')} AS top_customer_share_pct,
       CAST(round(10000 * ps.sq / nullif(CAST(ps.revenue AS DOUBLE) ** 2, 0), 2) AS DECIMAL(38,2))
         AS concentration_index
FROM ps LEFT JOIN sellers s ON s.seller_id = ps.seller_id"""


# Each buyer's spans, and the same spans of all customers without a channel sale, summed directly.
CHANNEL_UPLIFT_SQL = f"""
WITH sales AS (
  SELECT DISTINCT m.*, CAST(issued_at AS DATE) AS day, {CHANNEL} AS through, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS cents
  FROM movements m WHERE {VALID} AND customer_id IN (SELECT customer_id FROM customers)),
first AS (
  SELECT customer_id, min(day) AS f, CAST(min(day) - INTERVAL 12 MONTH AS DATE) AS lo, CAST(min(day) + INTERVAL 12 MONTH AS DATE) AS hi
  FROM sales WHERE through GROUP BY customer_id),
own AS (
  SELECT f.customer_id, coalesce(sum(cents) FILTER (day >= lo AND day < f), 0) AS b, coalesce(sum(cents) FILTER (day >= f AND day < hi), 0) AS a,
         coalesce(sum(cents) FILTER (day >= f AND day < hi AND through), 0) AS ca
  FROM first f JOIN sales s USING (customer_id) GROUP BY f.customer_id),
others AS (SELECT day, sum(cents) AS cents FROM sales WHERE customer_id NOT IN (SELECT customer_id FROM first) GROUP BY day),
others_at AS (
  SELECT f, coalesce(sum(cents) FILTER (day >= lo AND day < f), 0) AS b, coalesce(sum(cents) FILTER (day >= f AND day < hi), 0) AS a
  FROM (SELECT DISTINCT f, lo, hi FROM first) LEFT JOIN others ON day >= lo AND day < hi GROUP BY f),
changes AS (
  SELECT f.customer_id, f.f, o.b, o.a, o.ca, {pct("o.a - o.b", "o.b", out="DECIMAL(38,2)", zero=False)} AS change_pct,
         {pct("t.a - t.b", "t.b", out="DECIMAL(38,2)", zero=False)} AS others_change_pct,
         CAST(f.lo >= (SELECT min(day) FROM sales) AND f.hi - 1 <= (SELECT max(day) FROM sales) AS INTEGER) AS is_complete
  FROM first f JOIN own o USING (customer_id) JOIN others_at t ON t.f = f.f)
SELECT customer_id, f, b, a, ca, change_pct, others_change_pct, change_pct - others_change_pct, is_complete FROM changes"""


# Exact counts, which the estimates must meet.
CHANNEL_BUYERS_12_MONTHS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT {month_of("issued_at")} AS month, branch_id, customer_id FROM movements
  WHERE {VALID} AND {CHANNEL} AND customer_id IN (SELECT customer_id FROM customers)),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM rows),
asked AS (SELECT month, branch_id, false AS whole FROM months, (SELECT DISTINCT branch_id FROM rows) UNION ALL SELECT month, NULL, true FROM months),
seen AS (
  SELECT a.month, a.branch_id, a.whole, r.customer_id, bool_or(r.month > a.month - INTERVAL 12 MONTH) AS now,
         bool_or(r.month <= a.month - INTERVAL 12 MONTH) AS earlier
  FROM asked a LEFT JOIN rows r ON (a.whole OR r.branch_id = a.branch_id) AND r.month <= a.month AND r.month > a.month - INTERVAL 24 MONTH
  GROUP BY ALL)
SELECT month, branch_id, CAST(count(customer_id) FILTER (now) AS DOUBLE), CAST(count(customer_id) FILTER (now AND earlier) AS DOUBLE)
FROM seen GROUP BY month, branch_id, whole"""

# Every invoice meets every month that it could have been reported in.
REVENUE_AS_REPORTED_SQL = f"""
WITH known AS (
  SELECT {month_of('issued_at')} AS month, cancelled_at, {CHANNEL} AS channel, CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT * FROM movements WHERE issued_at IS NOT NULL AND upper(trim(kind)) = 'V')
  WHERE customer_id IN (SELECT customer_id FROM customers)),
months AS (SELECT CAST(m AS DATE) AS month FROM (SELECT min(month) AS lo, max(month) AS hi FROM known),
           generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH) g(m)),
pairs AS (SELECT month, CAST(r AS DATE) AS reported_month FROM months,
          (SELECT greatest(max(issued_at), max(cancelled_at)) AS latest FROM movements),
          generate_series(CAST(month AS TIMESTAMP), latest, INTERVAL 1 MONTH) g(r)),
standing AS (
  SELECT p.month, reported_month, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue,
         CAST(coalesce(sum(amount) FILTER (channel), 0) AS DECIMAL(38,2)) AS channel_revenue
  FROM pairs p LEFT JOIN known k ON k.month = p.month AND (cancelled_at IS NULL OR cancelled_at >= reported_month + INTERVAL 1 MONTH)
  GROUP BY ALL)
SELECT s.month, s.reported_month, s.revenue, s.channel_revenue,
       {pct('f.revenue - s.revenue', 'f.revenue', scale=2, out='DECIMAL(38,2)', zero=False)} AS cancelled_pct
FROM standing s JOIN standing f ON f.month = s.month AND f.reported_month = s.month"""
