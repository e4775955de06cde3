"""Reference SQL (DuckDB) for the platform adoption reports."""

from adoptlens.plans.sql_common import (CHANNEL, PERIOD, PLATFORM_MODEL, STAGED_PLATFORM, VALID, pct, with_)

_OPP = with_(PLATFORM_MODEL)

REFRESH_OPPORTUNITIES_SQL = _OPP + "SELECT * FROM opportunities"

LOAD_PLATFORM_EXPORTS_SQL = with_(STAGED_PLATFORM) + """
SELECT raw_tax_id, tax_id, platform_name, platform_city, platform_state, on_platform, integrated,
       source_file
FROM staged"""

_COUNTS = """counts AS (
  SELECT count(*) AS platform_users,
         count(*) FILTER (WHERE match_count > 0) AS registered,
         count(*) FILTER (WHERE match_count > 0 AND integrated = 1) AS integrated,
         count(*) FILTER (WHERE match_count > 0 AND integrated = 1 AND channel_bought = 1) AS buying,
         count(*) FILTER (WHERE match_count > 0 AND blocked IS DISTINCT FROM 1) AS eligible,
         count(*) FILTER (WHERE match_count > 0 AND blocked IS DISTINCT FROM 1
                          AND integrated = 1) AS eligible_integrated,
         count(*) FILTER (WHERE match_count > 0 AND blocked IS DISTINCT FROM 1
                          AND integrated = 1 AND channel_bought = 1) AS eligible_buying
  FROM opportunities)"""

ADOPTION_FUNNEL_SQL = with_(PLATFORM_MODEL, _COUNTS) + f"""
SELECT stage_no, stage, users, {pct('users', 'platform_users', scale=0)} AS pct_of_platform
FROM (SELECT 1 AS stage_no, 'On platform' AS stage, platform_users AS users, platform_users FROM counts
      UNION ALL SELECT 2, 'Registered', registered, platform_users FROM counts
      UNION ALL SELECT 3, 'Integrated', integrated, platform_users FROM counts
      UNION ALL SELECT 4, 'Buying', buying, platform_users FROM counts) s"""

FUNNEL_RATES_SQL = with_(PLATFORM_MODEL, _COUNTS) + f"""
SELECT *, {pct('registered', 'platform_users', scale=0)} AS registered_of_platform,
       {pct('integrated', 'platform_users', scale=0)} AS integrated_of_platform,
       {pct('buying', 'platform_users', scale=0)} AS buying_of_platform,
       {pct('eligible_integrated', 'eligible', scale=0)} AS integrated_of_eligible,
       {pct('eligible_buying', 'eligible', scale=0)} AS buying_of_eligible
FROM counts"""

BASE_SITUATION_SQL = _OPP + """
SELECT s.funnel_state, count(o.funnel_state) AS users,
       CASE WHEN s.funnel_state = 'Integrated, buying' THEN 0 ELSE 1 END AS is_open
FROM (VALUES ('Not registered'), ('Not integrated'), ('Integrated, no purchase'),
             ('Integrated, buying')) s(funnel_state)
LEFT JOIN opportunities o ON o.funnel_state = s.funnel_state
GROUP BY s.funnel_state"""

OPPORTUNITIES_BY_SQL = _OPP + """
SELECT supervisor_id, seller_id, funnel_state, count(*) AS users
FROM opportunities GROUP BY 1, 2, 3"""

OPPORTUNITIES_BY_CITY_SQL = _OPP + """
SELECT upper(trim(platform_state)) AS platform_state, upper(trim(platform_city)) AS platform_city,
       count(*) AS users, count(*) FILTER (WHERE funnel_state <> 'Integrated, buying') AS open_opportunities
FROM opportunities GROUP BY 1, 2"""

REGION_MISMATCHES_SQL = _OPP + """
SELECT tax_id, customer_id, platform_state, erp_state, branch_id, seller_id
FROM opportunities
WHERE customer_id IS NOT NULL
  AND upper(trim(platform_state)) IS DISTINCT FROM upper(trim(erp_state))"""

UNMATCHED_PLATFORM_USERS_SQL = with_(STAGED_PLATFORM) + """,
chk AS (
  SELECT *,
    (SELECT CASE WHEN r < 2 THEN 0 ELSE 11 - r END FROM (SELECT (
       5 * CAST(substr(tax_id, 1, 1) AS INTEGER) + 4 * CAST(substr(tax_id, 2, 1) AS INTEGER)
     + 3 * CAST(substr(tax_id, 3, 1) AS INTEGER) + 2 * CAST(substr(tax_id, 4, 1) AS INTEGER)
     + 9 * CAST(substr(tax_id, 5, 1) AS INTEGER) + 8 * CAST(substr(tax_id, 6, 1) AS INTEGER)
     + 7 * CAST(substr(tax_id, 7, 1) AS INTEGER) + 6 * CAST(substr(tax_id, 8, 1) AS INTEGER)
     + 5 * CAST(substr(tax_id, 9, 1) AS INTEGER) + 4 * CAST(substr(tax_id, 10, 1) AS INTEGER)
     + 3 * CAST(substr(tax_id, 11, 1) AS INTEGER) + 2 * CAST(substr(tax_id, 12, 1) AS INTEGER)) % 11 AS r)) AS d1
  FROM staged WHERE length(tax_id) = 14),
chk2 AS (
  SELECT *, (SELECT CASE WHEN r < 2 THEN 0 ELSE 11 - r END FROM (SELECT (
       6 * CAST(substr(tax_id, 1, 1) AS INTEGER) + 5 * CAST(substr(tax_id, 2, 1) AS INTEGER)
     + 4 * CAST(substr(tax_id, 3, 1) AS INTEGER) + 3 * CAST(substr(tax_id, 4, 1) AS INTEGER)
     + 2 * CAST(substr(tax_id, 5, 1) AS INTEGER) + 9 * CAST(substr(tax_id, 6, 1) AS INTEGER)
     + 8 * CAST(substr(tax_id, 7, 1) AS INTEGER) + 7 * CAST(substr(tax_id, 8, 1) AS INTEGER)
     + 6 * CAST(substr(tax_id, 9, 1) AS INTEGER) + 5 * CAST(substr(tax_id, 10, 1) AS INTEGER)
     + 4 * CAST(substr(tax_id, 11, 1) AS INTEGER) + 3 * CAST(substr(tax_id, 12, 1) AS INTEGER)
     + 2 * d1) % 11 AS r)) AS d2
  FROM chk)
SELECT s.raw_tax_id, s.tax_id, s.platform_name, s.platform_state, s.source_file,
       CASE WHEN s.tax_id IS NULL THEN 'no digits'
            WHEN length(s.tax_id) > 14 THEN 'too long'
            WHEN NOT EXISTS (SELECT 1 FROM chk2 k WHERE k.tax_id = s.tax_id
                             AND substr(k.tax_id, 13, 2) = CAST(k.d1 AS VARCHAR) || CAST(k.d2 AS VARCHAR))
              THEN 'bad check digits'
            ELSE 'not in ERP' END AS reason
FROM staged s
WHERE s.tax_id IS NULL OR s.tax_id NOT IN (SELECT tax_id FROM customers WHERE tax_id IS NOT NULL)"""

ACTION_PLAN_SQL = _OPP + """
SELECT o.tax_id, o.platform_name, o.platform_state, o.customer_id, o.legal_name, o.funnel_state,
       o.action, o.priority,
       CASE o.priority WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Validation' THEN 3 ELSE 4 END
         AS priority_rank,
       o.seller_id, s.seller_name, o.supervisor_id, p.supervisor_name
FROM opportunities o
LEFT JOIN sellers s ON s.seller_id = o.seller_id
LEFT JOIN supervisors p ON p.supervisor_id = o.supervisor_id
ORDER BY priority_rank, o.tax_id NULLS LAST, o.platform_name NULLS LAST, o.platform_state NULLS LAST,
         o.customer_id NULLS LAST, o.seller_id NULLS LAST"""

PLATFORM_BASE_SALES_SQL = _OPP + """
SELECT f.customer_id, f.branch_id, count(*) AS invoices, sum(f.amount) AS revenue,
       coalesce(sum(CASE WHEN f.is_channel = 1 THEN f.amount END), 0) AS channel_revenue
FROM fact_sales f
WHERE EXISTS (SELECT 1 FROM opportunities o
              WHERE o.customer_id = f.customer_id AND o.branch_id = f.branch_id)
GROUP BY 1, 2"""

PORTFOLIO_POTENTIAL_SQL = with_(PLATFORM_MODEL, """dim_seller AS (
  SELECT s.seller_id, s.seller_name, coalesce(p.supervisor_name, 'No supervisor') AS supervisor_name
  FROM sellers s LEFT JOIN supervisors p ON p.supervisor_id = s.supervisor_id)""") + """
SELECT d.seller_id, d.seller_name, d.supervisor_name,
       CAST(coalesce(f.rev, 0) AS DECIMAL(38,2)) AS channel_revenue,
       coalesce(f.buyers, 0) AS channel_buyers, coalesce(o.n, 0) AS open_opportunities
FROM dim_seller d
LEFT JOIN (SELECT seller_id, sum(amount) AS rev, count(DISTINCT customer_id) AS buyers
           FROM fact_sales WHERE is_channel = 1 GROUP BY 1) f ON f.seller_id = d.seller_id
LEFT JOIN (SELECT seller_id, count(*) AS n FROM opportunities
           WHERE funnel_state <> 'Integrated, buying' GROUP BY 1) o ON o.seller_id = d.seller_id"""

INTEGRATION_BACKLOG_BY_SUPERVISOR_SQL = with_(PLATFORM_MODEL, """rev AS (SELECT customer_id, sum(amount) AS r FROM fact_sales GROUP BY 1),
b AS (SELECT * FROM opportunities WHERE funnel_state = 'Not integrated'),
u AS (SELECT supervisor_id, count(*) AS users, count(DISTINCT customer_id) AS customers FROM b GROUP BY 1),
r AS (SELECT p.supervisor_id, CAST(coalesce(sum(rev.r), 0) AS DECIMAL(38,2)) AS backlog_revenue
      FROM (SELECT DISTINCT supervisor_id, customer_id FROM b) p
      LEFT JOIN rev ON rev.customer_id = p.customer_id GROUP BY 1)""") + """
SELECT u.supervisor_id, s.supervisor_name, u.users, u.customers, r.backlog_revenue
FROM u LEFT JOIN r ON r.supervisor_id IS NOT DISTINCT FROM u.supervisor_id
LEFT JOIN supervisors s ON s.supervisor_id = u.supervisor_id"""


def _words(text: str) -> str:
    return (f"regexp_extract_all(regexp_replace(translate(upper({text}), 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ', 'AAAAAEEEEIIIIOOOOOUUUUC'), "
            "'[\u0300-\u036F]', '', 'g'), '[A-Z0-9]+')")


def _alike(a: str, b: str) -> str:
    both = f"len(list_intersect(list_distinct({a}), list_distinct({b})))"
    return f"coalesce({both} / (len(list_distinct({a})) + len(list_distinct({b})) - {both}), 0)"


# Every user without a customer against every customer of the same city.
MATCH_USERS_BY_NAME_SQL = f"""
WITH users AS (
  SELECT row_number() OVER () AS row, u.*, c.platform_city
  FROM ({UNMATCHED_PLATFORM_USERS_SQL}) u
  JOIN (SELECT DISTINCT raw_tax_id, platform_name, platform_city, upper(trim(platform_state)) AS state, source_file
        FROM platform_users) c
    ON c.raw_tax_id IS NOT DISTINCT FROM u.raw_tax_id AND c.platform_name IS NOT DISTINCT FROM u.platform_name
   AND nullif(c.state, '') IS NOT DISTINCT FROM u.platform_state AND c.source_file = u.source_file),
located AS (
  SELECT c.customer_id, c.state, {_words("ci.city")} AS city, {_words("c.legal_name")} AS legal, {_words("c.trade_name")} AS trade
  FROM customers c JOIN (SELECT DISTINCT * FROM cities) ci ON ci.city_code = c.city_code AND ci.state = c.state),
pairs AS (
  SELECT u.row, l.customer_id,
         greatest({_alike(_words("u.platform_name"), "l.legal")}, {_alike(_words("u.platform_name"), "l.trade")}) AS score
  FROM users u JOIN located l ON l.state = u.platform_state AND l.city = {_words("u.platform_city")} AND len(l.city) > 0),
best AS (SELECT row, max(score) AS score FROM pairs WHERE score > 0 GROUP BY row),
found AS (SELECT row, min(customer_id) AS customer_id, any_value(b.score) AS score, count(*) AS tied
          FROM pairs p JOIN best b USING (row) WHERE p.score = b.score GROUP BY row)
SELECT raw_tax_id, tax_id, platform_name, platform_city, platform_state, source_file, reason,
       customer_id, score, coalesce(tied, 0) AS tied_customers
FROM users LEFT JOIN found USING (row)"""

# The funnel is worked out anew for each month, from what was known by then.
ADOPTION_HISTORY_SQL = with_(STAGED_PLATFORM) + f""",
sales AS (SELECT * FROM movements WHERE {VALID}),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(issued_at)), date_trunc('month', max(issued_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sales),
matched AS (
  SELECT m.month, c.tax_id, min(c.customer_id) AS customer_id
  FROM months m JOIN customers c ON CAST(c.registered_at AS DATE) <= last_day(m.month) GROUP BY ALL),
bought AS (SELECT customer_id, CAST(min(issued_at) AS DATE) AS bought_on FROM sales WHERE {CHANNEL} GROUP BY customer_id),
states AS (
  SELECT m.month, CASE WHEN c.customer_id IS NULL THEN 1 WHEN s.integrated = 0 THEN 2
                       WHEN b.bought_on <= last_day(m.month) THEN 4 ELSE 3 END AS state
  FROM months m CROSS JOIN staged s
  LEFT JOIN matched c ON c.month = m.month AND c.tax_id = s.tax_id
  LEFT JOIN bought b ON b.customer_id = c.customer_id)
SELECT m.month, count(*) FILTER (state = 1) AS not_registered, count(*) FILTER (state = 2) AS not_integrated,
       count(*) FILTER (state = 3) AS integrated_no_purchase, count(*) FILTER (state = 4) AS integrated_buying,
       count(*) FILTER (state < 4) AS open_opportunities
FROM months m LEFT JOIN states s ON s.month = m.month GROUP BY m.month"""


def _selection(used: tuple[str, ...]) -> str:
    """One subset of the slicers: both tables are grouped by its columns and joined on them."""
    keys = ", ".join(["1 AS one", *used])
    same = " AND ".join(["f.one = o.one", *(f"f.{k} IS NOT DISTINCT FROM o.{k}" for k in used)])
    shown = ", ".join(f"CASE WHEN f.one = 1 THEN f.{k} ELSE o.{k} END AS {k}" if k in used else f"NULL AS {k}"
                      for k in ("branch_id", "supervisor_id", "group_name"))
    known = "WHERE customer_id IS NOT NULL" if "group_name" in used else ""
    return f"""
SELECT '{",".join(used)}' AS sliced_by, {shown}, coalesce(revenue, 0) AS revenue, coalesce(channel_revenue, 0) AS channel_revenue,
       {pct("coalesce(channel_revenue, 0)", "coalesce(revenue, 0)", out="DECIMAL(38,2)")} AS channel_share_pct,
       coalesce(channel_buyers, 0) AS channel_buyers, coalesce(prior_channel_revenue, 0) AS prior_channel_revenue,
       coalesce(users, 0) AS users, {pct("coalesce(with_integration, 0)", "coalesce(users, 0)", scale=0)} AS integrated_pct,
       coalesce(open_opportunities, 0) AS open_opportunities
FROM (SELECT {keys}, sum(amount) FILTER (period = 'Current') AS revenue,
             sum(amount) FILTER (period = 'Current' AND is_channel = 1) AS channel_revenue,
             count(DISTINCT customer_id) FILTER (period = 'Current' AND is_channel = 1) AS channel_buyers,
             sum(amount) FILTER (period = 'Prior' AND is_channel = 1) AS prior_channel_revenue
      FROM sliced_sales GROUP BY ALL) f
FULL JOIN (SELECT {keys}, count(*) AS users, count(*) FILTER (customer_id IS NOT NULL AND integrated = 1) AS with_integration,
                  count(*) FILTER (funnel_state <> 'Integrated, buying') AS open_opportunities
           FROM opportunities {known} GROUP BY ALL) o ON {same}"""


EXECUTIVE_SCORECARD_SQL = _OPP + f""",
sliced_sales AS (
  SELECT f.*, se.supervisor_id, dc.group_name, {PERIOD} AS period
  FROM fact_sales f LEFT JOIN sellers se ON se.seller_id = f.seller_id
  JOIN dim_customer dc ON dc.customer_id = f.customer_id)
""" + "\nUNION ALL".join(_selection(tuple(k for i, k in enumerate(("branch_id", "supervisor_id", "group_name")) if n >> i & 1)) for n in range(8))
