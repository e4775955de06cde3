"""Shared pieces of the reference SQL that tests run in DuckDB over the same
raw tables, registered as views under their table names.

Percentages and rounded ratios are computed on whole numbers (HUGEINT), so
the reference rounds exactly like the library.
"""

from __future__ import annotations

# A valid sale, and the digital channel.
VALID = "issued_at IS NOT NULL AND cancelled_at IS NULL AND upper(trim(kind)) = 'V'"
CHANNEL = "coalesce(upper(trim(layout)) = 'PEDIDOWEB', false)"


def whole(x: str, scale: int) -> str:
    return f"CAST(({x}) * {10 ** scale} AS HUGEINT)"


def half_up(a: str, b: str) -> str:
    """Whole a / b rounded half away from zero (b non-zero)."""
    return (f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))")


def ratio(num: str, den: str, factor: int = 1, num_scale: int = 2, den_scale: int = 0,
          out: str = "DECIMAL(38,2)", zero: bool = False) -> str:
    """factor x num / den rounded half up to 2 decimals; 0 or null for den 0."""
    a = f"({whole(num, num_scale)} * {factor * 100 * 10 ** den_scale})"
    b = f"({whole(den, den_scale)} * {10 ** num_scale})"
    value = f"CAST(CAST({half_up(a, b)} AS DECIMAL(38,0)) * 0.01 AS {out})"
    when_zero = f"CAST(0 AS {out})" if zero else "NULL"
    return f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL THEN NULL WHEN ({den}) = 0 THEN {when_zero} ELSE {value} END)"


def pct(num: str, den: str, scale: int = 2, out: str = "DECIMAL(5,2)", zero: bool = True) -> str:
    return ratio(num, den, factor=100, num_scale=scale, den_scale=scale, out=out, zero=zero)


def cycle_year(d: str) -> str:
    return f"CAST(year({d}) - CASE WHEN month({d}) < 7 THEN 1 ELSE 0 END AS INTEGER)"


def cycle_label(d: str) -> str:
    y = cycle_year(d)
    return f"({y} || '/' || lpad(CAST(({y} + 1) % 100 AS VARCHAR), 2, '0'))"


def month_of(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


ANCHOR = "anchor AS (SELECT max(issued_at) AS ts FROM movements)"
ANCHOR_DAY = "CAST((SELECT ts FROM anchor) AS DATE)"
YEAR_BEFORE_ANCHOR = f"CAST({ANCHOR_DAY} - INTERVAL 12 MONTH AS DATE)"
PERIOD = f"CASE WHEN issued_on > {YEAR_BEFORE_ANCHOR} THEN 'Current' ELSE 'Prior' END"

FACT_SALES = f"""{ANCHOR},
fact_sales AS (
  SELECT s.invoice_no, CAST(s.issued_at AS DATE) AS issued_on, s.customer_id, c.tax_id,
         s.branch_id,
         CASE s.branch_id WHEN 1 THEN 'Head office' WHEN 2 THEN 'Branch'
              ELSE 'No linked branch' END AS branch,
         coalesce(s.layout, 'No layout') AS layout,
         CASE WHEN {CHANNEL} THEN 'Digital' ELSE 'Other' END AS channel,
         CASE WHEN {CHANNEL} THEN 1 ELSE 0 END AS is_channel,
         CAST(CAST(s.amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
         s.seller_id
  FROM (SELECT DISTINCT * FROM movements
        WHERE {VALID} AND issued_at >= (SELECT ts FROM anchor) - INTERVAL 2 YEAR) s
  JOIN customers c ON c.customer_id = s.customer_id)"""

DIM_CUSTOMER = """dim_customer AS (
  SELECT c.customer_id, c.tax_id, c.legal_name, c.trade_name,
         coalesce(g.group_name, 'No group') AS group_name,
         coalesce(ci.city, 'Not informed') AS city, c.state, c.blocked,
         CASE WHEN c.blocked = 1 THEN 'Blocked' WHEN c.blocked = 0 THEN 'Active'
              ELSE 'Not informed' END AS status,
         CAST(c.registered_at AS DATE) AS registered_on
  FROM customers c
  LEFT JOIN (SELECT DISTINCT city_code, state, city FROM cities) ci
         ON ci.city_code = c.city_code AND ci.state = c.state
  LEFT JOIN (SELECT DISTINCT group_id, group_name FROM customer_groups) g
         ON g.group_id = c.group_id)"""

DIM_SELLER = """dim_seller AS (
  SELECT s.seller_id, s.seller_name, s.blocked,
         CASE WHEN s.blocked = 1 THEN 'Blocked' WHEN s.blocked = 0 THEN 'Active'
              ELSE 'Not informed' END AS status,
         s.supervisor_id, coalesce(p.supervisor_name, 'No supervisor') AS supervisor_name
  FROM sellers s
  LEFT JOIN (SELECT DISTINCT supervisor_id, supervisor_name FROM supervisors) p
         ON p.supervisor_id = s.supervisor_id)"""

BRIDGE = """links AS (SELECT DISTINCT customer_id, branch_id, seller_id FROM seller_links),
bridge AS (
  SELECT c.customer_id, c.tax_id, l.branch_id,
         CASE l.branch_id WHEN 1 THEN 'Head office' WHEN 2 THEN 'Branch'
              ELSE 'No linked branch' END AS branch,
         l.seller_id
  FROM customers c LEFT JOIN links l ON l.customer_id = c.customer_id)"""


# The greatest (time, invoice, branch) triple of a customer is the last sale of its scope.
LAST_PURCHASE = f"""latest AS (
  SELECT customer_id, max(sale) AS of_any, max(sale) FILTER (WHERE channel) AS of_channel
  FROM (SELECT customer_id, coalesce({CHANNEL}, false) AS channel,
               {{'at': issued_at, 'invoice': invoice_no, 'branch': branch_id}} AS sale
        FROM movements WHERE {VALID})
  GROUP BY customer_id),
last_purchase AS (
  SELECT c.customer_id, c.tax_id,
         of_any.at::DATE AS any_last_date, of_any.invoice AS any_last_invoice, of_any.branch AS any_last_branch_id,
         if(of_any IS NULL, 'No purchase', coalesce(map {{1: 'Head office', 2: 'Branch'}}[of_any.branch], 'Unknown branch'))
           AS any_last_branch,
         (of_any IS NOT NULL)::INT AS any_bought,
         of_channel.at::DATE AS channel_last_date, of_channel.invoice AS channel_last_invoice,
         of_channel.branch AS channel_last_branch_id,
         if(of_channel IS NULL, 'No channel purchase',
            coalesce(map {{1: 'Head office', 2: 'Branch'}}[of_channel.branch], 'Unknown branch')) AS channel_last_branch,
         (of_channel IS NOT NULL)::INT AS channel_bought
  FROM customers c LEFT JOIN latest USING (customer_id))"""

PURCHASE_STATUS = """purchase_status AS (
  SELECT c.customer_id,
         CASE WHEN f.customer_id IS NOT NULL THEN 'Active'
              WHEN lp.any_bought = 1 THEN 'Lapsed' ELSE 'Never' END AS purchase_status,
         CASE WHEN f.customer_id IS NOT NULL THEN 'Maintain'
              WHEN lp.any_bought = 1 THEN 'Reactivate' ELSE 'Prospect' END AS follow_up,
         lp.any_last_date, lp.channel_bought
  FROM customers c
  LEFT JOIN last_purchase lp ON lp.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT customer_id FROM fact_sales) f ON f.customer_id = c.customer_id)"""

STAGED_PLATFORM = """staged AS (
  SELECT raw_tax_id,
         CASE WHEN d IS NULL OR length(d) = 0 THEN NULL
              WHEN length(d) < 14 THEN lpad(d, 14, '0') ELSE d END AS tax_id,
         platform_name, platform_city,
         nullif(upper(trim(platform_state)), '') AS platform_state,
         CASE WHEN lower(trim(on_platform)) = 'sim' THEN 1 ELSE 0 END AS on_platform,
         CASE WHEN lower(trim(integrated)) = 'sim' THEN 1 ELSE 0 END AS integrated,
         source_file
  FROM (SELECT *, regexp_replace(raw_tax_id, '[^0-9]', '', 'g') AS d FROM platform_users))"""

OPPORTUNITIES = f"""{STAGED_PLATFORM},
matches AS (
  SELECT tax_id, min(customer_id) AS customer_id, count(*) AS match_count
  FROM customers WHERE tax_id IS NOT NULL GROUP BY tax_id),
opp_base AS (
  SELECT s.raw_tax_id, s.tax_id, s.platform_name, s.platform_city, s.platform_state,
         s.source_file, s.integrated, coalesce(m.match_count, 0) AS match_count, m.customer_id,
         dc.legal_name, dc.group_name, dc.city, dc.state AS erp_state, dc.blocked, dc.status,
         CASE s.platform_state WHEN 'MG' THEN 1 WHEN 'GO' THEN 2 END AS branch_id,
         coalesce(lp.channel_bought, 0) AS channel_bought
  FROM staged s
  LEFT JOIN matches m ON m.tax_id = s.tax_id
  LEFT JOIN dim_customer dc ON dc.customer_id = m.customer_id
  LEFT JOIN last_purchase lp ON lp.customer_id = m.customer_id),
opp_state AS (
  SELECT b.*, l.seller_id, se.supervisor_id,
         CASE WHEN b.customer_id IS NULL THEN 'Not registered'
              WHEN b.integrated = 0 THEN 'Not integrated'
              WHEN b.channel_bought = 0 THEN 'Integrated, no purchase'
              ELSE 'Integrated, buying' END AS funnel_state
  FROM opp_base b
  LEFT JOIN links l ON l.customer_id = b.customer_id AND l.branch_id = b.branch_id
  LEFT JOIN (SELECT DISTINCT seller_id, supervisor_id FROM sellers) se ON se.seller_id = l.seller_id),
opportunities AS (
  SELECT raw_tax_id, tax_id, platform_name, platform_city, platform_state, source_file,
         integrated, match_count, customer_id, legal_name, group_name, city, erp_state, blocked,
         status, branch_id, seller_id, supervisor_id, channel_bought, funnel_state,
         CASE WHEN blocked = 1 THEN 'Validate account and credit'
              WHEN funnel_state = 'Not registered' THEN 'Assess registration'
              WHEN funnel_state = 'Not integrated' THEN 'Request integration'
              WHEN funnel_state = 'Integrated, no purchase' THEN 'Activate channel'
              ELSE 'Monitor' END AS action,
         CASE WHEN blocked = 1 THEN 'Validation'
              WHEN funnel_state = 'Not registered' THEN 'Medium'
              WHEN funnel_state IN ('Not integrated', 'Integrated, no purchase') THEN 'High'
              ELSE 'Monitoring' END AS priority
  FROM opp_state)"""

# Everything the platform reports build on.
PLATFORM_MODEL = f"{FACT_SALES},\n{DIM_CUSTOMER},\n{BRIDGE},\n{LAST_PURCHASE},\n{OPPORTUNITIES}"


def with_(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"
