"""Reference SQL (DuckDB) for the preparation jobs."""

from adoptlens.plans.sql_common import CHANNEL, VALID

FORMAT_TAX_ID_SQL = """
SELECT customer_id, tax_id,
       CASE WHEN regexp_full_match(tax_id, '[0-9]{14}')
            THEN substr(tax_id, 1, 2) || '.' || substr(tax_id, 3, 3) || '.' || substr(tax_id, 6, 3)
                 || '/' || substr(tax_id, 9, 4) || '-' || substr(tax_id, 13, 2)
            ELSE tax_id END AS masked_tax_id
FROM customers"""


def _digit_sum(weights: list[int], extra: str = "") -> str:
    terms = [f"{w} * CAST(substr(tax_id, {i}, 1) AS INTEGER)" for i, w in enumerate(weights, 1)]
    return " + ".join(terms) + extra


VALIDATE_TAX_IDS_SQL = f"""
WITH d AS (
  SELECT customer_id, tax_id, regexp_full_match(coalesce(tax_id, ''), '[0-9]{{14}}') AS ok FROM customers),
d1 AS (
  SELECT *, CASE WHEN ok THEN (CASE WHEN r < 2 THEN 0 ELSE 11 - r END) END AS c1
  FROM (SELECT *, CASE WHEN ok THEN ({_digit_sum([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])}) % 11 END AS r
        FROM d) x),
d2 AS (
  SELECT *, CASE WHEN ok THEN (CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END) END AS c2
  FROM (SELECT *, CASE WHEN ok THEN ({_digit_sum([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3], ' + 2 * c1')}) % 11 END AS r2
        FROM d1) y)
SELECT customer_id, tax_id,
       CASE WHEN ok THEN CAST(c1 AS VARCHAR) || CAST(c2 AS VARCHAR) END AS expected_check,
       CASE WHEN ok AND substr(tax_id, 13, 2) = CAST(c1 AS VARCHAR) || CAST(c2 AS VARCHAR)
            THEN 1 ELSE 0 END AS is_valid
FROM d2"""

DISAMBIGUATE_NAMES_SQL = """
SELECT seller_id, seller_name,
       CASE WHEN count(*) OVER (PARTITION BY seller_name) > 1
            THEN seller_name || ' (' || CAST(seller_id AS VARCHAR) || ')' ELSE seller_name END
         AS display_name
FROM sellers"""

ATTRIBUTE_DEFAULT_OWNER_SQL = """
WITH home AS (
  SELECT customer_id, CASE upper(trim(state)) WHEN 'MG' THEN 1 WHEN 'GO' THEN 2 END AS home_branch
  FROM customers),
ranked AS (
  SELECT l.customer_id, l.branch_id, l.seller_id,
         row_number() OVER (PARTITION BY l.customer_id
                            ORDER BY CASE WHEN l.branch_id = h.home_branch THEN 0 ELSE 1 END,
                                     l.branch_id) AS rn
  FROM (SELECT DISTINCT customer_id, branch_id, seller_id FROM seller_links) l
  LEFT JOIN home h ON h.customer_id = l.customer_id),
inv AS (SELECT invoice_no, min(customer_id) AS customer_id FROM movements GROUP BY 1)
SELECT i.invoice_no, i.customer_id,
       CAST(CASE WHEN r.customer_id IS NOT NULL THEN r.branch_id ELSE h.home_branch END AS INTEGER)
         AS owner_branch_id,
       CASE WHEN r.customer_id IS NOT NULL THEN r.seller_id ELSE 3000 END AS owner_seller_id
FROM inv i
LEFT JOIN ranked r ON r.customer_id = i.customer_id AND r.rn = 1
LEFT JOIN home h ON h.customer_id = i.customer_id"""

DEDUPLICATE_MOVEMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM movements)
SELECT * FROM d WHERE invoice_no IN (SELECT invoice_no FROM d GROUP BY 1 HAVING count(*) = 1)"""

CALIBRATE_TO_TOTALS_SQL = f"""
WITH m AS (
  SELECT *,
    CASE WHEN {VALID} AND issued_at >= TIMESTAMP '2025-10-01' - INTERVAL 365 DAY
         THEN (CASE WHEN {CHANNEL} THEN 'cc' ELSE 'co' END)
         WHEN {VALID} AND issued_at >= TIMESTAMP '2025-10-01' - INTERVAL 730 DAY
                      AND issued_at < TIMESTAMP '2025-10-01' - INTERVAL 365 DAY
         THEN (CASE WHEN {CHANNEL} THEN 'pc' ELSE 'po' END) END AS cell
  FROM movements),
t AS (SELECT * FROM (VALUES ('cc', 106000000.0 * 0.095), ('co', 106000000.0 * (1 - 0.095)),
                            ('pc', 106000000.0 / 1.08 * 0.065), ('po', 106000000.0 / 1.08 * (1 - 0.065)))
      v(cell, target)),
s AS (SELECT cell, sum(amount) AS total FROM m WHERE cell IS NOT NULL GROUP BY cell),
f AS (SELECT t.cell, CASE WHEN s.total > 0 THEN t.target / s.total ELSE 1.0 END AS factor, s.total
      FROM t LEFT JOIN s ON s.cell = t.cell),
r AS (SELECT coalesce(avg(m.amount * f.factor) FILTER (WHERE m.cell IN ('pc', 'po'))
                      / nullif(avg(m.amount) FILTER (WHERE m.cell IS NULL), 0), 0) AS ratio
      FROM m LEFT JOIN f ON f.cell = m.cell)
SELECT m.invoice_no, m.issued_at, m.customer_id, m.branch_id, m.layout,
       m.amount * coalesce(f.factor, (SELECT CASE WHEN ratio = 0 THEN 1.0 ELSE ratio END FROM r)) AS amount,
       m.seller_id, m.kind, m.cancelled_at
FROM m LEFT JOIN f ON f.cell = m.cell"""

EXPORT_MOVEMENTS_CSV_SQL = """
SELECT CAST(invoice_no AS VARCHAR) AS invoice_no,
       strftime(issued_at, '%Y-%m-%d %H:%M:%S') AS issued_at,
       CAST(customer_id AS VARCHAR) AS customer_id, CAST(branch_id AS VARCHAR) AS branch_id,
       layout,
       CASE WHEN a LIKE '%.%' THEN a ELSE a || '.0' END AS amount,
       CAST(seller_id AS VARCHAR) AS seller_id, kind,
       strftime(cancelled_at, '%Y-%m-%d %H:%M:%S') AS cancelled_at
FROM (SELECT *, rtrim(rtrim(CAST(CAST(round(amount, 4) AS DECIMAL(38,4)) AS VARCHAR), '0'), '.') AS a
      FROM movements) m"""
