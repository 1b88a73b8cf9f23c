"""Reference SQL (DuckDB) of the histories, used to test the Spark plans.

It states each result in another way than the Spark code where it can: gaps and
movements compare every pair of months instead of joining neighbours.
"""

from __future__ import annotations

from .filing_sql import MONTHS_VALUES, filed_cte


def _rows(table: str, columns: str, prefix: str = "") -> str:
    """CTE ``{prefix}rows``: distinct filed rows of registered schemes with the index of their month, if it is one."""
    return f"""
{prefix}rows AS (
  SELECT * FROM (WITH {filed_cte(table, columns)}
    SELECT DISTINCT filed.* EXCLUDE (loaded_at), referenceperiodyear * 12 + months.m - 1 AS idx
    FROM filed LEFT JOIN {MONTHS_VALUES} ON months.name = referenceperiod
    WHERE entity_id IN (SELECT scheme_id FROM schemes)))"""


def _date(column: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({column}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime(trim({column}), '%d/%m/%Y') AS DATE) END")


CONTRIBUTION_GAPS_SQL = f"""
WITH {_rows('contributions', 'employee_number, contribution_amount')},
paid AS (
  SELECT entity_id, trim(employee_number) AS employee_number, idx, sum(contribution_amount) AS amount
  FROM rows WHERE idx IS NOT NULL AND trim(employee_number) <> '' GROUP BY ALL HAVING sum(contribution_amount) > 0),
pairs AS (
  SELECT *, lead(idx) OVER (PARTITION BY entity_id, employee_number ORDER BY idx) AS until FROM paid)
SELECT p.entity_id, p.employee_number, min(m.idx) AS first_missed, max(m.idx) AS last_missed, count(*) AS missed,
       CAST(p.amount AS DECIMAL(38,2)) AS last_amount
FROM pairs p JOIN (SELECT DISTINCT entity_id, idx FROM rows) m
  ON m.entity_id = p.entity_id AND m.idx > p.idx AND m.idx < p.until
GROUP BY p.entity_id, p.employee_number, p.idx, p.amount
"""

COMPLAINT_CASES_SQL = f"""
WITH {_rows('complaints', 'compliant_id_number, date_of_receipt_of_complaint, type_of_complaints, status_of_complaint')},
listed AS (
  SELECT *, trim(compliant_id_number) AS case_id, max(idx) OVER (PARTITION BY entity_id) AS latest
  FROM rows WHERE idx IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, case_id ORDER BY idx DESC, row_no DESC) AS n
  FROM listed WHERE case_id <> ''),
spans AS (
  SELECT entity_id, case_id, min(idx) AS first_listed, max(idx) AS last_listed, count(DISTINCT idx) AS listings,
         min({_date('date_of_receipt_of_complaint')}) AS received
  FROM ranked GROUP BY ALL)
SELECT entity_id, case_id, first_listed, last_listed, listings, received, trim(type_of_complaints) AS complaint_type,
       trim(status_of_complaint) AS status,
       CASE WHEN lower(trim(status_of_complaint)) = 'resolved' THEN 'RESOLVED'
            WHEN idx = latest THEN 'OPEN' ELSE 'DROPPED' END AS outcome
FROM spans JOIN ranked USING (entity_id, case_id) WHERE n = 1
"""

PORTFOLIO_MOVEMENTS_SQL = f"""
WITH {_rows('holdings', 'investment_id, maturity_date, market_value_ghs')},
held AS (
  SELECT entity_id, idx, coalesce(trim(investment_id), '') AS id, sum(coalesce(market_value_ghs, 0)) AS v,
         max({_date('maturity_date')}) AS matures
  FROM rows WHERE idx IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT entity_id, idx, lag(idx) OVER (PARTITION BY entity_id ORDER BY idx) AS before
  FROM (SELECT DISTINCT entity_id, idx FROM held)),
present AS (SELECT s.entity_id, s.idx, id, v FROM steps s JOIN held USING (entity_id, idx) WHERE before IS NOT NULL),
past AS (
  SELECT s.entity_id, s.idx, id, v,
         coalesce(matures <= last_day(make_date(s.idx // 12, s.idx % 12 + 1, 1)), false) AS due
  FROM steps s JOIN held h ON h.entity_id = s.entity_id AND h.idx = s.before)
SELECT entity_id, idx // 12 AS referenceperiodyear, CAST(idx % 12 + 1 AS INTEGER) AS month,
       coalesce(sum(past.v), 0) AS opening, coalesce(sum(present.v) FILTER (WHERE past.v IS NULL), 0) AS added,
       coalesce(sum(past.v) FILTER (WHERE present.v IS NULL AND due), 0) AS matured,
       coalesce(sum(past.v) FILTER (WHERE present.v IS NULL AND NOT due), 0) AS exited,
       coalesce(sum(present.v - past.v), 0) AS revalued, coalesce(sum(present.v), 0) AS closing
FROM present FULL JOIN past USING (entity_id, idx, id) GROUP BY entity_id, idx
"""

MEMBER_ACCOUNTS_SQL = f"""
WITH {_rows('contributions', 'employee_number, contribution_amount', 'paid_')},
{_rows('accrued_benefits', 'scheme_enrolment_id, contribution_a, gain_b, withdrawal_c, value_d', 'valued_')},
p AS (
  SELECT entity_id, trim(employee_number) AS member, idx // 3 AS q, sum(contribution_amount) AS paid
  FROM paid_rows WHERE idx IS NOT NULL AND trim(employee_number) <> '' GROUP BY ALL),
v AS (
  SELECT * FROM (SELECT entity_id, trim(scheme_enrolment_id) AS member, idx // 3 AS q, idx, sum(contribution_a) AS contributed,
         sum(gain_b) AS gained, sum(withdrawal_c) AS withdrawn, sum(value_d) AS value
  FROM valued_rows WHERE idx IS NOT NULL AND trim(scheme_enrolment_id) <> '' GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY entity_id, member, q ORDER BY idx DESC) = 1)
SELECT entity_id, member, q // 4 AS referenceperiodyear, 'Q' || (q % 4 + 1) AS referenceperiod, paid,
       CAST(a.idx % 12 + 1 AS INTEGER) AS valued_month, contributed, gained, withdrawn, value,
       (SELECT arg_max(struct_pack(x := e.value), e.q).x FROM v e
        WHERE e.entity_id = a.entity_id AND e.member = a.member AND e.q < a.q) AS opening,
       value - (contributed + gained - withdrawn) AS difference
FROM (SELECT * FROM p FULL JOIN v USING (entity_id, member, q)) a
"""

ISSUER_EXPOSURE_SQL = f"""
WITH {_rows('holdings', 'issuer_name, market_value_ghs, amount_impaired_ghs')},
held AS (
  SELECT referenceperiodyear, referenceperiod, upper(trim(issuer_name)) AS issuer, entity_id,
         sum(coalesce(market_value_ghs, 0)) AS v, sum(coalesce(amount_impaired_ghs, 0)) AS impaired
  FROM rows GROUP BY ALL),
parts AS (
  SELECT *, sum(v) OVER (PARTITION BY referenceperiodyear, referenceperiod) AS total,
         sum(v) OVER (PARTITION BY referenceperiodyear, referenceperiod, entity_id) AS scheme_total
  FROM held)
SELECT referenceperiodyear, referenceperiod, issuer, sum(v) AS market_value, sum(impaired) AS impaired,
       count(*) AS schemes, CAST(sum(v) AS DOUBLE) / nullif(CAST(any_value(total) AS DOUBLE), 0) AS share,
       max(CASE WHEN scheme_total > 0 THEN CAST(v AS DOUBLE) / CAST(scheme_total AS DOUBLE) END) AS top_share
FROM parts GROUP BY referenceperiodyear, referenceperiod, issuer
"""
