"""Reference SQL (DuckDB) for the filing rule, used to test the Spark plans.

Tables are registered as views under their names. ``FILED_CTE`` builds the
shared steps for one staged return: normalised rows, batch times, the per-batch
summary, the newest batch per period and the current period per entity.
"""

from __future__ import annotations

MONTHS_VALUES = ("(VALUES ('January',1),('February',2),('March',3),('April',4),('May',5),('June',6),"
                 "('July',7),('August',8),('September',9),('October',10),('November',11),('December',12)) "
                 "AS months(name, m)")


def filed_cte(table: str, extra: str = "") -> str:
    """CTEs r (rows), s (summary), newest, cur for one staged return."""
    cols = (", " + extra) if extra else ""
    return f"""
r AS (
  SELECT upper(trim(entity_id)) AS entity_id, referenceperiodyear,
         upper(substr(trim(referenceperiod), 1, 1)) || lower(substr(trim(referenceperiod), 2)) AS referenceperiod,
         batch_id, row_no, loaded_at{cols}
  FROM {table}),
bt AS (SELECT batch_id, min(loaded_at) AS batch_time FROM r GROUP BY batch_id),
s AS (
  SELECT entity_id, referenceperiodyear, referenceperiod, r.batch_id, count(*) AS rows, max(row_no) AS last_row,
         any_value(bt.batch_time) AS batch_time
  FROM r JOIN bt ON r.batch_id = bt.batch_id
  GROUP BY entity_id, referenceperiodyear, referenceperiod, r.batch_id),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, referenceperiodyear, referenceperiod
                                 ORDER BY batch_time DESC, batch_id DESC) AS rn FROM s) WHERE rn = 1),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY batch_time DESC, batch_id DESC,
                                 last_row DESC) AS rn FROM s) WHERE rn = 1),
filed AS (
  SELECT r.* FROM r JOIN newest n ON r.entity_id = n.entity_id AND r.referenceperiodyear = n.referenceperiodyear
    AND r.referenceperiod = n.referenceperiod AND r.batch_id = n.batch_id)"""


LATEST_BATCH_SQL = f"""
WITH {filed_cte('contributions')}
SELECT entity_id, referenceperiodyear, referenceperiod, batch_id, rows FROM newest
"""


def _current_one(table: str, code: str) -> str:
    return f"""
SELECT * FROM (
WITH {filed_cte(table)}
SELECT '{code}' AS dataset, cur.entity_id, cur.referenceperiodyear, cur.referenceperiod,
       months.m AS month,
       CASE WHEN months.m IS NOT NULL THEN 'Q' || CAST((months.m + 2) // 3 AS VARCHAR)
            WHEN lower(cur.referenceperiod) IN ('q1', 'q2', 'q3', 'q4') THEN upper(cur.referenceperiod) END
         AS quarter,
       cur.batch_id
FROM cur LEFT JOIN {MONTHS_VALUES} ON months.name = cur.referenceperiod)"""


CURRENT_PERIOD_SQL = " UNION ALL ".join(
    _current_one(t, c) for t, c in [("contributions", "0404"), ("complaints", "0601"), ("holdings", "0302"),
                                    ("accrued_benefits", "0405")])

def complaint_quarter_sql(kri: str, predicate: str, score: str) -> str:
    """An indicator counting the current quarter's complaints that match ``predicate``."""
    return f"""
WITH {filed_cte('complaints', 'type_of_complaints, employment_status')},
q AS (
  SELECT cur.entity_id, cur.referenceperiodyear,
         CASE WHEN months.m IS NOT NULL THEN (months.m + 2) // 3
              WHEN lower(cur.referenceperiod) IN ('q1', 'q2', 'q3', 'q4') THEN CAST(substr(cur.referenceperiod, 2) AS INT)
         END AS quarter
  FROM cur LEFT JOIN {MONTHS_VALUES} ON months.name = cur.referenceperiod
  WHERE cur.entity_id IN (SELECT scheme_id FROM schemes)),
fq AS (
  SELECT filed.*, CASE WHEN mm.m IS NOT NULL THEN (mm.m + 2) // 3
                       WHEN lower(filed.referenceperiod) IN ('q1', 'q2', 'q3', 'q4')
                         THEN CAST(substr(filed.referenceperiod, 2) AS INT) END AS quarter
  FROM filed LEFT JOIN (SELECT * FROM {MONTHS_VALUES}) mm ON mm.name = filed.referenceperiod),
counts AS (
  SELECT q.entity_id, q.referenceperiodyear, q.quarter, count(*) FILTER (WHERE {predicate}) AS n
  FROM q JOIN fq ON q.entity_id = fq.entity_id AND q.referenceperiodyear = fq.referenceperiodyear
                AND q.quarter = fq.quarter
  GROUP BY q.entity_id, q.referenceperiodyear, q.quarter)
SELECT entity_id, referenceperiodyear, 'Q' || CAST(quarter AS VARCHAR) AS referenceperiod,
       '{kri}' AS kri_id, CAST(n AS DOUBLE) AS metric, {score} AS score
FROM counts
"""


LACK = "lower(trim(fq.type_of_complaints)) = 'lack of communication'"
FOUR_BANDS = "CASE WHEN n <= 4 THEN 1 WHEN n <= 10 THEN 2 WHEN n <= 20 THEN 3 ELSE 4 END"
KRI04_LACK_OF_COMMUNICATION_SQL = complaint_quarter_sql("KRI_ID_0004", LACK, FOUR_BANDS)
KRI05_INACCURATE_INFORMATION_SQL = complaint_quarter_sql(
    "KRI_ID_0005", "lower(trim(fq.type_of_complaints)) = 'inaccurate information to scheme members'",
    "CASE WHEN n = 0 THEN 1 ELSE 4 END")
KRI06_RETIREE_COMMUNICATION_SQL = complaint_quarter_sql(
    "KRI_ID_0006", LACK + " AND lower(trim(fq.employment_status)) = '59 years and above(upcoming retiree)'",
    FOUR_BANDS)

EMPLOYER_REMITTANCES_SQL = f"""
WITH {filed_cte('contributions', 'contribution_amount, employee_number, employer_name, contributions_receipt_date')}
SELECT entity_id, referenceperiodyear, referenceperiod, trim(employer_name) AS employer_name,
       CAST(sum(contribution_amount) AS DECIMAL(38,2)) AS amount,
       count(DISTINCT employee_number) AS members,
       max(CASE WHEN regexp_full_match(trim(contributions_receipt_date), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
                THEN day(try_strptime(trim(contributions_receipt_date), '%d/%m/%Y')) END) AS latest_day,
       max(CASE WHEN regexp_full_match(trim(contributions_receipt_date), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
                THEN day(try_strptime(trim(contributions_receipt_date), '%d/%m/%Y')) END) > 14 AS late
FROM filed
WHERE entity_id IN (SELECT scheme_id FROM schemes)
GROUP BY entity_id, referenceperiodyear, referenceperiod, trim(employer_name)
"""

KRI01_LATE_CONTRIBUTIONS_SQL = f"""
WITH {filed_cte('contributions', 'contributions_receipt_date')},
m AS (
  SELECT filed.entity_id,
         max(CASE WHEN regexp_full_match(trim(contributions_receipt_date), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
                  THEN day(try_strptime(trim(contributions_receipt_date), '%d/%m/%Y')) END) AS metric
  FROM filed JOIN cur ON filed.entity_id = cur.entity_id AND filed.referenceperiodyear = cur.referenceperiodyear
                     AND filed.referenceperiod = cur.referenceperiod
  GROUP BY filed.entity_id)
SELECT cur.entity_id, cur.referenceperiodyear, cur.referenceperiod, 'KRI_ID_0001' AS kri_id,
       CAST(m.metric AS DOUBLE) AS metric, CASE WHEN m.metric <= 14 THEN 1 ELSE 4 END AS score
FROM cur JOIN m ON cur.entity_id = m.entity_id
WHERE m.metric IS NOT NULL AND cur.entity_id IN (SELECT scheme_id FROM schemes)
"""

STREAM_CONTRIBUTION_TOTALS_SQL = """
SELECT upper(trim(entity_id)) AS entity_id, referenceperiodyear,
       upper(substr(trim(referenceperiod), 1, 1)) || lower(substr(trim(referenceperiod), 2)) AS referenceperiod,
       CAST(sum(contribution_amount) AS DECIMAL(38,2)) AS amount, count(*) AS rows,
       count(DISTINCT batch_id) AS batches
FROM contributions GROUP BY 1, 2, 3
"""


def _correction_one(table: str) -> str:
    return f"""
SELECT * FROM (
WITH rows AS (
  SELECT t.reportcode, t.batch_id, t.row_no, t.loaded_at, t.entity_id,
         t.referenceperiodyear * 12 + months.m - 1 AS pidx
  FROM {table} t LEFT JOIN (SELECT lower(name) AS name, m FROM {MONTHS_VALUES})
    AS months ON lower(trim(t.referenceperiod)) = months.name),
b AS (
  SELECT reportcode AS dataset, batch_id, upper(trim(arg_min(entity_id, row_no))) AS entity_id,
         max(pidx) AS period_index, min(loaded_at) AS batch_time
  FROM rows GROUP BY reportcode, batch_id),
w AS (
  SELECT *, max(period_index) OVER (PARTITION BY dataset, entity_id ORDER BY batch_time, batch_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM b WHERE period_index IS NOT NULL)
SELECT dataset, batch_id, entity_id, CAST(period_index AS BIGINT) AS period_index,
       CAST(latest_before AS BIGINT) AS latest_before,
       CAST(date_diff('day', last_day(make_date(CAST(period_index // 12 AS BIGINT),
                                                CAST(period_index % 12 + 1 AS BIGINT), 1)),
                      CAST(batch_time AS DATE)) AS BIGINT) AS lag_days
FROM w WHERE latest_before > period_index)"""


CORRECTION_FILINGS_SQL = " UNION ALL ".join(
    _correction_one(t) for t in ["contributions", "complaints", "holdings", "accrued_benefits"])
