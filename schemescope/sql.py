"""Reference SQL of the queries whose result SQL can state, keyed by query name.

Each statement lives beside the code of its query and is collected here; the
tests run it with DuckDB over the same Parquet tables (registered as views by
table name) and compare with the Spark result.
"""

from __future__ import annotations

from .operators import filing_sql, histories_sql, quality, register, submissions
from .sources import workbooks

ORACLE_SQL: dict[str, str] = {
    "latest_batch": filing_sql.LATEST_BATCH_SQL,
    "current_period": filing_sql.CURRENT_PERIOD_SQL,
    "kri04_lack_of_communication": filing_sql.KRI04_LACK_OF_COMMUNICATION_SQL,
    "kri05_inaccurate_information": filing_sql.KRI05_INACCURATE_INFORMATION_SQL,
    "kri06_retiree_communication": filing_sql.KRI06_RETIREE_COMMUNICATION_SQL,
    "employer_remittances": filing_sql.EMPLOYER_REMITTANCES_SQL,
    "kri01_late_contributions": filing_sql.KRI01_LATE_CONTRIBUTIONS_SQL,
    "stream_contribution_totals": filing_sql.STREAM_CONTRIBUTION_TOTALS_SQL,
    "correction_filings": filing_sql.CORRECTION_FILINGS_SQL,
    "repeated_staged_rows": quality.REPEATED_STAGED_ROWS_SQL,
    "missing_returns": quality.MISSING_RETURNS_SQL,
    "contribution_gaps": histories_sql.CONTRIBUTION_GAPS_SQL,
    "complaint_cases": histories_sql.COMPLAINT_CASES_SQL,
    "portfolio_movements": histories_sql.PORTFOLIO_MOVEMENTS_SQL,
    "member_accounts": histories_sql.MEMBER_ACCOUNTS_SQL,
    "issuer_exposure": histories_sql.ISSUER_EXPOSURE_SQL,
    "scheme_providers": register.SCHEME_PROVIDERS_SQL,
    "dim_scheme": register.DIM_SCHEME_SQL,
    "dim_trustee": register.DIM_TRUSTEE_SQL,
    "dim_scheme_type": register.DIM_SCHEME_TYPE_SQL,
    "flag_returned": workbooks.FLAG_RETURNED_SQL,
    "flag_corrupt": workbooks.FLAG_CORRUPT_SQL,
    "refresh_field_rules": submissions.REFRESH_FIELD_RULES_SQL,
    "error_codes": submissions.ERROR_CODES_SQL,
}
