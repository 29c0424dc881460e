"""Plain-SQL statements (DuckDB dialect) of queries whose result SQL can state.

They read the input tables as views under their own names and serve as independent
checks of the Spark jobs. The ledger statement lives in ``fee_ledger.sql``; the reports
over the ledger are written against a relation named ``ledger`` and wrapped here.
"""

from __future__ import annotations

from pathlib import Path

from feeledger.plans.accounts import ACCOUNT_SQL
from feeledger.plans.reports import REPORT_SQL

_HERE = Path(__file__).resolve().parent


def fee_ledger_sql() -> str:
    return (_HERE / "fee_ledger.sql").read_text()


def over_ledger(select_sql: str) -> str:
    """A report statement with the ledger statement as its ``ledger`` relation."""
    return f"WITH ledger AS (\n{fee_ledger_sql()}\n)\nSELECT * FROM (\n{select_sql}\n)"


def oracle_statements() -> dict[str, str]:
    out = {"fee_ledger": fee_ledger_sql()}
    for name, sql in (REPORT_SQL | ACCOUNT_SQL).items():
        out[name] = over_ledger(sql)
    return out
