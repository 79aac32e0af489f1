"""Reports over the account ledger, in which money can be followed from account to account."""

from __future__ import annotations

from ..operators import money_flow
from ..sources.tables import read_table


def account_day_statement(spark, tables_dir):
    return money_flow.account_day_statement(read_table(spark, tables_dir, "account_ledger"))


def receiver_balance_at_transfer(spark, tables_dir):
    return money_flow.receiver_balance_at_transfer(read_table(spark, tables_dir, "account_ledger"))


def pass_through_accounts(spark, tables_dir):
    return money_flow.pass_through_accounts(read_table(spark, tables_dir, "account_ledger"))


def round_trip_transfers(spark, tables_dir):
    return money_flow.round_trip_transfers(read_table(spark, tables_dir, "account_ledger"))


def fraud_money_trail(spark, tables_dir):
    return money_flow.fraud_money_trail(read_table(spark, tables_dir, "account_ledger"))


def fraud_closeness(spark, tables_dir):
    return money_flow.fraud_closeness(read_table(spark, tables_dir, "account_ledger"))


# Reference SQL (DuckDB dialect) over ``account_ledger``.

ACCOUNT_DAY_STATEMENT_SQL = """
WITH e AS (
  SELECT *, name_orig AS account, type IS NOT DISTINCT FROM 'CASH_IN' AS receives,
         old_balance_orig AS old, new_balance_orig AS new FROM account_ledger
  UNION ALL
  SELECT *, name_dest, type IS DISTINCT FROM 'CASH_IN', old_balance_dest, new_balance_dest
  FROM account_ledger WHERE name_orig IS DISTINCT FROM name_dest),
n AS (
  SELECT *, CAST(transaction_timestamp AS DATE) AS day,
         row_number() OVER (PARTITION BY account, day ORDER BY transaction_timestamp, ingested_at NULLS FIRST, transaction_id) AS i,
         count(*) OVER (PARTITION BY account, day) AS c
  FROM e WHERE account IS NOT NULL AND NOT starts_with(account, 'M'))
SELECT account, day, count(*) AS entries, max(old) FILTER (WHERE i = 1) AS opening_balance,
       CAST(coalesce(sum(amount) FILTER (WHERE receives), 0) AS DECIMAL(28,2)) AS money_in,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT receives), 0) AS DECIMAL(28,2)) AS money_out,
       max(new) FILTER (WHERE i = c) AS closing_balance,
       CAST(closing_balance - opening_balance - money_in + money_out AS DECIMAL(30,2)) AS unexplained
FROM n GROUP BY account, day
"""

RECEIVER_BALANCE_AT_TRANSFER_SQL = """
SELECT t.transaction_id, t.name_dest, t.amount, o.new_balance_orig AS own_balance, o.transaction_timestamp AS own_balance_at
FROM account_ledger t LEFT JOIN account_ledger o
  ON o.name_orig = t.name_dest AND o.new_balance_orig IS NOT NULL AND o.transaction_timestamp < t.transaction_timestamp
WHERE t.type = 'TRANSFER'
QUALIFY row_number() OVER (PARTITION BY t.transaction_id
                           ORDER BY o.transaction_timestamp DESC NULLS LAST, o.ingested_at DESC NULLS LAST, o.transaction_id DESC) = 1
"""

_FITS = ("{b}.transaction_timestamp <= {a}.transaction_timestamp + INTERVAL 24 HOUR "
         "AND {b}.amount <= {a}.amount AND {b}.amount >= {a}.amount * 0.9")

PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH i AS (
  SELECT *, EXISTS (SELECT 1 FROM account_ledger o WHERE o.type = 'CASH_OUT' AND o.name_dest IS NOT NULL
                    AND o.name_orig = t.name_dest AND o.transaction_timestamp >= t.transaction_timestamp
                    AND {_FITS.format(a="t", b="o")}) AS passed
  FROM account_ledger t WHERE type = 'TRANSFER' AND amount > 0 AND name_orig IS NOT NULL AND name_dest IS NOT NULL)
SELECT name_dest AS account, count(*) AS inflows, count(*) FILTER (WHERE passed) AS passed_inflows,
       CAST(sum(amount) FILTER (WHERE passed) AS DECIMAL(28,2)) AS passed_amount,
       count(DISTINCT name_orig) FILTER (WHERE passed) AS senders
FROM i GROUP BY name_dest HAVING passed_inflows > 0
"""


def _next(a: str, b: str) -> str:
    return (f"{b}.name_orig = {a}.name_dest AND {b}.transaction_timestamp > {a}.transaction_timestamp AND " + _FITS.format(a=a, b=b))


ROUND_TRIP_TRANSFERS_SQL = f"""
WITH t AS (SELECT * FROM account_ledger WHERE type = 'TRANSFER' AND amount > 0)
SELECT a.transaction_id AS transaction_1, b.transaction_id AS transaction_2, c.transaction_id AS transaction_3,
       NULL AS transaction_4, a.name_orig AS account, a.amount AS first_amount, c.amount AS returned_amount
FROM t a JOIN t b ON {_next("a", "b")} JOIN t c ON {_next("b", "c")}
WHERE c.name_dest = a.name_orig AND a.name_orig <> b.name_orig AND b.name_orig <> c.name_orig AND a.name_orig <> c.name_orig
UNION ALL
SELECT a.transaction_id, b.transaction_id, c.transaction_id, d.transaction_id, a.name_orig, a.amount, d.amount
FROM t a JOIN t b ON {_next("a", "b")} JOIN t c ON {_next("b", "c")} JOIN t d ON {_next("c", "d")}
WHERE d.name_dest = a.name_orig AND len(list_distinct([a.name_orig, b.name_orig, c.name_orig, d.name_orig])) = 4
"""

REFERENCE_SQL = {
    "account_day_statement": ACCOUNT_DAY_STATEMENT_SQL,
    "receiver_balance_at_transfer": RECEIVER_BALANCE_AT_TRANSFER_SQL,
    "pass_through_accounts": PASS_THROUGH_ACCOUNTS_SQL,
    "round_trip_transfers": ROUND_TRIP_TRANSFERS_SQL,
}
