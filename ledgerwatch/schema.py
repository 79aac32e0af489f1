"""Column lists, types and domain values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five transaction types of the source system, and the two outbound ones.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
OUTBOUND_TYPES = ("TRANSFER", "CASH_OUT")

# Risk levels, most severe first; the first matching rule decides.
RISK_LEVELS = (
    "CONFIRMED_FRAUD",
    "SUSPICIOUS_DRAIN",
    "SUSPICIOUS_SPIKE",
    "FLAGGED",
    "HIGH_VELOCITY",
    "LOW",
)
# Levels an analyst reviews first.
HIGH_RISK_LEVELS = ("CONFIRMED_FRAUD", "SUSPICIOUS_DRAIN", "SUSPICIOUS_SPIKE")
# Levels that mean the sender's balance was drained.
DRAIN_LEVELS = ("SUSPICIOUS_DRAIN", "CONFIRMED_FRAUD")

# The 11 columns of the source CSV export (note "oldbalanceOrg").
CSV_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)
CSV_COLUMNS = tuple(f.name for f in CSV_SCHEMA.fields)

# CSV name -> event name.
CSV_TO_EVENT = {
    "step": "step",
    "type": "type",
    "amount": "amount",
    "nameOrig": "name_orig",
    "oldbalanceOrg": "old_balance_orig",
    "newbalanceOrig": "new_balance_orig",
    "nameDest": "name_dest",
    "oldbalanceDest": "old_balance_dest",
    "newbalanceDest": "new_balance_dest",
    "isFraud": "is_fraud",
    "isFlaggedFraud": "is_flagged_fraud",
}
MONEY_CSV_COLUMNS = ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

# The 14 keys of a landed event, in producer order, with their JSON-side types.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("name_orig", T.StringType()),
        T.StructField("old_balance_orig", T.DoubleType()),
        T.StructField("new_balance_orig", T.DoubleType()),
        T.StructField("name_dest", T.StringType()),
        T.StructField("old_balance_dest", T.DoubleType()),
        T.StructField("new_balance_dest", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("is_flagged_fraud", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)
EVENT_KEYS = tuple(f.name for f in EVENT_SCHEMA.fields)

MONEY = T.DecimalType(18, 2)

# Typed event columns: JSON key, output column, Spark type.
TYPED_FIELDS = (
    ("transaction_id", "transaction_id", T.StringType()),
    ("step", "step", T.IntegerType()),
    ("type", "type", T.StringType()),
    ("amount", "amount", MONEY),
    ("name_orig", "name_orig", T.StringType()),
    ("old_balance_orig", "old_balance_orig", MONEY),
    ("new_balance_orig", "new_balance_orig", MONEY),
    ("name_dest", "name_dest", T.StringType()),
    ("old_balance_dest", "old_balance_dest", MONEY),
    ("new_balance_dest", "new_balance_dest", MONEY),
    ("is_fraud", "is_fraud", T.IntegerType()),
    ("is_flagged_fraud", "is_flagged_fraud", T.IntegerType()),
    ("timestamp", "transaction_timestamp", T.TimestampNTZType()),
    ("ingested_at", "ingested_at", T.TimestampNTZType()),
)
TYPED_COLUMNS = tuple(name for _, name, _ in TYPED_FIELDS)
TYPED_SCHEMA = T.StructType([T.StructField(n, t) for _, n, t in TYPED_FIELDS])

FEATURE_FIELDS = (
    ("avg_last_10_txns", T.DecimalType(22, 6)),
    ("txn_count_last_hour", T.LongType()),
    ("balance_drain_ratio", T.DecimalType(24, 4)),
    ("risk_level", T.StringType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("transaction_date", T.DateType()),
)
FACT_SCHEMA = T.StructType(
    list(TYPED_SCHEMA.fields) + [T.StructField(n, t) for n, t in FEATURE_FIELDS]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Columns the fact table is clustered by, so filters on them skip files.
CLUSTER_COLUMNS = ("type", "is_fraud")
# Directory levels of the stored fact table: the cluster columns, then the
# transaction date, so that a refresh rewrites only the dates it touches.
LAYOUT_COLUMNS = (*CLUSTER_COLUMNS, "transaction_date")

# The dashboard's six input columns.
REPORT_COLUMNS = ("type", "risk_level", "hour_of_day", "amount", "is_fraud", "transaction_date")
