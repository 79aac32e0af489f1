"""Money followed from account to account over a ledger of transactions.

One row passes on another's money when the account that received the first
sends between 90% and 100% of it within a day.  Such rows are found by an equal
join on account, day and amount band, so only rows of about the same time and
amount meet, even for an account with a third of all rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import epoch_micros
from ..schema import OUTBOUND_TYPES
from ..sources.tables import materialize, remove_scratch

LEAST_SHARE = Decimal("0.9")
WITHIN_HOURS = 24
_SPAN = WITHIN_HOURS * 3_600_000_000


def _between_accounts(ledger: DataFrame, *types: str) -> DataFrame:
    return ledger.where(
        F.col("type").isin(*types) & (F.col("amount") > 0) & F.col("name_orig").isNotNull() & F.col("name_dest").isNotNull()
    )


def _band(amount: Column) -> Column:
    """Amounts in steps of the least share."""
    return F.floor(F.ln(amount.cast("double")) / -math.log(LEAST_SHARE)).cast("int")


def _sent(account: str, at: str, amount: str) -> list[Column]:
    """The meeting place of money that an account sends."""
    return [F.col(account).alias("_account"), F.floor(epoch_micros(at) / _SPAN).alias("_day"), _band(F.col(amount)).alias("_band")]


def _could_go_on(df: DataFrame, account: str, at: str, amount: str) -> DataFrame:
    """One row per meeting place where money received could be passed on."""
    day, high = F.floor(epoch_micros(at) / _SPAN), F.col(amount)
    return df.select("*", F.col(account).alias("_account"), F.explode(F.array(day, day + 1)).alias("_day")).select(
        "*", F.explode(F.sequence(_band(high * F.lit(LEAST_SHARE)), _band(high))).alias("_band")
    )


def _passes_on(at: str, amount: str, later_at: str, later_amount: str, strictly: bool = False) -> Column:
    """Whether the later row's time and amount fit the earlier one's."""
    wait = epoch_micros(later_at) - epoch_micros(at)
    return (
        ((wait > 0) if strictly else (wait >= 0)) & (wait <= _SPAN)
        & (F.col(later_amount) <= F.col(amount)) & (F.col(later_amount) >= F.col(amount) * F.lit(LEAST_SHARE))
    )


_PLACE = ["_account", "_day", "_band"]


def pass_through_accounts(ledger: DataFrame) -> DataFrame:
    """Accounts that cash out about what a transfer brought them, within a day of it.

    One row per account with such a transfer: all its ``inflows``, the passed ones, their amount and
    their distinct senders.  Whether a transfer is passed through depends on its account, time and
    amount alone, so each combination is looked up once, against distinct cash-outs.
    """
    inflows = _between_accounts(ledger, "TRANSFER").select("name_dest", "transaction_timestamp", "amount", "name_orig")
    cashed = _between_accounts(ledger, "CASH_OUT").select(
        *_sent("name_orig", "transaction_timestamp", "amount"), F.col("transaction_timestamp").alias("_out_at"), F.col("amount").alias("_out")
    ).distinct()
    keys = ["name_dest", "transaction_timestamp", "amount"]
    kinds = _could_go_on(inflows.select(*keys).distinct(), *keys)
    fits = _passes_on("transaction_timestamp", "amount", "_out_at", "_out")
    same = [kinds[c] == cashed[c] for c in _PLACE]
    passed = kinds.join(cashed, [*same, fits], "left_semi").select(*keys).distinct().withColumn("_passed", F.lit(True))
    return (
        inflows.join(passed, keys, "left")
        .groupBy(F.col("name_dest").alias("account"))
        .agg(
            F.count(F.lit(1)).alias("inflows"),
            F.count("_passed").alias("passed_inflows"),
            F.sum(F.when(F.col("_passed"), F.col("amount"))).cast("decimal(28,2)").alias("passed_amount"),
            F.count_distinct(F.when(F.col("_passed"), F.col("name_orig"))).alias("senders"),
        )
        .where("passed_inflows > 0")
    )


def fraud_money_trail(ledger: DataFrame) -> DataFrame:
    """Every transaction that confirmed fraud's money went through, with the fewest steps from a fraud.

    One row per transaction: transaction_id, steps (0 for the frauds), name_dest (the account
    reached) and amount.  Each round looks only for rows that pass on what the last round found, and
    is written to the shared work folder, so a lost executor repeats one round at most.
    """
    spark, made = ledger.sparkSession, []
    columns = ["transaction_id", "name_dest", "transaction_timestamp", "amount"]
    rows = _between_accounts(ledger, *OUTBOUND_TYPES)
    placed = materialize(rows.select(*columns, "is_fraud", *_sent("name_orig", "transaction_timestamp", "amount")), spark, "trail-rows", made)
    newest = materialize(placed.where("is_fraud = 1").select(*columns, F.lit(0).alias("steps")), spark, "trail")
    trail, steps = newest, 0
    while newest.limit(1).count():
        steps += 1
        kinds = newest.select(
            F.col("name_dest").alias("_to"), F.col("transaction_timestamp").alias("_at"), F.col("amount").alias("_in")
        ).distinct()
        kinds = _could_go_on(kinds, "_to", "_at", "_in")
        same = [placed[c] == kinds[c] for c in _PLACE]
        reached = placed.join(kinds, [*same, _passes_on("_at", "_in", "transaction_timestamp", "amount")], "left_semi")
        fresh = reached.join(trail.select("transaction_id"), "transaction_id", "left_anti")
        newest = materialize(fresh.select(*columns, F.lit(steps).alias("steps")), spark, "trail")
        trail = trail.unionByName(newest)
    remove_scratch(spark, made)
    return trail.select("transaction_id", "steps", "name_dest", "amount")


def round_trip_transfers(ledger: DataFrame) -> DataFrame:
    """Transfers that bring money back to its first sender over two or three other accounts.

    Each transfer passes on the one before, later and within a day.  Pairs of such transfers are
    found once; a round trip is then a pair and a transfer, or two pairs, that share both ends.  So
    no path is followed that can't close.
    """
    transfers = _between_accounts(ledger, "TRANSFER").where("name_orig <> name_dest").select(
        "transaction_id", "name_orig", "name_dest", "amount", "transaction_timestamp"
    )
    senders, receivers = transfers.select("name_orig"), transfers.select("name_dest")
    transfers = transfers.join(senders.select(F.col("name_orig").alias("name_dest")).distinct(), "name_dest", "left_semi")
    transfers = transfers.join(receivers.select(F.col("name_dest").alias("name_orig")).distinct(), "name_orig", "left_semi")
    transfers = materialize(transfers, ledger.sparkSession, "transfers")

    def renamed(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed({c: c + suffix for c in df.columns if c not in _PLACE})

    def follows(last: str, next_: str) -> Column:
        return _passes_on(f"transaction_timestamp{last}", f"amount{last}", f"transaction_timestamp{next_}", f"amount{next_}", True)

    first = renamed(_could_go_on(transfers, "name_dest", "transaction_timestamp", "amount"), "_1")
    second = renamed(transfers.select("*", *_sent("name_orig", "transaction_timestamp", "amount")), "_2")
    pairs = first.join(second, _PLACE).where(follows("_1", "_2") & (F.col("name_orig_1") != F.col("name_dest_2"))).drop(*_PLACE)
    pairs = materialize(pairs, ledger.sparkSession, "transfer-pairs")
    third = renamed(transfers, "_3")
    closes = (F.col("name_orig_3") == F.col("name_dest_2")) & (F.col("name_dest_3") == F.col("name_orig_1"))
    of_three = pairs.join(third, closes & follows("_2", "_3")).withColumns(
        {"transaction_id_4": F.lit(None).cast("string"), "_returned": F.col("amount_3")}
    )
    last = pairs.withColumnsRenamed({c: c[:-1] + str(int(c[-1]) + 2) for c in pairs.columns})
    others_differ = F.col("name_orig_2") != F.col("name_orig_4")
    closes = (F.col("name_orig_3") == F.col("name_dest_2")) & (F.col("name_dest_4") == F.col("name_orig_1"))
    of_four = pairs.join(last, closes & others_differ & follows("_2", "_3")).withColumn("_returned", F.col("amount_4"))
    columns = [F.col(f"transaction_id_{i}").alias(f"transaction_{i}") for i in range(1, 5)]
    columns += [F.col("name_orig_1").alias("account"), F.col("amount_1").alias("first_amount"), F.col("_returned").alias("returned_amount")]
    return of_three.select(*columns).unionByName(of_four.select(*columns))


def receiver_balance_at_transfer(ledger: DataFrame) -> DataFrame:
    """Each transfer with the balance that the receiver's own latest earlier transaction left.

    Only the last own row of each account and time can be the answer, and all transfers to an account
    at one time share it.  So the search runs over distinct times per account, not over rows.
    """
    transfers = ledger.where("type = 'TRANSFER'").select("transaction_id", "name_dest", "amount", "transaction_timestamp")
    own = ledger.where("name_orig is not null and new_balance_orig is not null").groupBy(
        F.col("name_orig").alias("_account"), F.col("transaction_timestamp").alias("_at")
    ).agg(F.max(F.struct("ingested_at", "transaction_id", "new_balance_orig")).alias("_last"))
    own = own.select("_account", "_at", F.struct(F.col("_last.new_balance_orig").alias("balance"), F.col("_at").alias("at")).alias("_own"))
    asked = transfers.where("name_dest is not null").select(F.col("name_dest").alias("_account"), F.col("transaction_timestamp").alias("_at")).distinct()
    times = own.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("_account").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    micros = times.withColumn("_time", F.col("_at")).withColumn("_at", epoch_micros("_at"))
    found = micros.select("_account", "_time", "_asked", F.last("_own", ignorenulls=True).over(before).alias("_own")).where("_asked")
    same = (transfers["name_dest"] == found["_account"]) & (transfers["transaction_timestamp"] == found["_time"])
    return transfers.join(found, same, "left").select(
        "transaction_id", "name_dest", "amount", F.col("_own.balance").alias("own_balance"), F.col("_own.at").alias("own_balance_at")
    )


def account_day_statement(ledger: DataFrame) -> DataFrame:
    """Per account and day: opening balance, money in and out, closing balance and what these leave unexplained.

    Merchants, whose names start with M, hold no balance and have no statement.  First and last
    entries are grouped minimums and maximums, so a busy account's day is never sorted.
    """
    into_sender = F.col("type").eqNullSafe("CASH_IN")

    def entry(side: str, receives: Column) -> Column:
        return F.struct(
            F.col(f"name_{side}").alias("account"), receives.alias("receives"),
            F.col(f"old_balance_{side}").alias("old"), F.col(f"new_balance_{side}").alias("new"),
        )

    sides = F.array(
        entry("orig", into_sender),
        F.when(~F.col("name_orig").eqNullSafe(F.col("name_dest")), entry("dest", ~into_sender)),
    )
    entries = ledger.select("transaction_timestamp", "ingested_at", "transaction_id", "amount", F.explode(sides).alias("e")).where(
        F.col("e.account").isNotNull() & ~F.startswith(F.col("e.account"), F.lit("M"))
    )
    place = ["transaction_timestamp", "ingested_at", "transaction_id"]

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    days = entries.groupBy(F.col("e.account").alias("account"), F.to_date("transaction_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min(F.struct(*place, F.col("e.old").alias("balance"))).alias("_first"),
        total(F.col("e.receives")).alias("money_in"),
        total(~F.col("e.receives")).alias("money_out"),
        F.max(F.struct(*place, F.col("e.new").alias("balance"))).alias("_last"),
    )
    opening, closing = F.col("_first.balance"), F.col("_last.balance")
    return days.select(
        "account", "day", "entries", opening.alias("opening_balance"), "money_in", "money_out", closing.alias("closing_balance"),
        (closing - opening - F.col("money_in") + F.col("money_out")).cast("decimal(30,2)").alias("unexplained"),
    )


def fraud_closeness(ledger: DataFrame, rounds: int = 10, restart: float = 0.15) -> DataFrame:
    """How closely each account is tied to confirmed fraud by its transfers and cash-outs.

    A random walk starts at the accounts of confirmed frauds, follows links in proportion to their
    number of transactions and starts again with probability ``restart``; closeness is where it is
    after ``rounds`` steps.  Links are counted once per pair of accounts, and each round adds up
    shares map-side, so a busy account sends one row per neighbour.  No fraud gives no rows.
    """
    spark = ledger.sparkSession
    rows = ledger.where(F.col("type").isin(*OUTBOUND_TYPES) & (F.col("name_orig") != F.col("name_dest")))
    ends = F.explode(F.array(F.struct(F.col("name_orig").alias("u"), F.col("name_dest").alias("v")), F.struct(F.col("name_dest").alias("u"), F.col("name_orig").alias("v"))))
    links = rows.select(ends.alias("e"), "is_fraud").groupBy("e.u", "e.v").agg(
        F.count(F.lit(1)).alias("w"), F.max(F.coalesce(F.col("is_fraud") == 1, F.lit(False))).alias("fraud")
    )
    links = materialize(links, spark, "links")
    accounts = links.groupBy("u").agg(F.sum("w").alias("total"), F.max("fraud").alias("is_seed"))
    accounts = materialize(accounts, spark, "linked-accounts")
    seeds = accounts.where("is_seed").count()
    start = F.when(F.col("is_seed"), F.lit(1.0 / max(seeds, 1))).otherwise(F.lit(0.0))
    shares = materialize(
        links.join(accounts.select("u", "total"), "u").select("u", F.col("v").alias("to"), (F.col("w") / F.col("total")).alias("share")), spark, "link-shares"
    )
    rank = accounts.where(F.lit(seeds > 0)).select("u", "is_seed", start.alias("r"))
    made: list[str] = []
    for _ in range(rounds):
        passed = shares.join(rank.where("r > 0").select("u", "r"), "u").groupBy(F.col("to").alias("u")).agg(F.sum(F.col("r") * F.col("share")).alias("_in"))
        moved = rank.select("u", "is_seed").join(passed, "u", "left")
        rank = materialize(moved.select("u", "is_seed", (restart * start + (1 - restart) * F.coalesce("_in", F.lit(0.0))).alias("r")), spark, "closeness", made)
        remove_scratch(spark, made[:-1])
        del made[:-1]
    return rank.select(F.col("u").alias("account"), "is_seed", F.col("r").alias("closeness"))
