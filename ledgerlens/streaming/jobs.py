"""Streaming jobs over the posting feed.

The feed is a folder that receives Parquet files of raw ``trans`` rows in
arrival (``loaded_at``) order. Each job reads it with Structured Streaming
under the declared schema and keeps its results in Parquet tables through
``foreachBatch``, with its progress in a checkpoint folder. Every batch
function is safe to run again for the same batch id, which is what
Structured Streaming does after a stop or a lost executor: results are
written to the partition of their batch id (a replay replaces, never
appends) and depend only on the batch itself and on earlier ones.

Jobs:

* :func:`start_ledger_ingest` - the deduplicated ledger table.
* :func:`start_flow_changes` - a change log of per-key posting counts and
  money flows (month or day grain), with corrections entered as the removal
  of the superseded version plus the new one; :func:`current_flows` folds
  it into the current figures.
* :func:`start_first_alerts` - one alert per key, its first qualifying
  arrival, whatever the order and number of the feed's files.

:func:`activity_sessions` derives activity sessions from the daily flows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions.codes import CREDIT, OUTFLOW_TYPES
from ledgerlens.operators.keyed import CHANGE, KeyedTable
from ledgerlens.operators.merge import read_batches, write_batch
from ledgerlens.sources.tables import TRANS

LARGE_AMOUNT = 100000  # alert threshold for large postings
SESSION_GAP_DAYS = 30  # quiet days that end an activity session


def read_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The posting feed at ``path`` as a stream, under the declared ``trans`` schema."""
    reader = spark.readStream.schema(TRANS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(feed: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, name: str) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- ledger ingest

def ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """The ledger kept at ``path``: the newest version of each posting."""
    return KeyedTable(spark, path, TRANS, "trans_id", [F.col("loaded_at").desc()])


def start_ledger_ingest(feed: DataFrame, ledger: str, checkpoint: str, *,
                        available_now: bool = True) -> StreamingQuery:
    """Merge every feed batch into the ledger table at ``ledger``."""
    table = ledger_table(feed.sparkSession, ledger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    return _start(feed, apply, checkpoint, available_now, "ledger_ingest")


# ---------------------------------------------------------------- flow change log

_FLOW_STATE = ("trans_id", "account_id", "date", "type", "amount", "loaded_at")


_FLOW_SCHEMA = StructType([TRANS[c] for c in _FLOW_STATE])
_CHANGES = "postings BIGINT, deposits DECIMAL(28,2), withdrawals DECIMAL(28,2)"


def flow_ledger(spark: SparkSession, state: str) -> KeyedTable:
    """The posting versions counted so far in the change log under ``state``."""
    return KeyedTable(spark, f"{state}/ledger", _FLOW_SCHEMA, "trans_id", [F.col("loaded_at").desc()], track_changes=True)


def flow_changes(changed: DataFrame, grain: list[Column]) -> DataFrame:
    """Signed changes to postings, deposits and withdrawals per ``grain`` key.

    ``changed`` holds the posting versions that a batch brought and those that they replaced. The first add themselves,
    the others are removed.
    """
    typ = F.upper(F.trim("type"))
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")) * F.col(CHANGE)
    zero = F.lit(0).cast("decimal(18,2)")
    return (changed.filter(F.col("trans_id").isNotNull() & F.col("account_id").isNotNull())
            .groupBy(*grain)
            .agg(F.sum(CHANGE).cast("long").alias("postings"),
                 F.sum(F.when(typ == CREDIT, amount).otherwise(zero)).cast("decimal(28,2)").alias("deposits"),
                 F.sum(F.when(typ.isin(*OUTFLOW_TYPES), amount).otherwise(zero)).cast("decimal(28,2)")
                 .alias("withdrawals")))


def flow_batch(batch: DataFrame, batch_id: int, state: str, grain: list[Column], ledger: KeyedTable | None = None) -> None:
    """Apply one feed batch to the flow change log kept under ``state``.

    One merge finds the new versions and the ones they replace, in the parts of the ledger that have the batch's keys.
    It starts from the versions stored before this batch, so a replay writes the same versions and the same changes
    again, wherever it was stopped.
    """
    ledger = ledger or flow_ledger(batch.sparkSession, state)
    ledger.merge(batch, batch_id)
    write_batch(flow_changes(ledger.changes(batch_id), grain), f"{state}/changes", batch_id)


def start_flow_changes(feed: DataFrame, state: str, checkpoint: str, grain: list[Column], *,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the flow change log under ``state`` current with the feed."""
    ledger = flow_ledger(feed.sparkSession, state)

    def apply(batch: DataFrame, batch_id: int) -> None:
        flow_batch(batch, batch_id, state, grain, ledger)

    return _start(feed, apply, checkpoint, available_now, "flow_changes")


def monthly_grain() -> list[Column]:
    return [F.col("account_id"), F.date_format("date", "yyyy-MM").alias("transaction_month")]


def daily_grain() -> list[Column]:
    return [F.col("account_id"), F.col("date")]


_KEY_TYPES = {"account_id": "BIGINT", "date": "DATE", "transaction_month": "STRING"}


def current_flows(spark: SparkSession, state: str, keys: list[str], together: str | None = None) -> DataFrame:
    """Current figures per key: the change log summed, keys without postings left out.

    ``together`` names a key whose rows are needed in one place afterwards. The sums are then made there, and a window
    over that key needs no shuffle of its own.
    """
    schema = StructType.fromDDL(", ".join(f"{k} {_KEY_TYPES[k]}" for k in keys) + ", " + _CHANGES)
    changes = read_batches(spark, f"{state}/changes", schema)
    return ((changes.repartition(together) if together else changes)
            .groupBy(*keys)
            .agg(F.sum("postings").alias("postings"), F.sum("deposits").alias("deposits"),
                 F.sum("withdrawals").alias("withdrawals"))
            .filter(F.col("postings") > 0))


def activity_sessions(daily: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Runs of posting days per account with no more than ``gap_days`` between neighbours.

    Works on the daily table (one row per account and posting day), so even
    an account that posts every day contributes at most one row per day to
    its window, however many postings it has.
    """
    by_day = Window.partitionBy("account_id").orderBy("date")
    starts = (daily.withColumn("_prev", F.lag("date").over(by_day))
              .withColumn("_new", (F.col("_prev").isNull()
                                   | (F.date_diff("date", "_prev") > gap_days)).cast("int"))
              .withColumn("_session", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow))))
    return (starts.groupBy("account_id", "_session")
            .agg(F.min("date").alias("session_start"), F.max("date").alias("session_end"),
                 F.sum("postings").cast("long").alias("postings"))
            .drop("_session"))


# ---------------------------------------------------------------- first alerts

def first_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``key`` with ``columns``: the first by ``order``.

    A minimum over a struct led by the order columns, so Spark combines it
    map-side: a key with a third of all rows still reaches the shuffle as
    one partial row per task, not as one huge window partition.
    """
    rest = [c for c in columns if c != key]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return (df.groupBy(key).agg(F.min(ordered).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in rest])
            .select(*columns))


Rule = tuple[str, Column, list[Column], list[str]]  # key, condition, order and columns of an alert


def alert_table(spark: SparkSession, path: str, rule: Rule) -> KeyedTable:
    """The alerts raised so far: one row per key, its first qualifying arrival.

    Feed files come in any order. If a later batch brings an earlier arrival, that one takes the row's place.
    """
    key, _, order, columns = rule
    return KeyedTable(spark, path, StructType([TRANS[c] for c in columns]), key, order)


def start_first_alerts(feed: DataFrame, alerts: str, checkpoint: str, rule: Rule, *,
                       available_now: bool = True) -> StreamingQuery:
    """Raise each key's alert once, on its first qualifying arrival."""
    key, qualifies, order, columns = rule
    table = alert_table(feed.sparkSession, alerts, rule)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(first_per_key(batch.filter(qualifies), key, order, columns), batch_id)

    return _start(feed, apply, checkpoint, available_now, f"alerts_by_{key}")


def overdraft_rule() -> Rule:
    """Key, condition, order and columns of the first-overdraft alert."""
    return ("account_id", F.col("account_id").isNotNull() & (F.col("balance") < 0),
            [F.col("loaded_at"), F.col("trans_id")],
            ["account_id", "trans_id", "date", "balance", "loaded_at"])


def large_amount_rule(threshold=LARGE_AMOUNT) -> Rule:
    """Key, condition, order and columns of the large-posting alert."""
    return ("trans_id", F.col("amount") >= F.lit(threshold).cast("decimal(18,2)"),
            [F.col("loaded_at")],
            ["trans_id", "account_id", "date", "amount", "loaded_at"])


# ---------------------------------------------------------------- complete runs
#
# Each ``run_*`` function processes everything in the feed at ``feed`` with
# state under ``state`` and returns the job's result table. Calling it again
# with the same ``state`` resumes from the checkpoint: files already
# processed are not read again, new ones are added.

def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ledger_ingest(spark: SparkSession, feed: str, state: str, *,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The deduplicated ledger: one row per ``trans_id``, its newest arrival."""
    _drain(start_ledger_ingest(read_feed(spark, feed, files_per_trigger), f"{state}/ledger",
                               f"{state}/checkpoint"))
    return ledger_table(spark, f"{state}/ledger").read()


def _run_flows(spark: SparkSession, feed: str, state: str, grain: list[Column],
               files_per_trigger: int | None) -> None:
    _drain(start_flow_changes(read_feed(spark, feed, files_per_trigger), f"{state}/flows",
                              f"{state}/checkpoint", grain))


def run_monthly_flows(spark: SparkSession, feed: str, state: str, *,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Postings, deposits and withdrawals per account and posting month."""
    _run_flows(spark, feed, state, monthly_grain(), files_per_trigger)
    return (current_flows(spark, f"{state}/flows", ["account_id", "transaction_month"])
            .select("account_id", "transaction_month", F.col("postings").cast("long").alias("postings"),
                    F.col("deposits").cast("decimal(28,2)").alias("deposits"),
                    F.col("withdrawals").cast("decimal(28,2)").alias("withdrawals")))


def _daily(spark: SparkSession, feed: str, state: str, files_per_trigger: int | None,
           together: str | None = None) -> DataFrame:
    _run_flows(spark, feed, state, daily_grain(), files_per_trigger)
    return current_flows(spark, f"{state}/flows", ["account_id", "date"], together)


def run_daily_account_activity(spark: SparkSession, feed: str, state: str, *,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Postings and net flow (deposits minus withdrawals) per account and posting day."""
    daily = _daily(spark, feed, state, files_per_trigger)
    return daily.select("account_id", "date", F.col("postings").cast("long").alias("postings"),
                        (F.col("deposits") - F.col("withdrawals")).cast("decimal(28,2)").alias("net_amount"))


def run_activity_sessions(spark: SparkSession, feed: str, state: str, *,
                          gap_days: int = SESSION_GAP_DAYS, files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per account, from the daily flows the stream keeps current."""
    daily = _daily(spark, feed, state, files_per_trigger, together="account_id")
    return activity_sessions(daily, gap_days).select("account_id", "session_start", "session_end",
                                                     "postings")


def _run_alerts(spark: SparkSession, feed: str, state: str, rule, files_per_trigger: int | None) -> DataFrame:
    _drain(start_first_alerts(read_feed(spark, feed, files_per_trigger), f"{state}/alerts", f"{state}/checkpoint", rule))
    return alert_table(spark, f"{state}/alerts", rule).read()


def run_overdraft_alerts(spark: SparkSession, feed: str, state: str, *,
                         files_per_trigger: int | None = None) -> DataFrame:
    """One alert per account: its first overdrawn arrival."""
    return _run_alerts(spark, feed, state, overdraft_rule(), files_per_trigger)


def run_large_transaction_alerts(spark: SparkSession, feed: str, state: str, *,
                                 threshold=LARGE_AMOUNT, files_per_trigger: int | None = None) -> DataFrame:
    """One alert per posting whose amount reaches ``threshold``: its first such arrival."""
    return _run_alerts(spark, feed, state, large_amount_rule(threshold), files_per_trigger)
