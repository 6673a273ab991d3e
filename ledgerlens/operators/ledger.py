"""The valid ledger: one row per posting, its latest arrival, codes cleaned.

The feed delivers some postings twice (exact copies) and re-sends some later
as corrections with the same ``trans_id`` and a later ``loaded_at``. The
latest arrival of each ``trans_id`` is the valid one. Every analysis reads
the ledger, not the raw feed.

Plan: one hash shuffle on ``trans_id`` and a sort within each partition,
keeping the first row per key (Spark plans this as a group-limited window).
``trans_id`` is unique apart from the rare copies, so the shuffle carries no
hot key. Because the reduction is a filter on a window rather than an
aggregate of whole rows, Catalyst still prunes unused columns (the long
``memo`` text, for one) out of the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.codes import clean_code
from ledgerlens.sources.storage import reliable_checkpoint

CODE_COLUMNS = ("type", "operation", "k_symbol")


def latest_versions(trans: DataFrame) -> DataFrame:
    """One row per ``trans_id``: the arrival with the greatest ``loaded_at``.

    Rows sharing ``trans_id`` and ``loaded_at`` are identical copies, so the
    choice among them does not change the result. All columns are kept as
    delivered.
    """
    newest_first = Window.partitionBy("trans_id").orderBy(F.col("loaded_at").desc())
    return (trans
            .withColumn("_version", F.row_number().over(newest_first))
            .filter(F.col("_version") == 1)
            .drop("_version"))


def clean_codes(trans: DataFrame) -> DataFrame:
    """Trim and upper-case the code columns; empty operation or purpose becomes NULL."""
    return (trans
            .withColumn("type", F.upper(F.trim("type")))
            .withColumn("operation", clean_code("operation"))
            .withColumn("k_symbol", clean_code("k_symbol")))


def current_ledger(trans: DataFrame) -> DataFrame:
    """The valid ledger: latest version of each posting with cleaned codes."""
    return clean_codes(latest_versions(trans))


ANALYSIS_COLUMNS = ("trans_id", "account_id", "date", "type", "operation", "amount", "balance",
                    "k_symbol")


def shared_ledger(trans: DataFrame, columns: tuple[str, ...] = ANALYSIS_COLUMNS) -> DataFrame:
    """The valid ledger, restricted to ``columns``, stored once for several consumers.

    A job that reads the ledger in several branches (totals, tiles, risk rows)
    would otherwise repeat the full-feed shuffle of :func:`latest_versions`
    for each branch, since tile checkpoints run as jobs of their own. Storing
    the pruned ledger once in the shared checkpoint folder costs one write and
    turns every later use into a plain scan.
    """
    return reliable_checkpoint(current_ledger(trans).select(*columns))
