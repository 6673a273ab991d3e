"""Households: clients linked through shared accounts, transitively.

Clients and accounts form a bipartite graph with one edge per ``disp`` link.
A household is a connected component, named after its smallest client id.

Both kinds of node get numbers of one range, and the components come from
:func:`ledgerlens.operators.components.connected_components`, in a number of
rounds that grows with the logarithm of the longest chain of shared accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.tables import BankTables

HOUSEHOLD_COLUMNS = "client_id BIGINT, household_id BIGINT, household_size BIGINT, household_accounts BIGINT"


def component_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Smallest client id of each node's component, for clients and for accounts.

    ``edges`` has columns ``client_id`` and ``account_id``. Returns
    ``(clients, accounts)`` with columns ``client_id, label`` and
    ``account_id, label``.
    """
    # Even numbers are clients, odd ones accounts.
    client, account = F.col("client_id") * 2, F.col("account_id") * 2 + 1
    nodes = connected_components(edges.select(client.alias("a"), account.alias("b")))
    named = nodes.select(F.shiftright("node", 1).alias("id"), (F.col("node") % 2 == 0).alias("is_client"), "component")
    labels = named.where("is_client").groupBy("component").agg(F.min("id").alias("label"))
    found = named.join(labels, "component")
    return (found.where("is_client").select(F.col("id").alias("client_id"), "label"),
            found.where("NOT is_client").select(F.col("id").alias("account_id"), "label"))


def households(disp: DataFrame) -> DataFrame:
    """One row per client of ``disp`` with its household and the household's size."""
    clients, accounts = component_labels(disp.filter(F.col("client_id").isNotNull()
                                                     & F.col("account_id").isNotNull()))
    sizes = clients.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    holdings = accounts.groupBy("label").agg(F.count(F.lit(1)).alias("household_accounts"))
    return (clients.join(sizes, "label").join(holdings, "label")
            .withColumnRenamed("label", "household_id"))


def client_households(spark: SparkSession, base: str) -> DataFrame:
    """Households of all clients named in the account links."""
    return conform(households(BankTables(spark, base).disp), HOUSEHOLD_COLUMNS)


# Reference SQL for the job above: reachability by recursion over shared accounts.
CLIENT_HOUSEHOLDS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT client_id, account_id FROM disp),
reach(client_id, other) AS (
    SELECT client_id, client_id FROM edges
    UNION
    SELECT r.client_id, e2.client_id
    FROM reach r JOIN edges e1 ON e1.client_id = r.other JOIN edges e2 ON e2.account_id = e1.account_id
),
labels AS (SELECT client_id, min(other) AS household_id FROM reach GROUP BY client_id)
SELECT l.client_id, l.household_id,
       (SELECT count(*) FROM labels x WHERE x.household_id = l.household_id) AS household_size,
       (SELECT count(DISTINCT e.account_id) FROM edges e JOIN labels y ON y.client_id = e.client_id
        WHERE y.household_id = l.household_id) AS household_accounts
FROM labels l"""
