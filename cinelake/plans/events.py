"""What the subscription service's event log says about each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.fill import fill_down, fill_sorted


def last_purchases(event_log: DataFrame) -> DataFrame:
    """Every event with the last purchase value up to it: the customer's own and anyone's.

    ``entry_id`` orders the log. Purchases without an amount change nothing; events of
    signed-out visitors (null ``customer_id``) form one group.
    """
    events = event_log.select(
        "entry_id", "customer_id", F.when(F.col("event_type") == "purchase", F.col("amount")).alias("purchase")
    )
    own = fill_sorted(events, "purchase", ["customer_id"], "entry_id", "last_purchase")
    return fill_down(own, "purchase", [], "entry_id", "last_purchase_any").select(
        "entry_id", "customer_id", "last_purchase", "last_purchase_any"
    )


# Reference SQL: the last purchase value up to each event.
LAST_PURCHASES_SQL = """
WITH e AS (SELECT *, CASE WHEN event_type = 'purchase' THEN amount END AS purchase FROM event_log)
SELECT entry_id, customer_id,
       LAST_VALUE(purchase IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY entry_id) AS last_purchase,
       LAST_VALUE(purchase IGNORE NULLS) OVER (ORDER BY entry_id) AS last_purchase_any
FROM e
"""
