"""FIFO allocation of supply to demand, without a many-to-many join or sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when

from ledgerloom.operators.joins import union_all
from ledgerloom.operators.ordered import add_running_columns


def allocate_fifo(
    demand_df: DataFrame, supply_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill each demand in a group, in order, from the earliest remaining supply.

    Both inputs have the ``keys``, a positive ``quantity`` and a struct named ``demand`` or ``supply``, whose sort order
    defines the queue order. The result has the keys, both structs and the allocated ``quantity``. Unfilled demand is
    returned with a null supply.

    Running totals map each row of both queues to an interval of cumulative quantity. A new allocation starts wherever
    an interval of either queue starts, so there are no more allocations than rows, and one more scan finds them all.
    """
    quantity = col("quantity")
    order_cols = ["demand", "supply"]
    intervals_df = add_running_columns(
        union_all([demand_df, supply_df]).withColumn(
            "is_demand", col("demand").isNotNull()
        ),
        [*keys, "is_demand"],
        order_cols,
        sums={"end": quantity},
    ).withColumn("start", col("end") - quantity)
    # Add an unbounded sentinel interval with null supply after the last supply, to capture unfilled demand.
    sentinel_df = (
        intervals_df.filter(~col("is_demand"))
        .groupBy(*keys, "is_demand")
        .agg(F.max("end").alias("start"))
    )
    interval_cols = {
        "open_demand": when(col("is_demand"), struct("demand", "end")),
        "open_supply": when(~col("is_demand"), struct("supply", "end")),
    }
    merged_df = add_running_columns(
        union_all([intervals_df, sentinel_df]),
        keys,
        ["start", "is_demand"],
        previous=interval_cols,
    )
    open_demand, open_supply = (
        coalesce(current, name) for name, current in interval_cols.items()
    )
    return merged_df.select(
        *keys,
        open_demand["demand"].alias("demand"),
        open_supply["supply"].alias("supply"),
        (least(open_demand["end"], open_supply["end"]) - col("start")).alias(
            "quantity"
        ),
    ).filter(col("demand").isNotNull() & (quantity > 0))
