"""Entity resolution for dealer ids that belong to the same business."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sales import normalise_name
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import with_group_totals
from forecourt.sources.scratch import materialize


def resolve_dealer_groups(sales: DataFrame) -> DataFrame:
    """Group dealer ids transitively linked by shared names, using the minimum id as ``group_id``.

    Ids that share a name are linked to the minimum id for that name rather than pairwise, so even
    a very common name produces only one edge per dealer.
    """
    raw_names = sales.filter(F.isnotnull("dealer_id")).select(
        "dealer_id", "dealer_name"
    )
    names = materialize(
        raw_names.distinct().select(
            "dealer_id", normalise_name("dealer_name").alias("name")
        )
    )
    names_with_min_id = with_group_totals(
        names.filter(F.col("name") != ""), ["name"], {"first_user": F.min("dealer_id")}
    )
    edges = names_with_min_id.select("dealer_id", "first_user")
    non_root_dealers = connected_components(edges).toDF("dealer_id", "group_id")
    group_sizes = non_root_dealers.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )

    dealers = lookup_join(
        names.select("dealer_id").distinct(), non_root_dealers, "dealer_id"
    )
    dealer_groups = dealers.withColumn("group_id", F.coalesce("group_id", "dealer_id"))
    return lookup_join(dealer_groups, group_sizes, "group_id").fillna({"group_size": 1})
