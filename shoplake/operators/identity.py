"""Identity resolution: group customer accounts that belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import trim_lower, strip
from shoplake.operators.joins import lookup_join
from shoplake.sources.scratch import iterate


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Group the accounts that share an email or a mobile number, directly or transitively.

    Returns each ``customer_id`` with its ``group_id`` (the minimum id in its group) and ``group_size``.
    """
    contacts = (
        customers.select(
            "customer_id",
            trim_lower("email").alias("email"),
            strip("mobile").alias("mobile"),
        )
        .unpivot("customer_id", ["email", "mobile"], "kind", "contact")
        .filter(F.col("contact") != "")
    )
    # Linking accounts to the minimum id for each contact needs one edge per account instead of one per pair.
    min_ids = contacts.groupBy("kind", "contact").agg(F.min("customer_id").alias("low"))
    links = (
        lookup_join(contacts, min_ids, ["kind", "contact"])
        .selectExpr("customer_id AS high", "low")
        .filter("high > low")
    )
    components = connected_components(links).withColumnRenamed("high", "customer_id")
    group_sizes = components.groupBy(F.col("low").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("low", "customer_id").alias("group_id")
    )
    return lookup_join(customer_groups, group_sizes, "group_id").fillna(
        {"group_size": 1}
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges from a ``high`` to a ``low`` id, link each non-root node to the minimum id in its component.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths shrink geometrically, and the edge count never grows.
    """
    return iterate(
        links.distinct(),
        lambda edges: _small_star(_large_star(edges)),
        until=_is_star_forest,
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum lower neighbor, if it has one."""
    min_neighbors = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return lookup_join(links, min_neighbors, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the minimum of those neighbors."""
    min_neighbors = links.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(links, min_neighbors, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf linked to a single root."""
    endpoints = links.selectExpr("stack(2, high, 1, low, 0) AS (id, links_down)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("links_down").alias("down"), F.count("*").alias("all_links")
    )
    return degrees.filter("down > 0 AND all_links > 1").isEmpty()
