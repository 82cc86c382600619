"""Households: voters linked by ever sharing a residential address, as connected components.

Links are built as stars, never as all pairs: every voter of an address is
linked to that address's least voter id (its hub). A campus address holding
many voters therefore yields one edge per voter, not a quadratic number.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is two aggregations and two equi-joins, the number of rounds is
logarithmic in the component size, and at convergence every component is a
star around its least node. Each round's edges are written to the shared
folder and read back, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.operators.skew import spread_join
from rollbook.sources.store import TableStore

ADDRESS_KEY = ["res_address1", "res_address2", "res_city", "res_state", "res_zipcode"]


def address_members(roll: DataFrame) -> DataFrame:
    """Distinct ``(voter_id, address)`` pairs of usable residential addresses.

    Rows with a NULL key part, or with both street lines empty, are skipped.
    """
    usable = None
    for c in ADDRESS_KEY:
        cond = F.col(c).isNotNull()
        usable = cond if usable is None else usable & cond
    usable = usable & ~((F.col("res_address1") == "") & (F.col("res_address2") == ""))
    return roll.filter(usable & F.col("voter_id").isNotNull()).select("voter_id", *ADDRESS_KEY).distinct()


def hub_edges(members: DataFrame) -> DataFrame:
    """Edges from each voter of an address to the address's least voter id."""
    hubs = members.groupBy(*ADDRESS_KEY).agg(F.min("voter_id").alias("hub"))
    return spread_join(members, hubs, ADDRESS_KEY).select(F.col("voter_id").alias("a"), F.col("hub").alias("b"))


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).distinct()


def large_star(edges: DataFrame, settled: Observation | None = None) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood.

    ``settled``, when given, observes ``not_star``: the number of nodes showing
    that ``edges`` is not yet a forest of stars (see :func:`connected_components`).
    """
    least = edges.groupBy("a").agg(
        F.least(F.col("a"), F.min("b")).alias("m"),
        F.count(F.when(F.col("b") < F.col("a"), True)).alias("_smaller"),
        F.max("b").alias("_top"),
    )
    if settled is not None:
        not_star = (F.col("_smaller") > 1) | ((F.col("_smaller") == 1) & (F.col("_top") > F.col("a")))
        least = least.observe(settled, F.count(F.when(not_star, True)).alias("not_star"))
    joined = spread_join(edges.filter(F.col("b") > F.col("a")), least.select("a", "m"), ["a"])
    return _undirected(joined.select(F.col("b").alias("a"), F.col("m").alias("b")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    smaller = edges.filter(F.col("b") < F.col("a"))
    least = smaller.groupBy("a").agg(F.min("b").alias("m"))
    to_least = spread_join(smaller, least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _undirected(to_least.unionByName(least.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame, store: TableStore, name: str = "cc_edges") -> DataFrame:
    """``(node, component)`` for every node with an edge; component = least node of its component.

    Nodes are compared with their natural (bytewise for strings) order.

    The rounds stop once a round's input is a forest of stars, which both
    star operations leave unchanged. In an undirected edge set that holds
    exactly when no node has more than one smaller neighbour and no node has
    both a smaller and a larger neighbour: a node with a smaller neighbour is
    then a leaf joined to one root only, and a root's neighbours are leaves.
    The count of nodes breaking this is observed while the round is written,
    so the check costs no extra pass over the edges.
    """
    version = store.write_version(name, _undirected(edges))
    current = store.current(name)
    # Without edges there is nothing to observe, and no node to return.
    settled = current.isEmpty()
    while not settled:
        check = Observation()
        next_version = store.write_version(name, small_star(large_star(current, check)))
        # The previous round's edges were written by this run and are no
        # longer read: the next round starts from the new ones.
        store.drop_version(name, version)
        version, current = next_version, store.current(name)
        settled = check.get["not_star"] == 0
    return current.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).select(
        F.col("a").alias("node"), "component"
    )


def household_groups(roll: DataFrame, store: TableStore) -> DataFrame:
    """Per voter with a usable address: the group's least voter id and the group size."""
    store.write("household_addresses", address_members(roll))
    members = store.read("household_addresses")
    comps = connected_components(hub_edges(members), store, "household_edges")
    voters = members.select("voter_id").distinct()
    groups = voters.join(comps, voters["voter_id"] == comps["node"], "left").select(
        "voter_id", F.coalesce(F.col("component"), F.col("voter_id")).alias("group_id")
    )
    store.write("household_members", groups)
    groups = store.read("household_members")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return spread_join(groups, sizes, ["group_id"]).select("voter_id", "group_id", "group_size")
