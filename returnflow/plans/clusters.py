"""Entity resolution over labels and institution codes, as graph components.

Both jobs build a sparse link graph whose size is linear in the input and
hand it to :func:`returnflow.operators.graph.connected_components`; neither
ever emits all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.contracts import CONTRACTS, SOURCE_FILE
from returnflow.operators.graph import connected_components
from returnflow.plans.common import union_all
from returnflow.sources.tables import read_returns

_SEP = "\u0000"


def one_edit_links(nodes: DataFrame) -> DataFrame:
    """Links between strings at edit distance at most one, within each ``scope``.

    ``nodes`` has columns ``scope`` and ``key``.  Two strings of equal length
    that differ in one position share the string left after deleting that
    position, so each such group is joined to its smallest member (a star
    spans the same component as all pairs).  A string one character longer
    than another yields the shorter one by one deletion, so deletions are
    looked up among the nodes.  Either way the link count stays linear in the
    total string length.
    """
    positions = F.when(F.length("key") > 0,
                       F.sequence(F.lit(0), F.length("key") - 1)).otherwise(F.array())
    with_pos = nodes.select("scope", "key", F.explode(positions).alias("pos"))
    deleted = with_pos.select(
        "scope", "key", "pos",
        F.concat(F.substring("key", 1, F.col("pos")),
                 F.expr("substring(key, pos + 2)")).alias("rest"))
    # Substitutions: same deletion result at the same position.
    groups = deleted.groupBy("scope", "pos", "rest").agg(F.min("key").alias("hub"))
    subs = (deleted.join(groups, ["scope", "pos", "rest"])
            .select("scope", F.col("key").alias("a"), F.col("hub").alias("b")))
    # Insertions and deletions: a deletion result that is itself a node.
    ins = (deleted.join(nodes.select("scope", F.col("key").alias("rest")), ["scope", "rest"])
           .select("scope", F.col("key").alias("a"), F.col("rest").alias("b")))
    return subs.unionByName(ins).where(F.col("a") != F.col("b"))


def _scoped(scope: str, key: str):
    return F.concat(F.col(scope), F.lit(_SEP), F.col(key))


def label_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster label spellings per dataset that differ by at most one edit, transitively."""
    raw = union_all(read_returns(spark, folder, c).select(
        F.lit(c.name).alias("dataset_type"), F.col(c.label_raw).alias("raw_label"))
        for c in CONTRACTS).where(F.col("raw_label").isNotNull()).distinct()
    raw = raw.withColumn("key", F.lower(F.trim("raw_label")))
    nodes = raw.select(F.col("dataset_type").alias("scope"), "key").distinct()
    links = one_edit_links(nodes)
    ids = nodes.select(_scoped("scope", "key").alias("id"))
    edges = links.select(_scoped("scope", "a").alias("a"), _scoped("scope", "b").alias("b"))
    comp = connected_components(ids, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    comp = comp.join(sizes, "component")
    labelled = raw.withColumn("id", _scoped("dataset_type", "key")).join(comp, "id")
    cluster = F.substring_index(F.col("component"), _SEP, -1)
    return labelled.select("dataset_type", "raw_label", cluster.alias("cluster"),
                           F.col("size").cast("int").alias("size"))


def code_alias_components(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve variant institution codes through the files they share."""
    rows = union_all(read_returns(spark, folder, c).select("INSTITUTIONCODE", SOURCE_FILE)
                     for c in CONTRACTS)
    rows = rows.where(F.col("INSTITUTIONCODE").isNotNull() & (F.trim("INSTITUTIONCODE") != ""))
    per_pair = rows.groupBy(SOURCE_FILE, "INSTITUTIONCODE").agg(F.count(F.lit(1)).alias("n"))
    counts = per_pair.groupBy("INSTITUTIONCODE").agg(F.sum("n").cast("bigint").alias("rows"))
    hubs = per_pair.groupBy(SOURCE_FILE).agg(F.min("INSTITUTIONCODE").alias("hub"))
    edges = (per_pair.join(hubs, SOURCE_FILE)
             .select(F.col("INSTITUTIONCODE").alias("a"), F.col("hub").alias("b")))
    comp = connected_components(counts.select(F.col("INSTITUTIONCODE").alias("id")), edges)
    members = comp.join(counts.withColumnRenamed("INSTITUTIONCODE", "id"), "id")
    best = members.groupBy("component").agg(
        F.min(F.struct((-F.col("rows")).alias("k"), F.col("id").alias("code")))["code"].alias("canonical"),
        F.count(F.lit(1)).cast("int").alias("component_size"))
    return (members.join(best, "component")
            .select(F.col("id").alias("code"), "canonical", "rows", "component_size"))
