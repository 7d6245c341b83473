"""Connected components of a graph of links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tables import stored


def _star(links: DataFrame, towards_smaller: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest id among them and the node.

    ``towards_smaller`` relinks the smaller neighbours (small star), otherwise
    the larger ones (large star).  Only the minimum per node is aggregated, so a
    node with very many links costs no more memory than any other.
    """
    if towards_smaller:
        arcs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        arcs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    smallest = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    relinked = arcs.join(smallest, "u")
    if towards_smaller:
        # the node itself joins the minimum, as do its other neighbours
        relinked = relinked.select("m", "v").union(relinked.select("m", F.col("u").alias("v")))
    else:
        relinked = relinked.where("v > u").select("m", "v")
    return relinked.where("m <> v").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest id that it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and links
    from a node to itself do not matter.  Returns ``node``, ``component`` for
    nodes with a link to another node.  Alternating large and small stars ends
    after about log(nodes) rounds; each round is stored in the shared folder.
    """
    links = stored(
        spark,
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "components",
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found[0] == 0 or tuple(found) == state:
            break
        state = tuple(found)
        links = stored(spark, _star(_star(links, False), True), "components")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
