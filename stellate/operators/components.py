"""Connected components of a graph that does not fit on one machine.

The graph is bipartite: nodes hang on links, and nodes on one link belong
together.  Each round, every link takes the smallest label of its nodes and
every node the smallest label of its links, then the label of the node that
its label names.  A round is two aggregations (combined map-side, so a link
shared by very many nodes stays cheap) and joins; labels are checkpointed each
round, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.session import shared_dir


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label) for every row of ``nodes`` (node): the smallest node of its component through ``links`` (node, link).

    Runs until no label changes, however long the chains are; labels only ever
    fall, so it ends.
    """
    shared_dir(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    links = links.checkpoint(eager=True)
    while True:
        link_label = links.join(labels, "node").groupBy("link").agg(F.min("label").alias("link_label"))
        offered = links.join(link_label, "link").groupBy("node").agg(F.min("link_label").alias("offer"))
        moved = labels.join(offered, "node", "left").select("node", "label", F.least("label", "offer").alias("new"))
        # A label is itself a node of the component, so take that node's new label too.
        hop = moved.select(F.col("node").alias("via"), F.col("new").alias("hop"))
        best = F.least("new", "hop")
        updated = moved.join(hop, F.col("new") == F.col("via"), "left") \
            .select("node", best.alias("label"), (best < F.col("label")).alias("changed")).checkpoint(eager=True)
        labels = updated.drop("changed")
        if updated.where("changed").isEmpty():
            return labels
