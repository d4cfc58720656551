"""Connected components for graphs of any size, including those with heavily skewed node degrees."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from aislerank.llm.salting import salted_join, salted_aggregate
from aislerank.sources.storage import new_run_directory


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge, with the smallest node of its component as its `root`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is
    a set of stars. Edges are (`node`, `root`) with the smaller endpoint as the root.
    """
    spark = edges.sparkSession
    path = new_run_directory(edges.sparkSession, "components")
    for step in itertools.count():
        # Write to Parquet because a checkpoint would keep the planner's size estimate, which every
        # self-join squares.
        edges.distinct().write.parquet(f"{path}/{step}")
        edges = spark.read.schema("node long, root long").parquet(f"{path}/{step}")
        symmetric_edges = edges.union(edges.select("root", "node"))
        is_root_smaller = col("root") < col("node")
        if step % 2 == 0:
            unconverged_nodes = (
                symmetric_edges.groupBy("node")
                .agg(
                    count_if(is_root_smaller).alias("n_roots"),
                    count("*").alias("degree"),
                )
                .filter((col("n_roots") > 0) & (col("degree") > 1))
            )
            if unconverged_nodes.isEmpty():
                return edges.union(edges.select("root", "root").distinct())
            # Large star: link a node's larger neighbours to the minimum of it and its neighbours.
            min_node = least("node", F.min("root")).alias("least")
            min_by_node = salted_aggregate(
                symmetric_edges, ["node"], ["root"], min_node
            )
            joined = salted_join(
                symmetric_edges.filter(~is_root_smaller),
                min_by_node,
                ["node"],
                ["root"],
            )
            edges = joined.select(col("root").alias("node"), col("least").alias("root"))
        else:
            # Small star: link a node and its smaller neighbours to the smallest of them.
            min_by_node = salted_aggregate(
                edges, ["node"], ["root"], F.min("root").alias("least")
            )
            endpoint = when(col("root") == col("least"), col("node")).otherwise(
                col("root")
            )
            edges = salted_join(edges, min_by_node, ["node"], ["root"]).select(
                endpoint.alias("node"), col("least").alias("root")
            )
