"""Connected components using the large-star/small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Each iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import settle


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute ``doc_id`` and ``component_id`` (smallest reachable id) from a two-column edge list.

    The smallest id in each component has no output row. Minima are partially aggregated before the
    shuffle, and adaptive query execution splits skewed joins on high-degree nodes.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = edges.where("high > low")
    while True:
        edges = settle(_small_star_step(edges))
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        edges = _large_star_step(edges)


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(settle(min_neighbours), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = edges.join(settle(min_neighbours), "low", "left")
    return settle(joined.select("high", F.coalesce("lowest", "low").alias("low")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.where("is_high = 1 AND n > 1").count() == 0
