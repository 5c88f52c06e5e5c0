"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in path length, the edge count never grows, and each step is an aggregation and a join, so even a very
large component stays distributed across the cluster.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from mailwake.operators.joins import lookup
from mailwake.scratch import (
    materialize,
    materialize_measured,
    new_scratch_path,
    temporary_folder,
)
from mailwake.sources.locations import Location


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest id in its component as ``parent``.

    The root of a component (its smallest id) has no row of its own.
    """
    spark = edge_list.sparkSession
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    output_dir = Location(spark, new_scratch_path(spark, "components"))
    with temporary_folder(spark, "component-passes") as temp_dir:
        edges = materialize(
            edges.filter(col("node") != col("parent")), (temp_dir / "links").path
        )
        for iteration in count():
            iteration_dir = temp_dir / str(iteration)
            updated_edges, metrics = materialize_measured(
                _small_star(_large_star(edges)),
                iteration_dir.path,
                moved=bool_or("moved"),
            )
            edges = updated_edges.drop("moved")
            if not metrics["moved"]:
                iteration_dir.move_to(output_dir)
                return spark.read.schema(edges.schema).parquet(output_dir.path)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup(edges, grandparents, "parent", "left").select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        isnotnull("grandparent").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and connect its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_non_min_parent = col("parent") != col("smallest")
    updated_edges = lookup(edges, min_parents, "node").select(
        when(is_non_min_parent, col("parent")).otherwise(col("node")).alias("node"),
        col("smallest").alias("parent"),
        (col("moved") | is_non_min_parent).alias("moved"),
    )
    return updated_edges.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
