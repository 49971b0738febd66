"""Zone graph reports: connected components and PageRank of the trip graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.graph import connected_components, pagerank
from tierlake.plans.common_sql import ANALYSED_TRIPS_CTE
from tierlake.plans.lake import shared_dir
from tierlake.sources.trips import analysed_trips


def zone_routes(trips: DataFrame) -> DataFrame:
    """Trips per pickup and drop-off zone, stored so that nodes and edges come from one scan of the trips."""
    shared_dir(trips.sparkSession)
    return trips.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("weight")).checkpoint()


def zone_nodes(routes: DataFrame) -> DataFrame:
    """Every non-NULL pickup or drop-off zone id."""
    ids = routes.select(F.explode(F.array("pu_location_id", "do_location_id")).alias("id"))
    return ids.filter(F.col("id").isNotNull()).distinct()


def zone_edges(routes: DataFrame) -> DataFrame:
    """The routes with both ids present, weighted by their trips."""
    both = routes.filter(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return both.select(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"), "weight")


def zone_connected_components_of(trips: DataFrame) -> DataFrame:
    routes = zone_routes(trips)
    cc = connected_components(zone_nodes(routes), zone_edges(routes))
    return cc.select(F.col("id").alias("location_id"), F.col("component").alias("component_id"))


def zone_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's connected component in the trip graph, named by its smallest zone id."""
    return zone_connected_components_of(analysed_trips(spark, data_dir))


ZONE_CONNECTED_COMPONENTS_SQL = ANALYSED_TRIPS_CTE + """
, e AS (SELECT DISTINCT pu_location_id AS a, do_location_id AS b FROM analysed
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT pu_location_id AS id FROM analysed WHERE pu_location_id IS NOT NULL
          UNION SELECT do_location_id FROM analysed WHERE do_location_id IS NOT NULL)
SELECT n.id AS location_id, min(r.b) AS component_id
FROM nodes n JOIN (
  WITH RECURSIVE reach(a, b) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.a, u.b FROM reach JOIN u ON u.a = reach.b)
  SELECT * FROM reach) r ON r.a = n.id
GROUP BY n.id
"""


def zone_flow_pagerank_of(trips: DataFrame) -> DataFrame:
    routes = zone_routes(trips)
    edges = zone_edges(routes).filter(F.col("src") != F.col("dst"))
    pr = pagerank(zone_nodes(routes), edges)
    return pr.select(F.col("id").alias("location_id"), F.col("rank").alias("pagerank"))


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each zone over the trip-weighted graph between zones."""
    return zone_flow_pagerank_of(analysed_trips(spark, data_dir))
