"""Graph analytics with zones as nodes and observed routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from farelake.relational import graphs
from farelake.relational.joins import join_lookup
from farelake.relational.ordered import exact_percentiles
from farelake.session import materialize


def _trips_to_edges(silver: DataFrame) -> DataFrame:
    return silver.withColumnsRenamed({"pickup_zone": "node", "dropoff_zone": "target"})


def _count_trips_per_route(silver: DataFrame) -> DataFrame:
    return (
        _trips_to_edges(silver)
        .groupBy("node", "target")
        .agg(count("*").alias("weight"))
    )


def compute_zone_pagerank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each zone, with routes weighted by trip count."""
    ranks = graphs.page_rank(materialize(_count_trips_per_route(silver)), damping)
    return ranks.selectExpr(
        "node AS zone", "score", "outflow AS departures", "inflow AS arrivals"
    )


def find_zone_service_areas(silver: DataFrame) -> DataFrame:
    """Group zones into service areas using connected components.

    Each zone has an edge to its most frequent destination, excluding self-loops.
    """
    # Also emit each destination with a null edge to retain zones that have no departures.
    candidate_edges = _count_trips_per_route(silver).selectExpr("""stack(2,
            node, IF(target != node, struct(-weight AS rarity, target), NULL),
            target, NULL
        ) AS (node, link)""")
    edges = materialize(
        candidate_edges.groupBy("node").agg(F.min("link")["target"].alias("target"))
    )
    components = graphs.connected_components(edges)
    areas = components.groupBy("component").agg(
        F.min("node").alias("area"), count("*").alias("area_zones")
    )
    return edges.join(join_lookup(components, areas, ["component"]), "node").selectExpr(
        "node AS zone", "target AS main_destination", "area", "area_zones"
    )


def compute_travel_times_from_hub(silver: DataFrame) -> DataFrame:
    """Compute shortest paths from the busiest zone, with routes weighted by median duration."""
    trips = _trips_to_edges(silver.filter("duration_min > 0"))
    routes = materialize(
        exact_percentiles(
            trips,
            ["node", "target"],
            "duration_min",
            {"minutes": 50},
            {"weight": lit(1)},
        )
    )
    zones = materialize(graphs.node_weights(routes))
    hub = zones.orderBy(desc("outflow"), "node").limit(1)
    edges = routes.filter("node != target").selectExpr(
        "node", "target", "minutes AS weight"
    )
    return graphs.shortest_paths(edges, zones, hub).toDF(
        "zone", "travel_minutes", "legs"
    )
