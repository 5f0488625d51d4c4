"""Trade-network jobs over raw cargo origins and destinations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portlake.operators import graph
from portlake.session import read_table

DEFAULT_START = "BRQZM"


def trade_route_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected trade networks of places, labelled by their smallest code."""
    carga = read_table(spark, tables_dir, "carga")
    return graph.connected_components(graph.place_nodes(carga), graph.undirected_links(carga))


def port_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places ranked by the stationary score of a damped, tonnage-weighted walk."""
    carga = read_table(spark, tables_dir, "carga")
    return graph.pagerank(graph.place_nodes(carga), graph.weighted_flows(carga))


def hops_from_port(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """Fewest cargo links from a port facility to every place it reaches."""
    carga = read_table(spark, tables_dir, "carga")
    return graph.hops_from(graph.place_nodes(carga), graph.undirected_links(carga), start)
