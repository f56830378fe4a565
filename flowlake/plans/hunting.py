"""Jobs that look for attackers' habits in the flows of a data directory.

Each function takes (spark, data_dir) and returns a DataFrame. Iterative jobs
run when the function is called and keep their rounds in the checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators import alike, graph, rhythm, sequences
from flowlake.plans import inputs
from flowlake.sources import daily_sources
from flowlake.storage import fresh_dir


def attack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which at least 2% of the attacking sources move from port to port."""
    return sequences.attack_sequences(inputs.flows(spark, data_dir))


def beaconing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each source contacts each target, to find machines that call home on a timer."""
    return rhythm.beaconing_sources(inputs.flows(spark, data_dir))


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours at which a port's traffic in silver shifts to another level."""
    return rhythm.traffic_change_points(inputs.silver(spark, data_dir))


def similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of sources that attack nearly the same targets in the same hours."""
    return alike.similar_sources(inputs.flows(spark, data_dir))


def attack_graph_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How densely linked each address is in the graph of attack flows."""
    return graph.attack_graph_cores(inputs.flows(spark, data_dir))


def sources_in_period(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct sources in the last day, week and month up to each date, from daily summaries that this run brings up to date."""
    path = summaries or f"{fresh_dir(spark, 'daily-sources')}/summaries"
    daily_sources.add_flows(spark, path, inputs.flows(spark, data_dir))
    return daily_sources.sources_in_periods(daily_sources.read_summaries(spark, path))
