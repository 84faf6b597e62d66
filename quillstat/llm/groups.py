"""Assign a connected component id to every row, given edges between distinct nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from quillstat.operators.components import connected_components
from quillstat.operators.joins import lookup_join
from quillstat.sources.scratch import stage


def with_group(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group``: the representative node of the connected component containing ``node``."""
    joined_df = lookup_join(df, stage(connected_components(edges)), "node", "left")
    return joined_df.withColumn("group", coalesce("component", "node")).drop(
        "component"
    )


def with_component_id(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum ``id_column`` value in each row's connected component."""
    grouped_df = with_group(df, edges)
    min_ids = grouped_df.groupBy("group").agg(F.min(id_column).alias("component_id"))
    return lookup_join(grouped_df, min_ids, "group")
