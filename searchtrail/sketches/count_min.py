"""A count-min sketch (Cormode and Muthukrishnan, 2005) of mention counts, stored as a table.

Each document hashes to one cell per sketch row. Hash collisions can only increase a cell, so the minimum
over a document's cells never underestimates its count and rarely overestimates it by much. The table
layout lets one aggregation build the sketch and one join look up any number of targets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from searchtrail.storage.tables import replace_table
from searchtrail.vocabulary import DOCUMENT_EVENTS

# The probability of overestimating a count by more than 1/10,000 of all mentions is below 0.01%.
SKETCH_ROWS = 5
SKETCH_COLUMNS = 65_536

_CELL_KEY = ["sketch_row", "sketch_column"]


def write_mention_sketch(mentions: DataFrame, path: str) -> DataFrame:
    """Write one sketch per event type. The target documents do not need to be known in advance."""
    return replace_table(
        _explode_sketch_cells(mentions)
        .groupBy("event", *_CELL_KEY)
        .agg(count("*").alias("cell_count")),
        path,
    )


def estimate_counts(sketch: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``approx_count`` per target and event type, along with the exact ``event_mentions`` total."""
    totals = (
        sketch.filter(col("sketch_row") == 0)
        .groupBy("event")
        .agg(F.sum("cell_count").alias("event_mentions"))
    )
    event_targets = targets.select(
        explode(lit(list(DOCUMENT_EVENTS))).alias("event"), "doc_id"
    )
    return (
        _explode_sketch_cells(event_targets)
        .join(sketch, ["event", *_CELL_KEY], "left")
        .groupBy("event", "doc_id")
        .agg(F.min(zeroifnull("cell_count")).alias("approx_count"))
        .join(broadcast(totals), "event", "left")
        .fillna({"event_mentions": 0})
    )


def _explode_sketch_cells(df: DataFrame) -> DataFrame:
    column_indices = [
        pmod(xxhash64(lit(row), "doc_id"), lit(SKETCH_COLUMNS))
        for row in range(SKETCH_ROWS)
    ]
    return df.select(
        "event", "doc_id", posexplode(array(*column_indices)).alias(*_CELL_KEY)
    )
