"""Streaming jobs that parse each log line independently and aggregate line counts over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
    make_interval,
    sequence,
    session_window,
    when,
    window,
)

from searchtrail.functions.aggregates import integer_divide
from searchtrail.functions.times import SECONDS_PER_DAY, to_wall_clock_seconds
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.lines import (
    LINE_KEY,
    filter_without_pushdown,
    with_parsed_fields,
)
from searchtrail.storage.index import SourceIndex
from searchtrail.storage.scratch import materialize
from searchtrail.storage.store import Store, StoredTable
from searchtrail.storage.updates import upsert_counts, insert_if_absent, replace_rows
from searchtrail.streaming.job import StreamJob
from searchtrail.vocabulary import DOC_OPEN

# A line is late if it reaches the collector more than this long after its event time.
LATE_THRESHOLD_SECONDS = 3_600
# A gap longer than this ends an activity period.
INACTIVITY_GAP_SECONDS = 1_800

_DAY_PARTITION_EXPR = "cast(ts AS date)"
_COUNTED_LINES = StoredTable(
    "counted_lines",
    "source string, line_no bigint, ts timestamp_ntz",
    _DAY_PARTITION_EXPR,
)


class HourlyActivity(StreamJob):
    """Maintains total and late-arriving line counts per hour and marker."""

    result = StoredTable(
        "hours",
        "hour_start timestamp_ntz, marker string, line_count bigint, late_count bigint, max_lag_seconds bigint",
        "cast(hour_start AS date)",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lag_seconds = to_wall_clock_seconds("received_at") - to_wall_clock_seconds("ts")
        timestamped_df = filter_without_pushdown(
            with_parsed_fields(stream_df), isnotnull("marker") & isnotnull("ts")
        )
        return timestamped_df.select(
            *LINE_KEY, "ts", "marker", lag_seconds.alias("lag")
        )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        deltas_df = insert_if_absent(store, _COUNTED_LINES, batch_df, LINE_KEY).select(
            window("ts", "1 hour")["start"].alias("hour_start"),
            "marker",
            lit(1).alias("line_count"),
            when(col("lag") > LATE_THRESHOLD_SECONDS, 1)
            .otherwise(0)
            .alias("late_count"),
            col("lag").alias("max_lag_seconds"),
        )
        lateness_aggs = {
            "late_count": F.sum("late_count"),
            "max_lag_seconds": F.max("max_lag_seconds"),
        }
        upsert_counts(store, self.result, deltas_df, "line_count", **lateness_aggs)


class WatchedOpens(StreamJob):
    """Maintains open counts for the target documents in one-hour windows that slide every 15 minutes."""

    result = StoredTable(
        "windows",
        "window_start timestamp_ntz, doc_id string, open_count bigint",
        "cast(window_start AS date)",
    )
    hits = StoredTable(
        "hits",
        "source string, ts timestamp_ntz, search_id string, doc_id string",
        _DAY_PARTITION_EXPR,
    )

    def __init__(self, targets_df: DataFrame):
        self.targets = targets_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_open = (col("marker") == DOC_OPEN) & isnotnull("ts") & isnotnull("search_id")
        return (
            filter_without_pushdown(
                with_parsed_fields(stream_df.filter(col("line").contains(DOC_OPEN))),
                is_open,
            )
            .select(
                "source", "ts", "search_id", explode_outer("doc_ids").alias("doc_id")
            )
            .join(self.targets, "doc_id", "left_semi")
        )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        deltas_df = insert_if_absent(
            store, self.hits, batch_df, batch_df.columns
        ).select(
            window("ts", "60 minutes", "15 minutes")["start"].alias("window_start"),
            "doc_id",
            lit(1).alias("open_count"),
        )
        upsert_counts(store, self.result, deltas_df, "open_count")


class ActivityPeriods(StreamJob):
    """Sessionizes each file's lines into activity periods. A late line may extend a period or merge two."""

    result = StoredTable(
        "periods",
        "source string, started_at timestamp_ntz, ended_at timestamp_ntz, line_count bigint, open_lines bigint",
        "cast(started_at AS date)",
    )
    # Maps each source and day to the partitions containing periods that overlap that day.
    days = SourceIndex("period_days", "source string, day_no bigint, stored_in string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = filter_without_pushdown(
            with_parsed_fields(stream_df), isnotnull("ts")
        )
        return timestamped_df.select(
            *LINE_KEY, "ts", col("marker").eqNullSafe(DOC_OPEN).alias("is_open")
        )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        # A time bucket cannot contain an inactivity gap, so pre-aggregate each file to two rows per hour before sorting.
        time_buckets_df = materialize(
            insert_if_absent(store, _COUNTED_LINES, batch_df, LINE_KEY)
            .groupBy(
                "source",
                integer_divide(
                    to_wall_clock_seconds("ts"), INACTIVITY_GAP_SECONDS
                ).alias("slot"),
            )
            .agg(
                F.min("ts").alias("started_at"),
                F.max("ts").alias("ended_at"),
                count("*").alias("line_count"),
                count_if("is_open").alias("open_lines"),
            )
            .drop("slot"),
            "slots",
        )
        candidate_partitions = self.days.partitions_of(
            store,
            time_buckets_df.select(
                "source", _explode_period_days(INACTIVITY_GAP_SECONDS)
            ),
        )
        existing_df = materialize_and_join(
            store.read(self.result, candidate_partitions),
            time_buckets_df.select("source").distinct(),
            ["source"],
            "left_semi",
        )
        gap_duration = make_interval(
            secs=to_wall_clock_seconds("ended_at")
            - to_wall_clock_seconds("started_at")
            + INACTIVITY_GAP_SECONDS
        )
        merged_df = (
            existing_df.unionByName(time_buckets_df)
            .groupBy("source", session_window("started_at", gap_duration))
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("line_count").alias("line_count"),
                F.sum("open_lines").alias("open_lines"),
            )
        )
        changes_df, _ = replace_rows(
            store, self.result, existing_df, merged_df.select(*existing_df.columns)
        )
        index_entries_df = changes_df.select(
            "source",
            _explode_period_days(0),
            self.result.partition().alias("stored_in"),
        )
        self.days.append(store, index_entries_df.distinct())


def _explode_period_days(margin_seconds: int) -> Column:
    """Generate one ``day_no`` for each day a period overlaps, after padding both ends by ``margin_seconds``."""
    start_seconds = to_wall_clock_seconds("started_at") - margin_seconds
    end_seconds = to_wall_clock_seconds("ended_at") + margin_seconds
    return explode(
        sequence(
            *(
                integer_divide(bound, SECONDS_PER_DAY)
                for bound in (start_seconds, end_seconds)
            )
        )
    ).alias("day_no")
