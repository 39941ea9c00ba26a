"""Report corrections for bot traffic, duplicate files and log rotation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, struct

from searchtrail.functions.aggregates import best_by
from searchtrail.operators.eventlog import MATCH_KEY, SESSION_KEY, EventLog
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.vocabulary import DOC_OPEN, QUICK_SEARCH, SEARCH_EVENTS, SESSION_END

_OPEN_COUNT_COLUMNS = ("copied_opens", "robot_opens", "clean_opens")


def clean_open_counts(
    log: EventLog, duplicates: DataFrame, robots: DataFrame
) -> DataFrame:
    """Return daily quick search opens, with each ``open_count`` broken down into copied, robot and clean opens.

    ``duplicates`` and ``robots`` are the outputs of :func:`duplicate_files` and :func:`robot_sessions`.
    Within a group of duplicate files, opens count as copied in all but the canonical file (``keeper``).
    """
    duplicate_labels = duplicates.filter(col("source") != col("keeper")).select(
        "source", lit("copied_opens").alias("copy")
    )
    robot_labels = robots.select(*SESSION_KEY, lit("robot_opens").alias("robot"))
    opens = materialize_and_join(
        materialize_and_join(log.opens, duplicate_labels, ["source"], "left"),
        robot_labels,
        SESSION_KEY,
        "left",
    )
    kind = col("kind")
    return (
        opens.select(
            *MATCH_KEY, coalesce("copy", "robot", lit("clean_opens")).alias("kind")
        )
        .unionByName(
            log.occurrences([QUICK_SEARCH]).select(*MATCH_KEY), allowMissingColumns=True
        )
        .groupBy(*MATCH_KEY)
        .agg(
            bool_or(kind.isNull()).alias("returned"),
            count(kind).alias("open_count"),
            *(count_if(kind == name).alias(name) for name in _OPEN_COUNT_COLUMNS),
        )
        .filter(col("returned") & (col("open_count") > 0))
        .drop("returned")
    )


def split_sessions(log: EventLog) -> DataFrame:
    """Match each file that starts mid-session to the session in another file that it most likely continues.

    Candidates are scored by ``shared_searches``: the number of searches that are referenced by opens at
    the start of the file and belong to exactly one session without an end marker. A search id used by
    several such sessions on the same day is ambiguous and is ignored.
    """
    search_key = ["event_date", "search_id"]
    session = struct(
        col("source").alias("earlier_source"),
        col("session_no").alias("earlier_session_no"),
    )
    ended_sessions = log.blocks_of([SESSION_END]).select(*SESSION_KEY).distinct()
    candidate_sessions = (
        skew_join(
            log.blocks_of(SEARCH_EVENTS).filter("complete"),
            ended_sessions,
            SESSION_KEY,
            "left_anti",
        )
        .groupBy(*search_key)
        .agg(
            F.min(session).alias("owner"),
            (F.min(session) == F.max(session)).alias("is_sole"),
        )
        .filter("is_sole")
    )
    return (
        log.blocks_of([DOC_OPEN])
        .filter(col("complete") & (col("session_no") == 0))
        .select("source", *search_key)
        .distinct()
        .transform(skew_join, candidate_sessions, search_key)
        .filter(col("source") != col("owner.earlier_source"))
        .groupBy("source", "owner")
        .agg(count("*").alias("searches"))
        .groupBy("source")
        .agg(
            best_by("owner", col("searches")).alias("owner"),
            F.max("searches").alias("shared_searches"),
        )
        .select("source", "owner.*", "shared_searches")
    )
