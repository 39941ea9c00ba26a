"""Deterministic sampling for testing reports on less data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from searchtrail.errors import InvalidArgumentError
from searchtrail.operators.eventlog import SESSION_KEY
from searchtrail.operators.lines import LINE_KEY, assign_sessions_and_blocks


def sample_sessions(
    lines: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the sessions and return all of their lines.

    Selection depends only on a seeded hash of the source and session number, so it is reproducible
    across runs and unaffected by adding or removing other files.
    """
    if not 0 <= fraction <= 1:
        raise InvalidArgumentError("the fraction must lie between 0 and 1")
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), *SESSION_KEY), 11) / 2**53
    return (
        assign_sessions_and_blocks(lines, "line")
        .filter(normalized_hash < fraction)
        .select(*LINE_KEY, "session_no", "line")
    )
