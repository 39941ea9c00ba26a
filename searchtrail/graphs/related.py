"""Exact top-N document co-occurrence for sessions of any length.

Short sessions produce a bounded number of pairs per document, so their pairs are counted directly. Long
sessions are never expanded into all document pairs. Instead, documents with the same set of long sessions
are grouped into *cohorts*. Three properties keep the result exact:

* Two documents share the same number of long sessions as their cohorts.
* Members of a cohort tie on that count, so unless a short session breaks the tie, only the first few
  by document ID can appear in any top-N list.
* Cohorts that share two long sessions share one that is not the longest of either, so each cohort's
  longest session, however large, can be skipped during candidate generation.

The full set of cohort pairs is not materialized either. Each cohort has a bounded *profile* of its longest
sessions, so the overlap can be computed directly on each joined row. A first pass over a few likely candidates
gives each cohort a lower bound (``floor``) on its top-N overlap. The full search then prunes every session and
candidate that cannot reach that bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    stack,
    when,
    zeroifnull,
)

from searchtrail.functions.aggregates import set_fingerprint
from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.operators.joins import (
    materialize_and_join,
    grid_join,
    skew_join,
    repartition_for_fanout,
)
from searchtrail.operators.ordered import with_global_row_number, top_n_per_group
from searchtrail.storage.scratch import materialize, materialize_with_metrics

# Maximum number of distinct documents in a short session.
MAX_SHORT_SESSION_DOCS = 256
# Maximum number of sessions in a profile. A cohort's remaining sessions are counted pairwise.
PROFILE_SESSIONS = 64

_DOC_PAIR_KEYS = ["doc_id", "other_doc_id"]
_COHORT_PAIR_KEYS = ["cohort", "other_cohort"]


def co_opened_docs(log: EventLog, count: int = 10) -> DataFrame:
    """For each document, return the top ``count`` other documents by shared sessions, requiring at least two."""
    session = concat_ws(" ", *SESSION_KEY).alias("session")
    return related_documents(log.opens.select(session, "doc_id"), count)


def related_documents(
    visits: DataFrame, count: int, short_session_docs: int = MAX_SHORT_SESSION_DOCS
) -> DataFrame:
    """Return the top ``count`` co-occurring documents per document, given ``(session, doc_id)`` rows.

    The output columns are ``(doc_id, other_doc_id, list_pos, shared_sessions, similarity)``, where
    ``similarity`` is the cosine similarity of the two documents' session sets.
    """
    visits = visits.distinct()
    session_counts = visits.groupBy("doc_id").agg(
        F.count("*").cast("double").alias("sessions")
    )
    # A document that appears in only one session cannot reach the minimum of two shared sessions.
    session_counts = materialize(
        session_counts.filter(col("sessions") >= 2), "doc-sessions"
    )
    visits = materialize(visits.join(session_counts, "doc_id", "left_semi"), "visits")
    session_sizes = visits.groupBy("session").agg(F.count("*").alias("size"))
    long_sessions, metrics = materialize_with_metrics(
        session_sizes.filter(col("size") > short_session_docs),
        "long-sessions",
        sessions=F.count("*"),
    )
    pairs = _count_short_session_pairs(
        skew_join(visits, long_sessions, ["session"], "left_anti")
    )
    if metrics["sessions"]:
        ranked_sessions = with_global_row_number(
            long_sessions, ["size", "session"], "session_rank"
        )
        pairs = _add_long_sessions(
            pairs, visits.join(ranked_sessions, "session"), count
        )

    related_pairs = pairs.filter(col("shared_sessions") >= 2)
    top_pairs = top_n_per_group(
        related_pairs, ["doc_id"], [desc("shared_sessions"), "other_doc_id"], count
    )
    similarity = col("shared_sessions") / sqrt(col("sessions") * col("other_sessions"))
    return (
        top_pairs.join(session_counts, "doc_id")
        .join(_with_other_prefix(session_counts), "other_doc_id")
        .select(
            *_DOC_PAIR_KEYS,
            "list_pos",
            "shared_sessions",
            similarity.alias("similarity"),
        )
    )


def _count_short_session_pairs(visits: DataFrame) -> DataFrame:
    """Count shared sessions once per unordered document pair, then emit each pair in both directions."""
    return (
        repartition_for_fanout(visits, ["session"])
        .groupBy("session")
        .agg(collect_list("doc_id").alias("docs"))
        .withColumn("doc_id", explode("docs"))
        .withColumn("other_doc_id", explode("docs"))
        .filter(col("doc_id") < col("other_doc_id"))
        .groupBy(*_DOC_PAIR_KEYS)
        .agg(F.count("*").alias("shared_sessions"))
        .select(
            stack(lit(2), *_DOC_PAIR_KEYS, *reversed(_DOC_PAIR_KEYS)).alias(
                *_DOC_PAIR_KEYS
            ),
            "shared_sessions",
        )
    )


def _add_long_sessions(
    short_pairs: DataFrame, visits: DataFrame, count: int
) -> DataFrame:
    """Add long-session counts to ``short_pairs`` and include pairs that could rank on long sessions alone."""
    fingerprints = visits.groupBy("doc_id").agg(
        set_fingerprint(col("session")).alias("fingerprint")
    )
    cohort_ids = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cohort", monotonically_increasing_id())
    )
    members = materialize(
        materialize_and_join(fingerprints, cohort_ids, ["fingerprint"]).drop(
            "fingerprint"
        ),
        "cohort-members",
    )
    top_members = materialize(
        top_n_per_group(members, ["cohort"], ["doc_id"], count + 1), "cohort-leaders"
    )
    representatives = top_members.filter(col("list_pos") == 1)
    cohort_sessions = materialize(
        visits.join(representatives, "doc_id").select("session_rank", "cohort"),
        "attendance",
    )
    longest_sessions = top_n_per_group(
        cohort_sessions, ["cohort"], [desc("session_rank")], PROFILE_SESSIONS
    )
    profile = sort_array(collect_list("session_rank")).alias("profile")
    profiles = materialize(longest_sessions.groupBy("cohort").agg(profile), "profiles")
    overflow_counts = materialize(
        _count_shared_sessions_outside_profiles(cohort_sessions, profiles), "meetings"
    )

    overlaps = _top_profile_overlaps(profiles, representatives, count + 1)
    overlaps = overlaps.unionByName(
        _with_overlap(overflow_counts, profiles).select(*overlaps.columns)
    )
    overlaps = (
        overlaps.filter("overlap >= 2")
        .groupBy(*_COHORT_PAIR_KEYS)
        .agg(F.max("overlap").alias("overlap"))
    )
    top_candidates = top_n_per_group(
        overlaps.join(_with_other_prefix(top_members), "other_cohort"),
        ["cohort"],
        _overlap_sort_order(),
        count + 1,
    )
    long_pairs = materialize_and_join(
        members, top_candidates.select("cohort", "other_doc_id", "overlap"), ["cohort"]
    )

    pairs_with_cohorts = short_pairs.join(members, "doc_id", "left").join(
        _with_other_prefix(members), "other_doc_id", "left"
    )
    pair_totals = _with_overlap(
        skew_join(pairs_with_cohorts, overflow_counts, _COHORT_PAIR_KEYS, "left"),
        profiles,
    ).select(
        *_DOC_PAIR_KEYS,
        (col("shared_sessions") + col("overlap")).alias("shared_sessions"),
    )
    # Deduplicate with max: for a pair on both sides of the union, pair_totals has the complete, higher count.
    all_pairs = pair_totals.union(
        long_pairs.filter(col("doc_id") != col("other_doc_id")).select(
            *_DOC_PAIR_KEYS, "overlap"
        )
    )
    return all_pairs.groupBy(*_DOC_PAIR_KEYS).agg(
        F.max("shared_sessions").alias("shared_sessions")
    )


def _top_profile_overlaps(
    profiles: DataFrame, representatives: DataFrame, count: int
) -> DataFrame:
    """For each cohort, return the top ``count`` cohorts by profile overlap.

    Ties go to the smallest representative document ID. Each pair is evaluated only at its shortest shared
    session. ``rest``, the number of sessions in a profile from that one onwards, is an upper bound on the overlap.
    """
    postings = (
        profiles.join(representatives.select("cohort", "doc_id"), "cohort")
        .select("*", posexplode("profile").alias("pos", "session_rank"))
        .select(
            "session_rank",
            "cohort",
            "doc_id",
            "profile",
            (size("profile") - col("pos")).alias("rest"),
        )
        .filter("rest >= 2")
    )
    shared_sessions = array_intersect("profile", "other_profile")

    def find_top_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        candidates = _with_other_prefix(candidates).withColumnRenamed(
            "other_session_rank", "session_rank"
        )
        pairs = grid_join(
            probes.filter("rest >= floor"), candidates, "session_rank"
        ).filter("other_rest >= floor")
        overlap = when(
            get(shared_sessions, 0) == col("session_rank"), size(shared_sessions)
        )
        matches = pairs.filter(overlap >= col("floor")).select(
            *_COHORT_PAIR_KEYS, "other_doc_id", overlap.alias("overlap")
        )
        return top_n_per_group(matches, ["cohort"], _overlap_sort_order(), count)

    seed_candidates = top_n_per_group(
        postings, ["session_rank"], [desc("rest"), "doc_id"], 4 * count
    )
    nth_matches = find_top_matches(
        postings.withColumn("floor", lit(2)), seed_candidates
    ).filter(col("list_pos") == count)
    lower_bounds = nth_matches.select("cohort", col("overlap").alias("floor"))
    return find_top_matches(
        materialize_and_join(postings, lower_bounds, ["cohort"], "left").fillna(2),
        postings,
    ).select(*_COHORT_PAIR_KEYS, "overlap")


def _count_shared_sessions_outside_profiles(
    cohort_sessions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """For each cohort pair, count the shared sessions missing from one or both profiles, as ``meetings``."""
    profile_cutoffs = profiles.select("cohort", get("profile", 0).alias("shortest"))
    flagged = cohort_sessions.join(profile_cutoffs, "cohort").selectExpr(
        *cohort_sessions.columns, "session_rank < shortest AS is_beyond"
    )
    pairs = grid_join(
        flagged.filter("is_beyond"),
        flagged.toDF("session_rank", "other_cohort", "is_mutual"),
        "session_rank",
    )
    # If the session is outside both profiles, the join already produces the reverse pair.
    directed_pairs = pairs.select(*_COHORT_PAIR_KEYS).union(
        pairs.filter("NOT is_mutual").select(*reversed(_COHORT_PAIR_KEYS))
    )
    return directed_pairs.groupBy(*_COHORT_PAIR_KEYS).agg(
        F.count("*").alias("meetings")
    )


def _with_overlap(cohort_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add an ``overlap`` column: each pair's ``meetings`` count plus the number of sessions in both profiles."""
    joined = cohort_pairs.join(profiles, "cohort", "left").join(
        _with_other_prefix(profiles), "other_cohort", "left"
    )
    profile_overlap = array_size(array_intersect("profile", "other_profile"))
    return joined.withColumn(
        "overlap", zeroifnull("meetings") + zeroifnull(profile_overlap)
    )


def _overlap_sort_order() -> list[Column | str]:
    return [desc("overlap"), "other_doc_id"]


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
