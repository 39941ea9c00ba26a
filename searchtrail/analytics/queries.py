"""Entry points that run the analytics reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.analytics import (
    attribution,
    cards,
    corrections,
    documents,
    quick_searches,
    search_quality,
    sessions,
    shipping,
    suggestions,
)
from searchtrail.sources.parsed import load_log
from searchtrail.sources.tables import LINES, SHIPPED_LINES
from searchtrail.vocabulary import DOC_OPEN, MARKERS, QUICK_SEARCH, SEARCH_EVENTS


def daily_doc_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opens per document, broken down by originating search type."""
    return documents.daily_doc_opens(load_log(spark, data_dir))


def top_opened_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most opened documents per day."""
    return documents.top_opened_docs(load_log(spark, data_dir, [DOC_OPEN]))


def trending_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's trailing 7-day opens with the previous 7 days."""
    return documents.trending_docs(load_log(spark, data_dir, [DOC_OPEN]))


def base_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by document base and month, with subtotals."""
    return documents.base_month_rollup(load_log(spark, data_dir))


def doc_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per document."""
    return documents.doc_dwell_times(
        load_log(spark, data_dir, MARKERS, documents_of=[DOC_OPEN])
    )


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search with its query, result and open counts, and time to first open."""
    return search_quality.search_outcomes(load_log(spark, data_dir))


def daily_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search quality metrics per day and search type."""
    return search_quality.daily_search_funnel(load_log(spark, data_dir))


def open_rate_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate at each result rank."""
    return search_quality.open_rate_by_rank(load_log(spark, data_dir))


def doc_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's actual opens with the opens expected from its ranks."""
    return search_quality.doc_open_rates(load_log(spark, data_dir))


def query_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and success statistics for each quick search query."""
    return quick_searches.query_stats(load_log(spark, data_dir))


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive query pairs, as a source of spelling corrections and suggestions."""
    return quick_searches.query_reformulations(load_log(spark, data_dir))


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table: for each prefix, the ten queries that most often led to an open."""
    return suggestions.query_completions(load_log(spark, data_dir))


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 'did you mean' table: for each mostly zero-result query, the closest spelling that returns results."""
    return suggestions.spelling_corrections(load_log(spark, data_dir, SEARCH_EVENTS))


def result_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month changes in each query's results."""
    return quick_searches.result_drift(load_log(spark, data_dir, SEARCH_EVENTS))


def card_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and success statistics for each combination of filled form fields."""
    return cards.card_field_usage(load_log(spark, data_dir))


def card_doc_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often documents requested by id in a card were returned and opened."""
    return cards.card_doc_lookups(load_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time span, search and open counts, and whether it has an end marker."""
    return sessions.session_summary(
        load_log(spark, data_dir, MARKERS, documents_of=[DOC_OPEN])
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types within sessions."""
    return sessions.event_transitions(
        load_log(spark, data_dir, MARKERS, documents_of=())
    )


def robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with ten or more searches within a minute."""
    return sessions.robot_sessions(load_log(spark, data_dir, documents_of=[DOC_OPEN]))


def unmatched_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opens excluded from the daily opens reports, with the reason for each."""
    return attribution.unmatched_opens(load_log(spark, data_dir))


def overnight_search_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opens within 24 hours of each quick search, including those after midnight."""
    return attribution.overnight_search_opens(load_log(spark, data_dir))


def open_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete opens with the timestamp and search id imputed from their session."""
    return attribution.impute_incomplete_opens(load_log(spark, data_dir))


def search_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search ids used by multiple files on the same day."""
    return attribution.search_id_collisions(load_log(spark, data_dir))


def scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily opens report with its legacy version, key by key."""
    return attribution.compare_scopes(LINES.load(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log files with identical content under different names."""
    return shipping.duplicate_files(LINES.load(spark, data_dir))


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log shipping issues per file."""
    return shipping.source_health(SHIPPED_LINES.load(spark, data_dir))


def clean_open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily quick search opens before and after excluding bot sessions and duplicate files."""
    log = load_log(spark, data_dir, documents_of=[QUICK_SEARCH, DOC_OPEN])
    return corrections.clean_open_counts(
        log, duplicate_files(spark, data_dir), sessions.robot_sessions(log)
    )


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match files that start mid-session to the session in another file that they continue."""
    return corrections.split_sessions(
        load_log(spark, data_dir, MARKERS, documents_of=())
    )
