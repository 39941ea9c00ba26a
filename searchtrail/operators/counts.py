"""Count mentions of documents, or of any target tokens, per event type."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode

from searchtrail.errors import require_one_of
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes, tokenize
from searchtrail.operators.blocks import parse_blocks
from searchtrail.operators.file_scope import extract_file_target_mentions
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.operators.lines import LINE_KEY
from searchtrail.storage.scratch import materialize_with_metrics
from searchtrail.vocabulary import EVENT_WORDS

# "block" parses each multi-line event independently; "file" is the legacy rule of one context per file.
# Token shapes are configurable only in block scope, since the legacy rule defines its own.
SCOPES = ("block", "file")
# Up to this many targets are inlined in the query plan, so other tokens are filtered out as each line is read.
INLINE_TARGET_LIMIT = 1_000


def find_target(lines: DataFrame, target: str) -> DataFrame:
    """Return ``(source, line_no, pos, token)`` for every whole-token match of a single target."""
    return (
        _explode_tokens(lines.filter(col("line").contains(target)))
        .filter(col("token") == target)
        .distinct()
    )


def find_targets(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(source, line_no, pos, token)`` for every whole-token match of a ``doc_id`` in ``targets``."""
    return materialize_and_join(
        _explode_tokens(lines),
        targets.select(col("doc_id").alias("token")),
        ["token"],
        "left_semi",
    ).distinct()


def find_target_mentions(
    lines: DataFrame,
    targets: DataFrame,
    events: Sequence[str],
    scope: str = "block",
    shapes: TokenShapes = STANDARD_SHAPES,
) -> DataFrame:
    """Return the mentions of the targets in the given events. A target may be any token, not only a document."""
    require_one_of(scope, SCOPES, "scope")
    for event in events:
        require_one_of(event, EVENT_WORDS, "event")
    targets, metrics = materialize_with_metrics(targets, "targets", size=count("*"))
    tokenizer = _build_candidate_tokenizer(targets, metrics["size"])
    if scope == "file":
        return extract_file_target_mentions(
            lines, tokenizer(col("text")), targets, events
        )
    parsed = parse_blocks(
        lines, events=events, terms=tokenizer, only_with_terms=True, shapes=shapes
    )
    return skew_join(
        parsed.occurrences(events), targets, ["doc_id"], "left_semi"
    ).distinct()


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Return the ``mention_count`` for each observed ``(event, doc_id)``."""
    return mentions.groupBy("event", "doc_id").agg(count("*").alias("mention_count"))


def fill_missing_counts(
    counts: DataFrame, targets: DataFrame, events: Sequence[str]
) -> DataFrame:
    """Return exactly one count per event and target, filling missing combinations with 0."""
    event_target_pairs = targets.select(
        explode(lit(list(events))).alias("event"), "doc_id"
    )
    return event_target_pairs.join(counts, ["event", "doc_id"], "left").fillna(
        {"mention_count": 0}
    )


def count_targets(
    lines: DataFrame,
    targets: DataFrame,
    events: Sequence[str],
    scope: str = "block",
    shapes: TokenShapes = STANDARD_SHAPES,
) -> DataFrame:
    """Return ``(event, doc_id, mention_count)`` for every combination of event and distinct target."""
    return fill_missing_counts(
        count_mentions(find_target_mentions(lines, targets, events, scope, shapes)),
        targets,
        events,
    )


def _explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per token. Resent rows are deduplicated later, when only the few matches remain."""
    return lines.select(
        *LINE_KEY, posexplode(tokenize(col("line"))).alias("pos", "token")
    )


def _build_candidate_tokenizer(
    targets: DataFrame, target_count: int
) -> Callable[[Column], Column]:
    if target_count > INLINE_TARGET_LIMIT:
        return tokenize
    target_ids = [row.doc_id for row in targets.collect()]
    return lambda text: F.filter(tokenize(text), lambda token: token.isin(target_ids))
