"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A logistic classifier on full-text statistics gives each document its *evidence*, a log-likelihood
ratio. The predicted probabilities are aggregated by path and host, and these aggregates are used to estimate
the between-host, between-path (within a host) and within-path variances. Each host is shrunk
toward the corpus mean and each path toward its host, with stronger shrinkage for fewer documents. A document's
*prior* is the leave-one-out posterior of its path, and its *score* combines prior and evidence.

Null, empty and blank texts score 0 and are excluded from site statistics. A null host or path is treated as a
regular site. Every input row produces one output row, even if its ``doc_id`` is null or duplicated, and empty
input produces empty output. The threshold is inclusive. If the labels do not cover both classes, the classifier
cannot be trained and every document with text is kept.
"""

import math
import string
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from searchtrail.llm.tasks import batch_column, text_or_empty
from searchtrail.llm.training import (
    fit_logistic,
    sample_labelled_docs,
    smoothed_log_odds,
)
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.storage.scratch import materialize

# Maximum number of labelled documents used for training. Only their text statistics are collected to the driver.
TRAINING_ROWS = 20_000
KEEP_THRESHOLD = 0.5
# Priors are clipped to this range so that a site's prior cannot override strong evidence.
PRIOR_RANGE = (0.02, 0.98)

_NUM_STATISTICS = 10
_SITE_KEYS = ["host", "path"]
# UTF-8 byte classes. 0xE2 and 0xF0 are lead bytes of symbols and emoji; other multi-byte characters count as letters.
_BYTE_CLASSES = {
    b"l": string.ascii_lowercase.encode()
    + bytes(byte for byte in range(0xC2, 0xF0) if byte != 0xE2),
    b"u": string.ascii_uppercase.encode(),
    b"d": string.digits.encode(),
    b"p": b".,;:?'\"()-",
    b"s": b"!#$%&*+/<=>@[\\]^_`{|}~\xe2\xf0",
    b"n": b"\n",
}
_BYTE_CLASS_TABLE = b"".join(
    next((code for code, members in _BYTE_CLASSES.items() if byte in members), b" ")
    for byte in range(256)
)


def text_statistics(text: bytes) -> list[float] | None:
    """Compute language-agnostic length, character-class and repetition features, or None if the text has no words."""
    words = text.split()
    if not words:
        return None
    byte_classes = text.translate(_BYTE_CLASS_TABLE)
    num_words = len(words)
    lower, upper, digits, punctuation, symbols, newlines = map(
        byte_classes.count, _BYTE_CLASSES
    )
    # Additive smoothing prevents extreme ratios for very short texts.
    num_chars = lower + upper + digits + punctuation + symbols + 20
    return [
        math.log(num_words),
        math.log(num_chars / (num_words + 4)),
        upper / num_chars,
        digits / num_chars,
        min(symbols / (num_words + 4), 1),
        min(punctuation / (num_words + 4), 1),
        min(newlines / (num_words + 4), 1),
        sum(map(eq, words, words[1:])) / (num_words + 4),
        math.log(len(set(words)) + 4) / math.log(num_words + 4),
        (max(num_words - 2, 0) - len(set(zip(words, words[1:], words[2:]))))
        / (num_words + 4),
    ]


@dataclass(frozen=True)
class TextClassifier:
    """A linear model on :func:`text_statistics`. Evidence plus ``base_log_odds`` is the log odds of good quality."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
    ) -> "TextClassifier":
        """Train on at most ``max_rows`` labelled documents, with ``labels.quality`` as the target."""
        sample = sample_labelled_docs(
            docs.select("doc_id", "text"), labels, "quality", max_rows
        )
        features_col = batch_column(
            docs.sparkSession,
            lambda texts: map(text_statistics, texts),
            "array<double>",
            _text_bytes(),
        )
        rows = (
            sample.select("draw", "label", features_col.alias("statistics"))
            .toArrow()
            .drop_null()
            .sort_by("draw")
        )
        targets = rows["label"].to_numpy()
        if len(set(targets)) < 2:
            return cls(
                np.zeros(_NUM_STATISTICS),
                0.0,
                math.log(PRIOR_RANGE[1] / PRIOR_RANGE[0]),
            )
        features = np.array(rows["statistics"].to_pylist())
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.05
        weights, intercept = fit_logistic((features - mean) / scale, targets, ridge=0.1)
        base_log_odds = smoothed_log_odds(targets)
        return cls(
            weights / scale,
            intercept - float(mean @ (weights / scale)) - base_log_odds,
            base_log_odds,
        )

    def evidence(self, texts: list[bytes]) -> list[float | None]:
        return [
            features and float(self.weights @ features) + self.intercept
            for features in map(text_statistics, texts)
        ]


@dataclass(frozen=True)
class _VarianceComponents:
    """Mean corpus quality and its host-, path- and document-level variance components."""

    mean: float
    hosts: float
    paths: float
    documents: float


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``keep``, ``score``, ``evidence``, ``prior``, ``host_quality``, ``host`` and ``path`` per row."""
    return _score_documents(docs, classifier, host, path, threshold).drop("row_hash")


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` marks as ``keep``, preserving all columns."""
    row_id = coalesce(col("doc_id").cast("string"), lit("")).alias("row_id")
    rejected = (
        _score_documents(docs, classifier, host, path, threshold)
        .filter("NOT keep")
        .select(row_id, "row_hash")
    )
    keyed_docs = docs.select(row_id, _row_hash(host, path), struct("*").alias("row"))
    return materialize_and_join(
        keyed_docs, rejected, ["row_id", "row_hash"], "left_anti"
    ).select("row.*")


def apply_site_priors(evidence: DataFrame, base_log_odds: float) -> DataFrame:
    """Add ``host_quality``, ``prior`` and ``score`` to a materialized DataFrame with ``host``, ``path`` and ``evidence``."""
    probability = _sigmoid(col("evidence") + base_log_odds)
    aggregates = (
        count("*").alias("n"),
        F.sum(probability).alias("total"),
        F.sum(probability**2).alias("squares"),
    )
    path_stats = materialize(
        evidence.filter(isnotnull("evidence")).groupBy(*_SITE_KEYS).agg(*aggregates),
        "paths",
    )
    variances = _estimate_variances(path_stats)
    joined = materialize_and_join(
        evidence, _path_priors(path_stats, variances), _SITE_KEYS, "left"
    )
    leave_one_out_mean = (
        col("strength") * col("expected") + col("total") - probability
    ) / (col("strength") + (col("n") - 1))
    prior = when(
        isnotnull("evidence"),
        least(greatest(leave_one_out_mean, lit(PRIOR_RANGE[0])), lit(PRIOR_RANGE[1])),
    )
    score = _sigmoid(col("evidence") + log(col("prior") / (1 - col("prior"))))
    with_prior = joined.select(*evidence.columns, "host_quality", prior.alias("prior"))
    return with_prior.withColumn("score", coalesce(score, lit(0.0)))


def _score_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float,
) -> DataFrame:
    evidence = docs.select(
        "doc_id",
        *(
            coalesce(column.cast("string"), lit("")).alias(name)
            for name, column in zip(_SITE_KEYS, (host, path))
        ),
        _row_hash(host, path),
        batch_column(
            docs.sparkSession, classifier.evidence, "double", _text_bytes()
        ).alias("evidence"),
    )
    scored = apply_site_priors(
        materialize(evidence, "evidence"), classifier.base_log_odds
    )
    keep = (col("score") >= threshold).alias("keep")
    return scored.select(
        "doc_id",
        keep,
        "score",
        "evidence",
        "prior",
        "host_quality",
        *_SITE_KEYS,
        "row_hash",
    )


def _estimate_variances(path_stats: DataFrame) -> _VarianceComponents:
    """Estimate the variance components of an unbalanced nested ANOVA by the method of moments."""
    n = col("n").cast("double")
    total = col("total")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        count("*").alias("paths"),
        F.sum(total**2 / n).alias("path_squares"),
        F.sum(n**2).alias("path_sizes"),
    )
    sums = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        count("*").alias("hosts"),
        F.sum(total**2 / n).alias("host_squares"),
        F.sum(n**2).alias("host_sizes"),
        F.sum(col("path_sizes") / n).alias("nested_sizes"),
    ).first()
    if not sums.hosts:
        return _VarianceComponents(0.5, 0.0, 0.0, 1.0)
    mean = sums.total / sums.n
    within_paths = (
        (sums.squares - sums.path_squares) / (sums.n - sums.paths)
        if sums.n > sums.paths
        else mean * (1 - mean)
    )
    between_paths = between_hosts = 0.0
    if sums.paths > sums.hosts:
        excess = (
            sums.path_squares
            - sums.host_squares
            - (sums.paths - sums.hosts) * within_paths
        )
        between_paths = max(excess / (sums.n - sums.nested_sizes), 0.0)
    if sums.hosts > 1:
        excess = sums.host_squares - sums.total * mean - (sums.hosts - 1) * within_paths
        excess -= (sums.nested_sizes - sums.path_sizes / sums.n) * between_paths
        between_hosts = max(excess / (sums.n - sums.host_sizes / sums.n), 0.0)
    return _VarianceComponents(
        mean, between_hosts, between_paths, max(within_paths, 1e-6)
    )


def _path_priors(path_stats: DataFrame, variances: _VarianceComponents) -> DataFrame:
    """Compute each path's prior mean (``expected``) and pseudo-count (``strength``) from its host's other paths."""
    weighted = path_stats.withColumn(
        "weight", 1 / (variances.paths + variances.documents / col("n"))
    )
    weighted = weighted.withColumn(
        "weighted_mean", col("weight") * col("total") / col("n")
    )
    host_stats = weighted.groupBy("host").agg(
        *(F.sum(name).alias(f"host_{name}") for name in ("weight", "weighted_mean"))
    )

    def host_posterior(weight: Column, weighted_mean: Column) -> tuple[Column, Column]:
        shrinkage = 1 / (1 + variances.hosts * weight)
        return (
            variances.mean + variances.hosts * weighted_mean
        ) * shrinkage, variances.hosts * shrinkage

    host_quality, _ = host_posterior(col("host_weight"), col("host_weighted_mean"))
    prior_mean, host_variance = host_posterior(
        expr("host_weight - weight"), expr("host_weighted_mean - weighted_mean")
    )
    prior_strength = variances.documents / (host_variance + variances.paths + 1e-15)
    return skew_join(weighted, host_stats, ["host"]).select(
        *_SITE_KEYS,
        "n",
        "total",
        host_quality.alias("host_quality"),
        prior_mean.alias("expected"),
        prior_strength.alias("strength"),
    )


def _row_hash(host: Column, path: Column) -> Column:
    """Hash the text, host and path to distinguish rows that share an id but may score differently."""
    columns = (
        coalesce(column.cast("string"), lit("")) for column in (col("text"), host, path)
    )
    return xxhash64(*columns).alias("row_hash")


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
