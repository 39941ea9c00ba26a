"""Exact similarity join on edit distance up to two, for texts of any length.

Each known text is split into equal segments. Two edits affect at most two of them, the *masked segments*, and leave
three substrings unchanged: the prefix, the suffix, and the part between the masked segments, which shifts by at most
one position. A hash of these substrings is a *signature*, and only texts that share a signature are compared.

Texts that follow one template, such as ``article 12345 of the tax code``, produce an oversized bucket under one
signature. Instead of pairing them there, the join repeatedly halves their masked segments until few known texts share
a signature or the masked segments are single characters.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    struct,
    xxhash64,
)

from searchtrail.functions.aggregates import short_hash, integer_divide
from searchtrail.operators.joins import skew_join, repartition_for_fanout
from searchtrail.storage.scratch import materialize, materialize_with_metrics

MAX_DISTANCE = 2
INITIAL_SEGMENTS = 4
# Signatures shared by more known texts than this are refined. Affects performance only, never the result.
MAX_BUCKET_SIZE = 16

# Possible changes in text length after the first edit and after both edits.
_SHIFTS = [(first, first + second) for first in (-1, 0, 1) for second in (-1, 0, 1)]


def edit_distance_join(
    query_texts: DataFrame,
    known_texts: DataFrame,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every ``(text, known_text, distance)`` within two code point insertions, deletions or substitutions.

    Both inputs must have a single column of distinct texts and are read several times. Null and empty texts never match.
    """
    query_texts, known_texts = (
        _with_text_id(texts) for texts in (query_texts, known_texts)
    )
    candidates = _candidates(query_texts, known_texts, max_bucket_size)
    pairs = skew_join(
        skew_join(candidates, query_texts, ["id"]),
        known_texts.toDF("known_id", "known_text"),
        ["known_id"],
    )
    distance = levenshtein("text", "known_text", MAX_DISTANCE).alias("distance")
    return pairs.select("text", "known_text", distance).filter("distance >= 0")


def _with_text_id(texts: DataFrame) -> DataFrame:
    return (
        texts.toDF("text")
        .filter("text != ''")
        .select(short_hash("text").alias("id"), "text")
    )


def _candidates(
    query_texts: DataFrame, known_texts: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Return the ``(id, known_id)`` pairs that share a signature. Only oversized buckets go on to the next pass."""
    probes, index_entries = _expand_edit_variants(
        query_texts, _SHIFTS
    ), _expand_edit_variants(known_texts, [(0, 0)])
    num_segments, split_factor, candidate_dfs = INITIAL_SEGMENTS, INITIAL_SEGMENTS, []
    while True:
        probes, index_entries = (
            materialize(
                _generate_signatures(side, num_segments, split_factor), "signatures"
            )
            for side in (probes, index_entries)
        )
        is_oversized = (count("*") > max_bucket_size) & (F.max("length") > num_segments)
        buckets = index_entries.groupBy("signature").agg(
            is_oversized.alias("is_crowded")
        )
        shared_buckets, metrics = materialize_with_metrics(
            buckets.join(probes.select("signature").distinct(), "signature"),
            "shared",
            crowded=count_if("is_crowded"),
        )
        small_bucket_entries = skew_join(
            index_entries,
            shared_buckets.filter("NOT is_crowded"),
            ["signature"],
            "left_semi",
        )
        known_ids = small_bucket_entries.select(
            "signature", col("id").alias("known_id")
        )
        candidate_dfs.append(
            skew_join(probes.select("signature", "id"), known_ids, ["signature"]).drop(
                "signature"
            )
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.union, candidate_dfs).distinct()
        probes, index_entries = (
            skew_join(
                skew_join(
                    side,
                    shared_buckets.filter("is_crowded"),
                    ["signature"],
                    "left_semi",
                ),
                texts,
                ["id"],
            )
            for side, texts in ((probes, query_texts), (index_entries, known_texts))
        )
        num_segments, split_factor = 2 * num_segments, 2


def _expand_edit_variants(texts: DataFrame, shifts: list[tuple[int, int]]) -> DataFrame:
    """Return one row per text and edit variant, with the ``length`` the known text would have had before the edits."""
    variants = array(
        *(
            struct(lit(shift).alias("shift"), lit(length_delta).alias("growth"))
            for shift, length_delta in shifts
        )
    )
    expanded = repartition_for_fanout(texts, ["id"]).select("*", inline(variants))
    length = F.length("text").cast("long") - col("growth")
    return expanded.withColumns({"length": length, "first": lit(0), "second": lit(0)})


def _generate_signatures(
    rows: DataFrame, num_segments: int, split_factor: int
) -> DataFrame:
    """Split both masked segments into ``split_factor`` parts and compute a signature for every pair of parts.

    ``num_segments`` is the number of segments in the whole text after the split.
    """

    def segment_start(segment: Column) -> Column:
        return integer_divide(segment * col("length"), num_segments).cast("int")

    for name in ("first", "second"):
        masked_segment = col(name)
        subsegment = explode(
            sequence(
                masked_segment * split_factor, (masked_segment + 1) * split_factor - 1
            )
        )
        rows = rows.withColumn(name, subsegment).filter(
            segment_start(masked_segment) < segment_start(masked_segment + 1)
        )
    text = col("text")
    first = col("first")
    second = col("second")
    unmasked_substrings = (
        left(text, segment_start(first)),
        text.substr(
            segment_start(first + 1) + col("shift") + 1,
            greatest(segment_start(second) - segment_start(first + 1), lit(0)),
        ),
        right(text, col("length").cast("int") - segment_start(second + 1)),
    )
    signature = xxhash64("length", first, second, *unmasked_substrings).alias(
        "signature"
    )
    return rows.filter(first <= second).select(
        "id", "length", "shift", "first", "second", signature
    )
