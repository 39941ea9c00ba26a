"""Find queries with similar result sets using MinHash locality-sensitive hashing (LSH) and exact verification.

Identical result sets are deduplicated before comparison. Sets whose signatures match in a band share a bucket.
Oversized buckets are split into slices to bound the number of comparisons per set. If that leaves a set with
too few matches, an exact prefix-filter search on its rarest documents recovers the pairs missed by slicing.
A small bitmap per set prunes most false positives before the candidates are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from searchtrail.functions.aggregates import set_fingerprint, short_hash, bit_mask
from searchtrail.operators.eventlog import EventLog
from searchtrail.operators.joins import (
    materialize_and_join,
    grid_join,
    key_filter,
    split_by_bloom_filter,
    skew_join,
)
from searchtrail.operators.ordered import (
    Chunking,
    with_running_aggregates,
    top_n_per_group,
    sum_before,
)
from searchtrail.storage.scratch import materialize, materialize_with_metrics
from searchtrail.tuning import small_tasks

# With 20 bands of 3 hashes, sets with a similarity of 0.6 collide in at least one band with probability above 99%.
BANDS = 20
HASHES_PER_BAND = 3
# Approximate number of sets per bucket slice. Sets within a slice are compared pairwise.
SLICE_SIZE = 32

_BITMAP_COLUMNS = ["bits_0", "bits_1"]
_SET_COLUMNS = ["set_id", "size", *_BITMAP_COLUMNS]
_OTHER_SET_COLUMNS = ["other_id", *(f"other_{name}" for name in _SET_COLUMNS[1:])]
_PAIR_KEY = ["set_id", "other_id"]
_SIZED_PAIR_COLUMNS = ["set_id", "size", "other_id", "other_size"]
# When sorting a set by rarity, documents of similar frequency are hashed across this many sort key values.
_RARITY_SPREAD = 1 << 20


def find_similar_queries(
    log: EventLog, threshold: float = 0.6, count: int = 5
) -> DataFrame:
    """For each query, return up to ``count`` others whose results have Jaccard similarity >= ``threshold``."""
    return find_similar_sets(
        log.results.filter(isnotnull("query_text")).select("query_text", "doc_id"),
        threshold,
        count,
    )


def find_similar_sets(
    members: DataFrame, threshold: float, count: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Find similar sets in ``(query_text, doc_id)`` rows. Returns ``(query_text, other_query, shared_docs, similarity)``."""
    with small_tasks(members.sparkSession):
        queries, query_counts, members = _deduplicate_sets(members)
        signatures = materialize(_compute_minhash_signatures(members), "signatures")
        buckets = signatures.select(
            *_SET_COLUMNS, "digest", explode("buckets").alias("bucket")
        )
        shared_buckets, metrics = materialize_with_metrics(
            buckets.groupBy("bucket").count().filter(col("count") > 1),
            "shared-buckets",
            crowded=count_if(col("count") > slice_size),
        )
        num_slices = ceil(col("count") / slice_size).alias("slices")
        oversized_buckets = materialize(
            shared_buckets.filter(col("count") > slice_size).select(
                "bucket", num_slices
            ),
            "crowded-buckets",
        )
        candidate_buckets, _ = split_by_bloom_filter(
            buckets, col("bucket"), key_filter(shared_buckets, col("bucket"))
        )
        sliced_buckets = candidate_buckets.join(oversized_buckets, "bucket", "left")
        self_pairs = signatures.select("set_id", "set_id", "size", lit(1.0)).filter(
            lit(threshold <= 1)
        )
        similar_pairs = materialize(
            _verified(_lsh_candidate_pairs(sliced_buckets), members, threshold).union(
                self_pairs
            ),
            "partners",
        )
        if metrics["crowded"]:
            weighted_pairs = skew_join(
                similar_pairs, query_counts.toDF("other_id", "copies"), ["other_id"]
            )
            satisfied_sets = (
                weighted_pairs.groupBy("set_id")
                .agg((F.sum("copies") - 1).alias("found"))
                .filter(col("found") >= count)
            )
            sliced_sets = (
                sliced_buckets.filter(isnotnull("slices")).select("set_id").distinct()
            )
            fallback_sets = materialize(
                sliced_sets.join(satisfied_sets, "set_id", "left_anti"), "waiting"
            )
            if not fallback_sets.isEmpty():
                candidates = _prefix_filter_candidates(
                    fallback_sets, signatures, members, threshold
                )
                similar_pairs = materialize(
                    similar_pairs.union(
                        _verified(candidates, members, threshold)
                    ).distinct(),
                    "partners",
                )
    return _top_similar_queries(queries, similar_pairs, count)


def _deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the query-to-``set_id`` mapping, the query count per set (``copies``) and each distinct set's documents."""
    members_with_ids = members.withColumn("query_id", short_hash("query_text"))
    query_texts = members_with_ids.select("query_id", "query_text").distinct()
    members = materialize(
        members_with_ids.select("query_id", "doc_id").distinct(), "query-results"
    )
    fingerprint = set_fingerprint(col("doc_id")).alias("content")
    query_fingerprints = materialize(
        members.groupBy("query_id").agg(fingerprint), "contents"
    )
    distinct_sets = materialize(
        query_fingerprints.groupBy("content")
        .agg(F.min("query_id").alias("query_id"), F.count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id()),
        "sets",
    )
    queries = skew_join(
        query_fingerprints, distinct_sets.select("content", "set_id"), ["content"]
    ).join(query_texts, "query_id")
    return (
        materialize(queries.select("set_id", "query_id", "query_text"), "queries"),
        distinct_sets.select("set_id", "copies"),
        materialize(
            members.join(distinct_sets, "query_id").select("set_id", "doc_id"),
            "result-sets",
        ),
    )


def _top_similar_queries(
    queries: DataFrame, similar_pairs: DataFrame, count: int
) -> DataFrame:
    """Expand set pairs into each query's top matches. Keep one extra match per set, since self-matches are dropped."""
    other_queries = top_n_per_group(
        queries, ["set_id"], ["query_id"], count + 1
    ).select(col("set_id").alias("other_id"), col("query_text").alias("other_query"))
    order = [desc("similarity"), short_hash("other_query")]
    set_matches = top_n_per_group(
        skew_join(similar_pairs, other_queries, ["other_id"]),
        ["set_id"],
        order,
        count + 1,
    )
    query_matches = skew_join(queries, set_matches, ["set_id"]).filter(
        col("query_text") != col("other_query")
    )
    top_matches = top_n_per_group(query_matches, ["query_text"], ["list_pos"], count)
    return top_matches.select("query_text", "other_query", "shared_docs", "similarity")


def _compute_minhash_signatures(members: DataFrame) -> DataFrame:
    """Compute each set's ``size``, bitmap, LSH ``buckets`` (one per band) and deterministic ``digest``."""
    hash_indices = range(BANDS * HASHES_PER_BAND)
    doc_hash = col("doc_hash")
    word_index = pmod(shiftright(doc_hash, 6), lit(len(_BITMAP_COLUMNS)))
    bitmap = (
        when(word_index == index, bit_mask(doc_hash)).otherwise(0)
        for index in range(len(_BITMAP_COLUMNS))
    )
    # Shuffle before aggregating: a set's documents are already distinct and usually fewer than its MinHash values.
    signatures = (
        members.select("set_id", xxhash64("doc_id").alias("doc_hash"))
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("size"),
            bit_xor(doc_hash).alias("digest"),
            *(bit_or(bits).alias(name) for name, bits in zip(_BITMAP_COLUMNS, bitmap)),
            *(
                expr(f"min(xxhash64({index}, doc_hash)) AS h{index}")
                for index in hash_indices
            ),
        )
    )
    band_hashes = [
        xxhash64(*(f"h{index}" for index in hash_indices[band::BANDS]))
        for band in range(BANDS)
    ]
    return signatures.select(
        *_SET_COLUMNS, "digest", array(*band_hashes).alias("buckets")
    )


def _lsh_candidate_pairs(sliced_buckets: DataFrame) -> DataFrame:
    return (
        sliced_buckets.groupBy(
            xxhash64("bucket", pmod(xxhash64("bucket", "digest"), "slices"))
        )
        .agg(collect_list(struct(*_SET_COLUMNS)).alias("mates"))
        .filter(size("mates") > 1)
        .select("mates", inline("mates"))
        .select(*_SET_COLUMNS, inline("mates").alias(*_OTHER_SET_COLUMNS))
        .filter(col("set_id") < col("other_id"))
    )


def _prefix_filter_candidates(
    probe_sets: DataFrame, signatures: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Generate all candidate pairs for ``probe_sets`` using prefix filtering.

    With every set sorted in the same global order, rarest documents first, two similar sets must share a
    document in the first ``1 - threshold`` fraction of each. Their overlap is at most the shorter suffix
    (``rest``) starting at their first shared document. This positional filter prunes most pairs in the join.
    """
    frequencies = members.groupBy("doc_id").agg(
        floor(4 * log2(F.count("*"))).alias("frequency_class")
    )
    rarity = col("frequency_class") * _RARITY_SPREAD + pmod(
        xxhash64("doc_id"), lit(_RARITY_SPREAD)
    )
    ranked_members = with_running_aggregates(
        materialize(
            materialize_and_join(members, frequencies, ["doc_id"]).withColumn(
                "rarity", rarity
            ),
            "rarities",
        ),
        ["set_id"],
        ["rarity", "doc_id"],
        Chunking(width=_RARITY_SPREAD // 256, depth=1),
        rarer=sum_before(lit(1)),
    )
    with_set_sizes = skew_join(
        ranked_members, signatures.select(*_SET_COLUMNS), ["set_id"]
    )
    with_suffix_sizes = with_set_sizes.select(
        "doc_id", *_SET_COLUMNS, (col("size") - col("rarer")).alias("rest")
    )
    prefixes = materialize(
        with_suffix_sizes.filter(_meets_threshold(col("rest"), col("size"), threshold)),
        "rarest",
    )
    probe_prefixes = prefixes.join(probe_sets, "set_id", "left_semi")
    candidates = grid_join(
        probe_prefixes,
        prefixes.toDF("doc_id", *_OTHER_SET_COLUMNS, "other_rest"),
        "doc_id",
    )
    max_overlap = least("rest", "other_rest")
    return candidates.filter(
        _meets_threshold(
            max_overlap, col("size") + col("other_size") - max_overlap, threshold
        )
    )


def _verified(candidates: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets ``threshold``, in both directions.

    The overlap is computed by looking up the smaller set's documents in the larger set.
    """
    left = struct("size", "set_id")
    right = struct(col("other_size").alias("size"), col("other_id").alias("set_id"))
    smaller = least(left, right)
    larger = greatest(left, right)
    total_size = col("size") + col("other_size")
    # Each differing bit implies a document in only one of the sets, giving a lower bound on the symmetric difference.
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    max_overlap = least(
        "size", "other_size", shiftright(total_size - hamming_distance, 1)
    )
    union_size = total_size - col("shared_docs")
    reversed_pair = struct(
        col("other_id").alias("set_id"), col("set_id").alias("other_id")
    )
    symmetric_pairs = array(struct(*_PAIR_KEY), reversed_pair)
    pairs = materialize(
        candidates.filter(
            (col("set_id") != col("other_id"))
            & _meets_threshold(max_overlap, total_size - max_overlap, threshold)
        )
        .select(smaller["set_id"], smaller["size"], larger["set_id"], larger["size"])
        .toDF(*_SIZED_PAIR_COLUMNS)
        .distinct(),
        "candidates",
    )
    candidate_set_ids = pairs.select(explode(array(*_PAIR_KEY)).alias("set_id"))
    members, _ = split_by_bloom_filter(
        members, xxhash64("set_id"), key_filter(candidate_set_ids, xxhash64("set_id"))
    )
    return (
        pairs.join(members, "set_id")
        .join(
            members.withColumnRenamed("set_id", "other_id"),
            ["other_id", "doc_id"],
            "left_semi",
        )
        .groupBy(*_SIZED_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_docs"))
        .filter(_meets_threshold(col("shared_docs"), union_size, threshold))
        .select(
            inline(symmetric_pairs),
            "shared_docs",
            (col("shared_docs") / union_size).alias("similarity"),
        )
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    return numerator / denominator >= threshold
