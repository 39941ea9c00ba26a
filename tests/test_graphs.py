"""Tests comparing the graph jobs with single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyarrow.dataset import dataset

from searchtrail import EventLog
from searchtrail.graphs import paths, queries, related
from searchtrail.graphs.communities import doc_communities, find_communities
from searchtrail.graphs.components import connected_components
from searchtrail.graphs.forest import find_roots
from searchtrail.graphs.paths import reach
from searchtrail.graphs.related import related_documents
from searchtrail.plain_sql import load_statement
from searchtrail.storage import scratch
from tests.support import assert_same_rows, line_table, run_sql, select, tuples


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of every scratch table written."""
    row_counts, original_store = [], scratch._store

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts.append(dataset(path.removeprefix("file:")).count_rows())
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    return row_counts


def get_opened_doc_ids(data_dir):
    return [doc for (doc,) in select("SELECT DISTINCT doc_id FROM opens", data_dir)]


def breadth_first_search(edges, origins):
    visited = {origin: (0, origin) for origin in origins}
    while True:
        frontier = sorted(
            (visited[src], dst)
            for src, dst in edges
            if src in visited and dst not in visited
        )
        if not frontier:
            return sorted((doc, *path_info) for doc, path_info in visited.items())
        for (hops, origin), dst in frontier:
            visited.setdefault(dst, (hops + 1, origin))


@pytest.mark.parametrize("logs", ["medium_dir", "stretched_dir", "empty_dir"])
def test_co_opened_docs_match_reference_sql(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    assert_same_rows(
        queries.co_opened_docs(spark, data_dir),
        run_sql(load_statement("graphs/co_opened_docs"), data_dir),
    )


@pytest.mark.parametrize(
    "short_session_docs, profile_sessions", [(0, 64), (6, 3), (1_000, 64)]
)
def test_related_documents_match_brute_force_for_long_sessions(
    spark, monkeypatch, short_session_docs, profile_sessions
):
    monkeypatch.setattr(related, "PROFILE_SESSIONS", profile_sessions)
    rng = random.Random(4)
    docs = [f"D_{i}" for i in range(150)]
    sessions = [docs, docs[:90], docs[:90], docs[60:120]] + [
        rng.sample(docs[40:], rng.choice([1, 2, 3, 6, 7, 20])) for _ in range(40)
    ]
    assert_related_documents_match_brute_force(
        spark, docs, sessions, short_session_docs
    )


def test_overlapping_long_sessions_do_not_materialize_all_pairs(spark, stored_sizes):
    rng = random.Random(5)
    docs = [f"D_{i}" for i in range(600)]
    assert_related_documents_match_brute_force(
        spark,
        docs,
        [rng.sample(docs, 300) for _ in range(20)],
        related.MAX_SHORT_SESSION_DOCS,
    )
    assert max(stored_sizes) <= 20 * 300


def assert_related_documents_match_brute_force(
    spark, docs, sessions, short_session_docs
):
    doc_counts = Counter(doc for session in sessions for doc in session)
    pair_counts = Counter(
        pair for session in sessions for pair in permutations(session, 2)
    )
    expected = []
    for doc in docs:
        top_related = sorted(
            (-pair_counts[doc, other], other)
            for other in docs
            if pair_counts[doc, other] >= 2
        )[:3]
        expected += [
            (
                doc,
                other,
                rank,
                -neg_count,
                pytest.approx(
                    -neg_count / math.sqrt(doc_counts[doc] * doc_counts[other])
                ),
            )
            for rank, (neg_count, other) in enumerate(top_related, 1)
        ]
    session_docs_df = spark.createDataFrame(
        [(str(i), doc) for i, session in enumerate(sessions) for doc in session],
        "session string, doc_id string",
    )
    assert tuples(related_documents(session_docs_df, 3, short_session_docs)) == sorted(
        expected
    )


@pytest.mark.parametrize("logs", ["small_dir", "stretched_dir"])
def test_pagerank_matches_power_iteration(spark, request, monkeypatch, logs):
    monkeypatch.setattr(paths, "SHARD_EDGES", 3)
    data_dir = request.getfixturevalue(logs)
    docs = get_opened_doc_ids(data_dir)
    edges = select("FROM steps", data_dir)
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(docs, 1 / len(docs))
    for _ in range(20):
        dangling_mass = sum(
            score for doc, score in scores.items() if not out_degree[doc]
        )
        next_scores = dict.fromkeys(docs, (0.15 + 0.85 * dangling_mass) / len(docs))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    assert tuples(queries.doc_pagerank(spark, data_dir)) == [
        (doc, pytest.approx(scores[doc], rel=1e-10), out_degree[doc]) for doc in docs
    ]


def test_reach_matches_breadth_first_search(spark, medium_dir):
    origins = [
        doc
        for (doc,) in select("FROM watched SEMI JOIN opens USING (doc_id)", medium_dir)
    ]
    assert tuples(queries.watch_list_reach(spark, medium_dir)) == breadth_first_search(
        select("FROM steps", medium_dir), origins
    )


def test_reach_finds_shortest_paths_in_long_chains(spark):
    edges = [(f"C_{n}", f"C_{n + 1}") for n in range(600)]
    edges += [
        ("C_600", "C_0"),
        ("B_0", "C_1"),
        ("C_5", "C_300"),
        ("X_1", "X_2"),
        ("X_2", "X_1"),
        ("X_2", "C_9"),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (None, "B_0")], "from_doc string, to_doc string"
    )
    origins_df = spark.createDataFrame(
        [("C_0",), ("B_0",), ("NEVER_1",)], "doc_id string"
    )
    assert tuples(reach(edges_df, origins_df)) == breadth_first_search(
        edges, ["C_0", "B_0"]
    )


def test_reach_on_bidirectional_chain_takes_logarithmic_passes(spark, stored_sizes):
    pages = [f"P_{i}" for i in range(2_000)]
    edges = list(pairwise(pages + pages[-2::-1]))
    edges_df = spark.createDataFrame(edges, "from_doc string, to_doc string")
    origins_df = spark.createDataFrame([("P_700",)], "doc_id string")
    assert tuples(reach(edges_df, origins_df)) == breadth_first_search(edges, ["P_700"])
    assert len(stored_sizes) <= 2 * math.log2(len(pages)) + 4


def test_connected_components_match_disjoint_set_union(spark, medium_dir):
    edges_sql = """SELECT query_text, doc_id FROM results WHERE opened AND query_text NOTNULL
        GROUP BY ALL HAVING count(*) > 1"""
    components = []
    for query, doc in select(edges_sql, medium_dir):
        endpoints = {("query", query), ("doc", doc)}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    expected = []
    for component in components:
        type_counts = Counter(node_type for node_type, _ in component)
        expected += [
            (*node, min(component)[1], type_counts["query"], type_counts["doc"])
            for node in component
        ]
    assert tuples(queries.query_doc_components(spark, medium_dir)) == sorted(expected)


def test_long_randomly_ordered_path_is_one_component(spark):
    path = random.Random(6).sample(range(500), 500)
    roots_df = connected_components(
        spark.createDataFrame(list(zip(path, path[1:])), "node int, other int")
    )
    assert tuples(roots_df) == [(node, 0) for node in range(1, 500)]


def test_cycle_nodes_and_their_descendants_have_no_root(spark):
    parents_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, 3), (7, 6), (6, 5)], "node int, parent int"
    )
    assert tuples(find_roots(parents_df)) == [(6, 5, 1), (7, 5, 2)]


def test_planted_communities_are_recovered(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    bridges = [(clique[0], (clique[0] + 9) % 48) for clique in cliques]
    edges = [pair for group in [*cliques, *bridges] for pair in permutations(group, 2)]
    roots = dict(
        tuples(
            find_communities(
                spark.createDataFrame(
                    [(*edge, 1) for edge in edges], "node int, other int, weight int"
                )
            )
        )
    )
    communities = defaultdict(list)
    for node in range(48):
        communities[roots.get(node, node)].append(node)
    assert sorted(communities.values()) == [list(clique) for clique in cliques]


def test_high_weight_edge_does_not_split_small_cliques(spark):
    edges = [
        (*pair, 1)
        for start in range(0, 40, 8)
        for pair in permutations(range(start, start + 8), 2)
    ]
    edges += [(100, 101, 10**6), (101, 100, 10**6)]
    roots = dict(
        tuples(
            find_communities(
                spark.createDataFrame(edges, "node int, other int, weight int")
            )
        )
    )
    assert (
        sorted(
            Counter((node // 8, roots.get(node, node)) for node in range(40)).values()
        )
        == [8] * 5
    )


def test_documents_far_apart_in_same_sessions_share_community(spark):
    def build_session(group, session_no):
        docs = [
            f"FIRST_{group}",
            *(f"G{group}S{session_no}_{position}" for position in range(12)),
            f"LAST_{group}",
        ]
        return "\n".join(f"DOC_OPEN 01.03.2024_10:00:00 1001 {doc}" for doc in docs)

    files = {
        f"{group}-{session_no}": build_session(group, session_no)
        for group in range(8)
        for session_no in range(3)
    }
    community_by_doc = dict(
        row[:2]
        for row in tuples(doc_communities(EventLog.parse(line_table(spark, files))))
    )
    assert [community_by_doc[f"LAST_{group}"] for group in range(8)] == [
        f"FIRST_{group}" for group in range(8)
    ]


def test_communities_have_high_modularity_on_large_logs(spark, large_dir):
    community_by_doc = dict(
        row[:2] for row in tuples(queries.doc_communities(spark, large_dir))
    )
    sessions = select(
        "SELECT list(DISTINCT doc_id) FROM opens GROUP BY source, session_no", large_dir
    )

    def compute_modularity(pair_weight):
        internal_weight, degrees = 0, Counter()
        for docs in (docs for (docs,) in sessions if len(docs) > 1):
            for community, count in Counter(map(community_by_doc.get, docs)).items():
                internal_weight += count * (count - 1) * pair_weight(len(docs))
                degrees[community] += count * (len(docs) - 1) * pair_weight(len(docs))
        return (
            internal_weight / degrees.total()
            - sum(degree**2 for degree in degrees.values()) / degrees.total() ** 2
        )

    # Bot sessions dominate the pairs unless each open's edge weights are normalized to sum to 1.
    assert compute_modularity(lambda size: 1 / (size - 1)) > 0.5
    assert compute_modularity(lambda size: 1) > 0.24


def test_document_communities_have_high_modularity(spark, medium_dir):
    rows = tuples(queries.doc_communities(spark, medium_dir))
    community_by_doc = {doc: community for doc, community, *_ in rows}
    sizes = Counter(community for _, community, *_ in rows)
    assert [(doc, size) for doc, _, size, _ in rows] == [
        (doc, sizes[community_by_doc[doc]]) for doc in get_opened_doc_ids(medium_dir)
    ]
    sessions = select(
        "SELECT list(DISTINCT doc_id) FROM opens GROUP BY source, session_no",
        medium_dir,
    )
    edges = [
        (community_by_doc[src], community_by_doc[dst])
        for (docs,) in sessions
        for src, dst in permutations(docs, 2)
    ]
    expected_fraction = sum(
        (degree / len(edges)) ** 2
        for degree in Counter(src for src, _ in edges).values()
    )
    assert sum(src == dst for src, dst in edges) / len(edges) - expected_fraction > 0.45


@pytest.mark.parametrize(
    "query",
    [
        queries.doc_pagerank,
        queries.watch_list_reach,
        queries.query_doc_components,
        queries.doc_communities,
    ],
)
def test_empty_logs_return_empty_graph(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
