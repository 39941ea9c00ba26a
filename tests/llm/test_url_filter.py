from urllib.parse import urlsplit

from searchtrail.llm import queries
from searchtrail.llm.url_filter import UrlRule, UrlVocabulary, filter_urls
from tests.llm.corpus import read_records, table
from tests.support import tuples

PAGES_SCHEMA = "page_id long, url string"


def get_url_filter_results(spark, urls, columns, *filter_args):
    result_df = filter_urls(
        table(spark, enumerate(urls), PAGES_SCHEMA), *filter_args
    ).select("page_id", *columns)
    return dict(zip(urls, (row[1:] for row in tuples(result_df))))


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/xxx": ("example.com", "/EN/xxx", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/?to=http://b.com/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.net/fr": ("a.net", "/fr", None, "allow"),
        "http://a.com?x/": ("a.com", "", None, "allow"),
        "http://É.com:80/\n": ("É.com:80", "/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        get_url_filter_results(
            spark, list(cases), ["host", "path", "rule", "verdict"], queries.URL_RULES
        )
        == cases
    )


def test_terms_match_on_word_boundaries_and_soft_terms_require_cooccurrence(spark):
    # The URLs are synthetic.
    cases = {
        "http://a.test/XXX": ("block", ["xxx"]),
        "http://a.test/?q=%70orn": ("block", ["porn"]),
        "http://sussex.test/specialist/alphabets": ("allow", []),
        "http://casino.test/casino/casino": ("allow", ["casino"]),
        "http://casino-win.test/": ("block", ["casino", "win"]),
        "http://freecasinobonus24.test/": ("block", ["bonus", "casino", "free"]),
        "http://freecasinobonusy.test/": ("allow", []),
        "http://a.test/buy-cheap": ("allow", ["buy", "cheap"]),
        f"http://{'a.' * 100_000}test/warez": ("block", ["warez"]),
    }
    assert get_url_filter_results(spark, list(cases), ["verdict", "terms"]) == cases


def test_breaks_rule_length_ties_and_accepts_empty_vocabulary(spark):
    rules = [
        UrlRule("block", "b", "/xy"),
        UrlRule("allow", "a.b", "/"),
        UrlRule("allow", "c"),
        UrlRule("block", "c"),
    ]
    cases = {"x://a.b/xy": ("allow",), "x://c": ("block",), "x://xxx": ("allow",)}
    assert (
        get_url_filter_results(
            spark, list(cases), ["verdict"], rules, UrlVocabulary((), {})
        )
        == cases
    )


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    pages_df = table(
        spark,
        [(None, "x://xxx/xxx")] * 2,
        PAGES_SCHEMA,
        clashing=["host", "verdict", "judgement"],
    )
    result_df = filter_urls(pages_df).select(
        "page_id", "host", "verdict", "strict_hits"
    )
    assert tuples(result_df) == [(None, "xxx", "block", 2)] * 2
    assert filter_urls(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_rules_for_sample_pages_match_brute_force(spark, medium_dir):
    def build_expected_row(page):
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            r.name
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        return page["page_id"], host, path, max(matching_rules, key=len, default=None)

    result_df = queries.url_verdicts(spark, medium_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert tuples(result_df) == sorted(
        map(build_expected_row, read_records(medium_dir, "pages"))
    )
