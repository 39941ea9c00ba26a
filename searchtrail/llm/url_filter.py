"""Classify URLs by explicit host and path rules, falling back to a weighted vocabulary.

One Aho-Corasick automaton finds all terms in the percent-decoded, case-folded URL. A hit counts only if
any adjacent letters also form terms: ``sussex`` contains no term, but ``freecasinobonus`` contains three.
One strict term blocks a URL. Soft terms block it if their distinct count and total weight reach the thresholds.

A null or empty URL has an empty host and path, matches no rule, and is allowed. URLs are searched in full.
Each input row produces one output row regardless of its ``page_id``, so empty input gives empty output. No shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searchtrail.errors import InvalidArgumentError, require_one_of
from searchtrail.llm.tasks import batch_column, text_or_empty
from searchtrail.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
# Rules and terms are broadcast, so their combined length is capped.
MAX_POLICY_CHARS = 20_000_000

# Pornography, piracy and fraud terms that rarely appear in a legitimate URL.
STRICT_TERMS = tuple(
    "camgirl camgirls cialis hentai keygen milf porn porno sexcam viagra warez xxx".split()
)
# Gambling, adult, pharmacy and advertising spam terms, plus related clickbait words, grouped by weight.
SOFT_TERMS = {
    term: weight
    for weight, terms in {
        3: "adult bets betting blackjack casino erotic escort gambling jackpot nude payday pills roulette sex spam",
        2: "ads bet bonus crack dating loans lottery naked pharmacy poker replica sexy slots spins torrent webcam",
        1: "buy cash cheap click discount farm free girls hot instant live money prize promo track win",
    }.items()
    for term in terms.split()
}


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        require_one_of(self.verdict, (ALLOW, BLOCK), "verdict")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Soft terms block a URL if at least ``soft_count`` distinct ones occur and their weights reach ``soft_weight``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_count: int = 2
    soft_weight: float = 4


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, applied ``rule`` (if any), ``verdict`` and matched terms.

    The longest matching rule takes precedence. Ties go to the longer host, and then to ``block``.
    """
    terms = [*vocabulary.strict, *vocabulary.soft]
    if sum(
        map(len, [*terms, *(rule.name for rule in rules)])
    ) > MAX_POLICY_CHARS or not all(terms):
        raise InvalidArgumentError(
            f"terms cannot be empty, nor with the rules exceed {MAX_POLICY_CHARS} characters"
        )
    policy = pages_df.sparkSession.sparkContext.broadcast(_UrlPolicy(rules, vocabulary))
    parsed_df = pages_df.select("page_id", text_or_empty("url")).withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    classification = batch_column(
        pages_df.sparkSession,
        partial(_classify_urls, policy),
        "struct<rule: string, verdict: string, strict_hits: int, soft_hits: int, soft_weight: double, "
        "terms: array<string>>",
        "url",
        "host",
        "path",
    )
    return parsed_df.withColumn("judgement", classification).select(
        "page_id", "host", "path", "judgement.*"
    )


class _UrlPolicy:
    def __init__(self, rules: Sequence[UrlRule], vocabulary: UrlVocabulary):
        self._vocabulary = vocabulary
        self._strict = {term.casefold() for term in vocabulary.strict}
        self._soft = {
            term.casefold(): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._soft.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()
        self._rules_by_host = defaultdict(list)
        for rule in rules:
            self._rules_by_host[rule.host].append(rule)
        self._most_labels = max((rule.host.count(".") + 1 for rule in rules), default=0)

    def judge(self, url: str, host: str, path: str) -> dict:
        hits = Counter(self._bounded_hits(unquote(url).casefold()))
        strict_terms = hits.keys() & self._strict
        soft_terms = hits.keys() - self._strict
        weight = float(sum(map(self._soft.get, sorted(soft_terms))))
        blocked_by_terms = strict_terms or (
            len(soft_terms) >= self._vocabulary.soft_count
            and weight >= self._vocabulary.soft_weight
        )
        rule = self._longest_rule(host, path)
        return {
            "rule": rule and rule.name,
            "verdict": rule.verdict if rule else BLOCK if blocked_by_terms else ALLOW,
            "strict_hits": sum(map(hits.get, strict_terms)),
            "soft_hits": sum(map(hits.get, soft_terms)),
            "soft_weight": weight,
            "terms": sorted(hits),
        }

    def _longest_rule(self, host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        host_rules = (
            rule for domain in domains for rule in self._rules_by_host.get(domain, ())
        )
        matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
        return max(
            matching_rules,
            key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
            default=None,
        )

    def _bounded_hits(self, text: str) -> Iterator[str]:
        """Yield the hits that reach a word boundary on both sides, either directly or through adjacent hits."""
        hits = self._automaton.iter(text) if len(self._automaton) else ()
        reachable_ends, left_bounded_hits = set(), []
        for last_index, term in hits:
            start = last_index + 1 - len(term)
            if start in reachable_ends or not text[max(start - 1, 0) : start].isalpha():
                reachable_ends.add(last_index + 1)
                left_bounded_hits.append((start, last_index + 1, term))
        reachable_starts = set()
        for start, end, term in reversed(left_bounded_hits):
            if end in reachable_starts or not text[end : end + 1].isalpha():
                reachable_starts.add(start)
                yield term


def _classify_urls(
    policy: Broadcast, urls: list[str], hosts: list[str], paths: list[str]
) -> Iterator[dict]:
    return map(policy.value.judge, urls, hosts, paths)
