"""Pseudonymize PII with keyed surrogates, using only built-in Spark functions.

Names, street, e-mail and network addresses, dates of birth, phone, card, account and social security numbers
and secrets are replaced with synthetic values of the same kind, script, gender and format.

* **Coreference.** An *entity* is a kind plus a value normalized for case and separators. It maps to one
  surrogate across the corpus. A person's given and family names are separate entities, and once a name is
  detected in a text, standalone mentions of either part are replaced too.
* **Uniqueness.** No two entities share a surrogate, and no surrogate equals a real value found in the corpus.
* **Determinism.** Surrogates are derived from a SHA-256 hash of the key and the entity. Rerunning with the
  same key gives the same surrogates, except where a different corpus causes different collisions.

Texts are never truncated. Rows without PII, including null and empty texts, pass through unchanged and are
not shuffled. Each input row produces one output row, and empty input produces an empty result.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    every,
    explode,
    initcap,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from searchtrail.errors import DataQualityError, InvalidArgumentError
from searchtrail.llm.pii_patterns import (
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    ENTITY_KINDS,
    PERSON_PATTERN,
    STRUCTURED_PII_PATTERN,
    WORD_END,
    WORD_START,
    with_word_boundaries,
)
from searchtrail.llm.pii_surrogates import generate_surrogate, apply_original_format
from searchtrail.operators.joins import skew_join
from searchtrail.storage.scratch import materialize, materialize_with_metrics

# Candidate surrogates generated per entity in each pass. Candidates get longer after every two failed passes.
CANDIDATES_PER_PASS = 4
MAX_PASSES = 24

_ENTITY_KEYS = ["kind", "value"]
_NAME_KINDS = ("given_name", "family_name")
# Kinds whose separators are only formatting and are stripped during normalization.
_NUMERIC_KINDS = ("phone", "card", "ssn", "iban", "mac")


def replace_pii(docs: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """Replace PII in the ``text`` column with surrogates, leaving all other columns unchanged.

    :param count_as: name of a column to add or overwrite with the number of replacements in each row.
    """
    if not key:
        raise InvalidArgumentError("surrogates need a key")
    rows = docs.select(struct("*").alias("row"))
    text = col("row.text")
    has_pii = coalesce(
        text.rlike(with_word_boundaries(f"{STRUCTURED_PII_PATTERN}|{PERSON_PATTERN}")),
        lit(False),
    )
    pii_rows = materialize(
        rows.filter(has_pii)
        .withColumn("pattern", _mention_pattern(text))
        .select(
            monotonically_increasing_id().alias("row_no"),
            col("row").withField("text", lit("")).alias("row"),
            split(text, col("pattern")).alias("between"),
            regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        ),
        "personal-texts",
    )
    mentions = materialize(
        _parse_mentions(
            pii_rows.select("row_no", posexplode("mentions").alias("place", "match"))
        ),
        "pii",
    )
    replacements = (
        skew_join(
            mentions,
            assign_surrogates(mentions.select(*_ENTITY_KEYS), key),
            _ENTITY_KEYS,
        )
        .groupBy("row_no")
        .agg(
            sort_array(collect_list(struct("place", _format_surrogate().alias("new"))))[
                "new"
            ].alias("new")
        )
    )
    surrogates = coalesce("new", array())
    new_text = array_join(
        zip_with(
            "between",
            surrogates,
            lambda segment, surrogate: concat_ws("", segment, surrogate),
        ),
        "",
    )
    rewritten = pii_rows.join(replacements, "row_no", "left").select(
        col("row").withField("text", new_text), size(surrogates)
    )
    result = rows.filter(~has_pii).withColumn("replaced", lit(0)).union(rewritten)
    row = (
        col("row").withField(f"`{count_as}`", col("replaced"))
        if count_as
        else col("row")
    )
    return result.select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)``.

    Candidates that collide with a real value or an assigned surrogate are rejected. If several entities generate
    the same candidate, the lowest ``(attempt, value)`` gets it. Unassigned entities retry in the next pass.
    """
    hashed_key = lit(hashlib.sha256(key.encode()).hexdigest())
    pending = materialize(entities.distinct(), "entities")
    reserved = pending.select("kind", col("value").alias("surrogate"))
    assigned = []
    for pass_idx in range(MAX_PASSES):
        attempts = explode(
            sequence(
                lit(pass_idx * CANDIDATES_PER_PASS),
                lit((pass_idx + 1) * CANDIDATES_PER_PASS - 1),
            )
        )
        seed = sha2(
            concat_ws("|", hashed_key, "attempt", *_ENTITY_KEYS, hashed_key), 256
        )
        seeded = pending.withColumn("attempt", attempts).withColumn("seed", seed)
        candidate = generate_surrogate(
            col("kind"), col("value"), col("seed"), growth=pass_idx // 2
        )
        accepted = (
            seeded.select(
                "kind",
                candidate.alias("surrogate"),
                struct("attempt", "value").alias("claim"),
            )
            .unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("claim").alias("claim"),
                every(isnotnull("claim")).alias("is_free"),
            )
            .filter("is_free")
            .select("kind", "claim.*", "surrogate")
        )
        pass_result, metrics = materialize_with_metrics(
            accepted.unionByName(pending, allowMissingColumns=True)
            .groupBy(*_ENTITY_KEYS)
            .agg(min_by("surrogate", "attempt").alias("surrogate")),
            "surrogates",
            waiting=count_if(isnull("surrogate")),
        )
        assigned.append(pass_result.filter(isnotnull("surrogate")))
        if not metrics["waiting"]:
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))
        pending = pass_result.filter(isnull("surrogate")).select(*_ENTITY_KEYS)
    raise DataQualityError(
        f"{metrics['waiting']} entities found no free surrogate of their format"
    )


def _mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches structured PII and each word of the person names detected in the text."""
    person_names = array_join(
        regexp_extract_all(text, lit(with_word_boundaries(PERSON_PATTERN)), 1), " "
    )
    words = array_distinct(
        regexp_extract_all(person_names, lit(r"\p{Lu}[\p{L}'-]+"), 0)
    )
    # Sort descending so that a hyphenated name is tried before its first part.
    case_variants = transform(
        sort_array(words, asc=False), lambda word: concat_ws("|", word, upper(word))
    )
    return concat(
        lit(f"{WORD_START}(?:"),
        concat_ws("|", lit(STRUCTURED_PII_PATTERN), case_variants),
        lit(f"){WORD_END}"),
    )


def _parse_mentions(mentions: DataFrame) -> DataFrame:
    """Split each ``match`` into the entity text (``written``) and a preserved prefix (``lead``) and suffix (``ending``)."""
    match = col("match")
    kind = col("kind")
    original = col("written")
    kind_cases = [
        when(match.rlike(rf"^(?:{k.pattern})\z"), k.name) for k in ENTITY_KINDS
    ]
    is_given_name = lower(match).rlike(
        f"^(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)})$"
    )
    prefix_cases = [
        when(kind == k.name, regexp_extract(match, f"^(?:{k.lead})", 0))
        for k in ENTITY_KINDS
        if k.lead
    ]
    suffix = when(
        kind == "family_name",
        regexp_extract(match, f"(?iu)(?<=..)(?:{'|'.join(GENDERED_SUFFIXES)})$", 0),
    )
    entity_text = match.substr(
        length("lead") + 1, length(match) - length("lead") - length("ending")
    )
    normalized = (
        when(kind.isin("secret", "address"), original)
        .when(
            kind.isin(*_NUMERIC_KINDS),
            lower(regexp_replace(original, r"\P{Alnum}", "")),
        )
        .otherwise(lower(original))
    )
    return (
        mentions.withColumn(
            "kind",
            coalesce(
                *kind_cases, when(is_given_name, "given_name"), lit("family_name")
            ),
        )
        .withColumns(
            {
                "lead": coalesce(*prefix_cases, lit("")),
                "ending": coalesce(suffix, lit("")),
            }
        )
        .withColumn("written", entity_text)
        .withColumn("value", normalized)
        .drop("match")
    )


def _format_surrogate() -> Column:
    """Format the surrogate to match the original mention's case and separators."""
    kind = col("kind")
    original = col("written")
    surrogate = col("surrogate")
    capitalised = translate(initcap(translate(surrogate, "-", " ")), " ", "-")
    fits_format = kind.isin(*_NUMERIC_KINDS) | (
        kind.isin("email", "ipv6") & (length(surrogate) == length(original))
    )
    formatted = (
        when(
            kind.isin(*_NAME_KINDS),
            when(original == upper(original), upper(surrogate)).otherwise(capitalised),
        )
        .when(fits_format, apply_original_format(surrogate, original))
        .otherwise(surrogate)
    )
    return concat("lead", formatted, "ending")
