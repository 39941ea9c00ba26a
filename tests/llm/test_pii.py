"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import ipaddress
import re
from datetime import date, datetime

import pytest
import regex

from searchtrail.llm import queries
from searchtrail.llm.pii import assign_surrogates, replace_pii
from searchtrail.llm.pii_patterns import GIVEN_NAMES
from tests.llm.corpus import generate_text, read_records, table, create_texts_df
from tests.support import tuples

# Map each input text to the regex it must match after PII replacement.
LONG_NAME_PATTERNS = {
    "Анна Олеговна Примерова": r"\p{Cyrillic}+ \p{Cyrillic}+овна \p{Cyrillic}+ова",
    "Juan Fulano Mengano": r"\w+ \w+ \w+",
    "Hans von Muster, von hier": r"\w+ von \w+, von hier",
    "Marie de la Fable": r"\w+ de la \w+",
}
REPLACEMENT_PATTERNS = {
    **LONG_NAME_PATTERNS,
    "Jane Roe Dr. Okafor": r"\w+ \w+ Dr\. (?!Okafor)\w+",
    "mail Jo.Doe7@post.example.org.": r"mail [A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org\.",
    "почта@пример.рф": r"\p{Cyrillic}{5}@\p{Cyrillic}{6}\.рф",
    "+1 (202) 555-0143 10.20.130.4": r"\+1 \(\d{3}\) \d{3}-\d{4} \d\d\.\d\d\.\d{3}\.\d",
    "202.555.0143": r"\d{3}\.\d{3}\.\d{4}",
    "+49 30 1234567, 01 23 45 67 89": r"\+49 \d\d \d{7}, \d\d( \d\d){4}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "4111111111111111": r"4\d{15}",
    "ssn 000-12-3456": r"ssn \d{3}-\d\d-\d{4}",
    "DE00 1234 5678 9012 3456 78": r"DE\d\d( \d{4}){4} \d\d",
    "192.0.2.200": r"\d{3}\.\d\.\d\.\d{3}",
    "2001:db8::ff00:42 00:1A:2B:3C:4D:5E": r"\d{4}:[a-f]{2}\d::[a-f]{2}\d\d:\d\d \d\d(:\d[A-F]){5}",
    'api_key = "0123abcd0123abcd"': r'api_key = "(\d{4}[a-f]{4}){2}"',
    "Mary Brown met Dr. Okafor. BROWN left; Mary stayed.": r"(\w+) (\w+) met Dr\. \w+\. (?i:\2) left; \1 stayed\.",
    "Mr. Brown and John F. Miller": r"Mr\. \w+ and \w+ F\. \w+",
    "Иван Петров и Ольга Петрова": r"\p{Cyrillic}+ (\p{Cyrillic}+)ов и \p{Cyrillic}+ \1ова",
    "at 221 Elm Tree Road, by 221 Elm Tree Road": r"at ([1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{3} Road), by \1",
    "Musterstraße 12": r"[A-Z][a-z]{5}straße [1-9]\d",
    "au 8, rue de la Fable": r"au [1-9], rue de la [A-Z][a-z]{4}",
    "en la calle Falsa 123": r"en la calle [A-Z][a-z]{4} [1-9]\d\d",
    "ул. Примерная, дом 7": r"ул\. \p{Cyrillic}{9}, дом [1-9]",
    "was born on 1984-02-29": r"was born on \d{4}-\d\d-\d\d",
    "Geboren am 31.12.1970": r"Geboren am \d\d\.\d\d\.\d{4}",
    "DOB: 7/30/2001": r"DOB: \d/\d\d/\d{4}",
}
PII_FREE_TEXTS = [
    None,
    "",
    "Apache License, Version 2.0.",
    "1.2.3.4.5 on 2024-01-02 at 10:11:12",
    "the secret: patience",
    "Ana",
]
PII_FREE_TEXTS += [
    "a stubborn 2024-01-02",
    "Wall Street in 1929",
    "12 Angry Men",
    "4 Short Stories",
    "der Umweg 2020",
]


def replaced(spark, texts, key="one"):
    return dict(
        zip(
            texts,
            (
                text
                for _, text in tuples(replace_pii(create_texts_df(spark, texts), key))
            ),
        )
    )


@pytest.fixture(scope="module")
def after(spark):
    return replaced(spark, [*REPLACEMENT_PATTERNS, *PII_FREE_TEXTS])


@pytest.mark.parametrize("text", REPLACEMENT_PATTERNS)
def test_surrogates_preserve_type_script_and_format(after, text):
    assert after[text] != text and regex.fullmatch(
        REPLACEMENT_PATTERNS[text], after[text]
    )


def test_texts_without_pii_are_unchanged(after):
    assert [after[text] for text in PII_FREE_TEXTS] == PII_FREE_TEXTS


def test_check_digits_and_ranges_are_valid(after):
    card_digits = list(map(int, after["4111111111111111"]))
    assert (
        sum(card_digits[1::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
    ) % 10 == 0
    iban = after["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(after["192.0.2.200"])
    assert datetime.strptime(after["was born on 1984-02-29"], "was born on %Y-%m-%d")
    assert datetime.strptime(after["Geboren am 31.12.1970"], "Geboren am %d.%m.%Y")
    assert datetime.strptime(after["DOB: 7/30/2001"], "DOB: %m/%d/%Y")


def test_phone_and_ssn_surrogates_follow_numbering_plans(spark):
    patterns = {
        ("phone", "202555"): r"([2-9]\d\d){2}\d{4}",
        ("phone", "012345"): r"0[1-9]\d{8}",
        ("ssn", "00012"): r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}",
    }
    entities = [
        (kind, f"{prefix}{number:04}")
        for kind, prefix in patterns
        for number in range(3_000)
    ]
    assignments = tuples(
        assign_surrogates(table(spark, entities, "kind string, value string"), "key")
    )
    assert len(assignments) == len(entities)
    assert all(
        re.fullmatch(patterns[kind, value[:-4]], surrogate)
        for kind, value, surrogate in assignments
    )


def test_entity_gets_same_surrogate_across_formats(after):
    assert after["4111 1111 1111 1111"].replace(" ", "") == after["4111111111111111"]
    assert re.findall(r"\d+", after["+1 (202) 555-0143 10.20.130.4"])[1:4] == after[
        "202.555.0143"
    ].split(".")


def test_name_surrogates_preserve_gender_and_coreference(after):
    mary, brown, *_ = after[
        "Mary Brown met Dr. Okafor. BROWN left; Mary stayed."
    ].split()
    _, same_brown, _, john, _, miller = after["Mr. Brown and John F. Miller"].split()
    ivan, _, _, olga, _ = after["Иван Петров и Ольга Петрова"].split()
    assert "Brown" != brown == same_brown != miller != "Miller"
    assert mary.lower() in set(GIVEN_NAMES["latin", "female"]) - {"mary"}
    assert john.lower() in set(GIVEN_NAMES["latin", "male"]) - {"john"}
    assert (
        ivan.lower() in GIVEN_NAMES["cyrillic", "male"]
        and olga.lower() in GIVEN_NAMES["cyrillic", "female"]
    )


@pytest.mark.parametrize("text", LONG_NAME_PATTERNS)
def test_long_names_are_fully_replaced(after, text):
    assert set(regex.findall(r"\p{Lu}\w+", text)).isdisjoint(
        regex.findall(r"\w+", after[text])
    )


def test_surrogates_are_deterministic_per_key(spark, after):
    entity_df = table(spark, [("ipv4", "192.0.2.200")], "kind string, value string")
    surrogate_one, surrogate_two = (
        assign_surrogates(entity_df, key).first().surrogate for key in ("one", "two")
    )
    assert after["192.0.2.200"] == surrogate_one != surrogate_two


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    entities = [("phone", f"{number:02}") for number in range(70)]
    entities += [("given_name", name) for name in GIVEN_NAMES["greek", "male"]]
    birth_dates = [
        date(year, month, day)
        for year in range(1930, 2010)
        for month in range(1, 13)
        for day in range(1, 13)
    ]
    entities += [("birth_date", day.isoformat()) for day in birth_dates]
    assignments = tuples(
        assign_surrogates(table(spark, entities, "kind string, value string"), "key")
    )
    assert [row[:2] for row in assignments] == sorted(entities)
    assert len(
        {surrogate for *_, surrogate in assignments} | {value for _, value in entities}
    ) == 2 * len(entities)


def test_handles_duplicates_null_ids_long_texts_and_column_collisions(spark):
    filler = generate_text(100_000, 1)
    email = "someone@example.com"
    rows = [
        (1, email),
        (1, email),
        (1, "clean"),
        (None, email),
        (2, f"{filler} {email}"),
        (3, f"{email} " * 5_000),
    ]
    docs_df = create_texts_df(
        spark, rows, clashing=["row", "row_no", "kind", "pattern", "n", "a.b"]
    )
    result_df = replace_pii(docs_df, "key", count_as="n")
    assert result_df.columns == docs_df.columns
    actual = tuples(result_df.select("doc_id", "text", "row", "n"))
    surrogate = actual[0][1]
    expected = [
        (doc_id, text.replace(email, surrogate), "row", text.count(email))
        for doc_id, text in rows
    ]
    assert surrogate != email and sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert replace_pii(create_texts_df(spark, []), "key").collect() == []


def test_replaces_pii_in_sample_documents_without_python_udfs(spark, medium_dir):
    pii_regex = re.compile(
        r"\S+@\S+\.com|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\d{16}|[0-9a-f]{40}",
        re.IGNORECASE,
    )
    result_df = queries.pseudonymised_documents(spark, medium_dir)
    text_by_id = dict(tuples(result_df.select("doc_id", "text")))
    for doc in read_records(medium_dir, "documents"):
        assert not any(
            value in text_by_id[doc["doc_id"]]
            for value in pii_regex.findall(doc["text"])
        )
        assert pii_regex.sub("#", doc["text"]) == pii_regex.sub(
            "#", text_by_id[doc["doc_id"]]
        )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
