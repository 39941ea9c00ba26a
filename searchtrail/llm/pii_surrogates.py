"""Column expressions that generate PII surrogates with the same entity type, script, gender and format as the original."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from searchtrail.llm.pii_patterns import GIVEN_NAMES, STREET_WORD_PATTERN

# (vowels, consonants) used to generate surrogates, keyed by Unicode script.
LETTERS_BY_SCRIPT = {
    "Cyrillic": ("аеиоу", "бвгдзклмнпрстфх"),
    "Greek": ("αεηιου", "βγδζθκλμνπρτφχ"),
    "Latin": ("aeiou", "bcdfghjklmnprstvwz"),
}
# Fake birth dates fall in the BIRTH_YEARS years before BORN_BEFORE. The range doubles when it is nearly exhausted.
BIRTH_YEARS, BORN_BEFORE = 80, 2010


def generate_surrogate(
    entity_type: Column, value: Column, seed: Column, growth: int
) -> Column:
    """Generate a surrogate for an entity's canonical ``value``, deterministic for a given ``seed``.

    ``growth`` is the number of extra characters, syllables or names to add when a format's value space is nearly exhausted.
    """
    padded = concat(lit("0" * growth), value)
    tld_pattern = r"\.[^.]+$"
    email = concat(
        _randomise_chars(regexp_replace(padded, tld_pattern, ""), seed),
        regexp_extract(value, tld_pattern, 0),
    )
    card_payload = concat(
        value.substr(1, 1),
        _randomise_chars(padded.substr(lit(3), length(padded)), seed),
    )
    account = _randomise_chars(
        concat(value.substr(lit(5), length(value)), lit("0" * growth)), seed
    )
    return (
        when(entity_type == "given_name", _fake_given_name(value, seed, growth))
        .when(entity_type == "family_name", _fake_family_name(value, seed, growth))
        .when(entity_type == "email", email)
        .when(entity_type == "ipv4", _fake_ipv4(value, seed, keep_widths=not growth))
        .when(entity_type == "address", _fake_address(value, seed, growth))
        .when(entity_type == "birth_date", _fake_birth_date(value, seed, growth))
        .when(entity_type == "phone", _fake_phone(value, seed, growth))
        .when(entity_type == "ssn", _fake_ssn(seed, growth))
        .when(entity_type == "card", _with_luhn_digit(card_payload))
        .when(entity_type == "iban", _build_iban(value.substr(1, 2), account))
        .otherwise(_randomise_chars(padded, seed))
    )


def apply_original_format(surrogate: Column, original: Column) -> Column:
    """Format the letters and digits of ``surrogate`` with the separators and casing of ``original``."""
    separator_pattern = r"[^\p{LC}\d]"
    surrogate_chars = regexp_replace(surrogate, separator_pattern, "")

    def count_alnum(text: Column) -> Column:
        return length(regexp_replace(text, separator_pattern, ""))

    def format_char(char: Column, index: Column) -> Column:
        replacement = surrogate_chars.substr(
            count_alnum(left(original, index + 1)), lit(1)
        )
        cased = when(char == lower(char), replacement).otherwise(upper(replacement))
        return when(char.rlike(separator_pattern), char).otherwise(cased)

    formatted = array_join(transform(split(original, ""), format_char), "")
    return concat(
        formatted,
        surrogate_chars.substr(count_alnum(original) + 1, length(surrogate_chars)),
    )


def _seeded_int(seed: Column, index: Column | int, max_value: Column | int) -> Column:
    """Hash ``seed`` and ``index`` to an integer from 1 to ``max_value``, inclusive."""
    return (pmod(xxhash64(seed, lit(index)), lit(max_value)) + 1).cast("int")


def _pick_char(alphabet: Column, seed: Column, index: Column) -> Column:
    return alphabet.substr(_seeded_int(seed, index, length(alphabet)), lit(1))


def _script_letters(text: Column, is_vowel: Column) -> Column:
    """Return the vowels or consonants of the script of ``text``, falling back to Latin for unsupported scripts."""
    by_script = {
        script: when(is_vowel, vowels).otherwise(consonants)
        for script, (vowels, consonants) in LETTERS_BY_SCRIPT.items()
    }
    matches = (
        when(text.rlike(rf"^\p{{Is{script}}}"), letters)
        for script, letters in by_script.items()
    )
    return coalesce(*matches, by_script["Latin"])


def _randomise_chars(
    value: Column, seed: Column, preserve_pattern: str | None = None
) -> Column:
    """Replace each digit, vowel and consonant with a random one of the same class, skipping ``preserve_pattern`` matches.

    Hexadecimal values stay hexadecimal.
    """
    tokens = (
        regexp_extract_all(value, lit(f"{preserve_pattern}|."), 0)
        if preserve_pattern
        else split(value, "")
    )
    all_vowels = lit("".join(vowels for vowels, _ in LETTERS_BY_SCRIPT.values()))

    def replace_token(token: Column, index: Column, is_hex: bool) -> Column:
        letters = (
            lit("abcdef")
            if is_hex
            else _script_letters(token, all_vowels.contains(lower(token)))
        )
        letter = _pick_char(letters, seed, index)
        return (
            when(length(token) > 1, token)
            .when(token.rlike(r"\d"), _pick_char(lit(string.digits), seed, index))
            .when(token.rlike(r"\p{Lu}"), upper(letter))
            .when(token.rlike(r"\p{L}"), letter)
            .otherwise(token)
        )

    def replace_all(is_hex: bool) -> Column:
        return transform(
            tokens, lambda token, index: replace_token(token, index, is_hex)
        )

    return array_join(
        when(value.rlike(r"^[\p{XDigit}:-]+$"), replace_all(True)).otherwise(
            replace_all(False)
        ),
        "",
    )


def _fake_given_name(value: Column, seed: Column, growth: int) -> Column:
    """Pick a name of the same script and gender, using hyphenated names once single names are exhausted."""
    pools = (split(lit(" ".join(names)), " ") for names in GIVEN_NAMES.values())
    pool = coalesce(*(when(array_contains(names, value), names) for names in pools))
    return concat_ws(
        "-",
        *(
            element_at(pool, _seeded_int(seed, index, size(pool)))
            for index in range(growth + 1)
        ),
    )


def _fake_family_name(value: Column, seed: Column, growth: int) -> Column:
    """Generate a pronounceable stem of the same script and similar length, ending in a consonant."""
    last_index = (greatest(floor(length(value) / 2), lit(2)) + growth) * 2
    letters = transform(
        sequence(lit(0), last_index),
        lambda i: _pick_char(_script_letters(value, i % 2 == 1), seed, i),
    )
    return array_join(letters, "")


def _fake_address(value: Column, seed: Column, growth: int) -> Column:
    """Randomise the street name and house number, preserving the street type."""
    padded = regexp_replace(value, r"\d+", "1" * growth + "$0")
    return regexp_replace(
        _randomise_chars(padded, seed, STREET_WORD_PATTERN), r"(?<!\d)0", "1"
    )


def _fake_birth_date(value: Column, seed: Column, growth: int) -> Column:
    """Generate a date in the same format. Fields that are valid months stay valid months, so field order is irrelevant."""

    def replace_field(field: Column, index: Column) -> Column:
        replacement = (
            when(
                length(field) == 4,
                BORN_BEFORE
                - _seeded_int(seed, index, min(BIRTH_YEARS << growth, BORN_BEFORE - 1)),
            )
            .when(length(field) == 1, _seeded_int(seed, index, 9))
            .when(field <= "12", _seeded_int(seed, index, 12))
            .otherwise(12 + _seeded_int(seed, index, 16))
        )
        return when(
            field.rlike(r"\d"), lpad(replacement.cast("string"), length(field), "0")
        ).otherwise(field)

    return array_join(
        transform(regexp_extract_all(value, lit(r"\d+|."), 0), replace_field), ""
    )


def _fake_ipv4(value: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        if not keep_widths:
            return _seeded_int(seed, index, 254)
        offset, range_size = (
            element_at(lit(by_width), length(octet))
            for by_width in ([0, 9, 99], [9, 90, 155])
        )
        return offset + _seeded_int(seed, index, range_size)

    return array_join(
        transform(split(value, r"\."), replace_octet).cast("array<string>"), "."
    )


def _fake_phone(value: Column, seed: Column, growth: int) -> Column:
    """Generate a diallable number: the trunk prefix 0 is preserved, and no area code or exchange starts with 0 or 1."""
    trunk_prefix = regexp_extract(value, "^0", 0)

    def generate_digit(position: Column) -> Column:
        return when(position.isin(1, 4), _seeded_int(seed, position, 8) + 1).otherwise(
            _seeded_int(seed, position, 10) - 1
        )

    digits = transform(
        sequence(lit(1), length(value) - length(trunk_prefix) + growth), generate_digit
    )
    return concat_ws("", trunk_prefix, digits.cast("array<string>"))


def _fake_ssn(seed: Column, growth: int) -> Column:
    """Generate a valid SSN: no field is zero, and the area number is below 900 and not 666."""
    area = _seeded_int(seed, 0, 898)
    fields = [
        area + (area >= 666).cast("int"),
        _seeded_int(seed, 1, 99),
        _seeded_int(seed, 2, 9_999),
    ]
    extra_digits = (_seeded_int(seed, 3 + index, 10) - 1 for index in range(growth))
    return format_string("%03d%02d%04d" + "%d" * growth, *fields, *extra_digits)


def _with_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(payload), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _build_iban(country_code: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country_code, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), account)
