"""Java regular expressions and word lists for PII detection."""

from dataclasses import dataclass

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amanda ana anna barbara camille carmen catherine chloé claire claudia elena elizabeth
        emily emma françoise hannah helen isabel jane jennifer jessica julia karen katharina laura linda lisa lucía
        margaret maria marie mary maría monika nathalie olivia patricia sabine sarah sophie susan ursula""".split(),
    (
        "latin",
        "male",
    ): """alejandro andreas andrew anthony antonio bob carlos charles christopher daniel david edward
        françois george hans henry jacques james javier john joseph josé juan jürgen kevin klaus luis matthew michael
        miguel nicolas pablo paul peter philippe pierre richard robert stefan steven thomas william wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел пётр сергей".split(),
    (
        "greek",
        "female",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ελένη ιωάννα μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}
# Suffixes that mark gender in family names and patronymics. Surrogates preserve the suffix and replace the stem.
GENDERED_SUFFIXES = (
    "ов ова ев ева ёв ёва ин ина ский ская ович овна евич евна ος ου ης η ας α".split()
)
# Particles that precede a family name. Surrogates preserve them.
NAME_PARTICLES = ["da", "de", "de la", "del", "di", "du", "van", "van der", "von"]
# Honorifics in English, German, French, Spanish, Russian and Greek.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora г-н г-жа κύριος κυρία".split()
GREETINGS = ["Dear", "Hello", "Hi", "Thanks", "name is"]
# Keywords that precede a date of birth in English, German, French, Spanish and Russian.
BIRTH_DATE_KEYWORDS = """born, born on, date of birth, birth date, birthday, dob, geboren, geboren am, geburtsdatum, né le,
    née le, date de naissance, nacido el, nacida el, fecha de nacimiento, родился, родилась, дата рождения""".split(
    ","
)
# Street types by language, plus the particles that precede a street name. Surrogates preserve all of them.
STREET_WORDS = {
    "en": "Street Avenue Road Boulevard Lane Drive St Ave Rd Blvd".split(),
    "de": "straße strasse weg platz allee gasse".split(),
    "fr": "rue avenue boulevard chemin impasse quai".split(),
    "es": "Calle calle Avenida avenida Paseo paseo".split(),
    "ru": "улица ул проспект переулок".split(),
    "particles": "de du des del la los las дом".split(),
}

WORD_START = r"(?<![\p{LC}\d])"
WORD_END = r"(?![\p{LC}\d])"

_CAPITALISED_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_STREET_PATTERNS = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_WORDS.items()
}
_STREET_NAME = rf"(?:{_STREET_PATTERNS['particles']} ){{0,2}}{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})?"
_ADDRESS = (
    rf"(?=\d)(?<!\d[.,:])\d{{1,5}}+(?: (?:{_CAPITALISED_WORD} ){{1,3}}{_STREET_PATTERNS['en']}|,? {_STREET_PATTERNS['fr']} {_STREET_NAME})"
    rf"|\p{{Lu}}\p{{Ll}}{{4,40}}+(?= \d)(?<={_STREET_PATTERNS['de']}) \d{{1,3}}"
    rf"|(?:{_STREET_PATTERNS['es']}|{_STREET_PATTERNS['ru']})\.? {_STREET_NAME},? (?:дом )?\d{{1,3}}"
)
_DAY, _YEAR = r"[0-3]?\d", r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
_SECRET_PREFIX = (
    r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)["']? {0,3}[=:] {0,3}"""
    r"""(?:["']|(?=[^\s"',;]{0,64}\d))(?=[^\s"',;]{0,8}\p{Alnum})"""
    r"|Bearer (?=[\w.-]{16})|AKIA(?=[A-Z\d]{16})|gh[opsu]_(?=\w{30})|sk-(?=[\w-]{20})|xox[abp]-"
)


@dataclass(frozen=True)
class EntityKind:
    """The regex definition of one kind of PII entity.

    ``lead`` matches a non-sensitive prefix that is preserved, and ``cue`` is a lookaround on the preceding text.
    """

    name: str
    pattern: str
    lead: str = ""
    cue: str = ""


# In priority order: if several kinds match at the same position, the first wins.
ENTITY_KINDS = (
    EntityKind(
        "secret", rf"""(?:{_SECRET_PREFIX})[^\s"',;]{{5,}}[^\s"',;.)]""", _SECRET_PREFIX
    ),
    EntityKind(
        "email",
        r"[\p{LC}\d][\p{LC}\d_.%+-]{0,127}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?[A-Z\d]{4}){0,4}(?: ?\d{1,3})?",
    ),
    EntityKind("mac", r"\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}(?!:\p{XDigit})"),
    EntityKind(
        "ipv6",
        rf"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?=\p{{XDigit}}{{4}}:)(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}}",
    ),
    EntityKind("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityKind(
        "card", r"(?=\d)(?<!\d\.)\d{4}(?:\d{10,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"
    ),
    EntityKind("ssn", r"\d{3}-\d\d-\d{4}"),
    EntityKind(
        "phone",
        r"(?=[\d+(])(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ .-]?\(?\d\)?){6,13}[ .-]?\d|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{4})",
        r"\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=[.-])",
    ),
    EntityKind("address", _ADDRESS),
    EntityKind(
        "birth_date",
        rf"{_YEAR}-{_DAY}-{_DAY}|{_DAY}[./-]{_DAY}[./-]{_YEAR}",
        cue=rf"(?=\d++[./-]\d)(?<={WORD_START}(?iu:{'|'.join(map(str.strip, BIRTH_DATE_KEYWORDS))}):? )",
    ),
)

_GIVEN_NAME = (
    "(?=\\p{Lu})(?:"
    + "|".join(name.capitalize() for names in GIVEN_NAMES.values() for name in names)
    + ")"
)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_NEXT_NAME = rf" (?:\p{{Lu}}\. |(?:{'|'.join(NAME_PARTICLES)}) )?(?=\p{{Lu}})(?!{_TITLE}){_CAPITALISED_WORD}"

# Matches a name after a title, or a known given name after a greeting or before a family name. Group 1 captures the name.
PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}гκn])(?:(?:{_TITLE}){{1,3}}+|(?:{'|'.join(GREETINGS)}),? (?={_GIVEN_NAME}{WORD_END})"
    rf"|(?=\p{{L}}++{_NEXT_NAME})(?={_GIVEN_NAME} ))"
    rf"({_CAPITALISED_WORD}(?: {_GIVEN_NAME}{WORD_END})?(?:{_NEXT_NAME}){{0,2}})"
)
_ANY_KIND = "|".join(f"{kind.cue}(?:{kind.pattern})" for kind in ENTITY_KINDS)
# Most words are lowercase and precede no assignment or name. One negative lookahead skips them without trying every kind.
STRUCTURED_PII_PATTERN = rf"(?!\s|\p{{Ll}}++[,.]?\s[^\s=:\p{{Lu}}])(?:{_ANY_KIND})"
# The non-identifying parts of an address. German street types are matched as suffixes of compound words.
STREET_WORD_PATTERN = rf"(?:{WORD_START}(?:{'|'.join(_STREET_PATTERNS.values())})|{_STREET_PATTERNS['de']}){WORD_END}"


def with_word_boundaries(pattern: str) -> str:
    """Wrap the pattern so that a match cannot start or end inside a word or number."""
    return f"{WORD_START}(?:{pattern}){WORD_END}"
