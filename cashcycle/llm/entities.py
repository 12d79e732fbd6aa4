"""Detect personally identifiable information (PII) and secrets in text with regular expressions.

A person is matched as a title or known given name followed by capitalised words, or as several
capitalised words next to a context cue such as "said" or "met". Once a person is detected, every
other occurrence of their names in that text counts as a mention. No pattern truncates long matches.
Card numbers must also pass the Luhn check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    translate,
    upper,
    when,
)

from cashcycle.llm.names import GENDERED_TITLES, GIVEN_NAMES, TITLES

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
# Vendor prefixes of access keys, which are preserved in surrogate values.
SECRET_PREFIX = "AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-"
# Labels that mark the following hex string as a public hash rather than a secret.
_CHECKSUM = r"(?i:commit|revision|checksum|digest|md5|sha-?\d{0,3})[ :=/]{1,3}"
# Entity type for a match that looks like a card number but fails the Luhn check, so is not PII.
PLAIN_NUMBER = "plain_number"
# When two patterns match at the same position, the one listed first takes precedence.
PATTERNS = {
    # Match only at the start of a token to keep the search linear.
    "email": (
        r"(?<![\p{L}\d_][._%+-]{0,2})[\p{L}\d_][\p{L}\d._%+-]*+"
        r"@[\p{L}\d-][\p{L}\d.-]*(?<!\.)\.\p{L}{2,}+"
    ),
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"{_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|[23][0-9A-Fa-f]{{3}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
    ),
    "ssn": r"\d{3}-\d\d-\d{4}",
    # Restrict the leading digits to exclude years, timestamps and 13-digit ISBNs.
    "card": (
        r"(?=[3-9]|2[2-7])"
        r"(?:(?<!\d\.)(?:\d{14,19}|4\d{12})|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d"
    ),
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "secret": (
        rf"(?=[0-9A-Fa-f]{{32}})(?<!{_CHECKSUM})(?=\d*+[A-Fa-f])(?=[A-Fa-f]*+\d)[0-9A-Fa-f]++"
        rf"|(?:{SECRET_PREFIX})(?=[A-Za-z_-]*+\d|[A-Z]{{16}}\b)[\w-]{{16,}}+"
        r"|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]*+"
    ),
}

_CREDENTIAL = (
    "(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:secret|api|access|private)[_-]?key)"
    r"""["']?[ \t]*+"""
)
# Assigned values that are not secrets: calls, attributes, constants and small numbers.
_CODE_EXPRESSION = (
    r"[A-Za-z_][\w.]*+[(\[]"
    r"|(?:[A-Za-z_]++(?:\.[A-Za-z_]++)++|(?i:none|null|true|false)|\d{1,3}+)[.,;)]*+(?!\S)"
)
_SECRET_TAIL = r"""[^\s"'<>]*[A-Za-z\d]"""
# Maps each context prefix to the pattern of the secret that follows it. The prefix is preserved.
_SECRET_CONTEXT_PATTERNS = {
    rf"""{_CREDENTIAL}(?:=>?|:=?)[ \t]*+["']""": (
        rf"""(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|{_SECRET_TAIL}"""
    ),
    # After a colon and whitespace, require a digit in the value to avoid matching prose.
    rf"{_CREDENTIAL}(?:=[ \t]*+|:[ \t]++(?=[^\s\d]*+\d)|:)": rf"(?![=:]|{_CODE_EXPRESSION}){_SECRET_TAIL}",
    r"""(?i:authorization["']?[ \t]*+[:=][ \t]*+["']?(?:basic|bearer|token)[ \t]++)""": _SECRET_TAIL,
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----\s*+": (
        r"(?:[^-]++|-(?!----))++(?=-----END)|[A-Za-z\d+/=\r\n]++"
    ),
}
_STRUCTURED_ENTITY = "|".join(
    [
        "(?=(?i:[apst][aceoprwu])|--)"
        f"(?:{'|'.join(f'{context}(?:{value})' for context, value in _SECRET_CONTEXT_PATTERNS.items())})",
        rf"(?<![A-Za-z\d])(?:{'|'.join(PATTERNS.values())})(?![A-Za-z\d])",
    ]
)

_NAME = r"\p{Lu}\p{Ll}++(?:[-'’]?\p{Lu}\p{Ll}++)*+"
_GIVEN_NAME = "|".join(name.capitalize() for name in GIVEN_NAMES)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
# Capitalised words to exclude from person names.
_NAME_STOPWORDS = "|".join(
    """An The This That These Then When After Before But And Our My Yesterday Today Dear Thanks
    Hello New North South East West United Bank Company Council Court Group House Inc Ltd Ministry
    News Office Press Sir Street Times University""".split()
)
_NAME_PART = rf"(?!{_TITLE}|(?:{_NAME_STOPWORDS})\b)(?:\p{{Lu}}\. )*+{_NAME}"
_FULL_NAME = rf"{_NAME_PART}(?: {_NAME_PART})++(?! \p{{Lu}}\p{{Ll}})"
# Context cues that precede or follow person names but rarely other proper nouns.
_PERSON_PREFIX_CUES = (
    "(?i:met|told|asked|thanked|thanks|dear|hello|married|name is|written by|signed by)"
)
_PERSON_VERBS = "met|said|says|wrote|writes|told|asked|replied|thanked|explained|married|died|was born"
_PERSON = (
    r"(?=\p{Lu})(?<!\p{L})(?=[\p{L}'’-]++\.? \p{Lu})"
    rf"(?:(?:(?:{_TITLE})++|(?:{_GIVEN_NAME}) )(?:\p{{Lu}}\. )*+{_NAME}(?: {_NAME_PART})*+"
    rf"|(?<=\b{_PERSON_PREFIX_CUES} ){_FULL_NAME}|{_FULL_NAME}(?= (?:{_PERSON_VERBS})\b))"
    rf"(?:(?:, {_FULL_NAME})*+,? and {_FULL_NAME})?(?!\p{{L}})"
)


def extract_persons(text: Column) -> Column:
    """Return the distinct person matches, including titles, as a comma-separated string."""
    return array_join(array_distinct(regexp_extract_all(text, lit(_PERSON), 0)), ",")


def extract_person_names(persons: Column) -> Column:
    """Return the distinct given names and surnames in the output of :func:`extract_persons`."""
    return array_except(regexp_extract_all(persons, lit(_NAME), 0), lit(TITLES))


def extract_titled_names(persons: Column) -> Column:
    """Map each gender to the names found between a title of that gender and a surname."""
    entries = []
    for gender, titles in GENDERED_TITLES.items():
        pattern = rf"(?:{'|'.join(titles)})\.? (?:{_TITLE})*+({_NAME}) "
        entries += [
            lit(gender),
            array_distinct(regexp_extract_all(persons, lit(pattern))),
        ]
    return create_map(*entries)


def infer_gender(mention: Column, titled_names: Column) -> Column:
    """Infer a mention's gender from :func:`extract_titled_names`; 0 if unknown or ambiguous."""
    matches = [
        array_contains(titled_names[gender], mention) for gender in GENDERED_TITLES
    ]
    return sum(
        gender * match.cast("int") for gender, match in zip(GENDERED_TITLES, matches)
    )


def build_mention_pattern(names: Column) -> Column:
    """Build a regex for structured entities and the names from :func:`extract_person_names`."""
    # Sort in descending order so a compound name is tried before its prefix.
    name_variants = array_join(
        sort_array(concat(names, transform(names, upper)), False), "|"
    )
    pattern = concat(
        lit(rf"{_STRUCTURED_ENTITY}|(?<!\p{{L}})(?:"), name_variants, lit(r")(?!\p{L})")
    )
    return when(size(names) > 0, pattern).otherwise(lit(_STRUCTURED_ENTITY))


def extract_secret_context(match: Column) -> Column:
    """Extract the context prefix of a secret, such as ``password=``. Empty for most matches."""
    context_pattern = "|".join(_SECRET_CONTEXT_PATTERNS)
    return regexp_extract(match, f"^(?:{context_pattern})", 0)


def classify_mention(mention: Column, context: Column) -> Column:
    """Return the entity type of a mention.

    The type is a ``PATTERNS`` key, ``given_name`` (if in ``GIVEN_NAMES``), ``other_name`` or
    ``PLAIN_NUMBER``.
    """
    contextual_secret = when(context != "", "secret")
    card = coalesce(
        when(_is_luhn_valid(mention), "card"), contextual_secret, lit(PLAIN_NUMBER)
    )
    matches = [
        when(
            mention.rlike(f"^(?:{pattern})$"),
            card if entity_type == "card" else entity_type,
        )
        for entity_type, pattern in PATTERNS.items()
    ]
    given_name = when(lower(mention).isin(GIVEN_NAMES), "given_name")
    other_name = when(mention.rlike(r"^\p{Lu}[\p{L}'’-]+$"), "other_name")
    return coalesce(*matches, contextual_secret, given_name, other_name, lit("secret"))


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).try_cast("int")

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return pmod(-total, lit(10)).cast("string")


def _is_luhn_valid(number: Column) -> Column:
    return number.endswith(luhn_check_digit(regexp_replace(number, r"\D|\d$", "")))


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return a mention's canonical form: lowercase, with formatted numbers stripped of punctuation.

    Ten-digit phone numbers without a country code are prefixed with ``1``.
    """
    stripped = regexp_replace(lower(mention), r"[^a-z\d]", "")
    missing_country_code = (
        (entity_type == "phone") & ~mention.startswith("+") & (length(stripped) == 10)
    )
    return (
        when(missing_country_code, concat(lit("1"), stripped))
        .when(is_formatted_number(entity_type), stripped)
        .otherwise(lower(mention))
    )


def is_formatted_number(entity_type: Column) -> Column:
    return entity_type.isin("phone", "card", "ssn", "iban")
