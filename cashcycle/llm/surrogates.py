"""Generate keyed, type-preserving surrogates and format them to match the original mentions."""

import hmac
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    initcap,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cashcycle.llm.entities import SECRET_PREFIX, is_formatted_number, luhn_check_digit
from cashcycle.llm.names import GIVEN_NAME_POOLS, SCRIPTS, Script

_DIGITS = [string.digits]
_HEX = [string.digits, "abcdef"]
_ALPHANUMERIC = [*_HEX, string.ascii_lowercase]
_PRONOUNCEABLE = [
    string.digits,
    *[chars for s in SCRIPTS for chars in (s.vowels, s.consonants)],
]
# Lengthen names, emails and secrets after this many collisions so their values cannot run out.
_ATTEMPTS_PER_LENGTH = 3


def derive_seed(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """Derive the secret seed for one attempt. Hashing twice stops one seed revealing another."""
    inner, outer = (
        hmac.digest(key.encode(), label, "sha256").hex() for label in (b"in", b"out")
    )
    inner_hash = sha2(concat_ws(":", lit(inner), kind, attempt, value), 256)
    return sha2(concat(lit(outer), inner_hash), 256)


def draw(
    key: str, kind: Column, value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate in the same normalised form as ``value``: lowercase and unformatted.

    Phone numbers and IBANs keep their country code, cards their first digit and API keys their
    vendor prefix. Cards and IBANs get valid check digits. Emails use a subdomain of ``example.com``
    so they are undeliverable. Names keep their script and gender. An unknown name is treated as a
    given name if it has a ``gender``, and as a surname otherwise.
    """
    secret = concat(value, _extra_digits(attempt))
    synthetic_names = [
        _generate_synthetic_name(script, value, gender, seed, attempt)
        for script in SCRIPTS
    ]
    by_kind = {
        "email": _generate_email(value, seed, attempt),
        "ipv4": _generate_ipv4(seed),
        "ipv6": _randomize_after_prefix("^.", value, seed, _HEX),
        "ssn": _randomize_characters(value, seed, _DIGITS),
        "card": _append_luhn_digit(
            _randomize_after_prefix("^.", _drop_last_char(value), seed, _DIGITS)
        ),
        "phone": _randomize_after_prefix("^(?:[17]|..)", value, seed, _DIGITS),
        "iban": _build_iban(
            left(value, lit(2)),
            _randomize_characters(_substring_from(value, 5), seed, _ALPHANUMERIC),
        ),
        "secret": _randomize_after_prefix(
            f"(?i)^(?:{SECRET_PREFIX})", secret, seed, _ALPHANUMERIC
        ),
        "given_name": _surrogate_given_name(key, value),
        "other_name": _select_by_script(value, synthetic_names),
    }
    return coalesce(
        *[when(kind == name, surrogate) for name, surrogate in by_kind.items()]
    )


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's casing and, for formatted numbers, its separators to the surrogate."""
    is_upper = mention == upper(mention)
    return (
        when(
            is_formatted_number(kind), _apply_mention_format(mention, upper(surrogate))
        )
        .when(is_upper, upper(surrogate))
        .when(kind.endswith("name"), initcap(surrogate))
        .otherwise(_match_case(mention, surrogate))
    )


def _random_int(seed: Column, salt: Column | str, bound: Column | int) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(bound)).cast("int")


def _pick(options: Sequence[str], seed: Column, salt: Column | str) -> Column:
    return split(lit(" ".join(options)), " ")[_random_int(seed, salt, len(options))]


def _map_characters(text: Column, func) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _substring_from(text: Column, position: Column | int) -> Column:
    return substr(text, lit(position))


def _drop_last_char(text: Column) -> Column:
    return left(text, length(text) - 1)


def _select_by_script(text: Column, options: Sequence[Column]) -> Column:
    """Select the option for the text's script, defaulting to the first for unsupported scripts."""
    cases = [
        when(text.rlike(rf"\p{{Is{s.name}}}"), o)
        for s, o in zip(SCRIPTS[1:], options[1:])
    ]
    return coalesce(*cases, options[0])


def _randomize_characters(
    text: Column, seed: Column, alphabets: Sequence[str]
) -> Column:
    """Replace each letter or digit with a random one from the first alphabet that contains it."""

    def randomize(character: Column, index: Column) -> Column:
        matches = [
            when(lit(letters).contains(character), letters) for letters in alphabets
        ]
        consonants = _select_by_script(
            character, [lit(script.consonants) for script in SCRIPTS]
        )
        alphabet = coalesce(
            *matches, when(character.rlike(r"\p{L}"), consonants), character
        )
        return substr(alphabet, 1 + _random_int(seed, index, length(alphabet)), lit(1))

    return _map_characters(text, randomize)


def _randomize_after_prefix(
    prefix_pattern: str, value: Column, seed: Column, alphabets: Sequence[str]
) -> Column:
    suffix = _randomize_characters(
        regexp_replace(value, prefix_pattern, ""), seed, alphabets
    )
    return concat(regexp_extract(value, prefix_pattern, 0), suffix)


def _extra_digits(attempt: Column) -> Column:
    return repeat(lit("0"), (attempt / _ATTEMPTS_PER_LENGTH).cast("int"))


def _generate_email(value: Column, seed: Column, attempt: Column) -> Column:
    user = substring_index(value, "@", 1)
    host = regexp_extract(value, "@[^.]*", 0)
    randomized = _randomize_characters(
        concat(user, _extra_digits(attempt), host), seed, _PRONOUNCEABLE
    )
    return concat(randomized, lit(".example.com"))


def _generate_ipv4(seed: Column) -> Column:
    """Generate a unicast IPv4 address."""
    return concat_ws(
        ".",
        1 + _random_int(seed, "a", 223),
        *[_random_int(seed, salt, 256) for salt in "bcd"],
    )


def _append_luhn_digit(digits: Column) -> Column:
    return concat(digits, luhn_check_digit(digits))


def _build_iban(country: Column, account: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), mod97_step
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _surrogate_given_name(key: str, name: Column) -> Column:
    """Map a given name to its successor in a keyed ordering of its script and gender pool.

    The mapping is a permutation, so no two names share a surrogate.
    """
    names, successors = [], []
    for pool in GIVEN_NAME_POOLS:
        shuffled = sorted(
            pool, key=lambda x: hmac.digest(key.encode(), x.encode(), "sha256")
        )
        names, successors = names + shuffled, successors + shuffled[1:] + shuffled[:1]
    arrays = [split(lit(" ".join(values)), " ") for values in (names, successors)]
    return map_from_arrays(*arrays)[name]


def _generate_synthetic_name(
    script: Script, value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    def pick_letter(index: Column) -> Column:
        vowel, consonant = (
            _pick(pool, seed, index) for pool in (script.vowels, script.consonants)
        )
        return when(index % 2 == 0, vowel).otherwise(consonant)

    n_letters = 5 + 2 * (attempt / _ATTEMPTS_PER_LENGTH).cast("int")
    stem = array_join(transform(sequence(lit(1), n_letters), pick_letter), "")
    cases = [
        (gender == code, options) for code, options in script.given_endings.items()
    ]
    cases += [
        (value.rlike(pattern), options) for pattern, options in script.endings.items()
    ]
    endings = [
        when(cond, _pick(options.split(), seed, "ending")) for cond, options in cases
    ]
    return concat(stem, coalesce(*endings))


def _apply_mention_format(mention: Column, surrogate: Column) -> Column:
    """Replace the mention's letters and digits with the surrogate's, aligned from the right."""

    def substitute(character: Column, index: Column) -> Column:
        offset_from_end = regexp_count(_substring_from(mention, index + 1), lit(r"\w"))
        replacement = substr(surrogate, -offset_from_end, lit(1))
        return when(character.rlike(r"\w"), replacement).otherwise(character)

    return _map_characters(mention, substitute)


def _match_case(mention: Column, text: Column) -> Column:
    def copy_case(character: Column, original: Column) -> Column:
        return when(original.rlike(r"\p{Lu}"), upper(character)).otherwise(character)

    # Looking each character up by position would take quadratic time on a long secret.
    return array_join(zip_with(split(text, ""), split(mention, ""), copy_case), "")
