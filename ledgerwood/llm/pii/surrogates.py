"""Generate keyed, type-preserving PII surrogates that are unique across a corpus."""

import hmac
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    format_string,
    greatest,
    initcap,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    repeat,
    right,
    sequence,
    sha2,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from ledgerwood.llm.columns import bind_once
from ledgerwood.llm.pii.entities import (
    CALLING_CODE,
    GIVEN_NAMES,
    KEY_PREFIX,
    STREET_AFTER,
    STREET_BEFORE,
    STREET_SUFFIXES,
    luhn_check_digit,
)
from ledgerwood.operators.joins import union_all
from ledgerwood.sources.scratch import stage_and_count

# Character classes, each paired with the first and last character of its replacement range.
_ALPHABETS = (
    (r"\d", "09"),
    (r"\p{IsCyrillic}", "ая"),
    (r"\p{IsGreek}", "αρ"),
    (r"\p{IsHebrew}", "את"),
    (r"\p{IsArabic}", "اغ"),
    (r"\p{IsDevanagari}", "कह"),
    (r"\p{IsHiragana}", "あん"),
    (r"\p{IsKatakana}", "アン"),
    (r"\p{IsHan}", "一亿"),
    (r"\p{IsHangul}", "가갛"),
    (r"\p{Lu}", "AZ"),
    (r"\p{L}", "az"),
)
_HEX_ALPHABETS = ((r"\d", "09"), ("[a-f]", "af"), ("[A-F]", "AF"))
# Password symbols are part of the secret. Separators, brackets and quotes are kept as formatting.
_SYMBOL_ALPHABET = (r"""[^\s_+/=.,:;()\[\]{}<>"'\\-]""", "#&")
# Consonants and vowels for synthetic surnames. No gendered suffix ends in these consonants.
_SYLLABLES = (
    (r"\p{IsCyrillic}", "бгдзклмпрст", "аеиоу"),
    (r"\p{IsGreek}", "βγδζκλμπρτφ", "αειο"),
    (r"\p{L}", "bdfghklmnprstvz", "aeiou"),
)
# Endings for synthetic given names, by script and gender. Russian names keep their original ending.
_GIVEN_ENDINGS = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ος",
}
# Russian given names that do not follow hard-stem declension, and so cannot be used as surrogates.
_IRREGULAR_NAME_PATTERN = re.compile("[йя]$|ел$|ё")
_ATTEMPTS_PER_WIDTH = 6
_MAX_ATTEMPTS = 200


def assign_surrogates(
    entities: DataFrame, key: str, reserved: DataFrame | None = None
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``identity``.

    A candidate is rejected and regenerated if it collides with a real value, a ``reserved`` value
    or another entity's surrogate. After repeated collisions, the value range widens within the same
    type: an IP address may use any octets, a given name of known ``gender`` is synthesized instead
    of picked from the list, and an email local part, house number, phone number or secret grows by
    one character.
    """
    if "gender" not in entities.columns:
        entities = entities.withColumn("gender", lit(None).cast("string"))
    pending = entities.select("kind", "identity", "gender")
    assignments = []
    # A year may have no unused dates, so birth dates are permuted instead, none mapping to itself.
    used_values = entities.filter("kind <> 'birth_date'").selectExpr(
        "identity AS surrogate"
    )
    used_values = used_values if reserved is None else used_values.union(reserved)
    candidate_expr = _generate_candidate(key)
    for attempt in range(_MAX_ATTEMPTS):
        seed = sha2(concat_ws(":", lit(key), lit(attempt), "kind", "identity"), 256)
        candidates = pending.withColumns(
            {"seed": seed, "wider": lit(attempt // _ATTEMPTS_PER_WIDTH)}
        )
        candidates = candidates.select(
            struct(*pending.columns).alias("entity"), candidate_expr.alias("surrogate")
        )
        winner = when(count("*") == count("entity"), array_min(collect_list("entity")))
        # Candidates are uniformly distributed, so only a few entities collide on any one value.
        by_surrogate = union_all([candidates, used_values]).groupBy("surrogate")
        by_surrogate = by_surrogate.agg(
            winner.alias("winner"), collect_list("entity").alias("claimants")
        )
        outcomes = by_surrogate.withColumn("entity", explode("claimants")).selectExpr(
            "entity.*", "surrogate", "entity <=> winner AS won"
        )
        outcomes, rejected_count = stage_and_count(outcomes, ~col("won"))
        assignments.append(
            outcomes.filter("won").select("kind", "identity", "surrogate")
        )
        if not rejected_count:
            return union_all(assignments)
        used_values = used_values.union(assignments[-1].select("surrogate"))
        pending = outcomes.filter("NOT won").select(*pending.columns)
    raise ValueError(f"every value of its type is taken for {rejected_count} entities")


def _generate_candidate(key: str) -> Column:
    """Generate a candidate surrogate from the row's ``seed``, widening the range by ``wider``."""
    kind, identity = col("kind"), col("identity")

    def make_padding(character: str) -> Column:
        return repeat(lit(character), col("wider"))

    widened_ipv6 = when(col("wider") > 0, regexp_replace(identity, r"\w+", "a0a0"))
    return (
        when(kind == "given_name", _fake_given_name(identity))
        .when(kind == "birth_date", _fake_birth_date(identity, key))
        .when(kind == "address", _fake_street_address(identity, make_padding("0")))
        .when(kind == "surname", _fake_surname(identity))
        .when(kind == "email", _fake_email(concat(make_padding("a"), identity)))
        .when(kind == "ip", _fake_ip_address(identity))
        .when(
            kind == "ipv6",
            _randomize_chars(widened_ipv6.otherwise(identity), _HEX_ALPHABETS),
        )
        .when(kind == "phone", _fake_phone(concat(identity, make_padding("0"))))
        .when(kind == "card", _fake_card_number(identity))
        .when(kind == "iban", _fake_iban(identity))
        # SSNs that begin with 9 are never issued.
        .when(
            kind == "ssn", concat(lit("9"), _randomize_chars(substr(identity, lit(2))))
        )
        .otherwise(_fake_secret(concat(identity, make_padding("0"))))
    )


def _random_below(limit: Column | int, *salts: Column | str) -> Column:
    return pmod(xxhash64("seed", *map(lit, salts)), lit(limit)).cast("int")


def _random_char(characters: Column | str, *salts: Column | str) -> Column:
    characters = lit(characters)
    return substr(characters, _random_below(length(characters), *salts) + 1, lit(1))


def _randomize_chars(
    value: Column, alphabets: tuple = _ALPHABETS[:1], salt: str = ""
) -> Column:
    """Randomize each character within its matching alphabet. By default, only digits change."""

    def replace(character: Column, index: Column) -> Column:
        options = [
            when(
                character.rlike(pattern),
                "".join(map(chr, range(ord(first), ord(last) + 1))),
            )
            for pattern, (first, last) in alphabets
        ]
        return _random_char(coalesce(*options, character), salt, index)

    replaced = array_join(transform(split(value, ""), replace), "")
    return when(value == "", value).otherwise(replaced)


def _build_substitution_map(groups: Iterable[list[str]], key: str) -> Column:
    """Map each value to its cyclic successor in a keyed permutation of its group."""
    values, successors = [], []
    for group in groups:
        permuted = sorted(
            group, key=lambda value: hmac.digest(key.encode(), value.encode(), "sha256")
        )
        values += permuted
        successors += permuted[1:] + permuted[:1]
    return str_to_map(lit(",".join(map(":".join, zip(values, successors)))))


def _fake_birth_date(birth_date: Column, key: str) -> Column:
    """Map a date to another day of its year. Days absent from non-leap years shift four years."""
    days = [date.fromordinal(ordinal).isoformat()[5:] for ordinal in range(1, 366)]
    # Days 1-12 can be read as months, so permute them separately to keep date parsing consistent.
    groups = [day for day in days if day[3:] <= "12"], [
        day for day in days if day[3:] > "12"
    ]
    year = left(birth_date, lit(4)).cast("int")
    day = right(birth_date, lit(5))
    permuted_date = concat(year, lit("-"), _build_substitution_map(groups, key)[day])
    return coalesce(permuted_date, concat(year + 4, lit("-"), day))


def _fake_street_address(address: Column, extra_digits: Column) -> Column:
    """Generate an address with the same street type and a synthetic street name.

    The new house number has as many digits as the original, plus any ``extra_digits``.
    """

    def replace(word: Column, index: Column) -> Column:
        trailing_digits = concat(substr(word, lit(2)), extra_digits)
        house_number = concat(
            _random_char("123456789"), _randomize_chars(trailing_digits)
        )
        is_name = word.rlike(rf"^(?!(?:{STREET_AFTER}|{STREET_BEFORE})$)\p{{Lu}}")
        name = initcap(_fake_surname(word, index))
        return (
            when(word.rlike(r"^\d"), house_number).when(is_name, name).otherwise(word)
        )

    words = split(address, f"(?<= )|(?=[ ,]|(?:{STREET_SUFFIXES}) )")
    return array_join(transform(words, replace), "")


def _fake_surname(stem: Column, *salts: Column) -> Column:
    num_syllables = greatest(lit(3), floor(length(stem) / 2), col("wider") + 2)
    syllable_indices = sequence(lit(1), num_syllables)

    def generate_name(consonants: str, vowels: str) -> Column:
        def generate_syllable(index: Column) -> Column:
            vowel = _random_char(vowels, "vowel", index, *salts)
            return concat(vowel, _random_char(consonants, "consonant", index, *salts))

        syllables = array_join(transform(syllable_indices, generate_syllable), "")
        return concat(_random_char(consonants, *salts), syllables)

    return coalesce(
        *(
            when(stem.rlike(script), generate_name(*letters))
            for script, *letters in _SYLLABLES
        )
    )


def _fake_given_name(stem: Column) -> Column:
    """Pick a listed name of the same script and gender, or synthesize one with a similar ending."""
    listed_candidates, endings = [], []
    for (script, gender), names in GIVEN_NAMES.items():
        matches_group = stem.rlike(rf"\p{{Is{script}}}") & (col("gender") == gender)
        stems = [
            name.lower().removesuffix("а")
            for name in names
            if not _IRREGULAR_NAME_PATTERN.search(name)
        ]
        sampled_stem = split(lit(" ".join(stems)), " ")[_random_below(len(stems))]
        listed_candidates.append(
            when(matches_group & (col("wider") == 0), sampled_stem)
        )
        endings.append(when(matches_group, _GIVEN_ENDINGS.get((script, gender), "")))
    original_ending = regexp_extract(stem, "[aoα]?$", 0)
    return coalesce(
        *listed_candidates,
        concat(_fake_surname(stem), coalesce(*endings, original_ending)),
    )


def _fake_email(address: Column) -> Column:
    body, tld = (regexp_extract(address, r"(.*)(\..*)", group) for group in (1, 2))
    return concat(_randomize_chars(body, _ALPHABETS), tld)


def _fake_ip_address(address: Column) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        range_start, range_size = (
            lit(values)[length(octet) - 1] for values in ([1, 10, 100], [9, 90, 155])
        )
        same_length_octet = when(
            col("wider") == 0, range_start + _random_below(range_size, index)
        )
        return same_length_octet.otherwise(1 + _random_below(254, index)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _fake_phone(digits: Column) -> Column:
    """Generate a phone number with the same country calling code."""
    country_code = regexp_extract(digits, CALLING_CODE, 0)
    national_number = substr(digits, length(country_code) + 1)
    first_digit = when(national_number.startswith("0"), "0").otherwise(
        _random_char("23456789")
    )
    return concat(
        country_code, first_digit, _randomize_chars(substr(national_number, lit(2)))
    )


def _fake_card_number(digits: Column) -> Column:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""
    middle_digits = substr(digits, lit(2), length(digits) - 2)
    payload = concat(left(digits, lit(1)), _randomize_chars(middle_digits))
    return bind_once(payload, lambda value: concat(value, luhn_check_digit(value)))


def _fake_iban(iban: Column) -> Column:
    """Generate an IBAN with the same country code and bank letters, and valid check digits."""
    country_code = left(iban, lit(2))

    def update_mod97(remainder: Column, character: Column) -> Column:
        return concat(remainder, conv(character, 36, 10)).cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        characters = split(concat(account, country_code, lit("00")), "")
        check_digits = 98 - aggregate(characters, lit(0), update_mod97)
        return format_string("%s%02d%s", country_code, check_digits, account)

    return bind_once(_randomize_chars(substr(iban, lit(5))), with_check_digits)


def _fake_secret(secret: Column) -> Column:
    prefix, body = (
        regexp_extract(secret, f"(?s)({KEY_PREFIX}?)(.+)", group) for group in (1, 2)
    )
    randomized_hex = when(
        body.rlike(r"^\p{XDigit}+$"), _randomize_chars(body, _HEX_ALPHABETS)
    )
    ascii_alphabets = (_ALPHABETS[0], *_ALPHABETS[-2:], _SYMBOL_ALPHABET)
    format_preserved = randomized_hex.when(
        body.rlike(r"[\p{L}\d]"), _randomize_chars(body, ascii_alphabets)
    )
    # If the secret has no letters or digits, preserving its format would leak the value.
    return concat(
        prefix, format_preserved.otherwise(_randomize_chars(body, (("(?s).", "az"),)))
    )
