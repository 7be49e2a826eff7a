"""PII detection patterns, and helpers to classify, normalize and reformat mentions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    initcap,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_count,
    regexp_replace,
    regexp_substr,
    reverse,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from ledgerwood.llm.columns import bind_once

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Helen "
        "Isabel Jane Jennifer Julia Laura Linda Lucía Margaret Maria María Marie Mary Olivia "
        "Patricia Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Louis Matthew Michael Miguel Paul Peter "
        "Pierre Richard Robert Thomas William"
    ).split(),
    ("Cyrillic", "female"): (
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"
    ).split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей"
    ).split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Honorifics mapped to the gender they imply. Any capitalized word after one is treated as a name.
TITLES = {
    **dict.fromkeys("Dr Prof".split()),
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), "female"),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), "male"),
}
# Lowercase particles that can appear inside a name.
_PARTICLES = "al|bin|da|de|del|den|der|di|dos|du|la|le|ten|ter|van|von"
# Suffixes that mark the grammatical case of a Russian name and, for surnames, also the gender.
_CASE_ENDING = r"(?<=[а-яё]{3})(?:ом|ем|ым|ой|(?<=[иь])ей|[аяуюеыий])$"
_SURNAME_ENDING = (
    r"(?<=..)(?:(?:ов|ев|ёв|ин)(?:а|у|е|ы|ой|ым|ых)?|ск(?:ий|ая|ого|ому|им|ом|ой|ую)"
    rf"|ος|ου|ης|η|sk[ia]|ová)$|{_CASE_ENDING}"
)
# Country calling codes. One- and two-digit codes are listed; all others have three digits.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# API key prefixes of well-known services.
KEY_PREFIX = r"(?:AKIA|ghp_|sk-|xox[bp]-)"
# Street types that follow the street name, precede it, or attach to it as a suffix.
STREET_AFTER = "Avenue|Boulevard|Drive|Lane|Road|Street"
STREET_BEFORE = "Avenida|Calle|Plaza"
STREET_SUFFIXES = "allee|gasse|strasse|straße"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_NAME = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?+"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_HOUSE = r"[1-9]\d{0,4}+"
_STREET_NAME = rf"{_NAME}(?: {_NAME})?"
_PATTERNS_BY_KIND = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    ),
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    "address": (
        rf"{_HOUSE} {_STREET_NAME} (?:{STREET_AFTER})"
        rf"|{_HOUSE},? (?:avenue|boulevard|rue) (?:de la |des? |du )?{_STREET_NAME}"
        rf"|(?=\p{{Lu}})(?:(?:{STREET_BEFORE}) {_STREET_NAME},?|{_NAME}(?<={STREET_SUFFIXES}))"
        rf" {_HOUSE}"
    ),
    "birth_date": rf"{_YEAR}-{_MONTH}-{_DAY}|(?:{_MONTH}/{_DAY}/|{_DAY}[./]{_MONTH}[./]){_YEAR}",
}
_CASELESS_KINDS = ["email", "ipv6"]
_GROUPED_KINDS = ["ssn", "card", "phone", "iban"]
_NAME_KINDS = ["given_name", "surname"]
# Thai, kana, Chinese and Korean letters may be adjacent to a mention, as they need no spaces.
_WORD_CHAR = r"[\p{L}\p{N}&&[^฀-๿぀-ヿ㐀-鿿가-힯]]"
# The first lookbehind is a cheap prefilter that skips the second at most positions.
_OPENS = f"(?<![a-zß-ö])(?<!{_WORD_CHAR})"
_CLOSES = f"(?!{_WORD_CHAR})"
_OPTIONAL_WHITESPACE = r"[ \t]{0,8}"
_SECRET_LABEL = rf"""(?i:token|secret|password|passwd|key)["']?{_OPTIONAL_WHITESPACE}[:=]{_OPTIONAL_WHITESPACE}["']?"""
_SECRET = rf"(?=[\w+/-]{{16}})(?:(?<={_SECRET_LABEL})|(?={KEY_PREFIX}))[\w+/-]++"
_PASSWORD_LABEL = rf"""(?i:secret|password|passwd)["']?{_OPTIONAL_WHITESPACE}[:=][=>]?{_OPTIONAL_WHITESPACE}"""
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_ENTITY_WITH_SPACES = "|".join(
    _PATTERNS_BY_KIND[kind] for kind in ("card", "phone", "iban", "address")
)
# Match up to the next whitespace outside a number or address, excluding trailing punctuation.
_UNTIL_WHITESPACE = r"""\S*[^\s.,:;=)\]}"']"""
_PROSE = r"(?<=(?i:secret): )\p{L}++,? \p{L}"
_UNQUOTED_VALUE = rf"""(?![=>]?["'\s]|{_PROSE})(?:(?:{_ENTITY_WITH_SPACES})(?:{_UNTIL_WHITESPACE})?|{_UNTIL_WHITESPACE})"""
# The first lookbehind is a short prefilter that skips the second at nearly all positions.
_PASSWORD = rf"""(?<=[:=>"'\t]|[:=> \t] )(?<={_PASSWORD_LABEL}["']?)(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})"""
_BIRTH_DATE_LABEL = (
    "(?i:birth|birthday|born|born on|dob|geboren am|nacid[ao] el|née? le):? "
)
_BIRTH_DATE = rf"(?=\d)(?<={_BIRTH_DATE_LABEL})(?:{_PATTERNS_BY_KIND['birth_date']})"

_WORD = rf"(?:{_NAME}|\p{{Lu}}{{2,}}+)"
NAME_WORD = f"{_OPENS}{_WORD}{_CLOSES}"
_TITLE = f"(?:{'|'.join(TITLES)})"
_INITIAL = r"\p{Lu}\. "
_NAME_STOPWORD = f"(?:The|{_TITLE}|{STREET_AFTER}|{STREET_BEFORE}){_CLOSES}"
_NAME_PART = rf"(?!{_NAME_STOPWORD})(?:\p{{Lu}}['’])?{_WORD}{_CLOSES}"
_NAME_INFIX = f"(?:{_INITIAL}|(?:{_PARTICLES}) ){{0,3}}"
_NAME_CONTINUATION = f"(?:(?:-| {_NAME_INFIX}){_NAME_PART})"
# A match includes its leading article or, mid-sentence, its leading space. The lookaheads are a
# performance optimization.
NAME_RUN = (
    rf"(?![a-su-z])(?:[Tt]he(?<!\p{{L}}...) | (?<=[\p{{Ll}},;] ))?(?=\p{{Lu}}){_OPENS}"
    r"(?=[\p{L}'’]++(?:-|\.? (?:\p{Lu}|[a-z]{2,3} )))"
    rf"(?:(?:{_TITLE}\.? ){{1,3}}{_NAME_INFIX}{_NAME_PART}{_NAME_CONTINUATION}*+|{_NAME_PART}{_NAME_CONTINUATION}++)"
)


def build_mention_pattern(include_words: bool) -> str:
    """Build the regex for all mentions. Its only group captures ambiguous words and bare numbers."""
    number_pattern = "|".join(
        _PATTERNS_BY_KIND[kind] for kind in ("ip", "ssn", "card", "phone")
    )
    number_pattern = rf"(?=[\d+(])(?!\d{{15}})(?:{number_pattern})"
    unambiguous = [
        _PASSWORD,
        _PATTERNS_BY_KIND["email"],
        _SECRET,
        _PATTERNS_BY_KIND["ipv6"],
        number_pattern,
        _PATTERNS_BY_KIND["iban"],
    ]
    unambiguous += [_PATTERNS_BY_KIND["address"], _BIRTH_DATE]
    ambiguous = r"\d{15,16}" + (f"|{_WORD}" if include_words else "")
    return f"{_OPENS}(?:{'|'.join(unambiguous)}|({ambiguous})){_CLOSES}"


def luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit that completes a card number."""
    weighted_digits = transform(
        split(reverse(payload), ""),
        lambda digit, i: when(i % 2 == 1, digit)
        .otherwise(translate(digit, "0123456789", "0246813579"))
        .cast("int"),
    )
    return pmod(-aggregate(weighted_digits, lit(0), lambda acc, x: acc + x), 10).cast(
        "string"
    )


def is_card_number(digits: Column) -> Column:
    """Return whether a bare number has a payment card prefix, length and valid check digit."""
    passes_luhn = digits.endswith(luhn_check_digit(left(digits, length(digits) - 1)))
    return when(digits.rlike(r"^[2-6]\d{14,15}$"), passes_luhn).otherwise(False)


def lemmatize(word: Column) -> Column:
    return regexp_replace(lower(word), _CASE_ENDING, "")


def classify_mention(mention: Column) -> Column:
    """Return the first kind whose pattern matches the whole mention, defaulting to ``secret``."""
    kinds = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PATTERNS_BY_KIND.items()
    )
    return coalesce(*kinds, lit("secret"))


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention's case, formatting and inflection. Phone country codes default to +1."""
    iso_date = regexp_replace(mention, f"^({_MONTH})/(..)/(....)$", "$3-$1-$2")
    iso_date = regexp_replace(iso_date, "^(..)[./](..)[./](....)$", "$3-$2-$1")
    digits = regexp_replace(mention, r"\W", "")
    return (
        when(kind.isin(_CASELESS_KINDS), lower(mention))
        .when((kind == "phone") & ~mention.startswith("+"), concat(lit("1"), digits))
        .when(kind.isin(_GROUPED_KINDS), digits)
        .when(kind == "given_name", lemmatize(mention))
        .when(kind == "surname", regexp_replace(lower(mention), _SURNAME_ENDING, ""))
        .when(kind == "birth_date", iso_date)
        .otherwise(mention)
    )


def restore_mention_format(
    mention: Column, kind: Column, identity: Column, surrogate: Column
) -> Column:
    """Apply the case, formatting and inflection removed by ``normalize_mention`` to a surrogate."""

    def substitute_char(character: Column, index: Column) -> Column:
        def replace(offset_from_end: Column) -> Column:
            replacement = substr(
                surrogate, length(identity) - offset_from_end + 1, lit(1)
            )
            return when(character.rlike(r"\w"), replacement).otherwise(character)

        return bind_once(regexp_count(substr(mention, index + 1), lit(r"\w")), replace)

    def match_case(original: Column, replacement: Column) -> Column:
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    cased_chars = zip_with(split(mention, ""), split(surrogate, ""), match_case)
    with_separators = array_join(transform(split(mention, ""), substitute_char), "")
    ending_pattern = when(kind == "surname", _SURNAME_ENDING).otherwise(_CASE_ENDING)
    ending = coalesce(regexp_substr(lower(mention), ending_pattern), lit(""))
    # Every Russian surrogate ends in a hard consonant, so map soft endings to hard equivalents.
    hard_ending = str_to_map(lit("й:,я:а,ю:у,и:ы,ем:ом,ей:ой"))[ending]
    name = concat(surrogate, coalesce(hard_ending, ending))
    date_template = (
        when(mention.rlike(f"^{_MONTH}/../"), "$2/$3/$1")
        .when(mention.contains("/"), "$3/$2/$1")
        .when(mention.contains("."), "$3.$2.$1")
        .otherwise("$0")
    )
    return (
        when(kind.isin(_NAME_KINDS) & (mention == upper(mention)), upper(name))
        .when(kind.isin(_NAME_KINDS), initcap(name))
        .when(
            kind == "birth_date",
            regexp_replace(surrogate, "(.+)-(.+)-(.+)", date_template),
        )
        .when(kind.isin(_CASELESS_KINDS), array_join(cased_chars, ""))
        .when(
            kind.isin(_GROUPED_KINDS),
            overlay(surrogate, with_separators, 1, length(identity)),
        )
        .otherwise(surrogate)
    )
