"""Test that PII surrogates map one-to-one to entities and preserve type, format, script and gender.

All names, addresses, numbers and keys in these tests are synthetic.
"""

import re
from datetime import date, timedelta
from ipaddress import ip_address
from itertools import product
from string import ascii_lowercase

import pytest

from ledgerwood.llm import jobs
from ledgerwood.llm.pii.entities import GIVEN_NAMES
from ledgerwood.llm.pii.replacement import pseudonymize
from ledgerwood.llm.pii.surrogates import assign_surrogates
from tests.llm import corpus
from tests.support.tables import read_rows, collect_rows

MENTIONS = {
    "Kim.Lee7@mail.example.com": "email",
    "kim.lee7@MAIL.example.com": "email",
    "почта@пример.рф": "email",
    "+1 (555) 555-0134": "phone",
    "555.555.0134": "phone",
    "+49 30 1234567": "phone",
    "+44 555 555 0134": "phone",
    "203.0.113.45": "ip",
    "2001:db8::8a2e:7334": "ipv6",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "000-12-3456": "ssn",
    "DE00 1234 5678 0000 1111 22": "iban",
    "ghp_madeUpForThisTest0123": "secret",
}
TEXTS_WITH_NAMES = [
    "Anna Quill met Mr. Quill and Peter Marsh-Lowe. Anna left, but Quill stayed. Then Mary came.",
    "Ольга Тестова и Иван Тестов. Тестова ушла.",
    'api_token = "00ff00ff00ff00ff00ff00ff" and Dr. Quill',
    "At 221 Old Mill Road, Lindenstraße 7, 12, rue de la Paix or Calle Mayor 30; 221 Old Mill Road",
    "Born 1984-03-25, geboren am 25.03.1984, DOB: 03/25/1984, née le 25/03/1984, paid 1984-03-25",
    "卡号4111111111111111电话555.555.0134请保密",
]
PII_FREE_TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2021-03-04 cost 1234567 at 999.1.1.1 in New York, said Quill.",
    "Wall Street fell 12 points on 25.03.1984; Chapter 7 has 3 Lane closures.",
    "A new order 4111111111111112 at 1700000000000008 and the secret: nobody knows.",
    "a" * 100_000 + "@" + "1" * 100_000,
]


def shape(value: str) -> str:
    for pattern, placeholder in (
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        value = re.sub(pattern, placeholder, value)
    return value


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn_check(card_number: str) -> bool:
    weighted_digits = [
        int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(card_number))
    ]
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def texts():
    repeated_emails = "x@example.org, " * 5000
    return [
        *(f"({mention})." for mention in MENTIONS),
        *TEXTS_WITH_NAMES,
        repeated_emails,
        *PII_FREE_TEXTS,
    ]


@pytest.fixture(scope="module")
def result(spark, texts):
    docs = (
        corpus.make_documents(texts)
        + [{"doc_id": None, "text": TEXTS_WITH_NAMES[0]}] * 2
    )
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, docs))
    return collect_rows(pseudonymize(docs_df, key="first key"))


@pytest.fixture(scope="module")
def rewritten(texts, result):
    return {
        texts[row["doc_id"]]: row["text"] for row in result if row["doc_id"] is not None
    }


@pytest.fixture(scope="module")
def new(rewritten):
    return {mention: rewritten[f"({mention})."][1:-2] for mention in MENTIONS}


def test_replaces_each_mention_with_same_type_and_format(result, new):
    surrogates_by_id = {row["doc_id"]: row["surrogates"] for row in result}
    for doc_id, (mention, kind) in enumerate(MENTIONS.items()):
        assert [tuple(entry) for entry in surrogates_by_id[doc_id]] == [
            (kind, new[mention])
        ]
        assert new[mention] != mention and shape(new[mention]) == shape(mention)


def test_surrogates_are_valid(new):
    assert ip_address(new["203.0.113.45"]).version == 4
    assert ip_address(new["2001:db8::8a2e:7334"]).version == 6
    assert passes_luhn_check(new["4111111111111111"])
    iban = new["DE00 1234 5678 0000 1111 22"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert iban.startswith("DE") and new["+49 30 1234567"].startswith("+49 ")
    assert new["ghp_madeUpForThisTest0123"].startswith("ghp_")


def test_format_variants_of_an_entity_share_a_surrogate(new):
    assert (
        new["Kim.Lee7@mail.example.com"].lower()
        == new["kim.lee7@MAIL.example.com"].lower()
    )
    assert extract_digits(new["+1 (555) 555-0134"]) == "1" + extract_digits(
        new["555.555.0134"]
    )
    assert extract_digits(new["4111-1111-1111-1111"]) == new["4111111111111111"]


def test_distinguishes_country_codes_and_detects_numbers_in_chinese_text(
    new, rewritten
):
    assert extract_digits(new["+44 555 555 0134"])[2:] != extract_digits(
        new["555.555.0134"]
    )
    assert (
        rewritten[TEXTS_WITH_NAMES[5]]
        == f"卡号{new['4111111111111111']}电话{new['555.555.0134']}请保密"
    )


def test_names_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) met Mr\. \2 and (\w+) (\w+)-(\w+)\. \1 left, but \2 stayed\. Then Mary came\."
    names = female_name, surname, male_name, *_ = re.fullmatch(
        pattern, rewritten[TEXTS_WITH_NAMES[0]]
    ).groups()
    assert len({*names, "Anna", "Quill", "Peter", "Marsh", "Lowe"}) == 10
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )

    pattern = r"(\w+) ([А-Я][а-я]+)ова и (\w+) \2ов\. \2ова ушла\."
    female_name, stem, male_name = re.fullmatch(
        pattern, rewritten[TEXTS_WITH_NAMES[1]]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert {female_name, stem, male_name}.isdisjoint({"Ольга", "Тест", "Иван"})
    pattern = rf'api_token = "(?!00ff00ff)[0-9a-f]{{24}}" and Dr\. {surname}'
    assert re.fullmatch(pattern, rewritten[TEXTS_WITH_NAMES[2]])


def test_labelled_passwords_are_fully_replaced_regardless_of_length(spark):
    # These credentials are synthetic test data.
    cases = [
        ("password: ", "hunter2", " and on"),
        ("password:  ", "hunter2", ""),
        ("passwd\t=\t", "hunter2", ""),
        ("(Password=", "hunter2", ")."),
        ("passwd=", "Tr0ub4dor&3-horse-battery", "\nnext"),
        ('{"secret": "', 'open \\" sesame', '", "n": 1}'),
        ("'password' => '", "it is mine", "',"),
        ('DB_PASSWORD="', "unclosed", " quote"),
        ("secret = ", "7", ""),
        ("password: ", "пароль", ""),
        ("password: ", "-+-/", ""),
        ("password: ", "kim@example.org!tail", ""),
        ("secret: ", "4111 2222 3333 5555", "."),
    ]
    clean_texts = [
        "key: value",
        "token: short",
        'password: "" then',
        "the password is",
        "secret:\nnext",
    ]
    docs_df = corpus.documents(
        spark, corpus.make_documents([*map("".join, cases), *clean_texts])
    )
    rows = pseudonymize(docs_df, key="first key").orderBy("doc_id").collect()
    for (prefix, value, suffix), row in zip(cases, rows):
        ((_, surrogate),) = row.surrogates
        assert row.text == prefix + surrogate + suffix and len(surrogate) == len(value)
        assert not any(
            part in surrogate for part in [value, *re.findall(r"\w{4,}", value)]
        )
    assert rows[0].surrogates == rows[1].surrogates
    assert [row.text for row in rows[len(cases) :]] == clean_texts


def test_street_addresses_preserve_format(rewritten):
    pattern = (
        r"At ([1-9]\d\d (\w+) (\w+) Road), (\w+)straße [1-9], [1-9]\d, rue de la (\w+)"
        r" or Calle (\w+) [1-9]\d; \1"
    )
    _, *names = re.fullmatch(pattern, rewritten[TEXTS_WITH_NAMES[3]]).groups()
    assert all(name.istitle() for name in names)
    assert len({*names, "Old", "Mill", "Linden", "Paix", "Mayor"}) == 10


def test_birth_date_surrogate_is_consistent_across_formats(rewritten):
    pattern = (
        r"Born 1984-(?!03-25)(..)-(..), geboren am \2\.\1\.1984, DOB: \1/\2/1984,"
        r" née le \2/\1/1984, paid 1984-03-25"
    )
    assert re.fullmatch(pattern, rewritten[TEXTS_WITH_NAMES[4]])


def test_birth_date_surrogates_are_unique_and_valid_when_date_range_is_exhausted(spark):
    entities = [
        ("birth_date", str(date(1984, 1, 1) + timedelta(n))) for n in range(5 * 365)
    ]
    assigned = assign_surrogates(
        spark.createDataFrame(entities, ["kind", "identity"]), "key"
    ).collect()
    assert len({date.fromisoformat(row.surrogate) for row in assigned}) == len(entities)
    assert all(row.surrogate != row.identity for row in assigned)


def test_preserves_pii_free_text_and_handles_edge_case_rows(texts, result, rewritten):
    assert all(rewritten[text] == text for text in PII_FREE_TEXTS)
    assert len(result) == len(texts) + 2
    assert [row["text"] for row in result if row["doc_id"] is None] == [
        rewritten[TEXTS_WITH_NAMES[0]]
    ] * 2
    corpus.assert_clashing_columns_kept(result)


def test_surrogates_are_deterministic_per_key(spark, new):
    mention = "Kim.Lee7@mail.example.com"
    docs_df = corpus.documents(spark, corpus.make_documents([mention]))
    assert pseudonymize(docs_df, key="first key").first().text == new[mention]
    assert pseudonymize(docs_df, key="second key").first().text != new[mention]


def test_resolves_collisions_when_value_space_is_exhausted(spark):
    users = ascii_lowercase[:20]
    hosts = ascii_lowercase[-20:]
    originals = {f"{user}@{host}.example" for user in users for host in hosts}
    assert 2 * len(originals) > 26**2
    addresses = {".".join(octets) for octets in product("123456789", repeat=4)}
    entities = [("email", email) for email in originals] + [
        ("ip", ip) for ip in addresses
    ]
    originals |= addresses
    assigned = assign_surrogates(
        spark.createDataFrame(entities, ["kind", "identity"]), "key"
    )
    assigned = assigned.collect()
    validators = {
        "ip": ip_address,
        "email": re.compile(r"[a-z]+@[a-z]\.example").fullmatch,
    }
    assert all(validators[row.kind](row.surrogate) for row in assigned)
    surrogates = {row.surrogate for row in assigned}
    assert sorted(row.identity for row in assigned) == sorted(originals)
    assert len(surrogates) == len(originals) and surrogates.isdisjoint(originals)


def test_replaces_all_pii_in_sample_dataset(spark, datasets):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{16}|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+|[0-9a-fA-F]{40}"
    )
    original_texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(datasets["sample"], "documents")
    }
    report = jobs.pseudonymized_documents(spark, datasets["sample"]).collect()
    assert len(report) == len(original_texts) and any(row.n_replaced for row in report)
    for row in report:
        assert pii_pattern.split(row.text) == pii_pattern.split(
            original_texts[row.doc_id]
        )
        for value in pii_pattern.findall(original_texts[row.doc_id]):
            is_invalid_card = (
                len(value) == 16 and value.isdigit() and not passes_luhn_check(value)
            )
            assert (value in row.text) == is_invalid_card


def test_empty_table(spark):
    assert pseudonymize(corpus.documents(spark, [])).collect() == []
