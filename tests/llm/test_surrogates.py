"""Test PII pseudonymization. All names, addresses and numbers in this module are synthetic."""

import re
import unicodedata
from ipaddress import IPv4Address

import pytest

from spindlewatch.llm import entities, queries, surrogates
from spindlewatch.llm.entities import GIVEN_NAMES
from spindlewatch.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpora import corpus, sort_rows, edge_case_rows, table
from tests.support.frames import get_executed_plan, read_stored_rows

TEXTS = {
    "formats": "Jo.Doe7@mail.example.org, +1 (454) 555-9913; 078-05-1120 at 10.200.3.45.",
    "respelled": "JO.DOE7@MAIL.EXAMPLE.ORG 454.555.9913",
    "cards": "4111 1111 1111 1111 / 4111111111111111 / 378282246310005 / 5500000000000005",
    "names": "Anna Queller met Dr. Peter Ostrowski; Mrs Queller left, so Peter saw Ostrowski go",
    "scripts": "Ольга Смирнова , Иван Кузнецов , Νίκος Παπαδόπουλος",
    "clean": "Version 2.0.1 of 1999-12-31 costs 1,234.50; see 1.2.3.4.5, 300.1.1.1 or @home. Anna!",
    "accounts": "DE89 3704 0044 0532 0130 00/DE89370400440532013000/GB82 WEST 1234 5698 7654 32",
    "devices": "MAC:00:1a:2b:3c:4d:5e 00-1A-2B-3C-4D-5E 00:1a:2b:3c:4d:5f 0a:1b:2c:3d:4e:5f:6a:7b",
}
EDGE_CASE_ROWS = [
    *edge_case_rows(),
    (None, "a@b.cc"),
    (None, "c@d.ee"),
    (70, "a@b.cc " * 3000),
    (70, "a@b.cc " * 3000),
]


def rewrite(spark, key, rows=()):
    result_df = replace_personal_data(
        corpus(spark, [*enumerate(TEXTS.values()), *rows]), key
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "InArrow" not in get_executed_plan(result_df)
    return result_df.collect()


@pytest.fixture(scope="module")
def rows(spark):
    return rewrite(spark, b"key", EDGE_CASE_ROWS)


@pytest.fixture(scope="module")
def texts(rows):
    text_by_id = {row.doc_id: row.text for row in rows}
    return {name: text_by_id[index] for index, name in enumerate(TEXTS)}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def luhn_checksum(number):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(number[::-1]))
        % 10
    )


def test_replaces_values_and_preserves_formats(texts):
    assert shape(texts["formats"]) == shape(TEXTS["formats"])
    assert not re.search("Doe|example|555-9913|078-05|10.200", texts["formats"])
    assert ".org, +1 (454) " in texts["formats"]
    assert IPv4Address(texts["formats"].split()[-1].rstrip("."))
    assert texts["clean"] == TEXTS["clean"]


def test_format_variants_share_surrogate_across_documents(texts):
    email, phone = texts["respelled"].split()
    assert texts["formats"].upper().startswith(email)
    assert "({}) {}-{}".format(*phone.split(".")) in texts["formats"]


def test_preserves_card_network_and_luhn_checksum(texts):
    original, replaced = (
        text.replace(" ", "").split("/") for text in (TEXTS["cards"], texts["cards"])
    )
    assert replaced[0] == replaced[1] and not set(original) & set(replaced)
    assert [(card[0], luhn_checksum(card)) for card in replaced] == [
        (card[0], luhn_checksum(card)) for card in original
    ]


def test_preserves_iban_country_code_and_validity(texts):
    assert shape(texts["accounts"]) == shape(TEXTS["accounts"])
    original, replaced = (
        text["accounts"].replace(" ", "").split("/") for text in (TEXTS, texts)
    )
    assert replaced[0] == replaced[1] and not {iban[-10:] for iban in original} & {
        iban[-10:] for iban in replaced
    }
    assert [iban[:2] for iban in replaced] == ["DE", "DE", "GB"]
    for iban in replaced:
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_preserves_mac_address_format_and_ignores_longer_hex_strings(texts):
    first_mac, reformatted_mac, second_mac, fingerprint = (
        texts["devices"].removeprefix("MAC:").split()
    )
    assert all(
        re.fullmatch("00(:[0-9a-f]{2}){5}", address)
        for address in (first_mac, second_mac)
    )
    assert (
        reformatted_mac == first_mac.upper().replace(":", "-")
        and first_mac != second_mac
    )
    assert first_mac not in TEXTS["devices"] and second_mac not in TEXTS["devices"]
    assert fingerprint == TEXTS["devices"].split()[-1]


def test_preserves_name_gender_and_coreference(texts):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+ski); Mrs \2 left, so \3 saw \4 go"
    female_name, female_surname, male_name, male_surname = re.fullmatch(
        pattern, texts["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert female_surname.istitle() and not any(
        n in TEXTS["names"]
        for n in (female_name, female_surname, male_name, male_surname)
    )


def test_preserves_unicode_script_of_names(texts):
    pattern = r"(\w+) [А-Я][а-я]+ова , (\w+) [А-Я][а-я]+ов , (\w+) [Α-Ω][α-ω]+ος"
    lookup_keys = [("cyrillic", "female"), ("cyrillic", "male"), ("greek", "male")]
    for name, lookup_key in zip(
        re.fullmatch(pattern, texts["scripts"]).groups(), lookup_keys
    ):
        assert name in GIVEN_NAMES[lookup_key]
    assert set(texts["scripts"].split()) & set(TEXTS["scripts"].split()) == {","}


def test_handles_edge_case_rows(rows):
    assert len(rows) == len(TEXTS) + len(EDGE_CASE_ROWS)
    unchanged_rows = [(row.doc_id, row.text) for row in rows if not row.surrogates]
    assert sort_rows(unchanged_rows) == sort_rows(
        [*edge_case_rows(), (5, TEXTS["clean"])]
    )
    assert not any(re.search(r"a@b\.cc|c@d\.ee", row.text or "") for row in rows)


def test_surrogates_are_deterministic_per_key(spark, texts, without_broadcasts):
    same_key_texts, other_key_texts = (
        {row.text for row in rewrite(spark, key)} for key in (b"key", b"other")
    )
    assert same_key_texts == set(
        texts.values()
    ) and same_key_texts & other_key_texts == {TEXTS["clean"]}


def test_surrogates_are_unique_in_small_value_space(spark):
    values = [
        ("name", consonant + vowel) for consonant in "bcdfghklm" for vowel in "aeiu"
    ]
    values += [
        ("ip", f"1.{a}.{b}.{c}") for a in range(9) for b in range(9) for c in range(5)
    ]
    assignments = assign_surrogates(
        table(spark, values, "kind string, value string"), b"k"
    ).collect()
    distinct_surrogates = {(row.kind, row.surrogate) for row in assignments}
    assert len(distinct_surrogates) == len(assignments) == len(
        values
    ) and not distinct_surrogates & set(values)


def test_appends_digit_after_repeated_collisions(spark, monkeypatch):
    monkeypatch.setattr(entities, "CHARACTER_CLASSES", [("[0-9]", "7")])
    monkeypatch.setattr(surrogates, "ATTEMPTS_PER_FORMAT", 1)
    docs_df = corpus(spark, [(1, "(212) 555-0100, (212) 555-0101")])
    assert (
        replace_personal_data(docs_df, b"key").first().text
        == "(212) 777-7777, (212) 777-77777"
    )


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(corpus(spark, []), b"key").isEmpty()


def test_replaces_all_pii_in_sample_corpus(spark, tables):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}"
    )
    before = {
        row["doc_id"]: row["text"] for row in read_stored_rows(tables, "documents")
    }
    after = {
        row.doc_id: row.text
        for row in queries.personal_data_surrogates(spark, tables).collect()
    }
    original, replaced = (
        {*pii_pattern.findall(" ".join(texts.values()).lower())}
        for texts in (before, after)
    )
    assert len(original) == len(replaced) > 0 and not original & replaced
    assert all(
        pii_pattern.sub("", after[i]) == pii_pattern.sub("", text)
        for i, text in before.items()
    )


def test_preserves_unicode_script_of_letters(spark):
    def get_scripts(text):
        return [unicodedata.name(character).split()[0] for character in text]

    local_parts = [
        "سميرة",
        "דניאל",
        "कमल",
        "สมชาย",
        "홍길동",
        "はなこ",
        "ハナコ",
        "张伟东",
        "ნინო",
    ]
    originals = [
        *(f"{local_part}@example.org" for local_part in local_parts),
        "Dr. Արամ Հակոբյան",
    ]
    replaced = replace_personal_data(
        corpus(spark, enumerate(originals)), b"key"
    ).collect()
    assert len(replaced) == len(originals)
    for row in replaced:
        original = originals[row.doc_id]
        assert get_scripts(row.text) == get_scripts(original)
        assert row.text.split("@")[0] != original.split("@")[0]
