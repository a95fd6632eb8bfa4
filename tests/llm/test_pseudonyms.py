"""Pseudonyms against a plain Python version of the keyed permutation. All numbers are made up or published examples."""

from __future__ import annotations

import hashlib

import pytest

from caskline.llm import pseudonyms, queries

KEY = "test key"


def permuted(digits: str) -> str:
    left = len(digits) // 2
    a, b = int(digits[:left]), int(digits[left:])
    m, n = 10 ** left, 10 ** (len(digits) - left)
    for step in range(1, 9):
        noise = int(hashlib.sha256(f"{KEY}:digits:{m}:{n}:{step}:{b}".encode()).hexdigest()[:12], 16)
        a, b, m, n = b, (a + noise) % m, n, m
    return f"{a:0{left}d}{b:0{len(digits) - left}d}"


def refilled(shape: str, digits: str) -> str:
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in shape)


def phone(found: str, country: str) -> str:
    digits = "".join(c for c in found if c.isdigit())
    return refilled(found, country + permuted(digits[len(country):]))


def account(found: str) -> str:
    plain = found.replace(" ", "")
    digits = "".join(c for c in plain[4:] if c.isdigit())
    rest = refilled(plain[4:], digits[:-18] + permuted(digits[-18:]))
    number = int("".join(str(int(c, 36)) for c in rest + plain[:2] + "00"))
    return refilled(found, f"{98 - number % 97:02d}" + "".join(c for c in rest if c.isdigit()))


CHANGED = {
    "+49 30 12345678": lambda f: phone(f, "49"),
    "+44 20 7946 0958": lambda f: phone(f, "44"),
    "+442079460958": lambda f: phone(f, "44"),
    "+353 (0)1 234 5678": lambda f: phone(f, "353"),
    "+1 (017) 555-7713": lambda f: phone(f, "1"),
    "DE89 3704 0044 0532 0130 00": account,
    "DE89370400440532013000": account,
    "GB82 WEST 1234 5698 7654 32": account,
    "FR1420041010050500013M02606": account,
    "MT84MALT011000012345MTLCAST001S": account,
    "NO93 8601 1117 947": account,
    "PL61109010140000071219812874": account,
}
KEPT = ["DE88 3704 0044 0532 0130 00", "+12 34", "a+4930123456789", "AB12CDEFGHIJKLMNOPQR", "XX00 YEAR 2024", "2001:db8::1"]


def test_international_phones_and_bank_accounts_match_the_plain_version(docs):
    texts = [f"Call or pay {found}, THANKS" for found in CHANGED] + KEPT
    rows = pseudonyms.pseudonymize_documents(docs(texts), KEY).orderBy("doc_id").collect()
    wanted = [f"Call or pay {change(found)}, THANKS" for found, change in CHANGED.items()] + KEPT
    assert [r["text"] for r in rows] == wanted
    assert all(a != b for a, b in zip(texts, wanted[:len(CHANGED)]))


def test_new_accounts_keep_valid_check_digits():
    for found in (f for f in CHANGED if f[0].isalpha()):
        plain = account(found).replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_without_a_set_key_each_run_draws_its_own(spark):
    name = "spark.caskline.pseudonymKey"
    if spark.conf.get(name, None):
        pytest.skip("the session has a key")
    assert queries.pseudonym_key(spark) != queries.pseudonym_key(spark)
    spark.conf.set(name, "secret")
    try:
        assert queries.pseudonym_key(spark) == "secret"
    finally:
        spark.conf.unset(name)
