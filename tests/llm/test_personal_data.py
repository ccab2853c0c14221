"""Finds of personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

import re

import numpy as np
from pyspark.sql import functions as F

from tunesift.llm.personal_data import CONTACT_KINDS, find_in, find_personal_data, mask, passes_iban
from tunesift.llm.queries import personal_data_digests


def _luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        total += sum(divmod(int(d) * (1 + i % 2), 10))
    return total % 10 == 0


def _brute(text):
    found = []
    for kind, pattern in {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 12 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                found.append((m.start(), CONTACT_KINDS.index(kind), m.end()))
    return [(start, CONTACT_KINDS[kind], end) for start, kind, end in sorted(found)]


def _contacts(text):
    return [find for find in find_in(text) if find[1] in CONTACT_KINDS]


def test_contacts_equal_regular_expressions():
    rng = np.random.default_rng(6)
    pieces = ["a", "b.c", "@", "@", ".", ".", "-", " ", "+", "+1", "(", ")", "_", "%", "é", "🙂", "0", "1", "2", "255", "256", "00", "42",
              "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "x@y.example", "://", "token"]
    some = 0
    for _ in range(20000):
        text = "".join(rng.choice(pieces, rng.integers(1, 25)))
        want = _brute(text)
        assert _contacts(text) == want, text
        some += bool(want)
    assert some > 5000


def test_accounts_and_addresses_with_names():
    for text, want in {
        'the token = "0a1b2c3d4e5f" here': [("account", "0a1b2c3d4e5f")],
        "IBAN DE89 3704 0044 0532 0130 00, thanks": [("account", "DE89 3704 0044 0532 0130 00")],
        "IBAN DE88 3704 0044 0532 0130 00, thanks": [],
        "Password: hunter2000": [("account", "hunter2000")],
        "a token of thanks; the secret: nobody knows": [],
        "see https://example.org/a@b and ftp://me:pw@files.example": [("url", "ftp://me:pw@files.example")],
    }.items():
        found = [(kind, text[start:end]) for start, kind, end in find_in(text) if kind in ("account", "url")]
        assert found == want, text
    assert passes_iban("GB82 WEST 1234 5698 7654 32")


def test_long_texts_take_linear_time():
    for text in ("1" * 1_000_000, "1." * 500_000, "a@" * 500_000, "+1" + " " * 1_000_000, "://" * 300_000, "a" * 1_000_000 + "@b"):
        assert _contacts(text) == _brute_long(text)


def _brute_long(text):
    """None of the long texts holds anything but addresses of ones."""
    return [(i, "ip", i + 7) for i in range(0, len(text) - 7, 8)] if text.startswith("1.") else []


def test_masked_text():
    text = "Write to ann@mail.example or +1 (555) 555-0100."
    assert mask(text, find_in(text)) == "Write to <email> or <phone>."


def test_rows_and_digests(spark, tmp_path):
    rows = [(1, "é 🙂 ann@mail.example 10.0.0.1", "x"), (1, None, "y"), (None, "", "z"), (2, "nothing here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r["text"]: r for r in find_personal_data(docs, masked=True).collect()}
    assert found["é 🙂 <email> <ip>"]["spans"] == [("email", 4, 20), ("ip", 21, 29)]
    assert found[None]["spans"] == found[""]["spans"] == found["nothing here"]["spans"] == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = personal_data_digests(spark, str(tmp_path))
    first = digests.where("n_email = 1").first()
    assert (first["n_ip"], first["n_card"], first["spans"]) == (1, 0, "email:4:20,ip:21:29")
    assert digests.where(F.col("base_sha256") == F.sha2(F.lit("email:4:20,ip:21:29"), 256)).count() == 1
    assert digests.where(F.col("base_sha256") == F.sha2(F.lit(""), 256)).count() == 3
    assert find_personal_data(docs.where("false")).count() == 0
