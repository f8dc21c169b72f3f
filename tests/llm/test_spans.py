"""Secrets and personal data against plain patterns; all texts, keys and numbers are made up."""

from __future__ import annotations

import base64
import json
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wxarchive.llm import pii, secret_scan
from wxarchive.llm.jobs import personal_data_tagger


def plain_personal_data(text):
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c in "0123456789"]
        total = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield "phone", *m.span()


def plain_secrets(text):
    letters = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    for m in re.finditer(rf"""({letters})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            yield "assign", *m.span()
    for kind, pattern, size in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
        for m in re.finditer(pattern, text):
            if len(m[0]) >= size:
                yield kind, *m.span()


PIECES = ["a", "b.c", "@", ".", "x-1", "_", "%", "+1", " ", "(", ")", "-", "4", "12", "255", "256", "0007", ".1.2.3", "4111 1111 1111 1111",
          "4111-1111-1111-1111", "378282246310005", "+49 30 1234567", "\n", "é", "\U0001f600", "٣", "1111111111111111111111"]
SECRET_PIECES = ["password", "PassWd", "ſecret", "toKen", "token", "api_key", "APIKEY", "'", '"', " ", ":", "=", "abc", "x9_/+.", "AKIA", "ABCDEFGH12345678",
                 "0123456789abcdef", "deadbeef", "\n", "é", "\U0001f600", "G"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_fixed_forms_match_plain_patterns(text):
    assert sorted(pii.fixed_forms_in(text)) == sorted(plain_personal_data(text))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(SECRET_PIECES), max_size=14).map("".join))
def test_secret_patterns_match_plain_patterns(text):
    found = [s for s in secret_scan.secrets_in(text) if s[0] in secret_scan.BASE_KINDS]
    assert sorted(found) == sorted(plain_secrets(text))


def element(tag, content):
    size = len(content)
    head = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)
    return bytes([tag]) + head + content


@pytest.fixture(scope="module")
def key():
    """The structure of an RSA key with meaningless numbers."""
    return element(0x30, element(2, b"\0") + b"".join(element(2, bytes(range(40 + i))) for i in range(8)))


def test_encoded_keys_are_confirmed_by_structure(key):
    plain, cut = base64.b64encode(key).decode(), base64.b64encode(key[:-1]).decode()
    armoured = "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(re.findall(".{1,64}", plain)) + "\n-----END RSA PRIVATE KEY-----"
    for text, n in [(plain, 1), (cut, 0), (f"({plain})", 1), (armoured, 1), (key.hex(), 1), (key[:-1].hex(), 0), ("A" * 200, 0)]:
        assert [k for k, *_ in secret_scan.secrets_in(text)].count("private_key") == n, text[:40]


def test_keys_are_found_in_every_spelling(key):
    plain = base64.b64encode(key).decode()
    lines = re.findall(".{1,64}", plain)
    quoted = json.dumps({"private_key": "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"})
    wrapped = "\n".join(lines)
    mixed = "".join(c.upper() if i % 3 else c for i, c in enumerate(key.hex()))
    for text in (key.hex().upper(), mixed, quoted, wrapped, "\r\n  ".join(lines)):
        found = [text[a:b] for k, a, b in secret_scan.secrets_in(f"see\n{text}\nthe end") if k == "private_key"]
        assert len(found) == 1, text[:40]
    around = f"word\n{wrapped}\nthe end"
    assert [around[a:b] for k, a, b in secret_scan.secrets_in(around) if k == "private_key"] == [wrapped]
    assert not [k for k, *_ in secret_scan.secrets_in("\n".join(lines[:-1])) if k == "private_key"]


def test_signed_tokens_need_a_json_header():
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    good = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    bad = f"{part({'typ': 'nothing'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    assert ("signed_token", 3, 3 + len(good)) in list(secret_scan.secrets_in(f"a: {good} b"))
    assert not [s for s in secret_scan.secrets_in(bad) if s[0] == "signed_token"]


def test_tagger_learns_its_table_and_carries_over():
    chain = personal_data_tagger()
    unseen = {
        "ring me, phone 555-0166 please": ["local_phone"],
        "her SSN is 987-65-4320.": ["identity"],
        "was born on 04/11/1969 there": ["birth_date"],
        "IBAN NL91 2210 0417 1643 0010 5": ["account"],
        "published in 2017, version 4.2 with 120 pages": [],
        "born 12 March 1984": ["birth_date"],
        "IBAN GB29 WEST 6016 1331 9268 19 is hers": ["account"],
        "my name is Robert Jones and I": ["name"],
        "He lives at 84 Garden Street near": ["address"],
        "The bridge was opened on 7 August 1971.": [],
        "plain words only": [],
        "": [],
    }
    for text, kinds in unseen.items():
        assert [k for k, *_ in pii.personal_data([text], chain)[0]] == kinds, text


def test_data_with_words_between_digits_is_one_span():
    for data in ("12 March 1984", "GB82 WEST 1234 5698 7654 32"):
        text = f"{'born' if 'March' in data else 'IBAN'} {data}"
        assert [text[a:b] for _, a, b in pii.personal_data([text], personal_data_tagger())[0]] == [data]


def test_texts_tagged_together_or_alone_are_equal():
    chain = personal_data_tagger()
    texts = ["my name is Robert Jones", "", "plain", "Phone:\n555-0166", "IBAN DE89 3704 0044 0532 0130 00 " * 3]
    assert pii.personal_data(texts, chain) == [pii.personal_data([t], chain)[0] for t in texts]


def test_fixed_forms_leave_the_rest_of_a_tagged_span(monkeypatch):
    text = "call 555-0134 +49 30 1234567, 555-0177."
    monkeypatch.setattr(pii, "_tagged", lambda texts, chain: [[("local_phone", 5, len(text))]])
    found = [(kind, text[a:b]) for kind, a, b in pii.personal_data([text], None)[0]]
    assert found == [("phone", "+49 30 1234567"), ("local_phone", "555-0134"), ("local_phone", "555-0177")]


def test_spans_and_masks_of_odd_rows(spark):
    from pyspark.sql import functions as F

    rows = [(1, "mail é a@b.cd now", "x"), (1, "mail é a@b.cd now", "x"), (None, None, None), (2, "", None), (3, "z" * 3_000_000 + "@", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = frame.withColumn("spans", pii.find_personal_data(F.col("text"), personal_data_tagger()))
    masked = found.select("doc_id", F.size("spans"), pii.mask_spans(F.col("text"), F.col("spans")).alias("m")).collect()
    assert [tuple(r) for r in masked[:4]] == [(1, 1, "mail é [email] now")] * 2 + [(None, 0, None), (2, 0, "")]
    assert len(masked[4]["m"]) == 3_000_001
    assert frame.limit(0).select(secret_scan.scan_secrets(F.col("text"))).count() == 0
    secrets = frame.select(F.size(secret_scan.scan_secrets(F.col("text"))).alias("n")).collect()
    assert [r["n"] for r in secrets] == [0] * 5


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a." * 150_000, "1." * 150_000, "+1" * 150_000, "a" * 300_000 + "@", "1 " * 20_000):
        pii.personal_data([text], personal_data_tagger())
        list(secret_scan.secrets_in(text))


def test_time_grows_with_the_length_of_the_text(key):
    """Many keys, and many false starts of long keys, in one text."""
    armoured = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(re.findall(".{1,64}", base64.b64encode(key + b"\0\0").decode())) + "\n-----END PRIVATE KEY-----\n"
    plain = "\n".join(re.findall(".{1,64}", base64.b64encode(key).decode())) + "\n"
    false_start = base64.b64encode(b"\x30\x82\xff\x00\x02\x01\x00\x02\x82\x01\x01\x00").decode() + " "

    def seconds(text):
        start = time.perf_counter()
        found = sum(k == "private_key" for k, *_ in secret_scan.secrets_in(text))
        return time.perf_counter() - start, found

    for piece, keys in ((armoured, None), (plain, 1), (false_start, 0)):
        (few, _), (many, found) = seconds(piece * 400), seconds(piece * 4_000)
        assert many < 30 * few + 0.5 and many < 10, piece[:40]
        assert keys is None or found == keys * 4_000
