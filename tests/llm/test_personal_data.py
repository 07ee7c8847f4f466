"""Personal data against plain patterns, with odd and very long texts. All items are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from fleetfold.llm.personal_data import (KINDS, find_personal_data, mask_personal_data, masked, passes_luhn,
                                         personal_data, personal_data_spans)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["a@b.c", "@", ".", "1", "25", "255.", "1.2.3.4", "300.1.1.1", "00000", "4111 1111 1111 1111",
          "4111-1111-1111-1111", "4111111111111111", "+", "+1 (202) 555-0100", "-", " ", "é", "👍", "x", "_", "%",
          "(", ")", "\n", "@a.b", "iban ", "://"]


def by_pattern(text: str) -> list[tuple[int, int, int]]:
    def valid(kind: str, item: str) -> bool:
        digits = re.sub("[^0-9]", "", item)
        return {"email": True, "ip": kind == "ip" and all(int(part) < 256 for part in item.split(".")),
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
    return [(KINDS.index(kind), m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid(kind, m[0])]


def test_same_items_as_the_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choices(PIECES, k=draw.randrange(14)))
        assert [item for item in personal_data(text) if item[0] < 4] == by_pattern(text), text


@pytest.mark.parametrize("text, kind, item", [
    ("IBAN: DE89 3704 0044 0532 0130 00 is", "iban", "DE89 3704 0044 0532 0130 00"),
    ("iban GB82WEST12345698765432.", "iban", "GB82WEST12345698765432"),
    ("Account number: 123456789", "account", "123456789"),
    ("SSN 123-45-6789", "ssn", "123-45-6789"),
    ("https://bob:pw@host/x", "login", "bob:pw"),
])
def test_items_after_a_cue(text, kind, item):
    assert [(KINDS[k], text[a:b]) for k, a, b in personal_data(text)] == [(kind, item)]


def test_wrong_check_digits_and_plain_numbers_stay():
    assert not any(map(personal_data, ["IBAN DE88 3704 0044 0532 0130 00", "my account is 5", "SSN 000-45-6789", None, ""]))


def test_overlapping_items_are_masked_once():
    assert masked("go to https://bob:pw@host.example/x, a@b.cd!") == "go to https://[login]/x, [email]!"


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "+1", "+1 ", "a@b.c ", "iban ", "://a"])
def test_long_texts_take_time_in_proportion(unit):
    began = time.process_time()
    personal_data(unit * (1_000_000 // len(unit)))
    assert time.process_time() - began < 20


def test_rows_of_all_kinds(spark):
    rows = [(1, "x@y.zz 10.0.0.1", "t"), (2, None, None), (None, "x@y.zz", ""), (1, "x@y.zz 10.0.0.1", "t"), (3, "", "t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, items string")
    assert [len(r["items"]) for r in find_personal_data(docs).collect()] == [2, 0, 1, 2, 0]
    found = personal_data_spans(docs).collect()
    assert found[0].spans == "email:0:6,ip:7:15" and (found[0].n_email, found[0].n_ip) == (1, 1)
    assert mask_personal_data(docs).collect()[0] == (1, "[email] [ip]", "t")
    assert mask_personal_data(docs).columns == docs.columns and find_personal_data(docs.limit(0)).isEmpty()
