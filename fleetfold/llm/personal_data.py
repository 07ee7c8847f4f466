"""Personal data in text: addresses, card and account numbers, phones and logins.

An Aho-Corasick automaton reads each text once and stops at anchors: at-signs, schemes, plus signs,
digits and words such as "IBAN". From an anchor, a small parser of its kind finds where the item
starts and ends and validates it. Each kind remembers where its last item ended, so the items of a kind
never overlap and no character is read twice by the same parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .texts import row_slices

KINDS = ("email", "ip", "card", "phone", "iban", "account", "ssn", "login")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_REST_OF_IP = re.compile(r"\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LABEL = r"(?: ?(?:number|no\.?|nr\.?))?[ :#=]{0,3}"
_IBAN = re.compile(_LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+)(?![A-Za-z0-9])", re.I)
_ACCOUNT = re.compile(_LABEL + r"([0-9](?:[ -]?[0-9]){7,16}+)(?![ -]?[0-9])", re.I)
_SSN = re.compile(_LABEL + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])", re.I)
_LOGIN = re.compile(r"([^\s/@?#]++)@")

Found = tuple[int, int, bool] | None


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether the two check digits of an account number with country code are right."""
    code = text.replace(" ", "").upper()
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _email(text: str, at: int, floor: int) -> Found:
    before = text[floor:at]
    start = len(before.rstrip(_LOCAL)) + floor
    domain = _DOMAIN.match(text, at) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, floor: int) -> Found:
    before = text[floor:at]
    start = len(before.rstrip(_DIGITS)) + floor
    rest = _REST_OF_IP.match(text, at) if start < at else None
    if not rest:
        return None
    parts = [part.lstrip("0") for part in (text[start:at], *rest.groups())]
    return start, rest.end(), all(len(part) < 4 and int(part or 0) <= 255 for part in parts)


def _card(text: str, at: int, floor: int) -> Found:
    stop = _NUMBER.match(text, at).end()
    digits = text[at:stop].replace(" ", "").replace("-", "") if stop - at < 40 else ""
    return at, stop, 16 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, floor: int) -> Found:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 8 <= sum(map(found[0].count, _DIGITS)) <= 15)


def _after(pattern: re.Pattern, cue: int) -> Callable[[str, int, int], Found]:
    """A parser of the number that follows a cue of ``cue`` characters."""
    def parse(text: str, at: int, floor: int) -> Found:
        found = pattern.match(text, at + cue)
        return found and (*found.span(1), True)
    return parse


def _iban(text: str, at: int, floor: int) -> Found:
    found = _IBAN.match(text, at + 4)
    code = found[1] if found else ""
    while code and not passes_iban(code):  # the last groups may be words that follow
        code = code.rpartition(" ")[0]
    return (found.start(1), found.start(1) + len(code), True) if code else None


@cache
def _automaton() -> ahocorasick.Automaton:
    """Anchors with the kind and parser that each one calls."""
    anchors = {"@": ("email", _email), "+": ("phone", _phone), "://": ("login", _after(_LOGIN, 3))}
    anchors |= {f".{d}": ("ip", _ip) for d in _DIGITS} | {d: ("card", _card) for d in _DIGITS}
    for cue, kind, parser in (("iban", "iban", _iban), ("account", "account", _after(_ACCOUNT, 7)),
                              ("acct", "account", _after(_ACCOUNT, 4)), ("ssn", "ssn", _after(_SSN, 3))):
        anchors |= {spelled: (kind, parser) for spelled in (cue, cue.upper(), cue.capitalize())}
    automaton = ahocorasick.Automaton()
    for anchor, (kind, parser) in anchors.items():
        automaton.add_word(anchor, (len(anchor) - 1, KINDS.index(kind), parser))
    automaton.make_automaton()
    return automaton


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of each item, in code points, by kind and start."""
    found, floors = [], [0] * len(KINDS)
    for last, (back, kind, parser) in _automaton().iter(text or ""):
        at = last - back
        if at < floors[kind]:
            continue
        item = parser(text, at, floors[kind])
        floors[kind] = max(at + 1, item[1]) if item else at + 1
        if item and item[2]:
            found.append((kind, item[0], item[1]))
    found.sort()
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi in row_slices(batch["text"]):
            rows = [personal_data(text) for text in batch["text"].slice(lo, hi - lo).to_pylist()]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            kind, start, stop = np.array([item for row in rows for item in row], np.int64).reshape(-1, 3).T
            spans = pa.StructArray.from_arrays([pa.array(kind.astype(np.int32)), pa.array(start), pa.array(stop)],
                                               ["kind", "start", "stop"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, hi - lo), pa.ListArray.from_arrays(ends, spans)],
                                             ["doc_id", "items"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, items`` of every row of ``docs`` (``doc_id``, ``text``); ``items`` has the ``kind`` (its
    place in ``KINDS``), ``start`` and ``stop`` of each item, in code points.

    Null counts as empty text, without items. Rows are independent: null and repeated ids keep their
    rows, and other columns are ignored. Time grows with a text's length, however it is made up.
    """
    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(_find, "doc_id bigint, items array<struct<kind:int,start:bigint,stop:bigint>>"))


def masked(text: str | None) -> str | None:
    """The text with each item, or run of overlapping ones, replaced by its kind in brackets."""
    items = sorted(personal_data(text), key=lambda item: (item[1], item[0]))
    if not items:
        return text
    pieces, at = [], 0
    for kind, start, stop in items:
        if start >= at:
            pieces += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, stop)
    return "".join([*pieces, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by marks; all rows and columns stay."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for lo, hi in row_slices(batch["text"]):
                part = batch.slice(lo, hi - lo)
                texts = pa.array([masked(text) for text in part["text"].to_pylist()], part.schema.field(place).type)
                yield part.set_column(place, part.schema.field(place), texts)
    return docs.mapInArrow(mask, docs.schema)


def _listed(items: Column) -> Column:
    """``kind:start:end`` of each item, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(items, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Counts and places per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    n_iban, n_account, n_ssn, n_login``. The digest covers the first four kinds, ``spans`` all."""
    count = lambda k: F.size(F.filter("items", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{KINDS[k]}")
    first = F.filter("items", lambda s: s["kind"] < 4)
    return find_personal_data(docs).select(
        "doc_id", *map(count, range(4)), F.sha2(_listed(first).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("items")).alias("spans"), *map(count, range(4, len(KINDS))))
