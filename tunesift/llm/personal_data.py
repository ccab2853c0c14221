"""Personal data in texts: short anchors found in one pass, then parsed where they stand.

An Aho-Corasick automaton reads every text once and stops at anchors: at-signs, plus signs, digits, the "://" of
addresses and words that announce an identifier, such as "iban" or "token". At each anchor a small parser finds the
borders of the e-mail address, number or account to both sides and checks it: labels of a domain, the parts of
an IP address, the check digit of a card, the remainder of an IBAN. A parser never reads on from behind its own last find,
so the work is linear in the length of a text.

Nulls: a null or empty text has no finds. Null and repeated ids are rows of their own. An empty table gives no rows.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tunesift.llm.batches import schema_with, slices

#: Kinds of finds, in the order in which finds with the same start are listed.
CONTACT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CONTACT_KINDS, "account", "url")
#: Words before an account number, password or key; all lower-case, upper-case or with a first capital.
CUES = ("account", "api key", "api_key", "apikey", "iban", "passport", "password", "secret", "ssn", "token")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_SCHEME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AUTHORITY = re.compile(r"[^\s/?#\"'<>@]++@[A-Za-z0-9.:\[\]-]++")
_ASSIGNED = re.compile(r"""(?:[ ]?(?:number|no\.?|id|key))?["']?\s{0,3}[:=#]\s{0,3}["']?([^\s"'<>,;]{8,})""", re.IGNORECASE)
_IBAN = re.compile(r"[\s:=#\"']{0,4}([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789")]:
        found.add_word(text, (kind, len(text)))
    for cue in CUES:
        for text in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(text, ("cue", len(text)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as in card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether an account number of 15 to 34 characters has the right remainder by 97."""
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def find_in(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all finds in code points, ``end`` exclusive, by start and then kind.

    Finds of one kind don't overlap: the leftmost counts, and a number that fails its check is passed over.
    """
    finds, after = [], dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            finds.append((start, KINDS.index(kind), end))

    for last, (anchor, size) in _anchors().iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= after["card"] and (found := _CARD.match(text, at)):
                digits = found[0].replace(" ", "").replace("-", "")
                take("card", at, found.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
            if at >= after["ip"]:
                if found := _IP.match(text, at):
                    parts = [part.lstrip("0") or "0" for part in found.groups()]
                    take("ip", at, found.end(), all(len(part) < 4 and int(part) <= 255 for part in parts))
                else:
                    after["ip"] = _DIGITS.match(text, at).end()
        elif anchor == "at":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                take("email", start, found.end())
        elif anchor == "plus":
            if found := _PHONE.match(text, at):
                take("phone", at, found.end(), 9 <= sum(c.isdigit() for c in found[0]) <= 15)
        elif anchor == "scheme":
            start = at
            while start > after["url"] and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (found := _AUTHORITY.match(text, at + size)):  # a name or password before the host
                take("url", start, found.end())
        elif at >= after["account"] and not (at and text[at - 1].isalpha()):
            if (found := _IBAN.match(text, last + 1)) and passes_iban(found[1]):
                take("account", found.start(1), found.end(1))
            elif (found := _ASSIGNED.match(text, last + 1)) and any(c.isdigit() for c in found[1]):
                take("account", found.start(1), found.end(1))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(finds)]


def mask(text: str, finds: list[tuple[int, str, int]]) -> str:
    """The text with the name of its kind in place of each find; of overlapping ones the first is named."""
    parts, done = [], 0
    for start, kind, end in finds:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, masked: bool = False) -> DataFrame:
    """(doc_id, spans) for each row of ``docs`` (doc_id, text), and with ``masked`` the text without its finds.

    ``spans`` is a list of (kind, start, stop) in code points, by start and then in the order of ``KINDS``.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [find_in(text) if text else [] for text in texts]
            spans = [[{"kind": kind, "start": start, "stop": end} for start, kind, end in own] for own in found]
            columns = {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, pa.list_(span))}
            if masked:
                columns["text"] = pa.array([text and mask(text, own) for text, own in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select("doc_id", "text")
    added = {"spans": "array<struct<kind:string,start:long,stop:long>>"} | ({"text": "string"} if masked else {})
    return docs.mapInArrow(find, schema_with(docs.select("doc_id"), **added))
