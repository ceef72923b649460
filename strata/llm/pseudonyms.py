"""Personal data replaced by keyed pseudonyms of the same format.

E-mail addresses, telephone numbers, network addresses, payment card and bank account numbers and
dates are recognised by pattern and validated. A keyed Feistel permutation then maps each value to
another valid one of its format. It is one to one, so equal values stay equal in all documents.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), 73_049
CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
ALPHABET = {c: letters for letters in CLASSES for c in letters}
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![\d.-])(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)(?![\d-]|\.\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d])",
    "phone": r"(?<![\w+])(?:\+[1-9](?:[ ./()-]{0,3}\d){6,17}|(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
}
KINDS = list(PATTERNS)
SINGLE = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)
#: Kinds written in groups, and where a group ends within a value.
GROUPED = {"iban", "card", "phone"}
GROUP_END = re.compile(r"(?<=[A-Z0-9])[^A-Z0-9]")
#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
#: Least and most digits after the country code, and for countries not listed.
NATIONAL = {
    **dict.fromkeys(["+1", "+7", "+30", "+52", "+90", "+91", "+98"], (10, 10)),
    **dict.fromkeys(["+27", "+31", "+33", "+34", "+40", "+41", "+48", "+56", "+61", "+93", "+94", "+351", "+380", "+420", "+421", "+966"], (9, 9)),
    **dict.fromkeys(["+45", "+47", "+65", "+370", "+371", "+386", "+852"], (8, 8)),
    **dict.fromkeys(["+32", "+36", "+51", "+66", "+385", "+971", "+972"], (8, 9)),
    **dict.fromkeys(["+44", "+81", "+84", "+92"], (9, 10)),
    **dict.fromkeys(["+54", "+55", "+86"], (10, 11)),
}
ANY_NATIONAL = (6, 12)


def permute(digits: list[int], radices: list[int], key: bytes, use: str) -> list[int]:
    """A keyed permutation of mixed-radix numbers, by alternating Feistel rounds on their two halves."""
    half = len(digits) // 2
    sizes, halves = [1, 1], [0, 0]
    for k, (digit, radix) in enumerate(zip(digits, radices, strict=True)):
        side = int(k >= half)
        halves[side], sizes[side] = halves[side] * radix + digit, sizes[side] * radix
    for turn in range(ROUNDS):
        side = turn % 2
        message = f"{use}|{radices}|{turn}|{halves[1 - side]}".encode()
        width = sizes[side].bit_length() // 8 + 9
        drawn = hashlib.shake_256(hmac.digest(key, message, "sha256")).digest(width)
        halves[side] = (halves[side] + int.from_bytes(drawn, "big")) % sizes[side]
    out = []
    for k in range(len(digits) - 1, -1, -1):
        side = int(k >= half)
        halves[side], digit = divmod(halves[side], radices[k])
        out.append(digit)
    return out[::-1]


def _characters(text: str, key: bytes, use: str) -> str:
    """Digits become digits and letters letters of their case; everything else stays."""
    places = [k for k, c in enumerate(text) if c in ALPHABET]
    out = list(text)
    alphabets = [ALPHABET[text[k]] for k in places]
    drawn = permute([a.index(text[k]) for k, a in zip(places, alphabets, strict=True)], [len(a) for a in alphabets], key, use)
    for k, alphabet, digit in zip(places, alphabets, drawn, strict=True):
        out[k] = alphabet[digit]
    return "".join(out)


def luhn(digits: str) -> int:
    """The check digit that belongs after the digits of a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(digits) < 13 or luhn(digits[:-1]) != int(digits[-1]):
        return None
    drawn = _characters(digits[:-1], key, "card")
    rest = iter(drawn + str(luhn(drawn)))
    return re.sub(r"\d", lambda _: next(rest), text)


def _iban_rest(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if len(plain) < 12 or _iban_rest(plain[:2], plain[4:]) != int(plain[2:4]):
        return None
    account = _characters(plain[4:], key, f"iban {plain[:2]}")
    rest = iter(f"{plain[:2]}{_iban_rest(plain[:2], account):02d}{account}")
    return "".join(c if c == " " else next(rest) for c in text)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    return ".".join(map(str, permute(parts, [256] * 4, key, "ip"))) if max(parts) < 256 else None


def _shape(parts: list[str]) -> list[tuple[int, bool]]:
    """Widths of the parts of a date, and which of them can't be a month."""
    return [(len(part), int(part) > 12) if len(parts[0]) < 4 else (len(part), False) for part in parts]


def _date(text: str, key: bytes) -> str | None:
    """Another date in the same order, widths and separators.

    Where day and month could be either, slashes mean month first, dots and hyphens day first. Such
    dates only become others that could be either, so that no two dates get one pseudonym.
    """
    parts, marks = re.findall(r"\d+", text), re.findall(r"\D", text)
    if marks[0] != marks[1]:
        return None
    day_first = int(parts[0]) > 12 or (marks[0] != "/" and int(parts[1]) <= 12)
    order = [0, 1, 2] if len(parts[0]) == 4 else [2, 1, 0] if day_first else [2, 0, 1]
    try:
        day = date(*(int(parts[k]) for k in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    pair = [*divmod(day, 367)]
    while True:
        pair = permute(pair, [DAYS // 367 + 1, 367], key, "date")
        if pair[0] * 367 + pair[1] < DAYS:
            drawn = date.fromordinal(FIRST_DAY + pair[0] * 367 + pair[1])
            new = [""] * 3
            for k, number in zip(order, (drawn.year, drawn.month, drawn.day), strict=True):
                new[k] = f"{number:0{len(parts[k])}d}"
            if _shape(new) == _shape(parts):
                return marks[0].join(new)


def _email(text: str, key: bytes) -> str:
    name, ending = text.rsplit(".", 1)
    return f"{_characters(name, key, 'email')}.{ending}"


def _phone(text: str, key: bytes) -> str | None:
    """Country code and a trunk zero in brackets stay; international numbers need a length that their country has."""
    code = COUNTRY.match(text)
    country = code[0] if code else ""
    rest = text[len(country) :]
    trunk = re.match(r"[ ./-]?\(0\)|", rest)[0]
    least, most = NATIONAL.get(country, ANY_NATIONAL)
    if country and not least <= sum(c.isdigit() for c in rest[len(trunk) :]) <= most:
        return None
    return country + trunk + _characters(rest[len(trunk) :], key, f"phone {country}")


MAKERS: dict[str, Callable[[str, bytes], str | None]] = {"email": _email, "iban": _iban, "date": _date, "ip": _ip, "card": _card, "phone": _phone}


@lru_cache(maxsize=50_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """Another valid value of the same format, or None if this one isn't valid."""
    return MAKERS[kind](value, key)


def valid_at(text: str, start: int, kind: str, key: bytes) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the valid value at ``start``, looking from ``kind`` on.

    A number may be followed by others that look like further groups of it, so shorter lengths are
    tried at the borders of its groups, the longest first.
    """
    for name in KINDS[KINDS.index(kind) :]:
        if match := SINGLE[name].match(text, start):
            value = match[0]
            borders = [m.start() for m in GROUP_END.finditer(value)] if name in GROUPED else []
            for end in [len(value), *reversed(borders)]:
                if (new := pseudonym(name, value[:end], key)) is not None:
                    return name, start + end, new
    return None


def _replacer(key: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(text: str | None) -> tuple[str | None, list[dict]]:
        parts, found, done = [], [], 0
        match = PATTERN.search(text or "")
        while match:
            start = match.start()
            if valid := valid_at(text, start, match.lastgroup, key):
                kind, end, new = valid
                parts += [text[done:start], new]
                done = end
                found.append({"kind": kind, "start": start, "end": end})
            match = PATTERN.search(text, done if valid else start + 1)
        return ("".join([*parts, text[done:]]) if found else text), found

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = [one(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "text", "found"])

    return replaced


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id, text, found`` for every row of ``docs`` (``doc_id, text``), with pseudonyms in the text.

    ``found`` lists kind, start and end of each replaced value in the original text, in characters
    from 0. Values that fail their validation (check digits, calendar, range) stay, as do
    dates outside 1900 to 2099. Null stays null.
    Repeated rows are handled each, other columns are ignored, and an empty table gives an empty
    result. Whoever has ``key`` can reverse the pseudonyms, so keep it secret.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_replacer(key), "doc_id long, text string, found array<struct<kind: string, start: long, end: long>>")


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms, under the key in ``PSEUDONYM_KEY`` or else a new random one."""
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or os.urandom(32)
    return pseudonymise(read_table(spark, tables_dir, "documents"), key)
