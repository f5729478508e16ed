"""Format-preserving pseudonyms for personal numbers and dates.

Card numbers, account numbers, telephone numbers, IP addresses, e-mail names and dates are
found by pattern and validated. Each is replaced by a value of the same format: the value is
numbered within its format, the number is permuted by a keyed Feistel network, and the
permutation is repeated until the result is valid again. A permutation never maps two values
to one, so equal values stay equal, and different ones different, across all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import AddressValueError, IPv4Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
PATTERN = re.compile(
    r"(?<![\w.+-])(?:"
    r"(?P<email>[\w.+-]++(?=@[\w-]++\.\w))"
    r"|(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?P<date>\d{4}-\d\d-\d\d|\d{1,2}([./-])\d{1,2}\5\d{4})(?!\w|[-/.]\d)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?!\w|[-.]\d)"
    r"|(?P<phone>\+\d{10,15}|\+?(?:\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}|\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})?[ .-]?\d{4,12})(?!\w|[-.]\d)"
    r")"
)

#: The usual ways to write a card number.
CARD = re.compile(r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5})(?!\d)")
#: Numbers written in groups of thousands, and postal codes: not telephone numbers.
PLAIN_NUMBER = re.compile(r"\d{1,3}(?:([ .])\d{3})(?:\1\d{3})*|\d{5}-\d{4}")
#: Country code of a telephone number: followed by a separator, or told by its first digits.
COUNTRY = re.compile(r"\+\d{1,3}(?=[ .(-])|\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")


def permuted(value: int, size: int, key: bytes, format_name: str) -> int:
    """A keyed one-to-one mapping of 0 to ``size`` - 1 onto itself."""
    side = isqrt(size - 1) + 1 if size > 1 else 1
    while True:
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            mask = blake2b(f"{format_name}|{size}|{turn}|{right}".encode(), key=key).digest()
            left, right = right, (left + int.from_bytes(mask, "big")) % side
        value = left * side + right
        if value < size:
            return value


def _letters(text: str, key: bytes, name: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """``text`` with its ASCII letters and digits permuted as one number; all other characters stay."""
    bases = [("0", 10) if "0" <= c <= "9" else ("A", 26) if "A" <= c <= "Z" else ("a", 26) if "a" <= c <= "z" else (c, 1) for c in text]
    size, value = 1, 0
    for c, (first, base) in zip(text, bases, strict=True):
        size, value = size * base, value * base + ord(c) - ord(first)
    shape = "".join(f if b > 1 else "." for f, b in bases)
    while True:
        value = rest = permuted(value, size, key, f"{name}|{shape}")
        out = []
        for first, base in reversed(bases):
            rest, digit = divmod(rest, base)
            out.append(chr(ord(first) + digit))
        found = "".join(reversed(out))
        if valid(found):
            return found


def luhn_valid(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in digits[1::2]) % 10


def account_valid(number: str) -> bool:
    """Check digits of an international bank account number."""
    plain = number.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _spaced(text: str, key: bytes, name: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """``text`` with other letters and digits; the same ones get the same ones whatever stands between them."""
    new = iter(_letters("".join(c for c in text if c.isalnum()), key, name, valid))
    return "".join(next(new) if c.isalnum() else c for c in text)


def _new_date(text: str, key: bytes) -> str | None:
    parts = re.split(r"([./-])", text)
    numbers = [int(x) for x in parts[::2]]
    orders = [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]  # places of year, month and day
    for order in orders:
        try:
            day = date(*(numbers[i] for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < DAYS:
            new = date.fromordinal(FIRST_DAY + permuted(day, DAYS, key, "date"))
            values = dict(zip(order, (new.year, new.month, new.day), strict=True))
            width = min(len(part) for part in parts[::2])  # 1 where days and months have no leading zero
            return parts[1].join(f"{values[i]:0{4 if i == order[0] else width}d}" for i in range(3))
    return None


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if ``text`` isn't a valid one of its kind.

    It doesn't depend on blanks, hyphens, the case of an e-mail name or the script of the
    digits, and takes these over.
    """
    if not text.isascii() and (digit := re.search(r"(?![0-9])\d", text)):
        plain = re.sub(r"\d", lambda d: str(int(d[0])), text)
        zero = ord(digit[0]) - int(digit[0])
        new = pseudonym(kind, plain, key)
        return new and new.translate({ord("0") + d: zero + d for d in range(10)})
    if kind == "email":
        small = "".join(c.lower() if c.isascii() else c for c in text)
        return "".join(n.upper() if "A" <= c <= "Z" else n for c, n in zip(text, _letters(small, key, kind), strict=True))
    if kind == "account":
        if not account_valid(text):
            return None
        return text[:2] + _spaced(text[2:], key, kind + text[:2], lambda x: account_valid(text[:2] + x))
    if kind == "address":
        try:
            return str(IPv4Address(permuted(int(IPv4Address(text)), 1 << 32, key, kind)))
        except AddressValueError:
            return None
    if kind == "date":
        return _new_date(text, key)
    if kind == "card":
        return _spaced(text, key, kind, luhn_valid) if luhn_valid(text) else None
    if PLAIN_NUMBER.fullmatch(text):
        return None
    prefix = COUNTRY.match(text)[0]
    return prefix + _spaced(text[len(prefix) :], key, kind) if 7 <= sum(c.isdigit() for c in text) <= 15 else None


def personal_values(text: str, key: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and pseudonym of each valid value in ``text``, in order.

    A match may take in digits or words next to a value. So a card number in its usual form
    goes first; where a match isn't valid, its beginnings up to a blank or hyphen are tried,
    the longest first, and then the search goes on from its next group. Parts of what looks
    like a card or account number but isn't valid don't count as telephone numbers.
    """
    at = closed = 0
    while match := PATTERN.search(text, at):
        start, found, new = match.start(), match, None
        if match.lastgroup == "card" and (card := CARD.search(match[0])):
            if luhn_valid(card[0]):
                found = PATTERN.match(text, start + card.start(), start + card.end()) or match
            elif not luhn_valid(match[0]):
                closed = max(closed, start + card.end())
        while found:
            if found.start() >= closed or found.lastgroup not in ("card", "phone") or CARD.fullmatch(found[0]):
                new = pseudonym(found.lastgroup, found[0], key)
            if new is not None:
                break
            cut = max(found[0].rfind(" "), found[0].rfind("-"))
            found = PATTERN.match(text, start, start + cut) if cut > 0 else None
        if found:
            yield found.lastgroup, found.start(), found.end(), new
            at = found.end()
        else:
            if match.lastgroup == "account" or PLAIN_NUMBER.fullmatch(match[0]):
                closed = max(closed, match.end())
            gap = re.search("[ -]", match[0])
            at = start + gap.end() if gap else match.end()


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``pseudonyms``: kind, start and length in the new text.

    The same ``key`` (1 to 64 bytes, kept secret) gives the same pseudonyms in every run; an
    empty one is refused, since anyone could undo its pseudonyms. A
    null text stays null and has none. A column named ``pseudonyms`` is replaced.
    """

    if not key:
        raise ValueError("pseudonyms need a secret key")

    @F.arrow_udf("struct<text: string, found: array<struct<kind: string, start: bigint, length: bigint>>>")
    def replaced(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            out, found, done, size = [], [], 0, 0
            for kind, start, end, new in personal_values(value or "", key):
                before = value[done:start]
                found.append({"kind": kind, "start": size + len(before), "length": len(new)})
                out += [before, new]
                size, done = size + len(before) + len(new), end
            rows.append({"text": None if value is None else "".join([*out, value[done:]]), "found": found})
        found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        return pa.array(rows, pa.struct([("text", pa.string()), ("found", found_type)]))

    return docs.withColumn("_new", replaced(text)).withColumns({text: F.col("_new.text"), "pseudonyms": F.col("_new.found")}).drop("_new")
