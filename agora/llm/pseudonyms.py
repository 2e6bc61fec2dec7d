"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves. A value
gets the same pseudonym wherever it occurs, so records stay linked across
documents; different values never share one; and who has the key can turn a
pseudonym back. Check digits are made anew, so a pseudonym passes the same
validation as the value it stands for.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator
from datetime import date
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
#: So many digits and letters are permuted as one number: its halves stay below 2^128, which a round covers.
ONE_NUMBER = 54
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()
# A year of two digits is one of these hundred.
FIRST_SHORT_YEAR = 1930
MONTHS = "January February March April May June July August September October November December".split()
MONTH = "|".join([*MONTHS, *(m[:3] for m in MONTHS)])


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The number below ``size`` that ``value`` is swapped for; ``back`` undoes it.

    An alternating Feistel network on two numbers below ``a`` and ``b`` permutes the
    ``a * b`` >= ``size`` pairs; values that land outside are permuted again until
    they fall inside, which keeps the whole a permutation.
    """
    if size < 2:
        return value
    a = isqrt(size - 1) + 1
    b = -(-size // a)
    name = f"{kind}:{size}:".encode()

    def word(turn: int, half: int) -> int:
        return int.from_bytes(hmac.digest(key, name + f"{turn}:{half}".encode(), hashlib.sha256)[:16], "big")

    while True:
        left, right = divmod(value, b)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if turn % 2:
                right = (right + sign * word(turn, left)) % b
            else:
                left = (left + sign * word(turn, right)) % a
        value = left * b + right
        if value < size:
            return value


def _long_characters(text: str, classes: list[str], key: bytes, shape: str, back: bool) -> str:
    """A Feistel network whose halves are rows of characters, for texts of any length."""
    at = [k for k, c in enumerate(classes) if c]
    sides = [at[: len(at) // 2], at[len(at) // 2 :]]
    out = list(text)
    sign = -1 if back else 1
    for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
        moved, fixed = sides[turn % 2], sides[1 - turn % 2]
        name = f"{shape}:{turn}:{''.join(out[k] for k in fixed)}".encode()
        steps = hashlib.shake_256(hmac.digest(key, name, hashlib.sha256)).digest(4 * len(moved))
        for j, k in enumerate(moved):
            step = int.from_bytes(steps[4 * j : 4 * j + 4], "big")
            out[k] = classes[k][(classes[k].index(out[k]) + sign * step) % len(classes[k])]
    return "".join(out)


def _characters(text: str, key: bytes, kind: str, back: bool) -> str:
    """Permute digits and letters in place, each within its class; the rest stays."""
    classes = [next((c for c in (DIGITS, LOWER, UPPER) if x in c), "") for x in text]
    shape = kind + "".join(c[:1] or x for x, c in zip(text, classes))
    if sum(map(bool, classes)) > ONE_NUMBER:
        return _long_characters(text, classes, key, shape, back)
    value, size = 0, 1
    for x, c in zip(text, classes):
        if c:
            value, size = value * len(c) + c.index(x), size * len(c)
    value, out = permute(value, size, key, shape, back), []
    for x, c in zip(reversed(text), reversed(classes)):
        if c:
            value, place = divmod(value, len(c))
            x = c[place]
        out.append(x)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number valid."""
    doubled = (int(x) * (2 - k % 2) for k, x in enumerate(reversed(digits)))
    return str(-sum(x - 9 * (x > 9) for x in doubled) % 10)


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in turn."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), shape)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    new = _characters(digits[:-1], key, "card", back)
    return _fill(text, new + luhn_digit(new))


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")

    def check(country: str, account: str) -> str:
        return f"{98 - int(''.join(str(int(x, 36)) for x in account + country + '00')) % 97:02d}"

    if not 15 <= len(plain) <= 34 or check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = _characters(plain[4:], key, "iban" + plain[:2], back)
    left = iter(plain[:2] + check(plain[:2], account) + account)
    return re.sub(r"\S", lambda _: next(left), text)


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Day before month, unless the numbers only make a date the other way round (then the day is over 12).

    With a day or month of one digit, dates are permuted among those written with as many digits.
    """
    numbers = re.findall(r"\d+", text)
    first, second, third = map(int, numbers)
    short = min(map(len, numbers)) == 1
    year_first = text[:4].isdigit()
    short_year = not year_first and len(numbers[2]) == 2
    if short_year:
        third = FIRST_SHORT_YEAR + (third - FIRST_SHORT_YEAR) % 100
    month_first = not year_first and second > 12
    year, month, day = (first, second, third) if year_first else (third, second, first)
    if month_first:
        month, day = day, month
    try:
        number = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < LAST_DAY - FIRST_DAY:
        return None
    while True:
        number = permute(number, LAST_DAY - FIRST_DAY, key, "date", back)
        new = date.fromordinal(FIRST_DAY + number)
        same_digits = (new.day > 9, new.month > 9) == (day > 9, month > 9)
        same_years = not short_year or 0 <= new.year - FIRST_SHORT_YEAR < 100
        if (new.day > 12 or not month_first) and (same_digits or not short) and same_years:
            break
    if year_first:
        parts = new.year, new.month, new.day
    else:
        parts = (new.month, new.day, new.year) if month_first else (new.day, new.month, new.year)
    return _fill(text, "".join(f"{part:0{len(old)}d}"[-len(old) :] for part, old in zip(parts, numbers)))


def _worded_date(text: str, key: bytes, back: bool) -> str | None:
    """A date with its month as a word; the day keeps its number of digits."""
    word = re.search("[A-Z][a-z]+", text)[0]
    day, year = re.findall(r"\d+", text)
    names = MONTHS if word in MONTHS else [m[:3] for m in MONTHS]
    try:
        number = date(int(year), names.index(word) + 1, int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < LAST_DAY - FIRST_DAY:
        return None
    while True:
        number = permute(number, LAST_DAY - FIRST_DAY, key, "date", back)
        new = date.fromordinal(FIRST_DAY + number)
        # "May" is both a name and its short form, so it only stands for itself.
        if (new.day > 9) == (int(day) > 9) and (new.month == 5) == (word == "May"):
            break
    return _fill(text.replace(word, names[new.month - 1]), f"{new.day:0{len(day)}d}{new.year}")


def _long_address(text: str, key: bytes, back: bool) -> str | None:
    """An IPv6 address: its hexadecimal digits are permuted in place."""
    digits = text.replace(":", "")
    if len(digits) < 5 or (digits != digits.lower() and digits != digits.upper()):
        return None
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    upper, value = digits != digits.lower(), int(digits, 16)
    while True:
        value = permute(value, 16 ** len(digits), key, "ipv6", back)
        new = f"{value:0{len(digits)}x}"
        if not upper or not new.isdigit():
            break
    left = iter(new.upper() if upper else new)
    return re.sub("[^:]", lambda _: next(left), text)


SPACED_PHONE = r"[2-9]\d{2} [2-9]\d{2} \d{4}"


def _phone(text: str, key: bytes, back: bool) -> str | None:
    """The country code stays."""
    head = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
    spaced, new = re.fullmatch(SPACED_PHONE, text), text[len(head) :]
    while True:
        new = _characters(new, key, "phone", back)
        if not spaced or re.fullmatch(SPACED_PHONE, new):
            return head + new


def _email(text: str, key: bytes, back: bool) -> str | None:
    name, domain = text.rsplit("@", 1)
    host, top = domain.rsplit(".", 1)
    return f"{_characters(name, key, 'name', back)}@{_characters(host, key, 'host', back)}.{top}"


SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"


def _social(text: str, key: bytes, back: bool) -> str | None:
    while True:
        text = _characters(text, key, "social", back)
        if re.fullmatch(SOCIAL, text):
            return text


def _credential(text: str, key: bytes, back: bool) -> str | None:
    """The secret itself; the name before it, or a key's type, stays."""
    head = re.match(r"AKIA|(?i:bearer)\s+|.*?[=:]\s*[\"']?", text)[0]
    return head + _characters(text[len(head) :], key, "secret", back)


# Format name, pattern, and the function that validates and permutes a match.
NAMES = r"password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key"
FORMATS: list[tuple[str, str, Callable[[str, bytes, bool], str | None]]] = [
    (
        # Comes first: a secret may hold anything, even what looks like an address.
        "credential",
        rf"(?<![\w-])(?:AKIA[A-Z0-9]{{16}}(?!\w)|(?i:bearer)[^\S\n]+[\w.~+/=-]{{16,}}"
        rf"|[\w-]*(?i:{NAMES})[^\S\n]*[=:][^\S\n]*[\"']?[^\s\"'<>]{{8,}})",
        _credential,
    ),
    ("email", r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?![\w-])", _email),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    ("ipv6", r"(?<![\w:.])(?=[^\s:]*:[^\s:]*:)[0-9A-Fa-f:]{6,39}(?![\w:])", _long_address),
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    (
        "date",
        # After a plus sign, one digit and then two are the start of a phone number.
        r"(?<![\w.-])(?!(?<=\+)\d[.-]\d\d)"
        r"(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4}|\d{1,2}/\d{1,2}/\d{2}(?!/))(?!\d|[-.]\d)",
        _date,
    ),
    ("worded date", rf"(?<!\w)(?:(?:{MONTH}) \d{{1,2}},? \d{{4}}|\d{{1,2}} (?:{MONTH}) \d{{4}})(?!\w)", _worded_date),
    ("card", r"(?<![\w-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])", _card),
    ("social", rf"(?<![\w-]){SOCIAL}(?![\w-])", _social),
    (
        "phone",
        r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
        rf"|{SPACED_PHONE})(?!\w)",
        _phone,
    ),
]

_PATTERNS = [(name, re.compile(pattern), swap) for name, pattern, swap in FORMATS]
# Whatever has none of these has no value of any format.
_ANY = re.compile(rf"@|\d[\d .()/-]{{5}}|[A-Z]{{2}}\d\d|AKIA|[A-Fa-f\d]:[A-Fa-f\d:]|(?i:bearer\s|{NAMES})|(?:{MONTH}) \d")


def _with_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with its spans (start, end, new; in order) replaced, in one pass."""
    out, at = [], 0
    for start, end, new in spans:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]])


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with each valid value replaced, and how many were; ``back`` restores them."""
    if not _ANY.search(text):
        return text, 0
    found: list[tuple[int, int, str]] = []
    left = text
    for _, pattern, swap in _PATTERNS:
        new = [(*m.span(), value) for m in pattern.finditer(left) if (value := swap(m[0], key, back)) is not None]
        if new:
            # Later formats must not run into what is already taken.
            left = _with_spans(left, [(start, end, "\0" * (end - start)) for start, end, _ in new])
            found += new
    return _with_spans(text, sorted(found)), len(found)


def pseudonymise_documents(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_replaced`` for every row.

    ``docs``: ``doc_id`` and ``text``; other columns are not read; a null text stays
    null. Replaced are e-mail and IP addresses, phone, card, bank account and social
    security numbers, dates from 1900 to 2099, passwords, tokens and access keys, if their
    check digits and ranges are valid. With ``back``, the same key restores the texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [(None, 0) if (t := text.as_py()) is None else pseudonymise(t, key, back) for text in batch.column(1)]
            texts, counts = zip(*results) if results else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], ["doc_id", "text", "n_replaced"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, n_replaced int")
