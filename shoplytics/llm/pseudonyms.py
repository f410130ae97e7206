"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A value that passes its format's own checks (card check digit, IBAN remainder, calendar date,
...) is read as a number within its format and permuted there with a keyed Feistel network.
The result is again a valid value of the same form. Equal values get equal pseudonyms in all
documents, however they are punctuated, so records stay linked; who has the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False, allowed: Callable[[int], bool] = lambda _: True) -> int:
    """Permute the allowed numbers below ``size``; ``undo`` reverses it.

    A keyed Feistel network puts all numbers in a secret order: the two halves of a number are shifted
    by hashes of each other in turn. Each number is replaced by the next allowed one in that order, so
    none stays as it is unless it is the only one.
    """
    low = math.isqrt(size - 1) + 1
    sides = (-(-size // low), low)

    def shift(other: int, turn: int) -> int:
        seed = f"{kind}:{size}:{turn}:{other}".encode()
        return int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=24).digest())

    def network(number: int, back: bool) -> int:
        halves = list(divmod(number, low))
        for turn in range(ROUNDS)[:: -1 if back else 1]:
            side = turn % 2
            move = shift(halves[1 - side], turn)
            halves[side] = (halves[side] + (-move if back else move)) % sides[side]
        return halves[0] * low + halves[1]

    place = network(value, back=False)
    while True:
        place = (place + (-1 if undo else 1)) % (sides[0] * sides[1])
        value = network(place, back=True)
        if value < size and allowed(value):
            return value


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order; all else stays in place."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in text)


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return len(digits) > 12 and digits[0] != "0" and _luhn(digits[:-1]) == int(digits[-1])


def _card(text: str, turn, allowed: Callable[[str], bool] = lambda _: True) -> str | None:
    if not _is_card(text):
        return None
    digits = _digits(text)
    middle = digits[1:-1]  # the first digit names the network

    def card(n: int) -> str:
        body = digits[0] + f"{n:0{len(middle)}d}"
        return _refill(text, f"{body}{_luhn(body)}")

    return card(turn(int(middle), 10 ** len(middle), "card", allowed=lambda n: allowed(card(n))))


def _cards(text: str, pattern: re.Pattern, turn) -> Iterator[tuple[int, int, str]]:
    """``(start, end, pseudonym)`` of the cards in a text, also beside other numbers.

    Where the longest run of digits is no card, shorter ones up to a space are tried, then later
    starts. Runs that were no card before must be none with the pseudonym either, or it could not
    be undone; for that, a card beside another number now and then gets a pseudonym of its own.
    """
    at, failed = 0, []
    while match := pattern.search(text, at):
        start, end = match.span()
        while end > start and not _is_card(text[start:end]):
            failed.append((start, end))
            end = max(text.rfind(" ", start, end), start)
        if end == start:
            at = start + 1
            continue
        beside = [(a, b) for a, b in failed if b > start]

        def allowed(card: str, start=start, end=end, beside=beside) -> bool:
            return not any(_is_card((text[a:start] + card + text[end:b])[: b - a]) for a, b in beside)

        yield start, end, _card(text[start:end], turn, allowed)
        at, failed = end, []


_NATIONAL_PHONE = r"(?:(?:\+?\d{1,2}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\d{10})"
_COUNTRY_CODE = r"\+(?:[17]|2[1-689]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[0578]\d|9[679]\d|\d\d)"


def _phone(text: str, turn) -> str | None:
    """Ten-digit numbers with area code and exchange; others only after a + and country code."""
    digits = _digits(text)
    country, local = digits[:-10], digits[-10:]
    ten_digits = re.fullmatch(_NATIONAL_PHONE, text, re.ASCII)

    def valid(n: int) -> bool:  # area code and exchange start with 2 to 9
        return n // 10**9 > 1 and n // 10**6 % 10 > 1

    if ten_digits and valid(int(local)):
        return _refill(text, f"{country}{turn(int(local), 10**10, 'phone', allowed=valid):010d}")
    code = re.match(_COUNTRY_CODE, text, re.ASCII)
    if not code or not 8 <= len(digits) <= 15:
        return None
    code = code[0][1:]
    local = digits[len(code) :]

    def same_form(n: int) -> bool:  # not to be read as a ten-digit number afterwards
        return not (ten_digits and valid(int(f"{code}{n:0{len(local)}d}"[-10:])))

    return _refill(text, f"{code}{turn(int(local), 10 ** len(local), f'phone:{code}', allowed=same_form):0{len(local)}d}")


def _social_security(text: str, turn) -> str | None:
    def valid(n: int) -> bool:
        area, group, serial = n // 10**6, n // 10**4 % 100, n % 10**4
        return area not in (0, 666) and area < 900 and group > 0 and serial > 0

    number = int(_digits(text))
    return _refill(text, f"{turn(number, 10**9, 'ssn', allowed=valid):09d}") if valid(number) else None


def _ip_address(text: str, turn) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    number = turn(int.from_bytes(bytes(parts)), 2**32, "ip")
    return ".".join(map(str, number.to_bytes(4)))


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def _iban(text: str, turn) -> str | None:
    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if int(check) != _iban_check(country, account):
        return None
    digits = _digits(account)
    account = _refill(account, f"{turn(int(digits), 10 ** len(digits), 'iban'):0{len(digits)}d}")
    fresh = iter(f"{country}{_iban_check(country, account):02d}{account}")
    return "".join(c if c == " " else next(fresh) for c in text)


def _date(text: str, turn) -> str | None:
    """Numeric dates, year first or last, with or without leading zeros.

    With the year last, the month comes first only where the second number can be no month. A date's
    pseudonym has as many digits in day and month, and a day over 12 or not, as the date itself. So it
    fits every way to write the date, and all of them get the same one.
    """
    parts = re.split(r"[-/.]", text)
    month_first = len(parts[0]) < 4 and int(parts[1]) > 12
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 0, 1) if month_first else (2, 1, 0)
    try:
        date = datetime.date(*(int(parts[i]) for i in order))
    except ValueError:
        return None

    def form(d: datetime.date) -> tuple[bool, bool, bool]:
        return d.month > 9, d.day > 9, d.day > 12

    def same_form(n: int) -> bool:
        return form(datetime.date.fromordinal(_FIRST_DAY + n)) == form(date)

    if not _FIRST_DAY <= date.toordinal() <= _LAST_DAY:
        return None
    n = turn(date.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date", allowed=same_form)
    new = datetime.date.fromordinal(_FIRST_DAY + n).timetuple()[:3]
    ordered = sorted((i, f"{number:0{len(parts[i])}d}") for i, number in zip(order, new, strict=True))
    return _refill(text, "".join(digits for _, digits in ordered))


def _email(text: str, turn) -> str | None:
    """Letters and digits before the @ are permuted among letters and digits."""
    name, at, domain = text.partition("@")
    number, size = 0, 1
    radix = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    for c, r in zip(name.lower(), radix, strict=True):
        number = number * r + (int(c) if r == 10 else ord(c) - 97 if r == 26 else 0)
        size *= r
    if size == 1:
        return None
    number, fresh = turn(number, size, f"email:{radix}"), []
    for c, r in zip(reversed(name), reversed(radix), strict=True):
        number, digit = divmod(number, r)
        fresh.append(c if r == 1 else str(digit) if r == 10 else chr((65 if c.isupper() else 97) + digit))
    return "".join(reversed(fresh)) + at + domain


# What each kind looks like. A longer number or word around it is something else.
_FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "iban": (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _iban),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _ip_address),
    "date": (r"\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4}", _date),
    "ssn": (r"\d{3}-\d{2}-\d{4}", _social_security),
    "phone": (_NATIONAL_PHONE + r"|\+\d{1,3}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,4})){2,7}", _phone),
    "card": (r"\d(?:[ -]?\d){12,18}", _card),
}
_AFTER = {"date": r"(?!(?!T\d\d:)[\w-]|\.\d)"}  # a time may follow a date
_KINDS = [
    (kind, re.compile(r"(?<![\w.+-])(?:" + form + ")" + _AFTER.get(kind, r"(?![\w-]|\.\d)"), re.ASCII), rewrite)
    for kind, (form, rewrite) in _FORMS.items()
]
_HINT = re.compile(r"[@\d]")


def rewrite_text(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, list[dict]]:
    """Replace every valid value in a text; also its ``kind``, ``start`` and ``length`` there."""
    if not text or not _HINT.search(text):
        return text, []
    permuted = partial(permute, key=key, undo=undo)

    def turn(value: int, size: int, name: str, **more) -> int:
        return permuted(value, size, kind=name, **more)

    parts: list[tuple[str, str | None]] = [(text, None)]
    for kind, pattern, rewrite in _KINDS:
        after = []
        for part, done in parts:
            end = 0
            if done is not None:
                values = ()
            elif kind == "card":
                values = _cards(part, pattern, turn)
            else:
                values = ((*match.span(), rewrite(match[0], turn)) for match in pattern.finditer(part))
            for start, stop, fresh in values:
                if fresh is not None:
                    after += [(part[end:start], None), (fresh, kind)]
                    end = stop
            after.append((part[end:], done))
        parts = after
    found, at = [], 0
    for part, kind in parts:
        if kind:
            found.append({"kind": kind, "start": at, "length": len(part)})
        at += len(part)
    return "".join(part for part, _ in parts), found


def pseudonymise(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Rewrite ``text`` in ``docs(text, ...)`` and add ``replaced``, the places of the pseudonyms.

    ``key`` (1 to 64 bytes) must stay secret; ``undo`` restores the texts with it. Null and
    empty texts stay as they are and have no places; an empty table stays empty. All other
    columns are kept, except one named ``replaced``.
    """

    @F.pandas_udf("text string, replaced array<struct<kind:string,start:int,length:int>>")
    def rewritten(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rewrite_text(text, key, undo) for text in texts], columns=["text", "replaced"])

    done = docs.withColumn("_rewritten", rewritten(F.col("text")))
    return done.withColumns({"text": F.col("_rewritten.text"), "replaced": F.col("_rewritten.replaced")}).drop("_rewritten")
