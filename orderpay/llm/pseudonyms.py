"""Pseudonyms that keep the format of personal data, the same for equal values everywhere.

Every kind of value is read as a whole number in a range that its format
sets: the digits of a card, the day of a date, the characters of a secret.
A keyed Feistel network permutes that range, and the result is written back
in the same format. A permutation never maps two values to one, so equal
values stay linked across documents and different ones stay apart, while
only the key leads back. Results that are no valid value of their kind (a
day that doesn't exist, an address that isn't routable) are permuted again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.llm.tables import with_fields

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

CARD = r"(?:(?<![\w.-])|(?<=\d-))\d(?:[ -]?\d){12}"
OTHER_NUMBER = r"[ ](?:\d{1,3}(?:\.\d{1,3}){3}|\d{4}[/-]\d\d[/-]\d\d|\d\d[/.]\d\d[/.]\d{4}|\d{3}-\d{2,3}-\d{4})(?!\w)"
DIGITS = re.compile(r"\d+")
DIGIT_GROUPS = re.compile(rf"\d+(?:(?!{OTHER_NUMBER})[ -]\d+){{0,37}}(?!\w|-(?!\d))")
CARD_LAYOUTS = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4)}
COUNTRY = r"(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)(?:[ ]?\(0\))?"
PHONE = (
    r"(?<![\w.])(?:\+?1[ .-]?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}"
    rf"|[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{{4}}|{COUNTRY}(?:(?!{OTHER_NUMBER})[ ./-]?\(?\d\)?){{6,12}})(?!\w)"
)
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
NETWORK = r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
DATE = (
    r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}"
    rf"|(?:{'|'.join(MONTHS)}) \d\d?, \d{{4}}|\d\d? (?:{'|'.join(MONTHS)}) \d{{4}})(?![\w/-])"
)
SOCIAL = r"(?<![\w-])(?:\d{3}-\d\d-\d{4}|(?<!\d )\d{3} \d\d \d{4}(?! \d))(?![\w-])"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d\d(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w)"
SECRET = r"""(?<!\w)AKIA[A-Z0-9]{16}(?!\w)|(?i:(?<=password=)|(?<=token=)|(?<=token = ")|(?<=token=")|(?<=secret=)|(?<=api_key=))[\w/+-]{8,}"""
MAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+"
NUMBERS = re.compile("|".join(f"(?P<{k}>{v})" for k, v in (
    ("secret", SECRET), ("account", ACCOUNT), ("network", NETWORK), ("date", DATE), ("address", ADDRESS), ("social", SOCIAL), ("phone", PHONE), ("card", CARD))))
MAILS = re.compile(MAIL)
COUNTRY_CODE = re.compile(COUNTRY)
MAY_HOLD_NUMBERS = re.compile(r"\d|AKIA|(?i:password|token|secret|api_key)")


def permuted(value: int, size: int, key: bytes) -> int:
    """Where a keyed permutation of ``range(size)`` sends ``value``.

    A balanced Feistel network permutes the next range that is a power of
    four; steps that leave ``range(size)`` are followed until they return.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            text = turn.to_bytes(1, "big") + size.to_bytes(40, "big") + right.to_bytes(40, "big")
            left, right = right, left ^ (int.from_bytes(hashlib.blake2b(text, key=key, digest_size=40).digest(), "big") & mask)
        value = left << half | right
        if value < size:
            return value


def spelled(text: str, key: bytes) -> str:
    """Permute letters and digits of ``text`` within their class; other characters stay."""
    classes = [next((c for c in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if x in c), "") for x in text]
    value, size = 0, 1
    for char, own in zip(text, classes, strict=True):
        if own and size < 2**300:
            value, size = value * len(own) + own.index(char), size * len(own)
        elif own:  # a very long value is permuted in parts, each keyed by what comes before it
            split = len(text) // 2
            return spelled(text[:split], key) + spelled(text[split:], hashlib.blake2b(text[:split].encode(), key=key).digest())
    value = permuted(value, size, key) if size > 1 else value
    result = []
    for char, own in zip(reversed(text), reversed(classes), strict=True):
        if own:
            value, at = divmod(value, len(own))
            char = own[at]
        result.append(char)
    return "".join(reversed(result))


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = [int(d) * 2 if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def refilled(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    fresh = iter(digits)
    return re.sub(r"\d", lambda _: next(fresh), text)


def _numeric(digits: str, key: bytes, valid: Callable[[str], bool]) -> str:
    while True:
        digits = str(permuted(int(digits), 10 ** len(digits), key)).zfill(len(digits))
        if valid(digits):
            return digits


def card_end(text: str, start: int) -> int | None:
    """Where the card number ends that begins at ``start``, or None if none does.

    Other digits may stand around a card, such as its expiry date, so every
    run of whole digit groups is tried. Usual layouts come first, then longer
    runs; a run gives way to a better one that overlaps it.
    """
    whole = DIGIT_GROUPS.match(text, start)
    groups = [(start + m.start(), start + m.end()) for m in DIGITS.finditer(whole[0])] if whole else []
    best: tuple | None = None
    for first, (begin, _) in enumerate(groups):
        if first and (best is None or begin >= best[-1]):
            break
        digits = ""
        for last in range(first, len(groups)):
            digits += text[slice(*groups[last])]
            if len(digits) > 19:
                break
            if len(digits) < 13 or check_digit(digits[:-1]) != digits[-1]:
                continue
            sizes = tuple(b - a for a, b in groups[first : last + 1])
            rank = (len(sizes) > 1 and sizes not in CARD_LAYOUTS, -len(digits))
            if best is None or rank < best[0]:
                if first:
                    return None
                best = (rank, groups[last][1])
    return best and best[1]


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    body = _numeric(digits[:-1], key, lambda d: d[0] != "0")
    return refilled(text, body + check_digit(body))


def _phone(text: str, key: bytes) -> str:
    def shape(d: str) -> tuple[str, bool]:
        return min(d[0], "2"), d[3] > "1"

    digits = re.sub(r"\D", "", text)
    country = COUNTRY_CODE.match(text)
    own = len(re.sub(r"\D", "", country[0])) if country else len(digits) - 10
    return refilled(text, digits[:own] + _numeric(digits[own:], key, lambda d: shape(d) == shape(digits[own:])))


def _social(text: str, key: bytes) -> str | None:
    def valid(d: str) -> bool:
        return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

    digits = re.sub(r"\D", "", text)
    return refilled(text, _numeric(digits, key, valid)) if valid(digits) else None


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")) or not 0 < parts[0] < 224:
        return None
    value = int.from_bytes(bytes(parts), "big")
    while True:
        value = permuted(value, 2**32, key)
        if 0 < value >> 24 < 224:
            return ".".join(map(str, value.to_bytes(4, "big")))


def _network(text: str, key: bytes) -> str | None:
    """An IPv6 address with its first group kept, which says what kind of address it is."""
    try:
        value = int(ipaddress.IPv6Address(text))
    except ValueError:
        return None
    kept = value >> 112
    return str(ipaddress.IPv6Address(kept << 112 | permuted(value & (1 << 112) - 1, 1 << 112, key))) if kept else None


def _account_rest(text: str) -> int:
    """The rest by 97 of an account number (IBAN), which is 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number ends that begins at ``start``: ``end``, or before a last group that doesn't belong to it."""
    while end - start > 14:
        if _account_rest(text[start:end].replace(" ", "")) == 1:
            return end
        end = text.rfind(" ", start, end)
    return None


def _account(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    body = spelled(plain[4:], key)
    fresh = iter(f"{plain[:2]}{98 - _account_rest(plain[:2] + '00' + body):02}{body}")
    return "".join(" " if c == " " else next(fresh) for c in text)


DATE_FORMS = ["%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]


def _date(text: str, key: bytes) -> str | None:
    for form in DATE_FORMS:
        try:
            day = dt.datetime.strptime(text, form).date().toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        fresh = dt.date.fromordinal(FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key)).strftime(form)
        return re.sub(r"(?<!\d)0(?=\d )|(?<!\d)0(?=\d,)", "", fresh) if "%B" in form else fresh
    return None


def _secret(text: str, key: bytes) -> str:
    return "AKIA" + spelled(text[4:], key) if text.startswith("AKIA") else spelled(text, key)


def _mail(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    return f"{spelled(name, key)}@{host}"


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "card": _card, "phone": _phone, "social": _social, "address": _address, "date": _date, "network": _network, "account": _account, "secret": _secret, "mail": _mail,
}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if it isn't a valid value of its kind."""
    return KINDS[kind](text, hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest())


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal values replaced, and how many there were."""
    found = 0

    def replaced(kind: str, value: str) -> str:
        nonlocal found
        fresh = pseudonym(kind, value, key)
        found += fresh is not None
        return value if fresh is None else fresh

    if "@" in text:
        text = MAILS.sub(lambda m: replaced("mail", m[0]), text)
    if not MAY_HOLD_NUMBERS.search(text):
        return text, found
    parts, done = [], 0
    match = NUMBERS.search(text)
    while match:
        kind, start, end = match.lastgroup, match.start(), match.end()
        if kind == "card":
            end = card_end(text, start)
        elif kind == "account":
            end = account_end(text, start, end)
        if end is None:  # none begins here, but another value may begin at the next group of digits
            end = DIGITS.search(text, start).end() if kind == "card" else start + 2
        else:
            parts += text[done:start], replaced(kind, text[start:end])
            done = end
        match = NUMBERS.search(text, end)
    return "".join([*parts, text[done:]]), found


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by pseudonyms, and their number in ``replaced``.

    Covers payment cards, bank accounts (IBAN), phone numbers (North American,
    and those of all countries with their country code), social security
    numbers, IPv4 and IPv6 addresses, dates in numbers or with English month
    names, e-mail addresses, and access keys, tokens and passwords. All other
    columns and rows stay as they are; a NULL text stays NULL.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("struct<text string, replaced int>")
    def replace(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else pseudonymise(t, secret) for t in text], columns=["text", "replaced"])

    return with_fields(docs, replace("text"), ["text", "replaced"])
