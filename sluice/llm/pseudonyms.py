"""Format-preserving pseudonyms for personal data in texts.

A found value is read as a number within the set of all values of its format and
permuted there by a keyed Feistel network. Equal values therefore get equal
pseudonyms in every document, different values different ones, and a pseudonym
passes the checks that the value passed.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import shake_256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73049  # up to the end of 2099

#: Letters and digits are permuted among those of their own kind.
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
              "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")

_MONTHS = {
    "English": "january february march april may june july august september october november december".split(),
    "French": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
    "German": "januar februar märz april mai juni juli august september oktober november dezember".split(),
    "Spanish": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split(),
}
_ALL_MONTHS = frozenset(name for names in _MONTHS.values() for name in names)

#: Telephone codes of countries: one digit, two digits, or else three.
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the integers from 0 to ``size`` - 1.

    A Feistel network permutes the next even number of bits; results outside the
    range are permuted again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for number in range(ROUNDS):
            digest = shake_256(b"%d:%s:%s:%d:%b" % (len(key), key, kind.encode(), number,
                                                    right.to_bytes(width, "big"))).digest(width)
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = (left << half) | right
        if value < size:
            return value


def _alphabet(char: str) -> str:
    for letters in _ALPHABETS:
        if char in letters:
            return letters
    return char


def _characters(text: str, key: bytes, kind: str) -> str:
    """Permute digits among digits and letters among letters of their case; the rest stays."""
    value, size = 0, 1
    for char in text:
        letters = _alphabet(char)
        value, size = value * len(letters) + letters.index(char), size * len(letters)
    if size == 1:
        return text
    value, out = permute(value, size, key, kind), []
    for char in reversed(text):
        letters = _alphabet(char)
        value, at = divmod(value, len(letters))
        out.append(letters[at])
    return "".join(reversed(out))


def _refill(shape: str, digits: str) -> str:
    """The separators of ``shape`` with other digits."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or len(set(digits)) == 1 or _luhn(digits[:-1]) != int(digits[-1]):
        return None
    # The first digit names the kind of card.
    body = digits[0] + _characters(digits[1:-1], key, "card")
    return _refill(text, body + str(_luhn(body)))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")

    def rest(country: str, body: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + country + check)) % 97

    if not 15 <= len(plain) <= 34 or rest(plain[:2], plain[4:], plain[2:4]) != 1:
        return None
    body = _characters(plain[4:], key, "iban")
    out = iter(plain[:2] + f"{98 - rest(plain[:2], body, '00'):02d}" + body)
    return "".join(c if c == " " else next(out) for c in text)


def _social(text: str, key: bytes) -> str | None:
    def valid(number: int) -> bool:
        area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(text.replace("-", ""))
    if not valid(number):
        return None
    number = permute(number, 10**9, key, "social")
    while not valid(number):
        number = permute(number, 10**9, key, "social")
    return _refill(text, f"{number:09d}")


def _phone(text: str, key: bytes) -> str | None:
    """Permute the national number after its first digit.

    Country code, leading zero and separators stay, so that one number has one
    pseudonym in all of its spellings.
    """
    country = re.match(rf"(?:\+|00){_COUNTRY}(?:\D?\(0\))?|1(?=(?:\D*\d){{10}}\Z)|", text)[0]
    if not 7 <= len(re.sub(r"\D", "", text[len(country):])) <= 14:
        return None
    start = len(country) + re.match(r"\D*0?\D*", text[len(country):]).end()
    digits = re.sub(r"\D", "", text[start:])
    return text[:start] + _refill(text[start:], digits[0] + _characters(digits[1:], key, "phone"))


def _address(text: str, key: bytes) -> str | None:
    """Permute an IPv4 address, or an IPv6 address behind its first 16 bits."""
    try:
        number, bits = int(ipaddress.ip_address(text)), 112 if ":" in text else 32
    except ValueError:
        return None
    if bits == 32:
        return str(ipaddress.IPv4Address(permute(number, 1 << bits, key, "address")))
    if not number >> bits or not re.search(r"\d", text):  # "::1" is no one's, "a::b" may be a name in a program
        return None
    network, rest = divmod(number, 1 << bits)
    return str(ipaddress.IPv6Address((network << bits) + permute(rest, 1 << bits, key, "address")))


def _other_day(year: int, month: int, day: int, key: bytes) -> date | None:
    """The pseudonym of a date from 1900 to 2099.

    Days up to the 12th stay among themselves, so that day/month/year never turns
    into what reads as month/day/year.
    """
    try:
        number = date(year, month, day).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < _DAYS:
        return None
    while True:
        number = permute(number, _DAYS, key, "date")
        new = date.fromordinal(_FIRST_DAY + number)
        if (new.day > 12) == (day > 12):
            return new


def _date(text: str, key: bytes) -> str | None:
    """Dates as year-month-day, year/month/day, day.month.year, month/day/year or else day/month/year."""
    parts = re.split(r"\D", text)
    sign = re.search(r"\D", text)[0]
    if len(parts[0]) == 4:
        order = (0, 1, 2)
    elif sign == "." or int(parts[0]) > 12:
        order = (2, 1, 0)
    else:
        order = (2, 0, 1)
    new = _other_day(*(int(parts[i]) for i in order), key)
    if new is None:
        return None
    width = min(map(len, parts))  # 3/7/1999 or 03/07/1999
    values = dict(zip(order, (f"{new.year:04d}", f"{new.month:0{width}d}", f"{new.day:0{width}d}"), strict=True))
    return sign.join(values[i] for i in range(3))


def _written_date(text: str, key: bytes) -> str | None:
    """Dates with the month's name, which stays in its language and case."""
    day, year = re.findall(r"\d+", text)
    name = max(re.findall(r"[^\W\d_]+", text), key=lambda word: (word.lower() in _ALL_MONTHS, len(word)))
    spoken = [names for names in _MONTHS.values() if name.lower() in names]
    if not spoken:
        return None
    # German and other languages share names; German has a point after the day.
    names = _MONTHS["German"] if _MONTHS["German"] in spoken and f"{day}." in text else spoken[0]
    new = _other_day(int(year), names.index(name.lower()) + 1, int(day), key)
    if new is None:
        return None
    month = names[new.month - 1]
    month = month.upper() if name.isupper() else month.capitalize() if name[0].isupper() else month
    ending = {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10 if new.day // 10 != 1 else 0, "th")
    text = re.sub(r"(?<!\d)\d{1,2}(st|nd|rd|th|er)?(?!\d)",
                  lambda found: f"{new.day}{ending if found[1] and found[1] != 'er' else ''}", text)
    return re.sub(r"\d{4}", f"{new.year:04d}", text).replace(name, month)


def _email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    return f"{_characters(name, key, 'email')}@{host}"


#: How well-known kinds of keys and tokens begin.
_STARTS = r"(?:AKIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|AIza|[Bb]earer +)"


def _secret(text: str, key: bytes) -> str | None:
    """Permute the value after the name, sign or beginning that announces it."""
    value = re.search(r"[^\s=:\"']+=*\Z", text).start()
    if re.search(r":\s+\Z", text[:value]) and re.fullmatch(r"[^\W\d_][^\W\d_A-Z]*[.,;!?)]*", text[value:]):
        return None  # a plain word after a colon, as in a sentence
    value += re.match(f"{_STARTS}?", text[value:]).end()
    return text[:value] + _characters(text[value:], key, "secret")


#: Telephone numbers, international and as written in English, French, German and Spanish.
#: Without any separator a number counts only if it starts with 0 or a country code.
_PHONES = (
    r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\) ?\d{3,4}(?:[ .-]?\d{2,4}){1,2}(?!\d)",
    r"(?<![\w+])(?:\+\d{1,3}|00[1-9]\d{0,2}(?=[ .-]))(?:[ .-]?\(0\))?[ .-]?\d{1,4}(?:[ .-]?\d{2,4}){1,5}(?!\d)",
    r"(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    # 01 23 45 67 89
    r"(?<![\w.,/+-])0[1-9](?:[ .-]\d{2}){4}(?![\w-])",
    # 0151 23456789, 030/123 45 67, 020 7946 0958
    r"(?<![\w.,/+-])0[1-9]\d{1,3}[ /-](?:\d{5,8}(?:-\d{1,4})?|\d{3,4}(?:[ -]\d{2,4}){1,3})(?![\w/-])",
    r"(?<![\w.,/+-])(?<!ISBN[ :])(?<!ISBN: )0[1-9]\d{8,9}(?![\w-])",
    # 612 345 678, 91 234 56 78, 612 34 56 78; not a number in groups of thousands
    r"(?<![\w.,/+-])(?<!\d )[6-9]\d{2}([ -])(?!000)\d{3}\1\d{3}(?![\w-]| \d{3}(?!\d))",
    r"(?<![\w.,/+-])(?<!\d )(?:[6-9]\d{2}[ .-]\d{2}|[89]\d[ .-]\d{3})(?:[ .-]\d{2}){2}(?![\w-])",
)

#: How each kind is found, in order of precedence; a value is then validated by its function.
#: Cards and account numbers are found with all groups that stand next to them.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "secret": (rf"\b{_STARTS}(?=[\w.~+/-]*\d)[\w.~+/-]{{16,}}=*"
               r"|(?i:\b(?:password|passwd|secret|token|api[_-]?key)\b)[\"']?\s*[=:]\s*[\"']?[^\s=:\"']{8,}", _secret),
    "email": (r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,}\b", _iban),
    "card": (r"(?<![\d.+-])\d(?:[ -]?\d){12,}(?![\d-])", _card),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    "address": (r"(?<![\w.])(?<!(?i:version) )(?<!(?i:release) )\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
                r"|(?<![\w:.])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?(?![\w:])", _address),
    "written date": (r"(?<![\w.,/-])\d{1,2}(?:st|nd|rd|th|er|\.)?(?: of| de)? [^\W\d_]{3,10}(?: del?|,)? \d{4}(?!\w)"
                     r"|\b[^\W\d_]{3,10} \d{1,2}(?:st|nd|rd|th)?,? \d{4}(?!\w)", _written_date),
    "date": (r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}\.\d{1,2}\.\d{4}"
             r"|\d{1,2}/\d{1,2}/\d{4})(?![\d/-])", _date),
    "phone": ("|".join(_PHONES), _phone),
}

_FIND = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}

#: Values among other groups: all groups but the last have at least four characters.
_AMONG_GROUPS = {"iban": re.compile(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4,})+(?: ?[A-Z0-9]{1,3})?"),
                 "card": re.compile(r"(?:\d{4,}[ -])*\d+")}
_LONGEST = 48

#: Every kind but the first two has a digit.
_HINT = {"secret": re.compile(rf"[=:]|{_STARTS}"), "email": re.compile("@"), "written date": re.compile(r" (?:19|20)\d\d")}
_DIGIT = re.compile(r"\d")


@lru_cache(maxsize=1 << 16)
def _pseudonym(kind: str, text: str, key: bytes) -> str | None:
    return KINDS[kind][1](text, key)


def _among_groups(kind: str, text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of the values that some of the groups of ``text`` make up, longest first."""
    groups = [group.span() for group in re.finditer(r"[A-Z0-9]+", text)]
    at = 0
    while at < len(groups):
        start, last = groups[at][0], at
        while last + 1 < len(groups) and groups[last + 1][1] - start <= _LONGEST:
            last += 1
        for stop in range(last, at - 1, -1):
            value = text[start:groups[stop][1]]
            new = _pseudonym(kind, value, key) if _AMONG_GROUPS[kind].fullmatch(value) else None
            if new is not None:
                yield start, groups[stop][1], new
                at = stop
                break
        at += 1


def _values(kind: str, text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of each value of one kind."""
    for found in _FIND[kind].finditer(text):
        new = _pseudonym(kind, found[0], key)
        if new is not None:
            yield *found.span(), new
        elif kind in _AMONG_GROUPS:
            for start, end, new in _among_groups(kind, found[0], key):
                yield found.start() + start, found.start() + end, new


def replace_values(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with its personal values replaced, and how many there were."""
    if not text:
        return text, 0
    taken: list[tuple[int, int, str]] = []
    rest = text
    for kind in KINDS:
        if not _HINT.get(kind, _DIGIT).search(rest):
            continue
        own = list(_values(kind, rest, key))
        if own:
            taken += own
            # Later kinds see blanks of the same length in place of what is taken.
            rest = _with(rest, [(start, end, "\0" * (end - start)) for start, end, _ in own])
    return _with(text, sorted(taken)), len(taken)


def _with(text: str, parts: list[tuple[int, int, str]]) -> str:
    """``text`` with other text in some places, given in order."""
    out, at = [], 0
    for start, end, new in parts:
        out += text[at:start], new
        at = end
    return "".join([*out, text[at:]])


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, and their number as ``n_replaced``.

    Replaced are e-mail names, bank cards, account numbers, social security
    numbers, telephone numbers, network addresses, dates, and keys and passwords
    that are stated or known by how they begin, if they pass their format's checks.
    Telephone numbers and dates have one pseudonym in all of their spellings.
    Everything else stays as it is. Null and empty texts stay null and empty.
    Pseudonyms depend on the value, its format and ``key`` alone. Other columns are
    kept; an ``n_replaced`` among them is replaced.
    """

    @F.pandas_udf("text string, n_replaced int")
    def replace(texts):
        import pandas as pd

        return pd.DataFrame([replace_values(text, key) for text in texts], columns=["text", "n_replaced"])

    kept = [c for c in docs.columns if c.lower() not in ("n_replaced", "__replaced")]
    return (docs.select(*[F.col(f"`{c}`") for c in kept], replace.asNondeterministic()("text").alias("__replaced"))
            .select(*[F.col("__replaced.text") if c.lower() == "text" else F.col(f"`{c}`") for c in kept],
                    "__replaced.n_replaced"))
