"""Format-preserving pseudonyms for personal data in texts.

A number that passes its own check (card, account, address, phone, date) is
replaced with another valid one of the same form by a keyed permutation, so
equal values stay equal across all documents and nothing else changes. The
permutation is a Feistel network on the values a form allows; results beyond
them are permuted again until they fall inside (cycle walking).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

_ROUNDS = 10
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31

#: Country codes of two digits; 1 and 7 have one, all others three.
_TWO_DIGIT_CODES = "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()

#: Every e-mail address has an @, every named secret a = or :, all other forms digits.
_CLUE = re.compile("[0-9@=:]")
_FORMS = re.compile(
    r"""
    (?P<email>[\w.+%-]+@[^\W_][\w-]*(?:\.[\w-]+)*\.[^\W\d_]{2,})
    |(?P<secret>\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36,}\b|\bsk-[A-Za-z0-9_-]{20,})
    |(?P<named>\b(?:api[_-]?key|access[_-]?key|token|secret|password|passwd)\b["']?\s*[:=]\s*["']?)(?P<value>[A-Za-z0-9_/+-]{8,})
    |(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))
    |(?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    |(?P<phone>(?<![\d+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?(?!\d{1,3}(?:\.\d{1,3}){3})\d{2,4}){1,4}(?!\d)|(?<!\d)\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-]))
    |(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
    |(?P<iso>(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-]))
    |(?P<dated>(?<![\d/.])\d{2}(?P<mark>[/.])\d{2}(?P=mark)\d{4}(?![\d/.]\d))
    |(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))
    """,
    re.VERBOSE | re.IGNORECASE,
)


def permute(value: int, size: int, key: bytes, form: str) -> int:
    """Another number below ``size``; each form has a permutation of its own."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & ((1 << half) - 1)
        for i in range(_ROUNDS):
            mixed = blake2b(right.to_bytes(width, "big"), key=key, digest_size=width, person=f"{form[:10]}{i}".encode(), salt=str(size % 10**15).encode()).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & ((1 << half) - 1))
        value = left << half | right
        if value < size:
            return value


def _characters(text: str, key: bytes, form: str) -> str:
    """Letters give way to letters and digits to digits; case is kept as written."""
    kinds = [(10, ord("0")) if c in "0123456789" else (26, ord("a")) if "a" <= c.lower() <= "z" else None for c in text]
    value, size = 0, 1
    for c, kind in zip(text.lower(), kinds, strict=False):
        if kind:
            value, size = value * kind[0] + ord(c) - kind[1], size * kind[0]
    if size < 2:
        return text
    value, out = permute(value, size, key, form), []
    for c, kind in zip(reversed(text), reversed(kinds), strict=True):
        if kind:
            value, rest = divmod(value, kind[0])
            c = chr(kind[1] + rest).upper() if c.isupper() else chr(kind[1] + rest)
        out.append(c)
    return "".join(reversed(out))


def _fill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in turn."""
    new = iter(digits)
    return "".join(next(new) if c in "0123456789" else c for c in text)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> int:
    """The sum that is a multiple of 10 for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else (2 * int(d) - 1) % 9 + 1 if d != "0" else 0 for i, d in enumerate(reversed(digits)))


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if len(digits) < 13 or _luhn(digits) % 10 or not int(digits):
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")).zfill(len(digits) - 1)
    return _fill(text, body + str(-_luhn(body + "0") % 10))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "").upper()

    def number(x: str) -> int:
        return int("".join(str(int(c, 36)) for c in x))

    if len(plain) < 15 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _characters(plain[4:], key, "iban")
    new = iter(plain[:2] + str(98 - number(body + plain[:2] + "00") % 97).zfill(2) + body)
    return "".join(c if c == " " else next(new) for c in text)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip")
    return ".".join(str(x) for x in value.to_bytes(4, "big"))


def _country_code(digits: str) -> str:
    return digits[: 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_CODES else 3]


def _phone(text: str, key: bytes) -> str | None:
    """The country code after a plus sign stays, however the rest is grouped."""
    digits = _digits(text)
    code = _country_code(digits) if text[0] == "+" else ""
    number = digits[len(code) :]
    if not 7 <= len(number) <= 14:
        return None
    return _fill(text, code + str(permute(int(number), 10 ** len(number), key, "phone")).zfill(len(number)))


def _looks_random(value: str) -> bool:
    """Words of prose have neither digits nor capitals within them."""
    return any(c in "0123456789" for c in value) or not (value.islower() or value.isupper() or value.istitle())


def _ssn(text: str, key: bytes) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    area -= 1 + (area > 666)
    value = permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "ssn")
    area, group, serial = value // (99 * 9999) + 1, value // 9999 % 99 + 1, value % 9999 + 1
    return f"{area + (area >= 666):03}-{group:02}-{serial:04}"


def _date(text: str, key: bytes) -> str | None:
    """Any valid day from 1900 to 2099; of day and month, the day is read first
    unless only the other way is valid."""
    iso = text[4] == "-"
    a, b, c = (int(x) for x in re.split("[-/.]", text))
    for order, parts in (("ymd", (a, b, c)),) if iso else (("dmy", (c, b, a)), ("mdy", (c, a, b))):
        try:
            days = (date(*parts) - _FIRST_DAY).days
        except ValueError:
            continue
        if 0 <= days < _DAYS:
            new = _FIRST_DAY + timedelta(permute(days, _DAYS, key, "date"))
            return new.isoformat() if iso else new.strftime({"dmy": f"%d{text[2]}%m{text[2]}%Y", "mdy": f"%m{text[2]}%d{text[2]}%Y"}[order])
    return None


def _email(text: str, key: bytes) -> str:
    """The last part of the domain stays."""
    name, dot, top = text.rpartition(".")
    return _characters(name, key, "email") + dot + top


_NEW: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email,
    "ip": _ip,
    "iban": _iban,
    "phone": _phone,
    "ssn": _ssn,
    "iso": _date,
    "dated": _date,
    "card": _card,
}


def _areas(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of whole words around the characters that every form holds.

    Most text has none of them, and finding them is far cheaper than matching.
    """
    end, found = 0, _CLUE.search(text)
    while found:
        begin = max(end, text.rfind(" ", max(end, found.start() - 300), max(end, found.start() - 40)) + 1)
        last = found.end()
        while (found := _CLUE.search(text, last)) and found.start() < last + 80:
            last = found.end()
        end = text.find(" ", last + 40)
        end = len(text) if end < 0 else end
        yield begin, end
        found = _CLUE.search(text, end)


def _replacement(found: re.Match, key: bytes) -> tuple[str, int]:
    """What to write for a match, and up to where it reaches.

    A form may run on into the words after it, so those are left off one by one
    until the rest is valid; if none is, only its first word is passed over.
    """
    if found["value"]:
        if found["named"][-1] not in "\"'" and not _looks_random(found["value"]):
            return found[0], found.end()
        return found["named"] + _characters(found["value"], key, "secret"), found.end()
    if found["secret"]:
        start = found["secret"][: 3 if found["secret"][2] == "-" else 4]
        return start + _characters(found["secret"][len(start) :], key, "secret"), found.end()
    form = next(k for k in _NEW if found[k])
    value = shorter = found[form]
    while shorter:
        changed = _NEW[form](shorter, key)
        if changed is not None:
            return changed, found.start() + len(shorter)
        shorter = shorter.rpartition(" ")[0]
    first = value.split(" ")[0]
    return first, found.start() + len(first)


def pseudonymise(text: str, key: bytes) -> str:
    """``text`` with every value of a known form replaced."""
    out, done = [], 0
    for begin, end in _areas(text):
        while found := _FORMS.search(text, begin, end):
            new, begin = _replacement(found, key)
            out += [text[done : found.start()], new]
            done = begin
    return "".join([*out, text[done:]]) if out else text


def pseudonymise_documents(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with pseudonyms in place of personal data and secrets.

    Replaced are e-mail addresses, card numbers, IBANs, IP addresses, phone and
    social security numbers, dates, and keys or tokens that are named as such, if
    they are quoted or don't look like a word.
    ``key`` has 1 to 64 bytes; whoever holds it can link the pseudonyms. All rows
    and columns stay; NULL and empty texts are unchanged.
    """
    secret = key.encode()

    def replace(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            at = table.schema.get_field_index(text)
            new = [x and pseudonymise(x, secret) for x in table[text].to_pylist()]
            yield table.set_column(at, table.schema.field(at), pa.array(new, table.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)
