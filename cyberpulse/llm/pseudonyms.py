"""Format-preserving pseudonyms for personal numbers, addresses and dates.

Every recognised value is checked (card numbers by their check digit, dates by
the calendar, and so on), read as a number within its format's range, moved to
another number of that range by a keyed Feistel permutation, and written back
in the same format.  As it is a permutation, equal values get equal pseudonyms
in all documents and different values never collide.
"""

from __future__ import annotations

import bisect
import datetime
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

# In order of precedence where matches overlap.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}(?!\d|-\d)|\d{2}\.\d{2}\.\d{4}(?![\d])|\d{2}/\d{2}/\d{4}(?![\d/]))",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w+.-])\d(?:[ -]?\d){12,18}(?!\w|-\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .()-]{0,2}\d){6,12}(?!\w)",
}

# Digits or signs of the shortest value of the kinds that are written in groups and have check digits.
SHORTEST = {"card": 13, "iban": 15}


def _check_digit(digits: str) -> str:
    """The digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Pseudonymizer:
    """Finds and replaces the personal values of texts, under one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.patterns = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}

    def permute(self, kind: str, value: int, size: int) -> int:
        """Where the permutation of ``range(size)`` for this kind takes ``value``."""
        half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        label = f"{kind}:{size}:".encode()
        while True:
            left, right = value >> half, value & mask
            for n in range(ROUNDS):
                data = label + bytes([n]) + right.to_bytes(half // 8 + 1, "big")
                mixed = int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=half // 8 + 1).digest(), "big")
                left, right = right, left ^ (mixed & mask)
            value = left << half | right
            if value < size:    # numbers outside the range are permuted on until they are back
                return value

    def _digits(self, kind: str, digits: str) -> str:
        return str(self.permute(kind, int(digits), 10 ** len(digits))).zfill(len(digits)) if digits else ""

    @staticmethod
    def _fill(form: str, digits: str) -> str:
        """``form`` with its digits replaced in order."""
        left = iter(digits)
        return "".join(next(left) if c.isdigit() else c for c in form)

    def pseudonym(self, kind: str, value: str) -> str | None:
        """The replacement of a value, or None if it isn't valid."""
        if not value.isascii() and kind != "email":
            return None
        digits = "".join(c for c in value if c.isdigit())
        if kind == "card":
            if _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
                return None
            changed = digits[0] + self._digits(kind, digits[1:-1])
            return self._fill(value, changed + _check_digit(changed))
        if kind == "phone":
            country = len(re.match(r"\+(\d{1,3})(?!\d)|", value)[1] or "") or 2 * value.startswith("+")
            return self._fill(value, digits[:country] + self._digits(kind, digits[country:]))
        if kind == "ip":
            parts = value.split(".")
            if any(int(p) > 255 or str(int(p)) != p for p in parts):
                return None
            return ".".join(map(str, self.permute(kind, int.from_bytes(map(int, parts), "big"), 2 ** 32).to_bytes(4, "big")))
        if kind == "social":
            area, group, serial = map(int, value.split("-"))
            if area in (0, 666) or area > 899 or not group or not serial:
                return None
            number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
            rest, serial = divmod(self.permute(kind, number, 898 * 99 * 9999), 9999)
            area, group = divmod(rest, 99)
            return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
        if kind == "date":
            return self._date(value)
        if kind == "iban":
            return self._iban(value)
        return self._email(value)

    def _date(self, value: str) -> str | None:
        for form in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"):
            try:
                day = datetime.datetime.strptime(value, form).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                while True:
                    day = FIRST_DAY + self.permute("date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
                    moved = datetime.date.fromordinal(day)
                    # Dates with the day first before a slash stay those that can't be read month first.
                    if form != "%d/%m/%Y" or moved.day > 12:
                        return moved.strftime(form)
        return None

    def _iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        country, account = plain[:2], plain[4:]
        def remainder(check):
            return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

        if remainder(plain[2:4]) != 1:
            return None
        account = self._fill(account, self._digits("iban", "".join(c for c in account if c.isdigit())))
        left = iter(country + f"{98 - remainder('00'):02}" + account)
        return "".join(c if c == " " else next(left) for c in value)

    def _email(self, value: str) -> str:
        """Letters and digits of the name move within their kind; the domain stays."""
        name, _, domain = value.rpartition("@")
        number, size = 0, 1
        kinds = [next(((10 if base == 48 else 26, base) for base, last in ((48, 57), (65, 90), (97, 122))
                       if base <= ord(c) <= last), None) for c in name]
        for c, kind in zip(name, kinds):
            if kind:
                number, size = number * kind[0] + ord(c) - kind[1], size * kind[0]
        number = self.permute("email", number, size)
        out = []
        for c, kind in zip(reversed(name), reversed(kinds)):
            if kind:
                number, place = divmod(number, kind[0])
                c = chr(kind[1] + place)
            out.append(c)
        return "".join(reversed(out)) + "@" + domain

    @staticmethod
    def _ends(kind: str, match: re.Match, again: bool) -> list[int]:
        """Where the value may end, the longest first: grouped values can have other numbers or words behind them.

        Parts of a match, and what is left of one (``again``), are cards only if
        they have no group under three digits, or lists of small numbers would be full of cards.
        """
        value, start = match[0], match.start()
        if kind not in SHORTEST:
            return [match.end()]
        parts = [len(value)] * again + [gap.start() for gap in reversed(list(re.finditer("[ -]", value)))]
        return [match.end()] * (not again) + [
            start + n for n in parts if sum(c.isalnum() for c in value[:n]) >= SHORTEST[kind]
            and (kind != "card" or min(map(len, re.split("[ -]", value[:n]))) >= 3)]

    def edits(self, text: str | None) -> list[tuple[str, int, int, str]]:
        """(kind, start, end, replacement) of every personal value, in order."""
        if not text or not re.search("[0-9@]", text):
            return []
        found: list[tuple[str, int, int, str]] = []     # by start, none overlaps another
        for kind, pattern in self.patterns.items():
            if kind == "email" and "@" not in text:
                continue
            at, again = 0, False
            while match := pattern.search(text, at):
                start, at = match.span()
                ends, again = self._ends(kind, match, again), False
                for end in ends:
                    place = bisect.bisect_left(found, end, key=lambda e: e[1])     # after the last one that starts before the end
                    if not place or found[place - 1][2] <= start:
                        new = self.pseudonym(kind, text[start:end])
                        if new is not None:
                            found.insert(place, (kind, start, end, new))
                            at = end
                            break
                else:
                    # A number or word in front may have been read as the value's first group.
                    if kind in SHORTEST and " " in match[0]:
                        at, again = start + match[0].index(" ") + 1, True
        return found


def replace(text: str | None, edits) -> str | None:
    """The text with every (kind, start, end, replacement) applied."""
    if text is None:
        return None
    out, at = [], 0
    for _, start, end, new in edits:
        out += [text[at:start], new]
        at = end
    return "".join(out) + text[at:]


EDITS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, the ``original`` text and the ``edits`` between them.

    ``edits`` lists kind, start and end in characters of the original, and the
    new value.  Texts without personal values stay as they are; null stays null.
    """
    secret = key.encode()

    def convert(batches):
        tool = Pseudonymizer(secret)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            edits = [tool.edits(text) for text in texts]
            yield pa.record_batch(
                [batch.column(0), pa.array([replace(t, e) for t, e in zip(texts, edits)], pa.string()), batch.column(1),
                 pa.array([[dict(zip(("kind", "start", "end", "new"), e)) for e in own] for own in edits], EDITS)],
                names=["doc_id", "text", "original", "edits"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        convert, "doc_id long, text string, original string, edits array<struct<kind:string,start:int,end:int,new:string>>")
