"""Replace personal numbers, addresses and dates by pseudonyms of the same format.

Each validated value is a number within its format: the digits of a phone
number, the day of a date, the address of a host. A keyed Feistel permutation
maps that range onto itself, so equal values get equal pseudonyms in all
documents, different values different ones, and the key's owner can go back.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import secrets
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.words import small_batches

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # up to 2099-12-31
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Keyed permutation of 0 .. size - 1: a balanced Feistel network, applied again while the result lies outside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1

    def mixed(k: int, right: int) -> int:
        seed = f"{kind}:{size}:{k}:".encode() + right.to_bytes(width, "big")
        return int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=min(64, width)).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            if back:
                left, right = right ^ mixed(ROUNDS - 1 - k, left), left
            else:
                left, right = right, left ^ mixed(k, right)
        value = left << half | right
        if value < size:
            return value


def refill(text: str, digits: str) -> str:
    """Put new digits in place of the text's digits."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(d if k % 2 else d - 9 * (d > 4) + d for k, d in enumerate(map(int, reversed(digits))))
    return -total % 10


def card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != int(digits[-1]):
        return None
    n = len(digits) - 1
    new = f"{permute(int(digits[:-1]), 10 ** n, key, 'card', back):0{n}d}"
    return refill(text, new + str(luhn_digit(new)))


def iban(text: str, key: bytes, back: bool) -> str | None:
    def check(country: str, account: str) -> int:
        return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97

    country, account = text[:2], re.sub(r"\s", "", text[4:])
    if not 11 <= len(account) <= 30 or check(country, account) != int(text[2:4]):
        return None
    bases = [10 if c.isdigit() else 26 for c in account]
    value = 0
    for c, base in zip(account, bases):
        value = value * base + (int(c) if base == 10 else ord(c) - ord("A"))
    shape = "" if account.isdigit() else "".join("0" if base == 10 else "A" for base in bases)
    value, new = permute(value, math.prod(bases), key, "iban" + country + shape, back), ""
    for base in reversed(bases):
        value, rest = divmod(value, base)
        new = (str(rest) if base == 10 else chr(ord("A") + rest)) + new
    rest = iter(f"{check(country, new):02d}{new}")
    return country + "".join(c if c.isspace() else next(rest) for c in text[2:])


def phone(text: str, key: bytes, back: bool) -> str | None:
    code = re.match(r"\+\d{1,3}(?=\D)|", text)[0]
    digits = re.sub(r"\D", "", text[len(code):])
    if not 7 <= len(digits) <= 12:
        return None
    return code + refill(text[len(code):], f"{permute(int(digits), 10 ** len(digits), key, 'phone', back):0{len(digits)}d}")


def social(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, text.split("-"))
    valid = lambda a, g, s: 0 < a < 900 and a != 666 and g and s
    if not valid(area, group, serial):
        return None
    value = int(f"{area:03d}{group:02d}{serial:04d}")
    while True:
        value = permute(value, 10 ** 9, key, "social", back)
        if valid(value // 10 ** 6, value // 10 ** 4 % 100, value % 10 ** 4):
            return refill(text, f"{value:09d}")


def address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address", back).to_bytes(4, "big")))


def day(text: str, key: bytes, back: bool) -> str | None:
    """A date that begins with the month is known by a day above 12, and so is its pseudonym."""
    sign = re.search(r"\D", text)[0]
    layouts = [f"%Y{sign}%m{sign}%d"] if text[:4].isdigit() else [f"%d{sign}%m{sign}%Y", f"%m{sign}%d{sign}%Y"]
    for month_first, layout in enumerate(layouts):
        try:
            value = (datetime.strptime(text, layout).date() - FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= value < DAYS:
            return None
        while True:
            value = permute(value, DAYS, key, "date", back)
            new = FIRST_DAY + timedelta(value)
            if not month_first or new.day > 12:
                return new.strftime(layout)
    return None


def mailbox(text: str, key: bytes, back: bool) -> str | None:
    """Letters and digits before the @ are permuted together, each within its own kind; letters become lower case."""
    name, _, host = text.lower().partition("@")
    bases = [26 if c in LETTERS else 10 if c in "0123456789" else 1 for c in name]
    size = value = 0
    for c, base in zip(name, bases):
        size, value = (size or 1) * base, value * base + (LETTERS.index(c) if base == 26 else int(c) if base == 10 else 0)
    if size < 2:
        return None
    value, out = permute(value, size, key, "mail" + "".join("a" if b == 26 else "0" if b == 10 else c for b, c in zip(bases, name)) + "@" + host, back), []
    for c, base in zip(reversed(name), reversed(bases)):
        value, rest = divmod(value, base)
        out.append(LETTERS[rest] if base == 26 else str(rest) if base == 10 else c)
    return "".join(reversed(out)) + "@" + host


#: Kind, pattern, and the function that validates and replaces a match. At one place the first kind that matches wins.
#: The part of an e-mail address before the @ has 64 characters at most. As every pattern is that short up to its first
#: fixed character, or begins where a word does, the search takes time in proportion to the text.
FORMATS: tuple[tuple[str, str, Callable[[str, bytes, bool], str | None]], ...] = (
    ("email", r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mailbox),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)(?!\w)", iban),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", address),
    ("date", r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d[./]\d\d[./]\d{4})(?!(?!T\d\d:)\w)", day),
    ("social", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", social),
    ("card", r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)", card),
    ("phone", r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|\+\d{1,3}(?:[ .-]?\d){7,12}(?!\w)|(?<!\w)\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)", phone),
)
PERSONAL = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in FORMATS), re.ASCII)
REPLACE = {kind: function for kind, _, function in FORMATS}


def pseudonymised(text: str, key: bytes, back: bool = False) -> tuple[str, Counter]:
    """The text with each valid value replaced, and the number of values by kind. back=True restores them.

    Where a card or account number is invalid with the groups that follow it, it
    is tried without them. Its pseudonym then also avoids values that would be
    valid with them, so in such a place it can differ from that in other places.
    """
    found: Counter = Counter()
    parts, done, at, failed = [], 0, 0, []
    while match := PERSONAL.search(text, at):
        kind, start = match.lastgroup, match.start()
        function, form, new = REPLACE[kind], match[0], None
        while form and (new := function(form, key, back)) is None:
            failed.append((function, start, start + len(form)))
            form = form[:max(form.rfind(" "), form.rfind("-"), 0)] if kind in ("card", "iban") else ""
        if new is None:
            at = start + 1  # a valid value can begin inside one that is not
            continue
        end = start + len(form)
        overlapping = [(f, a, b) for f, a, b in failed if b > start] if len(new) == len(form) else []
        while any(f((text[a:start] + new + text[end:b])[:b - a], key, back) is not None for f, a, b in overlapping):
            new = function(new, key, back)  # otherwise the new text would be read in another way than the old one
        parts += [text[done:start], new]
        found[kind] += 1
        done = at = end
        failed.clear()
    return "".join(parts) + text[done:], found


def pseudonymise(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """doc_id, text with pseudonyms, and the number of values replaced: n_email, n_iban and so on.

    A null text stays null and an empty one empty. Numbers that fail their
    format's check are left as they are, and so are e-mail addresses with more
    than 64 characters before the @, which no mail system accepts. Texts may be
    of any length. All other columns are ignored.
    """
    kinds = list(REPLACE)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [(None, Counter()) if text is None else pseudonymised(text, key, back) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([text for text, _ in rows], pa.string()),
                                              *(pa.array([n[kind] for _, n in rows], pa.int64()) for kind in kinds)],
                                             ["doc_id", "text", *(f"n_{kind}" for kind in kinds)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        replace, "doc_id long, text string, " + ", ".join(f"n_{kind} long" for kind in kinds))


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal numbers, addresses and dates replaced by linked pseudonyms.

    The key is that in the environment variable PSEUDONYM_KEY. Without one, a
    random key is used and forgotten: the values stay linked within this result
    only, and nobody can restore them.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonymise(spark.read.parquet(f"{sf_dir}/documents.parquet"), hashlib.blake2b(key).digest())
