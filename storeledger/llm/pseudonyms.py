"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value is found by its pattern, validated (check digit, calendar, range)
and permuted by a keyed Feistel network within its own format: a card number
becomes another valid card number, a date another date written the same way.
The permutation depends on the key and the value alone, so equal values stay
equal across documents and different ones stay different.  Everything is a
Spark expression; texts without digits or ``@`` pass untouched.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.corpus import table

ROUNDS = 6

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*\.[A-Za-z]{2,}+"
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)"
CARD = r"(?<![\d+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SECRET = r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?<=password=|token = \")[0-9a-f]{16,64})(?![A-Za-z0-9])"
ANY = "|".join([EMAIL, DATE, SOCIAL, IPV4, CARD, PHONE, SECRET])

#: The Gregorian calendar repeats after 400 years of 146,097 = 27 x 5,411 days.
FIRST_DAY, DAY_SIDES = "1800-01-01", (27, 5411)
#: Two days in five are no month-first dates; none of the 400 years is left after so many repeats but for a chance below 1e-30.
WALK = 100

#: Letters and digits are replaced within their own kind.
KINDS = ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _use(key: Column, purpose: str) -> Column:
    """The key of one kind of value."""
    return F.concat(key, F.lit(purpose))


def _mac(key: Column, *parts: Column) -> Column:
    """A keyed 60-bit number from the parts."""
    digest = F.sha2(F.concat_ws(":", key, *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(value: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """A keyed permutation of the numbers from 0 to ``left_size * right_size`` - 1."""
    big = lambda c: c.cast("bigint")
    start = F.struct(
        big(F.floor(value / right_size)).alias("x"), big(left_size).alias("a"),
        big(F.pmod(value, right_size)).alias("y"), big(right_size).alias("b"),
    )
    step = lambda s, i: F.struct(
        s.y.alias("x"), s.b.alias("a"),
        F.pmod(s.x + _mac(key, i, s.y), s.a).alias("y"), s.a.alias("b"),
    )
    # After an even number of rounds both sides are back in their places.
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s.x * s.b + s.y)


def _permute_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits (up to 18)."""
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda e: F.rpad(F.lit("1"), (e + 1).cast("int"), F.lit("0")).cast("bigint")
    # Integer division by a power of ten is a cut of the string, free of rounding.
    left = F.substring(digits, F.lit(1), half.cast("int")).cast("bigint")
    right = F.substring(digits, (half + 1).cast("int"), n).cast("bigint")
    start = F.struct(
        F.coalesce(left, F.lit(0)).cast("bigint").alias("x"), power(half).alias("a"), right.alias("y"), power(n - half).alias("b")
    )
    step = lambda s, i: F.struct(
        s.y.alias("x"), s.b.alias("a"), F.pmod(s.x + _mac(key, n, i, s.y), s.a).alias("y"), s.a.alias("b")
    )
    put = lambda s: F.concat(
        F.when(half > 0, F.lpad(s.x.cast("string"), half.cast("int"), "0")).otherwise(""),
        F.lpad(s.y.cast("string"), (n - half).cast("int"), "0"),
    )
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, put)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one, everything else in place."""
    place = lambda i: F.length(_digits(F.substring(value, F.lit(1), i)))
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(value)),
            lambda i: F.when(F.substring(value, i, F.lit(1)).rlike(r"\d"), F.substring(digits, place(i), F.lit(1)))
            .otherwise(F.substring(value, i, F.lit(1))),
        ),
        "",
    )


def _card(value: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    body = F.regexp_replace(_digits(value), r"\d$", "")
    new = _permute_digits(body, _use(key, "card"))
    total = F.reduce(
        F.sequence(F.lit(1), F.length(new)), F.lit(0),
        lambda s, i: s + F.when(i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(new, -i, F.lit(1)).cast("int") + 1))
        .otherwise(F.substring(new, -i, F.lit(1)).cast("int")),
    )
    return _refill(value, F.concat(new, F.pmod(10 - total % 10, F.lit(10)).cast("string")))


def _date(value: Column, key: Column) -> Column:
    """Another day of the same 400 years in the same notation; null for no real day.

    A date with slashes is read day first where that gives a real day.  One
    that only reads month first gets another of its kind: the permutation is
    repeated until the day exceeds 12.
    """
    first = F.lit(FIRST_DAY).cast("date")
    permuted = lambda number: feistel(number, *map(F.lit, DAY_SIDES), _use(key, "date"))
    day_first = lambda number: F.dayofmonth(F.date_add(first, number.cast("int"))) <= 12
    out = F.lit(None).cast("string")
    for notation in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.to_date(F.try_to_timestamp(value, F.lit(notation)))
        number = F.datediff(day, first)
        new = permuted(number)
        if notation == "MM/dd/yyyy":
            new = F.reduce(F.sequence(F.lit(1), F.lit(WALK)), new, lambda n, _: F.when(day_first(n), permuted(n)).otherwise(n))
        ok = number.between(0, DAY_SIDES[0] * DAY_SIDES[1] - 1)
        out = F.when(ok, F.date_format(F.date_add(first, new.cast("int")), notation)).otherwise(out)
    return out


def _address(value: Column, key: Column) -> Column:
    """Another IPv4 address; null if a part exceeds 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.reduce(parts, F.lit(0).cast("bigint"), lambda s, p: s * 256 + p)
    new = feistel(number, F.lit(65536), F.lit(65536), _use(key, "ip"))
    octets = [F.shiftright(new, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(~F.exists(parts, lambda p: p > 255), F.concat_ws(".", *octets))


def _shifted(part: Column, digest: Column) -> Column:
    """Each letter and digit of ``part`` moved on within its kind, as far as its place in the digest says."""
    def moved(d: Column, c: Column, place: Column) -> Column:
        by = F.conv(F.substring(d, place % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        out = c
        for kind in KINDS:
            at = F.position(c, F.lit(kind))
            out = F.when((c != "") & (at > 0), F.substring(F.lit(kind), F.pmod(at - 1 + by, F.lit(len(kind))) + 1, F.lit(1))).otherwise(out)
        return out

    # The digest is bound once for all characters.
    whole = lambda d: F.array_join(F.transform(F.split(part, ""), lambda c, place: moved(d, c, place)), "")
    return F.element_at(F.transform(F.array(digest), whole), 1)


def _letters(value: Column, key: Column) -> Column:
    """Another string with the same kinds of characters in the same places.

    A Feistel network over the halves of the string: each half is shifted by
    a digest of the other one, so different strings stay different.
    """
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("x"), F.substring(value, half + 1, F.length(value)).alias("y"))
    step = lambda s, i: F.struct(s.y.alias("x"), _shifted(s.x, F.sha2(F.concat_ws(":", key, i, s.y), 256)).alias("y"))
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s.x, s.y))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; the value itself if it proves invalid."""
    full = lambda pattern: value.rlike(f"^(?:{pattern})$")
    mailbox = F.substring_index(value, "@", 1)
    new = (
        F.when(value.contains("@"), F.concat(_letters(mailbox, _use(key, "mail")), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(full(DATE), _date(value, key))
        .when(full(IPV4), _address(value, key))
        .when(full(CARD) & F.call_function("luhn_check", _digits(value)), _card(value, key))
        .when(value.startswith("+"), F.concat(F.lit("+"), _phone(value, key)))
        .when(full(f"{SOCIAL}|{PHONE}"), _refill(value, _permute_digits(_digits(value), _use(key, "number"))))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _letters(F.substring(value, F.lit(5), F.length(value)), _use(key, "secret"))))
        .when(value.rlike("^[0-9a-f]{16}") & ~full(CARD), _letters(value, _use(key, "secret")))
    )
    return F.coalesce(new, value)


def _phone(value: Column, key: Column) -> Column:
    """An international number without its plus: the country code's first digit stays."""
    digits = _digits(value)
    rest = _permute_digits(F.substring(digits, F.lit(2), F.length(digits)), _use(key, "phone"))
    return _refill(F.substring(value, F.lit(2), F.length(value)), F.concat(F.substring(digits, 1, 1), rest))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and ``n_replaced`` (bigint).

    Other columns stay, whatever their names; an existing ``n_replaced`` is
    overwritten.  A null text stays null with 0 replacements; null or
    repeated ids and repeated rows make no difference.  Values that fail
    validation (a wrong check digit, the 31st of February, an address part
    over 255) are no personal data and stay.  The key is read from a table of
    one row, so query plans and event logs don't show it.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    text = F.col("row.text")
    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))
    marked = docs.select(F.struct("*").alias("row"), secret.alias("secret"))
    marked = marked.select("row", "secret", F.when(text.rlike("[0-9@]"), found).alias("old"))
    marked = marked.select("row", "old", F.transform("old", lambda v: pseudonym(v, F.col("secret"))).alias("new"))
    between = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(between, F.col("new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("old", "new", lambda a, b: a != b), lambda x: x))
    some = F.size("new") > 0
    kept = [F.when(some, rebuilt).otherwise(text).alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "n_replaced"]
    return marked.select(*kept, F.when(some, changed).otherwise(0).cast("bigint").alias("n_replaced"))


def pseudonym_key() -> str:
    """The secret key in PSEUDONYM_KEY; without one, pseudonyms are only fit for trials."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo these pseudonyms")
    return os.environ.get("PSEUDONYM_KEY", "trial")


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """All documents' ids and texts after replacement."""
    return pseudonymise(table(spark, source_dir, "documents"), key or pseudonym_key()).select("doc_id", "text", "n_replaced")
