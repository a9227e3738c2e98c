"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses that pass their format's own checks (Luhn digit, calendar,
number ranges) are permuted by a keyed Feistel network within the values of that format:
a card number becomes another valid card number, a date another date. Equal values get
equal pseudonyms in every document, and the holder of the key could undo them. All of it
is built from Spark's own column functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import read_table

# The session setting that holds the secret key. Spark hides settings with "secret" in their name from its logs.
KEY_SETTING = "spark.shoplens.pseudonymSecret"
ROUNDS = 8

# Phone numbers with a country code.
INTERNATIONAL = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\w])"
# Without one, only how a number is written tells it from others: an area code in parentheses that is
# not a year, an area code that starts with 0, five pairs of digits from 0 on, or groups of 3, 3 and 4.
NATIONAL = (
    r"(?<![\w+])\((?!1[5-9]\d\d\)|20\d\d\))\d{2,5}\)(?=(?:[ .-]?\d){5})[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?![\w])"
    r"|(?<![\w+-]|\d[.,])(?:0\d{2,4}[ /-](?=(?:[ .-]?\d){5})\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\w])"
    r"|0\d(?:[ .-]\d{2}){4}(?![\w]|[ .-]\d)|[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}(?![\w]|[.-]\d))"
)

# What the texts are searched for; the first pattern that fits a place wins.
PATTERNS = {
    "email": r"(?<![\w.+%-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w]|[./-]\d)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w]|-\d)",
    "phone": f"{INTERNATIONAL}|{NATIONAL}",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)",
}
ANY = "|".join(PATTERNS.values())
MAIL_SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789"


def _keyed(key: str | Column, *parts: Column) -> Column:
    """A keyed hash as 128 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *parts, F.lit(key)), 512)


def permute_number(key: str | Column, kind: str, x: Column, a: Column, b: Column) -> Column:
    """A keyed permutation of the whole numbers from 0 to a * b - 1, by Feistel rounds on x div b and x mod b."""

    def step(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, halves["r"]).otherwise(halves["l"])
        add = F.conv(F.substring(_keyed(key, F.lit(kind), i, other), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (halves["l"] + add % a) % a).otherwise(halves["l"]).alias("l"),
            F.when(even, halves["r"]).otherwise((halves["r"] + add % b) % b).alias("r"),
        )

    start = F.struct(F.floor(x / b).cast("long").alias("l"), (x % b).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: h["l"] * b + h["r"])


def permute_signs(key: str | Column, kind: str, text: Column, signs: str) -> Column:
    """A keyed permutation of the texts over `signs` of equal length; other characters keep their places."""

    def shifted(half: Column, other: Column, i: Column) -> Column:
        stream = _keyed(key, F.lit(kind), i, other)

        def sign(c: Column, j: Column) -> Column:
            at = F.instr(F.lit(signs), c)
            add = F.conv(F.substr(stream, j % 63 * 2 + 1, F.lit(3)), 16, 10).cast("int")
            return F.when(at == 0, c).otherwise(F.substr(F.lit(signs), (at - 1 + add) % len(signs) + 1, F.lit(1)))

        return F.array_join(F.transform(F.split(half, ""), sign), "")

    def step(halves: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, shifted(halves["l"], halves["r"], i)).otherwise(halves["l"]).alias("l"),
            F.when(even, halves["r"]).otherwise(shifted(halves["r"], halves["l"], i)).alias("r"),
        )

    middle = F.ceil(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("l"), F.substr(text, middle + 1, F.length(text)).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda h: F.concat(h["l"], h["r"]))


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, r"\D", "")


def _refill(form: Column, digits: Column) -> Column:
    """`form` with its digits replaced, in order, by those of `digits`."""

    def step(done: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1))).otherwise(c)).alias("text"),
            (done["next"] + is_digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step, lambda d: d["text"])


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _permute_digits(key: str | Column, kind: str, digits: Column) -> Column:
    """Another text of as many digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    number = F.lpad(permute_number(key, kind, digits.cast("long"), _power(half), _power(n - half)).cast("string"), n, "0")
    # A long holds every number of 18 digits.
    return F.when(n <= 18, number).otherwise(permute_signs(key, kind, digits, "0123456789"))


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum; counted from the right from 0, places whose parity is `doubled` count twice."""
    places = F.split(F.reverse(digits), "")

    def add(total: Column, x: Column) -> Column:
        return total + x

    def value(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == doubled, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(c.cast("int"))

    return F.aggregate(F.transform(places, value), F.lit(0), add)


def _card(key: str | Column, m: Column) -> Column:
    digits = _digits(m)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)

    def with_check_digit(new: Column) -> Column:
        return F.concat(new, ((10 - _luhn_sum(new, 0) % 10) % 10).cast("string"))

    new = F.transform(F.array(_permute_digits(key, "card", body)), with_check_digit)[0]
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _refill(m, new)).otherwise(m)


def _phone(key: str | Column, m: Column) -> Column:
    """Another number with the same country code or, without one, the same first digit, by which it is known as a number."""
    start = F.regexp_extract(m, r"^\+\d{1,3}(?=[ .(-])|^\+\d|^\(?\d", 0)
    rest = F.substr(m, F.length(start) + 1, F.length(m))
    return F.concat(start, _refill(rest, _permute_digits(key, "phone", _digits(rest))))


def _ip(key: str | Column, m: Column) -> Column:
    parts = F.split(m, r"\.")
    x = F.aggregate(parts, F.lit(0).cast("long"), lambda t, p: t * 256 + p.cast("long"))
    new = permute_number(key, "ip", x, F.lit(65536), F.lit(65536))
    places = F.array(*[F.lit(1 << s).cast("long") for s in (24, 16, 8, 0)])
    return F.transform(F.array(new), lambda n: F.array_join(F.transform(places, lambda p: (F.floor(n / p) % 256).cast("string")), "."))[0]


def _ssn(key: str | Column, m: Column) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999 are in use."""
    area, group, serial = (p.cast("long") for p in (F.substring(m, 1, 3), F.substring(m, 5, 2), F.substring(m, 8, 4)))
    x = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    new = permute_number(key, "ssn", x, F.lit(898), F.lit(99 * 9999))

    def write(n: Column) -> Column:
        area = F.floor(n / (99 * 9999)) + 1
        area = area + (area > 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    return F.transform(F.array(new), write)[0]


def _date(key: str | Column, m: Column) -> Column:
    """Another day of the same century (01 to 00). Centuries have 75 * 487 days, or 92 * 397 without a leap day at their end."""
    iso = m.substr(5, 1) == "-"
    day_first = F.coalesce(F.try_to_date(F.translate(m, "/", "."), "dd.MM.yyyy"), F.try_to_date(F.translate(m, "/", "."), "MM.dd.yyyy"))
    day = F.when(iso, F.try_to_date(m, "yyyy-MM-dd")).otherwise(day_first)
    form = (
        F.when(iso, "yyyy-MM-dd")
        .when(F.try_to_date(F.translate(m, "/", "."), "dd.MM.yyyy").isNotNull(), "dd.MM.yyyy")
        .otherwise("MM.dd.yyyy")
    )
    century = F.floor((F.year(day) - 1) / 100).cast("int")
    start = F.make_date(century * 100 + 1, F.lit(1), F.lit(1))
    long = century % 4 == 3
    new = permute_number(
        key, "date", F.datediff(day, start), F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397)
    )
    moved = F.date_add(start, new.cast("int"))
    text = F.when(form == "yyyy-MM-dd", F.date_format(moved, "yyyy-MM-dd")).when(
        form == "dd.MM.yyyy", F.date_format(moved, "dd.MM.yyyy")
    ).otherwise(F.date_format(moved, "MM.dd.yyyy"))
    text = F.when(m.contains("/"), F.translate(text, ".", "/")).otherwise(text)
    return F.when(day.isNull() | (F.year(day) < 1), m).otherwise(text)


def _email(key: str | Column, m: Column) -> Column:
    return F.concat(permute_signs(key, "email", F.lower(F.substring_index(m, "@", 1)), MAIL_SIGNS), F.lit("@"), F.lower(F.substring_index(m, "@", -1)))


def _secret(key: str | Column, m: Column) -> Column:
    """Upper-case tokens get the pseudonym of their lower-case form, in upper case; mixed ones get it in lower case."""
    upper = (m == F.upper(m)) & (m != F.lower(m))
    new = permute_signs(key, "secret", F.lower(m), "0123456789abcdef")
    return F.transform(F.array(new), lambda n: F.when(upper, F.upper(n)).otherwise(n))[0]


WRITERS: dict[str, Callable[[str | Column, Column], Column]] = {
    "email": _email, "secret": _secret, "ip": _ip, "date": _date, "ssn": _ssn, "phone": _phone, "card": _card,
}


def pseudonym(key: str | Column, match: Column) -> Column:
    """The pseudonym of a text that one of PATTERNS found; a value that fails its checks stays as it is."""
    out = match
    for kind, write in reversed(WRITERS.items()):
        out = F.when(match.rlike(rf"^(?:{PATTERNS[kind]})$"), write(key, match)).otherwise(out)
    return out


def pseudonymize_text(key: str | Column, text: Column) -> Column:
    """`text` with all personal data that it holds replaced; null stays null."""
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    new = F.concat(F.transform(found, lambda m: pseudonym(key, m)), F.array(F.lit("")))
    mended = F.array_join(F.zip_with(F.split(text, ANY, -1), new, lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike(f"[0-9@]|[A-Fa-f]{{32}}") & text.rlike(ANY), mended).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """All rows and columns of `docs`, with personal data in `text` replaced by pseudonyms.

    The plan reads the key from a table of one row, so that neither explain() nor event logs show it.
    """
    table = docs.sparkSession.createDataFrame([(key,)], "key string")
    keyed = docs.withColumn("__pseudonym_key", table.scalar())
    return keyed.withColumn("text", pseudonymize_text(F.col("__pseudonym_key"), F.col("text"))).drop("__pseudonym_key")


@cache
def _passing_key(application: str) -> str:
    return secrets.token_hex(32)


def session_key(spark: SparkSession) -> str:
    """The key that KEY_SETTING holds or, without one, a random key that lasts as long as the application."""
    return spark.conf.get(KEY_SETTING, None) or _passing_key(spark.sparkContext.applicationId)


def pseudonymize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and whether any was."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.col("text").alias("raw"))
    changed = pseudonymize_documents(docs, session_key(spark))
    return changed.select("doc_id", "text", (~F.col("raw").eqNullSafe(F.col("text"))).alias("changed"))
