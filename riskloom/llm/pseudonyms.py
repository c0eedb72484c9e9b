"""Pseudonyms for personal numbers, dates and addresses that keep the format of the original.

Card and phone numbers, IP addresses and dates are replaced by others of the same kind.  A
keyed Feistel network permutes all values of a kind, so equal values stay equal in every
document, different ones stay different, and nobody without the key can tell which value
stood there.  Only valid values are touched: card numbers with a right check digit, IP
addresses with parts up to 255, dates that exist, phone numbers as long as their country has them.  E-mail addresses have no fixed set of
values; they get an address made from a keyed digest.

Everything is built from SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

KEY_SETTING = "spark.riskloom.pseudonymKey"
ROUNDS = 8

CARD = r"(?<!\d)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d)"
#: Country codes, by how many digits follow them.
COUNTRIES = {"10": "[17]|9[01]", "9": "3[134]|4[18]|61", "9,10": "44", "8": "4[57]|65",
             "6,12": r"2[07]|3[0269]|4[0369]|5[1-8]|6[02-46]|8[1246]|9[2-58]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d"}
_NEXT_DIGIT = r"(?:\)?[ ./-]?\(?\d)"
_ABROAD = "|".join(rf"(?:{codes})(?: ?\(0\))?{_NEXT_DIGIT}{{{size}}}" for size, codes in COUNTRIES.items())
_NOT_INSIDE = r"(?<!\d)(?<!\d[.-])"
#: With a country code; in North America without one; elsewhere with a leading zero.  The last two need separators.
PHONE = "|".join((
    r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    rf"\+(?:{_ABROAD})(?!\d)",
    _NOT_INSIDE + r"(?:1[ .-]?(?=\()|1[ .-])?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ ./-])[2-9]\d\d[ .-]\d{4}(?![.-]?\d)",
    _NOT_INSIDE + rf"\(?0(?!\d{{6}})[1-9]{_NEXT_DIGIT}{{7,9}}(?![.-]?\d)"))
#: What comes before the number inside a country, and stays.
PHONE_PREFIX = rf"^(?:\+(?:{'|'.join(COUNTRIES.values())})(?: ?\(0\))?|\+\d{{1,3}}(?=[ .(-])|1(?=[ .(-])|\(?0)"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DAY_FIRST_DATE = r"(?<![\d./])\d{2}\.\d{2}\.\d{4}(?![\d])"
SLASH_DATE = r"(?<![\d/])(?:\d{1,2}/\d{1,2}/\d{4}|\d{4}/\d{2}/\d{2})(?![\d/])"
#: The month comes first where both readings exist.
SLASH_FORMS = ("MM/dd/yyyy", "dd/MM/yyyy", "M/d/yyyy", "d/M/yyyy", "yyyy/MM/dd")
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ANY = "|".join((EMAIL, ISO_DATE, DAY_FIRST_DATE, SLASH_DATE, IP, PHONE, CARD))

#: The calendar repeats after 400 years, that is 189 * 773 days.
FIRST_DAY, LAST_DAY, DAY_SIDES = "1800-01-01", "2199-12-31", (189, 773)


def permuted(left: Column, right: Column, sides: tuple[int, int] | tuple[Column, Column], kind: str, key: Column) -> Column:
    """Permute the pairs (left, right) below ``sides``: a struct (a, b) of numbers in the same ranges.

    In each round one number is shifted by a keyed digest of the other, which can be undone.
    """
    sizes = [s.cast("long") if isinstance(s, Column) else F.lit(s).cast("long") for s in sides]
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     sizes[0].alias("size_a"), sizes[1].alias("size_b"))

    def step(pair: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", key, F.lit(kind), number, pair["size_a"], pair["b"]), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(pair["b"].alias("a"), ((pair["a"] + shift % pair["size_a"]) % pair["size_a"]).alias("b"),
                        pair["size_b"].alias("size_a"), pair["size_a"].alias("size_b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, kind: str, key: Column) -> Column:
    """Permute the strings of as many digits as ``digits`` has (at most 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
                    (F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), rest).cast("long")), kind, key)
    return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), rest, "0"))


def in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced one by one, and all else in place."""
    return F.array_join(F.transform(F.split(found, r"\d"),
                                    lambda part, i: F.concat(part, F.substring(digits, i + 1, F.lit(1)))), "")


def check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` followed by it pass the Luhn check."""
    doubled = F.transform(F.split(F.reverse(payload), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10).cast("string")


def _date(found: Column, forms: tuple[str, ...], key: Column) -> Column:
    """Another date in the first of the ``forms`` in which ``found`` is one."""
    read = [F.try_to_date(found, form) for form in forms]
    day = F.coalesce(*read)
    place = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    pair = permuted(F.floor(place / DAY_SIDES[1]), place % DAY_SIDES[1], DAY_SIDES, "date", key)
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), (pair["a"] * DAY_SIDES[1] + pair["b"]).cast("int"))
    written = F.coalesce(*(F.when(r.isNotNull(), F.date_format(other, form)) for r, form in zip(read, forms)))
    return F.when(day.between(FIRST_DAY, LAST_DAY), written)


def pseudonym(found: Column, key: Column) -> Column:
    """What stands for one match of ``ANY``; null if it isn't a valid value of its kind."""
    digits = F.regexp_replace(found, r"\D", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = permuted_digits(payload, "card", key)
    code = F.regexp_extract(found, PHONE_PREFIX, 0)
    number = F.substring(found, F.length(code) + 1, F.length(found))
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    address = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (65536, 65536), "ip", key)
    quads = [F.floor(address["a"] / 256), address["a"] % 256, F.floor(address["b"] / 256), address["b"] % 256]
    mail = F.sha2(F.concat_ws("/", key, F.lit("mail"), F.lower(found)), 256)

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (F.when(whole(EMAIL), F.concat(F.lit("person."), F.substring(mail, 1, 16), F.lit("@example.invalid")))
            .when(whole(ISO_DATE), _date(found, ("yyyy-MM-dd",), key))
            .when(whole(DAY_FIRST_DATE), _date(found, ("dd.MM.yyyy",), key))
            .when(whole(SLASH_DATE), _date(found, SLASH_FORMS, key))
            .when(whole(IP), F.when(F.array_max(parts) < 256, F.concat_ws(".", *quads)))
            .when(whole(PHONE), F.concat(code, in_format(number, permuted_digits(
                F.regexp_replace(number, r"\D", ""), "phone", key))))
            .when(F.substring(digits, -1, 1) == check_digit(payload), in_format(found, F.concat(card, check_digit(card)))))


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal values in ``text`` replaced, and their number in ``replaced``.

    Null and empty texts stay as they are.  A column ``replaced`` that ``documents`` has is replaced.
    """
    text = F.col("text")
    # Every such value has a digit or an @, and texts without need only this one search.
    matches = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))
    name = "found_" + "_".join(documents.columns)
    found = documents.withColumn(name, F.transform(matches, lambda m: F.struct(
        m.alias("old"), pseudonym(m, F.lit(key)).alias("new"))))
    changed = F.array_join(F.transform(F.split(text, ANY), lambda part, i: F.concat(part, F.coalesce(
        F.get(F.col(name), i)["new"], F.get(F.col(name), i)["old"], F.lit("")))), "")
    number = F.size(F.filter(F.col(name), lambda m: m["new"].isNotNull()))
    return found.withColumns({"text": F.when(F.size(F.col(name)) > 0, changed).otherwise(text),
                              "replaced": F.when(F.col(name).isNull(), 0).otherwise(number)}).drop(name)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal values.

    The secret key comes from the session's ``spark.riskloom.pseudonymKey``.  Without one the
    pseudonyms can be told by anyone who has this code, which only suits trials.
    """
    key = spark.conf.get(KEY_SETTING, "trial")
    return with_pseudonyms(read_table(spark, folder, "documents").select("doc_id", "text"), key)
