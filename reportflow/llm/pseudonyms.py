"""Pseudonyms for personal data that keep the format of what they replace.

Phone numbers, payment card numbers, IP addresses, dates and e-mail addresses are found in the
text and checked. Each is read as a row of places with a radix each (a digit has 10, a letter
26, a byte of an address 256) and permuted by a keyed Feistel network: in every round, one half
of the places is shifted by a keyed hash of the other half. That is one-to-one, so equal values
get equal pseudonyms in all documents and different values stay different, and only the key's
holder can undo it. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.llm.tables import unused

ROUNDS = 8
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": rf"(?<![0-9.]){BYTE}(?:\.{BYTE}){{3}}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])"
    r"|(?<![0-9A-Za-z(+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "card": r"(?<![0-9A-Za-z-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Days from FIRST_DAY in whole spans of four years, each with one leap day.
FIRST_DAY, SPANS, SPAN_DAYS = "1904-01-01", 49, 1461


def _place(value: Column, radix: Column | int) -> Column:
    return F.struct(value.cast("int").alias("value"), (F.lit(radix) if isinstance(radix, int) else radix).cast("int").alias("radix"))


def permute(places: Column, key: str, kind: str) -> Column:
    """Permute an array of ``(value, radix)`` places. Each value stays below its radix."""
    half = F.floor(F.size(places) / 2).cast("int")

    def turn(state: Column, number: Column) -> Column:
        other = F.concat_ws(",", F.transform(state["b"], lambda p: p["value"].cast("string")))
        seed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), F.size(state["a"]).cast("string"), other), 256)

        def shift(place: Column, at: Column) -> Column:
            # A SHA-256 hash gives 15 shifts of 4 hex digits; longer halves go on with new hashes.
            fresh = F.when(at < 15, seed).otherwise(F.sha2(F.concat_ws("|", seed, F.floor(at / 15).cast("string")), 256))
            by = F.conv(fresh.substr((at % 15) * 4 + 1, F.lit(8)), 16, 10).cast("long")
            return _place((place["value"] + by) % place["radix"], place["radix"])

        return F.struct(state["b"].alias("a"), F.transform(state["a"], shift).alias("b"))

    start = F.struct(F.slice(places, F.lit(1), half).alias("a"), F.slice(places, half + 1, F.size(places)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _permute_signs(text: Column, key: str, kind: str) -> Column:
    """Permute the digits among digits and the letters among letters; other signs stay."""

    def read(sign: Column) -> Column:
        code = F.ascii(sign)
        return (
            F.when(code.between(48, 57), _place(code - 48, 10))
            .when(code.between(97, 122), _place(code - 97, 26))
            .when(code.between(65, 90), _place(code - 65, 26))
            .otherwise(_place(F.lit(0), 1))
        )

    def write(place: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        first = F.when(code.between(48, 57), 48).when(code.between(97, 122), 97).when(code.between(65, 90), 65).otherwise(code)
        return F.char(first + place["value"])

    signs = F.split(text, "")
    return F.concat_ws("", F.zip_with(permute(F.transform(signs, read), key, kind), signs, write))


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    values = F.reverse(F.transform(F.split(digits, ""), lambda d: d.cast("int")))
    twice = F.transform(values, lambda d, i: F.when(i % 2 == 0, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return ((10 - F.aggregate(twice, F.lit(0), lambda a, d: a + d) % 10) % 10).cast("string")


def _card(text: Column, key: str) -> Column:
    """All digits but the last are permuted, and the last is made to fit them again."""
    body = F.regexp_replace(text, r"[0-9]$", "")
    new = _permute_signs(body, key, "card")
    return F.concat(new, luhn_digit(F.regexp_replace(new, "[^0-9]", "")))


def _ip(text: Column, key: str) -> Column:
    places = permute(F.transform(F.split(text, r"\."), lambda b: _place(b, 256)), key, "ip")
    return F.concat_ws(".", F.transform(places, lambda p: p["value"].cast("string")))


def _date(text: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(text, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    places = permute(F.array(_place(F.floor(day / SPAN_DAYS), SPANS), _place(day % SPAN_DAYS, SPAN_DAYS)), key, "date")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), places[0]["value"] * SPAN_DAYS + places[1]["value"])
    return F.when(day.between(0, SPANS * SPAN_DAYS - 1), F.date_format(moved, "yyyy-MM-dd")).otherwise(text)


def _phone(text: Column, key: str) -> Column:
    """The country code stays; the other digits are permuted."""
    country = F.regexp_extract(text, r"^(\+[0-9]{1,3}[ .(-]+)?", 0)
    return F.concat(country, _permute_signs(F.substring(text, F.length(country) + 1, F.length(text)), key, "phone"))


def _email(text: Column, key: str) -> Column:
    """The name before the sign is permuted; the domain stays."""
    name = F.substring_index(text, "@", 1)
    return F.concat(_permute_signs(name, key, "email"), F.lit("@"), F.substring_index(text, "@", -1))


def kind_of(found: Column) -> Column:
    """Which kind of personal data a found piece of text is; null if it fails its check."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(found.contains("@"), "email")
        .when(found.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"), "ip")
        .when(found.rlike(f"^{PATTERNS['date']}$"), F.when(F.try_to_date(found, "yyyy-MM-dd").isNotNull(), "date"))
        .when(found.rlike(rf"^(?:{PATTERNS['phone']})$"), "phone")
        .when(F.call_function("luhn_check", digits), "card")
    )


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found piece of text; the text itself where it is not personal data."""
    kind = kind_of(found)
    return (
        F.when(kind == "email", _email(found, key)).when(kind == "ip", _ip(found, key)).when(kind == "date", _date(found, key))
        .when(kind == "phone", _phone(found, key)).when(kind == "card", _card(found, key)).otherwise(found)
    )


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace personal data in every text and add ``n_replaced``, the number of places changed.

    All other columns and all text around the replaced values stay as they are. A null text
    stays null, with ``n_replaced`` 0. Numbers that fail their check (a card number's last
    digit, a date that does not exist) are not personal data and stay.
    """
    old, new = unused(docs, "_found"), unused(docs, "_new")
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    split = docs.withColumn(old, F.when(F.col(text).rlike("[0-9@]"), found))
    named = split.withColumn(new, F.transform(old, lambda x: pseudonym(x, secret)))
    around = F.split(F.col(text), ANY, -1)
    joined = F.concat_ws("", F.flatten(F.zip_with(around, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    changed = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x))
    return named.withColumn("n_replaced", F.when(F.size(old) > 0, changed).otherwise(0)).withColumn(
        text, F.when(F.size(old) > 0, joined).otherwise(F.col(text))
    ).drop(old, new)
