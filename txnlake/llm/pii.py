"""Pseudonyms for personal data that keep each value's format.

E-mail addresses, IP addresses, phone numbers, payment card numbers, IBANs, US
social security numbers and calendar dates are found in running text. Those
that have check digits or ranges are validated. Each value is replaced by
another of the same format: its digits and letters go through a keyed Feistel
network over their own alphabet, so the mapping is one to one, equal values stay
linked across all documents, and the holder of the key can undo it.

Everything is built from Spark SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.common import let, read_documents

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|(?:19|20)\d\d/[01]\d/[0-3]\d|[0-3]\d([./])[0-3]\d\1(?:19|20)\d\d)(?![\w/-]|\.\d)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
CARD = r"(?<![\w+])\d(?:[ -]?\d){12,18}(?![\w-])"
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
PHONE = r"(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w|-\d)|(?<!\w)\+\d{8,15}(?!\w)"
ANY = "|".join((EMAIL, IP, DATE.replace(r"\1", r"[./]"), SSN, CARD, IBAN, PHONE))
# Texts without this hold none of the above.
HINT = r"[@]|\d[ .()/-]{0,2}\d"

# Days of the years 1900 to 2099, which are 17 * 4297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def permute(values: Column, sizes: Column, key: str, inverse: bool = False) -> Column:
    """Map whole numbers, each from 0 to below its size, to others in the same ranges.

    An alternating Feistel network: in each round one half moves by amounts that
    only the key and the other half determine, so ``inverse`` can undo it.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def one_round(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, 1, half))
        secret = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), F.array_join(other.cast("array<string>"), ",")), 256)

        def moved(seed: Column) -> Column:
            def one(x: Column, i: Column) -> Column:
                size = F.get(sizes, i)
                by = F.pmod(F.xxhash64(seed, i), size)
                return F.when((i < half) == first, F.pmod(x - by if inverse else x + by, size)).otherwise(x)

            return F.transform(state, one)

        return let(secret, moved)

    order = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
    return F.aggregate(F.array(*[F.lit(r) for r in order]), values, one_round)


def characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def alphabet(code: Column) -> tuple[Column, Column]:
    """First character code and size of the alphabet that a letter or digit belongs to."""
    first = F.when(code < 58, 48).when(code < 91, 65).otherwise(97)
    return first, F.when(code < 58, 10).otherwise(26).cast("bigint")


def permute_characters(plain: Column, key: str, inverse: bool = False) -> Column:
    """Permute a string of ASCII letters and digits; each keeps its kind."""

    def changed(codes: Column) -> Column:
        values = F.transform(codes, lambda c: (c - alphabet(c)[0]).cast("bigint"))
        sizes = F.transform(codes, lambda c: alphabet(c)[1])
        moved = permute(values, sizes, key, inverse)
        return F.array_join(F.transform(moved, lambda v, i: F.char(v + alphabet(F.get(codes, i))[0])), "")

    return let(F.transform(characters(plain), lambda c: F.ascii(c)), changed)


def refill(template: Column, plain: Column) -> Column:
    """``template`` with its letters and digits replaced in order by those of ``plain``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def add(state: Column, c: Column) -> Column:
        fits = c.rlike("[A-Za-z0-9]")
        return F.struct(
            F.concat(state["text"], F.when(fits, F.substring(plain, state["next"], F.lit(1))).otherwise(c)).alias("text"),
            (state["next"] + fits.cast("int")).alias("next"),
        )

    return F.aggregate(characters(template), start, add, lambda state: state["text"])


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second from the right doubled (the last counts once)."""

    def add(total: Column, d: Column, i: Column) -> Column:
        return total + F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)

    weighted = F.transform(F.reverse(F.transform(characters(digits), lambda c: c.cast("int"))), lambda d, i: add(F.lit(0), d, i))
    return F.aggregate(weighted, F.lit(0), lambda a, b: a + b)


def iban_rest(country: Column, check: Column, account: Column) -> Column:
    """Remainder by 97 of the number that an IBAN stands for."""
    moved = F.concat(account, country, check)
    value = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(characters(moved), F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def other_email(value: Column, key: str, inverse: bool) -> Column:
    """The top-level domain stays."""
    top = F.substring_index(value, ".", -1)
    body = F.substring(value, F.lit(1), F.length(value) - F.length(top))
    return F.concat(refill(body, permute_characters(F.regexp_replace(body, "[^A-Za-z0-9]", ""), key, inverse)), top)


def other_ip(value: Column, key: str, inverse: bool) -> Column:
    parts = F.split(value, r"\.").cast("array<bigint>")
    sizes = F.array(*[F.lit(256).cast("bigint")] * 4)
    return F.array_join(permute(parts, sizes, key, inverse).cast("array<string>"), ".")


def other_date(value: Column, key: str, inverse: bool) -> Column:
    """Another day of the years 1900 to 2099; text that names no such day stays.

    Slashes stand for day/month/year if that is a day, else for month/day/year. The
    latter only become days that can't be read the other way, so they can be undone.
    """
    first = F.lit(FIRST_DAY).cast("date")
    low = DAY_PARTS[1]
    sizes = F.array(*[F.lit(n).cast("bigint") for n in DAY_PARTS])

    def moved(day: Column) -> Column:
        number = F.datediff(day, first).cast("bigint")
        return let(permute(F.array(F.floor(number / low).cast("bigint"), number % low), sizes, key, inverse), lambda new: F.date_add(first, (new[0] * low + new[1]).cast("int")))

    def moved_past_12th(day: Column) -> Column:
        start = F.struct(day.alias("day"), F.lit(False).alias("done"))
        step = lambda state, _: F.when(state["done"], state).otherwise(let(moved(state["day"]), lambda new: F.struct(new.alias("day"), (F.dayofmonth(new) > 12).alias("done"))))
        return F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, step, lambda state: state["day"])

    result = value
    for form in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd", "yyyy-MM-dd"):
        day = F.try_to_date(value, form)
        new = moved_past_12th(day) if form.startswith("MM") else moved(day)
        result = F.when(day.isNotNull(), F.date_format(new, form)).otherwise(result)
    return result


def other_card(value: Column, key: str, inverse: bool) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)

    def checked(new: Column) -> Column:
        return refill(value, F.concat(new, F.pmod(-luhn_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")))

    return let(permute_characters(body, key, inverse), checked)


def card_inside(value: Column) -> Column:
    """The longest valid card number made of whole digit groups of ``value``: its ``size``, ``place`` and ``text``.

    ``place`` is minus its first position, so that of two equally long ones the first counts. Null if there is none.
    """
    padded = F.concat(F.lit(" "), value, F.lit(" "))
    is_gap = lambda i: F.substring(padded, i, F.lit(1)).isin(" ", "-")
    places = F.sequence(F.lit(1), F.length(value))

    def span(start: Column, end: Column) -> Column:
        text = F.substring(value, start, end - start + 1)
        return F.struct(F.length(F.regexp_replace(text, "[ -]", "")).alias("size"), (-start).alias("place"), text.alias("text"))

    ends = F.filter(places, lambda i: is_gap(i + 2))
    spans = F.flatten(F.transform(F.filter(places, is_gap), lambda start: F.transform(F.filter(ends, lambda end: end > start), lambda end: span(start, end))))
    return F.array_max(F.filter(spans, lambda s: (s["size"] >= 13) & (luhn_sum(F.regexp_replace(s["text"], "[ -]", "")) % 10 == 0)))


def other_card_inside(value: Column, key: str, inverse: bool) -> Column:
    """``value`` with the card number among its digit groups replaced; itself if it has none.

    New digits may form another valid number with the groups beside them. They are
    replaced again until the card number is found where it was, so that it can be undone.
    """

    def replaced(card: Column) -> Column:
        start, length = -card["place"], F.length(card["text"])

        def again(state: Column, _: Column) -> Column:
            old = state["text"]
            new = F.concat(F.substring(old, F.lit(1), start - 1), other_card(F.substring(old, start, length), key, inverse), F.substring(old, start + length, F.length(old)))

            def checked(text: Column) -> Column:
                found = card_inside(text)
                same = (found["place"] == card["place"]) & (found["size"] == card["size"])
                return F.struct(text.alias("text"), F.coalesce(same, F.lit(False)).alias("done"))

            return F.when(state["done"], state).otherwise(let(new, checked))

        first = F.struct(value.alias("text"), F.lit(False).alias("done"))
        return F.when(card.isNull(), value).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(100)), first, again, lambda state: state["text"]))

    return let(card_inside(value), replaced)


def other_iban(value: Column, key: str, inverse: bool) -> Column:
    """Country and check digits frame the account, which is permuted."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))

    def checked(new: Column) -> Column:
        check = F.lpad((98 - iban_rest(country, F.lit("00"), new)).cast("string"), 2, "0")
        return refill(value, F.concat(country, check, new))

    return let(permute_characters(account, key, inverse), checked)


def other_ssn(value: Column, key: str, inverse: bool) -> Column:
    """Another valid social security number: areas 001 to 899 without 666, no group 00, no serial 0000."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("bigint") for i in (1, 2, 3))
    parts = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    sizes = F.array(*[F.lit(n).cast("bigint") for n in (898, 99, 9999)])

    def written(new: Column) -> Column:
        return F.format_string("%03d-%02d-%04d", new[0] + F.when(new[0] >= 665, 2).otherwise(1), new[1] + 1, new[2] + 1)

    return let(permute(parts, sizes, key, inverse), written)


def other_number(value: Column, key: str, inverse: bool) -> Column:
    """The last ten digits are permuted, so a country code in front stays.

    Digit groups without ``+`` or brackets are a phone number if they have 10 or 11 digits; others stay.
    """
    digits = F.regexp_replace(value, r"\D", "")
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    tail = F.substring(digits, kept + 1, F.length(digits))
    new = refill(value, F.concat(F.substring(digits, F.lit(1), kept), permute_characters(tail, key, inverse)))
    return F.when(value.rlike(r"[+(]") | F.length(digits).isin(10, 11), new).otherwise(value)


def pseudonym(value: Column, key: str, inverse: bool = False) -> Column:
    """The value that stands for a found one; itself if it fails its validation."""
    plain = F.regexp_replace(value, r"[ -]", "")
    is_card = plain.rlike(r"^\d{13,19}$")
    is_iban = plain.rlike(r"^[A-Z]{2}\d\d[A-Z0-9]{8,}$")
    luhn = luhn_sum(plain) % 10 == 0
    valid_iban = iban_rest(F.substring(plain, 1, 2), F.substring(plain, 3, 2), F.substring(plain, F.lit(5), F.length(plain))) == 1
    return (
        F.when(value.contains("@"), other_email(value, key, inverse))
        .when(value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), other_ip(value, key, inverse))
        .when(value.rlike(f"^(?:{DATE})$"), other_date(value, key, inverse))
        .when(value.rlike(f"^(?:{SSN})$"), other_ssn(value, key, inverse))
        .when(is_iban, F.when(valid_iban, other_iban(value, key, inverse)).otherwise(value))
        .when(is_card & luhn, other_card(value, key, inverse))
        .when(is_card & ~value.startswith("+"), other_card_inside(value, key, inverse))
        .otherwise(other_number(value, key, inverse))
    )


def pseudonymise(text: Column, key: str, inverse: bool = False) -> Column:
    """A struct of the changed ``text`` and the number of values ``replaced`` in it.

    Null stays null, an empty text empty. Text around the values is left as it is, and
    equal values get equal pseudonyms in every row, repeated rows included.
    """

    def joined(found: Column) -> Column:
        new = F.transform(found, lambda value: pseudonym(value, key, inverse))
        between = F.split(text, ANY)
        changed = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(new, i), F.lit("")))), "")
        return F.struct(changed.alias("text"), F.size(F.filter(F.arrays_zip(found.alias("old"), new.alias("new")), lambda p: p["old"] != p["new"])).alias("replaced"))

    untouched = F.struct(text.alias("text"), F.lit(0).alias("replaced"))
    return F.when(text.rlike(HINT), let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), joined)).otherwise(untouched)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """Documents with personal data replaced; ``n_chars``, if there, follows the new text."""
    changed = docs.withColumn("text", pseudonymise(F.col("text"), key)["text"])
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def pseudonymised_texts(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Every document's text with pseudonyms, and how many values were replaced."""
    result = pseudonymise(F.col("text"), key)
    return read_documents(spark, tables_dir).select("doc_id", result.alias("_new")).select("doc_id", "_new.text", "_new.replaced")
