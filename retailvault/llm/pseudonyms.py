"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value is validated (check digits, ranges, calendar), then permuted by a keyed Feistel network
among the valid values of its format: a card number becomes another number with a right check
digit, a date another date.  A permutation never gives two values the same pseudonym, and equal
values get equal ones in every document, so links between documents remain.  Spaces and punctuation
inside a value stay where they are.  E-mail addresses have no numeric format; their names become
keyed digests at a reserved domain.

Only column expressions are used; texts stay where they lie.

Defined results: a null text stays null; a text without such values is returned unchanged, as are
numbers that are not valid in any format.  Whoever knows the key can reverse the pseudonyms of numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailvault.sources.tables import read_table

ROUNDS = 8
#: What each kind looks like; the first that fits a place is taken.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
DATE = r"(?<![\d.-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
PHONE = r"(?:(?<![\w+])\+?1[ .-]?)?(?:\(\d{3}\) ?|(?<![\d.-])\d{3}[ .-])[2-9]\d\d[ .-]\d{4}(?!\d|-\d)"
SOCIAL = r"(?<![\d.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ANY = "|".join((EMAIL, DATE, IP, PHONE, SOCIAL, CARD))
#: Days from 1900-01-02 to 2099-12-31 are 184 x 397, so they can be permuted in two parts.
FIRST_DAY, DAYS = "1900-01-02", (184, 397)


def let(value: Column, use) -> Column:
    """Compute ``value`` once and ``use`` it any number of times."""
    return F.transform(F.array(value), use)[0]


def keyed(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A pseudo-random number below 2^60 that only the key's owner can compute."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn, half, F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(value: Column, high: Column | int, low: Column | int, key: str, kind: str) -> Column:
    """Permute the numbers from 0 to high * low - 1: each half in turn is shifted by a digest of the other."""
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (high, low))

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(state.a + keyed(key, kind, i, state.b), high)).otherwise(state.a).alias("a"),
            F.when(even, state.b).otherwise(F.pmod(state.b + keyed(key, kind, i, state.a), low)).alias("b"))

    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s.a * low + s.b)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def check_sum(digits: Column) -> Column:
    """Sum of the digits from the right, every second one doubled (its digits added)."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def refill(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, from left to right, by the given ones."""
    start = F.struct(F.lit("").alias("text"), digits.alias("left"))
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s.text, F.left(s.left, F.lit(1))).alias("text"), F.substr(s.left, F.lit(2)).alias("left"))
    ).otherwise(F.struct(F.concat(s.text, c).alias("text"), s.left.alias("left"))), lambda s: s.text)


def padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def card_pseudonym(value: Column, key: str) -> Column:
    """Another card number of the same length; all digits but the last are permuted, which then follows."""
    def another(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        half = F.floor(F.length(body) / 2).cast("int")
        high, low = F.pow(F.lit(10), F.length(body) - half).cast("long"), F.pow(F.lit(10), half).cast("long")
        changed = padded(feistel(body.cast("long"), high, low, key, "card"), F.length(body))
        whole = let(changed, lambda c: F.concat(c, F.pmod(-check_sum(F.concat(c, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(check_sum(digits) % 10 == 0, refill(value, whole)).otherwise(value)

    return let(digits_of(value), another)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another number in the same area: exchanges from 200 to 999, lines from 0000 to 9999."""
    digits = digits_of(value)
    local = F.right(digits, F.lit(7)).cast("long") - 2_000_000
    area = F.substr(digits, F.lit(1), F.length(digits) - 7)
    return refill(value, F.concat(area, (feistel(local, 800, 10_000, key, "phone") + 2_000_000).cast("string")))


def social_pseudonym(value: Column, key: str) -> Column:
    """Another social security number: group 01 to 99 and serial 0001 to 9999 of the same area."""
    digits = digits_of(value)
    number = (F.substr(digits, F.lit(4), F.lit(2)).cast("long") - 1) * 9999 + F.right(digits, F.lit(4)).cast("long") - 1
    changed = let(feistel(number, 99, 9999, key, "social"),
                  lambda n: F.concat(padded(F.floor(n / 9999) + 1, 2), padded(n % 9999 + 1, 4)))
    return refill(value, F.concat(F.left(digits, F.lit(3)), changed))


def ip_pseudonym(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    return let(feistel(number, 65_536, 65_536, key, "ip"), lambda n: F.concat_ws(
        ".", *[F.pmod(F.floor(n / 256**i), F.lit(256)).cast("string") for i in (3, 2, 1, 0)]))


def date_pseudonym(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date")).cast("long")
    changed = F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(day, *DAYS, key, "date").cast("int"))
    return F.when(day >= 0, F.date_format(changed, "yyyy-MM-dd")).otherwise(value)


def email_pseudonym(value: Column, key: str) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(value), F.lit(key)), 256)
    return F.concat(F.lit("u"), F.substring(digest, 1, 16), F.lit("@example.org"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value in any of the formats."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), email_pseudonym(value, key)).when(whole(DATE), date_pseudonym(value, key))
            .when(whole(IP), ip_pseudonym(value, key)).when(whole(PHONE), phone_pseudonym(value, key))
            .when(whole(SOCIAL), social_pseudonym(value, key)).otherwise(card_pseudonym(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """The given rows with personal values in ``text`` replaced, and how many there were in ``count``."""
    column = F.col(f"`{text}`")
    found = F.transform(F.regexp_extract_all(column, F.lit(ANY), F.lit(0)), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    between = F.split(column, ANY, -1)
    values = F.when(column.rlike("[0-9@]"), let(found, lambda pairs: F.struct(
        F.array_join(F.flatten(F.zip_with(between, pairs, lambda a, p: F.array(a, F.coalesce(p.new, F.lit(""))))), "").alias("text"),
        F.size(F.filter(pairs, lambda p: p.old != p.new)).alias("n")))
    ).otherwise(F.struct(column.alias("text"), F.lit(0).alias("n")))
    name = next(n for n in ("changed", *(f"changed_{i}" for i in range(len(docs.columns)))) if n not in docs.columns)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, count)]
    return docs.withColumn(name, values).select(*others, F.col(f"{name}.text").alias(text), F.col(f"{name}.n").alias(count))


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = "set your own key") -> DataFrame:
    """Every document with its personal values replaced.  Pass a secret ``key`` for texts that leave the house."""
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
