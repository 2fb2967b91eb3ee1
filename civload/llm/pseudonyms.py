"""Format-preserving pseudonyms for personal values in text.

Numbers and dates that pass their own validity rule are replaced by another valid value of the
same format, chosen by a keyed Feistel permutation. Under one key equal values always get equal
pseudonyms, however they are spaced or punctuated, so documents stay linked; different values
never meet, and whoever holds the key can invert the mapping.

Every value becomes a list of digits with their own bases ("4" is 4 of 10, an IP octet 0..255 of
256, a day 0..36,523 two digits of bases 92 and 397). The network adds keyed digests of one half
of the list to the other half, digit by digit, so results never leave the format.

============= ==================================================== ==============================
kind          valid when                                           kept
============= ==================================================== ==============================
email         name, ``@`` and a domain with a top level            domain, punctuation
phone         ``+`` and 8 to 15 digits, or ddd-ddd-dddd            country code, punctuation
card          13 to 19 digits with a right Luhn digit              first digit; Luhn digit made new
iban          right remainder modulo 97                            country; check digits made new
ssn           area, group and serial in their ranges               dashes
ip            four numbers up to 255                               dots
date          a day of 1900-2099 as y-m-d, m/d/y or d.m.y          century, punctuation, padding
credential    an AKIA key id, or 16+ hex digits after = or a quote AKIA, letter case
============= ==================================================== ==============================

All of it is SQL functions. A null text stays null; text without such values stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.sources.tables import read_table

ROUNDS = 8
# Used when the caller names no key. Take a real one from a secret store: it shows in query plans.
EXAMPLE_KEY = "replace-this-key"

# Possessive quantifiers and look-behinds keep each pattern linear on very long words. The first pattern
# that fits takes the value, so a secret in capitals is not taken for the start of an account.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "credential": r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)|(?<=[=\"'])[0-9A-Fa-f]{16,}+(?!\w)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)"
             r"|(?<![\w-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "date": r"(?<![\w/.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(?:19|20)\d\d|\d\d?\.\d\d?\.(?:19|20)\d\d)(?!\w|[/.-]\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?!\w)",
}

# Phone numbers, accounts and cards are written in groups and could run on into a value after them, as in
# "+1 (212) 555-0142 10.0.0.1". Where a whole value follows, they end before it.
_NEXT = "(?= (?:" + "|".join([PATTERNS["phone"].split("|", 1)[1], *(PATTERNS[k] for k in ("email", "ssn", "ip", "date", "card"))]) + "))"
PATTERNS |= {
    "phone": rf"(?<![\w+])\+\d(?:[ .()-]{{0,2}}\d){{7,14}}{_NEXT}|{PATTERNS['phone']}",
    "iban": rf"(?<!\w)[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_NEXT}|{PATTERNS['iban']}",
    "card": rf"(?<![\w.-])\d(?:[ -]?\d){{12,18}}{_NEXT}|{PATTERNS['card']}",
}
ANY_VALUE = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Country codes of one and of two digits; all others have three.
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"

# Days of a century in two digits whose bases multiply to its length exactly.
CENTURIES = {1900: (92, 397), 2000: (75, 487)}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _half(digits: Column, other: Column, bases: Column, key: str, kind: str, turn: Column) -> Column:
    """Add a keyed digest of the other half to the digits of this half, each within its base."""
    said = F.concat_ws(",", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("array<string>"))
    return _let(F.sha2(said, 512), lambda digest: F.transform(digits, lambda d, i: (
        (d + F.conv(F.substring(digest, i % 32 * 4 + 1, 4), 16, 10).cast("int")) % bases[i]).cast("int")))


def permute_digits(digits: Column, bases: Column, key: str, kind: str) -> Column:
    """Keyed permutation of a list of digits, digit i below ``bases[i]``."""
    cut = F.floor(F.size(digits) / 2).cast("int")
    rest = F.size(digits) - cut
    start = F.struct(F.slice(digits, F.lit(1), cut).alias("a"), F.slice(digits, cut + 1, rest).alias("b"),
                     F.slice(bases, F.lit(1), cut).alias("p"), F.slice(bases, cut + 1, rest).alias("q"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["b"].alias("a"), _half(s["a"], s["b"], s["p"], key, kind, turn).alias("b"),
                                 s["q"].alias("p"), s["p"].alias("q")),
        lambda s: F.concat(s["a"], s["b"]))


def _first_code(char: Column) -> Column:
    """Code of the first character of the same class: 0, A or a."""
    return F.when(char <= "9", 48).when(char <= "Z", 65).otherwise(97)


def _permute_characters(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Permute ASCII letters and digits within their class; everything else keeps its place."""
    chars = F.filter(F.split(text, ""), lambda c: c.rlike("[0-9A-Za-z]"))

    def rebuilt(chars: Column) -> Column:
        digits = F.transform(chars, lambda c: F.ascii(c) - _first_code(c))
        bases = F.transform(chars, lambda c: F.when(c <= "9", 10).otherwise(letters))
        return _let(permute_digits(digits, bases, key, kind), lambda new: F.aggregate(
            F.split(text, ""), F.struct(F.lit("").alias("said"), F.lit(0).alias("n")),
            lambda s, c: F.when(c.rlike("[0-9A-Za-z]"), F.struct(
                F.concat(s["said"], F.char(_first_code(c) + new[s["n"]])).alias("said"), (s["n"] + 1).alias("n")))
            .otherwise(F.struct(F.concat(s["said"], c).alias("said"), s["n"].alias("n"))),
            lambda s: s["said"]))

    return _let(chars, lambda chars: F.when(F.size(chars) < 1, text).otherwise(rebuilt(chars)))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string whose last digit is the check digit."""
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
            c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0))), F.lit(0), lambda total, d: total + d)


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    inner = F.regexp_extract(value, r"^\d(.*)\d$", 1)
    kept_first = F.substring(value, 1, 1)

    def with_check(start: Column) -> Column:
        missing = (10 - _luhn_sum(F.concat(F.regexp_replace(start, "[^0-9]", ""), F.lit("0"))) % 10) % 10
        return F.concat(start, missing.cast("string"))

    return F.when(_luhn_sum(digits) % 10 == 0, _let(
        F.concat(kept_first, _permute_characters(inner, key, "card")), with_check)).otherwise(value)


def _remainder_97(account: Column) -> Column:
    """Remainder of an account number (country and check digits last) with letters as 10..35."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda r, c: F.when(
        c <= "9", (r * 10 + c.cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97).cast("int"))


def _is_iban(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "), F.lit(""))
    return _remainder_97(F.concat(F.regexp_extract(compact, "^.{4}(.*)$", 1), F.substring(compact, 1, 4))) == 1


def _iban(value: Column, key: str) -> Column:
    country = F.substring(value, 1, 2)

    def with_check(body: Column) -> Column:
        left = _remainder_97(F.concat(F.replace(body, F.lit(" "), F.lit("")), country, F.lit("00")))
        return F.concat(country, F.lpad((98 - left).cast("string"), 2, "0"), body)

    return F.when(_is_iban(value), _let(
        _permute_characters(F.regexp_extract(value, "^.{4}(.*)$", 1), key, "iban"), with_check)).otherwise(value)


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - F.when(area > 666, 1).otherwise(0), group - 1, serial - 1)
    bases = F.array(F.lit(898), F.lit(99), F.lit(9999))
    return F.when(valid, _let(permute_digits(digits, bases, key, "ssn"), lambda d: F.format_string(
        "%03d-%02d-%04d", d[0] + 1 + F.when(d[0] >= 665, 1).otherwise(0), d[1] + 1, d[2] + 1))).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    bases = F.array(*[F.lit(256)] * 4)
    return F.when(F.array_max(octets) <= 255, F.array_join(
        permute_digits(octets, bases, key, "ip").cast("array<string>"), ".")).otherwise(value)


def _date(value: Column, key: str) -> Column:
    padded = F.regexp_replace(value, r"\b(\d)\b", "0$1")
    day = F.coalesce(*[F.try_to_timestamp(padded, F.lit(f)) for f in ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")]).cast("date")

    def moved(day: Column) -> Column:
        out = F.lit(None).cast("date")
        for century, (high, low) in CENTURIES.items():
            start = F.lit(f"{century}-01-01").cast("date")
            n = F.datediff(day, start)
            digits = F.array(F.floor(n / low).cast("int"), n % low)
            new = _let(permute_digits(digits, F.array(F.lit(high), F.lit(low)), key, f"date{century}"),
                       lambda d, start=start, low=low: F.date_add(start, d[0] * low + d[1]))
            out = F.when(F.floor(F.year(day) / 100) * 100 == century, new).otherwise(out)
        return out

    short = value.rlike(r"\b\d\b")  # written without leading zeros
    shown = _let(moved(day), lambda new: F.when(value.contains("-"), F.date_format(new, "yyyy-MM-dd"))
                 .when(value.contains("/") & short, F.date_format(new, "M/d/yyyy")).when(value.contains("/"), F.date_format(new, "MM/dd/yyyy"))
                 .when(short, F.date_format(new, "d.M.yyyy")).otherwise(F.date_format(new, "dd.MM.yyyy")))
    return F.when(day.isNull(), value).otherwise(shown)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, f"^(?:{COUNTRY_CODE})?", 0)
    return F.concat(country, _permute_characters(F.substr(value, F.length(country) + 1), key, "phone"))


def _email(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(_permute_characters(name, key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def _credential(value: Column, key: str) -> Column:
    return F.when(value.startswith("AKIA"), F.concat(
        F.lit("AKIA"), _permute_characters(F.substring(value, 5, 16), key, "key id"))).otherwise(
        _permute_characters(value, key, "hex", letters=6))


def pseudonym(value: Column, before: Column, key: str) -> Column:
    """Pseudonym of one matched value; a value that fails its validity rule is returned as it is.

    Hex digits are a secret only if the text ``before`` them ends in = or a quote, and a valid account
    of such digits stays an account."""
    secret = (value.rlike("^[0-9A-Fa-f]{16,}$") & ~value.rlike("^[0-9]{16,19}$") & before.rlike("[=\"']$")
              & ~(value.rlike(f"^(?:{PATTERNS['iban']})$") & _is_iban(value)))
    rules = {"email": _email, "credential": _credential, "ip": _ip, "date": _date, "ssn": _ssn,
             "iban": _iban, "card": _card, "phone": _phone}
    out = value
    for kind, rule in reversed(rules.items()):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$") if kind != "credential"
                     else value.rlike("^AKIA[A-Z0-9]{16}$") | secret,
                     rule(value, key)).otherwise(out)
    return out


def pseudonymise(df: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Replace the personal values in ``text_col``; ``count_col`` optionally takes how many changed."""
    text = F.col(f"`{text_col}`")
    found = F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0))
    between = F.split(text, ANY_VALUE, -1)
    changed = F.when(text.rlike("[0-9@]"), _let(found, lambda values: F.when(F.size(values) > 0, F.struct(
        values.alias("old"), _let(between, lambda gaps: F.transform(
            values, lambda v, i: pseudonym(v, gaps[i], key))).alias("new")))))
    work = "changed"
    while work in df.columns:
        work += "_"
    joined = F.array_join(F.zip_with(between, F.col(work)["new"], lambda gap, new: F.concat(
        gap, F.coalesce(new, F.lit("")))), "")
    out = df.withColumn(work, changed).withColumn(text_col, F.when(F.col(work).isNotNull(), joined).otherwise(text))
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.size(F.filter(F.zip_with(
            F.col(work)["old"], F.col(work)["new"], lambda old, new: old != new), lambda x: x)), F.lit(0)))
    return out.drop(work)


def document_pseudonyms(spark: SparkSession, root: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Every document with its personal values replaced, and how many were."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonymise(docs, key, count_col="n_replaced")
