"""Format-preserving pseudonyms for personal data in texts.

Addresses, numbers and dates are found by pattern, validated, and permuted
within their own format by a keyed Feistel network: a card number becomes
another card number with a right check digit, a date another date.  The same
value gives the same pseudonym in every document, and different values never
share one.  All of it is built from column expressions, row by row, so nothing
is shuffled.

Not looked for: names and postal addresses, IPv6 addresses, dates with month
names or two-digit years, phone numbers of seven digits or with an extension,
unbroken ten digits that start with 0 or 1 (mostly times and counters), and
credentials without one of the listed names before them, AKIA keys excepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What is looked for, in this order at each place of a text.  <cards> stands for
# the card numbers of the text, see ``card_numbers``.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "credential": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
                  r"|(?<!\w)(?i:password|passwd|token|secret|api_key)\s?[=:]\s?\"?[^\s\"]{8,}+",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}(?=T\d{2}|(?![\w-]|[.]\d))"
            r"|(?:\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w-]|[.]\d))",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|[.]\d)",
    "phone": r"(?<!\w)(?:\+1[ .-]?)?(?:(?:\(?\d{3}\)?[ .-]|\(\d{3}\))\d{3}[ .-]\d{4}|[2-9]\d{9})(?!\w)"
             r"|(?<!\w)\+[2-9]\d{0,2}(?:[ .-]?(?!<cards>)\(?\d{2,4}\)?){2,4}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)<cards>",
}
ANY_PATTERN = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
NO_CARDS = "(?!)"
# Numbers with single blanks or hyphens between them, and so many digits of them.
NUMBER_RUN = r"(?<!\w)(?=\d(?:[ -]?\d){12})\d++(?!\w)(?:[ -]\d++(?!\w))*+"
RUN_PART = r"(?<!\w)(?=(\d(?:[ -]?\d){%d})(?!\w))"
# The usual 16 and 15 digits come first, for a part may also be valid with what follows it.
CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _noise(key: str, step: Column, other: Column) -> Column:
    """128 hex digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat(F.lit(f"{key}|"), step.cast("string"), F.lit("|"), other.cast("string")), 512)


def _shift_characters(half: Column, noise: Column) -> Column:
    """Move each letter or digit of ``half`` within its own kind."""
    def moved(place: Column, noise: Column) -> Column:
        char = half.substr(place, F.lit(1))
        step = F.conv(noise.substr(place % 32 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(char)
        return (F.when(char.rlike("^[0-9]$"), F.char((code - 48 + step) % 10 + 48))
                .when(char.rlike("^[a-z]$"), F.char((code - 97 + step) % 26 + 97))
                .when(char.rlike("^[A-Z]$"), F.char((code - 65 + step) % 26 + 65)).otherwise(char))

    places = F.sequence(F.lit(1), F.greatest(F.length(half), F.lit(1)))
    return F.when(half == "", half).otherwise(
        bind(noise, lambda noise: F.array_join(F.transform(places, lambda place: moved(place, noise)), "")))


def permute_characters(value: Column, key: str) -> Column:
    """A keyed permutation of all strings with the same kinds of characters in
    the same places; characters other than A-Z, a-z and 0-9 stay."""
    middle = (F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), middle).alias("a"),
                     value.substr(middle + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, i: F.when(i % 2 == 0, F.struct(_shift_characters(s["a"], _noise(key, i, s["b"])).alias("a"),
                                                 s["b"].alias("b")))
        .otherwise(F.struct(s["a"].alias("a"), _shift_characters(s["b"], _noise(key, i, s["a"])).alias("b"))),
        lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, low: int | Column, high: int | Column, key: str) -> Column:
    """A keyed permutation of the numbers 0 to ``low * high - 1``."""
    low, high = (F.lit(n) if isinstance(n, int) else n for n in (low, high))

    def turn(s: Column, i: Column) -> Column:
        a, b = s["a"], s["b"]
        step = lambda other: F.conv(_noise(key, i, other).substr(1, 12), 16, 10).cast("long")
        return (F.when(i % 2 == 0, F.struct(((a + step(b)) % low).alias("a"), b.alias("b")))
                .otherwise(F.struct(a.alias("a"), ((b + step(a)) % high).alias("b"))))

    start = F.struct((value % low).cast("long").alias("a"), F.floor(value / low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["b"] * low + s["a"])


def _pour(template: Column, fresh: Column) -> Column:
    """``template`` with its digits replaced in order by those of ``fresh``."""
    def at(place: Column, digits: Column) -> Column:
        char = template.substr(place, F.lit(1))
        nth = F.length(F.regexp_replace(template.substr(F.lit(1), place), r"\D", ""))
        return F.when(char.rlike(r"^\d$"), digits.substr(nth, F.lit(1))).otherwise(char)

    places = F.sequence(F.lit(1), F.length(template))
    return bind(fresh, lambda digits: F.array_join(F.transform(places, lambda place: at(place, digits)), ""))


def luhn_digit(body: Column) -> Column:
    """The check digit that follows ``body``."""
    def value(place: Column) -> Column:
        digit = body.substr(place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when((F.length(body) - place) % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), lambda s, place: s + value(place))
    return ((10 - total % 10) % 10).cast("string")


def card_numbers(text: Column) -> Column:
    """The card numbers in ``text``: 13 to 19 digits with a right check digit.

    Other numbers may stand beside a card, such as its last month or its code,
    so every part of a run of numbers is tried.  A part in several groups is
    right by chance one time in ten; unless it is the whole run it must also
    start like a card (2[2-7] or 3 to 6) and have no group of one or two digits
    but the last, so that columns of years or small numbers stay.
    """
    def is_card(part: Column, runs: Column) -> Column:
        digits = F.regexp_replace(part, "[ -]", "")
        likely = (~part.rlike("[ -]") | F.array_contains(runs, part)
                  | part.rlike("^(?:2[2-7]|[3-6])") & ~part.rlike(r"(?:^|[ -])\d{1,2}[ -]"))
        return likely & bind(digits, lambda digits: luhn_digit(digits.substr(F.lit(1), F.length(digits) - 1))
                             == F.right(digits, F.lit(1)))

    def cards(runs: Column) -> Column:
        parts = bind(F.array_join(runs, "|"), lambda joined: F.concat(
            *[F.regexp_extract_all(joined, F.lit(RUN_PART % (length - 1)), 1) for length in CARD_LENGTHS]))
        return F.filter(F.array_distinct(parts), lambda part: is_card(part, runs))

    return bind(F.regexp_extract_all(text, F.lit(NUMBER_RUN), 0), cards)


def _card(value: Column, key: str) -> Column:
    """First digit (the network) kept, the rest permuted, the check digit
    made right."""
    digits = F.regexp_replace(value, r"\D", "")
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    fresh = F.concat(digits.substr(1, 1), permute_characters(body.substr(F.lit(2), F.length(body)), key))
    return _pour(value, bind(fresh, lambda fresh: F.concat(fresh, luhn_digit(fresh))))


def _date(value: Column, key: str) -> Column:
    """Another day of the same hundred years (…1925 to 2024, 2025 to 2124…) in
    the same notation.  A day that no calendar has is no date and stays."""
    result = value
    for shape, formats in ((r"^\d{4}-", ["yyyy-MM-dd"]), (r"^\d{2}\.", ["dd.MM.yyyy"]),
                           (r"^\d{2}/", ["MM/dd/yyyy", "dd/MM/yyyy"])):
        for form in reversed(formats):
            day = F.try_to_timestamp(value, F.lit(form)).cast("date")
            first = (F.floor((F.year(day) - 25) / 100) * 100 + 25).cast("int")
            start = F.make_date(first, F.lit(1), F.lit(1))
            whole = F.datediff(F.make_date(first + 100, F.lit(1), F.lit(1)), start) == 36525
            # 36,525 days are 75 x 487, the 36,524 of a century without a leap day 92 x 397.
            moved = permute_number(F.datediff(day, start), F.when(whole, 75).otherwise(92),
                                   F.when(whole, 487).otherwise(397), key)
            fresh = F.date_format(F.date_add(start, moved.cast("int")), form)
            result = F.when(value.rlike(shape) & day.isNotNull(), fresh).otherwise(result)
    return result


def _ip(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, octet: s * 256 + octet.cast("long"))
    return bind(permute_number(number, 1 << 16, 1 << 16, key), lambda fresh: F.concat_ws(
        ".", *[(F.shiftright(fresh, bits) % 256).cast("string") for bits in (24, 16, 8, 0)]))


def _keep_start(value: Column, pattern: str, key: str) -> Column:
    """Permute what follows the part of ``value`` that matches ``pattern``."""
    start = F.regexp_extract(value, pattern, 0)
    return F.concat(start, permute_characters(value.substr(F.length(start) + 1, F.length(value)), key))


def _digits(value: Column, key: str) -> Column:
    """Permute the last ten digits; a country code before them stays."""
    digits = F.regexp_replace(value, r"\D", "")
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    return _pour(value, F.concat(digits.substr(F.lit(1), kept),
                                 permute_characters(digits.substr(kept + 1, F.length(digits)), key)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, by the kind it is of."""
    own = {kind: f"{key}|{kind}" for kind in PATTERNS}
    is_kind = lambda kind: value.rlike(f"^(?:{PATTERNS[kind].replace('<cards>', NO_CARDS)})$")
    return (F.when(is_kind("email"), F.concat(permute_characters(F.substring_index(value, "@", 1), own["email"]),
                                              F.lit("@"), F.substring_index(value, "@", -1)))
            .when(is_kind("credential"), _keep_start(value, r'^(?:AKIA|\w+\s?[=:]\s?"?)', own["credential"]))
            .when(is_kind("date"), _date(value, own["date"]))
            .when(is_kind("ip"), _ip(value, own["ip"]))
            .when(is_kind("phone"), _digits(value, own["phone"]))
            .when(is_kind("ssn"), _digits(value, own["ssn"]))
            .otherwise(_card(value, own["card"])))


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym.

    Null stays null; a text without such values, the empty text among them,
    comes back unchanged.  Whoever knows ``key`` can undo the permutation, so
    keep it secret and use one key per corpus.
    """
    def replaced(pattern: Column) -> Column:
        kept, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, 0)
        fresh = F.concat(F.transform(found, lambda value: pseudonym(value, key)), F.array(F.lit("")))
        return F.array_join(F.zip_with(kept, fresh, lambda a, b: F.concat(a, b)), "")

    cards = F.when(text.rlike(NUMBER_RUN), bind(card_numbers(text), lambda cards: F.when(
        F.size(cards) > 0, F.concat(F.lit("(?:"), F.array_join(cards, "|"), F.lit(r")(?!\w)")))))
    pattern = F.replace(F.lit(ANY_PATTERN), F.lit("<cards>"), F.coalesce(cards, F.lit(NO_CARDS)))
    possible = "|".join((ANY_PATTERN.replace("<cards>", NO_CARDS), NUMBER_RUN))
    return F.when(text.rlike("[0-9@=:]") & text.rlike(possible), bind(pattern, replaced)).otherwise(text)


def with_pseudonyms(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``column`` replaced; other columns stay."""
    return docs.withColumn(column, pseudonymise(F.col(column), key))
