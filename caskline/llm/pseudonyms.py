"""Format-preserving pseudonyms for personal data in texts.

Card numbers (Luhn digit valid), bank account numbers (IBAN, check digits valid),
social security numbers, telephone numbers, IPv4 addresses, calendar dates and
the local parts of e-mail addresses are replaced in place by keyed permutations
of the values that their format allows: a card number stays a valid card number,
a date stays a date, lengths and separators do not change.  A permutation maps equal values to equal
pseudonyms in every document and different values to different ones, so
records stay linked without showing the original.

The permutation is a Feistel network over two unequal halves with SHA-256 as
its round function.  It runs as built-in functions on the matches of a text;
texts without a digit or an ``@`` pass through untouched.

Left as they are: names and postal addresses, IPv6 addresses, and telephone
numbers that neither start with ``+`` nor have ten digits in groups of 3, 3 and 4.
A number that follows an international telephone number after one blank counts
as part of it, up to 15 digits.  The key is part of the query plan: who may read
the plans or event logs of a run can undo its pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline.llm.words import let

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)"
ISO_DATE = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
DOT_DATE = r"(?<![\w.])\d\d\.\d\d\.(?:19|20)\d\d(?!\w|\.\d)"
SLASH_DATE = r"(?<![\w/])\d\d/\d\d/(?:19|20)\d\d(?![\w/])"
SECURITY = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
ABROAD = r"(?<![\w+])\+[1-9](?:[ .()/-]{0,2}\d){7,14}(?!\w)"
# An account number in one piece, or in printed groups of four that hold a digit from the third on.
ACCOUNT = (r"(?<!\w)[A-Z]{2}\d\d(?:(?=(?:[A-Z]*\d){4})[A-Z0-9]{11,30}"
           r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)(?!\w)")
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PERSONAL = "|".join([EMAIL, ADDRESS, ISO_DATE, DOT_DATE, SLASH_DATE, SECURITY, PHONE, ABROAD, ACCOUNT, CARD])

# Country calling codes of one and two digits; all others have three.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# All days of 1900 to 2099, the years that the date patterns accept: 73,049 = 17 * 4,297.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)
# Areas 001-899 without 666, groups 01-99, serials 0001-9999.
SECURITY_HALVES = (898 * 99, 9999)


def permute(high: Column, low: Column, sizes: tuple, key: str, domain: str) -> Column:
    """A keyed permutation of pairs with ``high < sizes[0]`` and ``low < sizes[1]``, as struct ``(a, b)``."""
    m, n = (F.lit(s) if isinstance(s, int) else s for s in sizes)

    def mix(pair: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(domain), pair["m"], pair["n"], step, pair["b"]), 256)
        noise = F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")
        return F.struct(pair["b"].alias("a"), ((pair["a"] + noise) % pair["m"]).alias("b"),
                        pair["n"].alias("m"), pair["m"].alias("n"))

    start = F.struct(*[x.cast("bigint").alias(name) for x, name in ((high, "a"), (low, "b"), (m, "m"), (n, "n"))])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix)


def _permute_digits(digits: Column, key: str) -> Column:
    """Another digit string of the same length, at most 18."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    pair = permute(F.substr(digits, F.lit(1), left), F.substr(digits, left + 1, right),
                   (F.pow(F.lit(10), left), F.pow(F.lit(10), right)), key, "digits")
    return let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"),
                                        F.lpad(p["b"].cast("string"), right, "0")))


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?s)."), F.lit(0))


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by those of ``digits``."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(done["out"], F.when(is_digit, F.substr(digits, done["at"], F.lit(1)))
                                 .otherwise(char)).alias("out"),
                        (done["at"] + is_digit.cast("int")).alias("at"))
    return F.aggregate(_characters(shape), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put,
                       lambda done: done["out"])


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes a digit string a valid card number."""
    def weigh(char: Column, at: Column) -> Column:
        doubled = char.cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    total = F.aggregate(F.transform(_characters(F.reverse(payload)), weigh), F.lit(0), lambda s, x: s + x)
    return ((10 - total % 10) % 10).cast("string")


def _card(found: Column, key: str) -> Column:
    def change(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
        fresh = let(_permute_digits(payload, key), lambda p: F.concat(p, luhn_digit(p)))
        return F.when(luhn_digit(payload) == F.right(digits, F.lit(1)),
                      let(fresh, lambda d: _refill(found, d))).otherwise(found)
    return let(F.regexp_replace(found, r"\D", ""), change)


def _phone(found: Column, key: str) -> Column:
    """The ten national digits change; a country code stays."""
    def change(digits: Column) -> Column:
        country = F.substr(digits, F.lit(1), F.length(digits) - 10)
        return let(F.concat(country, _permute_digits(F.right(digits, F.lit(10)), key)),
                   lambda d: _refill(found, d))
    return let(F.regexp_replace(found, r"\D", ""), change)


def _phone_abroad(found: Column, key: str) -> Column:
    """The digits after the country code change."""
    def change(digits: Column) -> Column:
        country = F.regexp_extract(digits, CALLING_CODE, 0)
        return let(F.concat(country, _permute_digits(F.substr(digits, F.length(country) + 1, F.length(digits)), key)),
                   lambda d: _refill(found, d))
    return let(F.regexp_replace(found, r"\D", ""), change)


def account_digits(country: Column, rest: Column) -> Column:
    """The two check digits of an account number with this country code and what follows the digits."""
    def append(remainder: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        value = F.when(is_digit, F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (remainder * F.when(is_digit, 10).otherwise(100) + value) % 97
    remainder = F.aggregate(_characters(F.concat(rest, country, F.lit("00"))), F.lit(0), append)
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _account(found: Column, key: str) -> Column:
    """The last digits, at most 18, change; country, letters and digits before them stay."""
    country = F.substring(found, 1, 2)

    def change(plain: Column) -> Column:
        rest = F.substr(plain, F.lit(5), F.length(plain))

        def write(digits: Column) -> Column:
            kept = F.greatest(F.length(digits) - 18, F.lit(0))
            fresh = F.concat(F.substr(digits, F.lit(1), kept),
                             _permute_digits(F.substr(digits, kept + 1, F.length(digits)), key))
            return let(fresh, lambda d: _refill(found, F.concat(account_digits(country, _refill(rest, d)), d)))
        return F.when(account_digits(country, rest) == F.substring(plain, 3, 2),
                      let(F.regexp_replace(rest, r"\D", ""), write)).otherwise(found)
    return let(F.regexp_replace(found, " ", ""), change)


def _security(found: Column, key: str) -> Column:
    area, group, serial = (F.substring(found, at, n).cast("int") for at, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = area - 1 - (area > 666).cast("int")

    def write(pair: Column) -> Column:
        rank = F.floor(pair["a"] / 99)
        area = rank + 1 + (rank >= 665).cast("int")
        return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in
                                  ((area, 3), (pair["a"] % 99 + 1, 2), (pair["b"] + 1, 4))])
    return F.when(valid, let(permute(rank * 99 + group - 1, serial - 1, SECURITY_HALVES, key, "security"),
                             write)).otherwise(found)


def _address(found: Column, key: str) -> Column:
    """Another address whose four numbers have as many digits as before."""
    def change(octets: Column) -> Column:
        numbers = [F.get(octets, F.lit(k)) for k in range(4)]
        least = [F.when(n > 99, 100).when(n > 9, 10).otherwise(0) for n in numbers]
        count = [F.when(n > 99, 156).when(n > 9, 90).otherwise(10) for n in numbers]

        def write(pair: Column) -> Column:
            fresh = [F.floor(pair["a"] / count[1]), pair["a"] % count[1],
                     F.floor(pair["b"] / count[3]), pair["b"] % count[3]]
            return F.concat_ws(".", *[(n + low).cast("string") for n, low in zip(fresh, least)])
        high, low = ((numbers[k] - least[k]) * count[k + 1] + numbers[k + 1] - least[k + 1] for k in (0, 2))
        return let(permute(high, low, (count[0] * count[1], count[2] * count[3]), key, "address"), write)
    return let(F.transform(F.split(found, r"\."), lambda o: o.cast("int")), change)


def _date(found: Column, key: str) -> Column:
    """Another day of 1900-2099 in the same layout; impossible days stay as they are.

    Dates with slashes are month-first, or day-first where only that is a date.
    """
    def read(year: int, month: int, day: int) -> Column:
        return F.concat_ws("-", F.substring(found, year, 4), F.substring(found, month, 2),
                           F.substring(found, day, 2)).try_cast("date")

    def change(day: Column, layout: str) -> Column:
        at = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
        pair = permute(F.floor(at / DAY_HALVES[1]), at % DAY_HALVES[1], DAY_HALVES, key, "day")
        return let(pair, lambda p: F.date_format(F.date_add(
            F.lit(FIRST_DAY).cast("date"), (p["a"] * DAY_HALVES[1] + p["b"]).cast("int")), layout))

    iso, month_first, day_first = read(1, 6, 9), read(7, 1, 4), read(7, 4, 1)
    return (F.when(found.like("____-%") & iso.isNotNull(), change(iso, "yyyy-MM-dd"))
            .when(found.like("__/%") & month_first.isNotNull(), change(month_first, "MM/dd/yyyy"))
            .when(found.like("__/%") & day_first.isNotNull(), change(day_first, "dd/MM/yyyy"))
            .when(found.like("__.%") & day_first.isNotNull(), change(day_first, "dd.MM.yyyy"))
            .otherwise(found))


def _email(found: Column, key: str) -> Column:
    """Letters and digits before the ``@`` change within their class; the domain stays.

    The two halves of the name shift each other in turn; capitals do not matter for the shift.
    """
    def shift(text: Column, digest: Column) -> Column:
        def move(char: Column, at: Column) -> Column:
            by = F.conv(F.substr(digest, 2 * (at % 32) + 1, F.lit(2)), 16, 10).cast("int")
            moved = char
            for letters in (DIGITS, LOWER, UPPER):
                place = F.instr(F.lit(letters), char)
                moved = F.when(place > 0, F.substr(F.lit(letters), (place - 1 + by) % len(letters) + 1, F.lit(1))
                               ).otherwise(moved)
            return moved
        return F.array_join(F.transform(_characters(text), move), "")

    domain = F.lower(F.substring_index(found, "@", -1))
    name = F.substring_index(found, "@", 1)

    def mix(pair: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("name"), domain, step, F.lower(pair["b"])), 256)
        return F.struct(pair["b"].alias("a"), let(digest, lambda d: shift(pair["a"], d)).alias("b"))

    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substr(name, F.lit(1), half).alias("a"), F.substr(name, half + 1, F.length(name)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix, lambda p: F.concat(
        p["a"], p["b"], F.lit("@"), F.substring_index(found, "@", -1)))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; what fails its validation stays as it is."""
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(found, key))
            .when(found.rlike(r"^(\d{4}-\d\d-\d\d|\d\d([./])\d\d\2\d{4})$"), _date(found, key))
            .when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), _security(found, key))
            .when(found.rlike(rf"^(?:{PHONE})$"), _phone(found, key))
            .when(found.startswith("+"), _phone_abroad(found, key))
            .when(found.rlike("^[A-Z]"), _account(found, key))
            .otherwise(_card(found, key)))


def pseudonymize(text: Column, key: str) -> Column:
    """A text with its personal data replaced; NULL stays NULL and the length never changes."""
    pieces = F.split(text, PERSONAL)
    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda m: pseudonym(m, key))
    return F.when(text.rlike("[0-9@]"), F.array_join(F.zip_with(
        pieces, found, lambda piece, name: F.concat(piece, F.coalesce(name, F.lit("")))), "")).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; every row and other column stays as it is."""
    return docs.withColumn(text, pseudonymize(F.col(text), key))
