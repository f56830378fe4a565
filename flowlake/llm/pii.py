"""Pseudonyms for personal data in texts: same format, same value everywhere, no way back without the key.

A number or date is permuted within its own format by a keyed Feistel network:
a card number becomes another valid card number, an address another address.
Equal values get equal pseudonyms in every document, however they are spaced,
so records stay linked. All of it is built from SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.llm.rows import texts

ROUNDS = 8
JOINED = 256  # pieces of a text that are put together at once
# What each kind looks like. Candidates are validated afterwards; what fails stays as it is.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "key": r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,99}|xox[abprs]-[A-Za-z0-9-]{10,99})(?![A-Za-z0-9])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|"
             r"(?<![\w+)-])\(\d{3}\) ?\d{3}[ .-]\d{4}(?![\w-])|(?<![\w+./-])0\d{2,4}[ /-]\d{6,8}(?![\w-]|[./]\d)",
    "ipv6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{2,4}(?::[0-9A-Fa-f]{1,4}){0,5}::"
            r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "date": r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})"
            r"(?:(?=T\d{2}:)|(?![\w/-]|\.\d))",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\w)(?:(?<!\d[ -])|(?=[3-9]|2[2-7])(?=(?:\d{4}[ -]?){3}\d|\d{4}[ -]\d{6}[ -]\d{4}|(?:\d[ -]){12}\d))"
            r"\d(?:[ -]?\d){12,18}(?!\w)",  # within a row of numbers, only where digits are grouped as on a card
}
# Matches are empty, so candidates may overlap: one that fails its check hides none that starts within it.
ANY = f"(?=({'|'.join(PATTERNS.values())}))"
# How long the IBANs of each country are.
IBAN_LENGTHS = {country: n for n, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
# The country codes of phone numbers: none begins another one.
CALLING_CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# By the mark between their parts; the first format that gives a date counts, so 01/02/1999 is in February.
DATE_FORMATS = {"-": ["yyyy-MM-dd"], "/": ["dd/MM/yyyy", "MM/dd/yyyy"], ".": ["dd.MM.yyyy"]}
KEY_PREFIX = "^(?:A[KS]IA|gh[a-z]_|sk_live_|xox[a-z]-)"
FIRST_DAY, DAYS = "1900-01-01", (250, 292)  # 73,000 days, to the end of 2099


def _number(digits: Column) -> Column:
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def _feistel(a: Column, b: Column, size_a: Column, size_b: Column, tweak: Column, key: str) -> Column:
    """Permute a pair of numbers below size_a and size_b, keyed: fields a and b.

    Rounds add a keyed hash of one half to the other, modulo its size, so each can be undone.
    """
    def shift(half: Column, turn: Column) -> Column:
        mixed = F.sha2(F.concat_ws("|", F.lit(key), tweak, turn, half), 256)
        return F.conv(F.substring(mixed, 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (s.a + shift(s.b, i)) % size_a).otherwise(s.a).alias("a"),
                        F.when(even, s.b).otherwise((s.b + shift(s.a, i)) % size_b).alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, tweak: Column, key: str) -> Column:
    """Another string of as many digits (at most 36); a permutation for each length and tweak."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    ten = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    p = _feistel(_number(F.substring(digits, F.lit(1), left)), _number(F.substring(digits, left + 1, n - left)),
                 ten(left), ten(n - left), F.concat_ws("/", tweak, n), key)
    # One-element lists hold a value that is used more than once, so that it is computed once.
    return F.transform(F.array(p), lambda x: F.concat(
        F.lpad(x.a.cast("string"), left, "0"), F.lpad(x.b.cast("string"), n - left, "0")))[0]


def luhn_sum(digits: Column) -> Column:
    """The sum that a valid card number has at 0 modulo 10."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, doubled(_number(d))).otherwise(_number(d))),
        F.lit(0).cast("long"), lambda s, d: s + d)


def _card(value: Column, key: str) -> Column:
    """The check digit follows from the others, so it is computed anew."""
    payload = permute_digits(value.substr(F.lit(1), F.length(value) - 1), F.lit("card"), key)
    return F.transform(F.array(payload), lambda p: F.concat(
        p, F.pmod(-luhn_sum(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))[0]


def iban_remainder(compact: Column) -> Column:
    """The remainder by 97, letters read as 10 to 35, after moving the first four characters to the end; valid: 1."""
    moved = F.split(F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4)), "")
    value = lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).otherwise(_number(c))
    return F.aggregate(moved, F.lit(0).cast("long"), lambda r, c: F.when(
        c == "", r).otherwise((r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97).cast("long"))


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay, the account's digits are permuted, and the check digits computed anew."""
    digits = F.regexp_replace(F.substring(value, F.lit(5), F.length(value)), "[^0-9]", "")
    account = _fill(F.substring(value, F.lit(5), F.length(value)), permute_digits(digits, F.substring(value, 1, 2), key))
    return F.transform(F.array(account), lambda a: F.concat(F.substring(value, 1, 2), F.lpad((
        98 - iban_remainder(F.concat(F.substring(value, 1, 2), F.lit("00"), a))).cast("string"), 2, "0"), a))[0]


def _fill(shape: Column, digits: Column) -> Column:
    """Write digits into the places that have digits in `shape`, and keep all else."""
    step = lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
        F.concat(s.out, F.substring(digits, s.at, F.lit(1))).alias("out"), (s.at + 1).alias("at"))).otherwise(
        F.struct(F.concat(s.out, c).alias("out"), s.at.alias("at")))
    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), step, lambda s: s.out)


def _ip(value: Column, key: str) -> Column:
    part = lambda k: _number(F.split(value, r"\.")[k])
    size = F.lit(65536).cast("long")
    p = _feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, F.lit("ip"), key)
    return F.transform(F.array(p), lambda x: F.concat_ws(".", *[
        f.cast("string") for f in (F.floor(x.a / 256), x.a % 256, F.floor(x.b / 256), x.b % 256)]))[0]


def _date(value: Column, written: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(written)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = (F.lit(n).cast("long") for n in DAYS)
    p = _feistel(F.floor(day / b), day % b, a, b, F.lit("date"), key)
    new = F.transform(F.array(p), lambda x: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (x.a * b + x.b).cast("int")), written))[0]
    return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), new)


def _first(match: Column, valid: Callable[[Column], Column], usual: Callable[[Column], Column]) -> Column:
    """What is valid of a candidate from its beginning to its end or a separator: of usual length, else the longest."""
    ends = F.filter(F.sequence(F.length(match), F.lit(1)), lambda n: F.substring(match, n + 1, F.lit(1)).isin("", " ", "-"))
    found = F.filter(F.transform(ends, lambda n: F.substring(match, F.lit(1), n)), valid)
    return F.transform(F.array(found), lambda v: F.coalesce(F.get(F.filter(v, usual), F.lit(0)), F.get(v, F.lit(0))))[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _compact(text: Column) -> Column:
    return F.regexp_replace(text, " ", "")


def _card_in(match: Column) -> Column:
    """The valid card number that a candidate begins with; a code or date may follow it."""
    return _first(match, lambda m: (F.length(_digits(m)) >= 13) & (luhn_sum(_digits(m)) % 10 == 0),
                  lambda m: _digits(m).rlike("^(?:3[47][0-9]{13}|[24-6][0-9]{15})$"))


def _iban_in(match: Column) -> Column:
    """The valid IBAN that a candidate begins with; words in capitals may follow it."""
    lengths = F.create_map(*[F.lit(x) for pair in IBAN_LENGTHS.items() for x in pair])
    return _first(match, lambda m: (F.length(_compact(m)) >= 12) & (iban_remainder(_compact(m)) == 1),
                  lambda m: F.length(_compact(m)) == F.try_element_at(lengths, F.substring(m, 1, 2)))


def pseudonym(match: Column, key: str) -> Column:
    """Kind, pseudonym and length of the personal data that a candidate begins with, as a struct; null if there is none."""
    is_a = lambda kind: match.rlike(f"^(?:{PATTERNS[kind]})$")
    exact = F.when(is_a("iban") & ~is_a("secret"), _iban_in(match)).when(is_a("card"), _card_in(match)).otherwise(match)
    return F.transform(F.array(exact), lambda m: _replace(m, key))[0]


def _replace(match: Column, key: str) -> Column:
    """Kind, pseudonym and length of a text that is personal data as a whole."""
    digits, compact = _digits(match), _compact(match)
    keyed = lambda value, n: F.substring(F.sha2(F.concat_ws("|", F.lit(key), value), 512), F.lit(1), n)
    of = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.length(match).alias("taken"))
    is_a = lambda kind: match.rlike(f"^(?:{PATTERNS[kind]})$")
    octets = F.forall(F.split(match, r"\."), lambda x: _number(x) < 256)
    hexes = F.when(F.length(match) > 0, keyed(F.lower(match), F.length(match)))
    valid_ssn = ~match.rlike("^(000|666|9)|-00-|-0000$")
    dates = [(F.lit(True) & match.contains(m) & is_a("date"), of("date", F.coalesce(*[_date(match, f, key) for f in formats])))
             for m, formats in DATE_FORMATS.items()]
    prefix = F.regexp_extract(match, KEY_PREFIX, 0)
    token = keyed(match, F.length(match) - F.length(prefix))
    sixes = F.concat(F.lit("fd"), keyed(F.lower(match), F.lit(30)))
    rules = [
        (is_a("email"), of("email", F.concat(F.lit("u"), keyed(F.lower(match), F.lit(12)), F.lit("@example.invalid")))),
        (is_a("secret") & match.rlike("[0-9]") & match.rlike("[A-Fa-f]"),
         of("secret", F.when(match == F.upper(match), F.upper(hexes)).otherwise(hexes))),
        (is_a("iban") & (iban_remainder(compact) == 1), of("iban", _iban(compact, key))),
        (is_a("key"), of("secret", F.concat(prefix, F.when(match == F.upper(match), F.upper(token)).otherwise(token)))),
        (is_a("ipv6"), of("ip", F.concat_ws(":", *[F.substring(sixes, n, 4) for n in range(1, 33, 4)]))),
        (is_a("phone"), of("phone", _phone(match, digits, key))),
        (is_a("ip") & octets, of("ip", _ip(match, key))),
        *dates,
        (is_a("ssn") & valid_ssn, of("ssn", _fill(match, permute_digits(digits, F.lit("ssn"), key)))),
        (is_a("card") & (luhn_sum(digits) % 10 == 0), of("card", _fill(match, _card(digits, key)))),
    ]
    chosen = F.when(*rules[0])
    for rule in rules[1:]:
        chosen = chosen.when(*rule)
    return chosen


def _phone(match: Column, digits: Column, key: str) -> Column:
    """The country code, or the 0 before an area code, stays; the rest is permuted.

    Numbers as (803) 555-5351 are American, and stay linked to those with +1.
    """
    american = match.startswith("(")
    code = F.when(american, "").when(match.startswith("0"), "0").otherwise(F.regexp_extract(digits, CALLING_CODE, 0))
    rest = F.substring(digits, F.length(code) + 1, F.length(digits))
    country = F.when(american, "1").otherwise(code)
    return _fill(match, F.concat(code, permute_digits(rest, F.concat(F.lit("phone"), country), key)))


def _join(pieces: Column) -> Column:
    """Put a text together from pieces that each begin with a candidate: its parts, and the kinds replaced.

    A pseudonym may stand for more than its piece; `skip` is what it covers of the next ones.
    """
    def step(s: Column, p: Column) -> Column:
        taken = F.when((s.skip == 0) & p.new.value.isNotNull(), p.new.taken)
        cut = F.coalesce(taken, s.skip)
        return F.struct(
            F.concat(s.out, F.array(F.when(taken.isNotNull(), p.new.value).otherwise(""),
                                    F.substring(p.piece, cut + 1, F.length(p.piece)))).alias("out"),
            F.greatest(cut - F.length(p.piece), F.lit(0)).alias("skip"),
            F.when(taken.isNotNull(), F.concat(s.kinds, F.array(p.new.kind))).otherwise(s.kinds).alias("kinds"))

    def block(s: Column, some: Column) -> Column:
        done = F.aggregate(some, F.struct(none.alias("out"), s.skip.alias("skip"), none.alias("kinds")), step)
        return F.transform(F.array(done), lambda d: F.struct(
            F.concat(s.out, F.array(F.array_join(d.out, ""))).alias("out"), d.skip.alias("skip"), F.concat(s.kinds, d.kinds).alias("kinds")))[0]

    # In blocks, as each step copies what its array holds so far.
    none = F.array().cast("array<string>")
    blocks = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(JOINED)), lambda at: F.slice(pieces, at, F.lit(JOINED)))
    return F.aggregate(blocks, F.struct(none.alias("out"), F.lit(0).alias("skip"), none.alias("kinds")), block)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in whole texts: doc_id, text, replaced (the kinds found, one entry for each place).

    Covers card numbers (Luhn), IBANs (modulo 97), IPv4 addresses, dates, phone and
    social security numbers, which are permuted within their format, and e-mail
    and IPv6 addresses, access keys and hexadecimal secrets, which get a keyed
    digest in their place. A number that fails its check is no personal data and
    stays. Null texts stay null, with nothing replaced; rows that repeat an id are
    returned each. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Every kind has a digit or an @. The first entry stands for the text before the first candidate.
    found = F.when(F.col("text").rlike("[0-9]|@"), F.regexp_extract_all("text", F.lit(ANY), F.lit(1)))
    rows = rows.withColumn("found", F.when(F.size(found) > 0, F.concat(F.array(F.lit(None).cast("string")), found)))
    # An array of structs for the few texts that have any candidate; the others pass unchanged.
    rows = rows.withColumn("new", F.transform("found", lambda m: pseudonym(m, key)))
    # With a line break in front, the text always has a piece before the first candidate.
    pieces = F.split(F.concat(F.lit("\n"), F.col("text")), ANY, -1)
    rows = rows.withColumn("done", F.when(F.col("found").isNotNull(), _join(F.arrays_zip(pieces.alias("piece"), F.col("new")))))
    text = F.expr("substring(array_join(done.out, ''), 2)")
    return rows.select("doc_id", F.coalesce(text, F.col("text")).alias("text"),
                       F.coalesce("done.kinds", F.array().cast("array<string>")).alias("replaced"))
