"""Format-preserving pseudonyms for personal data, in Spark SQL expressions.

Values found in a text are exchanged by a keyed Feistel permutation of their own
format: digits stay digits, a card number keeps a right check digit, a date stays
a date.  As equal values get equal pseudonyms, documents stay linked by them.

| kind | what is checked | what changes |
| --- | --- | --- |
| card | 13 to 19 digits with a right Luhn digit | all digits; the Luhn digit is computed anew |
| iban | checksum modulo 97 | all but the country; the checksum is computed anew |
| date | a real day from 1900 on, for 73,000 days | the day |
| ip | four numbers up to 255 | all four |
| phone | international or bracketed form, 3-3-4 digits with hyphens, dots or none, or groups after a leading 0 | all but the country code |
| social security | 3-2-4 digits with hyphens | all digits |
| email | form | the part before the @ |
| secret | a value of 8 characters or more after password, token and the like | the value |
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
_DAYS = (250, 292)  # 73,000 days as two digits of a mixed radix
_SECRET = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?[ \t]*[=:][ \t]*["']?"""
_ISO_DATE = r"\d{4}-\d{2}-\d{2}(?!\d)"
#: Phones without a country code, and social security numbers, which are told apart by their groups alone.
_LOCAL_PHONE = r"(?:\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{2,3}-\d{4}|[2-9]\d{9}|0[1-9]\d?[ \-]\d{3,4}[ \-]?\d{3,4}(?!-\d))(?!\d)"
#: An area code of four digits looks like the last group of another phone, so it ends none.
_LONG_AREA = r"0[1-9]\d\d[ \-]\d{3}[ \-]?\d{3,4}(?!-?\d)"
#: Card numbers in their own groups: 4-4-4-4 with up to 3 more, 4-6-5, 4-6-4 or in one piece.
_CARDS = (r"\d{4}([ \-])\d{4}\1\d{4}\1\d{4}(?!\d)", r"\d{4}([ \-])\d{4}\1\d{4}\1\d{4}\1\d{1,3}(?!\d)",
          r"\d{4}([ \-])\d{6}\1\d{4,5}(?!\d)", r"\d{13,19}(?!\d)")
#: A space within a phone or card; no date, local phone or (for the second) card follows it.
_GAP = r" (?!" + _ISO_DATE + "|" + _LOCAL_PHONE + r"|\d{13,19}(?!\d))"
_SPACE = _GAP + r"(?!\d{4}[ \-]\d{4}[ \-]\d{4}[ \-]\d{4}(?!\d)|\d{4}[ \-]\d{6}[ \-]\d{4,5}(?!\d))"
#: Cards in other groups: all digits that follow each other, or 16 of them.
_LOOSE_CARDS = tuple(r"\d(?:(?:" + _SPACE + r"|-)?\d){" + n + r"}(?!\d)" for n in ("12,18", "15"))
#: North American numbers have 3-3-4 digits; in others no group follows a space once hyphens have begun.
_PHONE = (r"(?:\+1[ \-]?(?:\(\d{3}\)|\d{3})[ \-]?\d{3}[ \-]?\d{4}(?!\d)|" + _LOCAL_PHONE + "|" + _LONG_AREA + r"|\+\d{1,3}[ \-]?(?:\(\d{1,4}\)|\d{1,4})"
          r"(?:(?:(?:" + _GAP + r")?\d{2,4}){1,3}(?:-\d{2,4}){1,3}|(?:(?:" + _GAP + r")?\d{2,4}){2}(?:(?:" + _SPACE + r")?\d{2,4}){0,2}"
          r"|(?:-\d{2,4}){2,4})(?!\d))")
#: Countries by the length of their account numbers.
_IBANS = {15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
          22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
          26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
          30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
FORMS = {
    "secret": _SECRET + r"[A-Za-z0-9+/_\-]{8,}",
    "email": r"[A-Za-z0-9._%+\-]++@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}",
    "iban": "(?:" + "|".join(rf"(?:{c})\d{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in _IBANS.items()) + ")(?![A-Za-z0-9])",
    "date": r"(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}[.]\d{2}[.]\d{4}|\d{2}/\d{2}/\d{4})(?!\d)",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "dotted phone": r"\d{3}\.\d{3}\.\d{4}(?!\.?\d)",
}
_GROUP = r"(?:\+?\d++|\(\d{1,4}\))"
#: Digit groups in a row, 6 digits at least: one or more dates, phones and cards, or none.
NUMBERS = (r"(?=(?:[ ()+\-]{0,3}\d){6})" + _GROUP + r"(?:(?:-| (?!" + "|".join(FORMS[k] for k in ("email", "date", "ip", "dotted phone")) + "))?"
           + _GROUP + ")*+")
#: A value starts where no word or number is under way.
ANY = r"(?<![A-Za-z0-9.%+\-])(?:" + "|".join([*FORMS.values(), NUMBERS]) + ")"
#: No date, phone or card is longer.
_LONGEST = 48


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _draw(key: str, kind: str, turn: Column, other: Column) -> Column:
    """The round function: 128 hexadecimal digits that depend on the key and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), other.cast("string")).cast("binary"), 512)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def _shifted(half: Column, drawn: Column) -> Column:
    """Each letter or digit moved on within its own kind by what was drawn for its place."""

    def move(c: Column, i: Column, drawn: Column) -> Column:
        by = _number(F.substr(drawn, F.lit(1) + F.lit(4) * (i % 32), F.lit(4)))

        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % size)

        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                .when(c.between("A", "Z"), within("A", 26)).otherwise(c))

    return _given(drawn, lambda d: F.array_join(F.transform(F.split(half, ""), lambda c, i: move(c, i, d)), ""))


def permute_text(value: Column, key: str, kind: str) -> Column:
    """A permutation of all ASCII letters and digits that keeps each place's kind."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
                       lambda s, turn: F.struct(s["b"].alias("a"), _shifted(s["a"], _draw(key, kind, turn, s["b"])).alias("b")),
                       lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, key: str, kind: str, high: int, low: int) -> Column:
    """A permutation of the numbers from 0 to ``high * low - 1``."""
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))

    def turn_one(s: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        drawn = _number(F.substr(_draw(key, kind, turn, F.when(odd, s["b"]).otherwise(s["a"])), F.lit(1), F.lit(12)))
        return F.struct(F.when(odd, (s["a"] + drawn) % high).otherwise(s["a"]).alias("a"),
                        F.when(odd, s["b"]).otherwise((s["b"] + drawn) % low).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn_one, lambda s: s["a"] * low + s["b"])


def luhn_sum(digits: Column) -> Column:
    """The sum that a right check digit makes a multiple of ten."""

    def part(c: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.substr(F.lit("0246813579"), c.cast("int") + 1, F.lit(1))).otherwise(c).cast("int")

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda a, b: a + b)


def _mod97(text: Column) -> Column:
    """The remainder by 97 of an account number whose letters stand for 10 to 35."""

    def add(acc: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return (acc * F.when(digit, 10).otherwise(100) + F.when(digit, c.cast("int")).otherwise(F.ascii(c) - 55)) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _refit(form: Column, value: Column) -> Column:
    """Put the letters and digits of ``value`` where ``form`` has some; separators stay."""

    def place(c: Column, i: Column, value: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substr(form, F.lit(1), i + 1), "[^A-Za-z0-9]", ""))
        return F.when(c.rlike("[A-Za-z0-9]"), F.substr(value, nth, F.lit(1))).otherwise(c)

    return _given(value, lambda v: F.array_join(F.transform(F.split(form, ""), lambda c, i: place(c, i, v)), ""))


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = _given(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _refit(found, whole))


def _iban(found: Column, key: str) -> Column:
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country, body = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))

    def whole(new: Column) -> Column:
        return F.concat(country, F.lpad((98 - _mod97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0"), new)

    valid = _mod97(F.concat(body, F.substr(plain, F.lit(1), F.lit(4)))) == 1
    return F.when(valid, _refit(found, _given(permute_text(body, key, "iban"), whole)))


def _date(found: Column, key: str) -> Column:
    def in_form(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), F.lit("1900-01-01").cast("date"))
        new = F.date_add(F.lit("1900-01-01").cast("date"), permute_number(day, key, "date", *_DAYS).cast("int"))
        return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), F.date_format(new, pattern))

    first_day = F.when(found.rlike("^[0-9]{4}"), in_form("yyyy/MM/dd")).otherwise(F.coalesce(in_form("dd/MM/yyyy"), in_form("MM/dd/yyyy")))
    return (F.when(found.contains("-"), in_form("yyyy-MM-dd")).when(found.contains("."), in_form("dd.MM.yyyy"))
            .otherwise(first_day))


def _ip(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    whole = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    new = permute_number(whole, key, "ip", 65536, 65536)
    octets = _given(new, lambda n: F.concat_ws(".", *((F.shiftright(n, by) % 256).cast("string") for by in (24, 16, 8, 0))))
    return F.when(F.array_max(parts) <= 255, octets)


def _after(prefix: str, kind: str) -> Callable[[Column, str], Column]:
    """Keep what ``prefix`` matches and exchange the rest, whatever its separators."""

    def exchange(found: Column, key: str) -> Column:
        kept = F.regexp_extract(found, "^(?:" + prefix + ")", 0)
        rest = F.substr(found, F.length(kept) + 1)
        return F.concat(kept, _refit(rest, permute_text(F.regexp_replace(rest, "[^A-Za-z0-9]", ""), key, kind)))

    return exchange


def _email(found: Column, key: str) -> Column:
    name = F.substring_index(found, "@", 1)
    return F.concat(permute_text(name, key, "email"), F.substr(found, F.length(name) + 1))


def _first_number(ahead: Column) -> Column:
    """The date, phone or card that ``ahead`` starts with, or an empty text."""
    forms = (_ISO_DATE, _PHONE, *_CARDS, *_LOOSE_CARDS)

    def valid(x: Column) -> Column:
        return (F.when(x == "", False).when(x.rlike("^(?:" + _ISO_DATE + ")$"), F.try_to_timestamp(x, F.lit("yyyy-MM-dd")).isNotNull())
                .when(x.rlike("^(?:" + _PHONE + ")$"), True).otherwise(luhn_sum(F.regexp_replace(x, "[^0-9]", "")) % 10 == 0))

    found = F.filter(F.array(*(F.regexp_extract(ahead, "^(?:" + form + ")", 0) for form in forms)), valid)
    return F.coalesce(F.get(found, F.lit(0)), F.lit(""))


def _stretches(items: Column) -> Column:
    """An array cut into about as many parts as each has items.

    A text put together by stretches is copied once for each of them, not for each item.
    """
    step = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.greatest(step, F.lit(1))))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.slice(items, i, F.greatest(step, F.lit(1))))


def _parts(found: Column) -> Column:
    """A match cut into its values and what stands between them.

    Among digit groups a value may start after each space that no value before
    it covers, so one that fails its check hides none of the next.
    """
    groups = F.regexp_extract_all(found, F.lit("[^ ]+ ?"), F.lit(0))
    ahead = F.regexp_extract_all(found, F.lit("(?<![^ ])(?=([^ ].{0,%d}))" % _LONGEST), F.lit(1))
    firsts = F.zip_with(groups, ahead, lambda group, x: F.struct(group.alias("group"), _first_number(x).alias("value")))

    def add(s: Column, x: Column) -> Column:
        value = F.when(s["covered"] > 0, "").otherwise(x["value"])
        covered = F.greatest(s["covered"], F.length(value))
        return F.struct(F.greatest(covered - F.length(x["group"]), F.lit(0)).alias("covered"),
                        F.concat(s["cut"], F.lit("|"), value, F.lit("|"), F.substr(x["group"], covered + 1)).alias("cut"))

    def add_stretch(s: Column, stretch: Column) -> Column:
        start = F.struct(s["covered"].alias("covered"), F.lit("").alias("cut"))
        return _given(F.aggregate(stretch, start, add),
                      lambda t: F.struct(t["covered"].alias("covered"), F.concat(s["cut"], t["cut"]).alias("cut")))

    cut = _given(firsts, lambda x: F.aggregate(_stretches(x), F.struct(F.lit(0).alias("covered"), F.lit("").alias("cut")),
                                               add_stretch, lambda s: F.split(s["cut"], "[|]")))
    return F.when(found.rlike("^(?:" + NUMBERS + ")$"), cut).otherwise(F.array(found))


def _exchanged(found: Column, key: str) -> Column:
    """The pseudonym of one value; null where it is no valid one of its form."""
    ways = {"secret": _after(_SECRET, "secret"), "email": _email, "iban": _iban, "date": _date, "ip": _ip,
            "card": _card, "phone": _after(r"\+\d{1,3}(?=[ (\-])", "phone"), "dotted phone": _after("", "phone")}
    forms = FORMS | {"card": r"\d(?:[ \-]?\d){12,18}", "phone": _PHONE}
    out = F.lit(None).cast("string")
    for kind, way in reversed(ways.items()):
        out = F.when(found.rlike("^(?:" + forms[kind] + ")$"), way(found, key)).otherwise(out)
    return out


def secret_key() -> str:
    """The key in ``PSEUDONYM_KEY``, or a new one that nobody knows.

    With a new key equal values are linked within one run, but not with other runs.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with its personal values exchanged, and ``n_values``, how many were.

    Works through whole texts.  A null text stays null with 0 values.  The
    same key gives the same pseudonyms in every run; keep it secret.
    """
    pattern = F.lit(ANY)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.transform(found, lambda x: F.transform(_parts(x), lambda part: F.struct(part.alias("old"), _exchanged(part, key).alias("new"))))
    gaps = F.split(text, ANY, -1)

    def joined(pairs: Column) -> Column:
        values = F.transform(pairs, lambda parts: F.array_join(F.transform(parts, lambda p: F.coalesce(p["new"], p["old"])), ""))
        return F.struct(F.array_join(F.zip_with(gaps, F.concat(values, F.array(F.lit(""))), lambda gap, value: F.concat(gap, value)), "").alias("text"),
                        F.size(F.filter(F.flatten(pairs), lambda p: p["new"].isNotNull())).cast("long").alias("n_values"))

    changed = _given(pairs, joined)
    return F.when(text.rlike(ANY), changed).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_values")))
