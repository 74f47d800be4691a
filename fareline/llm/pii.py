"""Find and mask personal data with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.columns import quoted


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes leftmost spans that don't overlap. It may only be tried at the start
    of a run of its own characters or right behind the last span, which finds the same spans
    and keeps the time in proportion to the text. ``check`` names the test that confirms a
    span; for account numbers, it looks for them in each proposed run of words. ``needs`` is
    a character that each span has. ``score`` is what a confirmed span
    starts from, and words of ``context`` shortly before it add to that.
    """

    name: str
    pattern: str
    check: str
    needs: str
    score: float
    context: str


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "any", "@", 0.8,
         "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "octets", ".", 0.6, "address|host|server|client|ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "luhn", "", 0.7, "card|credit|debit|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone", "+", 0.6, "phone|call|tel|mobile|fax"),
)

#: Kinds that count only with enough score: an account number by its check digits, a date by its context.
ADDED_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11})[A-Z0-9]++(?![a-z])(?:\x20[A-Z0-9]++(?![a-z]))*+", "mod97", "", 0.6,
         "iban|account|bank|konto"),
    Kind("birth_date", r"(?<![0-9])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9])", "any", "-", 0.2, "born|birth|dob"),
)

#: At each word of a run that may begin an account number: the longest one that ends with a word.
_ACCOUNT = r"(?<![A-Z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Z0-9])))[A-Z]"
#: How long account numbers are in each country; they decide where check digits fit several lengths.
_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 "
    "GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 "
    "MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)

CONTEXT_CHARS, CONTEXT_SCORE, LEAST_SCORE = 40, 0.4, 0.5
BLOCK = 128

_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"


def _mod97(account: Column) -> Column:
    """The remainder of an account number with its first four characters moved to the end."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c)))


def _confirmed(check: str, found: Column) -> Column:
    if check == "octets":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if check == "luhn":
        digits = F.regexp_replace(found, "[ -]", "")
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if check == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(8, 15)
    if check == "mod97":
        return _mod97(found) == 1
    return F.lit(True)


def _score(kind: Kind, parts: Column, part: Column, number: Column) -> Column:
    """The score of a part's span; null if it isn't confirmed or, for an added kind, has too little.

    Context may stand before earlier spans. Parts have two characters or more on average, so
    half as many parts as characters reach far enough back.
    """
    def end(text: Column) -> Column:
        return F.right(text, F.lit(CONTEXT_CHARS))

    def piece(i: Column) -> Column:
        return _once(F.get(parts, i), lambda p: F.concat(end(p["before"]), F.coalesce(F.when(i < number, p["found"]), F.lit(""))))

    first = F.greatest(number - CONTEXT_CHARS // 2, F.lit(0))
    near = F.lower(end(F.array_join(F.transform(F.sequence(first, number), piece), ""))).rlike(rf"\b(?:{kind.context})")
    score = F.when(near, F.lit(kind.score + CONTEXT_SCORE)).otherwise(F.lit(kind.score)).cast("double")
    sure = part["found"].isNotNull() & _confirmed(kind.check, part["found"])
    return F.when(sure, score if kind in BASE_KINDS else _once(score, lambda s: F.when(s >= LEAST_SCORE, s)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _split(text: Column, pattern: Column) -> Column:
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))


def _account(longest: Column) -> Column:
    """The account number that ``longest`` begins with, up to the end of a word; null if there is none."""
    def rated(account: Column) -> Column:
        size = F.length(F.replace(account, F.lit(" "), F.lit("")))
        usual = F.contains(F.lit(_LENGTHS), F.concat(F.substring(account, 1, 2), size.cast("string")))
        return F.struct(usual.alias("usual"), size.alias("size"), account.alias("account"))

    def best(words: Column) -> Column:
        starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: rated(F.array_join(F.slice(words, F.lit(1), n), " ")))
        return F.array_max(F.filter(starts, lambda s: (s["size"] >= 15) & (_mod97(s["account"]) == 1)))["account"]

    return _once(F.split(longest, " "), best)


def _accounts(run: Column) -> Column:
    """A run of words in capitals and digits, split at the account numbers in it."""
    known = F.array_distinct(F.array_compact(F.transform(F.regexp_extract_all(run, F.lit(_ACCOUNT), F.lit(1)), _account)))
    longest_first = F.transform(F.reverse(F.array_sort(F.transform(known, lambda a: F.struct(F.length(a).alias("n"), a.alias("a"))))), lambda s: s["a"])
    return _once(F.array_join(longest_first, "|"), lambda any_: F.when(any_ == "", _split(run, F.lit("$.")))
                 .otherwise(_split(run, F.concat(F.lit("(?<![A-Z0-9])(?:"), any_, F.lit(")(?![A-Z0-9])")))))


def _proposed(kind: Kind, text: Column) -> Column:
    """The text as pairs of a proposed span and what stands before it; some, and the last, have no span."""
    parts = _split(text, F.lit(kind.pattern))
    if kind.check != "mod97":
        return parts
    return F.flatten(F.transform(parts, lambda p: F.concat(
        F.array(F.struct(p["before"].alias("before"), F.lit(None).cast("string").alias("found"))),
        F.when(p["found"].isNotNull(), _accounts(p["found"])).otherwise(F.expr("cast(array() as array<struct<before:string,found:string>>)")))))


def _parts(kind: Kind, text: Column) -> Column:
    """The proposed pairs, each with the ``score`` of its span, which is null if the span doesn't count."""
    return _once(_proposed(kind, text), lambda parts: F.transform(parts, lambda p, i: F.struct(
        p["before"].alias("before"), p["found"].alias("found"), _score(kind, parts, p, i).alias("score"))))


def _spans(kind: Kind, text: Column) -> Column:
    """Confirmed spans with their positions in code points, by adding up the parts' lengths.

    ``aggregate`` copies its state at each step, so no state holds the spans of more than
    ``BLOCK`` parts: a text with very many spans takes time in proportion to their number.
    """
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), part["score"].alias("score"))
        more = F.when(part["score"].isNotNull(), F.array_append(state["spans"], span))
        return F.struct(F.coalesce(end, start).alias("at"), more.otherwise(state["spans"]).alias("spans"))

    def total(lengths: Column) -> Column:
        return F.aggregate(lengths, F.lit(0), lambda sum_, n: sum_ + n)

    def block(parts: Column, number: Column) -> Column:
        return F.slice(parts, number * BLOCK + 1, F.lit(BLOCK))

    def in_blocks(parts: Column) -> Column:
        lengths = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), lambda i: total(F.transform(
            block(parts, i), lambda p: F.length(p["before"]) + F.coalesce(F.length(p["found"]), F.lit(0)))))
        return _once(lengths, lambda sizes: F.flatten(F.transform(sizes, lambda _, i: F.aggregate(
            block(parts, i), F.struct(total(F.slice(sizes, F.lit(1), i)).alias("at"), none.alias("spans")),
            step, lambda s: s["spans"]))))

    spans = _once(_parts(kind, text), in_blocks)
    return F.when(F.contains(text, F.lit(kind.needs)), spans).otherwise(none) if kind.needs else spans


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: the personal data in each whole text, by kind as listed, then by start.

    Expressions propose spans. Checks confirm them: Luhn's digit for cards, the remainder
    by 97 for account numbers, ranges of numbers and digit counts. Context words nearby
    raise the ``score``; the kinds in ``ADDED_KINDS`` need ``LEAST_SCORE``. Each span has
    ``kind``, ``start``, ``end`` (code points, the end exclusive) and ``score``.

    Only Spark's functions run, in one pass without a shuffle. A null or empty text has no
    spans; every row comes back once; a column ``found`` of the input gives way.
    """
    kinds = [*BASE_KINDS, *ADDED_KINDS]
    source = docs.withColumn("found", F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")))
    return source.withColumn("found", _once(F.col("found"), lambda t: F.concat(*(_spans(k, t) for k in kinds))))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text`` by tags such as ``[EMAIL]``; the rest stays as it is.

    Finds what :func:`find_personal_data` finds, kind after kind. Null stays null.
    """
    def masked(kind: Kind, column: Column) -> Column:
        tag = F.lit(f"[{kind.name.upper()}]")
        joined = F.array_join(F.transform(_parts(kind, column), lambda p: F.concat(p["before"], F.when(
            p["score"].isNotNull(), tag).otherwise(F.coalesce(p["found"], F.lit(""))))), "")
        return F.when(F.contains(column, F.lit(kind.needs)), joined).otherwise(column) if kind.needs else joined

    for kind in [*BASE_KINDS, *ADDED_KINDS]:
        docs = docs.withColumn(text, _once(F.col(quoted(text)), partial(masked, kind)))
    return docs
