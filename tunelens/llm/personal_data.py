"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Mail addresses, network addresses, payment cards and phone numbers are found by pattern and the
checks that belong to them (number ranges, Luhn, digit counts). Bank accounts (IBAN) must pass the
mod-97 check. Social security numbers have no checksum, so they count only where a word nearby says
what they are. Positions count code points from 0; ends are exclusive.

Patterns are written so that no text makes them slow: a match can only start where a run of its
characters starts, and repeated groups never give characters back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.corpus import ROW, corpus_table, let, row_of, unpack

#: Characters before and after a span that are searched for context words.
NEARBY = 40
#: What a context word adds to a span's score.
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def weighted(char: Column, place: Column) -> Column:
        digit = char.cast("int")
        return F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    weights = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(weights, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number passes the mod-97 check: letters count from A = 10."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


#: Length of an account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Accounts as long as their country has them, so that a word behind one is not taken in.

    Countries that are not listed may have any length.
    """

    def account(length: int, countries: str) -> str:
        fours, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{last}"

    listed = "|".join(account(n, countries) for n, countries in IBAN_LENGTHS.items())
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{listed}|{other})(?![A-Za-z0-9])"


def _small_parts(address: Column) -> Column:
    """Every dotted part is 255 at most, however many leading zeros it has."""
    part = F.transform(F.split(address, "\\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return F.forall(part, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is a cheap test that every text with a match passes."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        lambda value: F.lit(True),
        0.7,
        "mail|contact|write|kontakt|correo|courriel",
    ),
    Kind(
        "ip",
        "[0-9]\\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _small_parts,
        0.5,
        "address|server|host|login",
    ),
    Kind(
        "card",
        "[0-9][\\x20-]?[0-9]",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda value: let(_digits(value), lambda d: (F.length(d) <= 19) & luhn(d)),
        0.6,
        "card|credit|visa|payment|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        "\\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
        0.6,
        "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _iban_pattern(),
        mod97,
        0.7,
        "bank|account|iban|konto|cuenta|compte",
    ),
    Kind(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|tax",
    ),
)
#: Kinds whose spans count whatever stands around them.
BASE_KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<start:int,end:int,value:string,around:string>>"
#: Matches whose places are added up together. Lists grow by copying, so long ones are made of short ones.
BLOCK = 256
#: Neighbouring matches that can lie within ``NEARBY`` characters of one; the shortest has 7.
NEIGHBOURS = NEARBY // 7 + 1


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places and the text around them.

    All is taken from the pieces between matches, so the work grows with the text, however many it holds.
    """

    def located(sizes: Column, heads: Column, tails: Column, values: Column) -> Column:
        last = F.size(values) - 1

        def joined(first: Column, until: Column, part: Callable[[Column], Column]) -> Column:
            return F.when(first <= until, F.array_join(F.transform(F.sequence(first, until), part), "")).otherwise("")

        def around(i: Column) -> Column:
            before = joined(F.greatest(i - NEIGHBOURS, F.lit(0)), i - 1, lambda j: F.concat(F.get(tails, j), F.get(values, j)))
            after = joined(i + 1, F.least(i + NEIGHBOURS, last), lambda j: F.concat(F.get(heads, j), F.get(values, j)))
            end = F.when(i + NEIGHBOURS >= last, F.get(heads, last + 1)).otherwise("")
            before, after = F.concat(before, F.get(tails, i)), F.concat(after, end)
            return F.concat(F.right(before, F.lit(NEARBY)), F.get(values, i), F.left(after, F.lit(NEARBY)))

        def step(done: Column, i: Column) -> Column:
            start = done["at"] + F.get(sizes, i)
            end = start + F.length(F.get(values, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"), around(i).alias("around"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        def block(first: Column) -> Column:
            empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
            return F.aggregate(F.sequence(first, F.least(first + BLOCK - 1, last)), empty, step)

        def move(done: Column, block: Column) -> Column:
            moved = F.transform(
                block["spans"],
                lambda s: F.struct(
                    (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["value"], s["around"]
                ),
            )
            return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], F.array(moved)).alias("spans"))

        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
        blocks = F.transform(F.sequence(F.lit(0), last, F.lit(BLOCK)), block)
        found = F.aggregate(blocks, empty, move, lambda done: F.flatten(done["spans"]))
        return F.when(last >= 0, found).otherwise(F.array().cast(_SPANS))

    def pieced(pieces: Column, values: Column) -> Column:
        ends = F.struct(
            F.transform(pieces, lambda p: F.length(p)).alias("sizes"),
            F.transform(pieces, lambda p: F.left(p, F.lit(NEARBY))).alias("heads"),
            F.transform(pieces, lambda p: F.right(p, F.lit(NEARBY))).alias("tails"),
        )
        return let(ends, lambda e: located(e["sizes"], e["heads"], e["tails"], values))

    both = F.struct(
        F.split(text, pattern, -1).alias("pieces"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")
    )
    return let(both, lambda b: pieced(b["pieces"], b["values"]))


def _scored(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind as ``(kind, start, end, score)``."""

    def score(span: Column) -> Column:
        near = F.lower(span["around"]).rlike(f"\\b({kind.context})")
        return F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)

    confirmed = F.filter(_matches(text, kind.pattern), lambda s: kind.valid(s["value"]))
    spans = F.transform(
        confirmed, lambda s: F.struct(F.lit(kind.name).alias("kind"), s["start"], s["end"], score(s).alias("score"))
    )
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    found = F.when(text.rlike(kind.hint), spans.cast("array<struct<kind:string,start:int,end:int,score:double>>"))
    return F.filter(F.coalesce(found, nothing), lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(
    docs: DataFrame, text: str = "text", into: str = "personal_data", columns: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` with an array column ``into`` of ``(kind, start, end, score)``, by kind, then start.

    Spans of different kinds can overlap. Null and empty texts have none; repeated rows get the same
    spans, and an empty table gives an empty result. An input column named ``into`` is replaced. ``columns`` names the input columns to return,
    all by default.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    spans = F.concat(*[_scored(plain, kind) for kind in KINDS])
    return unpack(docs.select(row_of(docs, columns), spans.alias("spans")), into, F.col("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, their digest, and all spans."""
    found = find_personal_data(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("personal_data")
    counts = [
        F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}") for name in BASE_KINDS
    ]
    base = listed(F.filter(spans, lambda s: s["kind"].isin(list(BASE_KINDS))))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(spans).alias("spans"))
