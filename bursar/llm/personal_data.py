"""Finding personal data by weak supervision.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by their patterns and always reported. Looser candidates (numbers
that might be national phone numbers or mistyped cards, spelled-out e-mail
addresses) are reported only if a classifier accepts them. It needs no
labelled examples:

* four labelers vote on every candidate: its shape, its check digits, word
  lists, and the words before it;
* expectation-maximisation estimates how reliable each labeler is from the
  counts of vote patterns, and from that the chance that a candidate with
  these votes is personal data;
* a naive Bayes classifier over the candidate's features is trained on these
  chances.

Texts are read once. What the training gathers is one row a combination of
votes and features, a number fixed by their possible values.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bursar.llm.running import bound, combined_before
from bursar.llm.tables import documents
from bursar.operators.lineage import stage_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"A-Za-z0-9._%+-"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Possessive quantifiers and the conditions before a match keep long runs of letters or digits linear.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this has no match of the kind; most texts are spared the search.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_PATTERNS = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]{{2,64}}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.,-])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z]|[.,][0-9])",
}
LOOSE_NEEDED = {"email": r"[\[(]at[\])]", "phone": r"[0-9][\x20()./-]{0,2}[0-9][\x20()./-]{0,2}[0-9]"}

PERSONAL_CONTEXT = r"(?i)\b(?:phone|telephone|tel|mobile|cell|call|fax|whatsapp|contact|reach|e-?mail|mail|write to|card|visa|mastercard|telefon|handy|anruf|t[ée]l[ée]phone|appeler|tel[ée]fono|m[óo]vil|llamar|correo)\b[^\n]{0,15}$"
OTHER_CONTEXT = r"(?i)\b(?:isbn|issn|doi|version|order|invoice|item|serial|figure|table|page|chapter|population|total|id|no|nr)\b[^\n]{0,15}$"
# Endings of addresses in general use, and the digits that national phone numbers start with after their trunk 0.
KNOWN_NAMES = r"(?i)(?:\.|\bdot[\])]?\x20?)(?:com|org|net|edu|de|fr|es|uk|io)$|^\(?0[1-9]"
PLAIN_NUMBER = r"^[0-9]+$|^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}"

LABELERS = ("by_shape", "by_digits", "by_names", "by_context")
FEATURES = ("kind", "n_digits", "by_digits", "by_context")
_SPAN = "struct<kind:string,start:int,end:int,found:string,before:string>"


def pattern_spans(text: Column, kind: str, pattern: str, needed: str) -> Column:
    """All matches of a pattern in order, as an array of (kind, start, end, found, before).

    Positions count code points, the end is exclusive, ``before`` is up to 40
    characters in front of the match.
    """
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("found"))

    def placed(pairs: Column) -> Column:
        ends = combined_before(F.transform(pairs, lambda x: (F.length(x["gap"]) + F.length(x["found"])).cast("long")), operator.add)
        return F.transform(F.arrays_zip(pairs.alias("pair"), ends.alias("at")), lambda x: span(x["pair"], x["at"]))

    def span(pair: Column, at: Column) -> Column:
        start = (at + F.length(pair["gap"])).cast("int")
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["found"])).alias("end"),
                        pair["found"].alias("found"), F.right(pair["gap"], F.lit(40)).alias("before"))

    return F.when(text.rlike(needed), bound(pairs, placed)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``.

    All are sorted together, others by their start and spans by their end. A
    span is free if no other before it in this order ends after its start.
    """
    events = F.array_sort(F.concat(
        F.transform(spans, lambda x: F.struct(x["end"].alias("at"), F.lit(False).alias("other"), x.alias("span"))),
        F.transform(others, lambda x: F.struct(x["start"].alias("at"), F.lit(True).alias("other"), x.alias("span")))))

    def free(events: Column) -> Column:
        ends = F.transform(events, lambda x: F.when(x["other"], x["span"]["end"]).otherwise(0).cast("long"))
        reached = F.arrays_zip(events.alias("event"), combined_before(ends, F.greatest).alias("end"))
        return F.transform(F.filter(reached, lambda x: ~x["event"]["other"] & (x["end"] <= x["event"]["span"]["start"])),
                           lambda x: x["event"]["span"])

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(events, free)).otherwise(spans)


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["found"], "[^0-9]", "")


def _valid(span: Column) -> Column:
    digits = _digits(span)
    return (F.when(span["kind"] == "ip", span["found"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(span["kind"] == "card", F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def base_spans(text: Column) -> Column:
    """The spans that the patterns alone decide, by kind and then position; matches that fail their check are dropped."""
    return F.filter(F.concat(*[pattern_spans(text, k, PATTERNS[k], NEEDED[k]) for k in KINDS]), _valid)


def with_votes(span: Column, certain: bool) -> Column:
    """A candidate with its labelers' votes (1 personal, -1 not, 0 no opinion) and features."""
    found, digits = span["found"], _digits(span)
    luhn = F.when(F.length(digits) < 13, 0).when(F.call_function("luhn_check", digits), 1).otherwise(-1)
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        (F.lit(1) if certain else F.when(found.rlike(PLAIN_NUMBER), -1).otherwise(0)).alias("by_shape"),
        luhn.alias("by_digits"), F.when(found.rlike(KNOWN_NAMES), 1).otherwise(0).alias("by_names"),
        F.when(span["before"].rlike(PERSONAL_CONTEXT), 1).when(span["before"].rlike(OTHER_CONTEXT), -1)
        .otherwise(0).alias("by_context"),
        F.least(F.length(digits), F.lit(20)).alias("n_digits"))


def candidates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): arrays ``certain`` and ``loose`` of candidates with their votes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    loose = F.concat(*[pattern_spans(text, k, LOOSE_PATTERNS[k], LOOSE_NEEDED[k]) for k in LOOSE_PATTERNS])
    apart = apart_from(F.col("loose"), F.col("certain"))
    return (docs.select("doc_id", base_spans(text).alias("certain"), loose.alias("loose"))
            .select("doc_id", F.transform("certain", lambda x: with_votes(x, True)).alias("certain"),
                    F.transform(apart, lambda x: with_votes(x, False)).alias("loose")))


def chances(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of personal data for every pattern of votes, by expectation-maximisation.

    Starts from the majority of the votes; each labeler's chances of each vote
    are then estimated for personal data and for the rest, and the patterns'
    chances from these, in turn.
    """
    chance = {p: 1 / (1 + math.exp(-2 * sum(p))) for p in patterns}
    for _ in range(rounds):
        mass = {True: 1.0, False: 1.0}
        votes: dict[tuple[bool, int, int], float] = defaultdict(lambda: 1.0)
        for p, n in patterns.items():
            for personal, part in ((True, n * chance[p]), (False, n * (1 - chance[p]))):
                mass[personal] += part
                for i, vote in enumerate(p):
                    votes[personal, i, vote] += part
        def weight(p: tuple[int, ...], personal: bool) -> float:
            return math.log(mass[personal]) + sum(math.log(votes[personal, i, v] / (mass[personal] + 2)) for i, v in enumerate(p))
        chance = {p: 1 / (1 + math.exp(min(500.0, weight(p, False) - weight(p, True)))) for p in patterns}
    return chance


def train_classifier(rows: list[Row]) -> dict[tuple[str, str], float]:
    """Log-odds of personal data for every feature's value, and under ("", "") those of all candidates.

    ``rows`` count the candidates of each combination of votes and features.
    """
    patterns: dict[tuple[int, ...], int] = defaultdict(int)
    for r in rows:
        patterns[tuple(r[x] for x in LABELERS)] += r["n"]
    chance = chances(patterns)
    counts: dict[tuple[str, str], list[float]] = defaultdict(lambda: [1.0, 1.0])
    for r in rows:
        p = chance[tuple(r[x] for x in LABELERS)]
        for key in [("", ""), *((x, str(r[x])) for x in FEATURES)]:
            counts[key][0] += r["n"] * p
            counts[key][1] += r["n"] * (1 - p)
    personal, other = counts["", ""]
    prior = math.log(personal / other)
    return {key: math.log(a / b) - (prior if key[0] else 0.0) for key, (a, b) in counts.items()}


def accepted(candidate: Column, odds: dict[tuple[str, str], float], least: float) -> Column:
    """Whether the classifier gives a candidate a chance of at least ``least``."""
    table = F.create_map(*[F.lit(x) for (name, value), odd in odds.items() for x in (f"{name}={value}", odd)])
    known = [F.coalesce(table[F.concat(F.lit(f"{x}="), candidate[x].cast("string"))], F.lit(0.0)) for x in FEATURES]
    return reduce(lambda a, b: a + b, known, F.lit(odds["", ""])) >= math.log(least / (1 - least))


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """Personal data in every text of ``docs`` (doc_id, text): arrays ``certain`` and ``added`` of spans.

    Null and empty texts have none. Rows are judged one by one; other columns
    are ignored. Without any candidate nothing is added.
    """
    found = stage_table(candidates(docs))
    each = found.select(F.explode(F.concat("certain", "loose")).alias("x")).select("x.*")
    rows = each.groupBy(*dict.fromkeys(LABELERS + FEATURES)).agg(F.count("*").alias("n")).collect()
    odds = train_classifier(rows)
    return found.select("doc_id", "certain", F.filter("loose", lambda x: accepted(x, odds, least)).alias("added"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by kind in the order of ``KINDS`` and then position."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda x: F.struct(F.array_position(order, x["kind"]), x["start"], x["end"], x["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each kind the patterns find, their digest, and all spans."""
    found = find_personal_data(documents(spark, data_dir))
    kinds = F.transform("certain", lambda x: x["kind"])
    number = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *number, F.sha2(spans_text(F.col("certain")), 256).alias("base_sha256"),
                        spans_text(F.concat("certain", "added")).alias("spans"))
