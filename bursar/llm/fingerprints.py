"""Document fingerprints from lexicon terms (I-Match with randomised lexicons).

Terms that occur in a chosen band of the corpus's documents form the lexicon:
very common words tell nothing, and an upper limit on rarity can leave out
misprints. A document is reduced to its distinct lexicon terms. Their hashes
are summed up for each of several random subsets of the lexicon; a sum has no
order, so it needs no sorted terms. Subsets come in levels, each level's half
as dense as the one before, so that texts of any length have subsets in which
they hold just a few terms. An edit changes the sums of those subsets alone
that hold a changed term, and the share of equal sums tells how alike two
texts are.

A text whose words are common in the corpus, such as one of a large group of
near copies, has few terms in the lexicon. So every fingerprint also has the
sums over all terms, and two texts are compared by those if either has too few
lexicon terms.

Document frequencies are counted for slots of hashed terms, so the lexicon has
a fixed size at any size of the corpus. Equal texts count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.operators.lineage import stage_table

SLOTS = 1 << 20
LEVELS, WIDTH = 12, 6
# Terms in a larger share of all distinct texts than this aren't in the lexicon.
MOST_SHARE = 0.02
# Texts with fewer lexicon terms, or a smaller share of them among their own terms, are judged by all terms.
LEAST_TERMS, LEAST_PART = 16, 0.25
EMPTY = "0000"
# Digits of the sums over the lexicon terms, and of those over all terms.
HALF = LEVELS * WIDTH * len(EMPTY)
_SPACE = r"[\x20\x09-\x0D]+"


def _terms(text: Column) -> Column:
    """A text's distinct lower-case words."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE)), "")


def _slot(term: Column) -> Column:
    return F.pmod(term, F.lit(SLOTS))


def outside_lexicon(docs: DataFrame, least_share: float = 0.0, most_share: float = MOST_SHARE) -> DataFrame:
    """The slots whose terms occur in too few or too many distinct texts of ``docs`` (text) for the lexicon: ``slot``.

    There are at most ``SLOTS``, whatever the number of documents. Counting all
    rows decides most slots, as copies can add no more than their own number;
    the others are counted again with one row for each text.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _SPACE), "")
    slots = F.array_distinct(F.transform(words, lambda x: _slot(F.xxhash64(x)).cast("int")))
    same = F.xxhash64(F.coalesce("text", F.lit("")))
    rows, total = docs.select(same.alias("same")).agg(F.count("*"), F.countDistinct("same")).first()
    least, most = least_share * total, most_share * total
    high, low = F.col("n"), F.greatest(F.col("n") - (rows - total), F.lit(1))
    counted = stage_table(docs.select(F.explode(slots).alias("slot")).groupBy("slot").agg(F.count("*").alias("n")))
    decided = (high < least) | (low > most)
    open_slots = counted.where(~decided & ((high > most) | (low < least))).agg(F.collect_list("slot").alias("open"))
    held = docs.crossJoin(F.broadcast(open_slots)).select(same.alias("same"), (slots if least else F.array_intersect(slots, "open")).alias("slots"))
    once = held.where(F.size("slots") > 0).groupBy("same").agg(F.first("slots").alias("slots"))
    again = once.select(F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("n"))
    return stage_table(counted.where(decided).unionByName(again.where(~F.col("n").between(least, most))).select("slot").distinct())


def fingerprint(texts: DataFrame, key: list[str], outside: DataFrame) -> DataFrame:
    """The fingerprint of every text of ``texts`` (the columns of ``key``, text): ``key`` and ``fingerprint``.

    A fingerprint has four hexadecimal digits for every subset of the lexicon,
    then four for every subset of all terms; 0000 where the text has no term.
    The first half is empty if the text has too few lexicon terms. Equal texts
    have equal fingerprints; null and empty ones have no terms. ``key`` must
    tell the rows apart; repeated keys give one row.
    """
    each = texts.select(*key, F.explode_outer(_terms(F.col("text"))).alias("term"))
    hashed = each.select(*key, F.when(F.col("term").isNotNull(), F.xxhash64("term")).alias("term"))
    left_out = F.broadcast(outside.select(F.col("slot").alias("__slot")))
    marked = hashed.join(left_out, _slot(F.col("term")) == F.col("__slot"), "left")
    # half the terms have level 0, a quarter level 1, and so on: a term's level is the length of the number
    # that the first bits of its hash make, counted from the longest
    bits = F.shiftrightunsigned("term", 64 - LEVELS + 1)
    level = F.when(bits == 0, LEVELS - 1).otherwise(LEVELS - 2 - F.floor(F.log2(bits)))
    subset = (level * WIDTH + F.pmod(F.shiftright("term", 24), F.lit(WIDTH))).cast("int")
    known = F.col("term").isNotNull() & F.col("__slot").isNull()
    placed = marked.select(*key, "term", subset.alias("subset"), known.alias("known"))

    # four sums of 16 bits share a number, and so do the marks of 36 subsets that have terms
    def moved(value: Column, places: Column) -> Column:
        return F.call_function("shiftleft", value.cast("long"), places.cast("int"))

    subset = F.col("subset")
    placed = placed.select(
        *key, "term", "known", F.floor(subset / 4).cast("int").alias("word"), F.floor(subset / 36).cast("int").alias("marks"),
        moved(F.col("term").bitwiseAND(F.lit(0xFFFF)), subset % 4 * 16).alias("value"), moved(F.lit(1), subset % 36).alias("mark"))
    numbers = [F.count("term").alias("_terms"), F.count(F.when(F.col("known"), 1)).alias("_known")]
    for side, counts in (("lexicon", F.col("known")), ("all", F.lit(True))):
        numbers += [F.bit_xor(F.when(counts & (F.col("word") == i), F.col("value"))).alias(f"_{side}_{i}") for i in range(LEVELS * WIDTH // 4)]
        numbers += [F.bit_or(F.when(counts & (F.col("marks") == i), F.col("mark"))).alias(f"_{side}_marks_{i}") for i in range(LEVELS * WIDTH // 36)]
    sums = placed.groupBy(*key).agg(*numbers)

    def digits(side: str) -> Column:
        def of(i: int) -> Column:
            own = F.shiftrightunsigned(f"_{side}_{i // 4}", i % 4 * 16).bitwiseAND(F.lit(0xFFFF))
            filled = F.shiftrightunsigned(f"_{side}_marks_{i // 36}", i % 36).bitwiseAND(F.lit(1)) == 1
            return F.when(filled, F.lpad(F.hex(F.greatest(own, F.lit(1))), 4, "0")).otherwise(EMPTY)
        return F.concat(*[of(i) for i in range(LEVELS * WIDTH)])

    few = (F.col("_known") < LEAST_TERMS) | (F.col("_known") < LEAST_PART * F.col("_terms"))
    lexicon = F.when(few, "0" * HALF).otherwise(digits("lexicon"))
    return sums.select(*key, F.concat(lexicon, digits("all")).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal sums.

    Counted are the levels in which either text leaves a subset empty, as
    there a sum stands for few terms, or all levels if there is none. The sums
    are those over all terms if either text has too few in the lexicon. Two
    texts without terms are alike.
    """
    def compared(a: Column, b: Column) -> Column:
        """= equal, x different, + a term on one side only, - no terms."""
        empty = (a == EMPTY) | (b == EMPTY)
        return F.when(a == b, F.when(a == EMPTY, "-").otherwise("=")).when(empty, "+").otherwise("x")

    few = one.startswith("0" * HALF) | other.startswith("0" * HALF)
    halves = [F.when(few, F.substring(x, HALF + 1, HALF)).otherwise(F.substring(x, 1, HALF)) for x in (one, other)]
    parts = [F.regexp_extract_all(x, F.lit(".{4}"), F.lit(0)) for x in halves]
    # kept in one-element arrays, so that each step is computed once
    all_levels = F.array(F.array_join(F.zip_with(*parts, compared), ""))
    full = f"([=x]{{{WIDTH}}})|(.{{{WIDTH}}})"
    judged = F.transform(all_levels, lambda x: F.struct(x.alias("all"), F.regexp_replace(x, full, "$2").alias("sparse")))
    chosen = F.transform(judged, lambda x: F.when(x["sparse"].rlike("[^-]"), x["sparse"]).otherwise(x["all"]))
    share = F.transform(chosen, lambda x: F.try_divide(F.length(F.translate(x, "x+-", "")), F.length(F.translate(x, "-", ""))))
    return F.when(one == other, 1.0).otherwise(F.coalesce(share[0], F.lit(0.0)))
