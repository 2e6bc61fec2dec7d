"""I-Match fingerprints: hashes of the terms of a text that tell it from others.

Terms that are very frequent or very rare in the corpus say little about a text or
change with small edits, so only those in a band of document frequencies count. One
hash over all of them would change with any of them. So fixed random subsets of this
lexicon each give a hash of their own, over the sorted terms that the text has in the
subset. An edited copy keeps the hashes of the subsets that its edits don't touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SHARE, MOST_SHARE = 0.005, 0.05
LEXICON_BITS = 18
# How often the lexicon is divided at random: into how many subsets, and how many of these are used.
# A text of a page has some three terms in a 32nd of the lexicon, a very long one in a 1024th.
DIVISIONS = ((32, 32), (32, 32), (1024, 16))
HASHES = sum(used for _, used in DIVISIONS)
NO_TERMS = 42  # xxhash64 of an empty list


def terms(text: str | Column) -> Column:
    """Hashes of the distinct runs of letters and digits, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """One row ``bits``: a bitmap of the terms in the given band of document frequencies.

    Frequencies are counted over all rows of ``text``, as shares of their number. At
    most (terms in a text) / ``least_share`` terms can lie in the band, so a bitmap of
    2^18 bits, by the terms' hashes, suits a corpus of any size; a term that shares
    its bit with one of them counts as well, in every text alike.
    """
    share = docs.select(F.count(F.lit(1)).alias("rows"))
    counts = docs.select(F.explode(terms("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rows = share.scalar()
    inside = counts.where((F.col("n") >= least_share * rows) & (F.col("n") <= most_share * rows))
    bit = F.col("term").bitwiseAND(F.lit((1 << LEXICON_BITS) - 1))
    words = inside.groupBy(F.shiftright(bit, 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(term & 63L as int))")).alias("word")
    )
    blank = docs.sparkSession.range(1 << (LEXICON_BITS - 6)).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("word"))
    filled = words.unionByName(blank).groupBy("place").agg(F.bit_or("word").alias("word"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("bits"))


def _in_lexicon(term: Column, bits: Column) -> Column:
    place = F.shiftright(term.bitwiseAND(F.lit((1 << LEXICON_BITS) - 1)), 6).cast("int")
    return F.getbit(F.get(bits, place), term.bitwiseAND(F.lit(63)).cast("int")) == 1


def _with_borders(terms: str, turn: int) -> Column:
    """Terms in a random order of their own for each division, with the least value of each subset among them.

    Subsets are equal ranges of all 64-bit values; where not all are used, one more border ends the last.
    """
    subsets, used = DIVISIONS[turn]
    borders = F.array(*(F.lit((k << 64) // subsets - (1 << 63)).cast("long") for k in range(min(used + 1, subsets))))
    return F.sort_array(F.concat(F.transform(terms, lambda t: F.xxhash64(t, F.lit(turn))), borders))


def _border_places(mixed: str, turn: int) -> Column:
    """Positions of the borders, whose low bits are all zero, and of the end."""
    subsets, used = DIVISIONS[turn]
    low = F.lit((1 << 64) // subsets - 1)
    places = F.array_compact(F.transform(mixed, lambda t, k: F.when(t.bitwiseAND(low) == 0, k + 1)))
    return F.slice(F.concat(places, F.array(F.size(mixed) + 1)), 1, used + 1)


def _range_hashes(mixed: str, places: str) -> Column:
    """A hash for each subset: of the sorted terms between its border and the next."""
    ends = F.slice(places, 2, F.size(places))
    starts = F.slice(places, 1, F.size(places) - 1)
    return F.zip_with(starts, ends, lambda a, b: F.xxhash64(F.slice(mixed, a + 1, b - a - 1)))


def fingerprints(docs: DataFrame, bits: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, for each text column in ``columns``, its fingerprint under the given name.

    ``bits``: a :func:`lexicon`. A fingerprint is an array of ``HASHES`` longs. A text
    with no term in the lexicon uses all its terms; texts without terms (null and
    empty ones too) all have the same fingerprint.
    """
    known = docs.withColumn("__bits", bits.scalar())
    for k, text in enumerate(columns):
        known = known.withColumn(f"__all{k}", terms(text))
        known = known.withColumn(f"__band{k}", F.filter(f"__all{k}", lambda t: _in_lexicon(t, F.col("__bits"))))
    for k in range(len(columns)):
        known = known.withColumn(f"__0_{k}", F.when(F.size(f"__band{k}") > 0, F.col(f"__band{k}")).otherwise(F.col(f"__all{k}")))
    texts = [(turn, k) for turn in range(len(DIVISIONS)) for k in range(len(columns))]
    for turn, k in texts:
        known = known.withColumn(f"__mixed{turn}_{k}", _with_borders(f"__0_{k}", turn))
    for turn, k in texts:
        known = known.withColumn(f"__places{turn}_{k}", _border_places(f"__mixed{turn}_{k}", turn))
    made = {
        name: F.concat(*(_range_hashes(f"__mixed{turn}_{k}", f"__places{turn}_{k}") for turn in range(len(DIVISIONS))))
        for k, name in enumerate(columns.values())
    }
    return known.select(*docs.columns, *(c.alias(name) for name, c in made.items()))


def likeness(one: str, other: str) -> Column:
    """The share of hashes that two fingerprints have in common, from 0 to 1.

    Subsets in which neither text has a term don't count; two texts without terms are alike.
    """
    told = F.filter(F.arrays_zip(F.col(one).alias("a"), F.col(other).alias("b")), lambda h: (h["a"] != NO_TERMS) | (h["b"] != NO_TERMS))
    same = F.size(F.filter(told, lambda h: h["a"] == h["b"]))
    return F.when(F.size(told) == 0, 1.0).otherwise(same / F.size(told))


def as_text(fingerprint: str) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.concat_ws("", F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")))
