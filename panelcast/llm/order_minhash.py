"""Document fingerprints by order MinHash.

A text is its sequence of word k-mers, each numbered by its occurrence, so that
repeats count.  For every ordering of the hash space the ``width`` smallest
k-mers are picked, put back into text order, and hashed as a tuple.  Two texts
share such a tuple only if they have these k-mers in the same order, which makes
the fingerprint follow edit distance rather than the set of words.

The orderings are rotations of one hash: ordering s starts at its own point of
the ring of hash values.  So each k-mer is hashed once and sorted once, and what
follows looks at ``width`` k-mers behind each starting point only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import GAP, read_documents

#: Low bits of a packed k-mer that hold its position: texts of up to 16 million words.
POSITION = (1 << 24) - 1
FINGERPRINT = "array<int>"


def kmer_hashes(text: Column, k: int) -> Column:
    """One hash for each run of k words; texts with fewer words give one for all of them."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))

    def hashes(w: Column) -> Column:
        rows = F.transform(w, lambda x, i: F.xxhash64(*[F.get(w, i + j) for j in range(k)]))
        return F.slice(rows, 1, F.greatest(F.size(w) - (k - 1), F.least(F.size(w), F.lit(1))))

    return F.transform(F.array(words), hashes)[0]


def _with(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def order_minhash(text: Column, k: int = 3, slots: int = 64, width: int = 2) -> Column:
    """The fingerprint: ``slots`` integers, or an empty array for a text without words."""
    packed = F.sort_array(
        F.transform(kmer_hashes(text, k), lambda h, i: h.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long")))
    )

    def key(x: Column) -> Column:
        return F.shiftright(x, 24)

    def again(a: Column):
        """Whether a k-mer equals the one before it; equal ones stand together."""
        return lambda x, i: (i > 0) & (key(x) == key(F.get(a, i - 1)))

    def numbered(a: Column) -> Column:
        """A first occurrence keeps its hash; a later one gets a new hash from its number."""
        repeats = F.filter(a, again(a))
        return _with(repeats, lambda r: F.when(F.size(r) == 0, a).otherwise(F.sort_array(F.concat(F.filter(a, lambda x, i: ~again(a)(x, i)), rehashed(r)))))

    def rehashed(a: Column) -> Column:
        starts = F.filter(F.transform(a, lambda x, i: F.when(again(a)(x, i), -1).otherwise(i)), lambda i: i >= 0)

        def run(start: Column, at: Column, all_starts: Column) -> Column:
            end = F.coalesce(F.get(all_starts, at + 1), F.size(a))

            def item(i: Column, n: Column) -> Column:
                x = F.get(a, i)
                return F.xxhash64(key(x), n).bitwiseAND(F.lit(~POSITION)).bitwiseOR(x.bitwiseAND(F.lit(POSITION)))

            return F.transform(F.sequence(start, end - 1), item)

        return F.flatten(_with(starts, lambda s: F.transform(s, lambda start, at: run(start, at, s))))

    bits = slots.bit_length() - 1

    def slot(x: Column) -> Column:
        return F.shiftright(x, 64 - bits)

    def smallest(a: Column) -> Column:
        """The first ``width`` k-mers of each slot; no ordering needs any other."""
        return F.filter(a, lambda x, i: (i < width) | (slot(x) != slot(F.get(a, i - width))))

    def tuples(few: Column) -> Column:
        """One hash for each ordering.  The k-mer that begins slot t also serves the empty slots
        before it; slots behind the last k-mer begin at the first one again."""

        def serves(x: Column, i: Column) -> Column:
            passed = F.when(i == 0, F.lit(-slots // 2 - 1)).otherwise(slot(F.get(few, i - 1)))
            return F.array_repeat(i, (slot(x) - passed).cast("int"))

        behind = F.array_repeat(F.lit(0), (slots // 2 - 1 - slot(F.element_at(few, -1))).cast("int"))

        def signature(start: Column) -> Column:
            # The position goes to the high bits, so that sorting restores the text's order.
            picked = [F.get(few, (start + j) % F.size(few)) for j in range(width)]
            turned = [F.shiftleft(x, 40).bitwiseOR(F.shiftrightunsigned(x, 24)) for x in picked]
            in_order = F.sort_array(F.when(F.size(few) >= width, F.array(*turned)).otherwise(F.array_distinct(F.array(*turned))))
            return F.xxhash64(F.transform(in_order, lambda x: F.shiftleft(x, 24))).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")

        return F.transform(F.concat(F.flatten(F.transform(few, serves)), behind), signature)

    some = _with(_with(packed, numbered), smallest)
    return _with(some, lambda few: F.when(F.size(few) > 0, tuples(few)).otherwise(F.array().cast(FINGERPRINT)))


def likeness(a: Column, b: Column) -> Column:
    """Share of slots that agree: 1 for two empty fingerprints, 0 for one."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.coalesce(same, F.lit(0)) / F.greatest(F.size(a), F.size(b)))


def as_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits for each slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def range_of(value: Column, limits: list) -> Column:
    """How many of the sorted limits are at or below the value; looks at about twice their square root."""
    if not limits:
        return F.lit(0)
    step = max(1, math.isqrt(len(limits)))
    blocks = F.size(F.filter(F.lit(limits[::step]), lambda x: x <= value))
    skipped = F.greatest(blocks - 1, F.lit(0)) * step
    return skipped + F.size(F.filter(F.slice(F.lit(limits), skipped + 1, step), lambda x: x <= value))


def with_next(rows: DataFrame, order_col: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>``: the values of the row that follows in order; the last gets the first row's.

    Rows are dealt into ranges of even size, so texts move once and no task orders
    the whole table.  The first row of each range is also sent to the range before
    it, as a guest that the last row there can see.  Only the ranges' first keys,
    a few for each shuffle partition, go through the driver.  Rows with equal keys
    are ordered by the hash of their columns; a null key comes first.
    """
    parts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    lowest, limits = rows.agg(F.min(order_col), F.percentile_approx(order_col, shares, 20 * parts)).first()
    limits = sorted({x for x in limits or [] if x > lowest})
    starts = F.lit([lowest, *limits]).cast(f"array<{rows.schema[order_col].dataType.simpleString()}>") if lowest is not None else F.array()
    rows = rows.withColumn("range_", F.coalesce(range_of(F.col(order_col), limits), F.lit(0)))
    first = F.coalesce(F.array_contains(starts, F.col(order_col)), F.lit(False))

    def place(number: Column, guest: bool) -> Column:
        return F.struct(number.cast("int").alias("range"), F.lit(guest).alias("guest"))

    own, before = place(F.col("range_"), False), place(F.pmod(F.col("range_") - 1, F.lit(len(limits) + 1)), True)
    dealt = rows.withColumn("place_", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("place_.range").orderBy("place_.guest", order_col, F.xxhash64(*columns))
    found = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where(~F.col("place_.guest")).drop("place_", "range_")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(id, fingerprint): options as for :func:`order_minhash`.  A null text counts as an empty one."""
    return docs.select(id_col, order_minhash(F.coalesce(text_col, F.lit("")), **options).alias("fingerprint"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint takes a large edit: each text is compared with itself after its
    second half was replaced by the beginning of the next document, and with that document.

    One row per document.  A null text counts as empty.  The document after the last
    is the first; a single document is its own next.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), order_minhash(text).alias("fp"))
    rows = with_next(rows, "doc_id", ["text", "fp"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fp", "next_fp")
    rows = rows.withColumn("edited_fp", order_minhash(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("fp")).alias("fingerprint"),
        as_text(F.col("edited_fp")).alias("edited_fingerprint"),
        likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        likeness(F.col("fp"), F.col("next_fp")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit."""
    return edited_fingerprints(read_documents(spark, data_dir))
