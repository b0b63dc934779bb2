"""Line dedup: drops lines that repeat an earlier line, exactly or up to a few edits.

Within ``max_edits`` edits, a line cut into ``max_edits + 1`` segments keeps at
least one segment whole.  So each distinct line is indexed under its segments and
looks up the substrings of its own that could be a segment of a line of equal or
smaller length.  Lines that meet there are compared by the parity of their letter
pairs first, which tells apart lines that only have a passage in common, and then by
a bit-parallel edit distance that only follows a band around the diagonal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import materialize, read_documents, salted_join

def pair_parity(line: Column) -> Column:
    """64 bits, each turned by every occurrence of the pairs of neighbouring characters that fall to it.

    An edit takes away two pairs at most and adds two, so it turns four bits at most.
    """
    letters = F.split(line, "")
    pairs = F.zip_with(letters, F.slice(letters, 2, F.char_length(line)), lambda a, b: F.xxhash64(a, b))
    bit = F.lit(1).cast("long")
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda bits, pair: bits.bitwiseXOR(F.call_function("shiftleft", bit, F.pmod(pair, F.lit(64)).cast("int"))))


def segments(n: Column, count: int) -> list[tuple[Column, Column]]:
    """(start, length) of each segment of a line of n characters; starts count from 1."""
    short = F.floor(n / count).cast("int")
    longer = n % count  # so many segments at the end have one more character
    found = []
    for i in range(count):
        extra = F.greatest(F.lit(0), F.lit(i) - (count - longer))
        found.append((short * i + extra + 1, short + (F.lit(i) >= count - longer).cast("int")))
    return found


def segment_keys(line: Column, n: Column, max_edits: int) -> list[Column]:
    """The keys under which a line is indexed."""
    parts = enumerate(segments(n, max_edits + 1))
    return [F.xxhash64(F.substring(line, at, size), n, F.lit(i)) for i, (at, size) in parts]


def probe_keys(line: Column, n: Column, max_edits: int) -> list[Column]:
    """The keys of all segments that a line of equal or smaller length could share with this one.

    Segment i stands at most i places off, counted from the left, and as many as
    there are segments behind it, counted from the right.
    """
    keys = []
    for less in range(max_edits + 1):
        size = n - less
        for i, (at, length) in enumerate(segments(size, max_edits + 1)):
            behind = max_edits - i
            for off in range(max(-i, less - behind), min(i, less + behind) + 1):
                keys.append(F.xxhash64(F.substring(line, at + off, length), size, F.lit(i)))
    return keys


def without_shared_start(pair: Column) -> Column:
    """Both strings of (a, b) without the characters they begin with in common, read backwards.

    The length of the shared start is found by halving.  Twice applied, this leaves
    what lies between the first and the last difference.
    """
    a, b = pair["a"], pair["b"]

    def longer(n: Column, width: Column) -> Column:
        same = F.substring(a, n + 1, width) == F.substring(b, n + 1, width)
        return F.when((n + width <= F.char_length(b)) & same, n + width).otherwise(n)

    shared = F.aggregate(F.lit([1 << i for i in reversed(range(20))]), F.lit(0), longer)
    rest = [F.reverse(F.substring(x, shared + 1, F.char_length(x))) for x in (a, b)]
    return F.struct(rest[0].alias("a"), rest[1].alias("b"))


def edits_within(longer: Column, shorter: Column, most: int) -> Column:
    """Whether two strings are within ``most`` edits; the first must be as long as the second or
    longer, by ``most`` characters at most.

    The differences along a column of the distance table are kept as bits, of which
    only those within ``most`` rows of the diagonal are computed, and none once the
    distance can't come down to ``most`` again.
    """
    band = 2 * most + 2
    mask, top = (1 << band) - 1, 1 << (band - 1)
    one = F.lit(1).cast("long")

    def steps(a: Column, b: Column) -> Column:
        on_diagonal = F.size(a) - most  # from there on the band reaches the last row
        too_far = F.size(b) - on_diagonal + most

        def equal(i: Column) -> Column:
            start = i + (most + 1 - band)
            bits = [F.when((start + j >= 0) & (F.get(a, F.greatest(start + j, F.lit(0))) == F.get(b, i)), F.lit(1 << j)).otherwise(0) for j in range(band)]
            return sum(bits[1:], bits[0]).cast("long")

        def step(s: Column, i: Column) -> Column:
            def columns(x: Column) -> Column:
                vp, vn, distance = s["vp"], s["vn"], s["distance"]
                d0 = (x.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseOR(x).bitwiseOR(vn).bitwiseAND(F.lit(mask))
                return F.struct(d0.alias("d0"), vp.alias("vp"), vn.alias("vn"), distance.alias("distance"))

            def horizontal(c: Column) -> Column:
                hp = c["vn"].bitwiseOR(F.bitwise_not(c["d0"].bitwiseOR(c["vp"]))).bitwiseAND(F.lit(mask))
                return F.struct(c["d0"].alias("d0"), hp.alias("hp"), c["d0"].bitwiseAND(c["vp"]).alias("hn"), c["distance"].alias("distance"))

            def following(c: Column) -> Column:
                down = F.shiftright(c["d0"], 1)
                last = F.get(F.lit([1 << i for i in reversed(range(band - 1))]).cast("array<long>"), F.greatest(i - on_diagonal, F.lit(0)))
                grown = F.when(i < on_diagonal, (c["d0"].bitwiseAND(F.lit(top)) == 0).cast("int")).otherwise(
                    (c["hp"].bitwiseAND(last) != 0).cast("int") - (c["hn"].bitwiseAND(last) != 0).cast("int")
                )
                vp = c["hn"].bitwiseOR(F.bitwise_not(down.bitwiseOR(c["hp"]))).bitwiseAND(F.lit(mask))
                return F.struct(vp.alias("vp"), down.bitwiseAND(c["hp"]).alias("vn"), (c["distance"] + grown).alias("distance"))

            first = F.transform(F.array(equal(i)), columns)
            return F.when(s["distance"] > too_far, s).otherwise(F.transform(F.transform(first, horizontal), following)[0])

        ones = F.lit(mask - ((1 << (band - most - 1)) - 1)).cast("long")
        start = F.struct(ones.alias("vp"), (one - one).alias("vn"), F.lit(most).alias("distance"))
        return F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step, lambda s: s["distance"] <= most)

    def compare(pair: Column) -> Column:
        letters = F.array(F.struct(F.split(pair["a"], "").alias("a"), F.split(pair["b"], "").alias("b")))
        return F.when(F.char_length(pair["a"]) <= most, True).otherwise(F.transform(letters, lambda x: steps(x["a"], x["b"]))[0])

    pair = F.array(F.struct(longer.alias("a"), shorter.alias("b")))
    return F.transform(F.transform(F.transform(pair, without_shared_start), without_shared_start), compare)[0]


def near_lines(distinct: DataFrame, max_edits: int) -> DataFrame:
    """(later): lines near another one that occurs first.

    Most segments occur in one line only.  Just the lines that share one are looked
    at further, so pairs of letters are hashed and texts compared for few of them.
    """
    n = F.char_length("line")
    keys = [(k, True) for k in segment_keys(F.col("line"), F.col("n"), max_edits)]
    keys += [(k, False) for k in probe_keys(F.col("line"), F.col("n"), max_edits)]
    entries = F.explode(F.array(*[F.struct(k.alias("key"), F.lit(own).alias("own")) for k, own in keys])).alias("e")
    entries = distinct.select("h", "line", n.alias("n")).select("h", entries).select("h", "e.key", "e.own").repartition("key")
    by_key = entries.groupBy("key").agg(F.min("h").alias("least"), F.max("h").alias("most"), F.max("own").alias("indexed"))
    shared = by_key.where("least != most and indexed").select("key")
    met = entries.join(shared, "key").groupBy("h").agg(F.collect_list(F.struct("key", "own")).alias("keys"))
    lines = materialize(distinct.join(met, "h").withColumn("parity", pair_parity(F.col("line"))))
    met = lines.select("h", "parity", F.explode("keys").alias("e")).select("h", "parity", "e.*")
    other = met.where(~F.col("own")).select(F.col("key").alias("key2"), F.col("h").alias("h2"), F.col("parity").alias("parity2"))
    close = F.bit_count(F.col("parity").bitwiseXOR(F.col("parity2"))) <= 4 * max_edits
    pairs = met.where("own").join(other, (F.col("key") == F.col("key2")) & (F.col("h") != F.col("h2")) & close).select("h", "h2").distinct()
    shorter = lines.select("h", F.col("line").alias("a"), F.col("first").alias("first_a"))
    longer = lines.select(F.col("h").alias("h2"), F.col("line").alias("b"), F.col("first").alias("first_b"))
    near = pairs.join(shorter, "h").join(longer, "h2").where(edits_within(F.col("b"), F.col("a"), max_edits))
    return near.select(F.when(F.col("first_a") < F.col("first_b"), F.col("h2")).otherwise(F.col("h")).alias("later")).distinct()


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2, min_chars: int = 24
) -> DataFrame:
    """(id, n_lines, removed): for each document, whether each of its lines goes.

    A line goes if the same line, or one within ``max_edits`` edits, occurs in a
    document with a smaller id or further up in the same one.  Spaces around lines
    don't count.  Lines of fewer than ``min_chars`` characters always stay.  Null
    texts have no lines, and a row all the same.  Rows that share an id are taken as equal, and are one
    document.  Lines are told apart by a 64-bit hash.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode_outer(F.split(text_col, "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r")))
    long_enough = F.char_length("line") >= max(min_chars, max_edits + 1)
    occurrences = lines.select("id", "at", F.when(long_enough, F.xxhash64("line")).alias("h"))
    # The texts of lines are shuffled once, for the edits; repeats are counted by hash alone.
    distinct = lines.where(long_enough).groupBy(F.xxhash64("line").alias("h")).agg(F.min(F.struct("id", "at", "line")).alias("x"))
    near = near_lines(distinct.select("h", F.struct("x.id", "x.at").alias("first"), "x.line"), max_edits)
    counts = occurrences.where("h is not null").groupBy("h").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("times"))
    facts = counts.join(near, F.col("h") == F.col("later"), "left")
    facts = facts.where("times > 1 or later is not null")
    judged = salted_join(occurrences, facts, ["h"], "id")
    goes = F.col("later").isNotNull() | (F.col("first").isNotNull() & (F.struct("id", "at") != F.col("first")))
    flag = F.when(F.col("at").isNotNull(), F.struct("at", F.coalesce(goes, F.lit(False)).alias("goes")))
    flags = judged.groupBy("id").agg(F.sort_array(F.collect_set(flag)).alias("f"))
    return flags.select(F.col("id").alias(id_col), F.size("f").alias("n_lines"), F.col("f.goes").alias("removed"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without repeated lines, with their own columns.

    A document all of whose lines go stays, with an empty text.  A column
    ``n_chars`` is brought up to date.  A row given twice stays twice.
    """
    flags = repeated_lines(docs, id_col, text_col, **options).select(F.col(id_col).alias("line_id_"), F.col("removed").alias("line_removed_"))
    joined = docs.join(flags, docs[id_col] == F.col("line_id_"), "left")
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.get("line_removed_", i)), "\n")
    text = F.when(F.array_contains("line_removed_", True), kept).otherwise(docs[text_col])
    new = {text_col: text, "n_chars": F.char_length(text).cast("long")}
    return joined.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and which of them go, counted from 0."""
    found = repeated_lines(read_documents(spark, data_dir))
    places = F.filter(F.transform("removed", lambda goes, i: F.when(goes, i)), lambda i: i.isNotNull())
    return found.select("doc_id", "n_lines", F.size(places).alias("n_removed"), places.alias("removed"))
