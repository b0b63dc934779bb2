"""Personal data: direct identifiers, and the terms that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
A name or place in the same text can reveal the same person without any of these, so
the corpus is asked how much a term tells about an identifier: the pointwise
mutual information of both, as a share of the identifier's own information.
It is 1 for a term that occurs in no other text and 0 for one that says
nothing.  Names above one threshold are generalised, above another removed; which
terms are names is learned from how often documents capitalise them.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import materialize, read_documents, salted_join, utf8

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits can't match from its middle where it doesn't from its start; the look-behind keeps long runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
TERM = re.compile(r"(?<![^\W_])[^\W\d_]++(?![^\W_])")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses.  Starts at each @, since the characters
    before it are the only ones that could begin a match."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def terms_outside(text: str, spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """Whole words of letters that neither lie in an identifier nor touch one."""
    out, at = [], 0
    for _, a, b in sorted(spans, key=lambda s: s[1:]):
        if b > at:
            out += [text[at:a], "0" * (b - max(a, at))]
            at = b
    return TERM.finditer("".join([*out, text[at:]]))


def text_digest(text: str | None) -> bytes:
    return hashlib.sha256(utf8(text)).digest()[:16]


def entity(kind: str, found: str) -> bytes:
    """The same for all ways to write an identifier."""
    value = found.lower() if kind == "email" else NOT_DIGIT.sub("." if kind == "ip" else "", found)
    return hashlib.sha256(utf8(f"{kind}:{value}")).digest()[:16]


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
PLACE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
NAMES = pa.struct([("term", pa.int64()), ("places", pa.list_(PLACE))])


def term_hash(term: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(utf8(term))).view(np.int64))


def possible_names(text: str, spans: list[tuple[str, int, int]]) -> dict[str, list[dict[str, int]]]:
    """{term in lower case: all its places} of terms that stand where only a name is capitalised.

    That is within a sentence, or before another capitalised word.
    """
    places: dict[str, list[dict[str, int]]] = {}
    names = set()
    last = None  # a capitalised word at the start of a sentence, and its end
    for m in terms_outside(text, spans):
        term = m[0].lower()
        places.setdefault(term, []).append({"start": m.start(), "end": m.end()})
        if m[0][0].isupper():
            if last and m.start() == last[1] + 1:
                names |= {last[0], term}
            before = text[max(0, m.start() - 8) : m.start()].rstrip(" \"'(")
            if before and before[-1] not in ".!?:\n\r\t":
                names.add(term)
            last = (term, m.end())
        else:
            last = None
    return {term: at for term, at in places.items() if term in names}


def private_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest of the text, spans, entities, names): one row per document, without its text.

    ``names`` has the possible names of a text with identifiers and where they stand; other texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digest, spans, entities, names = [], [], [], []
            for text in batch[1].to_pylist():
                found = identifiers(text or "")
                digest.append(text_digest(text))
                spans.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in found])
                entities.append(list({entity(kind, text[a:b]) for kind, a, b in found}))
                names.append([{"term": term_hash(t), "places": p} for t, p in possible_names(text, found).items()] if found else [])
            columns = [pa.array(digest, pa.binary()), pa.array(spans, pa.list_(SPAN)), pa.array(entities, pa.list_(pa.binary()))]
            yield pa.record_batch([batch[0], *columns, pa.array(names, pa.list_(NAMES))], names=["id", "digest", "spans", "entities", "names"])

    span, name = "struct<kind:string,start:int,end:int>", "struct<term:long,places:array<struct<start:int,end:int>>>"
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_col)
    return rows.mapInArrow(scan, f"id {id_type}, digest binary, spans array<{span}>, entities array<binary>, names array<{name}>")


def term_frequencies(docs: DataFrame, text_col: str) -> DataFrame:
    """(term, of_term, as_name): in how many documents each term occurs, and in how many capitalised.

    Terms are counted in each task first, which holds 300,000 different ones at most,
    and are shuffled as 64-bit hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        named: Counter[str] = Counter()

        def sent() -> pa.RecordBatch:
            columns = [[term_hash(t) for t in seen], list(seen.values()), [named[t] for t in seen]]
            seen.clear()
            named.clear()
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["term", "n", "as_name"])

        for batch in batches:
            for text in batch[0].to_pylist():
                terms = set(TERM.findall(text or ""))
                seen.update({t.lower() for t in terms})
                named.update({t.lower() for t in terms if t[0].isupper()})
                if len(seen) > 300_000:
                    yield sent()
        yield sent()

    counted = docs.select(text_col).mapInArrow(count, "term long, n long, as_name long")
    return counted.groupBy("term").agg(F.sum("n").alias("of_term"), F.sum("as_name").alias("as_name"))


def identifier_groups(texts: DataFrame) -> DataFrame:
    """(digest, grp, of_entity): the groups of identifiers in each text, and in how many documents a group is.

    Identifiers that occur in exactly the same texts are given away by the same
    terms.  They form one group, so a long list of addresses costs no more than one.
    """
    mentions = texts.select("digest", "copies", F.explode("entities").alias("entity"))
    same = [F.bit_xor(F.xxhash64("digest", F.lit(seed))) for seed in (1, 2)]
    groups = mentions.groupBy("entity").agg(F.sum("copies").alias("of_entity"), F.struct(*same).alias("grp"))
    return salted_join(mentions, groups, ["entity"], "digest").select("digest", "grp", "of_entity").distinct()


def revealing_terms(found: DataFrame, frequencies: DataFrame, documents: int, above: float) -> DataFrame:
    """(digest, term, places, revealed): names that give away more than a share ``above`` of an identifier in the same text.

    Most rare words would do so by chance.  So a term must also be used as a name: it is
    capitalised in most documents that have it.  One text with both is then enough.  All
    counts are of documents, so copies of a text leave the shares as they are.
    """
    n = F.lit(float(max(documents, 2)))

    def revealed(both: Column) -> Column:
        told = F.log(n * both / (F.col("of_term") * F.col("of_entity"))) / F.log(n / F.least("of_entity", n - 1))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), told))

    firsts = [F.first(c).alias(c) for c in ("entities", "names")]
    texts = materialize(found.groupBy("digest").agg(F.count("*").alias("copies"), *firsts))
    names = texts.select("digest", "copies", F.inline("names"))
    used = frequencies.where("2 * as_name > of_term").join(names.select("term").distinct(), "term", "left_semi")
    names = salted_join(names, used, ["term"], "digest").where("of_term is not null")
    # Most terms are too common to reveal anything, even if they always stood with the identifier.
    able = materialize(names.join(identifier_groups(texts), "digest").where(revealed(F.least("of_term", "of_entity")) > above))
    together = able.groupBy("grp", "term", "of_term", "of_entity").agg(F.sum("copies").alias("both"))
    pairs = together.select("grp", "term", revealed(F.col("both")).alias("revealed")).where(F.col("revealed") > above)
    hidden = salted_join(able.select("digest", "grp", "term", "places"), pairs, ["grp", "term"], "digest").where("revealed is not null")
    return hidden.groupBy("digest", "term").agg(F.first("places").alias("places"), F.max("revealed").alias("revealed"))


def find_private(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    generalise_above: float = 0.6,
    remove_above: float = 0.85,
) -> DataFrame:
    """(id, spans, terms): identifiers of each document and the names to hide.

    ``spans`` has kind, start and end in code points, end exclusive.  ``terms``
    has start, end and whether the term is removed or only generalised, for every
    place where a revealing name stands.  Null and empty texts have none.
    """
    scanned = materialize(private_spans(docs, id_col, text_col))
    found = scanned.where(F.size("spans") > 0)
    hidden = revealing_terms(found, term_frequencies(docs, text_col), scanned.count(), generalise_above)
    action = F.when(F.col("revealed") > remove_above, "remove").otherwise("generalise")
    places = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), F.col("action").alias("action")))
    terms = hidden.withColumn("action", action).groupBy("digest").agg(F.array_sort(F.flatten(F.collect_list(places))).alias("terms"))
    none = F.array().cast("array<struct<start:int,end:int,action:string>>")
    with_terms = salted_join(found.select("id", "digest", "spans"), terms, ["digest"], "id").select("id", "spans", "terms")
    others = scanned.where(F.size("spans") == 0).select("id", "spans", none.alias("terms"))
    return with_terms.unionByName(others).select(F.col("id").alias(id_col), "spans", F.coalesce("terms", none).alias("terms"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with identifiers replaced by their kind, and revealing terms
    replaced by ``[TERM]`` or removed.  Options as for :func:`find_private`.  Rows that share an id are taken as equal, and a row given twice stays twice."""
    found = find_private(docs, id_col, text_col, **options).dropDuplicates([id_col]).select(F.col(id_col).alias("pii_id_"), "spans", "terms")

    @F.pandas_udf("string")
    def masked(texts, spans, terms):
        def mask(text, spans, terms):
            if text is None:
                return None
            cuts = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in spans]
            cuts += [(t["start"], t["end"], "" if t["action"] == "remove" else "[TERM]") for t in terms]
            out, at = [], 0
            for a, b, new in sorted(cuts):
                if a >= at:
                    out += [text[at:a], new]
                at = max(at, b)
            return "".join([*out, text[at:]])

        return texts.combine(spans, lambda t, s: (t, s)).combine(terms, lambda x, t: mask(*x, t))

    joined = docs.join(found, docs[id_col] == F.col("pii_id_"))
    return joined.select(*[masked(docs[c], "spans", "terms").alias(c) if c == text_col else docs[c] for c in docs.columns])


def document_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of what is found by form alone."""
    found = find_private(read_documents(spark, data_dir))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def has_kind(kind):
        return lambda s: s["kind"] == kind

    counts = [F.size(F.filter("spans", has_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    terms = F.transform("terms", lambda t: F.struct(F.lit("term").alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed("spans").cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("spans", terms)).alias("spans"),
        F.size("terms").alias("n_terms"),
    )
