"""Language-model scores by deleted interpolation of word n-grams.

The model mixes the frequency of a word after the word before it, its frequency
anywhere, and a uniform share for words never seen.  How much each counts depends
on how often the word before was seen: contexts fall into buckets by frequency,
and each bucket's weights are fitted by expectation-maximisation.  For this every
training token is predicted from the counts without itself, so the weights are
learned on counts that were held out.

Texts are read once and kept as blocks of word numbers.  A block asks for the
counts of its distinct words and word pairs as sorted hashes, cut into ranges;
each range is summed over all blocks by one task, and the sums go back to the
blocks in the same order.  So a word that is in every text costs one entry for
each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import LOWER, in_bucket, materialize, read_documents, utf8

#: Words in a block and, about, hashes in a range.
BLOCK = 2_000_000
#: The end of a text; no word contains a line feed.
END = b"\n"
#: Word pairs are told apart by 48 bits of their hash, which take a third less room than 64.
PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Steps of a factor of two in which the likelihoods for the weights are summed.
STEPS = 4


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the high bytes of all values together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(raw: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw[8:], n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def token_blocks(docs: DataFrame, id_col: str, text_col: str, trains: Column) -> DataFrame:
    """One row for about two million words: the texts' ids and lengths, and their words as numbers of a vocabulary."""

    def block(number: int, ids: list, train: list, texts: list) -> pa.RecordBatch:
        codes, words = pd.factorize(np.array([w for t in texts for w in t], object))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        values = [[number], [ids], [train], [list(map(len, texts))], [pack(codes.astype(np.uint32))], [pack(hashes)]]
        kinds = [pa.int64(), pa.list_(id_kind), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=["block", "ids", "train", "lengths", "tokens", "vocabulary"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, train, texts, size = [], [], [], 0
        for batch in batches:
            for i, text, t in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.append([*utf8(text).translate(LOWER).split(), END])
                ids.append(i)
                train.append(bool(t))
                size += len(texts[-1])
                if size >= BLOCK:
                    yield block(number, ids, train, texts)
                    ids, train, texts, size, number = [], [], [], 0, number + 1
        if texts:
            yield block(number, ids, train, texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    id_kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    schema = f"block long, ids array<{id_type}>, train array<boolean>, lengths array<int>, tokens binary, vocabulary binary"
    return docs.select(id_col, text_col, trains.alias("train")).mapInArrow(scan, schema)


class Block:
    """The words of some texts with the hashes of its distinct words and pairs."""

    def __init__(self, train: np.ndarray, lengths: np.ndarray, tokens: bytes, vocabulary: bytes) -> None:
        self.trains = np.repeat(np.asarray(train, bool), lengths)
        codes, words = unpack(tokens, np.uint32), unpack(vocabulary, np.uint64)
        order = np.argsort(words)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.words, self.word_at = words[order], place[codes]
        now = self.words[self.word_at]
        before = np.roll(now, 1)  # a text begins after the end of another, and a block closes with an end
        mixed = (before * np.uint64(0x9E3779B97F4A7C15) ^ now) * np.uint64(0xC2B2AE3D27D4EB4F)
        self.pairs, self.pair_at = np.unique(mixed & PAIR_BITS, return_inverse=True)

    def asked(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(order, sorted hashes, how often each is in training texts)."""
        for order, keys, at in ((1, self.words, self.word_at), (2, self.pairs, self.pair_at)):
            yield order, keys, np.bincount(at[self.trains], minlength=len(keys)).astype(np.uint32)


def summed_counts(blocks: DataFrame, tokens: int) -> DataFrame:
    """(block, ord, part, counts, seen): the training counts that each block asked for.

    ``seen`` has how many different hashes of the range are in training texts, in
    one row of the range.
    """
    bits = max(1, (tokens // BLOCK).bit_length() - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows = []
                for order, keys, counts in Block(row["train"], row["lengths"], row["tokens"], row["vocabulary"]).asked():
                    cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1))
                    for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        if b > a:
                            gaps = np.diff(keys[a:b], prepend=np.uint64(0))
                            rows.append((order, part, row["block"], pack(gaps), pack(counts[a:b])))
                kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch(columns, names=["ord", "part", "block", "keys", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate([unpack(c, np.uint32) for c in rows["counts"]]), len(distinct))
        found = np.split(total[at].astype(np.uint64), np.cumsum([len(k) for k in keys])[:-1])
        seen = [int((total > 0).sum())] + [0] * (len(rows) - 1)
        return pd.DataFrame({"block": rows["block"], "ord": rows["ord"], "part": rows["part"], "counts": list(map(pack, found)), "seen": seen})

    asked = blocks.mapInArrow(ask, "ord int, part int, block long, keys binary, counts binary")
    return asked.groupBy("ord", "part").applyInPandas(add, "block long, ord int, part int, counts binary, seen long")


def with_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """(ids, train, lengths, words, pairs, seen): for each block the training counts of its tokens,
    as words and after the word before, without the words themselves."""

    def join(block: pa.Table, counts: pa.Table) -> pa.Table:
        row, found = block.to_pylist()[0], counts.sort_by("part").to_pylist()
        own = Block(row["train"], row["lengths"], row["tokens"], row["vocabulary"])
        for order, name, at in ((1, "words", own.word_at), (2, "pairs", own.pair_at)):
            counts = np.concatenate([unpack(r["counts"], np.uint64) for r in found if r["ord"] == order])
            block = block.append_column(name, pa.array([pack(counts[at])], pa.binary()))
        block = block.append_column("seen", pa.array([sum(r["seen"] for r in found if r["ord"] == 1)], pa.int64()))
        return block.select(["ids", "train", "lengths", "words", "pairs", "seen"])

    kept = ", ".join(f"{n} {blocks.schema[n].dataType.simpleString()}" for n in ("ids", "train", "lengths"))
    both = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return both.applyInArrow(join, f"{kept}, words binary, pairs binary, seen long")


def bucket(context: np.ndarray) -> np.ndarray:
    """Contexts by frequency: never seen, once, 2 to 3, 4 to 7 and so on."""
    return np.ceil(np.log2(context + 1)).astype(np.int64)


def likelihoods(counts: dict[str, np.ndarray], total: int, words: int, held_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, word after its context, word anywhere), the last two as multiples of the uniform share;
    ``held_out`` is taken off every count."""
    context = np.maximum(counts["context"] - held_out, 0)
    after = (counts["pair"] - held_out) / np.maximum(context, 1)
    anywhere = (counts["word"] - held_out) / max(total - held_out, 1)
    return bucket(context), np.maximum(after, 0) * (words + 1), np.maximum(anywhere, 0) * (words + 1)


def fit_weights(rows: list[tuple[int, float, float, int]], rounds: int = 100) -> np.ndarray:
    """Each bucket's weights (uniform, anywhere, after) from (bucket, after, anywhere, tokens).
    A bucket without tokens takes the weights of the one below."""
    weights = np.tile([1.0, 0.0, 0.0], (65, 1))
    data = np.array(rows, float).reshape(-1, 4)
    for b in range(65):
        own = data[data[:, 0] == b]
        if not len(own):
            weights[b] = weights[max(b - 1, 0)]
            continue
        parts = np.column_stack([np.ones(len(own)), own[:, 2], own[:, 1]])
        w = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = parts * w
            share *= (own[:, 3] / share.sum(axis=1))[:, None]
            w = share.sum(axis=0) / own[:, 3].sum()
        weights[b] = w
    return weights


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trains: Column | None = None) -> DataFrame:
    """One row per document: tokens, known tokens, size of the training texts, and two log10 probabilities.

    ``trains`` selects the training documents, all by default.  Tokens are words with
    A-Z in lower case and one end for each text; null texts count as empty.
    ``base_score`` takes words alone, each count raised by a half; ``score`` is the
    interpolated model's.  Without training documents all words are equally unlikely.
    Rows with the same id each get a row.  Words are told apart by 64-bit hashes.
    """
    blocks = materialize(token_blocks(docs, id_col, text_col, F.lit(True) if trains is None else trains))
    in_training = F.aggregate(F.arrays_zip("train", "lengths"), F.lit(0).cast("long"), lambda n, t: n + F.when(t["train"], t["lengths"]).otherwise(0))
    everything = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    total, tokens = (x or 0 for x in blocks.select(in_training.alias("a"), everything.alias("b")).agg(F.sum("a"), F.sum("b")).first())
    counted = materialize(with_counts(blocks, summed_counts(blocks, tokens)))
    words = counted.agg(F.sum("seen")).first()[0] or 0

    def token_counts(row: dict) -> dict[str, np.ndarray]:
        word, pair = (unpack(row[n], np.uint64).astype(float) for n in ("words", "pairs"))
        return {"word": word, "context": np.roll(word, 1), "pair": pair}

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            trains = np.repeat(np.asarray(row["train"], bool), row["lengths"])
            found = {k: v[trains] for k, v in token_counts(row).items()}
            b, after, anywhere = likelihoods(found, total, words, 1)
            with np.errstate(divide="ignore"):
                steps = [np.where(x > 0, np.rint(np.log2(x) * STEPS) + 500, 0).astype(np.int64) for x in (after, anywhere)]
            codes, n = np.unique((b * 1000 + steps[0]) * 1000 + steps[1], return_counts=True)
            yield pa.record_batch([pa.array(codes), pa.array(n)], names=["code", "n"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                found, lengths = token_counts(row), np.asarray(row["lengths"], np.int64)
                b, after, anywhere = likelihoods(found, total, words, 0)
                w = weights[b]
                model = np.log10((w[:, 0] + w[:, 1] * anywhere + w[:, 2] * after) / (words + 1))
                base = np.log10((found["word"] + 0.5) / (total + 0.5 * (words + 1)))
                starts = np.cumsum(lengths) - lengths
                sums = [np.add.reduceat(x, starts) for x in ((found["word"] > 0).astype(np.int64), base, model)]
                columns = [batch.column("ids")[i].values, *map(pa.array, (lengths, *sums))]
                yield pa.record_batch(columns, names=["id", "n_tokens", "n_known", "base_score", "score"])

    summed = counted.mapInArrow(held_out, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()

    def value(step: int) -> float:
        return 2.0 ** ((step - 500) / STEPS) if step else 0.0

    weights = fit_weights([(c // 1_000_000, value(c // 1000 % 1000), value(c % 1000), n) for c, n in summed])
    id_type = docs.schema[id_col].dataType.simpleString()
    scores = counted.mapInArrow(scored, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model of four fifths of them."""
    held_out = in_bucket(F.col("doc_id"), 5, 1)
    found = score_documents(read_documents(spark, data_dir), trains=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
