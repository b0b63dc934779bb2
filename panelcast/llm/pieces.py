"""SentencePiece encoding and decoding with a suffix array.

The distinct words of many texts are put one after another and all their suffixes
sorted.  Every piece of the vocabulary is then looked up by binary search, which
gives the range of suffixes that begin with it: all its occurrences at once.  The
occurrences are edges from one position of a word to another.  Sorted by position,
they are relaxed in one sweep over all words.

An edge is taken where its piece may follow the last piece of the best path to its
start.  Whether two pieces may stand side by side follows from the order of merges
alone, and exactly one edge into each position passes, so the path is the
segmentation that merging pairs by score gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from panelcast.llm.common import read_documents

MODEL_FILE = "piece_bpe_32k.model"
#: The mark that stands for a space within pieces.
SPACE = "▁"
#: Spaces belong to the word that follows them.
WORDS = re.compile(" *[^ ]+| +")
#: Words that are segmented together.
MOST_WORDS = 250_000
#: Remembered answers on whether two pieces may be neighbours.
MEMORY = 1 << 21


class Pieces:
    """A vocabulary of merged pieces with byte fallback.

    Within this class pieces are numbered anew: letters first, then merged pieces
    from the best score down, so that a lower number means an earlier merge.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        """``vocabulary``: (piece, score) by id."""
        self.vocabulary = vocabulary
        byte = {p: i for i, (p, _) in enumerate(vocabulary) if re.fullmatch("<0x[0-9A-F]{2}>", p)}
        self.byte_ids = np.array([byte[f"<0x{b:02X}>"] for b in range(256)], np.int32)
        special = {*byte, "<unk>", "<s>", "</s>"}
        own = [(len(p) > 1, -score, i, p.replace(SPACE, " ")) for i, (p, score) in enumerate(vocabulary) if p and p not in special]
        own.sort()
        self.ids = np.array([i for _, _, i, _ in own], np.int32)
        self.texts = [p for *_, p in own]
        if any(" " in p.lstrip(" ") for p in self.texts):
            raise ValueError("pieces that go beyond a word aren't supported")
        self.longest = max(map(len, self.texts))
        self.letters = {c: i + 1 for i, c in enumerate(sorted({c for p in self.texts for c in p}))}

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(pairs that merge, what they give, left part, right part); letters are their own parts."""
        number = {p: i for i, p in enumerate(self.texts)}
        left, right = np.arange(len(self.texts)), np.arange(len(self.texts))
        pairs = {}
        for i, p in enumerate(self.texts):
            for k in range(1, len(p)):
                if (a := number.get(p[:k])) is not None and (b := number.get(p[k:])) is not None:
                    pairs[a * len(self.texts) + b] = i
        for i, p in enumerate(self.texts):
            if len(p) > 1:
                parts = [number.get(c, -1) for c in p]
                while len(parts) > 2:
                    found = [(pairs.get(a * len(self.texts) + b, i), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a >= 0 and b >= 0]
                    best, k = min(found, default=(i, 0))
                    if best >= i:
                        break
                    parts[k : k + 2] = [best]
                if len(parts) == 2 and min(parts) >= 0:
                    left[i], right[i] = parts
                else:
                    left[i] = right[i] = -1  # no order of merges leads here
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order], left, right

    @cached_property
    def memory(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(MEMORY, -1, np.int64), np.zeros(MEMORY, bool)

    def neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge across their border comes before those that make the two pieces."""
        pair = a.astype(np.int64) * len(self.texts) + b
        keys, answers = self.memory
        slot = ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
        known = keys[slot] == pair
        out = answers[slot]
        if not known.all():
            new, at = np.unique(pair[~known], return_inverse=True)
            found = self._neighbours(new // len(self.texts), new % len(self.texts))
            out[~known] = found[at]
            slot = ((new.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)
            # Several pairs may share a slot: the answer is written for the one that got it.
            keys[slot] = new
            mine = keys[slot] == new
            answers[slot[mine]] = found[mine]
        return out

    def _neighbours(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys, merged, left, right = self.merges
        a, b = a.copy(), b.copy()
        good = (left[a] >= 0) & (left[b] >= 0)
        limit = np.full(len(a), len(self.texts))  # merges from here on come too late to matter
        open_ = np.flatnonzero(good)
        while len(open_):
            x, y = a[open_], b[open_]
            pair = x * len(self.texts) + y
            at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            early = (keys[at] == pair) & (merged[at] < limit[open_])
            good[open_[early]] = False
            # Undo the later of both merges and look at the border as it was before.
            first = x > y
            done = np.where(first, right[x] == x, left[y] == y)
            limit[open_] = np.where(first, x, y + 1)
            a[open_] = np.where(first, right[x], x)
            b[open_] = np.where(first, y, left[y])
            open_ = open_[~early & ~done]
        return good

    def occurrences(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every piece in the text, from a suffix array.

        Suffixes are compared up to the length of the longest piece, as big-endian bytes.
        """
        padded = np.concatenate([letters, np.zeros(self.longest, letters.dtype)]).astype(">u2")
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(letters)]
        suffixes = np.ascontiguousarray(windows).view(f"S{2 * self.longest}").reshape(-1)
        order = np.argsort(suffixes).astype(np.int32)
        suffixes = suffixes[order]
        low, high = self.search_keys
        first, last = np.searchsorted(suffixes, low, "left"), np.searchsorted(suffixes, high, "right")
        found = last - first
        del suffixes, windows, padded  # the largest arrays, not needed for the edges
        piece = np.repeat(np.arange(len(found), dtype=np.int32), found)
        at = np.arange(len(piece)) + np.repeat(first - np.cumsum(found) + found, found)
        return order[at], piece

    @cached_property
    def search_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest suffix that begin with each piece."""
        codes = np.zeros((2, len(self.texts), self.longest), ">u2")
        codes[1] = 0xFFFF
        for i, p in enumerate(self.texts):
            codes[:, i, : len(p)] = [self.letters[c] for c in p]
        low, high = np.ascontiguousarray(codes).view(f"S{2 * self.longest}").reshape(2, -1)
        return low, high

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, offsets)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        different, at = np.unique(points, return_inverse=True)
        codes = np.fromiter((self.letters.get(chr(c), 0) for c in different), np.uint16, len(different))[at]
        # A zero after each word keeps pieces from going beyond it.
        starts = np.cumsum(sizes + 1) - sizes - 1
        place = np.arange(len(points)) + np.repeat(np.arange(len(words)), sizes)
        text = np.zeros(len(points) + len(words), np.uint16)
        text[place] = codes
        position, piece = self.occurrences(text)
        unknown = place[codes == 0].astype(np.int32)
        position, piece = np.concatenate([position, unknown]), np.concatenate([piece, np.full(len(unknown), -1, np.int32)])
        length = np.where(piece >= 0, self.lengths[piece], np.int32(1))
        depth = np.zeros(len(text), np.int32)
        depth[place] = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.argsort(depth[position], kind="stable")
        position, piece, length = position[order], piece[order], length[order]
        last = np.full(len(text), -2)  # the piece that ends before each position; -2: none, -1: a letter without a piece
        cuts = np.searchsorted(depth[position], np.arange(int(sizes.max(initial=0)) + 1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            at, new = position[a:b], piece[a:b]
            before = last[at]
            fits = np.ones(b - a, bool)
            ask = (before >= 0) & (new >= 0)
            if ask.any():
                fits[ask] = self.neighbours(before[ask], new[ask])
            fits &= (before != -2) | (a == 0)
            last[at[fits] + length[a:b][fits]] = new[fits]
        return self._read_back(last, starts, sizes, text, place, points)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self.texts), np.int32, len(self.texts))

    def _read_back(self, last, starts, sizes, text, place, points) -> tuple[np.ndarray, np.ndarray]:
        """Follows the pieces from each word's end to its start."""
        now, of = starts + sizes, np.arange(len(starts))
        pieces, owners, ends = [], [], []
        while len(now):
            piece = last[now]
            pieces.append(piece)
            owners.append(of)
            ends.append(now)
            now = now - np.where(piece >= 0, self.lengths[piece], 1)
            going = now > starts[of]
            now, of = now[going], of[going]
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        pieces, owners, ends = map(np.concatenate, (pieces, owners, ends))
        order = np.argsort(ends)
        pieces, owners, ends = pieces[order], owners[order], ends[order]
        ids = self.ids[pieces]
        missing = np.flatnonzero(pieces < 0)
        if len(missing):
            letter = np.zeros(len(text), np.uint32)
            letter[place] = points
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in letter[ends[missing] - 1]]
            times = np.ones(len(ids), np.int64)
            times[missing] = list(map(len, raw))
            first = np.cumsum(times) - times
            ids, owners = np.repeat(ids, times), np.repeat(owners, times)
            spread = np.concatenate([np.arange(f, f + n) for f, n in zip(first[missing], times[missing], strict=True)])
            ids[spread] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.searchsorted(owners, np.arange(len(starts) + 1))

    def encode(self, texts: list[str | None]) -> pa.Array:
        """A list of ids for each text; null for null."""
        words = [WORDS.findall(f" {t}") if t else [] for t in texts]
        ends = np.cumsum([0, *map(len, words)])
        codes, distinct = pd.factorize(np.array([w for x in words for w in x], object))
        del words  # distinct ones are enough from here on
        ids, offsets = self.segment(list(distinct))
        sizes = np.diff(offsets)[codes]
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - offsets[codes], sizes)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[ends]
        mask = pa.array([t is None for t in texts])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[at], pa.int32()), mask=mask)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "surrogatepass")
        return text[1:] if text.startswith(" ") else text

    @cached_property
    def raw(self) -> list[bytes]:
        """What each id stands for; control pieces stand for nothing."""
        raw = [p.replace(SPACE, " ").encode() for p, _ in self.vocabulary]
        for b, i in enumerate(self.byte_ids):
            raw[i] = bytes([b])
        for i, (p, _) in enumerate(self.vocabulary):
            if p in ("<unk>", "<s>", "</s>"):
                raw[i] = b""
        return raw


def read_pieces(path: str) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return Pieces([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())])


def encode_texts(docs: DataFrame, pieces: Pieces, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds the ids of each text.

    A space is put before the text, as the vocabulary expects.  Letters without a
    piece become their bytes.  Empty texts have no ids, null texts null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text_col))
            share = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy()) // (6 * MOST_WORDS)
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b > a:
                    yield pa.record_batch([*batch[a:b].columns, pieces.encode(texts[a:b].to_pylist())], names=[*names, ids_col])

    docs = docs.drop(ids_col)
    names = docs.columns
    return docs.mapInArrow(scan, StructType([*docs.schema, StructField(ids_col, ArrayType(IntegerType()))]))


def decode_ids(rows: DataFrame, pieces: Pieces, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text of each list of ids; null for null."""

    @F.pandas_udf("string")
    def decoded(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: None if ids is None else pieces.decode(ids.tolist()))

    return rows.withColumn(text_col, decoded(ids_col))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document, and whether decoding them gives the text again.

    ``tokenizer_dir`` holds the model file; the default is the folder that
    ``TOKENIZER_DIR`` names.
    """
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), pieces)
    both = decode_ids(encoded, pieces)
    return both.select("doc_id", F.size("ids").alias("n_ids"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"), "ids")
