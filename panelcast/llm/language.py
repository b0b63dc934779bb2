"""Language identification by a linear-chain conditional random field.

Every word of a text gets a label, so code-switched texts are told apart word by
word.  A word speaks for a language by its affixes, letter n-grams and, as a whole
word, its place in the learned lexicon; learned transitions say how readily
neighbouring words change language.  Forward-backward gives each word's
probabilities, and their mean over the text is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from panelcast.llm.common import LOWER, in_bucket, read_documents, utf8

#: Rows of the feature table; features are hashed into it.
TABLE = 1 << 16
#: Words are scored in parts of this many for each pass over a batch.
MOST_WORDS = 250_000
LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(features, offsets): hashed prefixes and suffixes of 1 to 3 bytes, n-grams of 2 to 4 and the word itself.

    Words without letters have no feature but an empty one.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    raw = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word_of = np.repeat(np.arange(len(words)), sizes)
    at = np.arange(len(raw))
    found, owner = [], []

    def add(kind: int, codes: np.ndarray, of: np.ndarray) -> None:
        mixed = (codes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(48)).astype(np.int32))
        owner.append(of)

    code = np.zeros(len(raw), np.uint64)
    whole = np.zeros(len(words), np.uint64)
    for n in range(1, 5):
        code = code[: len(raw) - n + 1] * np.uint64(257) + raw[n - 1 :] if len(raw) >= n else code[:0]
        inside = at[: len(code)] + n <= ends[word_of[: len(code)]]
        if n > 1:
            add(n << 40, code[inside], word_of[: len(code)][inside])
        if n < 4:
            long = np.flatnonzero(sizes >= n)
            add((10 + n) << 40, code[starts[long]], long)
            add((20 + n) << 40, code[ends[long] - n], long)
    weights = np.cumprod(np.full(64, 1_000_003, np.uint64))
    np.add.at(whole, word_of, raw * weights[(at - starts[word_of]) % 64])
    add(30 << 40, whole, np.arange(len(words)))
    features, owner = np.concatenate(found), np.concatenate(owner)
    letters = np.zeros(len(words), bool)
    letters[word_of[LETTER[raw.astype(np.uint8)]]] = True
    features, owner = features[letters[owner]], owner[letters[owner]]
    order = np.argsort(owner, kind="stable")
    return features[order], np.searchsorted(owner[order], np.arange(len(words) + 1))


def word_scores(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Log potentials of each word for each language; zeros for words without letters."""
    features, offsets = word_features(words)
    rows = np.vstack([weights[features], np.zeros((1, weights.shape[1]), weights.dtype)])
    scores = np.add.reduceat(rows, np.minimum(offsets[:-1], len(features)), axis=0)
    return np.where((offsets[1:] > offsets[:-1])[:, None], scores, 0)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word marginals, expected transitions) of many texts at once.

    ``scores``: the texts' words one after another.  Texts are stepped through side
    by side, longest first, so that each step is one operation on those still going.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    going = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    move = np.exp(transitions)
    ahead = np.empty_like(emit)
    back = np.ones_like(emit)
    now = None
    for t, n in enumerate(going):
        at = first[:n] + t
        now = emit[at] if now is None else (now[:n] @ move) * emit[at]
        now /= now.sum(axis=1, keepdims=True)
        ahead[at] = now
    pairs = np.zeros_like(move)
    for t in range(len(going) - 2, -1, -1):
        n = going[t + 1]
        at = first[:n] + t
        right = emit[at + 1] * back[at + 1]
        value = right @ move.T
        pairs += (ahead[at] / (ahead[at] * value).sum(axis=1, keepdims=True)).T @ right
        back[at] = value / value.sum(axis=1, keepdims=True)
    marginals = ahead * back
    return marginals / marginals.sum(axis=1, keepdims=True), pairs * move


def train(texts: list[tuple[str, str]], rounds: int = 3, piece: int = 30, seed: int = 5) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, weights, transitions) from (text, language) pairs.

    Texts are cut into pieces of up to ``piece`` words and shuffled into sequences
    of six, so that the transitions are learned from texts that change language.
    Gradients are those of the conditional likelihood, with AdaGrad steps.
    """
    langs = sorted({lang for _, lang in texts})
    label = {lang: i for i, lang in enumerate(langs)}
    random = np.random.default_rng(seed)
    pieces = []
    for text, lang in texts:
        words = utf8(text).translate(LOWER).split()
        pieces += [(words[i : i + piece], label[lang]) for i in range(0, len(words), piece)]
    weights = np.zeros((TABLE, len(langs)), np.float32)
    moves = np.zeros((len(langs), len(langs)))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        random.shuffle(pieces)
        for start in range(0, len(pieces), 600):
            part = pieces[start : start + 600]
            texts_ = [part[i : i + 6] for i in range(0, len(part), 6)]
            codes, vocabulary = pd.factorize(np.array([w for words, _ in part for w in words], object))
            truth = np.repeat([y for _, y in part], [len(words) for words, _ in part])
            lengths = np.array([sum(len(words) for words, _ in t) for t in texts_])
            features, offsets = word_features(list(vocabulary))
            scores = word_scores(list(vocabulary), weights)[codes].astype(float)
            marginals, pairs = forward_backward(scores, lengths, moves)
            error = -marginals
            error[np.arange(len(truth)), truth] += 1
            by_word = np.zeros((len(vocabulary), len(langs)))
            np.add.at(by_word, codes, error)
            gradient = np.zeros_like(weights)
            np.add.at(gradient, features, np.repeat(by_word, np.diff(offsets), axis=0))
            gradient -= 0.01 * weights
            seen += gradient**2
            weights += 0.1 * gradient / np.sqrt(seen)
            real = np.zeros_like(moves)
            inner = np.ones(len(truth), bool)
            inner[np.cumsum(lengths) - 1] = False
            np.add.at(real, (truth[:-1][inner[:-1]], truth[1:][inner[:-1]]), 1)
            step = real - pairs
            seen_moves += step**2
            moves += 0.1 * step / np.sqrt(seen_moves)
    return langs, weights, moves


def training_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> list[tuple[str, str]]:
    """Up to ``per_language`` labelled texts of each language of at most 20,000 characters,
    the same ones for every run: those with the lowest hashes of their ids."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & (F.char_length(text_col) <= 20_000))
    rows = rows.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col).alias("h"), F.col(text_col).alias("text"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    # Hashes are even, so a limit on them leaves few rows to order.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * per_language / n + 20 / n))]) if counts else None
    if share is None:
        return []
    rows = rows.where((F.col("h") / float(2**64) + 0.5) <= share[F.col("lang")])
    found: dict[str, list] = {}
    for r in rows.collect():
        found.setdefault(r.lang, []).append((r.h, r.text))
    return [(text, lang) for lang, texts in sorted(found.items()) for _, text in sorted(texts)[:per_language]]


def identify(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray, np.ndarray],
    text_col: str,
    keep: list[str],
    names: tuple[str, str, str] = ("lang_pred", "score", "n_langs"),
) -> DataFrame:
    """The columns ``keep`` of each document, then prediction, score and number of languages under ``names``."""
    langs, weights, moves = model

    def label(texts: list[str | None]) -> Iterator[tuple[str, float, int]]:
        words = [utf8(t).translate(LOWER).split() for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes, vocabulary = pd.factorize(np.array([w for x in words for w in x], object))
        sums, spoken = np.zeros((len(words), len(langs))), np.zeros(len(words))
        if len(vocabulary) and langs:
            scores = word_scores(list(vocabulary), weights)
            has_letters = np.fromiter((any(LETTER[b] for b in w) for w in vocabulary), bool, len(vocabulary))[codes]
            marginals, _ = forward_backward(scores[codes], lengths, moves)
            text_of = np.repeat(np.arange(len(words)), lengths)
            for i in range(len(langs)):
                sums[:, i] = np.bincount(text_of, marginals[:, i] * has_letters, len(words))
            spoken = np.bincount(text_of, has_letters, len(words))
        for text, row, n in zip(texts, sums, spoken, strict=True):
            if not n or not any(map(str.isalpha, text)):
                yield "und", 0.0, 0
            else:
                best = int(row.argmax())
                yield langs[best], float(min(1.0, row[best] / n)), int((row > 0.1 * n).sum())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy()) // (6 * MOST_WORDS)
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b > a:
                    pred, score, n = zip(*label(texts[a:b].to_pylist()), strict=True)
                    found = [pa.array(pred, pa.string()), pa.array(score, pa.float64()), pa.array(n, pa.int32())]
                    yield pa.record_batch([*batch[a:b].columns[:-1], *found], names=[*keep, *names])

    found = [StructField(n, t) for n, t in zip(names, (StringType(), DoubleType(), IntegerType()), strict=True)]
    schema = StructType([*docs.select(*keep).schema, *found])
    return docs.select(*keep, F.col(text_col).alias("text_")).mapInArrow(scan, schema)


def identify_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    learn_from: Column | None = None,
    per_language: int = 100,
) -> DataFrame:
    """(id, lang_pred, score, n_langs) of every document.

    The model is fitted on up to ``per_language`` labelled documents of each
    language among those that ``learn_from`` selects.  ``score`` is the mean
    probability of the predicted language over the words with letters, and
    ``n_langs`` counts languages with over a tenth of the text.  Null texts, texts
    without letters and all texts where nothing is labelled give ``und`` and 0.
    Ties go to the first language by name.  Other columns are ignored.
    """
    labelled = docs if learn_from is None else docs.where(learn_from)
    model = train(training_sample(labelled, id_col, text_col, lang_col, per_language))
    return identify(docs, model, text_col, [id_col])


def with_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_score: float = 0.5,
    per_language: int = 100,
) -> DataFrame:
    """The documents that are mostly in one known language, with their own columns."""
    model = train(training_sample(docs, id_col, text_col, lang_col, per_language))
    names = ("known_lang_", "known_score_", "known_n_")
    found = identify(docs, model, text_col, docs.columns, names)
    return found.where((F.col(names[0]) != "und") & (F.col(names[1]) >= min_score)).drop(*names)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_bucket(F.col("doc_id"), 3, 1)
    found = identify_languages(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_langs")
