"""Quality rules: how far a document's characters and words stray from its language.

Each document gives two histograms: one over character classes and one over
the languages' common words: the first few by themselves, the others summed by
rank, which keeps short texts comparable.  Both are compared with the histograms of
every language, counted over all documents, by Jensen-Shannon distance.  The
nearest language counts, so a missing or wrong language label costs nothing.
Short texts give noisy histograms; below a minimum length a comparison is
left out and can't reject a document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import LOWER, count_words, read_documents, utf8

CLASSES = ("lower", "upper", "digit", "space", "sentence mark", "other mark", "beyond ASCII")


def _byte_class(b: int) -> int:
    c = chr(b)
    if b >= 128:
        return 6 if b >= 192 else 7  # 7: later bytes of a character, not counted
    if c.isalpha():
        return 0 if c.islower() else 1
    return 2 if c.isdigit() else 3 if b in b" \t\n\v\f\r" else 4 if c in ".,;:!?'\"()-" else 5


CLASS_OF = np.array([_byte_class(b) for b in range(256)], np.uint8)
SYMBOLS = b"#*$%&|<>"
BASE_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def class_histogram(raw: bytes) -> np.ndarray:
    return np.bincount(CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=8)[:7]


def base_counts(raw: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    chars = sum(len(w) for w in words) if raw.isascii() else len(b"".join(words).decode("utf-8", "surrogatepass"))
    seen: set[bytes] = set()
    again = 0
    for line in raw.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = np.zeros(len(words), bool)
        starts = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        for shift in range(3):
            covered[shift : shift + len(windows)] |= starts
        repeated = int(covered.sum())
    return len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), again, repeated


def shannon_distance(counts: np.ndarray, references: np.ndarray) -> float:
    """Smallest Jensen-Shannon distance (0 to 1) from a histogram to any reference row.

    ``counts`` is one histogram for all references or has a row for each.
    """
    p = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    mid = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / mid), 0).sum(axis=1)
        right = np.where(references > 0, references * np.log2(references / mid), 0).sum(axis=1)
    return float(np.sqrt(np.clip((left + right) / 2, 0, 1)).min())


def most_common(counts: DataFrame, most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` words of every group, equal counts by word.  Words are ranked in ``parts`` by
    their hash first, so that the task that ranks a group gets ``parts * most`` of them at most."""
    part = F.pmod(F.xxhash64("word"), F.lit(parts))
    for keys in (["grp", part], ["grp"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "word"))
        counts = counts.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    return counts


def language_references(docs: DataFrame, text_col: str, lang_col: str, common_words: int) -> DataFrame:
    """(grp, kind, item, n): class counts and the most common words of every language,
    over all labelled documents.  Equal counts are ordered by word."""
    labelled = docs.where(F.col(lang_col).isNotNull())

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                sums[lang] = sums.get(lang, 0) + class_histogram(utf8(text))
            rows = [(lang, c, int(n)) for lang, h in sums.items() for c, n in zip(CLASSES, h, strict=True)]
            yield pa.record_batch(
                [pa.array(list(x), t) for x, t in zip(zip(*rows, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)]
                if rows
                else [pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64())],
                names=["grp", "item", "n"],
            )

    by_class = (
        labelled.select(text_col, F.col(lang_col).cast("string").alias("grp"))
        .mapInArrow(classes, "grp string, item string, n long")
        .groupBy("grp", "item")
        .agg(F.sum("n").alias("n"))
        .select("grp", F.lit("class").alias("kind"), F.col("item").cast("binary").alias("item"), "n")
    )
    counts = count_words(labelled, text_col, lang_col, LOWER)
    top = most_common(counts, common_words)
    total = counts.groupBy("grp").agg(F.sum("n").alias("n"))
    return by_class.unionByName(top.select("grp", F.lit("word").alias("kind"), F.col("word").alias("item"), "n")).unionByName(
        total.select("grp", F.lit("total").alias("kind"), F.lit(b"").alias("item"), "n")
    )


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: int = 50,
    ranks: tuple[int, ...] = (200, 1000),
    min_words: int = 50,
    min_chars: int = 200,
    max_class_distance: float = 0.27,
    max_word_distance: float = 0.45,
) -> DataFrame:
    """One row per document with its base counts, both distances and the verdict.

    ``base_failed``: fewer than 50 words, or over half of the words lie in
    repeated three-word windows.  ``kept``: the base didn't fail and neither
    distance is above its limit.  Null texts count as empty ones and fail the
    base.  A distance is null where the text is below ``min_words`` words or
    ``min_chars`` characters, or where no document has a language.  Repeated
    rows each get a row.  Other input columns are ignored.

    The ``common_words`` most common words of a language are compared one by one,
    those after them as one sum up to each of the ``ranks``.  Together they are over half of
    ordinary text, so a text with none of them is far above the limit.  What the
    driver gathers doesn't grow with the documents.
    """
    langs: dict[str, dict[str, dict[bytes, int]]] = {}
    for grp, kind, item, n in language_references(docs, text_col, lang_col, max((common_words, *ranks))).collect():
        langs.setdefault(grp, {}).setdefault(kind, {})[bytes(item)] = n
    langs = {k: v for k, v in sorted(langs.items()) if v.get("word")}
    ranked = [sorted(v["word"], key=lambda w, n=v["word"]: (-n[w], w)) for v in langs.values()]
    single = sorted({w for words in ranked for w in words[:common_words]})
    place = {w: i for i, w in enumerate(dict.fromkeys([*single, *(w for words in ranked for w in words)]))}
    # The bin of each word in each language; the last word stands for all that aren't common anywhere, the last bin for the rest.
    bins = len(single) + len(ranks) + 1
    bin_of = np.full((len(langs), len(place) + 1), bins - 1)
    by_class = np.array([[v["class"][c.encode()] for c in CLASSES] for v in langs.values()], float).reshape(-1, len(CLASSES))
    by_word = np.zeros((len(langs), bins))
    for own, row, words, v in zip(bin_of, by_word, ranked, langs.values(), strict=True):
        for i, (start, end) in enumerate(zip((common_words, *ranks), ranks, strict=False)):
            own[[place[w] for w in words[start:end]]] = len(single) + i
        own[: len(single)] = range(len(single))
        for w, n in v["word"].items():
            row[own[place[w]]] += n
        row[-1] += v["total"][b""] - row.sum()
    by_class /= np.maximum(by_class.sum(axis=1, keepdims=True), 1)
    by_word /= np.maximum(by_word.sum(axis=1, keepdims=True), 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch[1].to_pylist():
                raw = utf8(text)
                tokens = raw.split()
                base = base_counts(raw, tokens)
                of_class = of_word = None
                if len(by_class) and base[1] >= min_chars:
                    of_class = shannon_distance(class_histogram(raw), by_class)
                if len(by_word) and base[0] >= min_words:
                    at = [place.get(w, -1) for w in raw.translate(LOWER).split()]
                    of_word = shannon_distance(np.array([np.bincount(own[at], minlength=bins) for own in bin_of]), by_word)
                rows.append((*base, of_class, of_word))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.record_batch(
                [batch[0], *(pa.array(c, pa.int64() if i < 5 else pa.float64()) for i, c in enumerate(columns))],
                names=[str(i) for i in range(8)],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    judged = docs.select(id_col, text_col).mapInArrow(judge, f"`{id_col}` {id_type}, {BASE_SCHEMA}, class_distance double, word_distance double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance
    )
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & near)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_rules(read_documents(spark, data_dir))
