"""Every corpus operator over nulls, empty and long texts, repeats, clashing columns and empty tables."""

import os

import pytest

from panelcast.llm import interpolation, language, lines, mixing, order_minhash, pieces, privacy, quality, secrets, simhash

SCHEMA = "doc_id long, text string, lang string, source string, id int, fp string, h string, size int, score string, ids string, n int"
LONG = "the quick brown fox jumps over " * 4000


def row(i, text, lang="en", source="a"):
    return (i, text, lang, source, 1, None, "h", None, "s", None, 2)


ODD = [
    row(1, None), row(2, ""), row(3, " \n\t "), row(4, "one"), row(5, LONG), row(6, LONG), row(7, "x" * 30_000),
    row(8, "deux mots ici", "fr", None), row(9, "deux mots ici", None, "b"), row(10, "1234 !!", "fr", None),
    row(11, "\x00 ▁ 日本語 \U0001f600", None, None),
]

OPERATORS = {
    "quality": quality.quality_rules,
    "minhash": order_minhash.edited_fingerprints,
    "near duplicates": simhash.near_duplicates,
    "languages": language.identify_languages,
    "lines": lines.without_repeated_lines,
    "scores": interpolation.score_documents,
    "secrets": secrets.scan_secrets,
    "copies": mixing.sample_copies,
    "privacy": privacy.find_private,
    "sanitised": privacy.sanitise,
    "encoded": lambda docs: pieces.encode_texts(docs, vocabulary()),
}


def vocabulary():
    return pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, name):
    found = OPERATORS[name](spark.createDataFrame(ODD, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in ODD]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_filters_keep_columns(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    for keep in (language.with_language, lines.without_repeated_lines, simhash.first_of_each_group, mixing.mix_documents):
        found = keep(docs)
        assert found.columns == docs.columns
        assert {r.doc_id for r in found.collect()} <= {r[0] for r in ODD}
