"""The source comparison against its reference SQL and a plain count of terms."""

import collections
import random
import re

import pytest

from graphloom.llm import source_divergence
from graphloom.llm.source_divergence import SOURCE_DIVERGENCE_SQL, compare_sources, term_counts
from tests.oracle import assert_same, duckdb_over

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert_same(compare_sources(docs), duckdb_over(f"{data_root}/{folder}"), SOURCE_DIVERGENCE_SQL)


def test_terms_of_all_lengths_are_counted(spark, monkeypatch):
    # Texts beyond 600 bytes are counted in parts.
    monkeypatch.setattr(source_divergence, "SORTED", 600)
    rng = random.Random(3)
    words = ["".join(rng.choice("aBcé日") for _ in range(n)) for n in (1, 2, 3, 7, 8, 9, 15, 16, 17, 30, 33, 200) for _ in range(3)]
    # Terms that differ only behind their eighth or sixteenth byte, and one longer than a part.
    words += ["abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "abcdefghijklmnopr", "z" * 900]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 80]))) for _ in range(60)] + ["", "1 2", "end", "less"]
    rows = [(t, rng.choice("xy"), rng.choice("ab")) for t in texts]
    n, docs = collections.Counter(), collections.Counter()
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        n.update((lang, source, t) for t in terms)
        docs.update((lang, source, t) for t in set(terms))
    got = term_counts(spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)).collect()
    assert {(r.lang, r.source, r.term): (r.n, r.docs) for r in got} == {k: (n[k], docs[k]) for k in n}
    assert len(got) == len(n)


def test_odd_tables(spark):
    schema = "doc_id int, text string, lang string, source string, term string, n string, rank string"
    assert compare_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(i, text, lang, source, "t", "n", "r") for i, (text, lang, source) in enumerate([
        ("same same", None, "a"), ("same", None, None), ("same", None, "a"), (None, None, "c"),
        ("rare", "en", "a"), (None, "en", "b"), ("alone alone", "de", None)])]
    got = {tuple(r) for r in compare_sources(spark.createDataFrame(rows, schema)).collect()}
    # One kept term has the share 1 + 10**9 in every source; the other languages keep none.
    assert got == {("", s, "pair", o, 0, r) for s, others in (("", "ac"), ("a", ["", "c"]), ("c", ["", "a"]))
                   for r, o in enumerate(others, 1)} | {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
