"""Text jobs against plain versions, on small documents made up for the tests."""

import hashlib
import os
import pickle
import random
import re
import zlib

import numpy as np
import pytest

from graphloom.llm.language_id import UNDETERMINED, identify_languages, learn_models
from graphloom.llm.license_scan import scan_licenses
from graphloom.llm.repeated_text import remove_repeats
from graphloom.llm.sequence_packing import best_fit_runs, pack_sequences
from graphloom.llm.shingle_join import similar_groups
from graphloom.llm.source_mix import mix_sources
from graphloom.llm.suffix_sort import sort_suffixes
from graphloom.llm.text_quality import classify_quality, gram_costs
from graphloom.llm.text_quality import learn_models as learn_quality_models

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, row string"


def _text(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and odd rows; ``size`` and ``row`` are names
    that the jobs use themselves."""
    rng = random.Random(5)
    base, passage = _text(rng, 400), _text(rng, 90)
    texts = [base, base, base.replace(" ", "  ", 1), base.rsplit(" ", 3)[0], passage, "x " + passage + " y",
             _text(rng, 30) + " " + passage, None, "", "   ", "one", "one two", "ab " * 900, _text(rng, 3000)]
    texts += [_text(rng, rng.randint(1, 60)) for _ in range(20)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), "s", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA).cache()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [job(none).count() for job in (mix_sources, scan_licenses, remove_repeats, similar_groups, pack_sequences)] == [0] * 5
    assert classify_quality(none, none).count() == 0


def test_suffixes_are_sorted_with_common_prefixes():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text, cap = np.append(rng.integers(1, 4, rng.integers(1, 50)), 0).astype(np.uint8), int(rng.choice([3, 8, 100]))
        data, (order, common) = bytes(text), sort_suffixes(text, cap)
        parts = [data[i:i + cap] for i in order]
        assert parts == sorted(data[i:i + cap] for i in range(len(data)))
        assert list(common) == [0] + [len(os.path.commonprefix(p)) for p in zip(parts, parts[1:])]


def test_repeated_passages(docs):
    length = 60
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for _, data in rows:
        for i in range(len(data) - length + 1):
            seen[data[i:i + length]] = seen.get(data[i:i + length], 0) + 1
    want = []
    for doc_id, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc_id, len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_short_passage_in_many_surroundings_is_kept(spark, monkeypatch):
    monkeypatch.setattr("graphloom.llm.repeated_text.TILE", 4)
    rng = random.Random(8)
    footer, again = _text(rng, 40).encode()[:48].decode(errors="ignore"), _text(rng, 40)
    texts = [f"{_text(rng, 20)} {footer} {_text(rng, 20)}" for _ in range(60)] + [again + " 1", "2 " + again]
    rows = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), 60).collect()
    size = len(again.encode())
    assert {r.doc_id: r.n_removed for r in rows if r.n_removed} == {60: size, 61: size}


def test_similar_groups(docs):
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_packing(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_sequences(docs, capacity=100).collect()
    want = []
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(r.doc_id, k // 100, k, len(ids[k:k + 100]), zlib.crc32(ids[k:k + 100].tobytes())) for k in range(0, len(ids), 100)]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100 and len(filled) <= sum(r.length for r in rows) / 100 + 2


def test_best_fit_fills_the_smallest_gap():
    assert best_fit_runs({6: 1, 7: 1, 3: 2}, 10) == [(7, 0, 0, 1, 0), (6, 0, 1, 1, 0), (3, 0, 0, 1, 7), (3, 1, 1, 1, 6)]


def test_mix(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))
    total = sum(r["size"] for r in rows)
    assert sum(t for _, t in {(r.source_size, r.target) for r in rows}) == pytest.approx(total)


def test_licences(spark):
    texts = ["Under the MIT License, or the mit-license", "Apache; License", "All rights reserved.", "mit", None, "CC BY-NC"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (2, 2, 6, "mit", "mit"), (1, 0, 0, "apache", "apache"), (0, None, None, "", "all-rights-reserved"),
        (0, None, None, "", ""), (0, None, None, "", ""), (1, 0, 0, "cc-by", "cc-by")]


def test_languages_of_held_out_texts(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    models = learn_models(docs.where("doc_id % 3 != 1").selectExpr("doc_id as key", "text", "lang"))
    found = identify_languages(docs.where("doc_id % 3 = 1"), models).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) > 0.98 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (None, "")], "doc_id int, text string")
    assert {r.lang_pred for r in identify_languages(odd, models).collect()} == {UNDETERMINED}


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    judged = classify_quality(docs, labels.where("quality = 1 and doc_id % 2 = 0")).join(
        labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = lambda q: np.mean([r.kept for r in judged if r.quality == q])
    assert kept(1) > 0.95 and kept(0) < 0.5


def test_quality_models_hold_only_what_occurs(spark):
    rng = random.Random(9)
    rows = [(_text(rng, 50), lang) for lang in ["en", "fr", "de", "es"] * 10]
    models = learn_quality_models(spark.createDataFrame(rows, "text string, lang string"))
    assert len(models) == 8 and len(pickle.dumps(models)) < 1_000_000
    for model in models.values():
        chances = np.exp(-gram_costs(model).astype(float)).reshape(-1, 32)
        assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)


def test_quality_keeps_languages_with_little_trusted_text(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, 80), lang) for i, lang in enumerate(["en"] * 40 + ["fr"] * 8 + ["es"] * 8)]
    rows += [(90, "", "fr"), (91, None, "es")]
    trusted = spark.createDataFrame([(i,) for i in [*range(30), 40]], "doc_id int")  # one in fr, none in es
    judged = classify_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string"), trusted).collect()
    few = {r.doc_id: (r.deviation, r.kept) for r in judged if r.doc_id >= 40}
    assert few == {i: (None, i < 90) for i in [*range(40, 56), 90, 91]}
    assert all(r.deviation is not None for r in judged if r.doc_id < 40)


def test_quality_judges_texts_without_characters(spark):
    rng = random.Random(7)
    rows = [(i, _text(rng, 60), "en") for i in range(40)] + [(40, "", "en"), (41, None, "en"), (42, " \n ", "en"), (43, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    judged = {r.doc_id: (r.perplexity, r.deviation, r.kept) for r in classify_quality(docs, docs).collect()}
    assert len(judged) == 44 and all(judged[i] == (None, None, False) for i in range(40, 44))


def test_quality_keeps_long_texts_of_usual_style(spark):
    rng = random.Random(4)

    def styled(words, share):
        return " ".join(_text(rng, 1) if rng.random() < share else "one" for _ in range(words))

    texts = [styled(rng.randint(40, 120), rng.uniform(0.2, 0.8)) for _ in range(200)]
    texts += [styled(20000, share) for share in (0.25, 0.35, 0.65, 0.75)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    judged = classify_quality(docs, docs.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert [r.kept for r in judged] == [True] * 4
