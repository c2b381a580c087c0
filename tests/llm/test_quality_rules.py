"""Quality rules against plain counts and on labelled documents."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest

from graphloom.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, again = collections.Counter(triples), set()
    for i, t in enumerate(triples):
        if times[t] > 1:
            again |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


def _check_counts(docs, judged):
    want = sorted(((r.doc_id is not None, r.doc_id or 0), plain_counts(r.text)) for r in docs.collect())
    got = sorted(((r.doc_id is not None, r.doc_id or 0), (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                                                          r.n_repeat_words, r.base_failed)) for r in judged)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    _check_counts(docs, apply_quality_rules(docs).collect())


def test_odd_texts(spark):
    schema = "doc_id int, text string, lang string, tokens string, script string, n_words string"
    assert apply_quality_rules(spark.createDataFrame([], schema)).count() == 0
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b a b a b a", "a b c\na b c\r\n a b c", "\n\nx\nx\n \n ", "é\x0bñ\x0c日本 語", "    x",
             "#*$%&|<>", "w" * 300_000, " ".join(rng.choice("abcdefgh") for _ in range(40_000)), "a b c " * 30]
    rows = [(i if i else None, t, rng.choice(["en", None, "EN-gb", "??"]), "t", "s", "n") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:5], schema)
    judged = apply_quality_rules(docs).collect()
    _check_counts(docs, judged)
    # With so few texts there is no band to leave.
    assert all(r.kept != r.base_failed and r.deviation is None for r in judged)


def test_measures_follow_the_vocabulary(spark):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = " ".join(f"word{i % 40} 𓀀é{i}" for i in range(70))
    ids = [i for w in text.split() for i in model.encode(w)]
    bits = []
    for start in [*range(0, len(ids) - 64, 64), len(ids) - 64]:
        times = collections.Counter(ids[start:start + 64]).values()
        bits.append(-sum(n / 64 * math.log2(n / 64) for n in times))
    row = apply_quality_rules(spark.createDataFrame([(1, text, "en")], "doc_id int, text string, lang string")).first()
    assert row.chars_per_token == pytest.approx(sum(map(len, text.split())) / len(ids))
    assert row.byte_share == pytest.approx(np.mean([model.is_byte(i) for i in ids])) and row.byte_share > 0
    assert row.entropy == pytest.approx(np.mean(bits))


def test_labelled_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    judged = apply_quality_rules(docs).join(labels, "doc_id").where("n_words >= 50").collect()
    kept = lambda q: np.mean([r.kept for r in judged if r.quality == q])
    assert kept(1) > 0.99 and kept(0) < 0.05
