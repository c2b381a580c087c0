"""Quality rules for texts: plain counts, and how well a public vocabulary fits them.

A tokeniser's vocabulary reflects ordinary text.  Text of one language takes about as many
characters per token everywhere, falls back to single bytes about as rarely, and varies its
tokens about as much.  Symbols between words, random letters, shouting and repetition all
shift one of these measures.  Each language gets a band around the median of each measure,
drawn from all of its documents.  Medians move little as long as junk is in the minority.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.text_quality import usual_spread
from graphloom.llm.words import portions, split_words, sum_by_text, text_bytes
from graphloom.operators.iteration import cut, settled

#: Bytes of text measured at a time.
MEASURED = 6_000_000
#: Entropy is measured over so many tokens, since it grows with their number.
WINDOW = 64
#: A measure may differ so many times as much as it usually does in texts of that length.
BAND = 6
#: What every measure may usually differ by, even where all texts agree.
MEASURES = {"chars_per_token": 0.01, "byte_share": 0.01, "entropy": 0.01}
#: Languages with fewer documents are judged by their script.
MIN_DOCS = 100
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Arabic", "Hebrew", "Devanagari", "Thai", "Hangul", "Hiragana", "Katakana", "Han"]

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Bytes that begin a character other than white space.
_IN_WORD = ~_SPACE & (_BYTES & 0xC0 != 0x80)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    """The SentencePiece model, and by id whether a token is a single byte."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.vocab_size())])


def repeated_words(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in three words in a row that its text has twice or more.

    ``word`` numbers the words and ``text`` their texts, in the order of reading.
    """
    out = np.zeros(len(word), bool)
    first = np.flatnonzero(text[2:] == text[:-2])
    if not len(first):
        return out
    columns = [text[first], word[first], word[first + 1], word[first + 2]]
    code = np.zeros(len(first), np.uint64)
    for c in columns:
        code = (code ^ c.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    order = np.argsort(code)
    same = code[order][1:] == code[order][:-1]
    # Equal codes only pick what is then compared in full.
    some = order[np.append(same, False) | np.append(False, same)]
    if len(some):
        _, kind, times = np.unique(np.stack([c[some] for c in columns]), axis=1, return_inverse=True, return_counts=True)
        for k in range(3):
            out[first[some[times[kind.ravel()] > 1]] + k] = True
    return out


def window_entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean entropy in bits of each text's windows of ``WINDOW`` tokens; the last one
    overlaps the one before.  Not a number for shorter texts."""
    size = np.diff(bounds)
    windows = np.where(size >= WINDOW, -(-size // WINDOW), 0)
    text = np.repeat(np.arange(len(size)), windows)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = bounds[text] + np.minimum(turn * WINDOW, size[text] - WINDOW)
    tokens = np.sort(ids[start[:, None] + np.arange(WINDOW)], axis=1)
    new = np.ones(tokens.shape, bool)
    new[:, 1:] = tokens[:, 1:] != tokens[:, :-1]
    run = np.flatnonzero(new)
    times = np.diff(np.append(run, tokens.size))
    bits = np.log2(WINDOW) - np.bincount(run // WINDOW, times * np.log2(times), len(text)) / WINDOW
    return np.bincount(text, bits, len(size)) / np.where(windows, windows, np.nan)


def _repeated_lines(texts: pa.StringArray) -> np.ndarray:
    """How many lines with a word each text has that are equal to an earlier one."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    bounds = split.offsets.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    with_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)), 0).to_numpy(zero_copy_only=False)
    line = lines.indices.to_numpy().astype(np.int64)
    code = (text * len(with_word) + line)[with_word[line]]
    distinct = np.unique(code) // max(len(with_word), 1)
    return np.bincount(text[with_word[line]], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _scripts(words: pa.StringArray, index: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The script that most words of each text are in."""
    script = np.full(len(words), len(SCRIPTS))
    for k, name in reversed(list(enumerate(SCRIPTS))):
        script[pc.match_substring_regex(words, rf"\p{{{name}}}").to_numpy(zero_copy_only=False)] = k
    votes = np.bincount(text * (len(SCRIPTS) + 1) + script[index], minlength=texts * (len(SCRIPTS) + 1))
    return votes.reshape(texts, -1)[:, :-1].argmax(axis=1)


def measure_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(id, lang)`` with the counts and measures of each whole text of ``(id, text, lang)``.

    Each distinct word of a portion of texts is tokenised once."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "tokens"]

    def measure(batches):
        model, is_byte = _vocabulary(vocabulary_path)
        for batch in batches:
            for some in portions(batch, limit=MEASURED):
                texts = pc.fill_null(some.column("text"), "")
                data, bytes_at = text_bytes(texts)
                per_text = lambda table: np.diff(np.append(0, np.cumsum(table[data]))[bytes_at])
                words, index, bounds = split_words(texts)
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                # White space at a text's edge gives an empty word.
                full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)[index]
                index, text = index[full], text[full]
                n_words = np.bincount(text, minlength=len(texts))
                bounds = np.append(0, np.cumsum(n_words))

                encoded = model.encode(words.to_pylist(), num_threads=1)
                sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
                ids = np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())
                ends = np.cumsum(sizes[index])
                take = np.repeat(np.cumsum(sizes)[index] - ends, sizes[index]) + np.arange(ends[-1] if len(ends) else 0)
                tokens_at = np.append(0, ends)[bounds]
                tokens, chars = np.diff(tokens_at), per_text(_IN_WORD)
                byte_tokens = np.bincount(np.repeat(np.arange(len(sizes)), sizes), is_byte[ids], len(sizes))
                per_token = lambda total: pa.array(total / np.maximum(tokens, 1), mask=tokens == 0)
                columns = [n_words, chars, per_text(_SYMBOL), _repeated_lines(texts),
                           np.bincount(text, repeated_words(index.astype(np.int64), text), len(texts)), tokens]
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), some.column("lang"),
                     pa.array(SCRIPTS).take(pa.array(_scripts(words, index, text, len(texts)))),
                     *[pa.array(c.astype(np.int64)) for c in columns], per_token(chars),
                     per_token(sum_by_text(byte_tokens, index, bounds)),
                     pa.array(window_entropy(ids[take], tokens_at), from_pandas=True)],
                    ["id", "lang", "script", *counts, *MEASURES])

    return docs.select("id", "lang", "text").mapInArrow(
        measure, f"id {docs.schema['id'].dataType.simpleString()}, lang string, script string, "
        + ", ".join(f"{c} bigint" for c in counts) + "".join(f", {m} double" for m in MEASURES))


def usual_bands(measured: DataFrame) -> DataFrame:
    """One row for each language and script with ``MIN_DOCS`` documents: ``group``, and for
    each measure its ``middle``, ``fixed`` and ``falling`` parts (see :func:`usual_spread`)."""
    groups = F.array_compact(F.array("lang_group", "script"))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("nats")) for m in MEASURES])
    rows = (measured.where("tokens > 0").select(F.explode(groups).alias("group"), "tokens", values.alias("values"))
            .select("group", F.col("tokens").alias("size"), F.inline("values")).where("nats is not null")
            .withColumn("model", F.struct("group", "measure")))
    common = rows.groupBy("model").agg(F.count("*").alias("docs")).where(F.col("docs") >= MIN_DOCS).select("model")
    spread = usual_spread(rows.select("model", "size", "nats")).join(common, "model")
    return spread.groupBy("model.group").agg(*[
        F.max(F.when(F.col("model.measure") == m, F.struct("middle", "fixed", "falling"))).alias(f"band_{m}") for m in MEASURES])


def apply_quality_rules(docs: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id",
                        text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every whole text by counts of its words and lines and by a vocabulary's fit.

    ``vocabulary_path`` is a SentencePiece model with byte fallback, by default
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR
    names.

    Returns one row per row of ``docs``: ``id_col``; ``n_words``; ``word_chars`` (their
    characters); ``n_symbols`` (of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that
    are equal to an earlier line); ``n_repeat_words`` (words in three words in a row that
    the text has twice or more); ``base_failed`` (under 50 words, or more than half of
    them repeated); ``kept``; ``chars_per_token``, ``byte_share``, ``entropy`` (bits per
    token, within 64 tokens) and ``deviation``, the largest difference from what is usual,
    where 1 is the limit.

    A text is judged among those of its language, or of its script if the language is
    unknown or rare.  Where that is rare too, only the counts decide.  A null text has
    no words.  Repeated rows each get a row; an empty table gives none.  Other columns are
    ignored.
    """
    return settled(lambda: _apply(docs, vocabulary_path, id_col, text_col, lang_col), "quality-rules")


def _apply(docs, vocabulary_path, id_col, text_col, lang_col) -> DataFrame:
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = measure_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                                         F.col(lang_col).cast("string").alias("lang")), path)
    # Codes of two or three letters, so there can't be more than 20,000 languages.
    code = F.regexp_extract(F.lower("lang"), "^([a-z]{2,3})([-_]|$)", 1)
    measured = cut(measured.withColumn("lang_group", F.when(code != "", code)), "text-measures")
    bands = cut(usual_bands(measured), "usual-bands")
    by = lambda key, name: F.broadcast(bands.select(F.col("group").alias(key), F.struct(*[f"band_{m}" for m in MEASURES]).alias(name)))
    judged = (measured.join(by("lang_group", "own"), "lang_group", "left").join(by("script", "wider"), "script", "left")
              .withColumn("bands", F.coalesce("own", "wider")))
    apart = []
    for m, least in MEASURES.items():
        band = F.col(f"bands.band_{m}")
        usual = F.sqrt(band["fixed"] + band["falling"] / F.col("tokens"))
        apart.append(F.when(F.col("tokens") > 0, F.abs(F.col(m) - band["middle"]) / F.greatest(usual, F.lit(least)) / BAND))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("deviation", F.greatest(*apart)).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.coalesce("deviation", F.lit(0.0)) <= 1)).alias("kept"),
        *MEASURES, "deviation")
