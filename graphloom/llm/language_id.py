"""Identify languages with character language models.

Each language gets an interpolated Kneser-Ney model of the characters of its
words: the probability of a character after the four before it, smoothed with
those after three, two, one and none.  Contexts don't reach across words.  The
models are stored as sorted arrays of n-gram hashes, shared by all languages, with
one column of values for each.  A text belongs to the language whose model gives
it the lowest cross-entropy per character.

The models are learned from a bounded sample (``max_texts`` per language), so they
have the same size whatever the corpus; all texts are identified as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.words import character_events, portions, split_words, sum_by_text
from graphloom.operators.iteration import cut

UNDETERMINED = "und"
ORDER = 5
#: A character that no model has seen counts as one of so many equally likely ones.
UNSEEN = 1e-4
#: How sharply the score falls with the runner-up's distance, in nats a character.
SHARPNESS = 12.0


def _letters(words: pa.StringArray) -> list[str]:
    """Words in lower case, with each run of other characters than letters as a space."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", " "), " ").to_pylist()


def _hash(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each column of code points."""
    h = np.full(grams.shape[1], len(grams), np.uint64)
    for row in grams:
        h = (h ^ row.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


@dataclass
class HashTable:
    """Rows of values found by the hash of their n-gram."""
    keys: np.ndarray    # sorted
    values: np.ndarray  # a row a key, then one for n-grams that aren't there

    def get(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, hashes)
        place[place == len(self.keys)] = 0
        return self.values[np.where(self.keys[place] == hashes, place, len(self.keys))]


def _table(frame: pd.DataFrame, languages: list[str], value: str, missing: float) -> HashTable:
    wide = frame.pivot_table(index="key", columns="lang", values=value, aggfunc="first")
    wide = wide.reindex(columns=languages).sort_index().fillna(missing)
    return HashTable(wide.index.to_numpy(np.uint64),
                     np.vstack([wide.to_numpy(np.float32), np.full((1, len(languages)), missing, np.float32)]))


@dataclass
class LanguageModels:
    languages: list[str]
    grams: list[HashTable]     # by order: discounted probability of the last character
    contexts: list[HashTable]  # by order: weight of the next lower order
    ceilings: dict[str, float] | None = None  # highest usual cross-entropy

    def word_scores(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Negative log-probability of each word in each language, and its characters."""
        letters = _letters(words)
        cost, size = np.zeros((len(letters), len(self.languages))), np.zeros(len(letters))
        for first in range(0, len(letters), 100_000):
            grams, owner = character_events(letters[first:first + 100_000], ORDER)
            p = np.full((grams.shape[1], len(self.languages)), UNSEEN, np.float32)
            for n in range(1, ORDER + 1):
                p *= self.contexts[n - 1].get(_hash(grams[ORDER - n:-1]))
                p += self.grams[n - 1].get(_hash(grams[ORDER - n:]))
            bits = -np.log(p)
            for k in range(len(self.languages)):
                cost[first:first + 100_000, k] = np.bincount(
                    owner, bits[:, k], min(100_000, len(letters) - first))
            size[first:first + 100_000] = np.bincount(owner, minlength=min(100_000, len(letters) - first))
        return cost, size

    def cross_entropies(self, texts: pa.StringArray) -> np.ndarray:
        """Nats per character of each text in each language; infinite without letters."""
        words, index, bounds = split_words(texts)
        cost, size = self.word_scores(words)
        length = sum_by_text(size, index, bounds)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.stack([np.where(length > 0, sum_by_text(cost[:, k], index, bounds) / length, np.inf)
                             for k in range(len(self.languages))], axis=1)


def learn_models(labelled: DataFrame, max_texts: int = 1500, keep_share: float = 0.999) -> LanguageModels:
    """Learn a model for each language of ``(key, text, lang)``, from about
    ``max_texts`` texts each, chosen by the hash of ``key``.

    ``keep_share`` of the learned texts lie below their language's ceiling.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = {r["lang"]: min(1.0, max_texts / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageModels([], [], [])
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / float(1 << 20)
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    sample = cut(labelled.where(chance < wanted[F.col("lang")]).select("lang", "text"), "language-sample")

    def count(batches):
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                for some in portions(own):
                    words, index, _ = split_words(some.column("text"))
                    times = np.bincount(index, minlength=len(words))
                    grams, owner = character_events(_letters(words), ORDER)
                    coded = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(4 * ORDER), len(owner),
                        [None, pa.py_buffer(np.ascontiguousarray(grams.T))]).dictionary_encode()
                    n = np.bincount(coded.indices.to_numpy(), times[owner], len(coded.dictionary))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(n), pa.string()), coded.dictionary.cast(pa.binary()),
                         pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counts = (sample.mapInArrow(count, "lang string, gram binary, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = _smooth(counts, sorted(share))
    models.ceilings = _ceilings(sample, models, keep_share)
    return models


def _smooth(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Interpolated Kneser-Ney estimates from the counts of the longest n-grams.  A
    shorter n-gram counts once for each different character seen before it."""
    grams, contexts = [], []
    points = (np.frombuffer(b"".join(counts["gram"]), np.uint32).reshape(-1, ORDER).T
              if len(counts) else np.empty((ORDER, 0), np.uint32))
    level = pd.DataFrame({"lang": counts["lang"], "n": counts["n"]})
    for order in range(ORDER, 0, -1):
        level["key"], level["context"] = _hash(points), _hash(points[:-1])
        if order < ORDER:
            times = level.groupby(["lang", "key"])["key"].transform("size")
            level["n"] = times
            first = ~level.duplicated(["lang", "key"]).to_numpy()
            level, points = level[first].copy(), points[:, first]
        once, twice = ((level["n"] == k).groupby(level["lang"]).transform("sum") for k in (1, 2))
        discount = ((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.9)
        by_context = level.groupby(["lang", "context"])["n"]
        total = by_context.transform("sum")
        level["p"] = (level["n"] - discount) / total
        level["left"] = discount * by_context.transform("size") / total
        grams.insert(0, _table(level, languages, "p", 0.0))
        contexts.insert(0, _table(level[["lang", "context", "left"]].drop_duplicates(["lang", "context"])
                                  .rename(columns={"context": "key"}), languages, "left", 1.0))
        points = points[1:]
    return LanguageModels(languages, grams, contexts)


def _ceilings(sample: DataFrame, models: LanguageModels, keep_share: float) -> dict[str, float]:
    def score(batches):
        for batch in batches:
            for some in portions(batch):
                lowest = models.cross_entropies(some.column("text")).min(axis=1)
                yield pa.RecordBatch.from_arrays([some.column("lang"), pa.array(lowest)], ["lang", "nats"])

    rows = (sample.mapInArrow(score, "lang string, nats double").where(F.col("nats") < float("inf"))
            .groupBy("lang").agg(F.percentile_approx("nats", keep_share).alias("top")).collect())
    return {r["lang"]: r["top"] for r in rows}


def identify_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The language of every document, from its whole text alone.

    Returns one row per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` (0 to 1,
    how clearly that language beats the others), ``nats`` (cross-entropy per
    character) and ``rejected`` (it fits none of the languages: it is above what
    nearly all learned texts of its language have).  A text that is null or has no
    letter gives ``und``, score 0 and null nats, and is rejected; so does every text
    if nothing was learned.  An empty table gives no rows.  Other columns are ignored.
    """
    names = [*models.languages, UNDETERMINED]
    ceilings = np.array([(models.ceilings or {}).get(n, np.inf) for n in names])

    def identify(batches):
        for batch in batches:
            for some in portions(batch):
                nats = (models.cross_entropies(some.column("text")) if models.languages
                        else np.full((len(some), 1), np.inf))
                best, lowest = nats.argmin(axis=1), nats.min(axis=1)
                none = np.isinf(lowest)
                best[none] = len(names) - 1
                with np.errstate(invalid="ignore"):
                    score = np.where(none, 0.0, 1 / np.exp(-SHARPNESS * (nats - lowest[:, None])).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.array([names[k] for k in best], pa.string()), pa.array(score),
                     pa.array(lowest, mask=none), pa.array(none | (lowest > ceilings[best]))],
                    ["id", "lang_pred", "score", "nats", "rejected"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(identify, f"id {kind}, lang_pred string, score double, nats double, "
                                       "rejected boolean").withColumnRenamed("id", id_col)
