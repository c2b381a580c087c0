"""Keep the documents that read like trusted text.

Each language gets an interpolated modified Kneser-Ney model of the characters of
its trusted documents.  The n-gram counts of all of them are summed in Spark, in
shards by n-gram, and joined with the totals of their contexts to give discounted
probabilities.  A document's perplexity is compared with those of the trusted
documents: text that is much harder to predict is junk (symbols, broken markup),
and so is text that is much easier or oddly uniform (a few words over and over).

Characters are folded into 32 classes and n-grams have four of them, so a
language's two models, one for each half of the texts, never have more than 32**4
numbers (4 MB) each, whatever the corpus; that bound makes it safe to send them to
every task.  The driver passes on only the n-grams that occur, as columns; each task
spreads them into tables.
"""

from __future__ import annotations

from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.words import character_events, portions, split_words, sum_by_text
from graphloom.operators.iteration import cut, settled

ORDER, CLASSES = 4, 32
#: Bytes of text handled at a time; its n-grams take about twenty times as much memory.
SCORED = 4_000_000
#: A document may differ this many times as much as trusted ones usually do.
MARGIN = 1.5
#: Classes: 0 is white space, 1 to 26 are a to z, then other letters, digits, marks
#: of the sentence, quotes and brackets, and all else.
LETTER, DIGIT, STOP, QUOTE, OTHER = 27, 28, 29, 30, 31


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point of the basic plane."""
    table = np.full(1 << 16, OTHER, np.uint8)
    for point in range(1 << 16):
        char = chr(point)
        if char.isspace():
            table[point] = 0
        elif char in ascii_letters:
            table[point] = ord(char.lower()) - 96
        elif char.isalpha():
            table[point] = LETTER
        elif char.isdigit():
            table[point] = DIGIT
    table[[ord(c) for c in ".,;:?"]] = STOP
    table[[ord(c) for c in "'\"()-«»“”‘’"]] = QUOTE
    return table


def _half(text: Column) -> Column:
    """0 or 1, the same for equal texts.  A text is judged by a model of the other half, so
    no trusted text is measured by what was learned from itself or its copies."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram code of every character of the words, and the word of each."""
    grams, owner = character_events(words, ORDER)
    # Beyond the basic plane: letters of rare scripts and pictures.
    classes = _classes()[np.minimum(grams, 0xFFFF)].astype(np.int32)
    code = np.zeros(len(owner), np.int32)
    for row in classes:
        code = code * CLASSES + row
    return code, owner


def count_grams(trusted: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over the whole texts of ``(text, lang)``."""

    def count(batches):
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                for some in portions(own, limit=SCORED):
                    words, index, _ = split_words(some.column("text"))
                    code, owner = _codes(words.to_pylist())
                    n = np.bincount(code, np.bincount(index, minlength=len(words))[owner], CLASSES ** ORDER)
                    seen = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(seen), pa.string()), pa.array(seen.astype(np.int64)),
                         pa.array(n[seen].astype(np.int64))], ["lang", "gram", "n"])

    return (trusted.mapInArrow(count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def smoothed(counts: DataFrame) -> DataFrame:
    """Modified Kneser-Ney estimates ``(lang, size, gram, p, left)`` for n-grams of each
    size: the discounted probability of the last character, and the weight that its
    context leaves to the next smaller size."""
    out, level = None, cut(counts, "gram-counts")
    for size in range(ORDER, 0, -1):
        if size < ORDER:  # a shorter n-gram counts once for each character seen before it
            level = cut(level.groupBy("lang", (F.col("gram") % CLASSES ** size).alias("gram")).agg(
                F.count("*").alias("n")), "gram-counts")
        kinds = [F.sum((F.col("n") == k).cast("double")).alias(f"n{k}") for k in (1, 2, 3, 4)]
        y = F.try_divide("n1", F.col("n1") + 2 * F.col("n2"))
        cuts = level.groupBy("lang").agg(*kinds).select("lang", *[
            F.least(F.greatest(F.coalesce(k - (k + 1) * y * F.try_divide(f"n{k + 1}", f"n{k}"), F.lit(k * 0.5)),
                               F.lit(0.1)), F.lit(k - 0.1)).alias(f"d{k}")
            for k in (1, 2, 3)])
        cut_off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = (level.join(F.broadcast(cuts), "lang").withColumn("cut", cut_off)
                 .withColumn("context", F.floor(F.col("gram") / CLASSES)).select("lang", "gram", "n", "cut", "context"))
        totals = grams.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cut_total"))
        rows = grams.join(totals, ["lang", "context"]).select(
            "lang", F.lit(size).alias("size"), "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"),
            (F.col("cut_total") / F.col("total")).alias("left"))
        out = rows if out is None else out.unionAll(rows)
    return out


#: One size's n-grams with their probabilities and the weights left to the next smaller size.
Estimates = tuple[np.ndarray, np.ndarray, np.ndarray]


def learn_models(trusted: DataFrame) -> dict[tuple[int, str], list[Estimates]]:
    """The estimates for n-grams of each size, from 1 up, for each half of the texts to
    judge and each language, learned from the other half of ``(text, lang)``."""
    keyed = trusted.select("text", F.concat((1 - _half(F.col("text"))).cast("string"), "lang").alias("lang"))
    rows = smoothed(count_grams(keyed)).select(
        "lang", F.col("size").cast("byte"), F.col("gram").cast("int"), "p", "left").toArrow()
    models = {}
    for lang in pc.unique(rows.column("lang")).to_pylist():
        own = rows.filter(pc.equal(rows.column("lang"), lang))
        parts = [own.filter(pc.equal(own.column("size"), size)) for size in range(1, ORDER + 1)]
        models[int(lang[0]), lang[1:]] = [tuple(part.column(c).to_numpy() for c in ("gram", "p", "left")) for part in parts]
    return models


def gram_costs(model: list[Estimates]) -> np.ndarray:
    """The negative log-probability of the last character of every possible n-gram."""
    p = np.full(1, 1 / CLASSES)
    for size, (gram, own, left_over) in enumerate(model, 1):
        left = np.ones(CLASSES ** (size - 1))
        left[gram // CLASSES] = left_over
        p = np.tile(p, CLASSES ** size // len(p)) * np.repeat(left, CLASSES)
        p[gram] += own
    return -np.log(p).astype(np.float32)


def score_documents(docs: DataFrame, models: dict[tuple[int, str], list[Estimates]]) -> DataFrame:
    """Adds ``model`` (the document's language, or the best fitting one where that is
    unknown), ``size`` (characters scored) and ``nats`` (cost per character) to
    ``(id, text, lang)``, and drops the text.  Without a model of the language, ``model``
    and ``nats`` are null."""
    names = sorted({lang for _, lang in models})
    kept = [c for c in docs.columns if c != "text"]
    docs = docs.withColumn("half", _half(F.coalesce("text", F.lit(""))))

    def score(batches):
        costs = {key: gram_costs(model) for key, model in models.items()}
        for batch in batches:
            for some in portions(batch, limit=SCORED):
                words, index, bounds = split_words(some.column("text"))
                code, owner = _codes(words.to_pylist())
                size = sum_by_text(np.bincount(owner, minlength=len(words)), index, bounds)
                half = some.column("half").to_numpy()
                cost = np.full((len(half), len(names)), np.inf)
                for (own_half, lang), own in costs.items():
                    sums = sum_by_text(np.bincount(owner, own[code], len(words)), index, bounds)
                    cost[:, names.index(lang)] = np.where(half == own_half, sums, cost[:, names.index(lang)])
                given = pc.index_in(some.column("lang"), pa.array(names)).fill_null(-1).to_numpy()
                unknown = some.column("lang").is_null().to_numpy(zero_copy_only=False)
                model = np.where(unknown, cost.argmin(axis=1), given)
                total = cost[np.arange(len(model)), model]
                none = (model < 0) | np.isinf(total)
                nats = total / np.maximum(size, 1)
                yield pa.RecordBatch.from_arrays(
                    [*[some.column(c) for c in kept], pa.array([None if n else names[k] for k, n in zip(model, none)], pa.string()),
                     pa.array(size.astype(np.int64)), pa.array(nats, mask=none | (size == 0))],
                    [*kept, "model", "size", "nats"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return docs.mapInArrow(score, f"{fields}, model string, size bigint, nats double")


def usual_spread(usual: DataFrame) -> DataFrame:
    """How far the costs of ``(model, size, nats)`` lie from their ``middle``, one row a
    language: the square of the difference is about ``fixed + falling / size``.  Documents
    differ by topic and style at any length, so what the longest quarter of them still
    differs by is fixed; the rest is chance, which evens out in longer texts."""
    middle = usual.groupBy("model").agg(F.percentile_approx("nats", 0.5).alias("middle"),
                                        F.percentile_approx("size", 0.75).alias("long"))
    apart = usual.join(F.broadcast(middle), "model").withColumn("square", F.pow(F.col("nats") - F.col("middle"), 2))
    fixed = apart.groupBy("model", "middle").agg(
        F.percentile_approx(F.when(F.col("size") >= F.col("long"), F.col("square")), 0.5).alias("fixed"))
    return (apart.drop("middle").join(F.broadcast(fixed), "model").groupBy("model", "middle", "fixed").agg(
        F.percentile_approx(F.greatest(F.col("square") - F.col("fixed"), F.lit(0.0)) * F.col("size"), 0.5).alias("falling")))


def classify_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", quantile: float = 0.995) -> DataFrame:
    """Judge every document by its perplexity under a model of trusted text.

    ``trusted_ids`` lists in ``id_col`` the documents whose text is trusted.  A
    document is kept unless its cost per character differs from its language's
    typical one by far more than ``quantile`` of the trusted documents' does.  Short
    texts vary more, so differences are scaled by what is usual at their length.  Texts are
    parted in halves, and each is judged by the trusted ones of the other half, so all
    trusted documents measure what is usual.

    Returns one row per row of ``docs``: ``id_col``, ``lang_model``, ``perplexity``,
    ``deviation`` (1 is the limit) and ``kept``.  A null or empty text, or one of
    white space, has null perplexity and is not kept.  Documents of an unknown
    language are judged by the model that fits best.  Where a language has too little
    trusted text to judge by (none, or one document), all its documents with characters
    are kept, their ``deviation`` null.  Repeated rows each get a row.
    Without any trusted text all documents with characters are kept, their figures
    null.  An empty table gives no rows.  Other columns are ignored.
    """
    return settled(lambda: _classify(docs, trusted_ids, id_col, text_col, lang_col, quantile), "text-quality")


def _classify(docs, trusted_ids, id_col, text_col, lang_col, quantile) -> DataFrame:
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.col(lang_col).cast("string").alias("lang"))
    ids = trusted_ids.select(F.col(id_col).alias("trusted_id")).where("trusted_id is not null").distinct()
    # The ids grow with the corpus: merged at every size, never sent to all tasks.
    is_trusted = chosen.join(ids.hint("merge"), F.col("id") == F.col("trusted_id"), "left_semi")
    models = learn_models(is_trusted.where("lang is not null and text is not null").select("text", "lang"))
    if not models:
        full = F.coalesce(F.length(F.regexp_replace("text", r"\s+", "")), F.lit(0)) > 0
        return chosen.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("lang_model"),
                             F.lit(None).cast("double").alias("perplexity"),
                             F.lit(None).cast("double").alias("deviation"), full.alias("kept"))
    scored = cut(score_documents(chosen, models), "document-perplexities")
    judged = scored.join(ids, F.col("id") == F.col("trusted_id"), "left")
    usual = cut(judged.where("trusted_id is not null and nats is not null").select("model", "size", "nats"), "trusted-perplexities")
    fits = F.broadcast(usual_spread(usual))
    distance = F.try_divide(F.abs(F.col("nats") - F.col("middle")), F.sqrt(F.col("fixed") + F.try_divide("falling", "size")))
    # One row a language.
    limits = F.broadcast(usual.join(fits, "model").groupBy("model").agg(
        (MARGIN * F.percentile_approx(distance, quantile, 10000)).alias("limit")))
    judged = judged.join(fits, "model", "left").withColumn("distance", distance)
    return (judged.join(limits, "model", "left")
            .withColumn("deviation", F.try_divide("distance", "limit"))
            .select(F.col("id").alias(id_col), F.col("model").alias("lang_model"),
                    F.exp("nats").alias("perplexity"), "deviation",
                    ((F.col("size") > 0) & (F.coalesce("deviation", F.lit(0.0)) <= 1)).alias("kept")))
