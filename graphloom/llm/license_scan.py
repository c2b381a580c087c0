"""Find licence notices in texts by an exact set-similarity join.

A *template* is the wording of a notice.  A text block, as long as the template,
matches when it holds at least a threshold share of the template's distinct
words.  Comparing every block with every template is avoided by three filters,
none of which loses a match:

* **prefix**: template words are put in one global order, rarest in the corpus
  first.  A block that may miss at most ``m`` words must hold one of the
  template's ``m + 1`` rarest, so only places with such a word are looked at;
* **length**: a text with fewer words than a match needs is skipped;
* **position**: only blocks that contain such a place are compared, and a phrase,
  whose words must stand in order, is compared at the one start that fits.

Everything runs as built-in column expressions on each document's own row: there
is no shuffle of texts, and a very common word costs no more than its places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of digits, lower-case letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases whose words must stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of well-known notices, with the label each adds.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd-notice",
    "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license": "gpl-notice",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "all rights reserved": "all-rights-reserved",
}


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; none for a null text."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER),
                                F.lit(WORD), F.lit(0))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def word_frequencies(docs: DataFrame, text_col: str, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of ``vocabulary`` stands in all texts (at most one row a
    word reaches the driver)."""
    counted = (docs.select(F.explode(words_of(F.col(text_col))).alias("word"))
               .where(F.col("word").isin(vocabulary)).groupBy("word").count().collect())
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in counted}


def _literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  threshold: float = 0.85) -> DataFrame:
    """Licence labels of every document.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``n_base``
    (places where a phrase stands), ``first_word`` and ``last_word`` (smallest and
    largest start of those, in words from 0, else null), ``base_labels`` (of the
    phrases), ``labels`` (also of the notices; both distinct, sorted and joined by
    commas) and ``score`` (largest share of a phrase's or notice's words found in
    one block; 0 when none matches).  A null or empty text has no words and no
    labels; repeated rows each get a row; an empty table gives no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    vocabulary = sorted({w for t in [*phrases, *notices] for w in t.split()})
    seen = word_frequencies(docs, text_col, vocabulary)
    rarest_first = lambda words: sorted(set(words), key=lambda w: (seen[w], w))

    # The prefix of each template: for a phrase its rarest word (none may be missing),
    # for a notice as many words as a match may miss, and one more.
    sets = {t: rarest_first(t.split()) for t in notices}
    need = {t: max(1, -int(-threshold * len(s) // 1)) for t, s in sets.items()}
    prefix = {t: s[:len(s) - need[t] + 1] for t, s in sets.items()}
    anchor = {p: rarest_first(p.split())[0] for p in phrases}
    anchors = sorted({*anchor.values(), *(w for ws in prefix.values() for w in ws)})

    # Places (from 1) of prefix words; null where the text has no such word at all.
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    rows = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"),
                       _any([F.contains(text, F.lit(w)) for w in anchors]).alias("has_anchor"))
    places = F.when(F.col("has_anchor"), F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(anchors), i + 1)), lambda i: i.isNotNull()))
    rows = rows.select("id", "words", F.size("words").cast("bigint").alias("n_words"),
                       F.coalesce(places, F.array().cast("array<int>")).alias("places"))

    def phrase_starts(phrase: str) -> Column:
        """Starts (from 1) of a phrase: its anchor stands at a place, the rest around it."""
        words = phrase.split()
        k = words.index(anchor[phrase])
        # An anchor that stands twice in a phrase still gives one start for its first place.
        return F.filter(F.transform("places", lambda p: p - k), lambda s: (s >= 1) & (
            F.slice("words", F.greatest(s, F.lit(1)), len(words)) == _literal(words)))

    def best_share(notice: str) -> Column:
        """Largest share of a notice's distinct words in a block around a prefix word."""
        words, length = sets[notice], len(notice.split())
        shares = F.transform(
            F.filter("places", lambda p: F.get("words", p - 1).isin(prefix[notice])),
            lambda p: F.array_max(F.transform(
                F.sequence(F.greatest(p - length + 1, F.lit(1)), p),
                lambda s: F.size(F.array_intersect(_literal(words), F.slice("words", s, length))))))
        enough = F.col("n_words") >= need[notice]
        return F.when(enough, F.coalesce(F.array_max(shares), F.lit(0))).otherwise(0) / len(words)

    found = rows.select(
        "id", "n_words",
        *[phrase_starts(p).alias(f"phrase_{i}") for i, p in enumerate(phrases)],
        *[best_share(n).alias(f"notice_{i}") for i, n in enumerate(notices)])
    starts = F.concat(*[F.col(f"phrase_{i}") for i in range(len(phrases))])
    base = F.array_compact(F.array(*[
        F.when(F.size(f"phrase_{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]))
    added = F.array_compact(F.array(*[
        F.when(F.col(f"notice_{i}") >= need[t] / len(sets[t]), F.lit(label))
        for i, (t, label) in enumerate(notices.items())]))
    share = F.array_max(F.array(F.lit(0.0), *[
        F.when(F.col(f"notice_{i}") >= need[t] / len(sets[t]), F.col(f"notice_{i}")).otherwise(0.0)
        for i, t in enumerate(notices)]))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.size(starts).cast("bigint").alias("n_base"),
        (F.array_min(starts) - 1).cast("bigint").alias("first_word"),
        (F.array_max(starts) - 1).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, added)).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(share).alias("score"))
