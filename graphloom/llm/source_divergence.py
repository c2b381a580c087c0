"""Audit how far the sources of a corpus differ in the words they use.

Words are counted inside the tasks, on the raw bytes.  A short term fits into one or two
64-bit numbers, which are radix-sorted so that equal terms stand in a row; longer terms
go into buckets of similar length that are sorted as bytes.  Each run becomes one row, and
Spark adds the rows up.

The comparison is exact integer arithmetic on shares of 10**9.  Most pairs of a source and
a term never occur.  They all have the same share, so only what occurs is joined, and the
rest is added in closed form.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.words import portions, text_bytes
from graphloom.operators.iteration import cut, settled

#: Bytes of text whose terms are sorted at a time.
SORTED = 4_000_000
#: Shares are parts of this number.
WHOLE = 1_000_000_000

_BYTES = np.arange(256, dtype=np.uint8)
#: Terms are runs of ASCII letters and of anything beyond ASCII.
_IN_TERM = (_BYTES >= 128) | ((_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z")))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES | 32, _BYTES).astype(np.uint8)
#: The lowest k bytes of a number.
_LOWEST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by integer columns, the last one first, in passes over 16 bits each."""
    order = np.arange(len(columns[0]))
    for column in columns:
        top = int(column.max()) if len(column) else 0
        for shift in range(0, top.bit_length(), 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_runs(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
    """Count the terms of texts that stand in a row in ``data``, parted at ``bounds``.

    ``group`` has each text's group.  Returns five columns with one row for each term of
    a group: group, the term's first byte and its length in ``data``, how often it
    occurs, and in how many texts.
    """
    inside = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    sizes = ends - starts
    text = np.searchsorted(bounds, starts, side="right") - 1
    # Bytes behind the last text let eight bytes be read from every place.
    padded = np.append(data, np.zeros(16, np.uint8))
    number = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    # Widths double, so padding at most doubles what long terms take.
    width = np.where(sizes <= 16, (sizes > 8) * 8 + 8, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    out = []
    for w in np.unique(width):
        some = np.flatnonzero(width == w)
        at, size, own_text = starts[some], sizes[some], text[some]
        own_group = group[own_text]
        if w <= 16:
            keys = [number[at + k] & _LOWEST[np.clip(size - k, 0, 8)] for k in range(0, w, 8)]
            order = radix_order([*keys, own_group])
        else:
            wide = padded if len(padded) >= len(data) + w else np.append(data, np.zeros(w, np.uint8))
            letters = np.lib.stride_tricks.sliding_window_view(wide, w)[at]
            letters = np.where(np.arange(w) < size[:, None], letters, 0).astype(np.uint8)
            keys = [letters.view(f"S{w}")[:, 0]]
            order = np.argsort(keys[0], kind="stable")
            order = order[radix_order([own_group[order]])]
        changed = lambda values: np.append(True, values[order][1:] != values[order][:-1])
        new = np.logical_or.reduce([changed(k) for k in [*keys, own_group]])
        first = np.flatnonzero(new)
        # The order is stable, so the texts of a run stand in turn.
        texts = np.add.reduceat((new | changed(own_text)).astype(np.int64), first)
        out.append([own_group[order[first]], at[order[first]], size[order[first]],
                    np.diff(np.append(first, len(order))), texts])
    return [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 5


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
    """The stretches of UTF-8 text at the places given."""
    stops = np.cumsum(sizes)
    take = np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(np.append(0, stops).astype(np.int32)),
                                       pa.py_buffer(data[take]))


def _stretches(data: np.ndarray):
    """A long text in parts of about ``SORTED`` bytes that end between terms."""
    at = 0
    while at < len(data):
        end = min(at + SORTED, len(data))
        while end < len(data) and _IN_TERM[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often each term occurs in the texts of
    ``(text, lang, source)``, and in how many of them.  No column may be null."""
    names = ["lang", "source", "term", "n", "docs"]

    def rows(some, data, bounds):
        langs, sources = (some.column(c).dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        group, start, size, n, texts = count_runs(data, bounds, group)
        lang, source = np.divmod(group, len(sources.dictionary))
        return pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
             _gather(data, start, size), pa.array(n), pa.array(texts)], names)

    def count(batches):
        for batch in batches:
            is_long = pc.greater(pc.binary_length(batch.column("text")), SORTED)
            for some in portions(batch.filter(pc.invert(is_long)), limit=SORTED):
                data, bounds = text_bytes(some.column("text"))
                yield rows(some, _LOWER[data], bounds)
            long = batch.filter(is_long)
            for i in range(len(long)):
                one = long.slice(i, 1)
                data, _ = text_bytes(one.column("text"))
                parts = [rows(one, _LOWER[part], np.array([0, len(part)])) for part in _stretches(data)]
                merged = pa.Table.from_batches(parts).group_by(["lang", "source", "term"]).aggregate(
                    [("n", "sum"), ("docs", "max")])
                yield from merged.select(["lang", "source", "term", "n_sum", "docs_max"]).rename_columns(names).to_batches()

    return (docs.select("text", "lang", "source")
            .mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: str, total: str, terms: str) -> Column:
    """``1 + WHOLE * (n + 1) / (total + terms)``, rounded down; decimals keep it exact."""
    return F.expr(f"1 + cast({WHOLE} as decimal(10, 0)) * cast({n} + 1 as decimal(20, 0)) "
                  f"div cast({total} + {terms} as decimal(20, 0))")


def _apart(p: str, q: str) -> Column:
    """How far share ``p`` lies from ``q``, in units of ``q``."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def compare_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    min_docs: int = 3, top: int = 200) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language.

    Terms are runs of letters, ASCII ones lower-cased; a language keeps those found in at
    least ``min_docs`` of its documents.  A source gives a term the share
    ``p = 1 + 10**9 * (n + 1) / (N + V)``, with n the term's count there, N that of all
    kept terms and V their number.  Two shares are ``(p - q)**2 / q`` apart.  All
    divisions round down.

    Returns ``(lang, source, part, item, value, rank)``.  In part ``pair``, item is another
    source of the language and value sums the distance over all kept terms, q being the
    other's share.  In part ``term``, item is a term that the source uses more than its
    language does, by value; only the first ``top`` are returned.  Ranks count from 1, ties
    in the order of the item's bytes.

    Null texts, languages and sources are read as ''.  Sources without terms are
    compared too.  Repeated rows count as documents of their own.  An empty table gives no
    rows, nor does a language's only source without terms.  Other columns are ignored.
    """
    return settled(lambda: _compare(docs, text_col, lang_col, source_col, min_docs, top), "source-divergence")


def _compare(docs, text_col, lang_col, source_col, min_docs, top) -> DataFrame:
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts = cut(term_counts(texts), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs")
    counts = cut(counts.drop("docs").join(common, ["lang", "term"]), "kept-terms")

    # One row a source and language.
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = counts.dropDuplicates(["lang", "term"]).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = cut(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left")
                  .na.fill(0).withColumn("rest", F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)"))), "sources")

    used = cut(counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "rest", _share("n", "total", "terms").alias("p"),
        _share("lang_n", "lang_total", "terms").alias("q")), "shares")

    unusual = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         _apart("p", "q").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (_pairs(sources, used).withColumn("rank", ranked)
            .unionByName(unusual.withColumn("rank", ranked).where(F.col("rank") <= top)))


def _pairs(sources: DataFrame, used: DataFrame) -> DataFrame:
    """The summed distance between all sources of a language.

    At first every term is taken as unused by both.  Terms that one of them uses are
    set right by how many have the same share, and those used by both one by one.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    unused = sources.join(other, "lang").where("source != item").select(
        "lang", "source", "item", F.coalesce(F.col("terms") * _apart("rest", "other_rest"), F.lit(0)).alias("value"))
    alike = used.groupBy("lang", "source", "rest", "p").agg(F.count("*").alias("n"))
    alike = alike.join(other, "lang").where("source != item")
    neither, neither_back = _apart("rest", "other_rest"), _apart("other_rest", "rest")
    mine = alike.select("lang", "source", "item", (F.col("n") * (_apart("p", "other_rest") - neither)).alias("value"))
    theirs = alike.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                          (F.col("n") * (_apart("other_rest", "p") - neither_back)).alias("value"))
    right = lambda p, q, rest, other_rest: (
        _apart(p, q) - _apart(p, other_rest) - _apart(rest, q) + _apart(rest, other_rest))
    both = cut(used.select("lang", "term", "source", "rest", "p").join(
        used.select("lang", "term", F.col("source").alias("item"), F.col("rest").alias("other_rest"), F.col("p").alias("other_p")),
        ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(right("p", "other_p", "rest", "other_rest")).alias("value"),
        F.sum(right("other_p", "p", "other_rest", "rest")).alias("back")), "terms-of-both")
    turned = both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))
    return (unused.unionAll(mine).unionAll(theirs).unionAll(both.drop("back")).unionAll(turned).groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source
  FROM documents
), terms AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs
), kept AS (
  SELECT lang, term, count(*) AS lang_n FROM terms GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sizes AS (
  SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM kept GROUP BY lang
), used AS (
  SELECT lang, source, term, count(*) AS n FROM terms JOIN kept USING (lang, term) GROUP BY ALL
), dense AS (
  SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 1) // (sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, g.source) + v) AS p,
         1 + 1000000000::HUGEINT * (lang_n + 1) // (lang_total + v) AS q
  FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) JOIN sizes USING (lang)
  LEFT JOIN used u ON (g.lang, g.source, k.term) = (u.lang, u.source, u.term)
), pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM dense a JOIN dense b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
  UNION ALL
  SELECT a.lang, a.source, 'pair', b.source, 0
  FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b
    ON a.lang = b.lang AND a.source != b.source
  WHERE a.lang NOT IN (SELECT lang FROM kept)
), items AS (
  SELECT * FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM dense WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
