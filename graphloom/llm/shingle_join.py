"""Group texts whose sets of word shingles have a high Jaccard similarity.

The join is exact and works on *orders*: rules that put all shingles in one global
sequence.  If two sets are similar enough, the first few shingles of each under any
order (its prefix) have one in common.  So a pair is a candidate only if it shares
prefix shingles under several different orders at once.  All orders put very common
shingles last, by the counts of a table of hashed shingles.

Only the groups matter, not each pair in them, which keeps large groups cheap:

1. equal sets are compared once;
2. sets with the same smallest shingle by one of several hashes are compared with each
   other directly.  That joins nearly all that belongs together, at a cost in proportion
   to the sets: long lists are cut into tiles, each time others;
3. for the rest, lists of sets with a common prefix shingle are searched for
   candidates that aren't in one group yet.  Those pass the filters of the other
   orders, of length and of a histogram of their shingles before they are verified.

In the last step, long lists are dealt into tiles too, and all pairs of tiles are
compared.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.components import connected_components, forest
from graphloom.llm.words import portions, split_words
from graphloom.operators.iteration import cut, settled

ORDERS = 3
TILE_SETS = 1000
#: Lists are compared many at a time, about so many sets in one group of rows.
SETS_TOGETHER = 4000
COUNTERS = 1 << 16
#: Bytes of text cut into shingles at a time.
HASHED = 8_000_000
BINS = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray, turn: int = 0) -> np.ndarray:
    h = (h + np.uint64(turn)) * _ODD
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingle_hashes(texts: pa.StringArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes in a row, and where
    each text's begin.  A text with fewer words is one shingle, one without none."""
    vocabulary, index, bounds = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    code = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))
    empty = np.flatnonzero(pc.equal(pc.binary_length(vocabulary), 0).to_numpy(zero_copy_only=False))
    if len(empty):
        real = index != empty[0]
        bounds = np.append(0, np.cumsum(real))[bounds]
        index = index[real]
    code = np.concatenate([code[index], np.zeros(words, np.uint64)])
    # What begins at each word, as if the texts were one; only runs inside a text are used.
    runs = np.zeros(len(index), np.uint64)
    for k in range(words):
        runs = runs * _ODD + code[k:k + len(index)]
    runs = _mix(runs)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            own = np.sort(runs[a:b - words + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.uint64(xxhash.xxh3_64_intdigest(code[a:b].tobytes()))
            found.append(np.full(int(b > a), whole, np.uint64))
    return np.concatenate(found), np.append(0, np.cumsum([len(f) for f in found]))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(id, n, sum, mix, shingles)`` of ``(id, text)``: the size of each text's set, two
    numbers that tell sets apart, and 32 bits of each shingle in a row of bytes."""

    def sets(batches):
        for batch in batches:
            for some in portions(batch, limit=HASHED):
                hashes, bounds = shingle_hashes(some.column("text"), words)
                total = lambda h: np.diff(np.concatenate(([np.uint64(0)], np.cumsum(h)))[bounds]).view(np.int64)
                short = (hashes >> np.uint64(32)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.array(np.diff(bounds)), pa.array(total(hashes)), pa.array(total(_mix(hashes))),
                     pa.array([short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["id", "n", "sum", "mix", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sets, f"id {kind}, n bigint, sum bigint, mix bigint, shingles binary")


def common_levels(sets: DataFrame) -> np.ndarray:
    """For each counter of hashed shingles, how much fuller than usual it is: 0 for the
    usual, then 1 more for each doubling.  Reads all sets; has one size."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), "<u4")
            total += np.bincount(data >> np.uint32(16), minlength=COUNTERS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["counter", "n"])

    rows = sets.select("shingles").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS)
    counts[rows["counter"]] = rows["n"]
    usual = np.median(counts) + 3 * np.sqrt(np.median(counts)) + 2
    return np.clip(np.ceil(np.log2(np.maximum(counts, 1) / usual)), 0, 63).astype(np.uint64)


def _ranks(shingles: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """The place of shingles under an order: common ones last, else by a hash."""
    return (levels[shingles >> np.uint32(16)] << np.uint64(56)) | (_mix(shingles.astype(np.uint64), 7 + order) >> np.uint64(8))


def _prefix(shingles: np.ndarray, levels: np.ndarray, order: int, size: int) -> np.ndarray:
    ranks = _ranks(shingles, levels, order)
    if size < len(ranks):
        return shingles[np.argpartition(ranks, size)[:size]]
    return shingles


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    if len(sets) == 2:
        same = len(np.intersect1d(*sets, assume_unique=False))
        return np.array([[len(sets[0]), same], [same, len(sets[1])]])
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    renumber = np.cumsum(times > 1) - 1
    token, owner = renumber[token[shared]], owner[shared]
    by_token = np.argsort(token, kind="stable")
    token, owner = token[by_token], owner[by_token]
    out = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, step):
        own = slice(*np.searchsorted(token, (first, first + step)))
        held = np.zeros((len(sets), step), np.float32)
        held[owner[own], token[own] - first] = 1
        out += held @ held.T
    return out.astype(np.int32)


def _lists(postings: DataFrame, extra=()) -> DataFrame:
    """``(list, size)`` of the lists with several sets; of equal lists only one."""
    members = [F.bit_xor(F.xxhash64("id")).alias("members"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("members_again")]
    return (postings.groupBy("list").agg(F.count("*").alias("size"), *members, *extra)
            .where("size > 1").groupBy("size", "members", "members_again").agg(F.min("list").alias("list"), *[F.first(c).alias(c) for c in ("low", "high") if extra]))


def _dealt(members: DataFrame, across: bool) -> DataFrame:
    """Deal the lists in ``members`` (with ``list`` and its ``size``) into tiles ``(a, b)``.
    With ``across``, each row is repeated for every pair of tiles that its own is in."""
    tiles = F.ceil(F.col("size") / TILE_SETS).cast("int")
    rows = members.withColumn("tiles", tiles).withColumn("a", F.pmod(F.xxhash64("list", "id"), F.col("tiles")).cast("int"))
    if not across:
        return rows.withColumn("b", F.col("a")).drop("tiles")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (rows.withColumnRenamed("a", "tile").withColumn("other", other)
            .withColumn("a", F.least("tile", "other")).withColumn("b", F.greatest("tile", "other"))
            .drop("tiles", "tile", "other"))


def _compare(dealt: DataFrame, sets: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to the rows of many (list, a, b) at once, with the columns of
    their ``sets``: it gets them sorted by list and then by size ``n``, and where each
    list begins.  The sets are merged at every size, and are never written as a table."""
    dealt = cut(dealt, "dealt-lists")
    groups = max(1, dealt.count() // SETS_TOGETHER)

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["list", "a", "b", "n"], ignore_index=True)
        keys = rows[["list", "a", "b"]].to_numpy()
        new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        a, b = function(rows, np.append(np.flatnonzero(new), len(rows)))
        return pd.DataFrame({"a": a, "b": b})

    return (dealt.hint("merge").join(sets, "id").withColumn("group", F.pmod(F.xxhash64("list", "a", "b"), F.lit(groups)))
            .groupBy("group").applyInPandas(together, schema))


def similar_groups(docs: DataFrame, words: int = 3, threshold: str = "0.9", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``threshold`` or more.

    Words are parted by white space and A-Z is lower-cased; a document's set holds
    its distinct runs of ``words`` words, or all its words as one run if it has fewer.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles`` (size of the set)
    and ``component_id`` (smallest id reachable by links, its own included).  A text
    that is null or has no words has an empty set and links with nothing, and neither
    does a null id, whose component is null.  Rows that share an id count as one
    document with the links of each.  An empty table gives no rows.  Other columns
    are ignored.
    """
    return settled(lambda: _groups(docs, words, threshold, id_col, text_col), "similar-groups")


def _groups(docs, words, threshold, id_col, text_col) -> DataFrame:
    share = Fraction(threshold)
    need = lambda n: -(-n * share.numerator // share.denominator)  # common shingles at least
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    sets = cut(shingle_sets(chosen, words), "shingle-sets")
    levels = common_levels(sets)

    slim = sets.where("n > 0 and id is not null").select("id", "n", "sum", "mix")
    repeated = cut(slim.groupBy("n", "sum", "mix").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                   .where("copies > 1").drop("copies"), "equal-sets")
    copies = cut(slim.join(repeated, ["n", "sum", "mix"]).where("id != first_id")
                 .select(F.col("id").alias("a"), F.col("first_id").alias("b")).distinct(), "copies")
    single = sets.where("n > 0 and id is not null").join(copies, F.col("id") == F.col("a"), "left_anti")

    def post(batches):
        """(list, id, first): a list for each prefix shingle under the first order, and one
        for the smallest shingle by each of several hashes."""
        for batch in batches:
            lists, rows, firsts = [], [], []
            for row, data in enumerate(batch.column("shingles").to_pylist()):
                own = np.frombuffer(data, "<u4")
                prefix = _prefix(own, levels, 0, len(own) - need(len(own)) + 1).astype(np.int64)
                first = [(k << 32) + int(own[_mix(own.astype(np.uint64), 50 + k).argmin()]) for k in range(ORDERS)]
                lists += [prefix, first]
                rows += [row] * (len(prefix) + ORDERS)
                firsts += [False] * len(prefix) + [True] * ORDERS
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(lists) if lists else np.empty(0, np.int64)),
                 batch.column("id").take(pa.array(rows, pa.int64())), pa.array(firsts, pa.bool_())], ["list", "id", "first"])

    postings = cut(single.select("id", "shingles").mapInArrow(post, f"list bigint, id {kind}, first boolean"), "postings")

    def linked(rows, bounds):
        """Each set with the first one that it is connected to within a list."""
        own, ids, n = [np.frombuffer(s, "<u4") for s in rows["shingles"]], rows["id"].to_numpy(), rows["n"].to_numpy(np.int32)
        first = np.arange(len(ids))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a > 1:
                common, size = overlaps(own[a:b]), n[a:b]
                i, j = np.nonzero(np.triu(common * share.denominator >= share.numerator * (size[:, None] + size - common), 1))
                first[a:b] = a + forest(i, j, b - a)
        apart = ids != ids[first]
        return ids[apart], ids[first][apart]

    links_schema = f"a {kind}, b {kind}"
    firsts = postings.where("first")
    near = firsts.join(_lists(firsts).select("list", "size"), "list").select("list", "size", "id")
    full = single.select("id", "n", "shingles")
    links = cut(_compare(_dealt(near, across=False), full, linked, links_schema).distinct(), "links")
    groups = connected_components(links)

    # Lists whose sets aren't all in one group yet.
    # Most shingles stand in one text only, and leave before anything else is joined.
    prefixes = postings.where("not first").select("list", "id")
    several = prefixes.groupBy("list").agg(F.count("*").alias("size")).where("size > 1").select("list")
    grouped = (cut(prefixes.join(several, "list", "left_semi"), "shared-shingles").join(groups, "id", "left")
               .select("list", "id", F.coalesce("component", "id").alias("component")))
    mixed = _lists(grouped, [F.min("component").alias("low"), F.max("component").alias("high")]).where("low != high")
    rest = cut(grouped.join(mixed.select("list", "size"), "list"), "mixed-lists")

    def describe(batches):
        for batch in batches:
            marks = []
            for data in batch.column("shingles").to_pylist():
                own = np.frombuffer(data, "<u4")
                bins = np.minimum(np.bincount(_mix(own.astype(np.uint64), 99) % np.uint64(BINS), minlength=BINS), 255)
                mark = [bins.astype(np.uint8)]
                for k in range(1, ORDERS):
                    prefix = _prefix(own, levels, k, len(own) - need(len(own)) + 1)
                    mark.append(np.bincount(_mix(prefix.astype(np.uint64)) % np.uint64(BINS), minlength=BINS) > 0)
                marks.append(np.concatenate([mark[0], *[np.packbits(m) for m in mark[1:]]]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n"), pa.array(marks, pa.binary())],
                                             ["id", "n", "marks"])

    in_rest = rest.select(F.col("id").alias("a")).distinct()
    marked = single.join(in_rest, F.col("id") == F.col("a"), "left_semi").select("id", "n", "shingles").mapInArrow(
        describe, f"id {kind}, n bigint, marks binary")

    def candidates(rows, bounds):
        """Pairs within a list that aren't in one group and pass all filters."""
        n, ids, group = (rows[c].to_numpy() for c in ("n", "id", "component"))
        marks = np.stack([np.frombuffer(m, np.uint8) for m in rows["marks"]])
        bins, prefixes = marks[:, :BINS].astype(np.int16), marks[:, BINS:].reshape(len(rows), ORDERS - 1, -1)
        behind = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(rows)) - 1
        a, b = [ids[:0]], [ids[:0]]
        for ahead in range(1, behind.max() + 1):
            i = np.flatnonzero(behind >= ahead)
            j = i + ahead
            # A much longer set can't have enough in common.
            fit = (n[i] * share.denominator >= n[j] * share.numerator) & (group[i] != group[j])
            i, j = i[fit], j[fit]
            for k in range(ORDERS - 1):
                met = (prefixes[i, k] & prefixes[j, k]).any(axis=1)
                i, j = i[met], j[met]
            apart = np.abs(bins[i] - bins[j]).sum(axis=1)
            # Common shingles are at most half of what the sizes leave beside the difference.
            most = (n[i] + n[j] - apart) // 2
            near = most * share.denominator >= share.numerator * (n[i] + n[j] - most)
            a.append(ids[i[near]])
            b.append(ids[j[near]])
        return np.concatenate(a), np.concatenate(b)

    pairs = cut(_compare(_dealt(rest, across=True), marked, candidates, links_schema)
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "candidates")

    def verify(batches):
        for batch in batches:
            sure = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                common = len(np.intersect1d(x, y))
                sure.append(common * share.denominator >= share.numerator * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(sure, pa.bool_()))

    late = (pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(verify, links_schema))
    groups = connected_components(links.unionAll(copies).unionAll(late))
    return (sets.select("id", "n").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
