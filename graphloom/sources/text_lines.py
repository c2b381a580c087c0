"""Parsers for landed text lines.

Each parser takes a DataFrame of ``(file_path, line_no, line)`` rows and returns
typed rows plus a ``reason`` (NULL for well-formed lines), so callers can keep
the good rows, set the bad ones aside, or fail, all from one expression tree
that runs inside the scan's stage.

Formats:

* edges           ``follower,followee`` (later fields ignored)
* adjacency       ``v:n1,n2,...``; ``v:`` is an empty list, empty tokens skipped
* search state    ``v:n1,n2:dist`` or ``v:n1,n2``; dist ``9223372036854775807`` = none
* follower counts ``id,count`` or ``(id,count)``
* centroids       ``centroid,error`` decimals
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions.parsing import (
    BIGINT_TEXT, UNREACHABLE, parse_bigint, parse_decimal, split_fields,
)

# The header line some edge files start with.
EDGE_HEADER = "follower,followee"
KEEP = ["file_path", "line_no", "line"]


def _token_list_ok(tokens: Column) -> Column:
    return F.forall(tokens, lambda t: t.rlike(BIGINT_TEXT) & t.try_cast("bigint").isNotNull())


def _token_values(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: t.try_cast("bigint"))


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != "")


def edge_line_reason(line: Column) -> Column:
    """Why an edge line is malformed, or NULL when it is well-formed.

    The first applicable reason wins: empty, header, field_count, not_integer,
    out_of_range.  Only the first two fields are checked.
    """
    fields = split_fields(line, ",")
    f1, f2 = F.get(fields, 0), F.get(fields, 1)
    shape_ok = f1.rlike(BIGINT_TEXT) & f2.rlike(BIGINT_TEXT)
    range_ok = f1.try_cast("bigint").isNotNull() & f2.try_cast("bigint").isNotNull()
    return (F.when(line == "", F.lit("empty"))
            .when(line == EDGE_HEADER, F.lit("header"))
            .when(F.size(fields) < 2, F.lit("field_count"))
            .when(~shape_ok, F.lit("not_integer"))
            .when(~range_ok, F.lit("out_of_range")))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, src, dst, reason)``; src/dst NULL when malformed."""
    fields = split_fields(F.col("line"), ",")
    reason = edge_line_reason(F.col("line"))
    return lines.select(
        *KEEP,
        F.when(reason.isNull(), F.get(fields, 0).try_cast("bigint")).alias("src"),
        F.when(reason.isNull(), F.get(fields, 1).try_cast("bigint")).alias("dst"),
        reason.alias("reason"))


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, id, neighbors, reason)``.

    Well-formed: exactly one ':', an integer before it, and only integer
    non-empty tokens after it.  Neighbours keep line order and repeats.
    """
    parts = F.split(F.col("line"), ":", -1)
    tokens = _non_empty(split_fields(F.get(parts, 1), ","))
    vid = parse_bigint(F.get(parts, 0))
    ok = F.coalesce((F.size(parts) == 2) & vid.isNotNull() & _token_list_ok(tokens), F.lit(False))
    return lines.select(
        *KEEP,
        F.when(ok, vid).alias("id"),
        F.when(ok, _token_values(tokens)).alias("neighbors"),
        F.when(~ok, F.lit("malformed")).alias("reason"))


def parse_search_state_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, id, neighbors, dist, reason)``.

    Well-formed: one or two ':'; an integer id; integer tokens; an optional
    non-negative integer distance.  The unreachable value and a missing
    distance both read as NULL.
    """
    parts = F.split(F.col("line"), ":", -1)
    n = F.size(parts)
    tokens = _non_empty(split_fields(F.get(parts, 1), ","))
    vid = parse_bigint(F.get(parts, 0))
    dist_text = F.get(parts, 2)
    dist = F.when(dist_text.rlike(r"\A\+?[0-9]+\z"), dist_text.try_cast("bigint"))
    ok = F.coalesce(((n == 2) | ((n == 3) & dist.isNotNull()))
                    & vid.isNotNull() & _token_list_ok(tokens), F.lit(False))
    return lines.select(
        *KEEP,
        F.when(ok, vid).alias("id"),
        F.when(ok, _token_values(tokens)).alias("neighbors"),
        F.when(ok & (n == 3) & (dist != F.lit(UNREACHABLE)), dist).alias("dist"),
        F.when(~ok, F.lit("malformed")).alias("reason"))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, id, followers, reason)`` for ``id,count`` or ``(id,count)``."""
    line = F.col("line")
    is_tuple = line.startswith("(") & line.endswith(")") & (F.length(line) >= 2)
    body = F.when(is_tuple, F.expr("substring(line, 2, length(line) - 2)")).otherwise(line)
    fields = split_fields(body, ",")
    vid, cnt = parse_bigint(F.get(fields, 0)), parse_bigint(F.get(fields, 1))
    ok = F.coalesce((F.size(fields) >= 2) & vid.isNotNull() & cnt.isNotNull(), F.lit(False))
    return lines.select(
        *KEEP,
        F.when(ok, vid).alias("id"),
        F.when(ok, cnt).alias("followers"),
        F.when(~ok, F.lit("malformed")).alias("reason"))


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, line, centroid, mse, reason)`` for ``centroid,error`` lines."""
    fields = split_fields(F.col("line"), ",")
    c, e = parse_decimal(F.get(fields, 0)), parse_decimal(F.get(fields, 1))
    ok = F.coalesce((F.size(fields) >= 2) & c.isNotNull() & e.isNotNull(), F.lit(False))
    return lines.select(
        *KEEP,
        F.when(ok, c).alias("centroid"),
        F.when(ok, e).alias("mse"),
        F.when(~ok, F.lit("malformed")).alias("reason"))


def well_formed(parsed: DataFrame, *columns: str) -> DataFrame:
    """The well-formed rows of a parsed DataFrame, with the given columns."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def malformed(parsed: DataFrame) -> DataFrame:
    """The rows set aside: ``(file_path, line_no, line, reason)``."""
    return parsed.where(F.col("reason").isNotNull()).select(*KEEP, "reason")


def fail_on_malformed(parsed: DataFrame, what: str = "line") -> DataFrame:
    """Pass rows through, failing the job at the first malformed line it meets.

    The check sits in a filter, so column pruning cannot remove it even when a
    caller only counts rows.  The error names the file and the line number.
    """
    bad = F.col("reason").isNotNull()
    message = F.concat(F.lit(f"malformed {what} in "), F.col("file_path"), F.lit(" at line "),
                       F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
                       F.lit(": "), F.col("reason"))
    return parsed.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


class MalformedLineError(ValueError):
    """A strict reader met a malformed line."""


def raise_on_first_malformed(parsed: DataFrame, what: str = "line") -> None:
    """Fail if any line is malformed, naming the first by file and line number.

    One ordered ``take(1)`` (planned as a top-1, no global sort) finds it, so
    the error is the same on every run whatever the task order.
    """
    first = (parsed.where(F.col("reason").isNotNull())
             .select("file_path", "line_no", "reason")
             .orderBy("file_path", "line_no").take(1))
    if first:
        row = first[0]
        raise MalformedLineError(
            f"malformed {what} in {row['file_path']} at line {row['line_no']}: {row['reason']}")


# --- convenience readers over a lines DataFrame -------------------------------

def edges_from_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """``(src, dst)`` from edge lines: fail on a malformed line, or skip it."""
    parsed = parse_edge_lines(lines)
    if strict:
        return fail_on_malformed(parsed, "edge line").select("src", "dst")
    return well_formed(parsed, "src", "dst")


def adjacency_from_lines(lines: DataFrame) -> DataFrame:
    """``(id, neighbors)`` per well-formed adjacency line (a vertex may repeat)."""
    return well_formed(parse_adjacency_lines(lines), "id", "neighbors")


def counts_from_lines(lines: DataFrame) -> DataFrame:
    return well_formed(parse_count_lines(lines), "id", "followers")


def centroids_from_lines(lines: DataFrame) -> DataFrame:
    return well_formed(parse_centroid_lines(lines), "centroid", "mse")
