"""Stored files as raw lines: delimiter detection, records and cells.

A stored file arrives as rows ``(file_id, line_no, line)``.  Turning lines
into records needs the quote state at the start of every line, which depends
on all earlier lines of the file.  One file may hold a large share of all
lines, so the state is not computed with a window over the whole file.
Instead lines are cut into blocks of ``block_lines`` consecutive lines and
the scan runs in two levels:

1. Inside each block (a bounded window), every line's state is computed for
   both possible block-start states, together with running counts of record
   starts.
2. A per-file scan over the block summaries (one row per block) gives each
   block its real start state, the number of records before it and the last
   record start before it.

Each line acts on the quote state as one of four functions of {closed, open}:
identity, negation or a constant.  Composing a run of them reduces to "the
last constant, flipped by the number of negations after it", which ordinary
window aggregates compute.

Records are then split into cells with a JVM regular expression (double-quote
quoting: delimiters and line breaks inside quotes are text, a doubled quote is
one quote, an unclosed quote runs to the end of the file).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import DELIMITERS, MISSING_TOKENS
from ..session import materialize

BLOCK_LINES = 1 << 16
#: A longer record is reported instead of gathered in one row.
MAX_RECORD_CHARS = 1 << 26
BOM = "﻿"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on
    line 0."""
    no_cr = F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(line)
    return F.when(line_no == 0, F.regexp_replace(no_cr, "\\A" + BOM, "")).otherwise(no_cr)


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def detect_delimiters(lines: DataFrame, candidates=DELIMITERS) -> DataFrame:
    """``(file_id, delimiter)`` for every file with a line 0.

    The header's occurrences of each candidate are counted; the highest count
    wins, ties go to the earlier candidate, and no hit gives the first one.
    """
    header = (lines.where(F.col("line_no") == 0)
                   .select("file_id", clean_line(F.col("line"), F.col("line_no")).alias("h"))
                   .dropDuplicates(["file_id"]))
    scored = F.array(*[
        F.struct(_count(F.col("h"), d).alias("n"), F.lit(-i).alias("p"), F.lit(d).alias("d"))
        for i, d in enumerate(candidates)])
    return header.select("file_id", F.array_max(scored)["d"].alias("delimiter"))


# --- regular expressions over one record or line -------------------------------

def _esc(d: str) -> str:
    return "\\t" if d == "\t" else re.escape(d)


def _quoted_closed() -> str:
    return '"(?:[^"]++|"")*+"'


def _quoted_open() -> str:
    return '"(?:[^"]++|"")*+\\z'


def _field(d: str) -> str:
    e = _esc(d)
    return f'(?:{_quoted_closed()}[^{e}]*+|[^"{e}][^{e}]*+|)'


def open_pattern(d: str) -> str:
    """Matches a text, read from a record start, that ends inside quotes."""
    return f"\\A(?:{_field(d)}{_esc(d)})*+{_quoted_open()}"


def cell_pattern(d: str) -> str:
    """One raw cell per match; group 1 is the cell with its quotes."""
    e = _esc(d)
    return f"(?:\\A|(?<={e}))({_quoted_closed()}[^{e}]*+|{_quoted_open()}|[^{e}]*+)(?:{e}|\\z)"


def _by_delimiter(delim: Column, make, candidates) -> Column:
    expr = None
    for d in candidates:
        branch = make(d)
        expr = F.when(delim == d, branch) if expr is None else expr.when(delim == d, branch)
    return expr


def ends_open(text: Column, delim: Column, candidates=DELIMITERS) -> Column:
    """Whether ``text``, read from a record start, ends inside quotes.  Text
    without a quote character never does, and skips the expression."""
    return F.when(~text.contains('"'), F.lit(False)).otherwise(
        _by_delimiter(delim, lambda d: text.rlike(open_pattern(d)), candidates))


def raw_cells(text: Column, delim: Column, candidates=DELIMITERS) -> Column:
    # An unclosed quote runs to the end; closed there, it is a cell like others.
    text = F.when(ends_open(text, delim, candidates), F.concat(text, F.lit('"'))).otherwise(text)
    return _by_delimiter(delim, lambda d: F.regexp_extract_all(text, F.lit(cell_pattern(d)), 1), candidates)


def unquote(raw: Column) -> Column:
    """Cell text of a raw cell: enclosing quotes removed, doubled quotes
    made single, text after a closing quote kept."""
    body = F.regexp_extract(raw, r'(?s)\A"((?:[^"]++|"")*+)', 1)
    tail = F.regexp_extract(raw, r'(?s)\A"(?:[^"]++|"")*+"(.*)\z', 1)
    return F.when(raw.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(raw)


def split_cells(text: Column, delim: Column, candidates=DELIMITERS) -> Column:
    """``array<string>`` of the cells of a record.  A record without a quote
    character is split on the delimiter directly."""
    plain = _by_delimiter(delim, lambda d: F.split(text, _esc(d), -1), candidates)
    return F.when(~text.contains('"'), plain).otherwise(F.transform(raw_cells(text, delim, candidates), unquote))


# --- the two-level scan ---------------------------------------------------------

def _compose_state(start: Column, last_const: Column, nots_before: Column) -> Column:
    """State after a run of line functions, given the start state.

    ``last_const`` is a struct ``(k, v)`` for the last constant function in
    the run (``k`` its inclusive negation count), or null; ``nots_before`` is
    the number of negations in the run.
    """
    from_start = (start.cast("int") + nots_before) % 2 == 1
    from_const = (last_const["v"].cast("int") + (nots_before - last_const["k"])) % 2 == 1
    return F.when(last_const.isNull(), from_start).otherwise(from_const)


def block_of(line_no: Column, block_lines: int = BLOCK_LINES) -> Column:
    return F.floor(line_no / F.lit(block_lines)).cast("long")


def scan_lines(lines: DataFrame, delimiters: DataFrame, block_lines: int = BLOCK_LINES, candidates=DELIMITERS) -> DataFrame:
    """Each line with its quote state and its running counts inside its block,
    for both states that the block may begin in."""
    blk = block_of(F.col("line_no"), block_lines).alias("blk")
    # Joined on the block too, so that no task gets all lines of a large file.
    per_block = lines.select("file_id", blk).distinct().join(delimiters, "file_id")
    # Repeated deliveries lie side by side in their block, so they need no
    # shuffle of their own.
    w_copies = Window.partitionBy("file_id", "blk").orderBy("line_no", "line")
    copied = F.lag(F.struct("line_no", "line")).over(w_copies).eqNullSafe(F.struct("line_no", "line"))
    base = (lines.select("file_id", "line_no", "line", blk).join(per_block, ["file_id", "blk"])
            .withColumn("_copied", copied).where(~F.col("_copied"))
            .select("file_id", "line_no", "blk", "delimiter",
                    clean_line(F.col("line"), F.col("line_no")).alias("text")))
    o0 = ends_open(F.col("text"), F.col("delimiter"), candidates)
    o1 = F.when(~F.col("text").contains('"'), F.lit(True)).otherwise(
        ends_open(F.concat(F.lit('"'), F.col("text")), F.col("delimiter"), candidates))
    fn = base.withColumn("o0", o0).withColumn("o1", o1)
    fn = (fn.withColumn("is_const", F.col("o0") == F.col("o1"))
            .withColumn("is_not", F.col("o0") & ~F.col("o1")))

    w_in = Window.partitionBy("file_id", "blk").orderBy("line_no")
    w_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nots_upto = F.sum(F.col("is_not").cast("int")).over(w_upto)
    scan = fn.withColumn("nots_upto", nots_upto)
    scan = (scan.withColumn("nots_before", F.col("nots_upto") - F.col("is_not").cast("int"))
                .withColumn("last_const", F.last(
                    F.when(F.col("is_const"), F.struct(F.col("nots_upto").alias("k"), F.col("o0").alias("v"))),
                    ignorenulls=True).over(w_before)))
    # Start state of each line for a closed (a) and an open (b) block start.
    scan = (scan.withColumn("sa", _compose_state(F.lit(False), F.col("last_const"), F.col("nots_before")))
                .withColumn("sb", _compose_state(F.lit(True), F.col("last_const"), F.col("nots_before"))))
    nonempty = F.col("text") != ""
    scan = (scan.withColumn("fa", (~F.col("sa") & nonempty).cast("int"))
                .withColumn("fb", (~F.col("sb") & nonempty).cast("int")))
    scan = (scan.withColumn("ca", F.coalesce(F.sum("fa").over(w_before), F.lit(0)))
                .withColumn("cb", F.coalesce(F.sum("fb").over(w_before), F.lit(0)))
                .withColumn("la", F.max(F.when(~F.col("sa"), F.col("line_no"))).over(w_upto))
                .withColumn("lb", F.max(F.when(~F.col("sb"), F.col("line_no"))).over(w_upto))
                .withColumn("ea", F.when(F.col("sa"), F.col("o1")).otherwise(F.col("o0")))
                .withColumn("eb", F.when(F.col("sb"), F.col("o1")).otherwise(F.col("o0"))))
    return scan.select("file_id", "blk", "line_no", "text", "delimiter", *[x + y for x in "sfcle" for y in "ab"])


def block_summaries(scan: DataFrame) -> DataFrame:
    """What each block does to the quote state, and how many records begin in
    it: for a block that begins outside quotes (``a``, ``na``, ``lla``) and for
    one that begins inside (``b``, ``nb``, ``llb``).  Summaries of consecutive
    blocks combine, so a block is scanned once however many follow."""
    return scan.groupBy("file_id", "blk").agg(
        F.max_by("ea", "line_no").alias("a"), F.max_by("eb", "line_no").alias("b"),
        F.sum("fa").alias("na"), F.sum("fb").alias("nb"),
        F.max(F.when(~F.col("sa"), F.col("line_no"))).alias("lla"),
        F.max(F.when(~F.col("sb"), F.col("line_no"))).alias("llb"))


def block_starts(summary: DataFrame) -> DataFrame:
    """Combine a file's block summaries in order: ``S``, whether each block
    begins inside quotes, ``C``, the records before it, ``L``, where the last of
    those begins, and ``n_here``, the records that begin in it."""
    b_is_const = F.col("a") == F.col("b")
    b_is_not = F.col("a") & ~F.col("b")
    wf = Window.partitionBy("file_id").orderBy("blk")
    wf_before = wf.rowsBetween(Window.unboundedPreceding, -1)
    wf_upto = wf.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pre = (summary.withColumn("b_not", b_is_not.cast("int"))
                  .withColumn("b_nots_upto", F.sum("b_not").over(wf_upto)))
    pre = (pre.withColumn("b_last_const", F.last(
                   F.when(b_is_const, F.struct(F.col("b_nots_upto").alias("k"), F.col("a").alias("v"))),
                   ignorenulls=True).over(wf_before))
              .withColumn("S", _compose_state(F.lit(False), F.col("b_last_const"),
                                              F.col("b_nots_upto") - F.col("b_not"))))
    pre = (pre.withColumn("n_here", F.when(F.col("S"), F.col("nb")).otherwise(F.col("na")))
              .withColumn("l_here", F.when(F.col("S"), F.col("llb")).otherwise(F.col("lla"))))
    return (pre.withColumn("C", F.coalesce(F.sum("n_here").over(wf_before), F.lit(0)))
              .withColumn("L", F.max("l_here").over(wf_before))
              .select("file_id", "blk", "S", "C", "L", "n_here"))


def large_records(lined: DataFrame, max_chars: int) -> DataFrame:
    """``(file_id, start_line, n_lines, n_chars)`` of records longer than
    ``max_chars``, known from the lengths of their lines alone."""
    return (lined.where(F.col("s") | F.col("e")).groupBy("file_id", "start_line")
            .agg(F.count("*").alias("n_lines"), F.sum(F.length("text").cast("long") + 1).alias("n_chars")).where(F.col("n_chars") > max_chars))


def records(lines: DataFrame, delimiters: DataFrame, block_lines: int = BLOCK_LINES, candidates=DELIMITERS,
            cached: list | None = None, oversized: list | None = None, max_chars: int = MAX_RECORD_CHARS) -> DataFrame:
    """Records of every file: ``(file_id, ordinal, start_line, text, delimiter)``.

    ``ordinal`` numbers the non-empty records of a file from 0 in file order
    (0 is the header).  Empty records are left out.  ``lines`` may hold
    repeated deliveries; ``delimiters`` has one row per file.

    An unclosed quote makes the rest of its file one record.  A file with a
    record of more than ``max_chars`` characters has no records here; the table
    of such records (see :func:`large_records`) is appended to ``oversized``.

    The windowed line scan feeds both the block summaries and the final
    per-line states, so it is persisted; when ``cached`` is given the
    persisted frame is appended to it for the caller to release once the
    records are materialised.
    """
    scan = scan_lines(lines, delimiters, block_lines, candidates)
    if cached is not None:
        # Filled by one pass before the consumers below (block summaries
        # and per-line states, for single- and multi-line records) are
        # planned; concurrent consumers would otherwise each compute it.
        scan = scan.persist()
        scan.count()
        cached.append(scan)
    starts = block_starts(block_summaries(scan)).drop("n_here")
    lined = scan.join(starts, ["file_id", "blk"])
    S = F.col("S")
    lined = lined.select(
        "file_id", "blk", "line_no", "text", "delimiter",
        F.when(S, F.col("sb")).otherwise(F.col("sa")).alias("s"),
        F.when(S, F.col("eb")).otherwise(F.col("ea")).alias("e"),
        (F.col("C") + F.when(S, F.col("cb")).otherwise(F.col("ca"))).alias("ordinal"),
        F.coalesce(F.when(S, F.col("lb")).otherwise(F.col("la")), F.col("L")).alias("start_line"))

    large = large_records(lined, max_chars)
    if cached is not None:
        # There are hardly ever any; the optimizer drops a join with none.
        large = large.limit(0) if large.isEmpty() else materialize(large, "large_records")
    # By blocks, so that no task gets all lines of a large file.
    unread = starts.select("file_id", "blk").join(large.select("file_id"), "file_id", "left_semi")
    lined = lined.join(unread, ["file_id", "blk"], "left_anti")
    if oversized is not None:
        oversized.append(large)

    single = (lined.where(~F.col("s") & ~F.col("e") & (F.col("text") != ""))
                   .select("file_id", "ordinal", F.col("line_no").alias("start_line"), "text", "delimiter"))
    multi = (lined.where(F.col("s") | F.col("e"))
                  .groupBy("file_id", "start_line")
                  .agg(F.max(F.when(F.col("line_no") == F.col("start_line"), F.col("ordinal"))).alias("ordinal"),
                       F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
                       F.first("delimiter").alias("delimiter"))
                  .select("file_id", "ordinal", "start_line",
                          F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"), "delimiter"))
    return single.unionByName(multi)


def parsed_records(lines: DataFrame, delimiters: DataFrame, block_lines: int = BLOCK_LINES,
                   candidates=DELIMITERS, cached: list | None = None, oversized: list | None = None,
                   max_chars: int = MAX_RECORD_CHARS) -> DataFrame:
    """Records with their raw cells: ``(file_id, ordinal, start_line, cells)``."""
    recs = records(lines, delimiters, block_lines, candidates, cached, oversized, max_chars)
    return recs.select("file_id", "ordinal", "start_line",
                       split_cells(F.col("text"), F.col("delimiter"), candidates).alias("cells"))


def headers(parsed: DataFrame) -> DataFrame:
    """``(file_id, header, n_columns)`` from each file's first record."""
    return (parsed.where(F.col("ordinal") == 0)
                  .select("file_id", F.col("cells").alias("header"),
                          F.size("cells").cast("int").alias("n_columns")))


def data_records(parsed: DataFrame) -> DataFrame:
    """Data records with ``record_no`` from 0: ``(file_id, record_no, start_line, cells)``."""
    return (parsed.where(F.col("ordinal") > 0)
                  .select("file_id", (F.col("ordinal") - 1).cast("long").alias("record_no"),
                          "start_line", "cells"))


def with_file_facts(recs: DataFrame, facts: DataFrame) -> DataFrame:
    """Join data records, in any form with ``record_no``, to a table with one
    row per file.  The join is on blocks of records, so that a large file is
    spread over many tasks."""
    blk = F.floor(F.col("record_no") / F.lit(BLOCK_LINES)).alias("_blk")
    per_block = recs.select("file_id", blk).distinct().join(facts, "file_id")
    return recs.select("*", blk).join(per_block, ["file_id", "_blk"]).drop("_blk")


def missing_to_null_cell(v: Column) -> Column:
    return F.when(~v.isin(*MISSING_TOKENS), v)


def cells(parsed: DataFrame, accepted: DataFrame | None = None, types: DataFrame | None = None) -> DataFrame:
    """One row per data record and header column:
    ``(file_id, record_no, column_no, column_name, value)``.

    Missing cells are null, extra cells are dropped, and missing-value tokens
    become null.  ``accepted`` keeps its files only, and ``types`` adds each
    column's ``data_type``; both meet whole records by blocks, so that no join
    brings all cells of a large file or column together.
    """
    facts = headers(parsed).where(F.col("n_columns") > 0)
    if accepted is not None:
        facts = facts.join(accepted.select("file_id"), "file_id", "left_semi")
    if types is not None:
        per_file = types.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("column_no", "data_type"))).alias("_types"))
        facts = facts.join(per_file, "file_id")
    idx = F.sequence(F.lit(0), F.col("n_columns") - 1)
    zipped = F.transform(idx, lambda i: F.struct(
        i.cast("int").alias("column_no"),
        F.element_at(F.col("header"), i + 1).alias("column_name"),
        missing_to_null_cell(F.get(F.col("cells"), i)).alias("value"),
        *([F.get(F.col("_types"), i)["data_type"].alias("data_type")] if types is not None else [])))
    return with_file_facts(data_records(parsed), facts).select("file_id", "record_no", F.inline(zipped))
