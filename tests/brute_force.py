"""Plain-Python versions of the file-parsing rules, used as test oracles.

They read whole files in memory, character by character, which is only
reasonable for the small tables the tests use.
"""

from __future__ import annotations

from collections import defaultdict

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def file_texts(rows):
    """``{file_id: [line, ...]}`` in line order, copies dropped, cleaned."""
    by_file = defaultdict(dict)
    for file_id, line_no, line in rows:
        by_file[file_id][line_no] = line
    out = {}
    for f, lines in by_file.items():
        if 0 not in lines:
            continue
        ordered = []
        for n in sorted(lines):
            t = lines[n]
            if t.endswith("\r"):
                t = t[:-1]
            if n == 0 and t.startswith("﻿"):
                t = t[1:]
            ordered.append(t)
        out[f] = ordered
    return out


def delimiter(header: str, candidates=(",", ";", "\t", "|")) -> str:
    best, best_n = candidates[0], 0
    for d in candidates:
        n = header.count(d)
        if n > best_n:
            best, best_n = d, n
    return best


def split_records(lines, d):
    """Records as lists of cells, with the state machine of the rules."""
    text = "\n".join(lines)
    records, cells, cur = [], [], []
    state = "start"  # start | unquoted | quoted | quote_in_quoted
    i = 0
    while i < len(text):
        ch = text[i]
        if state == "quoted":
            if ch == '"':
                state = "quote_in_quoted"
            else:
                cur.append(ch)
        elif state == "quote_in_quoted":
            if ch == '"':
                cur.append('"')
                state = "quoted"
            elif ch == d:
                cells.append("".join(cur)); cur = []; state = "start"
            elif ch == "\n":
                cells.append("".join(cur)); cur = []
                records.append(cells); cells = []; state = "start"
            else:
                cur.append(ch); state = "unquoted"
        else:
            if ch == d:
                cells.append("".join(cur)); cur = []; state = "start"
            elif ch == "\n":
                cells.append("".join(cur)); cur = []
                records.append(cells); cells = []; state = "start"
            elif ch == '"' and state == "start":
                state = "quoted"
            else:
                cur.append(ch); state = "unquoted"
        i += 1
    cells.append("".join(cur))
    records.append(cells)
    return [r for r in records if r != [""]]


def parse_files(rows):
    """``{file_id: (delimiter, header, data_records)}``."""
    out = {}
    for f, lines in file_texts(rows).items():
        d = delimiter(lines[0])
        recs = split_records(lines, d)
        if not recs:
            out[f] = (d, [], [])
            continue
        out[f] = (d, recs[0], recs[1:])
    return out


def cells_rows(rows):
    """Rows ``(file_id, record_no, column_no, column_name, value)``."""
    result = []
    for f, (_, header, data) in parse_files(rows).items():
        for r, rec in enumerate(data):
            for j, name in enumerate(header):
                v = rec[j] if j < len(rec) else None
                if v is not None and v in MISSING:
                    v = None
                result.append((f, r, j, name, v))
    return result


INT_RE = r"[+-]?[0-9]+"
NUM_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
BOOLS = {"True", "False", "TRUE", "FALSE", "true", "false"}


def infer_type(values):
    import re
    vals = [v for v in values if v is not None]
    if not vals:
        return "double"
    if all(re.fullmatch(INT_RE, v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(NUM_RE, v) for v in vals):
        return "double"
    if all(v in BOOLS for v in vals):
        return "boolean"
    return "string"


def quantile(sorted_vals, p):
    pos = (len(sorted_vals) - 1) * p
    lo = int(pos // 1)
    hi = min(lo + 1, len(sorted_vals) - 1)
    w = pos - lo
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * w


def typed_table(header, data):
    """Columns as lists of cells (padded, missing as None) and their types."""
    cols = []
    for j in range(len(header)):
        col = []
        for rec in data:
            v = rec[j] if j < len(rec) else None
            col.append(None if v is None or v in MISSING else v)
        cols.append(col)
    return cols, [infer_type(col) for col in cols]


def typed_key(v, t):
    if v is None:
        return None
    if t in ("bigint", "double"):
        return float(v) + 0.0
    if t == "boolean":
        return v in ("True", "TRUE", "true")
    return v


def file_plans(rows, accepted):
    """``(file_id, step, column_no, column_name, action, affected)``."""
    out = []
    for f, (_, header, data) in parse_files(rows).items():
        if f not in accepted:
            continue
        cols, types = typed_table(header, data)
        steps = []
        for j, col in enumerate(cols):
            n = sum(v is None for v in col)
            if n:
                steps.append((j, header[j], "fill_mean" if types[j] in ("bigint", "double") else "fill_mode", n))
        keys = [tuple(typed_key(cols[j][i], types[j]) for j in range(len(cols))) for i in range(len(data))]
        dups = len(keys) - len(set(keys))
        if dups:
            steps.append((None, None, "remove_duplicates", dups))
        for j, col in enumerate(cols):
            if types[j] not in ("bigint", "double"):
                continue
            vals = sorted(float(v) for v in col if v is not None)
            if not vals:
                continue
            q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            n = sum(v < lo or v > hi for v in vals)
            if n:
                steps.append((j, header[j], "remove_outliers", n))
        for i, (j, name, action, n) in enumerate(steps, 1):
            out.append((f, i, j, name, action, n))
    return out


# --- cleaning plans on an in-memory table ---------------------------------------

def _is_num(v):
    return v is not None


def table_rows(df, order_by):
    """Rows of a small Spark DataFrame as dicts, NaN as None, in order."""
    out = []
    for r in df.collect():
        d = r.asDict()
        for k, v in d.items():
            if isinstance(v, float) and v != v:
                d[k] = None
        out.append(d)
    return sorted(out, key=lambda d: d[order_by])


def suggest(rows, columns, numeric):
    steps = []
    for c in columns:
        n = sum(r[c] is None for r in rows)
        if n:
            steps.append(("fill_mean" if c in numeric else "fill_mode", c, n))
    keys = [tuple(r[c] for c in columns) for r in rows]
    dups = len(keys) - len(set(keys))
    if dups:
        steps.append(("remove_duplicates", None, dups))
    for c in columns:
        if c not in numeric:
            continue
        vals = sorted(float(r[c]) for r in rows if r[c] is not None)
        if not vals:
            continue
        q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        n = sum(v < lo or v > hi for v in vals)
        if n:
            steps.append(("remove_outliers", c, n))
    return steps


def apply(rows, columns, steps, order_by):
    """Apply steps in order, each statistic from the current rows; returns
    the rows and an audit ``(action, column, before, after, changed, fill)``."""
    rows = [dict(r) for r in rows]
    audit = []
    for action, c, _ in steps:
        before = len(rows)
        changed, fill = 0, None
        if action == "fill_mean":
            vals = [float(r[c]) for r in rows if r[c] is not None]
            fill = sum(vals) / len(vals) if vals else None
            for r in rows:
                if r[c] is None and fill is not None:
                    r[c] = fill
                    changed += 1
                elif r[c] is not None:
                    r[c] = float(r[c])
        elif action == "fill_mode":
            counts = {}
            for r in rows:
                if r[c] is not None:
                    counts[r[c]] = counts.get(r[c], 0) + 1
            if counts:
                fill = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
                for r in rows:
                    if r[c] is None:
                        r[c] = fill
                        changed += 1
        elif action == "remove_duplicates":
            seen, kept = set(), []
            for r in sorted(rows, key=lambda d: d[order_by]):
                k = tuple(r[x] for x in columns)
                if k not in seen:
                    seen.add(k)
                    kept.append(r)
            rows = kept
        elif action == "remove_outliers":
            vals = sorted(float(r[c]) for r in rows if r[c] is not None)
            if vals:
                q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
                lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
                rows = [r for r in rows if r[c] is None or lo <= float(r[c]) <= hi]
        audit.append((action, c, before, len(rows), changed, fill))
    return rows, audit


def manifest(rows, uploads):
    """``{file_id: (delimiter, n_rows, n_columns)}`` for accepted uploads."""
    parsed = parse_files(rows)
    out = {}
    for file_id, title in uploads:
        if title.endswith(".csv") and file_id in parsed:
            d, header, data = parsed[file_id]
            out[file_id] = (d, len(data), len(header))
    return out


def file_profiles(rows, uploads):
    out = {}
    man = manifest(rows, uploads)
    parsed = parse_files(rows)
    for f, (d, n, k) in man.items():
        _, header, data = parsed[f]
        cols, _ = typed_table(header, data)
        recs = [tuple(col[i] for col in cols) for i in range(len(data))]
        nulls = sum(v is None for col in cols for v in col)
        out[f] = (n, k, nulls, n - len(set(recs)))
    return out


def inferred_types(rows):
    out = {}
    for f, (_, header, data) in parse_files(rows).items():
        cols, types = typed_table(header, data)
        for j, name in enumerate(header):
            out[(f, j)] = (name, types[j], sum(v is not None for v in cols[j]))
    return out


def malformed(rows):
    out = set()
    for f, (_, header, data) in parse_files(rows).items():
        for r, rec in enumerate(data):
            if len(rec) != len(header):
                out.add((f, r, len(rec), len(header)))
    return out


def auto_clean(rows, accepted, removed=None):
    """``{file_id: (n_rows_after, [(step, action, before, after), ...])}``;
    ``removed`` gets ``(file_id, record_no, step, action, column_no)``."""
    out = {}
    plans = {}
    for f, step, j, name, action, n in file_plans(rows, accepted):
        plans.setdefault(f, []).append((step, j, action))
    for f, (_, header, data) in parse_files(rows).items():
        if f not in accepted:
            continue
        cols, types = typed_table(header, data)
        recs = [list(col[i] for col in cols) for i in range(len(data))]
        nums = [[float(v) if (v is not None and types[j] in ("bigint", "double")) else None
                 for j, v in enumerate(r)] for r in recs]
        ids = list(range(len(recs)))
        audit = []
        for step, j, action in plans.get(f, []):
            before, had = len(ids), ids
            if action == "fill_mean":
                vals = [nums[i][j] for i in ids if nums[i][j] is not None]
                mean = sum(vals) / len(vals) if vals else None
                for i in ids:
                    if recs[i][j] is None and mean is not None:
                        recs[i][j] = repr(mean)
                        nums[i][j] = mean
                types[j] = "double"
            elif action == "fill_mode":
                counts = {}
                for i in ids:
                    if recs[i][j] is not None:
                        counts[recs[i][j]] = counts.get(recs[i][j], 0) + 1
                if counts:
                    mode = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
                    for i in ids:
                        if recs[i][j] is None:
                            recs[i][j] = mode
            elif action == "remove_duplicates":
                seen, kept = set(), []
                for i in ids:
                    key = tuple(nums[i][c] if types[c] in ("bigint", "double") else typed_key(recs[i][c], types[c])
                                for c in range(len(cols)))
                    if key not in seen:
                        seen.add(key)
                        kept.append(i)
                ids = kept
            elif action == "remove_outliers":
                vals = sorted(nums[i][j] for i in ids if nums[i][j] is not None)
                if vals:
                    q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
                    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
                    ids = [i for i in ids if nums[i][j] is None or lo <= nums[i][j] <= hi]
            audit.append((step, action, before, len(ids)))
            if removed is not None:
                removed += [(f, i, step, action, None if action == "remove_duplicates" else j) for i in sorted({*had} - {*ids})]
        out[f] = (len(ids), audit)
    return out


CLEAN = {"remove_nulls", "fill_mean", "fill_median", "fill_mode", "remove_duplicates", "remove_outliers"}
COLUMN = {"rename", "delete", "convert_numeric", "convert_datetime", "replace_values"}


def validate_requests(requests, rows, uploads):
    """``{request_id: (file_id, reason)}`` by the request rules."""
    man = manifest(rows, uploads)
    parsed = parse_files(rows)
    types = inferred_types(rows)
    out = {}
    for r in requests:
        if r["request_id"] in out:
            continue
        f, form, action, col = r["file_id"], r["form"], r["action"], r["column_name"]
        if f not in man:
            reason = "unknown_file"
        else:
            header = parsed[f][1]
            first = {}
            for j, name in enumerate(header):
                first.setdefault(name, j)
            if not ((form == "clean" and action in CLEAN) or (form == "column" and action in COLUMN)
                    or form == "delete_row"):
                reason = "bad_action"
            elif form in ("clean", "column") and col not in first:
                reason = "unknown_column"
            elif form == "column" and action == "rename" and (
                    r["new_name"] is None or not r["new_name"].strip() or r["new_name"] in first):
                reason = "bad_name"
            elif form == "column" and action == "delete" and man[f][2] == 1:
                reason = "last_column"
            elif form == "clean" and action in ("fill_mean", "fill_median", "remove_outliers") and \
                    types.get((f, first[col]), (None, "double"))[1] not in ("bigint", "double"):
                reason = "not_numeric"
            elif form == "delete_row" and (r["row_index"] is None or not 0 <= r["row_index"] < man[f][1]):
                reason = "row_out_of_range"
            else:
                reason = "ok"
        out[r["request_id"]] = (f, reason)
    return out


def resolve_pages(views, rows, uploads):
    import math
    import re
    man = manifest(rows, uploads)
    out = {}
    for v in views:
        f = v["file_id"]
        if f not in man or v["view_id"] in out:
            continue
        n = man[f][1]
        pages = max(1, math.ceil(n / 50))
        p = v["page_param"]
        t = p.strip(" \t\n\r\x0b\x0c") if p is not None else None
        page = int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) else 1
        if page < 1 or page > pages:
            page = pages
        start = 0 if n == 0 else (page - 1) * 50 + 1
        end = 0 if n == 0 else min(page * 50, n)
        out[v["view_id"]] = (f, page, pages, start, end)
    return out
