"""Secret scans of versioned texts with an incremental ledger of blobs.

Each version of a text is addressed by the SHA-256 of its content.  The ledger
is a Parquet table with a row per blob and pass: which rule versions the pass
ran over the blob, and what they found.  A scan runs only the rules that a blob
has not met yet, on one copy of it, and joins the findings back to every
version that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from scrubframe.llm.words import LOWER
from scrubframe.session import path_exists

FINDINGS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """One kind of secret: matches of ``pattern`` whose ``group`` has ``least``
    characters or more.  ``any_case`` treats A-Z as a-z."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def version(self) -> str:
        """Changes with anything that can change what the rule finds."""
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern)

    def find(self, text: str, lowered: str) -> Iterator[tuple[int, int]]:
        for m in self.compiled.finditer(lowered if self.any_case else text):
            if len(m[self.group]) >= self.least:
                yield m.span()


#: What may stand between the lines of a key: white space, also as written in a
#: string, and the marks of quotes, comments and joined strings.
_GAP = r"""(?:[\s"'>#*,+|]|\\[rnt])"""
#: A private key through its END line.  Where that is missing, through the lines
#: of its base64 text, with any header lines before them and a short last one.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:(?s:(?!-----BEGIN ).)*?-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{_GAP}*+[A-Za-z][A-Za-z-]*+:\x20[^\n\\]*+)*+(?:{_GAP}++[A-Za-z0-9+/]{{32,}}+={{0,2}})++"
    rf"(?:{_GAP}++[A-Za-z0-9+/]++(?:=|(?=[\x20\t\r\"']*(?:[\n\\]|\Z)))=?)?|)")

#: The order of the kinds is the order of spans that start together.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login_url", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
)


def find_secrets(text: str, rules: Sequence[Rule] = RULES) -> list[dict]:
    """Every finding in one text, by kind and place; offsets count code points."""
    lowered = text.encode("utf-8", "surrogatepass").translate(LOWER.tobytes()).decode("utf-8", "surrogatepass")
    return [{"kind": r.kind, "start": a, "end": b} for r in rules for a, b in r.find(text, lowered)]


def _scanner(rules: Sequence[Rule]):
    by_version = {r.version: r for r in rules}
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [find_secrets(text.as_py(), [by_version[v] for v in versions.as_py()])
                     for text, versions in zip(b["content"], b["rules"])]
            yield pa.RecordBatch.from_arrays([b["blob"], b["rules"], pa.array(found, kind)], ["blob", "rules", "findings"])

    return scan


def scan_versions(versions: DataFrame, ledger: str, key: str = "doc_id", content: str = "text",
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets of every version.

    ``versions`` has a row per stored version, told apart by ``key``; a null
    ``content`` counts as empty.  ``ledger`` is a folder every executor can
    reach; what earlier scans left there is not scanned again, and this scan
    appends what it had to add.  Returns ``key`` and ``findings``, a row per
    row of ``versions``, empty where nothing was found.  Repeated rows, null
    keys and an empty table are fine; other columns are ignored.
    """
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(r.version) for r in rules])
    text = F.coalesce(F.col(f"`{content}`"), F.lit(""))
    rows = versions.select(F.col(f"`{key}`").alias("key"), text.alias("content"),
                           F.unhex(F.sha2(text, 256)).alias("blob"))
    todo = rows.groupBy("blob").agg(F.min("key").alias("owner")).withColumn("rules", wanted)
    if path_exists(spark, ledger):
        seen = (spark.read.parquet(ledger).groupBy("blob")
                .agg(F.flatten(F.collect_set("rules")).alias("seen")))
        todo = (todo.join(seen, "blob", "left")
                .withColumn("rules", F.array_except("rules", F.coalesce("seen", F.array().cast("array<string>"))))
                .filter(F.size("rules") > 0).drop("seen"))
    # The owner is part of the join key, so that the copies of one blob are
    # neither scanned nor gathered in one task.
    (rows.alias("r").join(todo.alias("t"), (F.col("r.blob") == F.col("t.blob")) & F.col("r.key").eqNullSafe(F.col("t.owner")))
     .select("t.blob", "t.rules", "r.content")
     .mapInArrow(_scanner(rules), f"blob binary, rules array<string>, findings {FINDINGS}")
     .dropDuplicates(["blob"])   # the owner's row may be repeated
     .write.mode("append").parquet(ledger))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    # What an earlier version of a rule found does not count.
    version = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    found = (spark.read.parquet(ledger).filter(F.size("findings") > 0)
             .select("blob", "rules", F.explode("findings").alias("f")).filter(F.array_contains("rules", F.try_element_at(version, F.col("f.kind"))))
             .groupBy("blob").agg(F.collect_set("f").alias("findings")))
    place = F.transform("findings", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(kinds, f["kind"]).alias("nth"), f["end"].alias("end"), f["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(place), lambda f: F.struct(
        f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return (rows.select("key", "blob").join(found, "blob", "left")
            .select(F.col("key").alias(key),
                    F.coalesce(F.when(F.col("findings").isNotNull(), ordered), F.array().cast(FINDINGS)).alias("findings")))


def redact(versions: DataFrame, findings: DataFrame, key: str = "doc_id", content: str = "text", mark: str = "[removed]") -> DataFrame:
    """``versions`` with every stretch that ``findings`` covers replaced by
    ``mark``; ``findings`` has a row per ``key`` at most.  Rows without
    findings, null keys among them, are returned as they are."""
    text = F.col(f"`{content}`")
    # Walk over the spans by place, with the text so far and where it ends.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda s, f: F.struct(
        F.when(f["start"] >= s["at"], F.concat(s["out"], F.substring(text, s["at"] + 1, f["start"] - s["at"]), F.lit(mark))).otherwise(s["out"]).alias("out"),
        F.greatest(s["at"], f["end"]).alias("at"))
    clean = F.aggregate("findings", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return (versions.join(findings.select(key, "findings"), key, "left")
            .withColumn(content, F.when(F.col("findings").isNull(), text).otherwise(clean)).drop("findings"))
