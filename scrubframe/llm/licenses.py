"""License notices in texts, found by diagonal voting.

Every run of three words of a document is joined to the places where license
templates have the same run.  Each match votes for a diagonal: the document's
position less the template's.  A copied notice piles its votes on one diagonal,
and an edited copy on a few neighbouring ones, which are merged.  Matches with few
template words between them are one span, so that an excerpt of a notice counts;
a span is verified by the share of its words that the matches cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from scrubframe.llm import notices, words as W

GRAM = 3
#: More template words than this without a match end a span.
GAP = 8


@dataclass(frozen=True)
class Template:
    """A license's wording.  ``exact`` ones count only whole and word for word;
    of others, an excerpt of about ``shortest`` words does, or the whole if it is
    shorter, in which at least the share ``least`` of the words is the same."""

    label: str
    text: str
    exact: bool = False
    least: float = 0.8
    shortest: int = 25


#: Phrases that name a license, and whole notices.
TEMPLATES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
    Template("gpl-3", "licensed under the gnu general public license version 3", least=1.0),
    Template("gpl-2", "licensed under the gnu general public license version 2", least=1.0),
    Template("mit", notices.MIT), Template("bsd", notices.BSD), Template("isc", notices.ISC), Template("apache-2", notices.APACHE_2),
    Template("gpl", notices.GPL), Template("mpl-2", notices.MPL_2), Template("unlicense", notices.UNLICENSE),
)


def _hashes(text: str | None) -> np.ndarray:
    return W.word_hashes(W.split_words(pa.array([text], pa.string()), W.NOT_ALPHANUMERIC))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of three words: its document, place and hash."""
    for piece in (p for b in batches for p in W.pieces(b, "text", 1_000_000)):
        w = W.split_words(piece["text"], W.NOT_ALPHANUMERIC)
        fits = W.run_fits(w, GRAM)
        at = np.flatnonzero(fits)
        text_of = w.text_of()[at]
        yield pa.RecordBatch.from_arrays(
            [piece["row"].take(pa.array(text_of)), pa.array((at - w.first[:-1][text_of]).astype(np.int32)),
             pa.array(W.run_hashes(W.word_hashes(w), GRAM)[at].view(np.int64))], ["row", "at", "gram"])


LICENSES = "array<struct<label:string,phrase:boolean,start:long,share:double>>"


def find_licenses(docs: DataFrame, key: str = "doc_id", templates: tuple[Template, ...] = TEMPLATES,
                  drift: int = 2) -> DataFrame:
    """The license notices of each document that has any.

    Returns ``row`` (a hash of ``key`` and ``text``, so that repeated and null
    keys do no harm; equal rows share one answer) and ``licenses``: label,
    whether it is an exact phrase, the word it starts at and the share of its
    words that are the template's.  Diagonals of one template at most ``drift`` words
    apart are one span; those of exact phrases are never merged.  Other columns
    are ignored; null, empty and short texts have no notices, and long ones are
    searched whole.
    """
    spark = docs.sparkSession
    rows = docs.select(row_key(key).alias("row"), "text")
    places = [(int(g), n, i, t.exact, len(h)) for n, t in enumerate(templates) for h in [_hashes(t.text)]
              for i, g in enumerate(W.run_hashes(h, GRAM).view(np.int64))]
    table = spark.createDataFrame(places, "gram long, template int, place int, exact boolean, words int")
    votes = (rows.mapInArrow(_grams, "row long, at int, gram long").join(F.broadcast(table), "gram")
             .groupBy("row", "template", "exact", "words", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    before = Window.partitionBy("row", "template").orderBy("diagonal")
    begins = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(before) > drift)
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1))))
    of_template = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("template") + 1)
    least = of_template([1.0 if t.exact else t.least for t in templates])
    shortest = F.when(F.col("exact"), F.col("words")).otherwise(F.least("words", of_template([t.shortest for t in templates])))
    # The first and last words of runs without a gap.
    edge = lambda step: F.filter("covered", lambda x, i: F.coalesce(F.abs(F.get("covered", i + step) - x) > GAP + 1, F.lit(True)))
    spans = F.transform(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last")), lambda s: F.struct(
        s["first"].alias("first"), (s["last"] - s["first"] + 1).alias("length"),
        F.size(F.filter("covered", lambda x: x.between(s["first"], s["last"]))).alias("same")))
    return (votes.withColumn("span", begins.cast("int")).withColumn("span", F.sum("span").over(before))
            .groupBy("row", "template", "exact", "words", "span")
            .agg(F.min("diagonal").alias("low"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
            .withColumn("covered", F.array_sort(covered)).select("row", "template", "exact", "words", "low", F.explode(spans).alias("s"))
            .withColumn("share", F.col("s.same") / F.col("s.length")).filter((F.col("share") >= least) & (F.col("s.length") >= least * shortest))
            .groupBy("row").agg(F.collect_set(F.struct(
                of_template([t.label for t in templates]).alias("label"), F.col("exact").alias("phrase"),
                F.greatest(F.col("low") + F.col("s.first"), F.lit(0)).cast("long").alias("start"), "share")).alias("licenses")))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in (p for b in batches for p in W.pieces(b, "text")):
        counts = W.split_words(piece["text"], W.NOT_ALPHANUMERIC).counts()
        yield pa.RecordBatch.from_arrays([piece["doc_id"], piece["row"], pa.array(counts, pa.int64())], ["doc_id", "row", "n_words"])


def count_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (as in :func:`find_licenses`) and ``n_words`` of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key("doc_id").alias("row"), "text").mapInArrow(_word_counts, f"doc_id {kind}, row long, n_words long")


def row_key(key: str):
    return F.xxhash64(F.col(f"`{key}`"), F.col("text"))
