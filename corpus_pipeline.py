"""A training corpus from raw documents: five stages, each over what the last kept.

``run`` applies them to the ``documents`` of a folder of tables; each stage is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scrubframe.llm import contamination, jobs, quality, secrets, similar, tokens
from scrubframe.session import materialize, new_output_path
from scrubframe.sources.tables import load

#: Documents less likely than this to be of good quality go.
LEAST_QUALITY = 0.3


def _row():
    """A key of each row's id and text, for tables where ids are missing or repeat."""
    return F.xxhash64("doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels all stay."""
    model = quality.train(docs, load(spark, data_dir, "labels"), F.lit(True))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return quality.score(whole, model).filter(F.col("score") >= LEAST_QUALITY).select("doc.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of a written table as ``doc``, each with a ``number`` made of
    its file and its place there: the same in every scan, however Spark splits
    the files."""
    rows = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    # One row per file, of which Spark's driver keeps a list anyway.
    files = materialize(rows.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("nth")), "corpus-files")
    return rows.join(F.broadcast(files), "file").select((F.shiftleft(F.col("nth").cast("long"), 40) + F.col("place")).alias("number"), "doc")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group of near-equal texts.

    Shingles have five words and link from a similarity of 0.8.  Documents
    without words stay.  Rows are told apart by their place in ``docs``, which
    has to be a written table, as ids may be missing or repeat.
    """
    rows = _numbered(docs)
    groups = materialize(similar.similar_groups(rows.select(F.col("number").alias("doc_id"), "doc.text"), k=5, percent=80)
                         .select(F.col("doc_id").alias("number"), "component_id"), "corpus-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))
    kept = (groups.join(rows.select("number", "doc.doc_id"), "number")
            .groupBy("component_id").agg(first.alias("first")).select("first.number"))
    copies = groups.join(kept, "number", "left_anti").select("number")
    return rows.join(copies, "number", "left_anti").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or of
    which an item of fewer words makes up more than half."""
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    # An item's id may repeat with another text.
    items = load(spark, data_dir, "benchmark").filter("item_id IS NOT NULL").select(F.xxhash64("item_id", "text").alias("item_id"), "text")
    short = items.select("item_id", words.alias("n_item")).filter("n_item < 10").distinct()
    found = contamination.find_passages(docs.select(_row().alias("row"), "text"), items, key="row")
    hit = (found.filter("n_hit > 0").select("row", "n_words", F.explode("items").alias("item_id")).join(F.broadcast(short), "item_id", "left")
           .filter("n_item IS NULL OR 2 * n_item > n_words").select(F.col("row").alias("hit_row")).distinct())
    return docs.join(hit, F.xxhash64(docs["doc_id"], docs["text"]) == hit["hit_row"], "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew.

    Null texts stay null.
    """
    whole = docs.select(F.struct("*").alias("doc"), _row().alias("row"), "text")
    found = secrets.scan_versions(whole, new_output_path(spark, "secret-ledger"), key="row").filter(F.size("findings") > 0)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return (secrets.redact(whole, found.dropDuplicates(["row"]), key="row")
            .select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns]))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of what is left."""
    return tokens.encode_texts(docs, jobs.rank_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_passages", drop_benchmark_text),
    ("secrets", remove_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
