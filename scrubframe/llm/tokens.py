"""Byte-level BPE token ids of whole texts, and the way back to bytes."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: How texts are cut before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match of SPLIT runs from such a character on into a space.
_SAFE = re.compile(r"(?<=[0-9A-Za-z.,;:!?]) ")
#: SPLIT's own white space, in runs that are too long for its look-ahead.
_WIDE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{20000,}")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a line of base64 bytes and a rank each."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("from-ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def parts(text: str, most: int = 100_000) -> Iterator[str]:
    """The text in parts of ``most`` characters or a little more, cut only
    where no token can span the cut."""
    at = 0
    while len(text) - at > most and (m := _SAFE.search(text, at + most)):
        yield text[at:m.start()]
        at = m.start()
    yield text[at:] if at else text


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """All ids of the text; strings of special tokens are ordinary text."""
    if len(text) <= 100_000:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in _WIDE.finditer(text):
        # SPLIT matches a run as one piece, but for the last character before other text.
        end = run.end() - (run.end() < len(text))
        ids += [i for part in parts(text[at:run.start()]) for i in encoding.encode_ordinary(part)]
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + [i for part in parts(text[at:]) for i in encoding.encode_ordinary(part)]


def _encoder(ranks, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        spelled = [str(i) for i in range(encoding.n_vocab)]
        for b in batches:
            for at in range(0, len(b), 256):
                piece = b.slice(at, 256)
                ids, counts, id_hash, byte_hash = [], [], [], []
                for text in piece["text"]:
                    own = encode(encoding, text.as_py() or "")
                    counts.append(len(own))
                    if digests:
                        id_hash.append(hashlib.sha256(" ".join([spelled[i] for i in own]).encode()).hexdigest())
                        byte_hash.append(hashlib.sha256(encoding.decode_bytes(own)).hexdigest())
                    else:
                        ids.append(own)
                columns = [pa.array(id_hash, pa.string()), pa.array(byte_hash, pa.string())] if digests else [pa.array(ids, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [piece["key"], pa.array(counts, pa.int64()), *columns],
                    ["key", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids"])])

    return run


def _broadcast_ranks(docs: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` of every row's whole ``text``.

    ``rank_file`` is read where the job is started and sent to the executors.
    A null or empty text has no ids; repeated rows are encoded one by one and
    other columns are ignored.
    """
    return _encoded(docs, rank_file, key, False, "ids array<int>")


def token_digests(docs: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens``, and SHA-256 of the ids (decimal, joined by spaces)
    and of the bytes they decode to: a record of an encoding that is much
    smaller than the ids and shows whether it is still the same and lossless."""
    return _encoded(docs, rank_file, key, True, "ids_sha256 string, decoded_sha256 string")


def _encoded(docs: DataFrame, rank_file: str, key: str, digests: bool, columns: str) -> DataFrame:
    kind = docs.schema[key].dataType
    return (docs.select(F.col(f"`{key}`").alias("key"), "text")
            .mapInArrow(_encoder(_broadcast_ranks(docs, rank_file), digests), f"key {kind.simpleString()}, n_tokens long, {columns}")
            .withColumnRenamed("key", key))


def decode_ids(tokens: DataFrame, rank_file: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``bytes``: what each row's ``ids`` stand for.  Null ids give null."""
    ranks = _broadcast_ranks(tokens, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b["key"], pa.array([None if i is None else encoding.decode_bytes(i) for i in b["ids"].to_pylist()], pa.binary())],
                ["key", "bytes"])

    kind = tokens.schema[key].dataType
    return (tokens.select(F.col(f"`{key}`").alias("key"), "ids")
            .mapInArrow(run, f"key {kind.simpleString()}, bytes binary").withColumnRenamed("key", key))
