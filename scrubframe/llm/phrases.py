"""Collocations: phrases whose words occur together more often than apart.

Texts are gathered into shards of some million words, kept as word numbers.
Each shard counts its phrases on an index of its sorted contexts (a
Burrows-Wheeler transform over word numbers), and Spark adds the counts of all
shards up.  Most phrases are rare, so shards first exchange short hashes of
their phrases, packed by ranges of hashes, and learn which of them are frequent
in all shards together; only those are counted by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from scrubframe.llm.words import Words, hashes_of, mix, pieces, split_words, utf8, word_hashes, word_strings
from scrubframe.session import materialize

#: No phrase goes on across one of these.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Bytes of text in a shard; one longer text is a shard of its own.
SHARD_BYTES = 8_000_000
#: Phrase hashes of 32 bits are summed up in ranges of this many bits.
RANGE_BITS = 24
HASH_RANGES = 1 << (32 - RANGE_BITS)


@dataclass
class ContextIndex:
    """Places of a sequence of word numbers, sorted by the words that follow.

    ``first`` holds the word at each sorted place.  ``back`` leads from a
    sorted place to that of the context one word further on, so that one
    lookup extends every phrase to the left at once.
    """

    place: np.ndarray
    first: np.ndarray
    back: np.ndarray


def index_contexts(ids: np.ndarray, depth: int) -> ContextIndex:
    """Index ``ids`` for phrases of up to ``depth`` words; 0 separates pieces
    and has to come first."""
    follow, inside = [], np.ones(len(ids), bool)
    for d in range(depth):
        column = np.zeros_like(ids)
        column[:len(ids) - d] = ids[d:]
        inside &= column > 0
        follow.append(np.where(inside, column, 0))
    place = np.lexsort(follow[::-1])
    before = ids[place - 1]  # the first separator stands before itself
    return ContextIndex(place, ids[place], np.argsort(before, kind="stable"))


def extend_left(index: ContextIndex, phrase: np.ndarray) -> np.ndarray:
    """Number the phrases one word longer than ``phrase``.

    ``phrase`` numbers the phrase that begins at each sorted place, in sorted
    order; 0 stands where none does.
    """
    rest = phrase[index.back]
    fits = (index.first > 0) & (rest > 0)
    new = np.ones(len(rest), bool)
    new[1:] = (index.first[1:] != index.first[:-1]) | (rest[1:] != rest[:-1])
    return np.where(fits, np.cumsum(new & fits), 0)


def count_phrases(ids: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, one place of every phrase in ``ids`` and how often it occurs."""
    index = index_contexts(ids, longest)
    phrase = index.first
    for length in range(2, longest + 1):
        phrase = extend_left(index, phrase)
        if length >= shortest:
            held = np.flatnonzero(phrase)
            at = np.flatnonzero(np.diff(phrase[held], prepend=0))
            yield index.place[held[at]], np.diff(np.append(at, len(held)))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**31 as compressed bytes, those of equal weight side by side."""
    return pa.compress(numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(value: pa.Scalar) -> np.ndarray:
    data = pa.CompressedInputStream(pa.BufferReader(value.as_buffer()), "zstd").read()
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _one_list(items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its word numbers, each number's language and word, and
    how many words each language has."""
    held, size, made = [], 0, 0
    name = TaskContext.get().partitionId() << 32

    def shard():
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        words = split_words(rows["text"], PIECE_ENDS + b" \t")
        ends = np.isin(words.data, np.frombuffer(PIECE_ENDS, np.uint8))
        piece = np.cumsum(ends, dtype=np.int32)[words.start] + words.text_of() if len(words) else np.zeros(0, int)
        lang, word = rows["lang"].dictionary_encode(), word_strings(words).dictionary_encode()
        n_words = max(1, len(word.dictionary))
        lang_of = lang.indices.to_numpy().astype(np.int64)[words.text_of()]
        known, number = np.unique(lang_of * n_words + word.indices.to_numpy(), return_inverse=True)
        # A separator before each piece, the first included.
        new = np.concatenate(([True], piece[1:] != piece[:-1]))[:len(piece)]
        ids = np.insert(number.astype(np.int32) + 1, np.flatnonzero(new), 0)
        words = pa.StructArray.from_arrays([lang.dictionary.take(known // n_words), word.dictionary.cast(pa.string()).take(known % n_words)], ["lang", "word"])
        sizes = pa.StructArray.from_arrays([lang.dictionary, pa.array(np.bincount(lang_of, minlength=len(lang.dictionary)))], ["lang", "n"])
        return pa.RecordBatch.from_arrays([pa.array([name + made]), pa.array([_packed(ids)]), _one_list(words), _one_list(sizes)], ["shard", "ids", "words", "sizes"])

    for batch in batches:
        for piece in pieces(batch, "text"):
            more = pc.sum(pc.binary_length(piece["text"])).as_py() or 0
            if held and size + more > SHARD_BYTES:
                yield shard()
                held, size, made = [], 0, made + 1
            held.append(piece)
            size += more
    if held:
        yield shard()


def _one_separator(ids: np.ndarray) -> np.ndarray:
    """``ids`` with one separator between pieces, one before and one after them."""
    ids = np.concatenate((np.zeros(1, np.int32), ids, np.zeros(1, np.int32)))
    return ids[np.append(True, (ids[1:] > 0) | (ids[:-1] > 0))]


def _word_codes(words: pa.StructArray) -> np.ndarray:
    """A hash of each word and its language, the same in all shards, by word number."""
    data, offsets = utf8(words.field("word"))
    lang = words.field("lang").dictionary_encode()
    langs = np.array([hashes_of(name, b"").sum() for name in lang.dictionary.to_pylist()], np.uint64)
    return np.append(np.uint64(0), mix(word_hashes(Words(data, offsets[:-1], offsets[1:], offsets[:0])) + langs[lang.indices.to_numpy()]))


def _phrase_keys(codes: np.ndarray, ids: np.ndarray, places: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the places where a phrase of so many words begins, and its 32-bit hash."""
    key = np.zeros(len(places), np.uint64)
    for d in range(longest):
        inside = ids[np.minimum(places + d, len(ids) - 1)] > 0
        inside &= places + d < len(ids)
        places = places[inside]
        key = mix(mix(key[inside]) + codes[ids[places + d]])
        yield places, (key >> np.uint64(32)).astype(np.uint32)


def _offer_phrases(longest: int):
    """The hashes of each shard's phrases and how often they occur, a row per range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids, words in zip(*batch.columns):
                ids = _unpacked(ids)
                keys = [k for _, k in _phrase_keys(_word_codes(words.values), ids, np.arange(len(ids)), longest)]
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                cut = np.searchsorted(keys, np.arange(HASH_RANGES + 1, dtype=np.int64) << RANGE_BITS)
                held = np.flatnonzero(np.diff(cut))
                keys = (keys & np.uint32((1 << RANGE_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(held.astype(np.int32)), pa.array([shard.as_py()] * len(held), pa.int64()),
                    pa.array([_packed(np.diff(keys[cut[i]:cut[i + 1]], prepend=0)) for i in held], pa.binary()),
                    pa.array([_packed(counts[cut[i]:cut[i + 1]]) for i in held], pa.binary())], ["part", "shard", "keys", "counts"])
    return run


def _keep_frequent(least: int):
    """Of one range of hashes, those that occur ``least`` times or more in all shards together."""
    def run(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << RANGE_BITS, np.int32)
        for keys, counts in zip(table["keys"], table["counts"]):
            keys = np.cumsum(_unpacked(keys))
            total[keys] = np.minimum(total[keys] + _unpacked(counts).astype(np.int64), least)
        frequent = total >= least
        left = []
        for keys in table["keys"]:
            keys = np.cumsum(_unpacked(keys))
            left.append(_packed(np.diff(keys[frequent[keys]], prepend=0)))
        return pa.table([table["shard"], table["part"], pa.array(left, pa.binary())], ["shard", "part", "keys"])
    return run


def _count_frequent(longest: int):
    """How often each shard has the phrases of 1 to ``longest`` words whose hashes are listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, words, parts in zip(*batch.columns):
                ids, words = _unpacked(ids), words.values
                listed = np.sort(np.concatenate([np.cumsum(_unpacked(p["keys"])) + (p["part"].as_py() << RANGE_BITS) for p in parts])).astype(np.uint32)
                if not len(listed):
                    continue
                frequent = lambda keys: listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys
                codes, lang, word = _word_codes(words), words.field("lang"), words.field("word")

                numbers = np.arange(len(codes), dtype=np.int32)
                (places, keys), = _phrase_keys(codes, numbers, numbers, 1)
                common = places[frequent(keys)]
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(common - 1)), word.take(pa.array(common - 1)), pa.array(np.bincount(ids, minlength=len(codes))[common])], ["lang", "phrase", "n"])

                # No frequent phrase goes on across a rare word or pair.
                ids = _one_separator(np.where(np.isin(numbers, common), numbers, 0)[ids])
                _, (places, keys) = _phrase_keys(codes, ids, np.arange(len(ids)), 2)
                joined = np.zeros(len(ids), bool)
                joined[places[frequent(keys)]] = True
                ids = _one_separator(np.insert(ids, np.flatnonzero(~joined) + 1, 0))
                for length, (places, counts) in enumerate(count_phrases(ids, 2, longest), 2):
                    *_, (_, keys) = _phrase_keys(codes, ids, places, length)
                    held = frequent(keys)
                    places, counts = places[held], counts[held]
                    phrase = pc.binary_join_element_wise(*[word.take(pa.array(ids[places + d] - 1)) for d in range(length)], " ")
                    yield pa.RecordBatch.from_arrays([lang.take(pa.array(ids[places] - 1)), phrase, pa.array(counts)], ["lang", "phrase", "n"])
    return run


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``least`` times or more in
    the texts of one ``lang``, as ``lang, phrase, f``, and ``lang, n``: how
    many words each language has.

    Phrases are told apart by a short hash at first, which can only let too many
    pass; those that are left are counted by their words.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    shards = materialize(texts.mapInArrow(_shards, "shard long, ids binary, words array<struct<lang: string, word: string>>, sizes array<struct<lang: string, n: long>>"), "word-shards")
    listed = (shards.select("shard", "ids", "words").mapInArrow(_offer_phrases(longest), "part int, shard long, keys binary, counts binary")
              .groupBy("part").applyInArrow(_keep_frequent(least), "shard long, part int, keys binary")
              .groupBy("shard").agg(F.collect_list(F.struct("part", "keys")).alias("parts")))
    phrases = (shards.join(listed, "shard").select("ids", "words", "parts").mapInArrow(_count_frequent(longest), "lang string, phrase string, n long")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("f")).filter(F.col("f") >= least))
    return materialize(phrases, "frequent-phrases"), shards.select(F.inline("sizes")).groupBy("lang").agg(F.sum("n").alias("n"))


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, cover_percent: int = 100, most: int = 2000) -> DataFrame:
    """The strongest phrases of each ``lang`` in the whole ``text`` of all rows.

    Texts are lower-cased (A-Z), cut into pieces at sentence marks and line
    breaks, and into words at spaces and tabs.  A phrase of 2 to ``longest``
    words that occurs ``a`` times is cut in two where its parts, ``l`` and
    ``r`` times in the text, explain it best: where ``1000 * a * n / (l * r)``
    is least, ``n`` being the number of words.  That is its ``score``.  A
    phrase is left out if ``cover_percent`` of its occurrences or more lie in
    one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``most``
    phrases of each language.  A null ``lang`` counts as ``und``, a null text
    as empty; repeated rows count each time, ties go by frequency and then by
    the phrase itself, other columns are ignored, texts may be of any length,
    and no rows give no phrases.
    """
    counts, sizes = frequent_phrases(docs, least, longest)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    found = counts.withColumn("words", words).withColumn("length", F.size("words")).filter("length > 1")
    # A longer phrase that covers this one has a part one word longer than it
    # that covers it too.
    covers = (found.filter("length > 2").select("lang", F.explode(F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase"), F.col("f").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    big = lambda name: F.col(name).cast("decimal(17,0)")
    cuts = (found.join(covers, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("f")))
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "phrase", F.col("f").alias("a"), "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length")).alias("right"))
            .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(sizes, "lang")
            .select("lang", "phrase", "a", "k", "l", "r", "n", *[big(c).alias(f"big_{c}") for c in "alrn"])
            .withColumn("score", F.expr("(big_a * 1000BD * big_n) div (big_l * big_r)")))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *[f"best.{c}" for c in ("a", "l", "r", "n", "score")]))
