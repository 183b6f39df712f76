"""Packing tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into full sequences and a rest.
What remains is a histogram: how many pieces have each length. Lengths are
placed from the longest down, each onto the packs that are shortest so far, and only the counts
of packing patterns change (Krell et al., 2021). The histogram has at most as
many entries as a sequence has tokens, so this runs on the driver for any
number of documents. Pieces then find their place by their rank among the
pieces of the same length.

Documents that have an order, such as a mix of sources, are packed within short
stretches of it, so that the sequences follow that order, too.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Callable
from string import punctuation
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .columns import per_few
from .numbering import number_in_groups

PIECES = "struct<tokens:bigint,pieces:array<struct<start:bigint,length:bigint,ids_crc32:bigint,ids:binary>>>"
#: Distinct words whose ids a Python worker keeps.
REMEMBERED = 800_000
BETWEEN = "\x02"
#: Documents that are packed together if they have an order.
STRETCH = 512
#: Stretches whose sequences are added up together.
SPAN = 1 << 16


def word_tokenizer(file: str) -> Callable[[list[str]], list[bytes]]:
    """A function that gives each text's token ids as little-endian 32-bit integers.

    It is exact only for tokenizers that drop white space, never join characters
    across it, ignore case and separate letters from punctuation. Texts are
    then split at spaces and line ends, and each word's ids are remembered. New
    words are encoded together, with a control character of one token between
    them; those of letters alone skip the steps that would find nothing to change.
    """
    from tokenizers import Tokenizer  # only packing needs this package
    from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    full = Tokenizer.from_file(file)
    letters_only = Tokenizer(full.model)
    letters_only.pre_tokenizer = Sequence([CharDelimiterSplit(" "), ByteLevel(add_prefix_space=False, use_regex=False)])
    known: dict[str, bytes] = {"": b""}

    def ids_of(text: str, tokenizer=full) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    mark = ids_of(BETWEEN)
    if len(mark) != 1:
        raise ValueError("the tokenizer has no single token for the mark between words")

    def each(words: list[str], tokenizer) -> zip:
        ids = ids_of(f" {BETWEEN} ".join(words), tokenizer) if words else mark[:0]
        data, ends = ids.tobytes(), [*(4 * np.flatnonzero(ids == mark[0])).tolist(), 4 * len(ids)]
        return zip(words, [data[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)])

    def learn(words: set[str]) -> dict[str, bytes]:
        """The ids of new words; words that differ in case or in the marks at their end share those of their letters."""
        made, plain, rest, ends = {}, [], [], {"": b""}
        for word in words:
            letters = word.rstrip(punctuation)
            small = letters.lower()
            if not letters.isascii():
                small = normalize("NFC", letters).lower()
                if "\u03a3" in letters:  # capital sigma has two small forms
                    small = ""
            if small.isalpha():
                plain.append((word, small, word[len(letters):]))
            elif BETWEEN in word:
                made[word] = ids_of(word).tobytes()
            else:
                rest.append(word)
        made.update(each(rest, full))
        made.update(each(list({small for _, small, _ in plain}.difference(known)), letters_only))
        for word, small, end in plain:
            if end not in ends:
                ends[end] = ids_of(end).tobytes()
            made[word] = (made[small] if small in made else known[small]) + ends[end]
        return made

    def encode(texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if new := set().union(*split).difference(known):
            made = learn(new)
            if len(known) >= REMEMBERED:
                return [b"".join([known[w] if w in known else made[w] for w in words]) for words in split]
            known.update(made)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    return encode


_tokenizers: dict[str, Callable[[list[str]], list[bytes]]] = {}


def pieces_of(text: Column, spark: SparkSession, tokenizer_file: str, length: int, end_id: int, keep_ids: bool) -> Column:
    """Each text's number of tokens, its end mark included, and its pieces of at most ``length`` tokens; without ``keep_ids``, only their checksums."""
    end = end_id.to_bytes(4, "little")

    def cut(ids: bytes) -> dict:
        view, total = ids + end, len(ids) // 4 + 1
        parts = [(at, view[4 * at:4 * (at + length)]) for at in range(0, total, length)]
        return {"tokens": total, "pieces": [
            {"start": at, "length": len(part) // 4, "ids_crc32": crc32(part), "ids": part if keep_ids else None} for at, part in parts]}

    def cut_all(texts: list[str | None]) -> list[dict]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = word_tokenizer(tokenizer_file)
        return [cut(ids) for ids in _tokenizers[tokenizer_file]([text or "" for text in texts])]

    return per_few(spark, cut_all, PIECES, text)


def pack_histogram(histogram: dict[int, int], length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packing patterns ``(how many packs, [(piece length, pieces), ...])`` for ``{piece length: pieces}``.

    Longest lengths first, each onto the shortest packs; a new pack is opened only if not even
    the shortest has room.
    """
    packs: list[tuple[int, int, int, list[tuple[int, int]]]] = []  # filled, tie break, how many, pattern
    made = 0
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if packs and packs[0][0] + size <= length:
                filled, _, count, pattern = heapq.heappop(packs)
                if left < count:  # only some of these packs get one more
                    heapq.heappush(packs, (filled, made := made + 1, count - left, pattern))
                    count = left
                room = (length - filled) // size
                until_next = (packs[0][0] - filled) // size if packs else room  # still the shortest so far
                each = max(1, min(room, until_next, left // count))
            else:
                filled, pattern, each = 0, [], min(left, length // size)
                count = left // each
            left -= count * each
            heapq.heappush(packs, (filled + each * size, made := made + 1, count, [*pattern, (size, each)]))
    return [(count, pattern) for _, _, count, pattern in sorted(packs, key=lambda p: p[:2])]


def places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """``(piece length, first rank, end rank, first sequence, pieces in each, offset)`` for each part of each pattern."""
    ranks: dict[int, int] = {}
    rows, first = [], 0
    for count, pattern in patterns:
        offset = 0
        for size, each in pattern:
            start = ranks.get(size, 0)
            ranks[size] = start + count * each
            rows.append((size, start, ranks[size], first, each, offset))
            offset += size * each
        first += count
    return rows


def pack_stretch(lengths: list[int], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; sequences are numbered by their earliest piece."""
    sizes = np.array(lengths, np.int64)
    sequence, offset = np.zeros_like(sizes), np.zeros_like(sizes)
    of_size = {size: np.flatnonzero(sizes == size) for size in set(lengths)}
    for size, start, end, first, each, at in places(pack_histogram(Counter(lengths), length)):
        own, nth = of_size[size][start:end], np.arange(end - start)
        sequence[own], offset[own] = first + nth // each, at + nth % each * size
    _, earliest, number = np.unique(sequence, return_index=True, return_inverse=True)
    return earliest.argsort().argsort()[number], offset


def _pack_in_order(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with sequence_id and offset, packed stretch by stretch of the documents' places in ``_place``.

    A first pass counts the sequences of each stretch. Where a stretch's sequences start is then a running sum, taken
    within spans of stretches and over the spans, so the counts stay in tables at any size.
    """
    ship_package(pieces.sparkSession)
    keyed = pieces.withColumn("_stretch", F.floor(F.col("_place") / STRETCH))

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_place", "ascending"), ("start", "ascending")])
        sequence, _ = pack_stretch(rows["length"].to_pylist(), length)
        return pa.table({"_stretch": rows["_stretch"][:1], "_n": pa.array([int(sequence.max()) + 1], pa.int64())})

    narrow = keyed.select("_stretch", "_place", "start", "length")
    counts = materialize(narrow.groupBy("_stretch").applyInArrow(count, "_stretch bigint, _n bigint")
                         .withColumn("_span", F.floor(F.col("_stretch") / SPAN)), "sequence-counts")
    before = lambda keys, order: F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = counts.groupBy("_span").agg(F.sum("_n").alias("_n")).select("_span", before([], "_span").alias("_earlier"))
    firsts = counts.withColumn("_within", before(["_span"], "_stretch")).join(spans, "_span").select(
        "_stretch", (F.col("_earlier") + F.col("_within")).alias("_first"))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_place", "ascending"), ("start", "ascending")])
        sequence, offset = pack_stretch(rows["length"].to_pylist(), length)
        return rows.drop_columns(["_stretch"]).append_column("_nth", pa.array(sequence)).append_column("offset", pa.array(offset)).append_column(
            "_stretch", rows["_stretch"])

    kinds = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    placed = keyed.groupBy("_stretch").applyInArrow(place, f"{kinds}, _nth bigint, offset bigint, _stretch bigint")
    return placed.join(firsts, "_stretch").withColumn("sequence_id", F.col("_first") + F.col("_nth"))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 4096, end_id: int = 2, place_col: str | None = None, keep_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: its token ids, where it starts and where it went.

    Columns: ``id_col``, start, length, ids (little-endian 32-bit integers), ids_crc32 (their
    checksum), doc_tokens, sequence_id and offset. The pieces of a sequence, joined by offset,
    are its tokens. A null text is an
    empty one and consists of the end mark alone. Each token lies in exactly one piece. If ``place_col`` holds the
    documents' places 0, 1, 2, ... in an order, sequences follow it. Without ``keep_ids``, ids is null and only checksums are stored and moved.
    """
    spark = docs.sparkSession
    place = F.col(place_col) if place_col else F.lit(None).cast("bigint")
    cut = docs.select(F.col(id_col).alias("id"), place.alias("_place"), pieces_of(F.col(text_col), spark, tokenizer_file, length, end_id, keep_ids).alias("x"))
    pieces = materialize(cut.select("id", "_place", F.col("x.tokens").alias("doc_tokens"), F.explode("x.pieces").alias("p"))
                         .select("id", "_place", "doc_tokens", "p.*"), "pieces")
    if place_col:
        return _pack_in_order(pieces, length).select(
            F.col("id").alias(id_col), "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    where = spark.createDataFrame(places(pack_histogram(histogram, length)),
                                  "_size bigint, _from bigint, _to bigint, _sequence bigint, _each bigint, _offset bigint")
    ranked = number_in_groups(pieces, ["length"], ["id", "start"], "_rank", parts=64)
    own = (F.col("length") == F.col("_size")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    nth = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(where), own).select(
        F.col("id").alias(id_col), "start", "length", "ids", "ids_crc32", "doc_tokens",
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"))
