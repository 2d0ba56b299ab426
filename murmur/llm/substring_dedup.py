"""Remove long byte strings that occur more than once in a corpus, by suffix arrays.

No task can sort all suffixes of a corpus, so texts are cut into *passages* such that equal
strings meet. Every string of ``LENGTH`` bytes is filed under its *anchor*: the piece of ``GRAM``
bytes in it whose hash is smallest. Equal strings have equal anchors. Neighbouring strings mostly
share theirs, so one passage holds all strings of a run with the same anchor. Passages are first
counted: those whose anchor is unique cannot repeat, and equal ones are kept once. Where one
anchor has different passages, their suffixes are sorted to find what they have in common.

Passages of over 50 words that occur again are counted in the same way, with words in the place of
bytes. They may be shorter than ``LENGTH`` bytes, or differ in their blanks, and are not removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from murmur.llm.saved import saved
from murmur.llm.suffix_array import shares_prefix, suffix_array
from murmur.llm.text import read_table, row_key

LENGTH = 400
GRAM = 160
#: Words in a row that count as a long passage, and in the pieces that anchor them.
WORDS = 51
WORD_GRAM = 20
#: Bytes or words of a text that are searched at once. Short texts are searched together, up to
#: about ``PACK``. Positions in both fit the low bits of the keys.
PIECE = 1 << 19
PACK = 1 << 16
PLACE = np.uint64((1 << 20) - 1)
#: Bytes of passages whose suffixes are sorted together.
SORTED_BYTES = 1 << 20
#: Anchors with more different passages are compared string by string, over all tasks.
MOST_PASSAGES = 1_000

FACTOR = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(PACK + PIECE + LENGTH, FACTOR, np.uint64))
INVERSES = np.cumprod(np.full(PACK + PIECE + LENGTH, pow(FACTOR, -1, 1 << 64), np.uint64))

#: ``start`` and ``size`` are in bytes; ``strings`` counts the bytes or words at which a string begins.
PASSAGES = "row long, start long, size int, strings int, anchor long, passage long"


def piece_hashes(units: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` units (bytes, or hashes of words) in a row."""
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * POWERS[: len(units)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * INVERSES[: len(units) - width + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(units: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor of each passage of the texts that end at ``ends``."""
    hashes = piece_hashes(units, gram)
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, length - gram + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    place = (least & PLACE).astype(np.int64)
    for end in ends[:-1].tolist():
        place[end - length + 1 : end] = -1  # these strings would reach into the next text
    starts = np.flatnonzero(np.diff(place, prepend=-2))
    strings = np.diff(starts, append=len(place))
    inside = place[starts] >= 0
    starts, strings = starts[inside], strings[inside]
    return starts, strings, hashes[place[starts]].view(np.int64)


def packs(texts: Iterator[tuple[int, np.ndarray, np.ndarray | None]], length: int) -> Iterator[list[tuple]]:
    """``row, start, units, places`` of the texts that hold ``length`` units, long ones in pieces, many at a time."""
    pack, size = [], 0
    for row, units, places in texts:
        for at in range(0, len(units) - length + 1, PIECE):
            piece = units[at : at + PIECE + length - 1]
            pack.append((row, at, piece, None if places is None else places[at : at + len(piece) + 1]))
            size += len(piece)
            if size >= PACK:
                yield pack
                pack, size = [], 0
    if pack:
        yield pack


def passages(texts: Iterator[tuple[int, np.ndarray, np.ndarray | None]], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """The passages of texts, given as ``row, units, places``; ``places`` has the byte where each unit begins
    and the length of the text, or is None if the units are bytes."""
    for pack in packs(texts, length):
        rows, offsets, pieces, places = zip(*pack)
        units, ends = np.concatenate(pieces), np.cumsum([len(p) for p in pieces])
        starts, strings, anchor = anchors(units, ends, length, gram)
        data, width = units.tobytes(), units.itemsize
        stops = starts + strings + length - 1
        found = [xxh3_64_intdigest(data[a:b]) for a, b in zip((starts * width).tolist(), (stops * width).tolist())]
        owner = np.searchsorted(ends, starts, side="right")
        if places[0] is None:
            begins = np.array(offsets) - np.concatenate([[0], ends[:-1]])
            first, stop = starts + begins[owner], stops + begins[owner]
        else:
            at = np.concatenate(places)  # one more than units for each piece
            first, stop = at[starts + owner], at[stops + owner]
        columns = {"row": np.array(rows)[owner], "start": first, "size": stop - first, "strings": strings, "anchor": anchor}
        yield pd.DataFrame(columns | {"passage": np.array(found, np.uint64).view(np.int64)})


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def word_hashes(data: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)


def word_places(data: bytes) -> np.ndarray:
    """The byte where each word of ``data.split()`` begins, and the length of ``data``."""
    units = np.frombuffer(data, np.uint8)
    blank = (units == 32) | ((units >= 9) & (units <= 13))
    begins = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])[: len(blank)])
    return np.append(begins, len(data))


def byte_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts = ((row, np.frombuffer(encoded(text), np.uint8), None) for b in batches for row, text in zip(b["row"], b["text"]))
    return passages(texts, LENGTH, GRAM)


def word_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts = ((row, encoded(text)) for b in batches for row, text in zip(b["row"], b["text"]))
    texts = ((row, word_hashes(data), word_places(data)) for row, data in texts)
    return passages(texts, WORDS, WORD_GRAM)


def word_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash of every ``WORDS`` words in a row of the given passages."""
    for batch in batches:
        strings = [piece_hashes(word_hashes(data), WORDS).view(np.int64) for data in batch["data"]]
        columns = {c: np.repeat(batch[c].to_numpy(), [len(x) for x in strings]) for c in ("anchor", "passage")}
        yield pd.DataFrame(columns | {"string": np.concatenate(strings)})


def repeated_strings(group: list[tuple]) -> Iterator[tuple]:
    """``anchor, passage, first, stop`` of the runs of strings that occur twice in ``group``."""
    data = b"".join(g[3] + b"\xff" for g in group)  # no text in UTF-8 holds this byte
    begins = np.cumsum([0, *(len(g[3]) + 1 for g in group)])
    order = suffix_array(data, LENGTH)
    owner = np.searchsorted(begins, order, side="right") - 1
    order = order[begins[owner + 1] - 1 - order >= LENGTH]
    shared = shares_prefix(data, order, LENGTH)
    repeated = np.zeros(len(data), bool)
    repeated[order[shared]] = True
    repeated[order[np.flatnonzero(shared) - 1]] = True
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    for first, stop in edges.reshape(-1, 2).tolist():
        k = int(np.searchsorted(begins, first, side="right")) - 1
        yield group[k][0], group[k][1], first - int(begins[k]), stop - int(begins[k])


def sort_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort passages in parts of about ``SORTED_BYTES``, all of one anchor together."""
    columns = ["anchor", "passage", "first", "stop"]
    held: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        for passage in zip(batch["anchor"], batch["passage"], batch["strings"], batch["data"]):
            if size >= SORTED_BYTES and passage[0] != last:
                yield pd.DataFrame(list(repeated_strings(held)), columns=columns)
                held, size = [], 0
            held.append(passage)
            size, last = size + len(passage[3]), passage[0]
    if held:
        yield pd.DataFrame(list(repeated_strings(held)), columns=columns)


def compared_singly(large: DataFrame) -> DataFrame:
    """What ``sort_passages`` finds, for anchors with too many passages for one task."""
    at = F.explode(F.sequence(F.lit(0), F.col("strings") - 1))
    strings = large.select("anchor", "passage", "data", at.alias("first")).select(
        "anchor", "passage", "first", F.xxhash64(F.substring("data", F.col("first") + 1, F.lit(LENGTH))).alias("string")
    )
    twice = strings.groupBy("anchor", "string").count().where("count > 1").select("anchor", "string")
    found = strings.join(twice, ["anchor", "string"])
    return found.select("anchor", "passage", "first", (F.col("first") + 1).alias("stop"))


def merged_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The maximal removed runs of each text, from its repeated strings."""
    for batch in batches:
        rows = []
        for found in batch["found"]:
            spans: list[list[int]] = []
            for first, stop in sorted((x["first"], x["stop"]) for x in found):
                end = stop + LENGTH - 1
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([first, end])
            rows.append([{"start": a, "stop": b} for a, b in spans])
        yield pd.DataFrame({"row": batch["row"], "removed": rows})


def with_company(cut: DataFrame) -> DataFrame:
    """The passages whose anchor occurs again. No other can share a string, and most are such others."""
    again = cut.groupBy("anchor").count().where("count > 1").select("anchor")
    # Saved, so that the join can split an anchor that very many passages have.
    return saved(cut.join(saved(again), "anchor", "left_semi"))


def recurring(cut: DataFrame) -> DataFrame:
    """The different passages of ``with_company``, each with its number of copies and one place."""
    one = F.min(F.struct("row", "start", "size", "strings")).alias("one")
    distinct = cut.groupBy("anchor", "passage").agg(F.count("*").alias("copies"), one)
    return saved(distinct.select("anchor", "passage", "copies", "one.*"))


def differing(counted: DataFrame) -> DataFrame:
    """Those of the ``recurring`` passages whose anchor has others too, with the number of its ``passages``."""
    kinds = counted.groupBy("anchor").agg(F.count("*").alias("passages")).where("passages > 1")
    return counted.join(saved(kinds), "anchor")


def passage_texts(keyed: DataFrame, in_bytes: DataFrame, in_words: DataFrame) -> DataFrame:
    """``unit, anchor, passage, strings, passages, data``: the ``differing`` passages with their text.

    Passages of bytes and of words are cut from the texts together, so that each text is shuffled once.
    """
    wanted = in_bytes.withColumn("unit", F.lit("byte")).unionByName(in_words.withColumn("unit", F.lit("word")))
    fields = ["unit", "anchor", "passage", "strings", "passages"]
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct(*fields, "start", "size")).alias("wanted"))
    texts = keyed.join(wanted, "row").select(F.encode("text", "UTF-8").alias("bytes"), F.explode("wanted").alias("w"))
    data = F.substring("bytes", (F.col("w.start") + 1).cast("int"), F.col("w.size")).alias("data")
    return saved(texts.select(*[f"w.{x}" for x in fields], data))


def long_repeats(cut: DataFrame, counted: DataFrame, fetched: DataFrame) -> DataFrame:
    """``row, n_long_repeats``: at how many words of a text ``WORDS`` words begin that occur again anywhere.

    ``cut`` has all passages of words, ``counted`` the ``recurring`` ones, and ``fetched`` the texts of
    those that differ. Texts without such words have no row.

    Results are placed by a join with all of ``cut``. Among passages ``with_company`` nearly every row
    matches, so a partition of the same size would bring several times as much to the aggregation.
    """
    strings = saved(fetched.select("anchor", "passage", "data").mapInPandas(word_strings, "anchor long, passage long, string long"))
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    in_part = strings.join(twice, "string").groupBy("anchor", "passage").agg(F.count("*").alias("n"))
    whole = counted.where("copies > 1").select("anchor", "passage", F.col("strings").cast("long").alias("n"))
    # A passage with copies counts whole, whatever part of it other passages share.
    again = saved(whole.union(in_part).groupBy("anchor", "passage").agg(F.max("n").alias("n")))
    placed = cut.join(again, ["anchor", "passage"]).select("row", "start", "n")
    placed = placed.dropDuplicates(["row", "start"])  # repeated rows share their key
    return placed.groupBy("row").agg(F.sum("n").alias("n_long_repeats"))


def repeated_spans(cut: DataFrame, counted: DataFrame, fetched: DataFrame) -> DataFrame:
    """``row, removed``: the byte spans of each text that strings of 400 bytes found elsewhere cover.

    The arguments are those of ``long_repeats``, for passages of bytes. Texts without such a string,
    null and short ones among them, have no row. Repeated rows repeat each other's text.
    """
    small = fetched.where(F.col("passages") <= MOST_PASSAGES).drop("passages")
    in_order = small.repartition("anchor").sortWithinPartitions("anchor")
    in_part = in_order.mapInPandas(sort_passages, "anchor long, passage long, first int, stop int")
    in_part = in_part.union(compared_singly(fetched.where(F.col("passages") > MOST_PASSAGES)))
    whole = counted.where("copies > 1").select("anchor", "passage", F.lit(0).alias("first"), F.col("strings").alias("stop"))
    runs = whole.union(in_part).groupBy("anchor", "passage").agg(F.collect_list(F.struct("first", "stop")).alias("runs"))
    runs = saved(runs)  # so that the join can split a passage that very many texts hold
    placed = cut.select("row", "start", "anchor", "passage").join(runs, ["anchor", "passage"])
    placed = placed.select("row", "start", F.explode("runs").alias("run"))
    first, stop = F.col("start") + F.col("run.first"), F.col("start") + F.col("run.stop")
    placed = placed.select("row", F.struct(first.alias("first"), stop.alias("stop")).alias("x"))
    found = placed.groupBy("row").agg(F.collect_list("x").alias("found"))
    return found.mapInPandas(merged_spans, "row long, removed array<struct<start: long, stop: long>>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, removed, n_long_repeats, bytes, kept_bytes`` for every row of ``docs`` (``doc_id, text, source``).

    ``removed`` lists the spans of the text's UTF-8 bytes that go, null if none does. The copies
    of a string are judged on the texts as given, so all of them go. A null text is empty.
    ``n_long_repeats`` counts the words at which over 50 words begin that occur again anywhere.
    """
    keyed = docs.select(row_key(docs).alias("row"), "text")
    in_bytes = saved(keyed.mapInPandas(byte_passages, PASSAGES))
    in_words = saved(keyed.mapInPandas(word_passages, PASSAGES))
    bytes_counted, words_counted = recurring(with_company(in_bytes)), recurring(with_company(in_words))
    fetched = passage_texts(keyed, differing(bytes_counted), differing(words_counted))
    spans = repeated_spans(in_bytes, bytes_counted, fetched.where("unit = 'byte'"))
    spans = saved(spans.join(long_repeats(in_words, words_counted, fetched.where("unit = 'word'")), "row", "full"))
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    named = docs.select("doc_id", row_key(docs).alias("row"), data.alias("bytes"))
    joined = named.join(spans, "row", "left")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.stop"))
    stops = F.concat(F.col("removed.start"), F.array(F.octet_length("bytes").cast("long")))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring("bytes", (a + 1).cast("int"), (b - a).cast("int")))
    kept = F.aggregate(pieces, F.lit(bytearray()), lambda x, y: F.concat(x, y))
    n_long = F.coalesce("n_long_repeats", F.lit(0)).cast("long").alias("n_long_repeats")
    return joined.select("doc_id", "removed", n_long, "bytes", F.coalesce(kept, "bytes").alias("kept_bytes"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats and where, and a digest of what remains.

    ``removed`` lists the byte spans to cut from the text's UTF-8 form; it is null where nothing repeats.
    ``n_long_repeats`` is above 0 where over 50 words in a row occur again, removed or not.
    """
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    n_bytes, n_kept = F.octet_length("bytes").cast("long"), F.octet_length("kept_bytes").cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - n_kept).alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
        "n_long_repeats",
    )
