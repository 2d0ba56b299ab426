"""Byte-level BPE by a sentencepiece model that is written straight from a vocabulary's ranks.

sentencepiece merges the pair with the highest score first and works on characters. So every
byte is shown to it as one character, and a piece scores the higher the lower its rank: the
merges are then those of the vocabulary. Texts are split into pre-tokens first, because no
merge may cross their borders. Most words of a text occur many times, so texts are cut at
spaces, and only different words are split and encoded.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

from murmur.llm.chat_tree import SPLIT
from murmur.llm.text import read_table

#: Byte b stands for itself as the character U+0100 + b, which is never white space or a control.
SHOWN = np.frombuffer("".join(map(chr, range(0x100, 0x200))).encode(), np.uint16)
#: Words whose ids a task remembers at a time.
REMEMBERED = 400_000
TOGETHER = 8_000_000
#: Pre-tokens that go to the model as one string.
JOINED = 100
#: Whether a character that starts with this UTF-8 byte is surely not white space.
VISIBLE = np.array([b > 0x20 and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


def shown(data: bytes) -> str:
    return SHOWN[np.frombuffer(data, np.uint8)].tobytes().decode()


def varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def field(number: int, value: bytes | float | int) -> bytes:
    """One field of a protocol buffer message: bytes, a 32-bit float or a whole number."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialised_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model of ``pieces``, best rank first, that leaves its input as it is."""
    vocabulary = [field(1, shown(piece).encode()) + field(2, -float(k)) for k, piece in enumerate(pieces)]
    unknown = field(1, b"<unk>") + field(3, 2)
    # Model type 2 is BPE. The normaliser neither adds a space in front, nor drops, nor renames any.
    trainer = field(3, 2) + field(40, len(pieces))
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, piece) for piece in [*vocabulary, unknown]) + field(2, trainer) + field(3, normaliser)


def words(texts: list[str]) -> pa.ListArray:
    """Each text in UTF-8, cut before every space that a visible character follows.

    A pre-token starts at each such space, whatever stands before it, so words can be split one by one.
    """
    data = [text.encode() for text in texts]
    borders = np.cumsum([0, *map(len, data)])
    together = b"".join(data)
    characters = np.frombuffer(together, np.uint8)
    starts = characters == 0x20
    starts[:-1] &= VISIBLE[characters[1:]]
    filled = np.diff(borders) > 0
    starts[borders[1:][filled] - 1] = False  # what follows there is another text
    starts[borders[:-1][filled]] = True
    places = np.append(np.flatnonzero(starts), len(together))
    offsets = pa.py_buffer(places.astype(np.int32))
    found = pa.StringArray.from_buffers(len(places) - 1, offsets, pa.py_buffer(together))
    return pa.ListArray.from_arrays(np.searchsorted(places, borders).astype(np.int32), found)


def joined(values: pa.Array, offsets: pa.Array | np.ndarray | list[int], between: bytes = b"") -> pa.Array:
    """The values between each two offsets in one."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), between)


class ByteBpe:
    """Encodes texts to token ids and back; ids are packed as little-endian unsigned 32-bit integers.

    The ids are those of the tiktoken library, but for code points that only the newest Unicode versions
    assign: letters among them may join the word beside them here and stand alone there.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pieces = sorted(ranks, key=ranks.get)
        self.model = SentencePieceProcessor(model_proto=serialised_model(pieces))
        self.ids = np.array([ranks[piece] for piece in pieces], "<u4")
        self.pieces = pa.array(pieces, pa.binary())
        self.places = np.zeros(self.ids[-1] + 1, np.int32)
        self.places[self.ids] = np.arange(len(pieces))
        self.split = regex.compile(SPLIT)
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

    def encode_parts(self, parts: pa.Array) -> pa.Array:
        """The packed ids of each pre-token. The model sees many at once, with an unknown character between."""
        mark = b"\xff"  # no text in UTF-8 holds this byte
        groups = joined(parts.cast(pa.binary()), [*range(0, len(parts), JOINED), len(parts)], mark).to_pylist()
        found = self.model.encode([shown(group + mark).replace(shown(mark), " ") for group in groups], num_threads=1)
        places = np.fromiter(chain.from_iterable(found), np.int32)
        unknown = places == len(self.ids)
        ends = np.flatnonzero(unknown)
        offsets = 4 * np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        ids = self.ids[places[~unknown]]
        return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def learn(self, new: pa.Array) -> None:
        """Remember the packed ids of ``new`` words. One of letters alone is a pre-token as it is."""
        plain = pc.match_substring_regex(new, r"^ ?\p{L}+$")
        whole, mixed = new.filter(plain), new.filter(pc.invert(plain))
        split = [self.split.findall(word) for word in mixed.to_pylist()]
        parts = pa.concat_arrays([whole, pa.array(chain.from_iterable(split), pa.string())]).dictionary_encode()
        packed = self.encode_parts(parts.dictionary).take(parts.indices)
        offsets = np.cumsum([0, *[1] * len(whole), *map(len, split)], dtype=np.int32)
        self.known = pa.concat_arrays([self.known, whole, mixed])
        self.known_ids = pa.concat_arrays([self.known_ids, joined(packed, offsets)])

    def encode_together(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
        cut = words(texts)
        coded = cut.values.dictionary_encode()
        self.learn(coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, self.known))))
        packed = self.known_ids.take(pc.index_in(coded.dictionary, self.known))
        return joined(packed.take(coded.indices), cut.offsets).to_pylist()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The packed ids of each text. Texts are encoded together, up to about ``TOGETHER`` characters."""
        encoded, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size > TOGETHER:
                encoded += self.encode_together(waiting)
                waiting, size = [], 0
        return encoded + self.encode_together(waiting)

    def decode(self, ids: bytes) -> bytes:
        pieces = self.pieces.take(pa.array(self.places[np.frombuffer(ids, "<u4")]))
        return joined(pieces, [0, len(pieces)])[0].as_py()


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """The tokens of a rank file, which has a token in base64 and its rank on every line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encoded(text: Column, coder: ByteBpe) -> Column:
    """The packed token ids of a text, without special tokens; none for null and empty texts."""

    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(coder.encode(x or "" for x in texts), dtype=object)

    return encode(text)


def decoded(ids: Column, coder: ByteBpe) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null stays null."""

    @pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else coder.decode(x) for x in packed], dtype=object)

    return decode(ids)


def tokenised_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them.

    ``rank_file`` is read on the driver; by default it is the multilingual vocabulary in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    coder = ByteBpe(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", encoded(F.col("text"), coder).alias("ids"))
    return docs.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), coder), 256).alias("decoded_sha256"),
    )
