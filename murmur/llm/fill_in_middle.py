"""Rearrange documents so that a model learns to fill in the middle of a text, and restore them.

A text is cut after two of its lines into prefix, middle and suffix. Marks go in at the cuts and
the parts change places where they lie: two neighbouring parts swap when each is reversed and
then both together. The same step swaps them back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from murmur.llm.text import read_table, without

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output string"


def swap(data: bytearray, start: int, cut: int) -> None:
    """Exchange ``data[start:cut]`` and everything after ``cut``, in place."""
    for a, b in ((start, cut), (cut, len(data)), (start, len(data))):
        data[a:b] = data[a:b][::-1]


def line_ends(data: bytes) -> list[int]:
    """Where each line ends, its line feed included."""
    ends, at = [], 0
    while at < len(data):
        at = data.find(b"\n", at) + 1 or len(data)
        ends.append(at)
    return ends


def rearranged(data: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """``data`` cut at the two offsets, the middle moved to the end and every part marked."""
    parts = bytearray(data)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        parts[at:at] = mark
    middle = first + len(PREFIX)
    swap(parts, 0 if suffix_first else middle, second + len(PREFIX) + len(MIDDLE))
    return bytes(parts)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given; ``form`` is plain, psm or spm."""
    parts = bytearray(output)
    if form == "plain":
        return output
    start = parts.index(SUFFIX)
    swap(parts, start, parts.index(PREFIX if form == "spm" else MIDDLE, start))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = parts.index(mark)
        del parts[at : at + len(mark)]
    return bytes(parts)


def arranged(text: str | None, draws: str, rate: int, spm_rate: int) -> tuple:
    """The fields of ``ARRANGED`` for a text; ``draws`` holds four random numbers of eight hex digits."""
    data = (text or "").encode("utf-8", "replace")
    ends = [0, *line_ends(data)]
    one, two, form, order = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
    if not data or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)) or form % 100 >= rate:
        return len(ends) - 1, "plain", None, None, data.decode()
    first, second = sorted((ends[one % len(ends)], ends[two % len(ends)]))
    suffix_first = order % 100 < spm_rate
    output = rearranged(data, first, second, suffix_first).decode()
    chars = len(data[:first].decode()), len(data[first:second].decode())
    return len(ends) - 1, "spm" if suffix_first else "psm", *chars, output


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """``docs`` (``doc_id, text``) with ``output``, the text rearranged for filling in its middle.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those with the suffix
    first (form ``spm``), the others with the prefix first (``psm``). Texts that are null, empty
    or hold one of the marks stay as they are (``plain``), as an empty text if null. The cuts
    and the form follow from ``seed`` and ``doc_id`` alone, so reruns agree and repeated rows are
    treated alike; a null id draws like an empty one. ``n`` counts the lines; ``prefix_chars``
    and ``middle_chars`` are null for plain texts. These columns replace others of their names.
    """

    @pandas_udf(ARRANGED)
    def arrange(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = [arranged(text, key, rate, spm_rate) for text, key in zip(texts, draws)]
        columns = ["n", "form", "prefix_chars", "middle_chars", "output"]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit("")))
    found = arrange(docs["text"], F.sha2(key, 256))
    kept = without(docs, "n", "form", "prefix_chars", "middle_chars", "output", "_arranged")
    return kept.select("*", found.alias("_arranged")).select(*kept.columns, "_arranged.*")


def original_text(output: Column, form: Column) -> Column:
    """The text behind an ``output`` of ``fill_in_middle``, rebuilt from it and its form."""

    @pandas_udf("string")
    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restored(x.encode(), f).decode() for x, f in zip(outputs, forms)], dtype=object)

    return restore(output, form)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of its output and of the text restored from that."""
    docs = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    back = original_text(F.col("output"), F.col("form"))
    return docs.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(back, 256).alias("restored_sha256"),
    )
