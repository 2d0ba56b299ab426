"""Personal data in documents: fixed patterns, and a character model for other ways to write it.

The model is trained on what the patterns find, also rewritten with other separators. It reads
the surroundings of digits, of ``@`` and of a written-out ``(at)`` or ``dot``, without which none of the kinds exists, in overlapping
windows; each character keeps the scores of the window in whose middle it lies, and one best
path over the whole stretch decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from murmur.llm.sequence_tagger import Tagger, codes
from murmur.llm.spans import SPANS, as_rows, count_kind, listed
from murmur.llm.text import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]|[(\[] ?(?:at|AT|dot|DOT) ?[)\]]| (?:at|AT) \S+ (?:dot|DOT) ")
AT, DOT = r"(?:\s?(?:@|[(\[]\s?at\s?[)\]])\s?|\sat\s)", r"(?:\.|\s?[(\[]\s?dot\s?[)\]]\s?|\sdot\s)"
WRITTEN_EMAIL = re.compile(rf"[\w.%+-]+{AT}[\w-]+({DOT}[\w-]+)+", re.IGNORECASE)

WINDOW, STRIDE, AROUND = 64, 32, 24
#: Training windows, picked from those of all documents by their hash.
TRAINING_WINDOWS = 4_000


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) < 4 and int(digits[-3:]) < 256


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each ``@`` in time proportional to the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, by kind and then by start."""
    if not SIGN.search(text):
        return []
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(map(is_octet, m[0].split(".")))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if is_card(m[0])]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """The surroundings of all signs of personal data in a text, joined where they meet."""
    found: list[list[int]] = []
    for sign in SIGN.finditer(text):
        start, end = max(sign.start() - AROUND, 0), min(sign.end() + AROUND, len(text))
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    return [(a, b) for a, b in found]


def rewritten(kind: str, value: str, random: Random) -> str:
    """The same kind of data in a notation that the patterns do not know."""
    digits = digits_of(value)
    if kind == "phone":
        mark = random.choice("-. /")
        return mark.join([digits[-10:-7], digits[-7:-4], digits[-4:]])
    if kind == "card":
        return random.choice("./_").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == "email":
        name, _, host = value.partition("@")
        if random.random() < 0.3:
            return name + random.choice([" @ ", "@ ", " @"]) + host
        at, dot = random.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), (" at ", " dot "), ("(at)", "."), (" [AT] ", " [DOT] ")])
        return name + at + host.replace(".", dot)
    return value


def training_rows(windows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tags of the windows, each as it stands and rewritten."""
    random, chars, tags = Random(0), [], []
    for window in windows:
        found, end = [], 0
        for kind, start, stop in sorted(pattern_spans(window), key=lambda x: x[1:]):
            if start >= end:
                found.append((kind, start, stop))
                end = stop
        for change in (False, True):
            text, row, at = "", [], 0
            for kind, start, stop in [*found, ("", len(window), len(window))]:
                value = window[start:stop]
                value = rewritten(kind, value, random) if change else value
                row += [0] * (start - at) + [KINDS.index(kind) + 1 if kind else 0] * len(value)
                text, at = text + window[at:start] + value, stop
            chars.append(codes(text[:WINDOW], WINDOW))
            tags.append((row + [0] * WINDOW)[:WINDOW])
    return np.array(chars), np.array(tags)


def train(docs: DataFrame, most: int = TRAINING_WINDOWS) -> Tagger | None:
    """A model of the personal data in ``docs``; none if no text holds a digit or ``@``."""

    @pandas_udf("array<string>")
    def surroundings(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [x[a : a + WINDOW] for a, _ in stretches(x or "")])

    signed = docs.where(F.col("text").rlike("[0-9@]")).select(F.explode(surroundings("text")).alias("window"))
    # One window for each of `most` remainders of their hash: tasks send no more than that, repeated windows once.
    hashed = signed.select("window", F.xxhash64("window").alias("h"))
    picked = hashed.groupBy(F.pmod("h", F.lit(most)).alias("part")).agg(F.min(F.struct("h", "window")).alias("first"))
    rows = picked.select("first.window").orderBy("part").collect()
    if not rows:
        return None
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(*training_rows([r.window for r in rows]))
    return tagger


def stretch_tags(texts: list[str], tagger: Tagger) -> list[np.ndarray]:
    """The tags of every character of each stretch."""
    starts = [range(0, max(len(x) - WINDOW, 0) + STRIDE, STRIDE) for x in texts]
    windows = np.array([codes(x[a : a + WINDOW], WINDOW) for x, own in zip(texts, starts) for a in own])
    scores = np.concatenate([tagger.read(windows[k : k + 512])[0] for k in range(0, len(windows), 512)])
    found, first = [], 0
    for text, own in zip(texts, starts):
        joined = np.empty((len(text), scores.shape[2]), np.float32)
        for k, a in enumerate(own):
            skipped = (WINDOW - STRIDE) // 2 if k else 0  # the window before has these nearer to its middle
            part = scores[first + k, skipped : len(text) - a]
            joined[a + skipped : a + skipped + len(part)] = part
        found.append(tagger.best_path(joined))
        first += len(own)
    return found


def is_plausible(kind: str, value: str) -> bool:
    """Whether a value the model marks can be what it says, in any notation."""
    digits = digits_of(value)
    if kind == "email":
        return WRITTEN_EMAIL.fullmatch(value) is not None
    if kind == "ip":
        return len(re.findall("[0-9]+", value)) == 4 and all(int(x) < 256 for x in re.findall("[0-9]{1,4}", value))
    if kind == "card":
        return is_card(value)
    return 10 <= len(digits) <= 15 and re.fullmatch(r"\+?[0-9()./\s-]+", value) is not None and value != digits


Spans = list[tuple[str, int, int]]


def text_spans(texts: list[str], tagger: Tagger | None) -> tuple[list[Spans], list[Spans]]:
    """The patterns' spans of each text, and all: those and the model's where the patterns have none."""
    found = [pattern_spans(x) for x in texts]
    places = [(k, a, b) for k, x in enumerate(texts) for a, b in stretches(x)] if tagger else []
    tags = stretch_tags([texts[k][a:b] for k, a, b in places], tagger) if places else []
    added: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (k, first, _), row in zip(places, tags):
        edges = [0, *(np.flatnonzero(np.diff(row)) + 1), len(row)]
        for a, b in zip(edges, edges[1:]):
            if not row[a]:
                continue
            value, kind = texts[k][first + a : first + b], KINDS[row[a] - 1]
            start = first + a + len(value) - len(value.lstrip())
            stop = start + len(value.strip())
            inside = texts[k][max(start - 1, 0) : start] + texts[k][stop : stop + 1]
            free = all(stop <= s or start >= e for _, s, e in found[k])
            if free and not re.search(r"\w", inside) and is_plausible(kind, texts[k][start:stop]):
                added[k].append((kind, int(start), int(stop)))
    return found, [sorted([*x, *y], key=lambda s: (KINDS.index(s[0]), s[1])) for x, y in zip(found, added)]


def personal_data(text: Column, tagger: Tagger | None) -> Column:
    """``base`` and ``every``: the patterns' spans and all spans of a text; none for null or empty ones."""

    @pandas_udf(f"base {SPANS}, every {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [x or "" for x in texts]
        parts = [text_spans(rows[k : k + 500], tagger) for k in range(0, len(rows), 500)]
        base, every = ([as_rows(x) for part in parts for x in part[side]] for side in (0, 1))
        return pd.DataFrame({"base": base, "every": every})

    return find(text)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data(docs["text"], train(docs)).alias("found"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("found.base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"),
        listed(F.col("found.every")).alias("spans"),
    )
