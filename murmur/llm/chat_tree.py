"""Format conversations as prefix trees, so that shared initial turns are stored and trained on once.

Conversations are sorted by their turns, which is the depth-first order of the tree of all
their prefixes, and cut into packs of bounded size. Within a pack every distinct prefix is one
node: the tokens of its last turn, which may attend to themselves and to its ancestors.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START, END = "<|im_start|>", "<|im_end|>"
PACK_TOKENS = 32_768
PACK_CONVERSATIONS = 2_048

PACKS = """tokens array<int>, position_ids array<int>, loss array<boolean>,
nodes array<struct<parent: int, start: int, stop: int, sees: array<struct<start: int, stop: int>>>>,
conversations array<struct<conv_id: long, node: int>>"""


def escaped(text: str) -> str:
    """``text`` without any control string: a backslash goes into every ``<|``, and into those that have one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def role_line(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


@cache
def tokenizer(rank_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a rank file; the two ids after its last are the turn marks."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    marks = {START: len(ranks), END: len(ranks) + 1}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)


class Pack:
    """A tree under construction; ``path`` is the branch that the last conversation took."""

    def __init__(self, coder: tiktoken.Encoding) -> None:
        self.coder = coder
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.loss: list[bool] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int, int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.append(turn)
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def append(self, turn: tuple[str, str]) -> None:
        role, text = turn
        encode, mark = self.coder.encode_ordinary, self.coder.encode_single_token
        head, body = [mark(START), *encode(role_line(role))], encode(escaped(text))
        own = [*head, *body, mark(END), *encode("\n")]
        start, depth = len(self.tokens), self.path[-1][2] if self.path else 0
        seen = []
        for _, node, _ in self.path:
            span = self.nodes[node]
            if seen and seen[-1]["stop"] == span["start"]:
                seen[-1]["stop"] = span["stop"]
            else:
                seen.append({"start": span["start"], "stop": span["stop"]})
        parent = self.path[-1][1] if self.path else -1
        self.nodes.append({"parent": parent, "start": start, "stop": start + len(own), "sees": seen})
        self.tokens += own
        self.positions += range(depth, depth + len(own))
        trained = role == "assistant"
        self.loss += [trained and len(head) <= k < len(head) + len(body) for k in range(len(own))]
        self.path.append((turn, len(self.nodes) - 1, depth + len(own)))

    def row(self) -> dict:
        return {
            "tokens": np.array(self.tokens, np.int32),
            "position_ids": np.array(self.positions, np.int32),
            "loss": np.array(self.loss, bool),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def pack_conversations(turns: DataFrame, rank_file: str, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of conversations from their turns (``conv_id, turn, role, text``).

    A pack is closed at ``pack_tokens`` or 2,048 conversations; a longer conversation has one
    of its own. ``position_ids`` count from the root of each branch. A node ``sees`` the
    token intervals of its ancestors; a token sees those and its own node up to itself.
    ``loss`` marks the texts of assistant turns. A null role or text is empty. Turns with equal
    or null numbers are ordered by role and text, repeated ones kept. Rows without ``conv_id``
    are one conversation. An empty table gives no pack.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = gathered.select(
        "conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"), path.alias("path")
    )
    ordered = ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tokenizer(rank_file)
        current = Pack(coder)
        for batch in batches:
            for conv_id, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"]):
                if len(current.tokens) >= pack_tokens or len(current.conversations) >= PACK_CONVERSATIONS:
                    yield pd.DataFrame([current.row()])
                    current = Pack(coder)
                current.add(None if pd.isna(conv_id) else int(conv_id), list(zip(roles, texts)))
        if current.conversations:
            yield pd.DataFrame([current.row()])

    return ordered.mapInPandas(pack, PACKS)


def read_packs(packs: DataFrame, rank_file: str) -> DataFrame:
    """Decode packs again: a row for each conversation, with digests of its turns and trained text."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = tokenizer(rank_file)
        end = coder.encode_single_token(END)
        for batch in batches:
            for pack in batch.itertuples(index=False):
                tokens, loss = np.asarray(pack.tokens), np.asarray(pack.loss, bool)
                read = []
                for node in pack.nodes:
                    own = tokens[node["start"] : node["stop"]]
                    body = coder.decode(own[1 : int(np.flatnonzero(own == end)[0])].tolist())
                    role, _, text = body.partition("\n")
                    trained = coder.decode(own[loss[node["start"] : node["stop"]]].tolist())
                    turn = f"{role_of(role)}\n{unescaped(text)}\n".encode()
                    read.append((turn, unescaped(trained), len(coder.decode(own.tolist()))))
                rows = []
                for conversation in pack.conversations:
                    at, branch = conversation["node"], []
                    while at >= 0:
                        branch.append(read[at])
                        at = pack.nodes[at]["parent"]
                    branch.reverse()
                    trained = "".join(t for _, t, _ in branch)
                    rows.append(
                        (
                            conversation["conv_id"],
                            len(branch),
                            hashlib.sha256(b"".join(t for t, _, _ in branch)).hexdigest(),
                            len(trained),
                            hashlib.sha256(trained.encode()).hexdigest(),
                            sum(n for _, _, n in branch),
                        )
                    )
                columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})

    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return packs.mapInPandas(decode, schema)


def check_conversations(turns: DataFrame, rank_file: str) -> DataFrame:
    """Pack all conversations and describe them as read back from the packs."""
    return read_packs(pack_conversations(turns, rank_file), rank_file)
