"""Account influence against the exact solution of its equations."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from murmur.operators.influence import influence
from murmur.plans.author_jobs import author_influence


def exact(rows):
    links = set()
    names = {a.lower() for a, _ in rows if a is not None}
    for a, text in rows:
        for b in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", text or ""):
            names.add(b.lower())
            if a is not None and a.lower() != b.lower():
                links.add((a.lower(), b.lower()))
    names = sorted(names)
    at = {name: k for k, name in enumerate(names)}
    n = len(names)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[at[b], at[a]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {name: (sum(b == name for _, b in links), scores[at[name]]) for name in names}


def check(got, want):
    assert {r.account: r.mentioned_by for r in got} == {name: links for name, (links, _) in want.items()}
    assert all(abs(r.score - want[r.account][1]) <= 0.005 * want[r.account][1] for r in got)
    assert abs(sum(r.score for r in got) - 1) < 1e-9


# Made-up posts of made-up accounts.
RING = [(f"p{k}", f"@p{(k + 1) % 5} hello") for k in range(5)] + [(f"fan{k}", "@p0 @P1") for k in range(40)]
STAR = [("hub", " ".join(f"@leaf{k}" for k in range(60)))] + [(f"LEAF{k}", "thanks @Hub!") for k in range(60)]
ODD = [(None, "@seen @lone"), (None, None), ("quiet", None), ("me", "@me .@ x@y @é"), ("me", "RT @seen: @seen"), ("me", "@seen")]


@pytest.mark.parametrize("rows", [RING, STAR, ODD, RING + STAR + ODD])
def test_scores_solve_the_equations(spark, rows):
    got = influence(spark.createDataFrame(rows * 2, "screen_name string, text string")).collect()
    check(got, exact(rows))


def test_random_network(spark):
    draw = random.Random(1)
    rows = [(f"a{int(draw.paretovariate(0.7)) % 150}", " ".join(f"@a{int(draw.paretovariate(0.5)) % 300}" for _ in range(3))) for _ in range(400)]
    check(influence(spark.createDataFrame(rows, "screen_name string, text string")).collect(), exact(rows))


def test_collected_posts(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/posts.parquet").selectExpr("user.screen_name", "coalesce(extended_tweet.full_text, text)")
    check(author_influence(spark, tables_dir).collect(), exact([tuple(r) for r in rows.collect()]))


def test_no_posts_no_accounts(spark):
    assert influence(spark.createDataFrame([], "screen_name string, text string")).count() == 0
