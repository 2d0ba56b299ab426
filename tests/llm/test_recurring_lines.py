"""Lines that recur on a site: long menus go, the texts of copied pages stay."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from murmur.llm import line_dedup, quality_rules

SCHEMA = "doc_id long, text string, source string, kept_text int"


def words(draw, n):
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 9))) for _ in range(n))


@pytest.mark.parametrize("own, menu", [(5, 5), (5, 15), (5, 30), (3, 30), (10, 40)])
def test_menus_go_however_long_they_are(spark, own, menu):
    draw = random.Random(own * 100 + menu)
    rows = []
    for site in range(4):
        shared = [f"{words(draw, 4)} MENU" for _ in range(menu)]
        rows += [(150 * site + k, "\n".join([words(draw, 9) for _ in range(own)] + shared), f"s{site}", 1) for k in range(150)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for done in (line_dedup.drop_boilerplate_lines(docs), quality_rules.apply_quality_rules(docs)):
        assert done.where("kept_text LIKE '%MENU%' OR kept_text IS NULL").count() == 0
    depleted = quality_rules.apply_quality_rules(docs).where("NOT kept").count()
    assert depleted > 590 if menu >= 6 * own else depleted == 0


def shingles(text):
    found = text.split()
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))}


def plain_lines(rows, fewest, ratio):
    """Lines over the limits, near copies found by comparing all pages of a site with the first of each group."""
    sites = defaultdict(set)
    for _, text, source, _ in rows:
        sites[source].add(frozenset(x.strip().lower() for x in (text or "").split("\n") if x.strip()))
    texts = {frozenset(x.strip().lower() for x in (t or "").split("\n") if x.strip()): t or "" for _, t, _, _ in rows}
    gone = set()
    for source, pages in sites.items():
        groups = []
        for page in pages:
            a = shingles(texts[page])
            group = next((g for g in groups if len(a & g[0]) >= 0.8 * len(a | g[0])), None)
            if group:
                group[1].update(page)
            else:
                groups.append((a, set(page)))
        for line in set().union(*pages):
            n = sum(line in held for _, held in groups)
            if n >= fewest and n > ratio * len(pages):
                gone.add((source, line))
    return gone


def test_lines_match_a_plain_count(spark):
    """Pages with shared lines, copies, near copies, repeated rows, nulls and ties."""
    draw = random.Random(9)
    shared = [words(draw, draw.randint(1, 4)) for _ in range(12)]
    rows = []
    for source in ("a", "b", None):
        for k in range(60):
            own = [words(draw, 30) for _ in range(4)]
            rows.append((len(rows), "\n".join(own + draw.sample(shared, k % 5)), source, 1))
        base = [words(draw, 20) for _ in range(12)]
        for k in range(40):
            near = list(base)
            near[k % 12] = near[k % 12].rsplit(" ", 1)[0] + f" changed{k}"
            rows.append((len(rows), "\n".join(near + [shared[0].upper() + " "]), source, 1))
        rows += [(len(rows), "\n".join(base), source, 1)] * 30 + [(None, None, source, 1), (1, "", source, 1), (2, " \n\t", source, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)

    def left(gone):
        texts = []
        for _, text, source, _ in rows:
            kept = [x for x in (text or "").split("\n") if (source, x.strip().lower()) not in gone]
            texts.append(None if text is None else "\n".join(kept))
        return sorted(texts, key=str)

    cleaned = line_dedup.drop_boilerplate_lines(docs, max_ratio=0.05, min_pages=3)
    assert sorted([r.kept_text for r in cleaned.collect()], key=str) == left(plain_lines(rows, 3, 0.05))
    judged = quality_rules.apply_quality_rules(docs, max_documents=9)
    assert sorted([r.kept_text for r in judged.collect()], key=str) == left(plain_lines(rows, 10, 0))
