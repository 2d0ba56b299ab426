"""Benchmark questions in documents against a plain search, and texts that only look like them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from murmur.llm import decontaminate
from murmur.llm.text import row_key

NAMES = ["Ann", "Bob", "Cyd"]


def words(draw, n):
    return ["".join(draw.choices("abcdeilmnorstu", k=draw.randint(4, 9))) for _ in range(n)]


def matches(spark, texts, asked):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    benchmark = spark.createDataFrame(asked, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark)
    keyed = docs.withColumn("key", row_key(docs)).join(found, F.col("key") == found["row"])
    return {(r.doc_id, r.item_id) for r in keyed.collect()}


def test_single_words_and_lists_of_numbers_are_no_questions(spark):
    # Made-up questions that say too little to be told from other text.
    asked = [(1, "water"), (2, "1990 1991 1992 1993 1994 1995 1996 1997 1998 1999 2000 2001 2002"), (3, "12 km"), (4, "in 7"), (5, "What is 3 + 4 * 5 - 6 / 7 + 8?")]
    texts = ["the water runs", " ".join(map(str, range(1985, 2020))), "it is 12 km away in 7 days", "what is 1 2 3 4 5 6 7"]
    assert matches(spark, texts, asked) == set()


def test_shared_words_count_by_number_and_not_by_place(spark):
    draw = random.Random(5)
    question = words(draw, 30)
    texts, want = [], set()
    for shared in range(7, 15):
        for place in range(9):
            if shared >= 11:
                want.add((len(texts), 1))
            texts.append(" ".join(words(draw, 20 + place) + question[place : place + shared] + words(draw, 20)))
    assert matches(spark, texts, [(1, " ".join(question))]) == want


def plain_template(found):
    return [("n", w) if w[0].isdigit() else ("a", w.lower()) if w in NAMES else ("", w) for w in found]


def plain_match(document, question):
    """Whether 11 words in a row, or the whole shorter question, agree, each name or number of it always replaced alike."""
    size, found = min(11, len(question)), False
    for offset in range(-len(question), len(document)):
        slots, met, alike = {}, False, True
        held = []
        for k, (kind, word) in enumerate(question):
            at = k + offset
            same = 0 <= at < len(document) and document[at][0] == kind and (kind or document[at][1] == word)
            held = [*held, (kind, word, document[at][1])] if same else []
            if len(held) >= size:
                window = held[-size:]
                if 2 * sum(not x[0] for x in window) >= size and sum(not x[0] for x in window) >= 3:
                    met = True
                    for kind_, a, b in window:
                        if kind_ and slots.setdefault(a, b) != b:
                            alike = False
        found = found or (met and alike)
    return found


def test_questions_match_a_plain_search(spark):
    """Questions of all lengths with names and numbers, whole, cut, re-parameterised and inconsistent."""
    draw = random.Random(6)
    few = words(draw, 6)

    def mixed(n):
        return [draw.choice([*few, *few, *few, draw.choice(NAMES), str(draw.randint(2, 4))]) for _ in range(n)]

    questions = [["so", *mixed(draw.randint(2, 16))] for _ in range(25)]
    documents = []
    for _ in range(150):
        text = draw.choice(questions)
        cut = text[draw.randint(0, 3) :] if draw.random() < 0.3 else text
        swap = dict(zip([*NAMES, "2", "3", "4"], [*draw.sample(NAMES, 3), *draw.sample(["5", "6", "7"], 3)]))
        changed = [swap.get(w, w) for w in cut]
        if draw.random() < 0.3:
            changed[draw.randrange(len(changed))] = "9"
        documents.append(["so", *mixed(9), "so", *changed, "so", *mixed(5)])
    got = matches(spark, [" ".join(d) for d in documents], [(k, " ".join(q)) for k, q in enumerate(questions)])
    want = {
        (i, k) for i, d in enumerate(documents) for k, q in enumerate(questions) if plain_match(plain_template(d), plain_template(q))
    }
    assert got == want and len(want) > 50
