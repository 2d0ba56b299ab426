"""The stages from raw documents to a training mix, alone and in a row."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from murmur.llm.text import read_table

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, `row` int, text string, source string, kept string, n_chars long, size string"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    """A made-up question as benchmark, and made-up documents: clean, short, boilerplate, copied, contaminated, odd."""
    folder = str(tmp_path_factory.mktemp("tables"))
    question = "so why do the old whales of the north sing so low when the winter nights grow long"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [prose(k) + "\nRead more" for k in range(80)]
    texts += [prose(500)] * 5 + [prose(501, 9), None, "", " \n", f"{prose(502)} {question.upper()} {prose(503)}"]
    rows = [(k, k, x, "site" if k % 9 else None, "k", len(x or ""), "s") for k, x in enumerate(texts)]
    rows += [rows[3]] * 2 + [(None, None, None, None, None, None, None), (3, 0, prose(504), "site", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def after(spark, folder, name):
    docs = read_table(spark, folder, "documents")
    done = STAGES[name](spark, docs, folder)
    assert done.schema.names == docs.schema.names
    return done.collect()


def test_quality_rules_reject_short_texts_and_remove_boilerplate(spark, small_folder):
    rows = after(spark, small_folder, "quality rules")
    assert {r.doc_id for r in rows} == {*range(85), 89}
    assert sum("Read more" in r.text for r in rows if r.source) == 0
    assert sum(r.doc_id == 3 and r.row == 3 for r in rows) == 3
    assert all(r.n_chars == len(r.text) and (r.kept, r.size) in (("k", "s"), (None, None)) for r in rows)


def test_line_stage_keeps_every_document(spark, small_folder):
    rows = after(spark, small_folder, "line de-duplication")
    assert len(rows) == 94 and not any("Read more" in (r.text or "") for r in rows)
    assert sum(r.text is None for r in rows) == 2


def test_one_document_of_each_group_stays(spark, small_folder):
    rows = after(spark, small_folder, "near-duplicates")
    ids = sorted(r.doc_id for r in rows)
    assert ids == sorted([*range(81), 85, 86, 89, 3])


def test_contaminated_documents_go(spark, small_folder):
    rows = after(spark, small_folder, "benchmark decontamination")
    assert len(rows) == 93 and 89 not in {r.doc_id for r in rows}


def test_mix_takes_no_document_over_three_times(spark, small_folder):
    rows = after(spark, small_folder, "source mix")
    taken = [r.doc_id for r in rows if r.text and r.text.strip()]
    assert taken and max(taken.count(k) for k in set(taken) - {3}) <= 3


def test_stages_in_a_row(spark, small_folder, odd_tables):
    for folder in (small_folder, odd_tables):
        docs = read_table(spark, folder, "documents")
        mixed = corpus_pipeline.run(spark, folder)
        assert mixed.schema.names == docs.schema.names and 0 < mixed.select("doc_id").distinct().count() < docs.count()


def test_empty_tables_pass_through(spark, small_folder, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_folder, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
