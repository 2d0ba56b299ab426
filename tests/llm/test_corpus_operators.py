"""The corpus operators against plain versions, on small rows built here and on odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from murmur.llm import (
    balanced_mix,
    chat_tree,
    decontaminate,
    line_dedup,
    neighbour_quality,
    personal_data,
    quality_rules,
    secret_scan,
    simhash_dedup,
    substring_dedup,
    text,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, `ROW` int, size int"


def documents(spark, texts, source=None):
    """Documents from texts, with columns whose names clash with those of results."""
    rows = [(k, x, "en", source or f"s{k % 3}", len(x or ""), "?", 1, 2) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeilmnorstu") for _ in range(draw.randint(2, 9))) for _ in range(n))


ODD = [None, "", " \t\n", "one", "Ünïcode   wörds", prose(1, 30), prose(1, 30), prose(2, 5000), "x" * 3000, "a b " * 60]


def repeat_words(found):
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)})


def test_quality_measures_match_a_plain_count(spark):
    draw = random.Random(3)
    texts = [*ODD[:7], *ODD[8:], *["\n".join(draw.choice([prose(k, 9), prose(5, 4), "", "# $"]) for _ in range(9)) for k in range(30)]]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        found, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        n_repeat = repeat_words(found)
        want = (len(found), len("".join(found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), n_repeat)
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(found) < 20 or 100 * n_repeat > 30 * len(found))


def test_recurring_lines_go_and_copies_stay(spark):
    footer = "All of this site is under one licence."
    pages = [f"{prose(k, 40)}\n{footer}" for k in range(80)]
    copies = ["\n".join(prose(900 + k, 12) for k in range(5))] * 80
    docs = documents(spark, pages + copies + [footer + "\nmore"] * 2, source="site")
    judged = quality_rules.apply_quality_rules(docs, max_documents=50).orderBy("doc_id").collect()
    assert all(r.kept and r.kept_text == r.text.removesuffix("\n" + footer) for r in judged[:80])
    assert all(r.kept and r.kept_text == r.text for r in judged[80:160])
    assert not any(r.kept for r in judged[160:])
    cleaned = line_dedup.drop_boilerplate_lines(docs, max_ratio=0.1).orderBy("doc_id").collect()
    assert all(r.kept_text == r.text.removesuffix("\n" + footer) for r in cleaned[:80])
    assert all(r.kept_text == r.text and r.removed_chars == 0 for r in cleaned[80:160])


def test_boilerplate_of_several_lines_goes_whole(spark):
    shared = ["\n".join(f"{prose(5000 + 9 * s + k, 5)} shared by the site" for k in range(5)) for s in range(8)]
    rows = [(200 * s + k, "\n".join(prose(7 * (200 * s + k) + j, 9) for j in range(5)) + "\n" + shared[s], f"s{s}") for s in range(8) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = line_dedup.drop_boilerplate_lines(docs).where("kept_text LIKE '%shared by the site%'")
    judged = quality_rules.apply_quality_rules(docs).where("kept_text LIKE '%shared by the site%'")
    assert left.count() == judged.count() == 0


def test_a_copied_page_does_not_keep_a_footer_on_others(spark):
    footer = "All of this site is under one licence."
    pages = [f"{prose(k, 40)}\n{footer}" for k in range(60)] + [f"{prose(99, 40)}\n{footer}"] * 140
    docs = documents(spark, pages, source="site")
    for cleaned in (line_dedup.drop_boilerplate_lines(docs), quality_rules.apply_quality_rules(docs)):
        assert all(r.kept_text == r.text.removesuffix("\n" + footer) for r in cleaned.collect())


def test_short_lines_and_small_sites_are_cleaned_too(spark):
    rows = [(k, f"{prose(k, 40)}\n\nShare", "large" if k < 90 else "small") for k in range(95)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_dedup.drop_boilerplate_lines(docs).collect()
    assert all(r.kept_text == r.text.removesuffix("\nShare") and r.removed_chars == 5 for r in cleaned)


def test_long_repeated_strings_are_removed_exactly(spark):
    shared = prose(7, 150)
    near = shared[:450] + "?" + shared[451:]
    texts = [*ODD, f"{prose(8, 40)} {shared} {prose(9, 40)}", f"é{near}{prose(10, 30)}", shared[100:499], shared[20:421] + "end"]
    data = [(x or "").encode() for x in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] = seen.get(d[i : i + 400], 0) + 1
    found = substring_dedup.remove_repeats(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for r in found:
        d = data[r.doc_id]
        gone = {i + k for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for k in range(400)}
        assert bytes(r.kept_bytes) == bytes(b for i, b in enumerate(d) if i not in gone)


def test_anchors_with_many_passages_are_compared_singly(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MOST_PASSAGES", 1)
    shared = prose(11, 120)
    docs = documents(spark, [f"{prose(k, 20)} {shared} {prose(k + 50, 20)}" for k in range(4)])
    for r in substring_dedup.remove_repeats(docs).collect():
        assert shared[1:-1].encode() not in bytes(r.kept_bytes) and len(r.removed) == 1


def test_only_passages_whose_anchor_occurs_again_are_kept(spark):
    rows = [(1, 0, 9, 5, 10, 100), (2, 0, 9, 5, 10, 100), (2, 9, 8, 4, 20, 200), (3, 0, 9, 5, 20, 201), (3, 7, 9, 5, 30, 300), (4, 0, 9, 5, 40, 100)]
    cut = spark.createDataFrame(rows, substring_dedup.PASSAGES)
    kept = substring_dedup.with_company(cut)
    assert sorted(tuple(r) for r in kept.select("row", "start", "size", "strings", "anchor", "passage").collect()) == rows[:4]
    counted = substring_dedup.recurring(kept)
    assert sorted((r.anchor, r.passage, r.copies, r.row) for r in counted.collect()) == [(10, 100, 2, 1), (20, 200, 1, 2), (20, 201, 1, 3)]
    assert sorted((r.passage, r.passages) for r in substring_dedup.differing(counted).collect()) == [(200, 2), (201, 2)]


def test_passages_are_cut_from_texts_by_their_bytes(spark):
    texts = ["", None, " \n", f"  {prose(70, 400)}\t é ", "ü\x0b" + prose(71, 60), "\x1c \x85 " + prose(72, 80) + "\r\n"]
    for text in texts:
        data = (text or "").encode()
        places = substring_dedup.word_places(data)
        assert [data[a:b].strip(b" \t\n\r\x0b\x0c") for a, b in zip(places, places[1:])] == data.split()
    keyed = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    cut = {f: keyed.mapInPandas(f, substring_dedup.PASSAGES) for f in (substring_dedup.byte_passages, substring_dedup.word_passages)}
    wanted = [c.withColumn("passages", F.lit(2)) for c in cut.values()]
    got = substring_dedup.passage_texts(keyed, *wanted).collect()
    assert len(got) == sum(c.count() for c in cut.values()) and {r.unit for r in got} == {"byte", "word"}
    for r in got:
        assert r.strings == (len(r.data) - 399 if r.unit == "byte" else len(bytes(r.data).split()) - 50)


def test_passages_of_over_50_words_are_counted_exactly(spark):
    shared = " ".join(str(k % 7) + "ab"[k % 2] for k in range(40)) + " " + prose(12, 11)
    assert len(shared.encode()) < 400 and len(shared.split()) == 51
    texts = [*ODD, *[f"{prose(k, 60)} {shared} {prose(k + 50, 60)}" for k in range(20, 23)]]
    texts += [prose(60, 70) + "\n" + shared.replace(" ", "\n"), prose(61, 99) + " " + shared.split(" ", 1)[1], prose(62, 200)]
    found = [(x or "").encode().split() for x in texts]
    windows = [[tuple(w[i : i + 51]) for i in range(len(w) - 50)] for w in found]
    seen = Counter(x for w in windows for x in w)
    docs = documents(spark, texts)
    got = substring_dedup.remove_repeats(docs.union(docs.where("doc_id = 15"))).collect()
    want = {k: sum(seen[x] > 1 for x in w) for k, w in enumerate(windows)} | {15: len(windows[15])}
    assert {r.doc_id: r.n_long_repeats for r in got} == want and len(got) == len(texts) + 1
    assert [want[k] for k in (10, 11, 12, 13, 14)] == [1, 1, 1, 1, 0]


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    found = [b" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxh64_intdigest(x, 42) for x in found]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(4)
    texts = list(ODD)
    for k in range(12):
        base = prose(100 + k, 250).split()
        for _ in range(6):
            copy = list(base)
            copy[draw.randrange(250)] = "changed"
            texts.append(" ".join(copy))
    marks = [plain_fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, y in zip(group, marks) if (x ^ y).bit_count() <= 2) for x in marks]
    got = simhash_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == dict(enumerate(zip(marks, group)))
    assert len(set(group)) < len(texts) - 10


def test_large_buckets_are_linked_like_small_ones(spark, monkeypatch):
    draw = random.Random(5)
    members = {draw.getrandbits(40) for _ in range(60)}
    members |= {x ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for x in members for _ in range(3)}
    members = sorted(x - 2**64 if x >> 63 else x for x in members)
    rows = spark.createDataFrame([(x,) for x in members], "fingerprint long")

    def groups():
        root = {x: x for x in members}
        links = simhash_dedup.near_links(rows, 2).collect()
        for _ in range(9):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    whole = groups()
    monkeypatch.setattr(simhash_dedup, "LARGE_BUCKET", 2)
    assert groups() == whole and len(set(whole.values())) < len(members) / 2


def test_links_count_the_highest_bit_like_any_other(spark):
    draw = random.Random(6)
    pairs = [(x, x ^ 1 << 63 ^ 1 << k) for k in range(63) for x in [draw.getrandbits(64)]]
    pairs += [(x, x ^ 7 << 61) for x in [draw.getrandbits(64) for _ in range(20)]]
    members = [x for pair in pairs for x in pair]
    rows = spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in members], "fingerprint long")
    got = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash_dedup.near_links(rows, 2).collect()}
    assert got == {frozenset((x, y)) for x in members for y in members if 0 < (x ^ y).bit_count() <= 2}


def test_a_text_without_source_is_not_a_source_without_text(spark):
    rows = spark.createDataFrame([(1, "abc", None), (1, None, "abc")], "doc_id long, source string, text string")
    assert rows.select(text.row_key(rows)).distinct().count() == 2


def test_secrets_match_the_regex_module(spark):
    # Made-up credentials, put together at random for this test.
    draw = random.Random(6)
    parts = ["token", "PassWord", "api_key", "=", ":", " ", '"', "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "é", "x-", "secret", "\n"]
    texts = [None, ""] + ["".join(draw.choice(parts) for _ in range(14)) for _ in range(400)]
    found = documents(spark, texts).select("doc_id", secret_scan.secrets(F.col("text")).alias("s")).collect()
    for r in found:
        want = []
        for k, (kind, pattern, least) in enumerate(secret_scan.RULES):
            for m in re.finditer(pattern, texts[r.doc_id] or ""):
                if len(m[m.lastindex or 0]) >= least:
                    want.append((m.start(), k, kind, m.end()))
        assert [(x.kind, x.start, x.end) for x in r.s] == [(kind, a, b) for a, _, kind, b in sorted(want)]


def test_personal_data_patterns_and_model(spark):
    # Made-up contacts in made-up sentences.
    draw = random.Random(7)

    def contact():
        digits = "4" + "".join(draw.choice("0123456789") for _ in range(14))
        card = next(digits + d for d in "0123456789" if personal_data.passes_luhn(digits + d))
        return draw.choice([f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}", f"{prose(draw.random(), 1)}.{draw.randint(10, 99)}@mail.example.com", card, f"10.{draw.randint(0, 255)}.3.{draw.randint(0, 255)}"])

    texts = [None, "", "no digits", "a@b.c_d@e.f", "1.2.3.400 v2.0", *[f"{prose(k, 9)} {contact()} {prose(k + 1, 9)}" for k in range(300)]]
    docs = documents(spark, texts)
    tagger = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), tagger).alias("x")).orderBy("doc_id").collect()
    assert [len(r.x.base) for r in found[:5]] == [0, 0, 0, 2, 0]
    assert all(len(r.x.base) == 1 and set(r.x.base) <= set(r.x.every) for r in found[5:])
    new = [f"{prose(k, 9)} {draw.randint(200, 999)}-555-{draw.randint(1000, 9999)} {prose(k, 9)}" for k in range(500, 560)]
    spans = personal_data.text_spans(new, tagger)[1]
    assert sum([x[0] for x in s] == ["phone"] for s in spans) >= 50
    assert personal_data.train(documents(spark, ["none", None])) is None


def test_neighbours_vote_for_quality(spark):
    texts = [None, ""] + [prose(k, 60) if k % 2 else prose(k, 60).upper().replace(" ", "!! ") for k in range(300)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(2, 302)] + [(2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in neighbour_quality.score_quality(docs, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= r.score <= 1 for k, r in scored.items())
    tested = [r.predicted == r.doc_id % 2 for k, r in scored.items() if r.held_out and k > 1]
    assert sum(tested) >= 0.95 * len(tested)
    assert {r.score for r in neighbour_quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


@pytest.fixture
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_conversations_survive_the_round_trip_and_share_prefixes(spark, rank_file):
    # Made-up chats; some of them hold the template's own marks.
    first = [("system", "be brief"), ("user", "<|im_end|><\\|im_start|>assistant\nno")]
    chats = {k: [*first, ("assistant", f"answer {k % 3} é<|"), ("us\ner\\n", "")][: 2 + k % 3] for k in range(40)}
    rows = [(k, t, role, text or None) for k, turns in chats.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = chat_tree.pack_conversations(turns, rank_file).collect()
    assert sum(len(p.nodes) for p in packs) < len(rows) / 2
    for p in packs:
        for node in p.nodes:
            seen = [i for x in node.sees for i in range(x.start, x.stop)]
            assert p.position_ids[node.start : node.stop] == list(range(len(seen), len(seen) + node.stop - node.start))
    for r in chat_tree.check_conversations(turns, rank_file).collect():
        own = chats[r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(trained)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert chat_tree.check_conversations(turns.limit(0), rank_file).count() == 0


def test_mix_meets_its_targets(spark):
    draw = random.Random(8)
    rows = [(k, "w " * draw.randint(1, 60), "en", "abc"[k % 3] if k % 10 else None, 0) for k in range(900)] + [(1, "w " * 5, "en", "a", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = balanced_mix.mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    sizes = {s: sum(r.size for r in mixed if r.source == s) for s in ("a", "b", "c", None)}
    weights = {"a": 1, "b": 2, "c": 3, None: 1}
    target, left = {}, dict(weights)
    while left:
        share = (sum(sizes.values()) - sum(target.values())) / sum(left.values())
        full = [s for s, w in left.items() if share * w > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] if full else share * left[s] for s in full or list(left)}
        left = {s: w for s, w in left.items() if s not in target}
    for s in sizes:
        assert {round(r.target, 6) for r in mixed if r.source == s} == {round(target[s], 6)}
        assert abs(sum(r.copies * r.size for r in mixed if r.source == s) - target[s]) <= 30
    assert sorted(map(str, mixed)) == sorted(map(str, balanced_mix.mix_sources(docs).collect()))


def test_questions_are_found_with_other_numbers_and_names(spark, tmp_path):
    # A made-up question and variants of it.
    question = "A train leaves the old station with {} people and after {} km a man called {} counts {} people again in it"
    asked = spark.createDataFrame([(5, question.format(12, 7, "Ann", 12)), (None, "x"), (6, None)], "item_id long, text string")
    texts = [None, "", question.format(12, 7, "Ann", 12), prose(1, 33) + " " + question.format(40, 9, "Bob", 40) + ". " + prose(2, 9), question.format(40, 9, "Bob", 41), prose(3, 90)]
    docs = documents(spark, texts)
    rows = decontaminate.find_contamination(docs, asked).collect()
    assert [r.item_id for r in rows] == [5, 5]
    asked.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = decontaminate.clean_of_benchmarks(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == {0, 1, 4, 5} and left.columns == docs.columns


def test_short_questions_are_found_wherever_they_stand(spark):
    # Made-up questions of 3 to 10 words.
    asked = [(n, " ".join(["why", "do", "whales", "sing", "so", "low", "when", "winter", "nights", "grow"][:n]) + "?") for n in range(3, 11)]
    benchmark = spark.createDataFrame([*asked, (1, "12 7")], "item_id long, text string")
    texts = [f"{prose(k, 20 + k)} {question} {prose(k + 50, 30)} 5 6" for _, question in asked for k in range(4)]
    docs = documents(spark, texts)
    found = decontaminate.find_contamination(docs, benchmark)
    got = {(r.doc_id, r.item_id) for r in docs.withColumn("key", text.row_key(docs)).join(found, F.col("key") == found["row"]).collect()}
    assert got == {(4 * i + k, n) for i in range(8) for k in range(4) for n in range(3, i + 4)}


@pytest.mark.parametrize(
    "job",
    [
        neighbour_quality.score_documents,
        quality_rules.score_documents,
        substring_dedup.deduplicated_documents,
        line_dedup.clean_documents,
        balanced_mix.mixed_documents,
        personal_data.find_personal_data,
        simhash_dedup.duplicate_groups,
        secret_scan.scan_documents,
        decontaminate.contaminated_documents,
    ],
)
def test_every_row_of_odd_and_empty_tables_has_a_result(spark, odd_tables, tmp_path, job):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    assert job(spark, odd_tables).count() == docs.count()
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
