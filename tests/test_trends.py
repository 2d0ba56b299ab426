"""Trend ranking, track lists, tagging and tracking on hand-written snapshots and posts."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.operators import trends as TR

SNAP_SCHEMA = (
    "snapshot_id bigint, as_of timestamp, location struct<name:string,woeid:bigint>, "
    "trends array<struct<name:string,url:string,query:string,tweet_volume:bigint>>"
)


def _snapshots(spark, rows):
    import datetime as dt

    data = []
    for sid, woeid, as_of, trends in rows:
        data.append((sid, dt.datetime(2026, 3, as_of), ("p", woeid), [(n, None, None, v) for n, v in trends]))
    return spark.createDataFrame(data, SNAP_SCHEMA)


def test_top_topics_fill_and_ties(spark):
    snaps = _snapshots(
        spark,
        [
            (1, 1, 1, [("a", 10), ("b", None), ("c", 30), ("d", 20)]),
            (2, 1, 2, [("a", 5), ("b", 5)]),
            (2, 1, 2, [("a", 5), ("b", 5)]),  # stored twice
            (3, 2, 3, []),
        ],
    )
    top = {(r.snapshot_id, r.rank): (r.name, r.tweet_volume) for r in TR.top_topics(snaps, 3).collect()}
    assert top == {(1, 1): ("c", 30), (1, 2): ("d", 20), (1, 3): ("a", 10), (2, 1): ("b", 5), (2, 2): ("a", 5)}
    one = {(r.snapshot_id, r.rank): r.name for r in TR.top_topics(snaps, 1).collect()}
    assert one[(2, 1)] == "b"


def test_build_track_list_appends_keyword(spark):
    snaps = _snapshots(spark, [(1, 1, 1, [("a", 10), ("b", None)]), (3, 2, 3, [])])
    rows = sorted(TR.build_track_list(snaps, "Orbit\n", 3).collect())
    assert [tuple(r) for r in rows] == [
        (1, 1, "a", 10, False),
        (1, 2, "b", 0, False),
        (1, 3, "Orbit\n", None, True),
        (3, 1, "Orbit\n", None, True),
    ]


def test_default_snapshot_and_terms(spark):
    snaps = _snapshots(
        spark,
        [(1, 1, 5, [("x", 1)]), (2, 1, 9, [("#c", 30), ("#d", 20)]), (3, 7, 20, [("z", 99)])],
    )
    terms = TR.current_terms(snaps, "Orbit", 3)
    assert terms.trends == ("#c", "#d")
    assert terms.ordered == ["#c", "#d", "Orbit"]


def test_tag_topic_rules(spark):
    terms = TR.TrackTerms(("#c", "#d"), "Orbit")
    df = spark.createDataFrame([(1, "#d #c"), (2, "#d Orbital"), (3, "orbit"), (4, None), (5, "#c")], "id int, text string")
    got = {r.id: r.topic for r in df.select("id", TR.tag_topic("text", terms).alias("topic")).collect()}
    assert got == {1: "#d", 2: "Orbit", 3: None, 4: None, 5: "#c"}


def test_track_filter_matches_whole_words_any_case(spark):
    terms = ["#LumoraCup", "Solar Flare", "Lumora", "Lumora"]
    df = spark.createDataFrame(
        [
            (1, "go #lumoracup!"),
            (2, "the SOLAR wind and a flare."),
            (3, "lumoras everywhere"),
            (4, "@Lumora: hi"),
            (5, None),
            (6, ""),
            (7, "solar"),
        ],
        "id int, text string",
    )
    got = {r.id: r.terms for r in TR.track_filter(df, terms).collect()}
    assert got == {1: ["#LumoraCup"], 2: ["Solar Flare"], 4: ["Lumora", "Lumora"]}


def test_track_terms_per_keyword(spark):
    kw = spark.createDataFrame([(1, "Lumora"), (2, " x\n")], "keyword_id bigint, content string")
    rows = sorted(tuple(r) for r in TR.track_terms(kw, ("a", "b")).collect())
    assert rows == [(1, 1, "a"), (1, 2, "b"), (1, 3, "Lumora"), (2, 1, "a"), (2, 2, "b"), (2, 3, " x\n")]


def test_filled_volumes(spark):
    snaps = _snapshots(spark, [(1, 1, 1, [("a", None), ("b", 3)])])
    vols = TR.with_filled_volumes(snaps).select(F.col("trends.tweet_volume").alias("v")).first().v
    assert vols == [0, 3]


def test_publish_keeps_a_running_count(spark, small_tables):
    from murmur.plans import trend_jobs
    from murmur.session import run_folder

    root = run_folder(spark, "t_topics")
    first = trend_jobs.publish_tracked_posts(spark, small_tables, root).count()
    trend_jobs.publish_tracked_posts(spark, small_tables, root)
    assert first > 0
    assert trend_jobs.published_total(spark, root, "feed_stream_Lumora") == 2 * first
    assert spark.read.text(f"{root}/feed_stream_Lumora").count() == 2 * first


def test_build_track_list_replaces_the_filled_snapshots(spark, small_tables, tables_dir):
    from murmur.plans import trend_jobs
    from murmur.session import run_folder
    from murmur.sinks.index import read_latest

    out = run_folder(spark, "t_filled")
    # The second run takes the place of the first.
    trend_jobs.build_track_list(spark, small_tables, snapshots_out=out)
    rows = trend_jobs.build_track_list(spark, tables_dir, snapshots_out=out)
    written = read_latest(spark, out)
    stored = spark.read.parquet(f"{tables_dir}/trend_snapshots.parquet")
    assert written.count() == stored.select("snapshot_id").distinct().count()
    vols = written.select(F.explode("trends.tweet_volume").alias("v"))
    assert vols.where(F.col("v").isNull()).count() == 0
    assert rows.select("snapshot_id").distinct().count() == written.count()
