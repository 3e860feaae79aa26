import datetime as dt
import json

from pyspark.sql import functions as F

from citelens.sources.messages import MESSAGE_SCHEMA, Topics
from citelens.streaming import decode, publish, runs

T0 = dt.datetime(2024, 1, 1)


def msg(topic, partition, offset, value, minutes=0):
    data = None if value is None else bytearray(value if isinstance(value, bytes) else json.dumps(value).encode())
    return (topic, partition, offset, T0 + dt.timedelta(minutes=minutes), data)


def feature(pid, cites=1, classes=("MEDI",), date="01/02/2020"):
    return {"id": pid, "publicDate": date, "source": 1, "coAuthorship": "3", "citationCount": cites,
            "refCount": "", "Class": list(classes)}


def first_batch():
    # Made-up messages: objects, an array, a replay, broken and null values.
    return [
        msg("records-2020", 0, 0, feature("p1", 1, ("MEDI", "PHYS"))),
        msg("records-2020", 0, 1, feature("p2", "7", ())),
        msg("articles", 1, 0, [feature("N1", 2, ()) | {"Class": "BIOC"}, 5, feature("N2", None)]),
        msg("records-2020", 0, 2, b'{"id": "p3", "publicDate": '),
        msg("records-2020", 0, 3, None),
        msg("records-2020", 0, 4, [1, "x"]),
    ]


def second_batch():
    return [
        msg("records-2020", 1, 0, feature("p1", 9, ("PHYS",)), minutes=5),
        msg("records-2020", 1, 1, feature("p2", 8, ("ENER",)), minutes=-5),  # late: older than its replacement
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_and_rejects(spark):
    df = frame(spark, first_batch())
    rows = {(r.topic, r.offset, r.pos): r for r in decode.decode_messages(df).collect()}
    assert set(rows) == {("records-2020", 0, 0), ("records-2020", 1, 0), ("articles", 0, 0), ("articles", 0, 2)}
    p2 = rows[("records-2020", 1, 0)]
    assert (p2.citation_count, p2.ref_count, p2.classes, str(p2.public_date)) == (7, None, [""], "2020-02-01")
    assert rows[("articles", 0, 0)].classes == ["BIOC"]
    rejects = {(r.offset, r.reason) for r in decode.message_rejects(df).collect()}
    assert rejects == {(2, "invalid_json"), (3, "null_value"), (4, "no_feature")}


def test_replay_keeps_text(spark):
    raw = {r.id: r for r in decode.raw_features(frame(spark, first_batch())).collect()}
    assert raw["p1"].Class == '["MEDI","PHYS"]' and raw["p2"].refCount == "" and raw["N2"].citationCount is None
    assert raw["N1"].Class == "BIOC" and raw["p1"].source == "1"


def test_replay_keeps_the_spelling_of_numbers(spark):
    values = [b'{"id": "1", "source": 1.0, "Class": ["A", "B"]}', b'[7, "x", {"id": "2", "source": 1.50, "refCount": 3}, {"id": 3}]', b"{", b"5"]
    rows = [("t", 0, k, None, v) for k, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {(r.offset, r.pos): (r.id, r.source, r.refCount, r.Class) for r in decode.raw_features(messages).collect()}
    assert got == {(0, 0): ("1", "1.0", None, '["A","B"]'), (1, 2): ("2", "1.50", "3", None), (1, 3): ("3", None, None, None)}


def test_rejects_are_stored_with_the_features(spark, scratch):
    _write(spark, first_batch(), f"{scratch}/topics")
    runs.drain_features(spark, Topics(path=f"{scratch}/topics"), f"{scratch}/table", f"{scratch}/ck")
    messages = frame(spark, first_batch())
    stored = spark.read.parquet(f"{scratch}/table").where("status <> 'ok'")
    assert {(r.offset, r.status) for r in stored.collect()} == {(r.offset, r.reason) for r in decode.message_rejects(messages).collect()}
    assert runs.stored_features(spark, f"{scratch}/table").count() == decode.decode_messages(messages).count()


def _write(spark, rows, folder):
    frame(spark, rows).write.mode("append").parquet(folder)


def test_incremental_drain_equals_batch(spark, scratch):
    topics = Topics(path=f"{scratch}/topics")
    _write(spark, first_batch(), f"{scratch}/topics")
    runs.drain_features(spark, topics, f"{scratch}/table", f"{scratch}/ck")
    _write(spark, second_batch(), f"{scratch}/topics")
    runs.drain_features(spark, topics, f"{scratch}/table", f"{scratch}/ck")
    assert runs.stored_features(spark, f"{scratch}/table").count() == 6  # each message read once
    got = {r.id: r.citation_count for r in runs.latest_stored_features(spark, f"{scratch}/table").collect()}
    batch = decode.latest_per_paper(decode.decoded_with_time(frame(spark, first_batch() + second_batch())))
    assert got == {r.id: r.citation_count for r in batch.collect()} == {"p1": 9, "p2": 7, "N1": 2, "N2": None}


def test_class_counts_survive_restart(spark, scratch):
    topics = Topics(path=f"{scratch}/topics")
    _write(spark, first_batch(), f"{scratch}/topics")
    first = {tuple(r) for r in runs.count_classes(spark, topics, f"{scratch}/versions", f"{scratch}/ck").collect()}
    assert first == {("MEDI", 2), ("PHYS", 1), ("", 1), ("BIOC", 1)}
    _write(spark, second_batch(), f"{scratch}/topics")
    second = {tuple(r) for r in runs.count_classes(spark, topics, f"{scratch}/versions", f"{scratch}/ck").collect()}
    # p1 moved from MEDI and PHYS to PHYS only; the late p2 message loses.
    assert second == {("MEDI", 1), ("PHYS", 1), ("", 1), ("BIOC", 1)}


def test_tail_emits_every_message(spark, scratch):
    topics = Topics(path=f"{scratch}/topics")
    _write(spark, first_batch(), f"{scratch}/topics")
    q = runs.tail_messages(spark, topics, f"{scratch}/out", f"{scratch}/ck", interval="1 second")
    q.processAllAvailable()
    q.stop()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == 6 and out.where(F.col("text").isNull()).count() == 1


def test_approx_papers(spark, scratch):
    rows = [msg("t", 0, i, feature(f"p{i % 300}")) for i in range(900)]
    _write(spark, rows, f"{scratch}/topics")
    got = runs.approx_papers_per_topic(spark, Topics(path=f"{scratch}/topics"), f"{scratch}/est", f"{scratch}/ck")
    (row,) = got.collect()
    assert abs(row.distinct_papers - 300) / 300 <= 0.02


def test_publish_batches_law(spark):
    rows = [(f"N{i:05d}", "01/01/2020", "1.5", "3", "1", "2", "MEDI", "features_articles_1.csv") for i in range(1234)]
    rows += rows[:10]
    df = spark.createDataFrame(rows, "id string, publicDate string, source string, coAuthorship string, "
                                     "citationCount string, refCount string, Class string, source_file string")
    msgs = publish.article_batches(df.repartition(3)).collect()
    arrays = [json.loads(m.value) for m in msgs]
    assert all(1 <= len(a) <= 500 for a in arrays)
    ids = [o["id"] for a in arrays for o in a]
    assert sorted(ids) == sorted({r[0] for r in rows})
    assert arrays[0][0]["source"] == 1.5 and arrays[0][0]["citationCount"] == 1
