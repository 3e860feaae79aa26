import pytest

from citelens.sources.messages import Topics, read_messages, write_messages


def test_topics_need_exactly_one_source():
    with pytest.raises(ValueError):
        Topics()
    with pytest.raises(ValueError):
        Topics(path="/x", kafka={"subscribe": "t"})
    assert Topics(kafka={"subscribe": "t"}).path is None


def test_message_sink_appends_kafka_shaped_rows(spark, scratch):
    rows = spark.createDataFrame([("records-2020", '{"id": "1"}'), ("articles", "[]")], "topic string, value string")
    write_messages(rows, f"{scratch}/out")
    write_messages(rows, f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == ["topic", "value"] and back.count() == 4
    assert sorted(bytes(r.value).decode() for r in back.collect())[0] == '[]'


def test_stored_messages_read_with_the_topic_shape(spark, data_root):
    msgs = read_messages(spark, Topics(path=f"{data_root}/sf0.001/feature_messages.parquet*"))
    assert msgs.columns == ["topic", "partition", "offset", "timestamp", "value"] and msgs.count() > 0
