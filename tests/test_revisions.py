"""Totals kept current month by month equal totals computed from scratch after every month."""

import json
import random
from datetime import datetime, timedelta

from citelens.operators import features as feat
from citelens.operators import scoring
from citelens.sources.messages import MESSAGE_SCHEMA, Topics
from citelens.streaming import decode, revisions


def made_up_messages(seed, count, start, days):
    """Invented feature messages; papers return with other counts, classes and dates."""
    rng = random.Random(seed)
    rows = []
    for offset in range(count):
        paper = {"id": str(rng.randrange(25)), "publicDate": rng.choice(["01/02/2020", "11/07/2021", None]), "source": 1.5,
                 "coAuthorship": rng.choice([3, "5", 9]), "citationCount": rng.choice([rng.randrange(40), None]),
                 "refCount": rng.choice([0, 30]), "Class": rng.choice(["MEDI", ["ENGI", "MEDI"], ["ARTS", "ARTS"], []])}
        rows.append((f"t{seed}", 0, offset, start + timedelta(days=rng.random() * days), json.dumps(paper).encode()))
    return rows


def totals_of(spark, rows):
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    papers = feat.score_papers(decode.latest_per_paper(decode.decoded_with_time(messages)))
    totals = scoring.quarterly_scores(scoring.calendar_parts(scoring.explode_classes(papers)))
    return {tuple(r)[:3]: (r.total_score, r.paper_count) for r in totals.collect()}


def expected_log(spark, steps):
    """Month, cell, values after and before of every change; ``steps`` gives all messages up to each month."""
    before, rows = {}, set()
    for month, messages in steps:
        after = totals_of(spark, messages)
        for cell in before.keys() | after.keys():
            new, old = after.get(cell, (None, 0)), before.get(cell, (None, 0))
            if new != old:
                rows.add((month, *cell, *new, *old))
        before = after
    return rows


def test_the_log_equals_monthly_recomputation(spark, scratch):
    first = made_up_messages(1, 90, datetime(2024, 1, 1), 120)
    later = made_up_messages(2, 40, datetime(2024, 3, 1), 120)
    topics = Topics(path=f"{scratch}/messages/*.parquet")
    spark.createDataFrame(first, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/messages/1.parquet")
    steps = [(datetime(2024, m, 1).date(), [r for r in first if r[3].month <= m]) for m in range(1, 5)]
    log = revisions.revise_totals(spark, topics, f"{scratch}/area").collect()
    assert len(log) == len({tuple(r) for r in log}) and {tuple(r) for r in log} == expected_log(spark, steps)

    # Messages of months already logged are taken with the month after the last one.
    spark.createDataFrame(later, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/messages/2.parquet")
    steps += [(datetime(2024, m, 1).date(), first + [r for r in later if r[3].month <= m]) for m in (5, 6)]
    log = revisions.revise_totals(spark, topics, f"{scratch}/area").collect()
    assert {tuple(r) for r in log} == expected_log(spark, steps)
    assert len(revisions.revise_totals(spark, topics, f"{scratch}/area").collect()) == len(log)


def test_a_step_cut_off_is_written_anew(spark, scratch):
    rows = made_up_messages(3, 60, datetime(2024, 1, 1), 25)
    features = decode.decoded_with_time(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    month = datetime(2024, 1, 1).date()
    # What a run without a finished step leaves behind is not read.
    for table in ("papers", "totals", "log"):
        spark.range(3).write.parquet(f"{scratch}/area/{table}/batch=0/month=2023-12-01")
    for _ in range(2):
        revisions.apply_month(features, f"{scratch}/area", 1, month)
        assert {tuple(r) for r in revisions.revision_log(spark, f"{scratch}/area").collect()} == expected_log(spark, [(month, rows)])
