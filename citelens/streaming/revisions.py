"""Published totals kept current month by month, with a log of what each month changed.

Three things are stored after every month: the paper versions it brought,
the totals of all cells (class, year and quarter) and the log rows.  Scores have
four decimals and are added up as whole numbers, so a total can be
corrected by taking old scores out and putting new ones in, without an error that
grows.  Only when a maximum moves are all papers scored again.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import config
from citelens.operators.features import MAXIMA, METRICS, attach_maxima, impact_score
from citelens.operators.scoring import calendar_parts, explode_classes
from citelens.sources.messages import Topics, stream_messages
from citelens.sources.tables import read_stored
from citelens.streaming import decode
from citelens.streaming.runs import run_stream

CELL = ("class_code", "year", "quarter")
UNITS = 10 ** config.SCORE_DECIMALS
STEP_SCHEMA = "batch long, month date, max_citations int, max_references int, max_authors int"
VERSION_SCHEMA = ("id string, version struct<timestamp: timestamp, partition: int, offset: bigint, pos: int>, public_date date, "
                  "source double, co_authorship int, citation_count int, ref_count int, classes array<string>, batch long, month date")
TOTALS_SCHEMA = "class_code string, year int, quarter int, units long, scored long, papers long, batch long, month date"
LOG_SCHEMA = ("class_code string, year int, quarter int, total_score double, paper_count bigint, previous_total_score double, "
              "previous_paper_count bigint, batch long, month date")


def _of_steps(table: DataFrame, steps: list) -> DataFrame:
    """Rows written by finished ``steps``; what a run that was cut off left behind is not read."""
    done = [(F.col("batch") == s.batch) & (F.col("month") == F.lit(s.month)) for s in steps]
    return table.where(reduce(Column.__or__, done, F.lit(False)))


def newest(versions: DataFrame) -> DataFrame:
    """The latest version of every paper."""
    rest = [c for c in versions.columns if c not in ("id", "batch", "month")]
    return versions.groupBy("id").agg(F.max_by(F.struct(*rest), "version").alias("_v")).select("id", "_v.*")


def cell_parts(papers: DataFrame, maxima: DataFrame, sign: int = 1) -> DataFrame:
    """What ``papers`` add to each cell (or take from it): score units, scored pairs and pairs."""
    scored = attach_maxima(papers, maxima).withColumn("units", F.round(impact_score() * UNITS).cast("long"))
    return calendar_parts(explode_classes(scored)).groupBy(*CELL).agg(
        (sign * F.coalesce(F.sum("units"), F.lit(0))).alias("units"), (sign * F.count("units")).alias("scored"),
        (sign * F.count(F.lit(1))).alias("papers"))


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*CELL).agg(*(F.sum(c).alias(c) for c in ("units", "scored", "papers"))).where("papers > 0")


def _published(totals: DataFrame, prefix: str = "") -> DataFrame:
    """Cells as readers see them; a cell without any score has a null total."""
    return totals.select(*(F.col(c).alias(f"_{prefix}{c}") for c in CELL),
                         F.when(F.col("scored") > 0, F.col("units") / UNITS).alias(f"{prefix}total_score"),
                         F.col("papers").alias(f"{prefix}paper_count"))


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells whose published values differ, with both; one without papers has a null total and 0 papers."""
    old, new = _published(before, "previous_"), _published(after)
    same = [F.col(f"_{c}").eqNullSafe(F.col(f"_previous_{c}")) for c in CELL]
    both = new.join(old, reduce(Column.__and__, same), "full")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("paper_count", "previous_paper_count")}
    differ = ~F.col("total_score").eqNullSafe(F.col("previous_total_score")) | (F.col("paper_count") != F.col("previous_paper_count"))
    present = F.col("paper_count") > 0
    return both.withColumns(counts).where(differ).select(
        *(F.when(present, F.col(f"_{c}")).otherwise(F.col(f"_previous_{c}")).alias(c) for c in CELL),
        "total_score", "paper_count", "previous_total_score", "previous_paper_count")


def apply_month(features: DataFrame, area: str, batch: int, month: date) -> None:
    """Bring the totals in ``area`` up to date with one month's decoded ``features`` and log what changed.

    Everything goes to folders of this batch and month, the step's own entry
    last; a step that was cut off is written anew, a finished one is left alone.
    """
    spark = features.sparkSession
    steps = sorted(read_stored(spark, f"{area}/steps", STEP_SCHEMA).collect(), key=lambda s: (s.batch, s.month))
    if any((s.batch, s.month) == (batch, month) for s in steps):
        return
    own = f"batch={batch}/month={month}"
    stored = _of_steps(read_stored(spark, f"{area}/papers", VERSION_SCHEMA), steps)
    before = _of_steps(read_stored(spark, f"{area}/totals", TOTALS_SCHEMA), steps[-1:]).drop("batch", "month")

    order = F.struct("timestamp", "partition", "offset", "pos").alias("version")
    arrived = newest(features.where(F.col("id").isNotNull()).select("id", order, *decode.TYPED_COLUMNS[1:]))
    known = newest(stored.join(arrived.select("id"), "id", "left_semi")).withColumnRenamed("id", "_id")
    # An earlier message that comes late changes nothing.
    news = arrived.join(known.select("_id", F.col("version").alias("_known")), F.col("id") == F.col("_id"), "left")
    news.where(F.col("_known").isNull() | (F.col("version") > F.col("_known"))).drop("_id", "_known").write.mode(
        "overwrite").parquet(f"{area}/papers/{own}")
    changed = spark.read.parquet(f"{area}/papers/{own}")
    replaced = newest(stored.join(changed.select("id"), "id", "left_semi"))

    tops = [F.max(m).alias(x) for m, x in zip(METRICS, MAXIMA)]
    old_tops, new_tops, lost_tops = (
        tuple(steps[-1][x] for x in MAXIMA) if steps else (None,) * len(MAXIMA), changed.agg(*tops).first(), replaced.agg(*tops).first())
    # A maximum stands unless a new value passes it, or a paper that held it was replaced.
    stands = all(old is not None and (new or 0) <= old and lost != old for old, new, lost in zip(old_tops, new_tops, lost_tops))
    everything = newest(stored.unionByName(changed.withColumns({"batch": F.lit(batch), "month": F.lit(month)})))
    if not stands:
        new_tops = tuple(everything.agg(*tops).first())
        stands = new_tops == old_tops
    else:
        new_tops = old_tops
    maxima = spark.createDataFrame([new_tops], ", ".join(f"{x} int" for x in MAXIMA))
    if stands:
        totals = before.unionByName(cell_parts(changed, maxima)).unionByName(cell_parts(replaced, maxima, -1))
    else:
        totals = cell_parts(everything, maxima)
    _summed(totals).write.mode("overwrite").parquet(f"{area}/totals/{own}")
    after = spark.read.schema(TOTALS_SCHEMA).parquet(f"{area}/totals/{own}").drop("batch", "month")
    changed_cells(before, after).write.mode("overwrite").parquet(f"{area}/log/{own}")
    maxima.write.mode("overwrite").parquet(f"{area}/steps/{own}")


def revision_log(spark: SparkSession, area: str) -> DataFrame:
    """What every month changed: one row per month and cell, with the values before and after."""
    steps = read_stored(spark, f"{area}/steps", STEP_SCHEMA).collect()
    log = _of_steps(read_stored(spark, f"{area}/log", LOG_SCHEMA), steps)
    return log.select("month", *CELL, "total_score", "paper_count", "previous_total_score", "previous_paper_count")


def revise_totals(spark: SparkSession, topics: Topics, area: str, trigger: dict | None = None) -> DataFrame:
    """Read all unread messages, month by month, and give the whole revision log.

    A month is that of the message time, in UTC.  Messages of a month that an earlier
    run has logged are taken with the month after the last one logged.  The
    stream's position lies in ``area``, so a restart neither repeats nor loses log rows.
    """
    def sink(messages: DataFrame, batch: int) -> None:
        session = messages.sparkSession
        earlier = [s.month for s in read_stored(session, f"{area}/steps", STEP_SCHEMA).where(F.col("batch") < batch).collect()]
        month = F.trunc(F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())), "month")
        if earlier:
            month = F.greatest(month, F.add_months(F.lit(max(earlier)), 1))
        decode.decoded_with_time(messages).withColumn("month", month).write.mode("overwrite").partitionBy("month").parquet(
            f"{area}/messages/batch={batch}")
        features = session.read.parquet(f"{area}/messages/batch={batch}")
        for row in features.select("month").distinct().orderBy("month").collect():
            apply_month(features.where(F.col("month") == F.lit(row.month)), area, batch, row.month)

    run_stream(stream_messages(spark, topics).writeStream.foreachBatch(sink), f"{area}/checkpoint", trigger or {"availableNow": True})
    return revision_log(spark, area)
