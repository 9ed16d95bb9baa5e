"""Streaming jobs over a feed cut into several files, with restarts, against batch answers."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from blotter.plans.feed import keyed_upsert, revision_bursts
from blotter.plans.ingest import typed_reports
from blotter.sources.tables import read_reports
from blotter.streaming.ingest import ingest_landing


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def ordered(data_dir):
    """Tables whose feed keeps the promised lateness (the odd copy's feed is shuffled)."""
    return f"{data_dir}/sf0.01"


def land(df, folder, parts, newest_first=False):
    """Write ``df`` into ``folder`` as ``parts`` files, one write per part.

    By default the parts follow the feed's own arrival order, whose late rows
    stay within the promised lateness; ``newest_first`` reverses publication
    order, for jobs that must not depend on arrival at all.
    """
    if newest_first:
        order = [F.col("published_at").desc(), F.col("dr_no")]
    else:
        df = df.withColumn("_arrival", F.monotonically_increasing_id())
        order = [F.col("_arrival")]
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).drop("_arrival")
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revision_bursts_gap_rule(spark):
    import datetime as dt
    t = dt.datetime(2021, 1, 1)
    schema = "dr_no bigint, published_at timestamp, status string"
    feed = spark.createDataFrame([(1, t, "IC"), (1, t + dt.timedelta(days=7), "AA"), (1, t + dt.timedelta(days=14, seconds=1), "AA"),
                                  (1, t + dt.timedelta(days=14, seconds=1), "AA")], schema)
    got = sorted((r.session_start, r.session_end, r.versions) for r in revision_bursts(feed).collect())
    assert got == [(t, t + dt.timedelta(days=7), 2), (t + dt.timedelta(days=14, seconds=1),) * 2 + (1,)]


def test_ingest_resumes_without_loss_or_repeats(spark, odd, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/typed", f"{scratch}/ck"
    main = spark.read.parquet(f"{odd}/crime_reports.parquet")
    recent = spark.read.parquet(f"{odd}/crime_reports_recent.parquet")
    main.repartition(3).write.mode("append").parquet(landing)
    first = ingest_landing(spark, landing, out, ck).count()
    assert first == main.count()
    recent.repartition(2).write.mode("append").parquet(landing)
    got = ingest_landing(spark, landing, out, ck)
    assert got.count() == main.count() + recent.count()
    want = typed_reports(read_reports(spark, odd))
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    # A third run with nothing new adds nothing.
    assert ingest_landing(spark, landing, out, ck).count() == got.count()


def test_ingest_reads_each_file_by_its_own_headers(spark, odd, scratch):
    landing = f"{scratch}/landing"
    main, recent = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("crime_reports", "crime_reports_recent"))
    main.coalesce(1).write.parquet(landing)
    # Made-up headers: padded, in capitals and in reverse order.
    recent.select(*reversed(recent.columns)).toDF(*[f" {c.upper()} " for c in reversed(recent.columns)]).coalesce(1).write.mode("append").parquet(landing)
    got = ingest_landing(spark, landing, f"{scratch}/typed", f"{scratch}/ck")
    want = typed_reports(read_reports(spark, odd))
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
