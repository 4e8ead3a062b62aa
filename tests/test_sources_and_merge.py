"""CSV round trips with awkward values, failing reads, and the keyed incremental merge."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.operators import merge
from riskloom.sources import csv_files, schemas
from riskloom.sources.tables import read_table
from riskloom.sources.versioned import VersionedTable
from tests.helpers import bag

WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "timestampFormat": csv_files.TIMESTAMP_FORMAT}


def _roundtrip(spark, df, loader):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "files")
    df.repartition(3).write.options(**WRITE).csv(path)
    return loader(spark, path)


def test_headlines_roundtrip_keeps_odd_values(spark, sf001):
    t = dt.datetime(2026, 3, 2, 9, 30, 1, 123456)
    odd = spark.createDataFrame([  # invented rows with awkward text
        (1, t, t, "wire", "en", 'Says "hi", then\tleaves ', 1),
        (2, None, t, None, None, "", None),
        (3, t, t, "x", "DE", None, 0),
        (4, t, t, "x", "fr", "  padded text  ", 1),
        (4, t, t, "x", "fr", "  padded text  ", 1),
        (5, t, t, "x", "fr", "Zentralbank hält Zinsen", 1),
    ], schemas.HEADLINES)
    got = _roundtrip(spark, odd, csv_files.load_headlines)
    assert bag(got.collect()) == bag(odd.collect())
    real = read_table(spark, sf001, "headlines")
    assert bag(_roundtrip(spark, real, csv_files.load_headlines).collect()) == bag(real.collect())


def test_exposures_roundtrip_exact_money(spark, sf001):
    real = read_table(spark, sf001, "exposures")
    got = _roundtrip(spark, real, csv_files.load_exposures)
    assert bag(got.collect()) == bag(real.collect())
    assert got.schema["exposure_value"].dataType.precision == 18


def test_malformed_line_fails_the_read(spark):
    path = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("position_id,member_lei,member_name,exposure_asset,exposure_type,exposure_value\n")
        f.write("1,AAAAAAAAAAAAAAAAAAAA,\"A, B\",DAX,Long,10.00\n")
        f.write("2,BBBBBBBBBBBBBBBBBBBB,B,DAX,Long,not-a-number\n")
    with pytest.raises(Exception):
        csv_files.load_exposures(spark, path).collect()
    bad = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(bad, "part-0.csv"), "w") as f:
        f.write("position_id,member_lei,member_name,exposure_asset,exposure_type,exposure_value\n")
        f.write("1,AAAAAAAAAAAAAAAAAAAA,A,DAX\n")
    with pytest.raises(Exception):
        csv_files.load_exposures(spark, bad).collect()
    assert decimal.Decimal("10.00") == decimal.Decimal("10")


def _keyed(rows):
    return sorted(tuple(r) for r in rows)


def test_merge_is_idempotent_and_cutoff_free(spark, sf001):
    h = read_table(spark, sf001, "headlines")
    results = []
    for cutoff in (dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20)):
        root = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
        merge.merge_headlines(spark, root, h.where(F.col("received_at") < F.lit(cutoff)))
        later = h.where(F.col("received_at") >= F.lit(cutoff))
        once = _keyed(merge.merge_headlines(spark, root, later).collect())
        twice = _keyed(merge.merge_headlines(spark, root, later).collect())
        assert once == twice
        results.append(once)
    all_at_once = _keyed(merge.latest_per_id(merge.triage_keyed(h)).collect())
    assert results[0] == results[1] == all_at_once
    assert len(all_at_once) == h.select("headline_id").distinct().count()


def test_saving_again_replaces_rows_and_schema_under_one_name(spark, tmp_path):
    from riskloom.sources.tables import save_overwrite

    name, path = "saved_twice", str(tmp_path / "t")
    save_overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string"), path, name)
    before = spark.table(name)
    save_overwrite(spark.createDataFrame([(3, 0.5)], "id long, y double"), path, name)
    assert spark.table(name).columns == ["id", "y"] and [tuple(r) for r in spark.table(name).collect()] == [(3, 0.5)]
    assert sorted(tuple(r) for r in before.collect()) == [(1, "a"), (2, "b")]  # a reader that had begun
    spark.sql(f"DROP VIEW {name}")


def test_each_bucket_is_written_by_a_task_of_its_own(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish_buckets(spark.range(400).repartition(3), 0, {}, 8)
    tasks = [f.name.split("-")[1] for f in tmp_path.glob("t/v=*/bucket=*/part-*.parquet")]
    assert len(tasks) == len(set(tasks)) == 8


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 8000, 1, 1).select(F.repeat(F.lit("ten bytes "), 300).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 24_000_000 and max(found) < 9 << 20
