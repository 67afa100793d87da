"""Archiving valid records and loading the archive again gives the same raw state."""

import os
import tempfile

from pyspark.sql import functions as F

from orderstar.operators.current import current_records
from orderstar.operators.validate import validate_records
from orderstar.plans import intake, jobs
from orderstar.sources.feeds import read_archive


def test_archive_reloads_to_same_raw_state(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    path = jobs.write_archive(spark, folder, os.path.join(tempfile.mkdtemp(prefix="run-"), "archive"))
    lines = spark.read.text(path)
    assert sorted(p.name for p in os.scandir(path) if p.is_dir()) == [
        "entity=customers", "entity=orders", "entity=products"]
    reloaded = current_records(validate_records(read_archive(spark, path)))
    want = intake.raw_upsert(spark, folder).select("entity", F.col("shopify_gid").alias("gid"), "payload", "load_id")
    got = reloaded.select("entity", "gid", "payload", "load_id")
    assert lines.count() == lines.select("entity", "load_id", "value").distinct().count()
    assert sorted(got.collect()) == sorted(want.collect())
