"""What became of records: rejects, gaps, recovery from the archive, and late webhooks."""

import datetime as dt
import math
import os
import random

from orderstar.operators import history, webhooks
from orderstar.operators.current import current_records
from orderstar.plans import history as queries
from orderstar.plans import intake, pages
from orderstar.plans.model import StarModel
from orderstar.plans.warehouse import Warehouse
from orderstar.session import fresh_dir

JUDGED = "entity string, gid string, load_id bigint, record_no bigint, reason_path string, valid boolean"
RAW = "entity string, gid string, load_id bigint, record_no bigint, updated_at timestamp, payload string"


def test_rejects_find_the_next_valid_line_across_blocks(spark):
    draw = random.Random(5)
    lines = [("orders", draw.choice(["a", "b", "hot", "hot", "hot", None]), n // 40 + 1, n, draw.random() < 0.3)
             for n in range(1, 121)]
    lines += [("orders", "never", 1, 200, False), ("orders", "once", 1, 201, True), ("orders", "once", 2, 202, False)]
    lines = [(e, g, load, n, valid and g is not None) for e, g, load, n, valid in lines]
    frame = spark.createDataFrame([(e, g, load, n, None if valid else "name", valid) for e, g, load, n, valid in lines], JUDGED)
    want = {}
    for _, gid, load, n, valid in lines:
        if valid:
            continue
        held = sorted((lo, no) for _, g, lo, no, ok in lines if ok and g == gid and gid is not None)
        later = [no for lo, no in held if (lo, no) > (load, n)]
        want[n] = ("unknown" if gid is None else "replaced" if later else "outdated" if held else "missing",
                   later[0] if later else None)
    got = history.reject_resolution(frame, records_per_block=7).collect()
    assert {r["record_no"]: (r["resolution"], r["replaced_by"]) for r in got} == want
    assert {r[0] for r in want.values()} == {"unknown", "replaced", "outdated", "missing"}


def test_gaps_and_differences_of_raw_states(spark):
    day = dt.datetime(2026, 5, 1)
    full = spark.createDataFrame([("orders", "same", 1, 1, day, '{"a":1,"b":2}'), ("orders", "spaced", 1, 2, day, '{"a":1,"b":2}'),
                                  ("orders", "lacking", 2, 3, day, "{}"), ("orders", "other", 2, 4, day, '{"a":2}')], RAW)
    kept = spark.createDataFrame([("orders", "same", 1, 9, day, '{"a":1,"b":2}'), ("orders", "spaced", 1, 2, day, '{"b":2, "a":1}'),
                                  ("orders", "other", 2, 5, day, '{"a":1}')], RAW)
    gaps = {r["gid"]: (r["kept_record_no"], r["full_record_no"]) for r in history.raw_gaps(kept, full).collect()}
    assert gaps == {"spaced": (2, 2), "lacking": (None, 3), "other": (5, 4)}
    assert {r["gid"] for r in history.raw_differences(kept, full).collect()} == {"lacking", "other"}


def test_archive_gives_back_the_raw_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = queries.raw_state_from_archive(spark, folder).select("entity", "gid", "load_id").collect()
    raw = intake.raw_upsert(spark, folder).select("entity", "shopify_gid", "load_id").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, raw))


def test_delay_percentile_is_exact(spark):
    draw = random.Random(8)
    groups = {("", "2026-01"): [3_600_000_000],
              ("orders/create", "2026-01"): [draw.randrange(-5_000_000, 5_000_000) for _ in range(300)],
              ("orders/create", "2026-02"): [7] * 50 + [draw.randrange(10**11) for _ in range(50)]}
    rows = [(*group, delay) for group, delays in groups.items() for delay in delays]
    frame = spark.createDataFrame(rows, "topic string, year_month string, delay bigint")
    got = {(r["topic"], r["year_month"]): r for r in webhooks.delay_summary(frame).collect()}
    assert got.keys() == groups.keys()
    for group, delays in groups.items():
        p95 = sorted(delays)[math.ceil(len(delays) * 95 / 100) - 1]
        assert (got[group]["deliveries"], got[group]["p95_hours"]) == (len(delays), p95 / 3.6e9)
        assert got[group]["max_hours"] == max(delays) / 3.6e9
        assert math.isclose(got[group]["avg_hours"], sum(delays) / len(delays) / 3.6e9, abs_tol=1e-12)


def test_second_refresh_from_the_same_pages_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, fresh_dir(spark, "refresh"))
    wh.write_raw(current_records(StarModel(spark, folder).validated))
    landed = spark.read.parquet(os.path.join(folder, "api_pages.parquet"))
    first, second = ({r["entity"]: r for r in pages.refresh(spark, wh, landed).collect()} for _ in range(2))
    valid = pages.page_extract_load(spark, folder).groupBy("entity").count().collect()
    assert sum(r["added"] + r["changed"] for r in first.values()) > 0
    for entity, written in valid:
        assert first[entity]["added"] + first[entity]["changed"] + first[entity]["unchanged"] == written
        assert (second[entity]["added"], second[entity]["changed"], second[entity]["unchanged"]) == (0, 0, written)
