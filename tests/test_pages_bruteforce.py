"""API page scan against a run-by-run Python walk over the landed pages."""

import json
import os

import pyarrow.parquet as pq
import pytest

from orderstar.plans import pages

KNOWN = {"orders", "products", "customers"}


def _walk(rows):
    runs = {}
    for r in rows:
        runs.setdefault(r["run_id"], {})[r["page_no"]] = r
    records, failed = [], {}
    for run_id, by_page in runs.items():
        entity = next(iter(by_page.values()))["entity"]
        if entity not in KNOWN:
            failed[run_id] = "unknown entity"
            continue
        kept, ended, error = [], False, None
        for page_no in sorted(by_page):
            body = json.loads(by_page[page_no]["body"])
            codes = [(e.get("extensions") or {}).get("code") for e in body.get("errors") or []]
            other = [c for c in codes if c != "THROTTLED"]
            if other:
                error = other[0]
                break
            conn = (body.get("data") or {}).get(entity)
            if conn is None:
                continue
            for pos, edge in enumerate(conn["edges"]):
                kept.append((run_id, entity, page_no, pos, edge["node"]))
            if conn["pageInfo"]["hasNextPage"] is False:
                ended = True
                break
        if error or not ended:
            failed[run_id] = error or "no final page"
        else:
            records.extend(kept)
    return records, failed


@pytest.mark.parametrize("landing", ["sf0.01", "sf0.1", "odd"])
def test_page_scan_matches_walk(spark, data_dir, landing):
    folder = os.path.join(data_dir, landing)
    want, failed = _walk(pq.read_table(os.path.join(folder, "api_pages.parquet")).to_pylist())
    got = pages.page_scan(spark, folder).collect()
    got_rows = {(r["run_id"], r["entity"], r["page_no"], r["position"]): json.loads(r["record"]) for r in got}
    want_rows = {w[:4]: w[4] for w in want}
    assert len(got) == len(want)
    assert got_rows == want_rows
    got_failed = {r["run_id"]: r["error_code"] for r in pages.page_scan_failures(spark, folder).collect()}
    assert got_failed == failed
