"""The order fact rebuilt over merged batch and webhook orders keeps the fact's invariants."""

import os
from collections import defaultdict

from orderstar.plans import webhooks


def test_fact_over_merged_orders(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    facts = webhooks.webhook_to_star(spark, folder).collect()
    winners = {r["order_gid"] for r in webhooks.merge_feeds(spark, folder).collect()}
    assert {r["order_gid"] for r in facts} == winners and len(facts) == len(winners)
    ordered = sorted(facts, key=lambda r: (r["processed_at"], r["order_gid"]))
    running = 0
    for r in ordered:
        running += r["total_amount"]
        assert r["running_revenue"] == running
    by_customer = defaultdict(list)
    for r in ordered:
        by_customer[r["customer_key"] if r["customer_key"] is not None else ("guest-or-unknown",)].append(
            r["customer_order_seq"])
    for key, seqs in by_customer.items():
        if isinstance(key, int):
            assert seqs == list(range(1, len(seqs) + 1))
