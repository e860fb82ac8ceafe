"""Repaired order files leave quarantine once, with their rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

from tests import landing_rules
from tests.conftest import assert_same_rows
from tests.test_landing import _log, _naive
from tillroll.plans import replay
from tillroll.plans.landing import ingest_order_files, landing_target
from tillroll.sinks.tables import TableTarget


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_quarantine_replay(spark, data_root, scale):
    source_dir = os.path.join(data_root, scale)
    versions: dict = {}
    for log, table in enumerate(("order_files", "order_files_later")):
        for name, landed_at, body in _log(source_dir, table):
            versions.setdefault(name, []).append((_naive(landed_at), log, body))
    expected, stuck = [], set()
    for name, sent in versions.items():
        sent.sort()
        if landing_rules.body_reason(sent[0][2]) is None:
            continue
        good = next((v for v in sent if landing_rules.body_reason(v[2]) is None), None)
        if good is None:
            stuck.add(name)
            continue
        expected += [(name, good[0], *row[1:]) for row in landing_rules.order_rows({name: (good[0], good[2])})]
    assert expected
    assert_same_rows(map(tuple, replay.quarantine_replay(spark, source_dir).collect()), expected)
    assert_same_rows(map(tuple, replay.quarantine_replay(spark, source_dir).collect()), expected)
    target = TableTarget(namespace=f"{landing_target(source_dir).namespace}_replayed")
    held = replay.open_quarantine(spark, target).collect()
    assert {r.file_name for r in held} == stuck and all(r.reason for r in held)


def test_a_stop_before_the_release_is_marked_doubles_no_rows(spark, monkeypatch):
    """Made-up deliveries: a file cut short, its repair, and a repair that holds no orders."""
    target = TableTarget(namespace=f"t_{uuid.uuid4().hex[:10]}")
    body = json.dumps([{"Order ID": "O1"}, {"Order ID": "O1"}])
    day = [dt.datetime(2024, 5, d) for d in (1, 2, 3)]
    sent = [("a", day[0], body[:-1]), ("a", day[1], body), ("a", day[2], body), ("b", day[0], ""), ("b", day[1], "[]"), ("c", day[0], "{}")]
    deliveries = spark.createDataFrame(sent, "file_name string, landed_at timestamp, body string")
    ingest_order_files(spark, deliveries, target)
    real = replay.append_table

    def stopped(session, df, name, **options):
        if name.endswith("released"):
            raise KeyboardInterrupt
        real(session, df, name, **options)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(replay, "append_table", stopped)
        replay.replay_quarantine(spark, deliveries, target)
    for _ in range(2):
        released = replay.replay_quarantine(spark, deliveries, target)
        assert [r.order_id for r in spark.table(target.name("orders_landing")).collect()] == ["O1", "O1"]
        assert sorted(map(tuple, spark.table(released).collect())) == [("a", day[1]), ("b", day[1])]
    assert [(r.file_name, r.reason) for r in replay.open_quarantine(spark, target).collect()] == [("c", "not_array")]
