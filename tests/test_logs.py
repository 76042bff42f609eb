"""Activity-log queries against DuckDB and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.plans import logs as lg
from tests.fixtures import ts, write_tables
from tests.oracle import assert_same, duck, duck_rows, spark_rows

CASES = {
    "task_run_history": (lg.task_run_history, lg.TASK_RUN_HISTORY_SQL, False),
    "alert_inbox": (lg.alert_inbox, lg.ALERT_INBOX_SQL, True),
    "conversation_summary": (lg.conversation_summary, lg.CONVERSATION_SUMMARY_SQL, True),
    "conversation_history": (lg.conversation_history, lg.CONVERSATION_HISTORY_SQL, True),
    "artifact_catalog": (lg.artifact_catalog, lg.ARTIFACT_CATALOG_SQL, True),
    "report_manifest": (lg.report_manifest, lg.REPORT_MANIFEST_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    query, sql, ordered = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(spark_rows(query(spark, data_dir)), duck_rows(duck(data_dir), sql), ordered)


def _alert(i, user):
    return {"id": f"a{i}", "task_id": "t", "message": f"m{i}", "created_at": ts(f"2026-01-0{i} 10:00:00"),
            "read": False, "user_id": user}


def test_alert_actions(spark):
    alerts = [_alert(1, "u1"), _alert(2, "u2"), _alert(3, None), _alert(4, "u1"), _alert(5, "u2"), _alert(6, "u3")]
    folder = write_tables(spark, {"alert_log": alerts})
    actions = spark.createDataFrame(
        [
            ("read", "a2", "u1"),  # not visible to u1: ignored
            ("read", "a3", "u1"),  # ownerless alert: visible
            ("delete", "a4", "u1"),
            ("read", "a4", "u1"),  # deletion wins
            ("read_all", None, "u2"),  # a2, a5 and the ownerless a3
            ("delete", "a6", None),  # no user: any alert
        ],
        "action string, alert_id string, user_id string",
    )
    got = {r["id"]: r["read"] for r in lg.alert_acknowledge(spark, folder, actions).collect()}
    assert got == {"a1": False, "a2": True, "a3": True, "a5": True}


def test_delete_all_without_user_clears_log(spark):
    folder = write_tables(spark, {"alert_log": [_alert(1, "u1"), _alert(2, None)]})
    actions = spark.createDataFrame([("delete_all", None, None)], "action string, alert_id string, user_id string")
    assert lg.alert_acknowledge(spark, folder, actions).count() == 0


def test_artifact_rewrite(spark):
    runs = [
        {"id": 1, "task_id": "tsk_00000002", "started_at": ts("2026-01-01 00:00:00"), "status": "success", "manual": False,
         "output": "See [pdf:0001] and [excel:0002], [chart:0003] end"},
        {"id": 2, "task_id": "tsk_00000002", "started_at": ts("2026-01-02 00:00:00"), "status": "success", "manual": False,
         "output": "no refs, [pdf:] stays"},
        {"id": 3, "task_id": "tsk_00000002", "started_at": ts("2026-01-03 00:00:00"), "status": "success", "manual": False,
         "output": None},
    ]
    folder = write_tables(spark, {"task_run": runs})
    from orderlens.tables import OrderData

    known = spark.createDataFrame([("0001",), ("0003",)], "id string")
    got = {r["run_id"]: (r["refs"], r["text"]) for r in lg.rewrite_artifact_refs(OrderData(spark, folder).runs(), known).collect()}
    assert got == {
        1: (3, "See [pdf](/pdf/0001) and (unavailable), [chart](/chart/0003) end"),
        2: (0, "no refs, [pdf:] stays"),
    }


def test_artifact_origins(spark):
    sessions = ["daemon_00000002_202601010000", "daemon_00000009_202601010000", "daemon_teste_202601010000", "test_00000002_202601010000", "ab12-cd", "daemon_x"]
    rows = [{"id": i, "type": "pdf", "ref": f"r{i}", "session_id": s, "created_at": ts("2026-01-01 00:00:00")} for i, s in enumerate(sessions)]
    folder = write_tables(spark, {"artifact": rows, "task": [{"id": "tsk_00000002", "name": "A"}]})
    assert [(r["id"], r["origin"], r["task_id"], r["task_name"]) for r in lg.artifact_catalog(spark, folder).collect()] == [
        (5, "chat", None, None), (4, "chat", None, None), (3, "trial", None, None), (2, "trial", None, None),
        (1, "task", "tsk_00000009", None), (0, "task", "tsk_00000002", "A"),
    ]


def test_run_history_limits_and_full(spark):
    tasks = [{"id": "t1", "name": "A", "kind": "report", "frequency": "daily", "email": "e", "status": "active",
              "user_id": "u1", "created_at": ts("2026-01-01 00:00:00")},
             {"id": "t2", "name": "B", "kind": "report", "frequency": "daily", "email": "e", "status": "deleted",
              "created_at": ts("2026-01-01 00:00:00")},
             {"id": "t3", "name": "C", "kind": "monitor", "frequency": "daily", "email": "e", "status": "paused",
              "created_at": ts("2026-01-01 00:00:00")}]
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    runs = [{"id": i, "task_id": "t1", "started_at": start + dt.timedelta(hours=i // 2), "status": "success", "manual": False}
            for i in range(9)]
    folder = write_tables(spark, {"task": tasks, "task_run": runs + runs[:2]})
    rows = {r["task_id"]: r for r in lg.task_run_history(spark, folder).collect()}
    assert set(rows) == {"t1", "t3"}
    assert rows["t1"]["run_count"] == 9 and [x["id"] for x in rows["t1"]["runs"]] == [8, 7, 6, 5, 4]
    assert rows["t3"]["run_count"] == 0 and rows["t3"]["runs"] == []
    full = lg.task_run_history(spark, folder, task_id="t1").collect()
    assert len(full) == 1 and [x["id"] for x in full[0]["runs"]] == list(range(8, -1, -1))


def test_each_report_task_has_one_manifest_file(spark, data_root, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        lg.report_manifest(spark, f"{data_root}/sf0.01", str(tmp_path / "out"))
    finally:
        spark.conf.set(setting, "true")
    folders = list((tmp_path / "out").glob("task_id=*"))
    assert folders and all(len(list(f.glob("*.json"))) == 1 for f in folders)
