"""Activity-log queries: task runs, alerts, artifacts, report manifests and chat history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import ARTIFACT_TOKEN, folder_slug
from orderlens.operators.relational import filter_visible_to, latest_per_group, lookup
from orderlens.session import work_dir
from orderlens.tables import OrderData

RUN_FIELDS = ("id", "started_at", "ended_at", "status", "error")


def task_run_history(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    task_id: str | None = None,
    newest: int = 5,
) -> DataFrame:
    """Each live task with its ``newest`` runs (latest first), or one task's full history.

    Without ``task_id`` the per-task limit is applied before the shuffle
    (a window group limit), so a task with a huge run log sends only its
    newest runs across the network. ``run_count`` counts all its runs.
    """
    data = OrderData(spark, data_dir)
    tasks = data.task.where(F.col("status") != "deleted")
    if user_id is not None:
        tasks = tasks.where(F.col("user_id") == user_id)
    if task_id is not None:
        tasks = tasks.where(F.col("id") == task_id)
    tasks = tasks.select(F.col("id").alias("task_id"), "name", "kind", "frequency")
    runs = data.runs("task_id", *RUN_FIELDS).join(tasks.select("task_id"), "task_id", "left_semi")
    counts = runs.groupBy("task_id").agg(F.count(F.lit(1)).alias("run_count"))
    order = [F.col("started_at").desc(), F.col("id").desc()]
    shown = runs if task_id is not None else latest_per_group(runs, ["task_id"], order, newest)
    key = F.struct(F.col("started_at").alias("k0"), F.col("id").alias("k1"), F.struct(*RUN_FIELDS).alias("v"))
    lists = shown.groupBy("task_id").agg(
        F.transform(F.sort_array(F.collect_list(key), asc=False), lambda x: x["v"]).alias("runs")
    )
    empty = F.array().cast(lists.schema["runs"].dataType)
    return (
        tasks.join(counts, "task_id", "left")
        .join(lists, "task_id", "left")
        .select(
            "task_id", "name", "kind", "frequency",
            F.coalesce("run_count", F.lit(0)).cast("bigint").alias("run_count"),
            F.coalesce("runs", empty).alias("runs"),
        )
    )


TASK_RUN_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_run),
t AS (SELECT id AS task_id, name, kind, frequency FROM task WHERE status <> 'deleted'),
n AS (SELECT task_id, COUNT(*) AS run_count FROM r GROUP BY task_id),
top AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY started_at DESC, id DESC) AS rn FROM r),
l AS (SELECT task_id, list({'id': id, 'started_at': started_at, 'ended_at': ended_at, 'status': status, 'error': error}
                            ORDER BY started_at DESC, id DESC) AS runs
      FROM top WHERE rn <= 5 GROUP BY task_id)
SELECT t.task_id, t.name, t.kind, t.frequency, COALESCE(n.run_count, 0) AS run_count, COALESCE(l.runs, []) AS runs
FROM t LEFT JOIN n USING (task_id) LEFT JOIN l USING (task_id)
"""


def alert_inbox(spark: SparkSession, data_dir: str, all: bool = False, user_id: str | None = None, newest: int = 100) -> DataFrame:
    """Unread alerts visible to a user, or the ``newest`` visible alerts of any state, with task names.

    A user sees its own alerts and those with no user; without a user every
    alert is visible.
    """
    data = OrderData(spark, data_dir)
    alerts = filter_visible_to(data.alert_log, user_id)
    order = [F.col("created_at").desc(), F.col("id").desc()]
    alerts = alerts.orderBy(*order).limit(newest) if all else alerts.where(~F.col("read"))
    names = data.task.select(F.col("id").alias("task_id"), F.col("name").alias("task_name"))
    return lookup(alerts, names, "task_id").select(
        "id", "task_id", "task_name", "message", "value", "threshold", "created_at", "read"
    ).orderBy(*order)


ALERT_INBOX_SQL = """
SELECT a.id, a.task_id, t.name AS task_name, a.message, a.value, a.threshold, a.created_at, a.read
FROM alert_log a LEFT JOIN task t ON t.id = a.task_id
WHERE NOT a.read ORDER BY a.created_at DESC, a.id DESC
"""

ACTIONS = ("read", "delete", "read_all", "delete_all")


def apply_alert_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """The alert log after a table of ``(action, alert_id, user_id)`` actions.

    ``read`` and ``delete`` act on one alert, and only when it is visible to
    the action's user (its own, or an alert with no user; any alert when the
    action has no user). ``read_all`` and ``delete_all`` act on every alert
    visible to the user. Deletion wins over reading. Everything is an
    equi-join: per-alert flags by id, per-user flags by user id, and the
    few flags that reach every alert (actions without a user, and any
    user's bulk action on alerts without a user) are single booleans.
    """
    acts = actions.where(F.col("action").isin(*ACTIONS))
    single = acts.where(F.col("action").isin("read", "delete")).select(
        F.col("alert_id").alias("id"), "action", F.col("user_id").alias("actor")
    )
    owners = alerts.select("id", F.col("user_id").alias("owner"))
    visible = F.col("actor").isNull() | F.col("owner").isNull() | (F.col("actor") == F.col("owner"))
    per_alert = (
        single.join(owners, "id", "inner")
        .where(visible)
        .groupBy("id")
        .agg(
            F.bool_or(F.col("action") == "read").alias("a_read"),
            F.bool_or(F.col("action") == "delete").alias("a_delete"),
        )
    )
    bulk = acts.where(F.col("action").isin("read_all", "delete_all"))
    per_user = (
        bulk.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.bool_or(F.col("action") == "read_all").alias("u_read"),
            F.bool_or(F.col("action") == "delete_all").alias("u_delete"),
        )
    )
    flags = bulk.agg(
        F.coalesce(F.bool_or((F.col("action") == "read_all") & F.col("user_id").isNull()), F.lit(False)).alias("all_read"),
        F.coalesce(F.bool_or((F.col("action") == "delete_all") & F.col("user_id").isNull()), F.lit(False)).alias("all_delete"),
        F.coalesce(F.bool_or(F.col("action") == "read_all"), F.lit(False)).alias("ownerless_read"),
        F.coalesce(F.bool_or(F.col("action") == "delete_all"), F.lit(False)).alias("ownerless_delete"),
    ).first()
    joined = alerts.join(per_alert, "id", "left").join(per_user, "user_id", "left")
    ownerless = F.col("user_id").isNull()
    deleted = (
        F.coalesce("a_delete", F.lit(False))
        | F.coalesce("u_delete", F.lit(False))
        | F.lit(flags["all_delete"])
        | (ownerless & F.lit(flags["ownerless_delete"]))
    )
    read = (
        F.col("read")
        | F.coalesce("a_read", F.lit(False))
        | F.coalesce("u_read", F.lit(False))
        | F.lit(flags["all_read"])
        | (ownerless & F.lit(flags["ownerless_read"]))
    )
    return joined.where(~deleted).select("id", "task_id", "message", "created_at", read.alias("read"), "user_id")


def alert_acknowledge(spark: SparkSession, data_dir: str, actions: DataFrame) -> DataFrame:
    """Apply read and delete actions to the alert log of ``data_dir``."""
    data = OrderData(spark, data_dir)
    return apply_alert_actions(data.alert_log, actions)


def artifact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charts, PDFs and workbooks of report runs and chat sessions, newest first.

    A session named ``daemon_<digits>_<time>`` is a run of the task with these
    digits; ``task_name`` is null if the task is gone. Trial runs
    (``daemon_teste_...``) and tests are listed as ``trial``, all others as ``chat``.
    """
    data = OrderData(spark, data_dir)
    digits = F.nullif(F.regexp_extract("session_id", r"^daemon_([0-9]+)_", 1), F.lit(""))
    origin = F.when(digits.isNotNull(), "task").when(F.col("session_id").rlike("^(daemon_teste|test)_"), "trial").otherwise("chat")
    names = data.task.select(F.col("id").alias("task_id"), F.col("name").alias("task_name"))
    artifacts = data.artifact.select(
        "id", "type", "ref", "filename", "created_at", "session_id", origin.alias("origin"), F.concat(F.lit("tsk_"), digits).alias("task_id")
    )
    return lookup(artifacts, names, "task_id").select(
        "id", "type", "ref", "filename", "created_at", "session_id", "origin", "task_id", "task_name"
    ).orderBy(F.col("created_at").desc(), F.col("id").desc())


ARTIFACT_CATALOG_SQL = """
WITH a AS (SELECT *, NULLIF(regexp_extract(session_id, '^daemon_([0-9]+)_', 1), '') AS digits FROM artifact)
SELECT a.id, a.type, a.ref, a.filename, a.created_at, a.session_id,
       CASE WHEN digits IS NOT NULL THEN 'task' WHEN regexp_matches(session_id, '^(daemon_teste|test)_') THEN 'trial' ELSE 'chat' END AS origin,
       'tsk_' || digits AS task_id, t.name AS task_name
FROM a LEFT JOIN task t ON t.id = 'tsk_' || digits ORDER BY a.created_at DESC, a.id DESC
"""



def conversation_summary(spark: SparkSession, data_dir: str, title_width: int = 70) -> DataFrame:
    """Per conversation with a user message: title and user and assistant message counts.

    The title is the first user message (lowest turn, then least text), cut
    to ``title_width`` characters and trimmed of white space.
    """
    data = OrderData(spark, data_dir)
    msgs = data.conversations.distinct()
    user = F.col("role") == "user"
    # Lowest turn first, then the least text; missing turns and texts sort last.
    order = F.struct(F.col("turn").isNull(), "turn", F.col("text").isNull(), "text")
    first_text = F.min_by(F.when(user, F.col("text")), F.when(user, order))
    summary = msgs.groupBy("conv_id").agg(
        first_text.alias("first"),
        F.count_if(user).alias("user_messages"),
        F.count_if(F.col("role") == "assistant").alias("assistant_messages"),
    )
    title = F.regexp_replace(F.substring("first", 1, title_width), r"^\s+|\s+$", "")
    return summary.where(F.col("user_messages") > 0).select(
        "conv_id", title.alias("title"), "user_messages", "assistant_messages"
    ).orderBy("conv_id")


CONVERSATION_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM conversations)
SELECT conv_id,
       regexp_replace(substring(arg_min_null(text, (turn IS NULL, turn, text IS NULL, text)) FILTER (WHERE role = 'user'), 1, 70), '^\\s+|\\s+$', '', 'g') AS title,
       COUNT(*) FILTER (WHERE role = 'user') AS user_messages,
       COUNT(*) FILTER (WHERE role = 'assistant') AS assistant_messages
FROM m GROUP BY conv_id HAVING COUNT(*) FILTER (WHERE role = 'user') > 0 ORDER BY conv_id
"""


def conversation_history(
    spark: SparkSession,
    data_dir: str,
    conv_id: int | None = None,
    last_only: bool = False,
    last: int = 20,
) -> DataFrame:
    """A conversation's user and assistant messages in order, or its ``last`` messages of any role."""
    data = OrderData(spark, data_dir)
    msgs = data.conversations.distinct()
    if conv_id is not None:
        msgs = msgs.where(F.col("conv_id") == conv_id)
    if last_only:
        msgs = latest_per_group(msgs, ["conv_id"], [F.col("turn").desc(), F.col("text").desc()], last)
    else:
        msgs = msgs.where(F.col("role").isin("user", "assistant"))
    return msgs.select("conv_id", "turn", "role", "text").orderBy(
        F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("text").asc_nulls_last()
    )


CONVERSATION_HISTORY_SQL = """
SELECT DISTINCT conv_id, turn, role, text FROM conversations WHERE role IN ('user', 'assistant')
ORDER BY conv_id, turn, text
"""

PDF_TOKEN = r"\[pdf:([0-9A-Za-z\-]+)\]"


def manifest_records(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """One manifest record per successful report run."""
    reports = tasks.where(F.col("kind") == "report").select(
        F.col("id").alias("task_id"), F.col("name").alias("task_name"), "email", "frequency", "weekday", "day", "time"
    )
    ok = runs.where(F.col("status") == "success").select(
        F.col("id").alias("run_id"), "task_id", F.col("started_at").alias("run_at"), "output"
    )
    rows = ok.join(reports, "task_id", "inner")
    has_mail = F.col("email").isNotNull() & (F.col("email") != "")
    return rows.select(
        "run_id", "task_id", "task_name",
        F.concat_ws("_", "task_id", folder_slug("task_name"), F.date_format("run_at", "yyyy-MM-dd_HHmm")).alias("folder"),
        "run_at",
        F.lit("pending_send").alias("status"),
        F.transform(
            F.coalesce(F.regexp_extract_all("output", F.lit(PDF_TOKEN), 1), F.array().cast("array<string>")),
            lambda x: F.concat(F.lit("/pdf/"), x),
        ).alias("pdf_urls"),
        F.when(has_mail, F.col("email")).alias("email_to"),
        F.when(has_mail, F.concat("task_name", F.lit(" — "), F.date_format("run_at", "yyyy-MM-dd HH:mm"))).alias("email_subject"),
        "frequency", "weekday", "day", "time",
    )


def report_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one manifest record per successful report run, partitioned by task, and return them."""
    data = OrderData(spark, data_dir)
    records = manifest_records(data.runs("task_id", "started_at", "status", "output"), data.task)
    out_dir = out_dir or work_dir(spark, "report_manifest")
    # Brought together by task first, or every writing task would leave a file in every folder.
    records.hint("rebalance", "task_id").write.mode("overwrite").partitionBy("task_id").json(out_dir)
    return records


REPORT_MANIFEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM task_run)
SELECT r.id AS run_id, r.task_id, t.name AS task_name,
       r.task_id || '_' || regexp_replace(left(regexp_replace(t.name, '[^\\p{L}\\p{N}_\\-]', '_', 'g'), 30), '^_+|_+$', '', 'g')
         || '_' || strftime(r.started_at, '%Y-%m-%d_%H%M') AS folder,
       r.started_at AS run_at, 'pending_send' AS status,
       list_transform(COALESCE(regexp_extract_all(r.output, '\\[pdf:([0-9A-Za-z\\-]+)\\]', 1), []), lambda x: '/pdf/' || x) AS pdf_urls,
       CASE WHEN t.email IS NOT NULL AND t.email <> '' THEN t.email END AS email_to,
       CASE WHEN t.email IS NOT NULL AND t.email <> '' THEN t.name || ' — ' || strftime(r.started_at, '%Y-%m-%d %H:%M') END AS email_subject,
       t.frequency, t.weekday, t.day, t.time
FROM r JOIN task t ON t.id = r.task_id WHERE r.status = 'success' AND t.kind = 'report'
"""

LINK_TEMPLATES = {"chart": "[chart](/chart/{id})", "pdf": "[pdf](/pdf/{id})", "excel": "[excel](/excel/{id})"}
UNAVAILABLE = "(unavailable)"


def rewrite_artifact_refs(runs: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Rewrite every ``[type:ID]`` token of run outputs as a link, or as unavailable.

    ``known_ids`` has one column ``id``. The text is split at the tokens;
    tokens are looked up with an equi-join and the pieces re-assembled in
    order. A run's tokens are bounded by its own text, never by the data.
    """
    outputs = runs.where(F.col("output").isNotNull()).select(F.col("id").alias("run_id"), "output")
    tokens = outputs.select("run_id", F.posexplode(F.regexp_extract_all("output", F.lit(ARTIFACT_TOKEN), 0)).alias("pos", "token"))
    tokens = tokens.select(
        "run_id", "pos",
        F.regexp_extract("token", ARTIFACT_TOKEN, 1).alias("type"),
        F.regexp_extract("token", ARTIFACT_TOKEN, 2).alias("id"),
    )
    known = known_ids.select("id").distinct().withColumn("known", F.lit(True))
    link = F.concat(F.lit("["), F.col("type"), F.lit("](/"), F.col("type"), F.lit("/"), F.col("id"), F.lit(")"))
    replaced = tokens.join(known, "id", "left").select(
        "run_id", "pos", F.when(F.col("known"), link).otherwise(F.lit(UNAVAILABLE)).alias("repl")
    )
    per_run = replaced.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("pos", "repl"))).alias("r"))
    joined = outputs.join(per_run, "run_id", "left")
    pieces = F.split("output", ARTIFACT_TOKEN, -1)
    repls = F.concat(F.coalesce(F.transform("r", lambda x: x["repl"]), F.array().cast("array<string>")), F.array(F.lit("")))
    text = F.array_join(F.zip_with(pieces, repls, lambda p, r: F.concat(p, F.coalesce(r, F.lit("")))), "")
    return joined.select(
        "run_id", F.coalesce(F.size("r"), F.lit(0)).cast("int").alias("refs"), text.alias("text")
    )
