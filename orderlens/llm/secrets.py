"""Secrets in texts: direct patterns, and weak parts that count only next to a complementary part.

A credential often comes in parts: an identifier, a secret and the endpoint
they open. An identifier is telling by itself, while a secret without a label,
an account name or an endpoint could be anything. Weak parts are therefore
joined by position with the parts that they complete, and reported only if one
lies within the same scope. An account name and a key without a label are both
weak, but complete each other. Everything is column expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.rules import let
from orderlens.session import work_dir


@dataclass(frozen=True)
class Part:
    """A kind of span. ``least`` is the smallest length of ``group``; shorter matches are dropped after matching.

    With ``completes``, a span counts only if one of these kinds lies within the scope and counts too.
    Two kinds that name each other count together.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    completes: tuple[str, ...] = ()


DIRECT = (
    Part("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Part("access", r"AKIA[A-Z0-9]+", 0, 18),
    Part("hex", r"[0-9a-f]{16,}", 0, 16),
)
WEAK = (
    Part("key", r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", completes=("access", "account")),
    Part("account", r"(?i:\b(?:user|username|login|account))\x20*[:=]\x20*[A-Za-z0-9._@-]{3,64}", completes=("assign", "key")),
    Part("endpoint", r"\b[a-z][a-z0-9+]{1,9}://[A-Za-z0-9._-]{3,200}(?::[0-9]{2,5})?", completes=("access", "assign", "key")),
)
SPAN = "array<struct<start:int,turn:int,end:int,kind:string>>"


def spans_of(text: Column, part: Part, turn: int) -> Column:
    """All spans of one kind, leftmost first and without overlap, in code points."""
    pattern = F.lit(part.pattern)

    def place(matches: Column) -> Column:
        between = F.transform(F.split(text, part.pattern, -1), lambda x: F.length(x))
        sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), lambda x: F.length(x))
        steps = F.arrays_zip(between.alias("gap"), F.transform(matches, lambda x: F.length(x)).alias("size"), sizes.alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("found"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + x["gap"]
            span = F.struct(begin.alias("start"), F.lit(turn).alias("turn"), (begin + x["size"]).alias("end"), F.lit(part.kind).alias("kind"))
            found = F.coalesce(done["found"], F.array().cast(SPAN))
            return F.struct(
                (begin + F.coalesce(x["size"], F.lit(0))).alias("at"),
                F.when(x["value"] >= part.least, F.concat(found, F.array(span))).otherwise(found).alias("found"),
            )

        return F.aggregate(steps, start, step, lambda done: done["found"])

    return F.when(F.regexp_like(text, pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), place)).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), scope: int = 200, direct: tuple[Part, ...] = DIRECT, weak: tuple[Part, ...] = WEAK) -> DataFrame:
    """The ``keep`` columns of ``docs``, with ``base`` and ``spans``: arrays of (start, turn, end, kind).

    base holds the direct spans, spans also the weak ones that overlap no direct
    one and complete another span with at most ``scope`` code points between the
    two. That is a direct span, a weak one that completes them in return, or a
    weak one that counts for one of these reasons. Both are sorted by
    start, then in the order of the kinds. Null and empty texts have none;
    repeated rows are searched each; columns outside ``keep`` are ignored, and
    earlier ones named base or spans are replaced.
    """
    spark, keep = docs.sparkSession, tuple(c for c in keep if c not in ("base", "spans"))
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.struct(*keep).alias("row"),
        F.xxhash64("doc_id", "text").alias("text_key"),
        F.sort_array(F.concat(*[spans_of(text, p, i) for i, p in enumerate(direct)])).alias("base"),
        F.concat(F.array().cast(SPAN), *[spans_of(text, p, len(direct) + i) for i, p in enumerate(weak)]).alias("candidates"),
    )
    # Candidates count only beside a direct span or in pairs, so most texts are done here.
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    pairs = [(a.kind, b.kind) for a, b in combinations(weak, 2) if a.kind in b.completes and b.kind in a.completes]
    paired = [reduce(Column.__and__, [F.exists("candidates", lambda c: c["kind"] == kind) for kind in pair]) for pair in pairs]
    path = f"{work_dir(spark, 'secrets')}/found"
    found.withColumn("candidates", F.when(reduce(Column.__or__, paired, F.size("base") > 0), apart).otherwise(F.array().cast(SPAN))).write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)

    def exploded(column: str | Column) -> DataFrame:
        return found.where(F.size("candidates") > 0).select("text_key", F.explode(column).alias("s")).distinct()

    def buckets(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(F.floor(low / scope), F.floor(high / scope)))

    completed = F.array(*[F.concat_ws(">", F.lit(p.kind), F.lit(kind)) for p in weak for kind in p.completes])
    anchors = exploded(F.concat("base", "candidates")).withColumnRenamed("s", "anchor")
    anchors = anchors.withColumn("bucket", buckets(F.col("anchor.start") - scope, F.col("anchor.end") + scope))
    beside = (
        exploded("candidates").withColumn("bucket", buckets(F.col("s.start"), F.col("s.end"))).join(anchors, ["text_key", "bucket"])
        .where(F.array_contains(completed, F.concat_ws(">", "s.kind", "anchor.kind")))
        .where(F.expr("s.start >= anchor.end or s.end <= anchor.start"))
        .where((F.col("s.end") >= F.col("anchor.start") - scope) & (F.col("s.start") <= F.col("anchor.end") + scope))
        .withColumn("sure", (F.col("anchor.turn") < len(direct)) | F.array_contains(completed, F.concat_ws(">", "anchor.kind", "s.kind")))
    )
    sure = beside.where("sure").select("text_key", "s").distinct()
    further = beside.where("not sure").join(sure.withColumnRenamed("s", "anchor"), ["text_key", "anchor"], "left_semi").select("text_key", "s")
    linked = sure.union(further).distinct().groupBy("text_key").agg(F.collect_list("s").alias("linked"))
    alone = found.where(F.size("candidates") == 0).withColumn("spans", F.col("base"))
    joined = found.where(F.size("candidates") > 0).join(linked, "text_key", "left").withColumn(
        "spans", F.sort_array(F.concat("base", F.coalesce("linked", F.array().cast(SPAN))))
    )
    return alone.unionByName(joined, allowMissingColumns=True).select("row.*", "base", "spans")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        lead = F.concat(state["done"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, lead).otherwise(state["done"]).alias("done"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    )


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined; the end is exclusive."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and place the secrets of all documents."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(p.kind) for p in DIRECT], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
