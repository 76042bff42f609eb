"""Quality rules: text statistics and a learned decision list, all as Spark expressions.

The statistics are column expressions without Python on the executors. A
decision list is learned on the driver from the statistics of a bounded number
of labelled documents: sequential covering grows a conjunction of thresholds
for one kind of bad text, prunes it on examples set aside, removes what it
covers and goes on. The list becomes one ordered CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
FEATURES = ("n_words", "chars_per_word", "symbol_pct", "dup_line_pct", "repeat_pct", "capital_pct", "mark_pct", "distinct_pct")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(hashes: Column) -> Column:
    """Number of words that lie in a 5-word window found twice or more, given the words' hashes."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def twins(s: Column) -> Column:
            found = F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]))
            return F.sort_array(F.transform(found, lambda x: x["at"]))

        start = F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(
            let(placed, twins),
            start,
            lambda done, at: F.struct(at.alias("at"), (done["n"] + F.least(F.lit(WINDOW), at - done["at"])).alias("n")),
            lambda done: done["n"],
        )

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def count(h: Column) -> Column:
        return let(windows(h), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return let(hashes, lambda h: F.when(F.size(h) > WINDOW, count(h)).otherwise(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text; null counts as empty.

    Words are runs of characters other than ASCII white space. n_dup_lines
    counts lines with a word that equal an earlier line of the text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    counted = docs.select(
        "doc_id",
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"),
            F.size(F.array_distinct(h)).cast("long").alias("n_distinct"),
            repeated_words(h).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        count_of(text, CAPITALS).cast("long").alias("n_capitals"),
        count_of(text, "!?|").cast("long").alias("n_marks"),
    )
    return counted.select("doc_id", "w.*", *[c for c in counted.columns if c not in ("doc_id", "w")])


def features(stats: DataFrame) -> dict[str, Column]:
    """What rules may ask for, by name. Shares are whole percents, so that thresholds read well."""

    def percent(part: str, whole: str) -> Column:
        return F.coalesce(F.floor(100 * stats[part] / F.nullif(stats[whole], F.lit(0))), F.lit(0))

    columns = (
        stats["n_words"], F.coalesce(F.floor(stats["word_chars"] / F.nullif(stats["n_words"], F.lit(0))), F.lit(0)),
        percent("n_symbols", "n_words"), percent("n_dup_lines", "n_lines"), percent("n_repeat_words", "n_words"),
        percent("n_capitals", "word_chars"), percent("n_marks", "n_words"), percent("n_distinct", "n_words"),
    )
    return dict(zip(FEATURES, columns))


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: int

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold}"


def learn_rules(
    examples: list[tuple], labels: list[int], max_rules: int = 12, max_conditions: int = 4, precision: float = 0.9, support: int = 5
) -> list[tuple[Condition, ...]]:
    """Ordered conjunctions that pick out examples of label 0.

    ``examples`` hold one integer per entry of FEATURES. Sets of examples are
    the bits of integers, so a condition is tested on all of them at once. Two
    of three examples grow a rule, the third prunes and judges it.
    """
    everything = (1 << len(examples)) - 1

    def bits(flags) -> int:
        return int("0" + "".join("1" if f else "0" for f in flags), 2)

    bad, grow = bits(y == 0 for y in labels), bits(i % 3 != 2 for i in range(len(labels)))
    tests: dict[Condition, int] = {}
    for k, feature in enumerate(FEATURES):
        values = sorted(e[k] for e in examples)
        for threshold in sorted({values[len(values) * q // 40] for q in range(1, 40)} | set(values[-3:])) if values else []:
            mask = bits(e[k] >= threshold for e in examples)
            tests[Condition(feature, True, threshold)] = mask
            tests[Condition(feature, False, threshold)] = everything & ~mask

    def covered(rule, among: int) -> tuple[int, int]:
        for condition in rule:
            among &= tests[condition]
        return (among & bad).bit_count(), (among & ~bad).bit_count()

    rules, left = [], everything
    while len(rules) < max_rules and left & bad & grow:
        rule, within = (), left & grow
        while len(rule) < max_conditions and within & ~bad:
            p, n = (within & bad).bit_count(), (within & ~bad).bit_count()
            gains = {}
            for condition, mask in tests.items():
                p1, n1 = (within & mask & bad).bit_count(), (within & mask & ~bad).bit_count()
                if p1:
                    gains[condition] = p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p / (p + n)))
            best = max(gains, key=gains.get, default=None)
            if best is None or gains[best] <= 1e-9:
                break
            rule, within = (*rule, best), within & tests[best]
        if not rule:
            break

        def worth(size: int) -> float:
            p, n = covered(rule[:size], left & ~grow)
            return (p - n) / (p + n) if p + n else -1.0

        rule = rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]
        p, n = covered(rule, left)
        if p < support or p < precision * (p + n):
            break
        rules.append(rule)
        for condition in rule:
            within = tests[condition] if condition is rule[0] else within & tests[condition]
        left &= ~within
    return rules


def rule_number(rules: list[tuple[Condition, ...]], columns: dict[str, Column]) -> Column:
    """The first rule (from 1) that a document meets, or null."""
    case = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for c in rule:
            met &= columns[c.feature] >= c.threshold if c.at_least else columns[c.feature] < c.threshold
        case = F.when(met, number).otherwise(case)
    return case


def learn_from(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> list[tuple[Condition, ...]]:
    """Rules from at most ``max_examples`` labelled documents (doc_id, quality 0 or 1), chosen by a hash of their id."""
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    stats = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi"))
    rows = stats.select("doc_id", *[c.cast("long").alias(n) for n, c in features(stats).items()]).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return learn_rules([tuple(r[f] for f in FEATURES) for r in rows], [r["quality"] for r in rows])


def judge(docs: DataFrame, rules: list[tuple[Condition, ...]]) -> DataFrame:
    """Statistics, base check, number of the rule met and verdict for every row of ``docs`` (doc_id, text).

    base_failed: fewer than 10 words, or over a fifth of them in repeated
    windows. kept: neither failed nor picked out by a rule. Null and empty texts
    have 0 words and fail. Repeated rows are judged each; other columns are ignored.
    """
    stats = text_statistics(docs.select("doc_id", "text"))
    judged = stats.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    judged = judged.withColumn("rule", rule_number(rules, features(judged)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by rules learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
