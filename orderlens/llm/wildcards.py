"""URL rules as wildcard patterns, matched all at once by a bit-parallel automaton.

Every pattern is a run of positions in a row of machine words, one bit each.
Reading one character moves all patterns a step at once: shift the active bits,
keep those whose position takes the character, and let wildcards hold theirs.
All URLs of a batch are read side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

URLS_AT_ONCE = 16_384
# Texts that are canonical as they stand, save for the steps of a path.
PLAIN = re.compile(r"[a-z0-9/_.~-]*(?<!\.)", re.ASCII)


@dataclass(frozen=True)
class DomainRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


DOMAIN_RULES = (
    DomainRule("block", "net"), DomainRule("allow", "example.net", "/en/"),
    DomainRule("block", "example.com", "/de/"), DomainRule("allow", "org", "/fr/"),
)
BLOCKED_PATTERNS = Path(__file__).with_name("blocked_urls.txt")


def read_patterns(path: str | Path) -> tuple[str, ...]:
    """Patterns of a text file, one per line; lines that begin with # are comments."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return tuple(line.strip() for line in lines if line.strip() and not line.startswith("#"))


def canonical(host: str, path: str) -> bytes:
    """Host and path as one text that is the same for all spellings of an address.

    Escaped characters are decoded, A-Z lower-cased, a port and a final dot of the host dropped, and empty, ``.`` and ``..`` steps
    of the path resolved.
    """
    if PLAIN.fullmatch(host) and PLAIN.fullmatch(path) and "//" not in path and "/." not in path:
        return (host + path).encode()
    steps: list[bytes] = []
    parts = unquote_to_bytes(path).lower().split(b"/")
    for step in parts[1:]:
        if step == b"..":
            del steps[-1:]
        elif step not in (b"", b"."):
            steps.append(step)
    folder = len(parts) > 1 and parts[-1] in (b"", b".", b"..") and steps
    host_name = unquote_to_bytes(host).lower().partition(b":")[0].rstrip(b".")
    return host_name + (b"/" if path else b"") + b"/".join(steps) + (b"/" if folder else b"")


class WildcardAutomaton:
    """All patterns in one row of 64-bit words.

    ``*`` takes any characters, ``?`` one. ``~`` takes any characters but a
    slash, so it stays within a host. A pattern must fit the whole text. A
    wildcard has no position of its own: it is a hold on the position before it.
    """

    def __init__(self, patterns: list[str]) -> None:
        size = sum(1 + len(p.replace("*", "").replace("~", "")) for p in patterns)
        self.words = max(1, -(-size // 64))
        takes, holds = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        self.begin, self.final, at = np.zeros(self.words, np.uint64), [], 0
        for pattern in patterns:
            self.set(self.begin, at)
            for c in pattern.encode():
                if c in b"*~":
                    for other in range(256):
                        if c == ord("*") or other != ord("/"):
                            self.set(holds[other], at)
                    continue
                at += 1
                for other in range(256) if c == ord("?") else [c]:
                    self.set(takes[other], at)
            self.final.append(at)
            at += 1
        self.takes, self.holds = takes, holds

    @staticmethod
    def set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """Which pattern (column) fits which text (row)."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        data, starts = np.frombuffer(b"".join(texts[i] for i in order), np.uint8), np.cumsum(lengths) - lengths
        state = np.tile(self.begin, (len(texts), 1))
        for step in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -step, side="left"))
            read, now = data[starts[:n] + step], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.takes[read]) | (now & self.holds[read])
        fits = np.empty((len(texts), len(self.final)), bool)
        for k, bit in enumerate(self.final):
            fits[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1
        return fits


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring(url, F.instr(url, "://") + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.substring(rest, F.length(host) + 1, F.length(rest))


def filter_urls(pages: DataFrame, rules: tuple[DomainRule, ...] = DOMAIN_RULES, blocked: tuple[str, ...] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    Of the domain rules that fit, the longest decides. Without one, rule is null
    and a page is blocked if a pattern of ``blocked`` (else those of
    ``BLOCKED_PATTERNS``) fits its canonical host and path.
    Null URLs and those without ``://`` have an empty host and path, and are
    allowed. Repeated rows are judged each; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    rules = tuple(sorted(rules, key=lambda r: -len(r.name)))
    by_domain = [p for r in rules for p in (f"{r.host}{r.path}*", f"~.{r.host}{r.path}*")]
    blocked = read_patterns(BLOCKED_PATTERNS) if blocked is None else blocked

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        domains, others = WildcardAutomaton(by_domain), WildcardAutomaton(list(blocked))
        names, verdicts = np.array([*(r.name for r in rules), None], object), np.array([*(r.verdict for r in rules), "allow", "block"], object)
        for whole in batches:
            for at in range(0, whole.num_rows, URLS_AT_ONCE):
                batch = whole.slice(at, URLS_AT_ONCE)
                urls = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
                by_rule = domains.match([(h + p).encode() for h, p in urls]).reshape(len(urls), len(rules), 2).any(axis=2)
                first = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1), len(rules)) if rules else np.zeros(len(urls), int)
                other = (first == len(rules)) & others.match([canonical(h, p) for h, p in urls]).any(axis=1)
                columns = [*batch.columns, pa.array(names[first], pa.string()), pa.array(verdicts[first + other], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "host", "path", "rule", "verdict"])

    return parts.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URLs of all crawled pages."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
