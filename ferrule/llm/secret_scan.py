"""Search for credentials in texts: known notations, and strings of the same formats elsewhere.

Credentials found by their notation (an assignment to a password or token, an access key,
a long hexadecimal string) serve as labelled examples. From these, one probabilistic automaton
per kind learns what such a string looks like; then every long enough string of the corpus
that no notation marks is scored, and reported if it looks as much like a credential as
nearly all examples do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm import arrays
from ferrule.llm.grammar import Automaton, symbols
from ferrule.sources.tables import load

KINDS = ("assign", "access", "hex")
KEYS = ("password", "passwd", "secret", "token", "api_key", "apikey")
SEPARATOR = re.compile("[:=]")
VALUE = re.compile(r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Access keys and hexadecimal strings lie inside such a run.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

#: Learn each kind's format from about so many of its credentials.
SAMPLE = 400
#: A candidate must look as likely as all but this share of the examples.
OUTLIERS = 0.02


class Span(NamedTuple):
    start: int
    end: int
    kind: int
    value: str


def _key_before(text: str, at: int, least: int) -> int:
    """Where the key starts whose separator lies at ``at``, or -1. Between them may be a quote and then spaces."""
    while at > least and text[at - 1] == " ":
        at -= 1
    if at > least and text[at - 1] in "\"'":
        at -= 1
    before = text[max(least, at - 8) : at]
    before = "".join(c if c.isascii() else " " for c in before).lower()
    return next((at - len(key) for key in KEYS if before.endswith(key)), -1)


def known_spans(text: str, runs: list[re.Match]) -> list[Span]:
    """Credentials in a known notation, by start and then kind; ``runs`` are the matches of
    CANDIDATE. Matches of one kind don't overlap; an assigned value that is too short still uses up its characters."""
    out, free = [], 0
    for separator in SEPARATOR.finditer(text):
        if separator.start() >= free and (start := _key_before(text, separator.start(), free)) >= 0 and (value := VALUE.match(text, separator.end())):
            free = value.end()
            if len(value[1]) >= 6:
                out.append(Span(start, free, 0, value[1]))
    for run in runs:
        for kind, notation in ((1, ACCESS), (2, HEX)):
            out += [Span(*m.span(), kind, m[0]) for m in notation.finditer(text, *run.span())]
    return sorted(out)


def candidates(text: str) -> tuple[list[Span], list[re.Match]]:
    """The known credentials of a text, and its other long strings."""
    runs = list(CANDIDATE.finditer(text))
    spans = known_spans(text, runs)
    return spans, [m for m in runs if not any(s.start < m.end() and m.start() < s.end for s in spans)] if spans else runs


class Format(NamedTuple):
    kind: str
    automaton: Automaton
    least: float
    shortest: int


class Formats(NamedTuple):
    known: list[Format]
    plain: Automaton | None

    def kind(self, text: str) -> str | None:
        """The kind whose format ``text`` fits, if it fits better than ordinary long strings."""
        if not any(map(str.isdigit, text)):
            return None
        for name, automaton, least, shortest in self.known:
            if len(text) >= shortest and (own := automaton.likelihood(text)) >= least and own > self.plain.likelihood(text):
                return name
        return None


def fit(docs: DataFrame, sample: int = SAMPLE) -> Formats:
    """Learn formats from ``docs`` (text): about ``sample`` distinct credentials of each
    kind and as many other long strings, chosen by hash. Kinds that don't occur have no format."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans, others = candidates(text or "")
                rows += [(KINDS[s.kind], s.value) for s in spans if len(s.value) <= 4096]
                rows += [("plain", m[0]) for m in others if m.end() - m.start() <= 4096]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["kind", "value"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "kind string, value string")
    place = F.pmod(F.xxhash64("value"), F.lit(1 << 20))
    counts = found.groupBy("kind").agg(F.approx_count_distinct("value").alias("n"))
    share = F.least(F.lit(1.0), F.lit(sample) / F.col("n"))
    # One row per kind: small enough for every task.
    chosen = found.join(F.broadcast(counts), "kind").where(place < share * (1 << 20)).select("kind", "value").distinct().collect()
    examples = {kind: sorted(r["value"] for r in chosen if r["kind"] == kind) for kind in (*KINDS, "plain")}
    formats = []
    for kind in KINDS:
        if values := examples[kind]:
            automaton = Automaton(Counter(tuple(symbols(v)) for v in values))
            formats.append(Format(kind, automaton, float(np.quantile([automaton.likelihood(v) for v in values], OUTLIERS)), max(16, int(np.quantile([len(v) for v in values], OUTLIERS)))))
    return Formats(formats, Automaton(Counter(tuple(symbols(v)) for v in examples["plain"])))


def scan(docs: DataFrame, formats: Formats) -> DataFrame:
    """All credentials of each row of ``docs`` (doc_id, text), as the array ``found`` of
    (start, end, kind, known, value): places in characters, and whether a known notation
    marks it. A null or empty text has none; repeated rows are scanned each for itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in arrays.slices(batches, "text"):
            out = []
            for text in batch.column("text").to_pylist():
                spans, others = candidates(text or "")
                rows = [(s.start, s.end, KINDS[s.kind], True, s.value) for s in spans]
                rows += [(*m.span(), kind, False, m[0]) for m in others if (kind := formats.kind(m[0]))]
                out.append([dict(zip(("start", "end", "kind", "known", "value"), r, strict=True)) for r in sorted(rows, key=lambda r: (r[0], KINDS.index(r[2])))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, FOUND)], names=["doc_id", "found"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, found array<struct<start: long, end: long, kind: string, known: boolean, value: string>>")


FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("known", pa.bool_()), ("value", pa.string())]))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    docs = load(spark, base, "documents").select("doc_id", "text")
    known = F.filter("found", lambda s: s["known"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs, fit(docs)).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
