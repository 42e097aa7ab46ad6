"""Secrets in texts: plain patterns, and multipart credentials whose parts lie close together.

Assignments, access identifiers and long hexadecimal strings are reported wherever they stand.
Other parts of a credential are too common to report alone: a long mixed string may be a key or a
file name, an address may be anybody's.  They are joined by their intervals within a scope (the
same paragraph, at most ``REACH`` characters apart) and reported only where they complete each
other: a key with an identifier or an endpoint, an identifier with a key, an endpoint with both.

Defined results: a null or empty text has no spans.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from retailvault.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Names of accounts and clients, keys with lower case, upper case and digits, and service addresses.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.I | re.A)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{28,}={0,2}")
ENDPOINT = re.compile(r"\b(?:https?|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s\"'<>]{4,}")
SCOPE_END = re.compile(r"\n\s*\n")
REACH = 400

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Assignments, access identifiers and hexadecimal strings, each kind from left to right without overlaps."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def near(part: Span, others: list[Span], scope_ends: list[int]) -> bool:
    """Whether one of the others (sorted) lies in the part's scope."""
    scope = bisect_right(scope_ends, part[0])
    low = max(part[0] - REACH, scope_ends[scope - 1] if scope else 0)
    high = min(part[1] + REACH, scope_ends[scope] if scope < len(scope_ends) else part[1] + REACH)
    at = bisect_left(others, (low,))
    return at < len(others) and others[at][0] < high


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that lie outside the base spans and complete each other within a scope."""
    taken = sorted(base)
    taken_up_to = list(accumulate((end for _, end, _ in taken), max))

    def free(m: re.Match) -> bool:
        before = bisect_left(taken, (m.end(),))
        return not before or taken_up_to[before - 1] <= m.start()

    keys = [(m.start(), m.end(), "key") for m in KEY.finditer(text) if free(m) and mixed(m[0])]
    strong_keys = sorted(keys + [s for s in base if s[2] != "access"])
    endpoints = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text) if free(m)] if strong_keys else []
    names = [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text) if free(m)] if strong_keys else []
    if not (endpoints or names or keys):
        return []
    ends = [m.end() for m in SCOPE_END.finditer(text)]
    identifiers = sorted(names + [s for s in base if s[2] == "access"])
    return ([k for k in keys if near(k, identifiers, ends) or near(k, endpoints, ends)]
            + [n for n in names if near(n, strong_keys, ends)]
            + [e for e in endpoints if near(e, strong_keys, ends) and near(e, identifiers, ends)])


def mixed(key: str) -> bool:
    """Keys mix digits with both cases; words, paths and numbers don't."""
    return any(c.isupper() for c in key) and any(c.islower() for c in key) and any(c.isdigit() for c in key)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """The given rows with their secrets in ``spans`` (kind, start, end); ``text`` is left out.  No shuffle."""
    kept = [c for c in docs.columns if c not in (text, spans)]
    schema = StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, StructField(spans, SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(text):
                whole = value.as_py() or ""
                base = base_spans(whole)
                found.append([{"kind": k, "start": a, "end": b} for a, b, k in in_order(base + linked_spans(whole, base))])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, kind)], names=[*kept, spans])

    return docs.select(*[F.col(f"`{c}`") for c in [*kept, text]]).mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each plain kind, a digest of the plain spans, and all spans, for every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    base = F.filter("spans", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))
