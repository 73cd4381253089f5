"""Secrets in texts, judged by who else has them.

Patterns find credentials by their form. Strings that merely look random are candidates too; whether one is a
live credential shows in the corpus as a whole. Each candidate's hash is counted over distinct documents and
distinct owners: an example key is copied by many owners or into many documents, a leaked one is found in few.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstart.llm.arrays import map_texts
from coldstart.llm.lineage import few, row_key, settled

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_DIGIT = re.compile(r"[0-9]")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the secrets known by form, in text order; kinds are positions in ``KINDS``."""
    found = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, known: list[tuple[int, int, int]], least_bits: float = 3.5) -> list[tuple[int, int, int]]:
    """Strings of 20 or more characters with letters, digits and high entropy that no known secret overlaps."""
    if not _DIGIT.search(text):
        return []
    found = []
    for m in _RANDOM.finditer(text):
        s = m[0]
        if not (_DIGIT.search(s) and re.search("[A-Z]", s) and re.search("[a-z]", s)):
            continue
        bits = -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())
        if bits >= least_bits and not any(a < m.end() and m.start() < b for a, _, b in known):
            found.append((m.start(), 3, m.end()))
    return found


def _scan(texts: list[bytes | None]) -> dict[str, list]:
    out = []
    for raw in texts:
        text = raw.decode("utf-8", "replace") if raw else ""
        known = pattern_spans(text)
        # Only hashes leave this function, so that no credential is ever stored.
        out.append([{"start": a, "kind": k, "end": b, "hash": sha256(text[a:b].encode("utf-8", "replace")).digest()}
                    for a, k, b in sorted(known + random_spans(text, known))])
    return {"found": out}


def scan_secrets(docs: DataFrame, owner: str = "source", most_owners: int = 2, most_documents: int = 20) -> DataFrame:
    """One row per document of ``docs(doc_id, text, <owner>)`` with its secrets.

    ``found`` lists ``(start, kind, end, owners, documents, live)``: where the candidate lies, in how many
    owners' documents and in how many documents the same string occurs, and whether it looks live, which it
    does in the hands of at most ``most_owners`` and in at most ``most_documents``: an example may be copied widely within
    one source. Secrets known by form are always listed; random strings
    only if they look live. Null and empty texts have none, and rows without an owner count as one owner.
    Repeated rows count as one document.
    """
    rows = settled(map_texts(
        docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), "text",
                    row_key("doc_id", "text").alias("row")),
        "text", _scan, "found array<struct<start:int,kind:int,end:int,hash:binary>>"))
    hits = rows.where("size(found) > 0").select("row", "owner", F.explode("found").alias("f")).select(
        "row", "owner", "f.start", "f.kind", "f.end", "f.hash")
    spread = hits.groupBy("hash", "owner", "row").agg(F.lit(1).alias("n")).groupBy("hash", "owner").agg(
        F.count("*").alias("documents")).groupBy("hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
    judged = (hits.drop("owner").distinct().join(spread, "hash").withColumn("live", (F.col("owners") <= most_owners) & (F.col("documents") <= most_documents))
              .where(F.col("live") | (F.col("kind") < 3)))
    per_row = settled(judged.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "owners", "documents", "live"))).alias("found")))
    return rows.drop("found", "owner").join(few(per_row), "row", "left").drop("row")
