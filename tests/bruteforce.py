"""Plain-Python statements of dictionary detection and prior linking, for tests.

They follow the rules one character at a time, with no Spark, so they are
slow but easy to check by eye.
"""

from __future__ import annotations

import json
from collections import defaultdict

INVISIBLE = {"\u200c", "\ufe0f", "\ufeff"}
FIELDS = {"title": 0, "headings": 1, "body": 2}


def documents(lines) -> dict[str, dict]:
    """docid -> document of the last (shard, byte_offset) line that is a document."""
    docs: dict[str, tuple] = {}
    for shard, offset, line in sorted(lines, key=lambda r: (r[0], r[1])):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("docid"), str):
            continue
        doc = {k: (obj.get(k) if isinstance(obj.get(k), str) else None) for k in FIELDS}
        doc.update(shard=shard, byte_offset=offset)
        docs[obj["docid"]] = doc
    return docs


def dictionary(aliases, kb_types: dict[str, str]) -> dict[str, tuple]:
    """surface -> (entity, prior, tag) of its highest-count entity (ties: smallest title)."""
    counts: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for surface, entity, count in aliases:
        s = surface.strip()
        if s:
            counts[s][entity] += count
    out = {}
    for s, per in counts.items():
        per = {e: c for e, c in per.items() if c > 0}
        total = sum(per.values())
        if total <= 0:
            continue
        entity = min(per, key=lambda e: (-per[e], e))
        out[s] = (entity, per[entity] / total, kb_types.get(entity))
    return out


def matches(text: str, surfaces: dict[str, tuple]):
    """Leftmost-longest dictionary matches as (surface, raw start, raw end)."""
    raw_pos = [i for i, ch in enumerate(text) if ch not in INVISIBLE]
    clean = "".join(text[i] for i in raw_pos)
    lengths = sorted({len(s) for s in surfaces}, reverse=True)
    i, n, found = 0, len(clean), []
    while i < n:
        hit = None
        if i == 0 or not clean[i - 1].isalnum():
            for length in lengths:
                j = i + length
                if j <= n and clean[i:j] in surfaces and (j == n or not clean[j].isalnum()):
                    hit = j
                    break
        if hit is None:
            i += 1
            continue
        found.append((clean[i:hit], raw_pos[i], raw_pos[hit - 1] + 1))
        i = hit
    return found


def detect(fields, surfaces):
    """Mention rows (identifier, field, text, start_pos, end_pos, score, tag)."""
    rows = []
    for identifier, field, text in fields:
        if not text:
            continue
        for surface, start, end in matches(text, surfaces):
            rows.append((identifier, field, surface, start, end, 1.0, surfaces[surface][2]))
    return rows


def link(fields, surfaces):
    """Link rows (doc_id, field, start_pos, end_pos, entity, ed_score, tag, md_score)."""
    rows = []
    for identifier, field, text in fields:
        if not text:
            continue
        for surface, start, end in matches(text, surfaces):
            entity, prior, tag = surfaces[surface]
            rows.append((identifier, field, start, end, entity, prior, tag, 1.0))
    return rows


def document_fields(docs: dict[str, dict]):
    return [(d, code, doc[name]) for d, doc in docs.items() for name, code in FIELDS.items()
            if doc[name] is not None]
