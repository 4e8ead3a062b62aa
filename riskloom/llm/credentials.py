"""Secrets in whole texts: sure finds by pattern, and parts of credentials that only count together.

Three base kinds are reported wherever they stand: assigned secrets, access
identifiers and long hexadecimal runs. Weak parts, which are harmless alone,
are linked within scopes: an endpoint and a bare key-like string say little by
themselves, but a key-like string next to an access identifier, or next to an
endpoint and a user name, is a whole credential. Scopes are stretches of text
around a part; intervals of complementary parts are joined by a sweep over
their sorted positions, so a text's parts never meet pair by pair.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame

# Base patterns. Letters count as ASCII letters only; a match is taken whole first and then dropped if too short.
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # runs are maximal, so shorter ones can be skipped at once
ASSIGN_CHARS, ACCESS_CHARS = 12, 18
BASE = ("assign", "access", "hex")

# Weak parts: what they are, and which other parts in scope make them a credential.
WEAK = {
    "secret": re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s\"'<>]+"),
    "login": re.compile(r"(?<![A-Za-z])(?:user(?:name)?|login|client_id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]+", re.I | re.A),
}
COMPLEMENTS = {
    "secret": ({"access"}, {"endpoint", "login"}),
    "endpoint": ({"access", "secret"}, {"login", "secret"}, {"login", "assign"}),
    "login": ({"endpoint", "secret"}, {"endpoint", "assign"}),
}
SCOPE = 400

COLUMNS = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the base finds, in code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_CHARS]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def linked_spans(text: str, base: list[tuple[int, int, str]], scope: int = SCOPE) -> list[tuple[int, int, str]]:
    """Weak parts whose scope holds every part of one of their complements.

    A part is in scope when at most ``scope`` code points lie between the two. Only texts with an
    access identifier, an endpoint or a login can hold one, so others end here.
    """
    if not base and "://" not in text:
        return []
    weak = [(*m.span(), kind) for kind, pattern in WEAK.items() for m in pattern.finditer(text)]
    places: dict[str, list[tuple[int, int]]] = {}
    for start, end, kind in sorted(weak + base):
        places.setdefault(kind, []).append((start, end))
    starts = {kind: [s for s, _ in spans] for kind, spans in places.items()}
    # The furthest end among the parts up to each place: one look tells whether any of them reaches a scope.
    reach = {kind: _running_max([e for _, e in spans]) for kind, spans in places.items()}

    def near(kind: str, start: int, end: int) -> bool:
        at = bisect_left(starts.get(kind, []), end + scope + 1)
        return at > 0 and reach[kind][at - 1] >= start - scope

    return [(s, e, kind) for s, e, kind in weak
            if any(all(near(other, s, e) for other in parts) for parts in COMPLEMENTS[kind])]


def _running_max(values: list[int]) -> list[int]:
    out, top = [], -1
    for v in values:
        top = max(top, v)
        out.append(top)
    return out


def _joined(spans: list[tuple[int, int, str]]) -> str:
    order = {k: i for i, k in enumerate((*BASE, *WEAK))}
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], order[x[2]], x[1])))


def _row(text: str | None, scope: int) -> tuple:
    text = text or ""
    base = base_spans(text)
    linked = linked_spans(text, base, scope)
    counts = [sum(k == kind for *_, k in base) for kind in BASE]
    return (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(base + linked), len(linked))


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with the secrets found in its whole text.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, counts of the base kinds;
    ``base_sha256``, a digest of the base spans; ``spans``, all spans as ``kind:start:end`` joined by
    commas, by start and then kind, in code points with the end left out; ``n_linked``, how many of
    them are weak parts that count because of others in their scope. A null or empty text has no
    spans. Repeated rows are each reported; other columns are ignored. Each text is read by itself,
    so nothing is shuffled.
    """

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            rows = [_row(t.as_py(), scope) for t in texts]
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *COLUMNS])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long")
