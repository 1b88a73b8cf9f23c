"""Secrets by pattern against a scan that reads one character after another. All texts are made up for the test."""

from __future__ import annotations

import random
import string

from schemescope.llm import credentials

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
VALUE = string.ascii_letters + string.digits + "+/_.=-"


def run(text: str, i: int, chars: str, most: int | None = None) -> int:
    """End of the run of ``chars`` that starts at ``i``."""
    j = i
    while j < len(text) and text[j] in chars and (most is None or j < i + most):
        j += 1
    return j


def assignment(text: str, i: int) -> tuple[int, int] | None:
    """End of an assignment that starts at ``i`` and length of its value."""
    name = next((n for n in NAMES if text[i:i + len(n)].lower() == n), None)
    if name is None:
        return None
    j = run(text, run(text, i + len(name), "\"'", 1), " ")
    if text[j:j + 1] not in (":", "="):
        return None
    start = run(text, run(text, j + 1, " "), "\"'", 1)
    end = run(text, start, VALUE)
    return (end, end - start) if end > start else None


def prefixed(text: str, i: int) -> tuple[int, int] | None:
    end = run(text, i + 4, string.ascii_uppercase + string.digits)
    return (end, end - i) if text.startswith("AKIA", i) and end > i + 4 else None


def hexadecimal(text: str, i: int) -> tuple[int, int] | None:
    end = run(text, i, "0123456789abcdef")
    return (end, end - i) if end > i else None


def scan(text: str) -> list[str]:
    found = []
    for order, (kind, match, least) in enumerate([("assign", assignment, 6), ("access", prefixed, 20), ("hex", hexadecimal, 24)]):
        i = 0
        while i < len(text):
            end, size = match(text, i) or (i + 1, 0)
            if size >= least:
                found.append((i, order, f"{kind}:{i}:{end}"))
            i = end
    return [span for _, _, span in sorted(found)]


def test_patterns_match_a_plain_scan(spark):
    draw = random.Random(7)
    parts = [*NAMES, "TOKEN", "Api_Key", "=", ":", " ", "'", '"', " = ", "AKIA", "AKIA" + "Z9" * 8, "0a" * 12, "f" * 23, "é", "\n",
             "abc", "value-1", "Q7"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(400)]
    rows = credentials.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [s for s in r.spans.split(",") if s and not s.startswith("random")] for r in rows}
    want = {i: scan(t) for i, t in enumerate(texts)}
    assert sum(map(len, want.values())) > 300
    assert got == want
