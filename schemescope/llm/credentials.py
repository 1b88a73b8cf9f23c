"""Secret scan: credential patterns plus a battery of randomness tests.

Three patterns find credentials by their form: an assignment to a
password-like name, an access key id, and a long run of hex digits. Keys
without a telling form are found by how random they look: long tokens are
tested for a uniform alphabet (chi-squared), for runs around the middle of the
alphabet and for serial correlation, each for the encoding that the token's
characters suggest. A token is reported if the tests do not reject randomness
and if it is too even to be ordinary text. The second decision controls the
false-discovery rate over the whole corpus (Benjamini and Hochberg), separately
for bands of token length, as short tokens carry less evidence.

Spans are half-open ranges of code points.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

# Encodings from the smallest alphabet: name and symbols in value order.
_ENCODINGS = (
    ("hex", "0123456789abcdef"), ("hex", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "abcdefghijklmnopqrstuvwxyz0123456789"), ("base36", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
_RANKS = tuple((name, len(symbols), {c: i for i, c in enumerate(symbols)}) for name, symbols in _ENCODINGS)

# Chance that two characters of ordinary text agree; about 0.066 for English letters.
_TEXT_AGREEMENT = 0.066
# A band holds tokens whose length lies within a factor of sqrt(2); a step is a tenth of a decade of p.
_STEPS, _STEPS_PER_DECADE = 300, 10


def _lower_tail(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


@dataclass(frozen=True)
class Randomness:
    """Verdict of the battery on one token.

    ``p_random`` is the combined chance of results as extreme if the token is
    random, ``p_text`` the chance of an alphabet used as evenly if it is text.
    """

    encoding: str
    p_random: float
    p_text: float


def randomness(token: str) -> Randomness:
    """Chi-squared, runs and serial-correlation tests of one token, combined by Fisher's method.

    A token without characters, or with characters of no known encoding, counts as text.
    """
    token = token.rstrip("=")
    chars = set(token)
    found = next(((name, k, rank) for name, k, rank in _RANKS if chars <= rank.keys()), None)
    if not token or found is None:
        return Randomness("none", 0.0, 1.0)
    name, k, rank = found
    n, values = len(token), [rank[c] for c in token]
    chi = k / n * sum(token.count(c) ** 2 for c in chars) - n
    even = (chi - (k - 1)) / math.sqrt(2 * (k - 1))
    # text uses the alphabet unevenly, which moves the statistic up with the length
    shift = n * max(k * _TEXT_AGREEMENT - 1, 0.5)
    p_text = _lower_tail((chi - (k - 1) - shift) / math.sqrt(2 * (k - 1) + 4 * shift))

    high = [v >= k / 2 for v in values]
    a = sum(high)
    b = n - a
    if a and b and n > 2:
        runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
        mean = 2 * a * b / n + 1
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        z_runs = (runs - mean) / spread
    else:
        z_runs = math.sqrt(n)
    middle = sum(values) / n
    power = sum((v - middle) ** 2 for v in values)
    z_serial = (math.sqrt(n) * sum((x - middle) * (y - middle) for x, y in zip(values, values[1:])) / power
                if power else math.sqrt(n))
    ps = (_lower_tail(-even), 2 * _lower_tail(-abs(z_runs)), 2 * _lower_tail(-abs(z_serial)))
    half = -sum(math.log(max(p, 1e-300)) for p in ps)
    p_random = math.exp(-half) * (1 + half + half * half / 2)  # chi-squared tail with 6 degrees of freedom
    return Randomness(name, p_random, p_text)


def length_band(n: int) -> int:
    return int(2 * math.log2(max(n, 1)))


def _p_step(p: float) -> int:
    return min(_STEPS, int(-_STEPS_PER_DECADE * math.log10(max(p, 1e-300))))


def _random_tokens(text: str, reject: float) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length band, step of p_text) of tokens that the tests do not reject as random."""
    for m in _TOKEN.finditer(text):
        r = randomness(m[0])
        if r.p_random >= reject:
            yield m.start(), m.end(), length_band(len(m[0])), _p_step(r.p_text)


def discovery_steps(docs: DataFrame, text: str = "text", rate: float = 0.01, reject: float = 0.001) -> dict[int, int]:
    """Smallest accepted step of evidence for each band of token length.

    Every long token of the corpus counts as one test. Spark counts the tests by
    band and step, which is at most a few thousand rows however large the corpus is.
    """
    @F.pandas_udf("array<struct<band:int,step:int>>")
    def tests(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            found = []
            for m in _TOKEN.finditer(t or ""):
                r = randomness(m[0])
                found.append({"band": length_band(len(m[0])), "step": _p_step(r.p_text) if r.p_random >= reject else 0})
            out.append(found)
        return pd.Series(out)

    counts = (docs.select(F.explode(tests(F.col(text))).alias("t"))
              .groupBy("t.band", "t.step").count().collect())
    steps: dict[int, int] = {}
    for band in {r.band for r in counts}:
        by_step = sorted(((r.step, r["count"]) for r in counts if r.band == band), reverse=True)
        total, found = sum(n for _, n in by_step), 0
        for step, n in by_step:
            found += n
            if step and 10 ** (-step / _STEPS_PER_DECADE) <= rate * found / total:
                steps[band] = step
    return steps


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of credentials found by form; a short value ends its match but is not reported."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def find_secrets(text: str | None, steps: dict[int, int], reject: float = 0.001) -> list[tuple[int, int, str]]:
    """All spans of one text, by start and kind. A random token inside a pattern's span is not reported again."""
    text = text or ""
    spans = pattern_spans(text)
    taken = list(spans)
    for start, end, band, step in _random_tokens(text, reject):
        if step >= steps.get(band, _STEPS + 1) and not any(s < end and start < e for s, e, _ in taken):
            spans.append((start, end, "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, steps: dict[int, int]) -> Column:
    """Array of (start, end, kind) for each text; empty for null and for texts without secrets."""
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t, steps)] for t in texts])

    return scan(text)


def redact(text: str | None, steps: dict[int, int], mask: str = "[secret]") -> str | None:
    """The text with each covered stretch replaced by ``mask``; null stays null."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, _ in find_secrets(text, steps):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of its text column masked. Every row and every other column stays."""
    steps = discovery_steps(docs, text)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, steps, mask) for t in texts], dtype=object)

    return docs.withColumn(text, masked(F.col(text)))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document with its numbers of pattern matches and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern
    spans as ``kind:start:end``, comma-joined), spans (all spans, joined
    likewise), n_random. A null or empty text has no spans. Repeated rows give
    repeated results.
    """
    steps = discovery_steps(docs)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find_secrets(t, steps)
            kinds = [k for _, _, k in spans]
            base = ",".join(f"{k}:{s}:{e}" for s, e, k in spans if k != "random")
            rows.append((*(kinds.count(k) for k in KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(),
                         ",".join(f"{k}:{s}:{e}" for s, e, k in spans), kinds.count("random")))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return docs.select("doc_id", report("text").alias("r")).select("doc_id", "r.*")
