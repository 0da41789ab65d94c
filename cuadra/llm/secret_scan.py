"""Secrets in whole texts: known formats, and random-looking strings by entropy.

Known formats are assignments (a word such as ``password`` or ``token``, then
a value), cloud access keys and long hexadecimal strings. Other secrets are
found by their randomness: every candidate string (a run of key characters)
is read with a sliding window for each character class it could belong to,
and windows whose Shannon entropy passes the class's limit form a span.
Strings of an allow-list (identifiers, placeholders, alphabets) are left out.

Spans are in characters, the end excluded.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra._ship import ship_by_value

# Formats, in the order that breaks ties, with the group whose length counts
# and its least length. Keywords match in either case.
FORMATS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes, narrowest first, with the least entropy of a window in
# bits a character. A window of 20 random characters has about 3.3 bits for
# hexadecimal digits and 4.0 for mixed letters and digits; prose has neither
# digits nor capitals among its letters.
CLASSES = {
    "hex": (r"[0-9a-fA-F]+", 2.8),
    "alnum": (r"[A-Za-z0-9]+", 3.6),
    "base64": (r"[A-Za-z0-9+/_=-]+", 3.7),
}

# Random-looking strings that are no secrets: UUIDs, paths and identifiers of
# plain words, data checksums.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[+/_=-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)(?:[+/_=-]++|$))+",
    r"(?i)sha(1|256|384|512)[-_=].*",
)
# Placeholders, alphabets and digit rows speak for the part between separators
# that holds them. A part that is only a word or number ends the strings beside it.
PART = r"[A-Za-z0-9]+[_-]?"
PLACEHOLDER = r"(?i)example|sample|placeholder|changeme|dummy|your[_-]|abcdefgh|123456789"
PLAIN_PART = r"([A-Za-z]?[a-z]+|[A-Z]+)?[0-9]*[_-]?"


def known_formats(text: str) -> list[tuple[int, int, str]]:
    """Leftmost non-overlapping matches of each format that are long enough."""
    found = []
    for kind, (pattern, group, least) in FORMATS.items():
        found += [(m.start(), m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return found


def entropy_runs(string: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Unions of windows whose Shannon entropy is at least ``least``.

    A window's entropy is log2(w) - sum(n * log2(n)) / w over its character
    counts n; moving the window by one changes two counts, so the sum is kept
    up to date instead of counted anew.
    """
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 2)]
    counts: dict[str, int] = {}
    total, most, run = 0.0, (math.log2(window) - least) * window + 1e-9, None
    for i, c in enumerate(string):
        n = counts[c] = counts.get(c, 0) + 1
        total += weight[n] - weight[n - 1]
        if i >= window:
            gone = string[i - window]
            n = counts[gone] = counts[gone] - 1
            total += weight[n] - weight[n + 1]
        if i >= window - 1 and total <= most:
            start = i - window + 1
            if run and start <= run[1]:
                run = (run[0], i + 1)
            else:
                if run:
                    yield run
                run = (start, i + 1)
    if run:
        yield run


def without_placeholders(string: str) -> tuple[str, list[tuple[int, int]]]:
    """The string with blanks for placeholders that are plain words, and where the other parts with a placeholder are."""
    mixed, kept, at = [], [], 0
    for part in re.finditer(PART, string):
        if re.search(PLACEHOLDER, part[0]):
            if re.fullmatch(PLAIN_PART, part[0]):
                kept += [string[at:part.start()], " " * len(part[0])]
                at = part.end()
            else:
                mixed.append(part.span())
    return "".join([*kept, string[at:]]), mixed


def joined(string: str, start: int, end: int, inner: list[tuple[int, int, str]]) -> tuple[int, int]:
    """The span from ``start`` to ``end`` together with the ``inner`` spans that it overlaps.

    Beyond the inner spans it stops at an equals sign that other characters
    follow: that ends a name or a key's padding.
    """
    first, last = min(s for s, _, _ in inner), max(e for _, e, _ in inner)
    start = min(first, max(start, string.rfind("=", start, first) + 1))
    if last < end and (sign := string.find("=", last, end)) >= 0:
        padding = re.compile("=+").match(string, sign).end()
        end = min(end, padding) if padding < len(string) else end
    return start, max(last, end)


def has_both(string: str) -> bool:
    """Whether there are letters and digits."""
    return bool(re.search(r"[A-Za-z]", string) and re.search(r"[0-9]", string))


def widened(string: str, spans: list[tuple[int, int, str]], harmless: list[tuple[int, int]], name: str) -> list[tuple[int, int, str]]:
    """The spans of narrower classes together with those of the named class, in order.

    Spans lie apart from each other, so a new one only meets the last ones before it and the next ones.
    """
    chars, least = CLASSES[name]
    out, later, safe = [], deque(spans), deque(harmless)
    for part in re.finditer(chars, string):
        if part.end() - part.start() < WINDOW:
            continue
        for start, end in entropy_runs(part[0], least):
            start, end = part.start() + start, part.start() + end
            while safe and safe[0][1] <= start:
                safe.popleft()
            if safe and safe[0][0] < end:
                continue
            while later and later[0][0] < end:
                out.append(later.popleft())
            inner = []
            while out and start < out[-1][1]:
                inner.append(out.pop())
            inner.reverse()
            if inner:
                start, end = joined(string, start, end, inner)
            if (start, end) in [x[:2] for x in inner] or not has_both(string[start:end]):
                out += inner
            else:
                out.append((start, end, f"entropy_{name}"))
    return [*out, *later]


def random_strings(text: str) -> list[tuple[int, int, str]]:
    """Spans of high entropy within candidate strings, by character class.

    The narrowest class that holds all of a span names it: a run of hexadecimal
    digits is not reported again as letters and digits. A wider class's span
    that reaches beyond narrower ones replaces them, so that a key with slashes
    is one span. A span needs letters and digits together.
    """
    found = []
    for m in re.finditer(CANDIDATE, text):
        string = m[0]
        if not re.search(r"[0-9]", string) or any(re.fullmatch(a, string) for a in ALLOWED):
            continue
        string, harmless = without_placeholders(string)
        spans: list[tuple[int, int, str]] = []
        for name in CLASSES:
            spans = widened(string, spans, harmless, name)
        found += [(m.start() + start, m.start() + end, kind) for start, end, kind in spans]
    return found


def scan(text: str) -> list[dict]:
    """All spans, sorted by start, then formats before entropy classes.

    The two searches are independent: a random value in a known format is in
    both.
    """
    ranks = {k: i for i, k in enumerate([*FORMATS, *(f"entropy_{c}" for c in CLASSES)])}
    return [{"kind": k, "start": s, "end": e} for s, e, k in sorted(known_formats(text) + random_strings(text), key=lambda x: (x[0], ranks[x[2]], x[1]))]


SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column: array of (kind, start, end); none in null or empty texts."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array((scan(t) if t else [] for t in texts.to_pylist()), SPANS)

    return scanned(text)


def without(text: str | None, spans: list[dict] | None, mark: str) -> str | None:
    """The text with ``mark`` in place of the spans, which are sorted by start."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], mark]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping spans get one mark."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((without(t, s, mark) for t, s in zip(texts.to_pylist(), found.to_pylist())), pa.string())

    return redacted(text, spans)


def mask_secrets(text: Column, mark: str = "[SECRET]") -> Column:
    """Finds and replaces a text's secrets in one pass; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array((without(t, scan(t), mark) if t else t for t in texts.to_pylist()), pa.string())

    return masked(text)


ship_by_value(__name__)
