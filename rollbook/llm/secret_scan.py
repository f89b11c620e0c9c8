"""Secret scans: known kinds of credentials, and strings too random to be words.

Patterns find assignments to names such as `password`, access key ids and long
hexadecimal strings. Besides, every candidate string of one character class is
read through a sliding window, whose Shannon entropy is kept up to date by
counts as characters enter and leave; windows above the class's limit make a
span. A name before the string, as in `name=string` or `name_string`, doesn't
change its class. An allow-list keeps identifiers that only look random out of
these spans.

Positions are code points of the text, the end exclusive. Null and empty texts
have no spans. Repeated rows are scanned alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

ASSIGNMENT = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")

#: The lookbehind makes each match a whole run of such characters.
HEXADECIMAL = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

WINDOW = 20

#: Character classes of candidates; the first that fits counts, with the entropy in bits from which a window is random.
#: Smaller alphabets repeat characters sooner. Of random strings of one window, 97 to 99% reach the limits, as do some
#: long names with digits in them.
CLASSES = {
    "hexadecimal": (re.compile(r"[0-9A-Fa-f]+"), 2.9),
    "base32": (re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 3.35),
    "single case": (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.4),
    "base64": (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.65),
}

#: An equals sign ends a candidate: it pads one, or stands between a name and its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}=*")

#: Long parts of a candidate between marks that join names to values.
PART = re.compile(r"[A-Za-z0-9]{20,}")

#: Strings that aren't secrets: words and names without digits, UUIDs, dates and times, paths of plain words.
ALLOWED = [
    re.compile(r"[A-Z]?[a-z][A-Za-z_/+=-]*|[A-Z_/+=-]+"),
    re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"[0-9TZ_/+=-]+"),
    re.compile(r"(?:[a-z]+|[0-9]{1,4})(?:[/_=-]+(?:[a-z]+|[0-9]{1,4}))*"),
]


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the credentials of known kinds."""
    spans = [(*match.span(), "assign") for match in ASSIGNMENT.finditer(text) if len(match[1]) >= 6]
    if "AKIA" in text:
        spans += [(*match.span(), "access") for match in ACCESS_KEY.finditer(text) if len(match[0]) >= 20]
    return spans + [(*match.span(), "hex") for match in HEXADECIMAL.finditer(text)]


def random_span(candidate: str, limit: float, window: int = WINDOW) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches the limit.

    With counts c of the characters in a window of n, the entropy is
    log2(n) - sum(c * log2(c)) / n, so a step changes two terms of the sum.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts, total, first, last = Counter(), 0.0, None, 0
    for end, entering in enumerate(candidate, 1):
        if end > window:
            leaving = candidate[end - window - 1]
            total += terms[counts[leaving] - 1] - terms[counts[leaving]]
            counts[leaving] -= 1
        total += terms[counts[entering] + 1] - terms[counts[entering]]
        counts[entering] += 1
        if end >= window and math.log2(window) - total / window >= limit:
            first, last = end - window if first is None else first, end
    return None if first is None else (first, last)


def entropy_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the random parts of candidate strings that aren't allowed."""
    spans = []
    for match in CANDIDATE.finditer(text):
        found = judged_span(match[0])
        pieces = [(match.start(), found)] if found else [
            (match.start() + part.start(), judged_span(part[0])) for part in PART.finditer(match[0]) if part[0] != match[0]]
        spans += [(start + span[0], start + span[1], "entropy") for start, span in pieces if span]
    return spans


def judged_span(candidate: str) -> tuple[int, int] | None:
    """The random part of a string by the limit of its character class; none if the string is allowed."""
    if any(pattern.fullmatch(candidate) for pattern in ALLOWED):
        return None
    return random_span(candidate, next(limit for pattern, limit in CLASSES.values() if pattern.fullmatch(candidate)))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All spans by start, then kind as listed in KINDS."""
    return sorted(base_spans(text) + entropy_spans(text), key=lambda span: (span[0], KINDS.index(span[2])))


def secret_spans():
    """A column function: the secrets in a text as an array of (kind, start, stop)."""

    @F.arrow_udf("array<struct<kind: string, start: long, stop: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": kind, "start": start, "stop": stop} for start, stop, kind in find_secrets(text.as_py() or "")]
                 for text in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))

    return scan
