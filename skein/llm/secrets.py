"""Search for credentials in texts.

Known shapes are found by pattern.  Other keys show by their randomness: over
each candidate string a short window slides, whose character counts change by
one step at a time, and the window's Shannon entropy is compared with what its
class of characters allows.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from skein.session import read_table

# Kinds of finding in their order of precedence at one start.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]{32,}")

# A candidate string, its window, and the bits per character from which a
# window counts as random, for windows of hexadecimal and of mixed characters,
# and for runs of digits alone.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
HEX_BITS = 3.0
MIXED_BITS = 3.7
DIGIT_BITS = 2.5

# Letters that often follow each letter in words of European languages.  Runs of
# letters alone are random if many pairs in a window are none of these, as long
# words have as many different letters as a key.
FOLLOWERS = {
    "a": "bcdfgiklmnprstuvwy", "b": "aeilorsu", "c": "aehikloqrstu", "d": "adeiorsu", "e": "abcdefgilmnprstuvwxy",
    "f": "aefilortu", "g": "aeghilnorsu", "h": "aeilmnortuw", "i": "abcdefgklmnoprstvz", "j": "aeou",
    "k": "aeilnorstu", "l": "adefiklmostuy", "m": "abeimopsu", "n": "acdefgiknostuvz", "o": "bcdfgiklmnoprstuvwy",
    "p": "aehiloprstu", "q": "u", "r": "abcdefgiklmnorstuvyz", "s": "acehiklmnopqstuw", "t": "aehilorstuwyz",
    "u": "abcdefgilmnprst", "v": "aeior", "w": "aehinors", "x": "aceipt", "y": "aeilmnopst", "z": "aeioutwz",
}
ODD_PAIRS = 7

# Strings that look random but are public: identifiers with a fixed layout,
# times, placeholders, parts of the sample key in Amazon's manuals, and names made
# of words.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(19|20)\d\d(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])([01]\d|2[0-3])([0-5]\d){2}\d*",
    r".*(?i:example|placeholder|changeme|your[-_]).*",
    r"wJalrXUtnFEMI|K7MDENG",
    r"(([A-Z]?[a-z]+|[A-Z]+)[_-])+([A-Z]?[a-z]+|[A-Z]+)?",
)

# Places where random characters are public: embedded data, checksums of loaded
# files, and addresses of pictures, pages and scripts.
PUBLIC = (
    r"data:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+",
    r"sha(256|384|512)-[A-Za-z0-9+/=]+",
    r"https?://[^\s\"'<>?#]+\.(png|jpe?g|gif|svg|webp|ico|css|m?js|woff2?|pdf|html?|mp4)\b",
)

SPANS = StructField("secrets", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])))

_HEX_RUN = re.compile("[0-9a-fA-F]{%d,}" % WINDOW)
_RUN = re.compile("[A-Za-z0-9]{%d,}" % WINDOW)
_STEP = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def _entropies(word: str) -> Iterator[tuple[int, float]]:
    """Start and bits per character of each window of ``word``.

    The entropy of a window follows from the sum of ``n log n`` over its
    character counts, which a step changes in two terms.
    """
    counts: Counter = Counter()
    total = 0.0
    for i, char in enumerate(word):
        if i >= WINDOW:
            old = word[i - WINDOW]
            total += _STEP[counts[old] - 1] - _STEP[counts[old]]
            counts[old] -= 1
        total += _STEP[counts[char] + 1] - _STEP[counts[char]]
        counts[char] += 1
        if i >= WINDOW - 1:
            yield i - WINDOW + 1, math.log2(WINDOW) - total / WINDOW


def random_windows(word: str) -> list[int]:
    """Starts of the windows of ``word`` whose characters look random.

    Each window is judged by its own class of characters, so that a label or a
    path before a key doesn't change what the key has to reach.
    """
    found = set()
    if re.search("[0-9]", word) and re.search("[A-Za-z]", word):
        hexadecimal = {i for m in _HEX_RUN.finditer(word) for i in range(m.start(), m.end() - WINDOW + 1)}
        found.update(i for i, bits in _entropies(word) if bits >= (HEX_BITS if i in hexadecimal else MIXED_BITS))
    for run in _RUN.finditer(word):
        if run[0].isdigit():
            found.update(run.start() + i for i, bits in _entropies(run[0]) if bits >= DIGIT_BITS)
        elif run[0].isalpha():
            low = run[0].lower()
            odd = [0, *accumulate(b not in FOLLOWERS[a] for a, b in zip(low, low[1:]))]
            found.update(run.start() + i for i, bits in _entropies(low)
                         if bits >= HEX_BITS and odd[i + WINDOW - 1] - odd[i] >= ODD_PAIRS)
    return sorted(found)


def random_span(word: str) -> tuple[int, int] | None:
    """From the first to the last window of ``word`` whose characters look random."""
    starts = random_windows(word)
    return (starts[0], starts[-1] + WINDOW) if starts else None


def random_runs(word: str, allowed: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of ``word`` that hold random windows, widened to whole runs of letters and digits.

    The parts between ``=`` and ``/`` that ``allowed`` matches are left out, and
    what lies between them needs half a random window at least.
    """
    starts = random_windows(word)
    if not starts:
        return
    public = [m.span() for m in re.finditer("[^=/]+", word) if allowed.fullmatch(m[0])]
    for low, high in zip([0, *(end for _, end in public)], [*(start for start, _ in public), len(word)]):
        hits = starts[bisect_left(starts, low - WINDOW // 2):bisect_right(starts, high - WINDOW // 2)]
        if high - low < WINDOW // 2 or not hits:
            continue
        start, end = max(low, hits[0]), min(high, hits[-1] + WINDOW)
        while start > low and word[start - 1] not in "=/_-":
            start -= 1
        while end < high and word[end] not in "=/_-":
            end += 1
        while start < end and word[start] in "=/":
            start += 1
        while start < end and word[end - 1] == "/":
            end -= 1
        yield start, end


def find_secrets(text: str, allowed: re.Pattern, public: re.Pattern = re.compile("(?!)")) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each finding in code points, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX_KEY.finditer(text)]
    runs = [(m.start() + start, m.start() + end) for m in CANDIDATE.finditer(text) for start, end in random_runs(m[0], allowed)]
    if runs:
        places = [m.span() for m in public.finditer(text)]
        starts = [start for start, _ in places]
        for start, end in runs:
            before = bisect_right(starts, start) - 1
            if before < 0 or places[before][1] < end:
                found.append(("entropy", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(documents: DataFrame, allowed: Iterable[str] = ALLOWED, text: str = "text",
                 redact: str | None = None, public: Iterable[str] = PUBLIC) -> DataFrame:
    """Add ``secrets``, the ``(kind, start, end)`` spans of credentials in ``text``.

    Null and empty texts have none.  ``allowed`` lists patterns of strings that
    randomness alone must not report, as they stand between ``=`` and ``/``, and
    ``public`` whole places where it may not; findings by shape always stay.  With
    ``redact``, that string replaces each run of overlapping findings in the
    text.  All other columns and repeated rows are kept as they are; a column
    that is called ``secrets`` is replaced.
    """
    patterns = ["|".join(f"(?:{one})" for one in many) or "(?!)" for many in (allowed, public)]
    rows = documents.drop("secrets")
    place = rows.columns.index(text)
    return rows.mapInArrow(_scanner(place, patterns, redact), StructType([*rows.schema.fields, SPANS]))


def _redacted(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _scanner(place: int, patterns: list[str], redact: str | None) -> Callable:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed, public = map(re.compile, patterns)
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                texts = batch.column(place).to_pylist()
                spans = [find_secrets(text or "", allowed, public) for text in texts]
                columns = list(batch.columns)
                if redact is not None:
                    columns[place] = pa.array([_redacted(t, s, redact) if s else t for t, s in zip(texts, spans)],
                                              columns[place].type)
                found = [[{"kind": k, "start": a, "end": b} for k, a, b in one] for one in spans]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])
    return run


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))
