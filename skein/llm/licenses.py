"""License notices in texts, found by conditional compression.

Pairs of words that a notice is known by show where one may stand.  The block
around them is compressed with every template that has these words as a raw
zstandard dictionary.  Templates are ranked by how much smaller that makes the
block, and the first whose wording agrees is the finding: wording may vary,
names and versions may not.  Letter case, line breaks and comment signs don't
count.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.license_texts import OTHER_NOTICES, TAGGED, TEXTS, TITLES
from skein.session import read_table

# Short notices by SPDX license identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}

# Words that a notice may add, lack or exchange without naming another license.
WORDING = frozenset("a an and are by code dedicated file in is it licence licensed license of or program "
                    "project released software terms text the this to under version work".split())

# Words that make a notice of what would otherwise only mention a license.
GRANTING = frozenset("dedicated licensed released under".split())

# Words that tell long license texts apart; there, others may differ up to a share.
NAMES = frozenset("affero apache endorse general gnu later lesser library mozilla subject".split())
MOST_CHANGED = 0.2

# Saved share of the compressed size from which words count as the notice.
LEAST_SAVING = 0.2

_WORD = re.compile(r"\w+(?:\.\d+)*")


class Template(NamedTuple):
    """A notice in lower-case words, with the words that have to be the same."""

    license: str
    words: list[str]
    fixed: frozenset[str]
    long: bool
    title: bool = False


def _lower(text: str) -> str:
    """Lower case with every character in its place; only U+0130 would become two."""
    return text.replace("\u0130", "i").lower()


def _words(text: str) -> list[str]:
    return _WORD.findall(_lower(text))


def _template(name: str, text: str, long: bool) -> Template:
    words = _words(text)
    numbers = {b for a, b in zip(words, words[1:]) if a in ("version", "v") and b[0].isdigit()}
    fixed = (NAMES & set(words)) | numbers if long else set(words) - WORDING
    return Template(name, words, frozenset(fixed), long)


def _compared(words: list[str], wanted: list[str]) -> tuple[int, int, list[str]] | None:
    """First and last common word, and all words that differ between or are missing."""
    steps = difflib.SequenceMatcher(None, words, wanted, autojunk=False).get_opcodes()
    same = [i for i, step in enumerate(steps) if step[0] == "equal"]
    if not same:
        return None
    changed = []
    for i, (kind, a, b, c, d) in enumerate(steps):
        if kind != "equal":
            changed += wanted[c:d] + (words[a:b] if same[0] < i < same[-1] else [])
    return steps[same[0]][1], steps[same[-1]][2], changed


def wording_differences(block: str, notice: str) -> list[str] | None:
    """Words by which the notice in ``block`` departs from ``notice``.

    Text before and after the notice doesn't count.  None if a license's name
    or version differs, so that the block states something else.
    """
    found = _compared(_words(block), _words(notice))
    return found[2] if found and WORDING.issuperset(found[2]) else None


def _hints(templates: list[Template]) -> dict[tuple[str, str], list[tuple[int, int]]]:
    """Templates, and places in them, by pairs of words that hold a name or another telling word."""
    hints = defaultdict(list)
    for number, one in enumerate(templates):
        for place, pair in enumerate(zip(one.words, one.words[1:])):
            if any(word.isalpha() and word not in WORDING and (len(word) > 8 or not one.long) for word in pair):
                for known in {pair, tuple("licence" if word == "license" else word for word in pair)}:
                    hints[known].append((number, place))
    return dict(hints)


def _matched(words: list[str], start: int, one: Template) -> tuple[int, int, list[str]] | None:
    """Where ``one`` stands in ``words`` near ``start``, and how it differs."""
    size = len(one.words)
    for slack in (3 + size // 4, 1, 0):
        low = max(0, start - slack)
        window = words[low:max(0, start + size + slack)]
        if not one.fixed.issubset(window):
            continue
        found = _compared(window, one.words)
        if found is None:
            continue
        first, last, changed = found
        if one.long:
            numbers = {b for a, b in zip(window[first:last], window[first + 1:last]) if a in ("version", "v") and b[0].isdigit()}
            good = len(changed) <= MOST_CHANGED * size and not NAMES.intersection(changed) and numbers <= one.fixed
        else:
            grants = GRANTING.intersection(one.words)
            good = WORDING.issuperset(changed) and (not grants or not grants.isdisjoint(window[first:last]))
        if good:
            return low + first, low + last, changed
    return None


def scan_licenses(documents: DataFrame, notices: Mapping[str, str] = NOTICES, key: str = "doc_id",
                  text: str = "text", texts: Iterable[tuple[str, str]] = TEXTS,
                  others: Iterable[tuple[str, str]] = OTHER_NOTICES, tagged: Iterable[str] = TAGGED,
                  titles: Iterable[tuple[str, str]] = TITLES) -> DataFrame:
    """License notices of each document: ``key, license, start, end, saving, differences``.

    ``notices`` and ``others`` are short statements, ``texts`` file headers and
    license texts, ``tagged`` the identifiers that SPDX tags may name, and
    ``titles`` count on a line of their own.  Mentions that grant nothing, as in
    "the MIT License is short", are no findings.  Places are code points.  ``saving`` is the share of its compressed
    size that a notice loses when its template is known, and ``differences`` the
    words in which it departs from it.  Of findings that overlap, the one
    that saves most bytes stays.  Null and empty texts have none, and repeated rows give repeated
    findings.  Other columns are ignored.
    """
    docs = documents.select(F.col(key).alias("doc"), F.col(text).alias("body")).where("body != ''")
    schema = (f"doc {docs.schema['doc'].dataType.simpleString()}, license string, `start` int, `end` int, "
              "saving double, differences array<string>")
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in tagged]
    templates = [_template(*one, False) for one in [*notices.items(), *others, *tags]]
    templates += [_template(*one, True) for one in texts]
    templates += [_template(*one, False)._replace(title=True) for one in titles]
    return docs.mapInPandas(_scanner(templates), schema).withColumnRenamed("doc", key)


class Compression:
    """Sizes of words that are compressed alone or by someone who knows a template."""

    def __init__(self, templates: list[Template]):
        options = {"level": 9, "write_content_size": False}
        self.alone = zstandard.ZstdCompressor(**options)
        self.knowing = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(
            " ".join(one.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options) for one in templates]

    def ranked(self, block: list[str], numbers: Iterable[int]) -> list[int]:
        """The templates ``numbers``, those that make ``block`` smallest first."""
        data = " ".join(block).encode()
        return sorted(numbers, key=lambda number: (len(self.knowing[number].compress(data)), number))

    def saved(self, words: list[str], number: int) -> tuple[int, float]:
        """Bytes that knowing a template saves, and their share of the compressed size."""
        data = " ".join(words).encode()
        before = len(self.alone.compress(data))
        saved = before - len(self.knowing[number].compress(data))
        return saved, saved / before


def _own_line(body: str, start: int, end: int) -> bool:
    """Whether only signs stand beside ``body[start:end]`` on its lines."""
    before, after = body[:start].rpartition("\n")[2], body[end:].partition("\n")[0]
    return not _WORD.search(before) and not _WORD.search(after)


def _scanner(templates: list[Template]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hints, compression = _hints(templates), Compression(templates)

        def notices(body: str) -> list[tuple]:
            words = _words(body)
            spans: list[tuple[int, int]] = []
            found, tried = [], set()
            for at, pair in enumerate(zip(words, words[1:])):
                starts = defaultdict(list)
                for number, place in hints.get(pair, ()):
                    if (number, at - place) not in tried:
                        tried.add((number, at - place))
                        starts[number].append(at - place)
                if not starts:
                    continue
                low = max(0, min(min(one) for one in starts.values()))
                high = max(max(one) + len(templates[number].words) for number, one in starts.items())
                for number in compression.ranked(words[low:high], starts):
                    matches = [match for start in starts[number] if (match := _matched(words, start, templates[number]))]
                    if templates[number].title and matches:
                        spans = spans or [m.span() for m in _WORD.finditer(_lower(body))]
                        matches = [one for one in matches if not one[2] and _own_line(body, spans[one[0]][0], spans[one[1] - 1][1])]
                    if matches:
                        first, last, changed = min(matches, key=lambda one: (len(one[2]), one[0]))
                        saved, share = compression.saved(words[first:last], number)
                        if share >= LEAST_SAVING:
                            found.append((first, last, number, saved, share, changed))
                            break
            kept: list[tuple] = []
            for one in sorted(found, key=lambda x: (-x[3], len(x[5]), x[2], x[0])):
                place = bisect_left(kept, one[0], key=lambda x: x[0])
                if (place == 0 or kept[place - 1][1] <= one[0]) and (place == len(kept) or one[1] <= kept[place][0]):
                    kept.insert(place, one)
            spans = spans or ([m.span() for m in _WORD.finditer(_lower(body))] if kept else [])
            return [(templates[number].license, spans[first][0], spans[last - 1][1], share, changed)
                    for first, last, number, _, share, changed in kept]

        for batch in batches:
            rows = [(doc, name, start, end + (body[end:end + 1] in (".", "!", "?")), share, changed)
                    for doc, body in zip(batch["doc"], batch["body"]) for name, start, end, share, changed in notices(body)]
            yield pd.DataFrame(rows, columns=["doc", "license", "start", "end", "saving", "differences"])
    return run


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All license notices in the documents, to sort out what may be used."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
