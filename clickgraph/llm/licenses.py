"""Find license notices in documents by how well known notices help to compress them.

Some words of each known notice identify the license and its version.  Where a document has
them, in whatever lines, the words around are a block.  It is compressed alone and with the
notice as a dictionary; of several notices for the same words, the one that saves most bytes
is reported.  Its other words may differ: those that are missing, and words in between that
it doesn't have, are listed.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.units import slices

MIT_GRANT = "[Permission is hereby granted, free of charge, to any person obtaining a copy] of this software"
BSD_GRANT = "[Redistribution and use in source and binary forms, with or without modification, are permitted]"
BSD_CONDITIONS = (
    BSD_GRANT + " provided that the following conditions are met: 1. Redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
    "and/or other materials provided with the distribution. "
)
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, "
    "including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or "
    "services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, "
    "whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use "
    "of this software, even if advised of the possibility of such damage."
)
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it [under] the terms of the [GNU{} General Public "
    "License] as published by the Free Software Foundation, either [version {}] of the License, or (at your option) any later version."
)


def gnu_notices(kind: str, short: str, version: str) -> tuple[str, ...]:
    return (
        f"This work is licensed [under] the [GNU{kind} General Public License, version {version}]",
        f"Licensed [under] the [GNU{kind} General Public License v{version}]",
        f"Licensed [under] the [GNU{kind} General Public License v{version}.0]",
        f"Licensed [under] the [{short}v{version}]",
        f"Licensed [under] the [{short} v{version}]",
        f"Licensed [under] the [{short} version {version}]",
        *(f"[SPDX-License-Identifier: {short}-{version}.0{end}]" for end in ("", "-only", "-or-later")),
        GNU_HEADER.format(kind, version),
    )


def creative_commons(short: str, long: str) -> tuple[str, ...]:
    return (
        f"Licensed [under] [CC {short} 4.0]",
        f"Licensed [under] [CC-{short}-4.0]",
        f"This work is licensed [under] a [Creative Commons {long} 4.0] International License",
    )


#: Notices as the licenses' publishers and common practice word them.  The words in brackets
#: identify the license and version, or tell a notice from a mention; a text must have them all.
NOTICES = {
    "Apache-2.0": (
        "Licensed [under] the [Apache License, Version 2.0]",
        "Licensed [under] the [Apache License 2.0]",
        "Licensed [under] the [Apache 2.0 License]",
        "[SPDX-License-Identifier: Apache-2.0]",
        "Licensed [under] the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_DISCLAIMER, "Licensed [under] the [BSD 2-Clause] License", "[SPDX-License-Identifier: BSD-2-Clause]"),
    "BSD-3-Clause": (
        BSD_GRANT,
        BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[endorse or promote products] derived from this software without specific prior written permission. " + BSD_DISCLAIMER,
        "Licensed [under] the [BSD 3-Clause] License",
        "[SPDX-License-Identifier: BSD-3-Clause]",
    ),
    "CC-BY-4.0": creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-SA-4.0": creative_commons("BY-SA", "Attribution-ShareAlike"),
    "AGPL-3.0": gnu_notices(" Affero", "AGPL", "3"),
    "GPL-2.0": gnu_notices("", "GPL", "2"),
    "GPL-3.0": gnu_notices("", "GPL", "3"),
    "LGPL-3.0": gnu_notices(" Lesser", "LGPL", "3"),
    "MIT": ("Released [under] the [MIT License]", "Licensed [under] the [MIT License]", "Licensed [under MIT]", "[SPDX-License-Identifier: MIT]"),
    "MIT-text": (
        MIT_GRANT,
        MIT_GRANT + " and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The "
        "above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
        "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
        "Licensed [under] the [Mozilla Public License, Version 2.0]",
        "Licensed [under] the [Mozilla Public License 2.0]",
        "[SPDX-License-Identifier: MPL-2.0]",
    ),
}
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Comment marks that are words; all others part words as blanks do.
MARK = re.compile(r"^[ \t]*(?:dnl|rem)\b", re.IGNORECASE | re.MULTILINE)
#: Words like "under" may stand so many words before those of the license, with other licenses between.
LEAD_IN = 16
#: A block has one more word for so many of the notice, and two, on either side.
WORDS_PER_ADDED = 8


class Notice(NamedTuple):
    line: int
    word: int
    license: str
    saved_bytes: int
    missing: list[str]
    added: list[str]


class Wording:
    """One wording of a license's notice."""

    def __init__(self, license: str, text: str) -> None:
        self.license, self.words = license, normal(text).split()
        marked = [normal(part) for part in re.findall(r"\[(.*?)\]", text)] or [normal(text)]
        self.name = max(marked, key=len)
        at = marked.index(self.name)
        self.before, self.behind = marked[:at], marked[at + 1:]
        self.lead = normal(text).count(" ", 0, normal(text).index(self.name))
        data = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.pack = zstandard.ZstdCompressor(level=3, dict_data=data).compress


def normal(text: str) -> str:
    """The lower-case words of a text with one blank before, between and behind them."""
    return f" {' '.join(WORD.findall(text))} ".lower()


class LicenseScanner:
    """Compares documents with known notices."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]]) -> None:
        self.wordings = [Wording(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.alone = zstandard.ZstdCompressor(level=3).compress

    def scan(self, text: str) -> list[Notice]:
        """The notices in a text, in order: of those that share identifying words, the best."""
        text = MARK.sub(lambda m: " " * len(m[0]), text)
        joined = normal(text)
        hits = [(at, wording) for wording in self.wordings for at in occurrences(joined, wording.name)]
        if not hits:
            return []
        words, found = joined.split(" ")[1:-1], []
        for at, wording in hits:
            more = len(wording.words) // WORDS_PER_ADDED + 2
            start = max(at - wording.lead - more, 0)
            block = words[start:at - wording.lead + len(wording.words) + more]
            data = f" {' '.join(block)} "
            before, behind = (f" {' '.join(part)} " for part in (words[max(at - LEAD_IN, 0):at], words[at:start + len(block)]))
            if not all(part in before for part in wording.before) or not all(part in behind for part in wording.behind):
                continue
            saved = len(self.alone(data.encode())) - len(wording.pack(data.encode()))
            if saved > 0:
                word, missing, added = differences(wording.words, block)
                found.append((len(missing) + len(added) - saved, at, at + len(wording.name.split()), start + word, wording.license, saved, missing, added))
        taken, kept = set(), []
        # Listing a difference costs about a byte, so it counts against those saved.
        for _, at, end, *notice in sorted(found):
            if taken.isdisjoint(range(at, end)):
                taken.update(range(at, end))
                kept.append(notice)
        starts, result, line, last, first = [m.start() for m in WORD.finditer(text)], [], 0, 0, 0
        for word, *notice in sorted(kept):
            ends = [i for i in range(last, word) if "\n" in text[starts[i]:starts[i + 1]]]
            line += text.count("\n", starts[last] if last else 0, starts[word])
            first = ends[-1] + 1 if ends else first
            last = word
            result.append(Notice(line, word - first, *notice))
        return result


def occurrences(joined: str, phrase: str) -> Iterator[int]:
    """The words in front of each place where ``joined`` has the phrase."""
    at, last, words = joined.find(phrase), 0, 0
    while at >= 0:
        words += joined.count(" ", last, at)
        yield words
        last, at = at, joined.find(phrase, at + 1)


def differences(notice: list[str], words: list[str]) -> tuple[int, list[str], list[str]]:
    """Where the text has the notice's first common word, words of the notice that it lacks,
    and words that it has among them."""
    blocks = [b for b in difflib.SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return 0, notice, []
    missing, added, at, end = [], [], 0, blocks[0].b
    for block in blocks:
        missing += notice[at:block.a]
        added += words[end:block.b]
        at, end = block.a + block.size, block.b + block.size
    return blocks[0].b, missing + notice[at:], added


def find_licenses(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each license notice: document id, ``line`` and its ``word`` (from 0) where it starts, ``license``,
    ``saved_bytes``, and the ``missing`` and ``added`` words against the known wording.

    ``notices`` has one or more wordings for each license; without words in brackets, all identify it.
    Null and empty texts have none.  Repeated rows are reported as often as they occur.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    needed = {max(wording.name.split(), key=len) for wording in LicenseScanner(notices).wordings}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices)
        for part in (part for batch in batches for part in slices(batch, "text")):
            rows = [(i, notice) for i, text in enumerate(part.column("text").to_pylist()) for notice in scanner.scan(text)]
            at = pa.array([i for i, _ in rows], pa.int64())
            columns = [pa.array([n[k] for _, n in rows], t) for k, t in enumerate(
                (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())))]
            yield pa.record_batch([part.column("id").take(at), *columns],
                                  ["id", "line", "word", "license", "saved_bytes", "missing", "added"])

    # Every notice has one of these words.
    candidates = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        F.col("text").rlike("(?iu)" + "|".join(map(re.escape, sorted(needed)))))
    found = candidates.mapInArrow(
        scan, f"id {id_type}, line int, word long, license string, saved_bytes long, missing array<string>, added array<string>")
    return found.withColumnRenamed("id", id_col)
