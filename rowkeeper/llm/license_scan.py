"""Which licence each file of a source tree stands under.

Whole files, notices of one or more paragraphs and single lines are compared with the full
texts of licences, their standard notices and short statements, by the cosine of their
TF-IDF vectors. A file that matches none inherits the licence of the licence file in its
nearest parent directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import stored

#: Common statements of each licence, by its SPDX identifier.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]
#: The GNU licences and their versions share their wording.
GNU = [
    ("AGPL", "Affero General", "3"),
    ("GPL", "General", "1"),
    ("GPL", "General", "2"),
    ("GPL", "General", "3"),
    ("LGPL", "Library General", "2"),
    ("LGPL", "Lesser General", "2.1"),
    ("LGPL", "Lesser General", "3"),
]
GNU_STATEMENTS = [
    "This work is licensed under the GNU {} Public License, version {}.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
    "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "version {} as published by the Free Software Foundation.",
]
STATEMENTS += [(f"{short}-{v if '.' in v else v + '.0'}", text.format(name, v)) for short, name, v in GNU for text in GNU_STATEMENTS]
#: Full texts, in files named by identifier.
STATEMENTS += [(file.stem, file.read_text()) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
#: The least cosine of a match.
LEAST_COSINE = 0.75
TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: Words of which every notice has one, and lines that name a holder and differ in every file.
SPEAKS = re.compile("licen|redistribut|permission|subject to the terms")
HOLDER = re.compile(r"^\W*(?:copyright\b|\(c\)|©).*\b\d{4}\b")
#: A mark of a comment at a line's start.
MARK = re.compile(r"\s*(?:[#;%*]|//|/\*|--)")
#: Notices have fewer terms than this; longer texts are compared as whole files.
NOTICE = 500
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"


class Templates:
    """TF-IDF vectors of known statements, each of length 1."""

    def __init__(self, statements: list[tuple[str, str]]) -> None:
        counts = [Counter(TERM.findall(text.lower())) for _, text in statements]
        spread = Counter(term for count in counts for term in count)
        self.names = [name for name, _ in statements]
        self.other = math.log(1 + len(counts))
        self.idf = {term: math.log((1 + len(counts)) / n) for term, n in spread.items()}
        self.row = {term: i for i, term in enumerate(spread)}
        self.weights = np.zeros((len(spread), len(counts)))
        for i, count in enumerate(counts):
            for term, n in count.items():
                self.weights[self.row[term], i] = n * self.idf[term]
        self.weights /= np.sqrt((self.weights**2).sum(axis=0))

    def products(self, count: Counter) -> np.ndarray:
        """The product of the terms' vector with each template."""
        known = [t for t in count if t in self.row]
        return np.array([count[t] * self.idf[t] for t in known]) @ self.weights[[self.row[t] for t in known]] if known else np.zeros(len(self.names))

    def squared(self, term: str, n: int) -> float:
        return (n * self.idf.get(term, self.other)) ** 2

    def best(self, products: np.ndarray, square: float) -> tuple[float, str]:
        """(minus the best cosine, its licence); of equals the first name."""
        scores = np.round(products / math.sqrt(square or 1.0), 6)
        top = scores.max()
        return -float(top), min(self.names[i] for i in np.flatnonzero(scores == top))

    def match(self, text: str) -> tuple[float, str] | None:
        """The best match of the whole text, of its notices and of its lines; None if it speaks of no licence."""
        text = text.lower()
        if not SPEAKS.search(text):
            return None
        parts: list[list[str]] = [[]]  # paragraphs; comment marks alone are no text
        marked = False
        for line in text.split("\n"):
            if not TERM.search(line) or HOLDER.search(line):
                parts.append([])
                continue
            if bool(MARK.match(line)) != marked:
                marked = not marked
                parts.append([])
            parts[-1].append(line)
        parts = [p for p in parts if p]
        counts = [Counter(TERM.findall("\n".join(p))) for p in parts]
        products = [self.products(c) for c in counts]
        whole = sum(counts, Counter()) if len(counts) < 2 else Counter(TERM.findall("\n".join("\n".join(p) for p in parts)))
        found = [self.best(sum(products, np.zeros(len(self.names))), sum(self.squared(t, n) for t, n in whole.items()))]
        for line in {line for p in parts for line in p if "licen" in line}:
            count = Counter(TERM.findall(line))
            found.append(self.best(self.products(count), sum(self.squared(t, n) for t, n in count.items())))
        for first, part in enumerate(parts):
            if not SPEAKS.search(" ".join(part)):
                continue
            run, product, square, size = Counter(), np.zeros(len(self.names)), 0.0, 0
            for count, more in zip(counts[first:first + NOTICE], products[first:first + NOTICE], strict=True):
                size += count.total()
                if size > NOTICE:
                    break
                for term, n in count.items():
                    square += self.squared(term, run[term] + n) - self.squared(term, run[term])
                    run[term] += n
                product = product + more
                found.append(self.best(product, square))
        return min(found)


def stated_licenses(files: DataFrame, statements: list[tuple[str, str]] = STATEMENTS, least: float = LEAST_COSINE) -> DataFrame:
    """(path, license, score): the best match in each file that has one; of equals the first name."""
    templates = Templates(statements)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(path.as_py(), templates.match(text.as_py() or "")) for path, text in zip(*batch.columns, strict=True)]
            found = [(path, name, -score) for path, best in found if best for score, name in [best] if -score >= least]
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.float64()), strict=True)], ["path", "license", "score"])

    scored = files.select("path", "text").mapInArrow(scan, "path string, license string, score double")
    return scored.groupBy("path").agg(F.min(F.struct((-F.col("score")).alias("s"), "license")).alias("best")).select("path", "best.license", (-F.col("best.s")).alias("score"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """One row per row of files(path, text): path, license, score, declared_in.

    declared_in is the path of the file that states the licence: the file itself or the
    licence file of its nearest parent directory that has one with a known licence. All
    three are null if there is none, or the path is null. Rows that share a path count as
    one file; null and empty texts state nothing. Other columns of files aren't read.
    """
    own = stored(stated_licenses(files.filter("path is not null")), "stated-licenses")
    declared = own.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("folder")).agg(
        F.min(F.struct(F.col("path").alias("declared_in"), "license", "score")).alias("given")
    )
    paths = files.select("path")
    folders = paths.filter("path is not null").select(_folder(F.col("path")).alias("start")).distinct()
    parts = F.split("start", "/")
    above = folders.select("start", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("folder"))
    nearest = above.join(declared, "folder").groupBy("start").agg(F.max_by("given", F.length("folder")).alias("given"))
    stated = own.select(F.col("path").alias("_path"), F.struct(F.col("path").alias("declared_in"), "license", "score").alias("own"))
    return (
        paths.join(stated, F.col("path") == F.col("_path"), "left")
        .join(nearest, _folder(F.col("path")) == F.col("start"), "left")
        .select("path", F.coalesce("own", "given").alias("r"))
        .select("path", "r.license", "r.score", "r.declared_in")
    )
