"""Licences of files, from their own notices or from the directory they lie in.

Whole texts are compared with templates, which are full licence texts, standard file
headers and short notices, by the cosine of their TF-IDF vectors.  The terms are
phrases of three words of the templates, so line breaks, comment marks and
whatever else stands in a file don't matter.  An SPDX identifier counts as it
stands.  A file without a notice of its own takes the licence of the licence file in
the nearest directory above it.  Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesift.llm.texts import read_table
from pagesift.session import materialize

# Short notices by which projects name their licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
# Other wordings.
NOTICES = [
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 license"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("BSD-3-Clause", "under the 3-clause BSD license"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-2-Clause", "under the 2-clause BSD license"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
]
LEAST_COSINE = 0.8
LICENCE_FILES = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z0-9]+)?$"

_TEXTS = Path(__file__).parent / "licence_texts"
_GNU = {"GPL": ("General", ("1", "2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Every template has one of these.
_HINT = r"(?i)licen[cs]e|redistribut|permission|copyright|gpl|cc[ -]by"
_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9(][a-z0-9.+() -]*[a-z0-9.+)])"


def _gnu_notices() -> list[tuple[str, str]]:
    """Headers and short notices of the GNU licences, with and without later versions."""
    out = []
    for short, (kind, versions) in _GNU.items():
        name = f"GNU {kind} Public License"
        rest = (
            f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
            f"You should have received a copy of the {name} along with this program."
        )
        # A notice without a version leaves it open.
        out.append((short, f"under the {name}"))
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            start = f"This program is free software; you can redistribute it and/or modify it under the terms of the {name}"
            out += [
                (licence, f"{start} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version. {rest}"),
                (licence, f"{start} as published by the Free Software Foundation; version {version} of the License. {rest}"),
                (licence, f"{start} version {version} as published by the Free Software Foundation. {rest}"),
                *((licence, f"under the {by}") for by in (f"{name} version {version}", f"{name} v{version}", f"{short}v{version}", f"{short} v{version}", f"{short} version {version}")),
            ]
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    out = []
    for short, name in _CREATIVE_COMMONS.items():
        licence = f"CC-{short}-4.0"
        out += [
            (licence, f"Licensed under CC {short} 4.0"), (licence, f"under a Creative Commons {name} 4.0 International License"),
            (licence, f"creativecommons.org/licenses/{short}/4.0"),
            # The opening of the full text; what follows is much the same in all six.
            (licence, "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
                      f'Creative Commons {name} 4.0 International Public License ("Public License").'),
        ]
    return out


def templates() -> list[tuple[str, str]]:
    """(licence, text) of all templates."""
    full = [(p.name.removesuffix(".txt"), p.read_text(encoding="utf-8")) for p in sorted(_TEXTS.glob("*[0-9A-Za-z].txt")) if "passages" not in p.name]
    # The Affero licence is the GPL under another name, with passages of its own.
    affero = dict(full)["GPL-3.0"].replace("GNU General Public License", "GNU Affero General Public License")
    full.append(("AGPL-3.0", affero + (_TEXTS / "AGPL-3.0.passages.txt").read_text(encoding="utf-8")))
    apache = full[[licence for licence, _ in full].index("Apache-2.0")][1]
    header = apache[apache.rindex("Licensed under the Apache License"):]
    return [*TEMPLATES.items(), *NOTICES, *_gnu_notices(), *_creative_commons_notices(), ("Apache-2.0", header), *full]


def _phrases(text: Column) -> Column:
    """Every three consecutive words, in lower case; version numbers and hyphenated
    names are one word."""
    words = F.regexp_extract_all(F.regexp_replace(F.lower(text), "licence", "license"), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"))
    # Bound to a name, so that the words are searched once.
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, F.lit(3), F.size(w)), lambda last, i: F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), last)
    )))


def _template_phrases(spark: SparkSession) -> DataFrame:
    """(template, licence, phrase, idf, part): the phrases of all templates, their
    rarity and their part in the template's vector of unit length."""
    known = [(k, *t) for k, t in enumerate(dict.fromkeys(templates()))]
    each = spark.createDataFrame(known, "template int, licence string, text string").select("template", "licence", F.explode(_phrases(F.col("text"))).alias("phrase"))
    counts = each.groupBy("template", "licence", "phrase").agg((F.log(F.count("*")) + 1).alias("n"))
    rarity = counts.groupBy("phrase").agg((F.log(F.lit(1.0 + len(known)) / (1 + F.count("*"))) + 1).alias("idf"))
    weighted = counts.join(rarity, "phrase").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return materialize(weighted.join(lengths, "template").select("template", "licence", "phrase", "idf", (F.col("weight") / F.col("length")).alias("part")), "licence_phrases")


def own_licences(texts: DataFrame) -> DataFrame:
    """The licence (path, own: cosine, licence) that each text names itself.

    A template is found if the cosine over its own phrases is at least
    ``LEAST_COSINE``, whatever else the text holds.  Of several found, the one nearest
    to all licence phrases of the text counts, so a full text goes before the notices
    it quotes.
    """
    known = _template_phrases(texts.sparkSession)
    rarity = known.select("phrase", "idf").distinct()
    found = texts.select("path", F.explode(_phrases(F.col("text"))).alias("phrase")).join(F.broadcast(rarity), "phrase")
    found = materialize(found.groupBy("path", "phrase").agg(((F.log(F.count("*")) + 1) * F.first("idf")).alias("weight")), "found_phrases")
    sizes = found.groupBy("path").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    near = found.join(F.broadcast(known.drop("idf")), "phrase").groupBy("path", "template", "licence").agg(
        F.sum(F.col("weight") * F.col("part")).alias("dot"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("within")
    ).withColumn("cosine", F.round(F.col("dot") / F.col("within"), 9)).where(F.col("cosine") >= LEAST_COSINE)
    compared = near.join(sizes, "path").select("path", F.round(F.col("dot") / F.col("size"), 9).alias("nearness"), "cosine", "licence")
    # "Only" and "or later" are left out, as in the names of the templates.
    named = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?i)(-only|-or-later|\+)(?![a-z0-9-])|[ -]+$", "")
    spdx = texts.select("path", F.lit(2.0).alias("nearness"), F.lit(1.0).alias("cosine"), named.alias("licence")).where("licence != ''")
    return compared.union(spdx).groupBy("path").agg(F.max(F.struct("nearness", "cosine", "licence")).alias("own"))


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of each file of a tree.

    ``files`` has path (directories separated by "/") and text.  Returns (path,
    licence, cosine, origin, source), one row for each input row: origin is "own"
    for a notice in the file, "inherited" for the licence of the file ``source``, or
    null without any.  Null texts have no notice; a null path inherits nothing.
    """
    # Few files have notices; written once, so texts are searched once.
    own = materialize(own_licences(materialize(files.where(F.col("text").rlike(_HINT)).select("path", "text"), "notices")), "own_licences")

    directory = F.regexp_replace(F.concat(F.lit("/"), F.col("path")), r"/[^/]*$", "")
    givers = own.where(F.col("path").rlike(LICENCE_FILES)).groupBy(directory.alias("above")).agg(
        F.min(F.struct("path", "own")).alias("giver")
    )
    # Every directory once, with all directories above it and itself.
    parts = F.split("directory", "/")
    above = files.where("path is not null").select(directory.alias("directory")).distinct().select(
        "directory", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth")
    ).withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    nearest = above.join(givers, "above").groupBy("directory").agg(F.max_by("giver", "depth").alias("giver"))

    told = files.select("path", directory.alias("directory")).join(own, "path", "left").join(nearest, "directory", "left")
    by_itself = F.col("own").isNotNull()
    return told.select(
        "path", F.coalesce("own.licence", "giver.own.licence").alias("licence"), F.coalesce("own.cosine", "giver.own.cosine").alias("cosine"),
        F.when(by_itself, "own").when(F.col("giver").isNotNull(), "inherited").alias("origin"),
        F.when(~by_itself, F.col("giver.path")).alias("source"),
    )


def page_path(url: Column) -> Column:
    """Host and path of an address; a page that ends with a slash speaks for what lies
    below it, like a licence file."""
    path = F.regexp_replace(F.regexp_replace(url, r"[?#].*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    return F.when(path.endswith("/"), F.concat(path, F.lit("LICENSE"))).otherwise(path)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence of every document, from its own notice, and of every page, which
    without a notice takes that of the nearest directory page of its site.

    Returns (doc_id, page_id, licence, cosine, origin, source); one of the ids is null.
    Documents have no paths, so they inherit nothing.
    """
    none = F.lit(None).cast("long")
    docs = read_table(spark, tables, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), none.alias("page_id"), F.concat(F.lit("documents/"), "doc_id").alias("path"), "text"
    )
    pages = read_table(spark, tables, "pages").select(
        none.alias("doc_id"), F.col("page_id").cast("long").alias("page_id"), F.concat(F.lit("pages/"), page_path(F.col("url"))).alias("path"),
        F.regexp_replace("html", "<[^>]*>", " ").alias("text"),
    )
    files = docs.union(pages)
    found = file_licences(files.select("path", "text")).dropDuplicates(["path"])
    return files.select("doc_id", "page_id", "path").join(found, "path", "left").select(
        "doc_id", "page_id", "licence", "cosine", "origin", F.regexp_replace("source", "^pages/|LICENSE$", "").alias("source")
    )
