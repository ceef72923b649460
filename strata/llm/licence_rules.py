"""Licences named or quoted in texts, recognised by their sentences.

Sentences are normalised to lower-case words and compared with the openings of known licence
sentences and with the ways in which notices name a licence. Rules then match the sequence of
sentence identifiers: a licence text needs its sentences in order, a notice needs one. Unknown sentences between them are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

SENTENCE_END = re.compile(r"[.;:][^\w\s]*(?=\s|$)")
NOT_WORD = re.compile(r"[\W_]+")

#: Words before "under" in a notice.
LEADS = ["licensed", "licenced", "released", "distributed", "redistributed", "available", "published", "provided", "modify it"]
#: Licence identifiers, and the names that notices use for them.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache License v2.0"],
    "GPL-2.0": ["GPLv2", "GPL-2.0", "GPL version 2"],
    "GPL-3.0": ["GPLv3", "GPL-3.0", "GPL version 3"],
    "LGPL-3.0": ["LGPLv3", "LGPL-3.0", "LGPL version 3"],
    "AGPL-3.0": ["AGPLv3", "AGPL-3.0", "AGPL version 3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
}
PUBLISHED = " as published by the Free Software Foundation, "
for _licence, _kind in {"GPL-2.0": "", "GPL-3.0": "", "LGPL-3.0": "Lesser ", "AGPL-3.0": "Affero "}.items():
    _number, _gnu = _licence[-3], f"GNU {_kind}General Public License"
    NAMES[_licence] += [f"{_gnu}{between}{_number}" for between in (", version ", " v", f"{PUBLISHED}version ", f"{PUBLISHED}either version ")]
    NAMES[_licence] += [f"{_gnu} v{_number}.0", f"{_gnu} {_number}.0"]

#: Sentences of licence texts, by identifier.
TEXTS = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS"',
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "Neither the name of",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "apache-license": '"License" shall mean the terms and conditions for use, reproduction, and distribution',
    "apache-copyright": "Grant of Copyright License",
    "apache-patent": "Grant of Patent License",
    "gpl2-freedom": "The licenses for most software are designed to take away your freedom to share and change it",
    "gpl2-scope": "This License applies to any program or other work which contains a notice placed by the copyright holder",
    "gpl3-kind": "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    "gpl3-version": '"This License" refers to version 3 of the GNU General Public License',
    "agpl3-kind": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    "agpl3-version": '"This License" refers to version 3 of the GNU Affero General Public License',
    "lgpl3-terms": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    "lgpl3-version": 'As used herein, "this License" refers to version 3 of the GNU Lesser General Public License',
    "mpl2-software": "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software",
    "mpl2-grant": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license",
    "unlicense-domain": "This is free and unencumbered software released into the public domain",
    "unlicense-use": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    "cc-work": "THE WORK (AS DEFINED BELOW) IS PROVIDED UNDER THE TERMS OF THIS CREATIVE COMMONS PUBLIC LICENSE",
    "cc-grant": "Subject to the terms and conditions of this Public License, the Licensor hereby grants You a worldwide, royalty-free",
}
TEXTS["mpl2-software"] = f'"Contributor" {TEXTS["mpl2-software"]}'
#: Ordered rules for licence texts; where two begin at one sentence, the longer wins.
RULES = {
    "MIT": ["mit-grant", "mit-notice", "as-is"],
    "BSD-3-Clause": ["bsd-use", "bsd-source", "bsd-binary", "bsd-names"],
    "BSD-2-Clause": ["bsd-use", "bsd-source", "bsd-binary"],
    "ISC": ["isc-grant", "as-is"],
    "Apache-2.0": ["apache-license", "apache-copyright", "apache-patent"],
    "GPL-2.0": ["gpl2-freedom", "gpl2-scope"],
    "GPL-3.0": ["gpl3-kind", "gpl3-version"],
    "AGPL-3.0": ["agpl3-kind", "agpl3-version"],
    "LGPL-3.0": ["lgpl3-terms", "lgpl3-version"],
    "MPL-2.0": ["mpl2-software", "mpl2-grant"],
    "Unlicense": ["unlicense-domain", "unlicense-use", "as-is"],
}
PARTS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivs"}
for _terms in ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]:
    for _version in ["2.0", "3.0", "4.0"]:
        _licence, _long = f"CC-{_terms}-{_version}", "-".join(PARTS[part] for part in _terms.split("-"))
        if _version == "4.0":
            _long = _long.replace("NoDerivs", "NoDerivatives")
        NAMES[_licence] = [f"CC {_terms} {_version}", f"Creative Commons {_terms} {_version}", f"Creative Commons {_long} {_version}"]
        TEXTS[f"{_licence}-title"] = f"{_long} {_version}"
        if _version == "4.0":
            TEXTS[f"{_licence}-title"] = (
                "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
                f"Creative Commons {_long} {_version} International Public License"
            )
        RULES[_licence] = [f"{_licence}-title", "cc-grant" if _version == "4.0" else "cc-work"]


def normalised(sentence: str) -> str:
    """Lower-case words with single spaces between them."""
    return NOT_WORD.sub(" ", sentence).strip().lower()


NAMED = {normalised(name): licence for licence, names in NAMES.items() for name in names}
_name = f"({'|'.join(sorted(NAMED, key=len, reverse=True))})\\b"
NOTICE = re.compile(rf"(?<!\bnot )\b(?:{'|'.join(LEADS)}) under (?:either (?:of )?)?(?:the terms (?:and conditions )?of )?(?:the |an? )?{_name}")
#: A further licence after the first one of a notice.
ANOTHER = re.compile(rf"(?: licen[sc]e)? (?:and|or) (?:the |an? )?{_name}")
OPENINGS = {normalised(text): sentence for sentence, text in TEXTS.items()}
#: The header that files under the Mozilla licence carry; its "v." ends a sentence.
OPENINGS[normalised("This Source Code Form is subject to the terms of the Mozilla Public License, v")] = "MPL-2.0"
HINT = re.compile(r"(?i)licen[sc]|released|distribut|available|published|provided|modify|permission|software|neither|attribution|source code form|contributor")
PARAGRAPH = re.compile(r"\n[^\w\n]*\n")
#: Characters within which every known sentence ends, with room for marks between its words.
REACH = 800


def noticed(words: str) -> list[str]:
    """The licences that a normalised sentence puts something under."""
    names, match = [], NOTICE.search(words)
    while match:
        names.append(NAMED[match[1]])
        match = ANOTHER.match(words, match.end())
    return names


def sentence_ids(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of each known licence sentence of a text, in order.

    A sentence begins at the text's start, after another sentence, a blank line or on a new line, and
    ends at a full stop, colon or semicolon (but the GNU header names the version after one); a notice may also end with its line, and have other words
    around it.
    """
    found, seen = [], (-1, -1)
    for hint in HINT.finditer(text):
        if found and hint.start() < found[-1][2]:
            continue
        low = max(0, hint.start() - REACH)
        line = text.rfind("\n", low, hint.start()) + 1
        ends = [m.end() for m in SENTENCE_END.finditer(text, low, hint.start())]
        begin = max([low, *ends, *(m.end() for m in PARAGRAPH.finditer(text, low, hint.start())), *([found[-1][2]] if found else [])])
        nearest = max(line, begin)
        if seen[0] == nearest and hint.start() < seen[1]:
            continue
        stop = SENTENCE_END.search(text, hint.start(), hint.start() + REACH)
        if stop and text.endswith("Foundation;", 0, stop.end()):
            stop = SENTENCE_END.search(text, stop.end(), hint.start() + REACH) or stop
        end = stop.end() if stop else min(len(text), hint.start() + REACH)
        seen = nearest, end
        break_ = text.find("\n", hint.start(), end)
        for start, finish in dict.fromkeys([(nearest, break_), (nearest, end), (begin, end)]):
            if finish < 0:
                continue
            words = normalised(text[start:finish])
            names = noticed(words) or [sentence for opening, sentence in OPENINGS.items() if f"{words} ".startswith(f"{opening} ")][:1]
            if names:
                found += [(name, start, finish) for name in names]
                break
    return found


def licences(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) of each notice and each licence text."""
    known, found, k = sentence_ids(text), [], 0
    names = [sentence for sentence, _, _ in known]
    while k < len(known):
        rule = next((r for r, steps in RULES.items() if names[k : k + len(steps)] == steps), None)
        steps = len(RULES[rule]) if rule else 1
        if rule or names[k] in NAMES:
            found.append((rule or names[k], known[k][1], known[k + steps - 1][2]))
        k += steps
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, *row) for doc, text in zip(*batch.columns, strict=True) for row in licences(text.as_py() or "")]
        columns = [pa.array([r[k].as_py() if k == 0 else r[k] for r in rows], kind) for k, kind in enumerate([pa.int64(), pa.string(), pa.int64(), pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "licence", "start", "end"])


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licence, start, end`` for each licence notice or text in ``docs`` (``doc_id, text``).

    ``start`` and ``end`` count characters from 0. Null and empty texts, and texts without a known
    sentence, give no row; repeated rows give theirs each. Other columns are ignored, and an empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id long, licence string, start long, end long")


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return find_licences(read_table(spark, tables_dir, "documents"))
