"""Licence headers as projects use them, and the known sentences of every licence text."""

from __future__ import annotations

import pytest

from strata.llm.licence_rules import NAMES, RULES, TEXTS, licences

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE."""


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file', ["Apache-2.0"]),
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("It is released under the GNU General Public License, version 2 or later.", ["GPL-2.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license.", ["Apache-2.0", "MIT"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.", ["MPL-2.0"]),
        (GPL, ["GPL-3.0"]),
        (GPL.replace("Foundation, either version 3", "Foundation; either version 2"), ["GPL-2.0"]),
        (ISC, ["ISC"]),
        ("This is not licensed under the MIT License. The software is licensed to you.", []),
    ],
)
def test_headers(text, names):
    assert [name for name, _, _ in licences(text)] == names


def test_every_licence_text_has_a_rule():
    assert set(RULES) == set(NAMES)
    for name, steps in RULES.items():
        assert [found for found, _, _ in licences(".\n".join(TEXTS[s] for s in steps))] == [name]
