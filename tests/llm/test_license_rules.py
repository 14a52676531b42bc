"""Licence rules on made-up documents."""

from __future__ import annotations

import textwrap
import time

from clickstar.llm.license_rules import find_licenses
from tests.llm.plain import ODD_TEXTS

TEXTS = {
    "Some code.\nReleased under the MIT License.\nMore": ["MIT"],
    "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License version 3.": ["GPL-3.0-only"],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": ["GPL-3.0-or-later"],
    "Licensed under CC BY-SA 4.0. Released under the MIT license!": ["CC-BY-SA-4.0", "MIT"],
    "You can redistribute it under the terms of a license. This program is free software.": [],
    "We talked about the MIT license and apache helicopters.": [],
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ENDORSE = """
{}. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
   This product includes software developed by Example Inc.
"""
#: The holders are made up.
OWNER = "Copyright (c) 2020, Example Inc. All rights reserved.\n\n"
FULL_TEXTS = {
    f"MIT License\n\nCopyright (c) 2020 Jane Example\n\n{MIT}": ["MIT"],
    OWNER + "\n".join(textwrap.fill(x, 50) for x in MIT.split("\n\n")): ["MIT"],
    "/*\n" + textwrap.indent(OWNER + MIT, " * ", lambda _: True) + " */\nint main() {}": ["MIT"],
    OWNER + BSD.format(""): ["BSD-2-Clause"],
    OWNER + BSD.format(ENDORSE.format(3, "the copyright holder")): ["BSD-3-Clause"],
    BSD.format(ENDORSE.format(3, "Example Inc.")): ["BSD-3-Clause"],
    OWNER + BSD.format(ADVERTISING + ENDORSE.format(4, "the University")): ["BSD-4-Clause"],
    f"{MIT}\n{BSD.format('')}\n{BSD.format(ENDORSE.format(3, 'the copyright holder'))}": ["BSD-2-Clause", "BSD-3-Clause", "MIT"],
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the"
    " Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as\npublished by the"
    " Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version.": ["AGPL-3.0-or-later"],
    "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n"
    "// file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
    "copyright notice and this permission notice appear in all copies.": ["ISC"],
    "To the extent possible under law, Jane Example has waived all copyright and related or neighboring rights to Some Notes.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
    "Some words.\nAll rights reserved.\nMore words.": ["LicenseRef-All-Rights-Reserved"],
    f"{MIT}\nThe manual is not free. All rights reserved.": ["LicenseRef-All-Rights-Reserved", "MIT"],
}


def test_complete_texts(spark):
    docs = spark.createDataFrame(list(enumerate(FULL_TEXTS)), "doc_id long, text string")
    found = {x.doc_id: x.licenses for x in find_licenses(docs).collect()}
    assert found == dict(enumerate(FULL_TEXTS.values()))


def test_licenses(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {x.doc_id: x.licenses for x in find_licenses(docs).collect()}
    assert found == dict(enumerate(TEXTS.values()))


def test_rules_hold_only_in_order(spark):
    known, rules = {"x": "first", "y": "second", "z": "third"}, [("XY", ["x", "y"]), ("Z", ["z"])]
    docs = spark.createDataFrame(list(enumerate(["First. Second.", "Second. First.", "First. Third. Second.", "First. Other. Second."])), "doc_id long, text string")
    found = {x.doc_id: (x.sentence_ids, x.licenses) for x in find_licenses(docs, known, rules).collect()}
    assert found == {0: (["x", "y"], ["XY"]), 1: (["y", "x"], []), 2: (["x", "z", "y"], ["Z"]), 3: (["x", "y"], ["XY"])}


def test_odd_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(k or None, x, "s") for k, x in enumerate(ODD_TEXTS)], "doc_id long, text string, sentence_ids string")
    assert [(x.sentence_ids, x.licenses) for x in find_licenses(docs).collect()] == [([], [])] * len(ODD_TEXTS)
    assert find_licenses(docs.limit(0)).count() == 0


def test_long_runs_of_signs_take_linear_time(spark):
    texts = [sign * 1_000_000 for sign in (".", ".'", "\n", "\n-", ". ", "a", "!a")]
    docs = spark.createDataFrame([(k, f"{x}\nReleased under the MIT license.") for k, x in enumerate(texts)], "doc_id long, text string")
    begin = time.monotonic()
    assert {x.doc_id: x.licenses for x in find_licenses(docs).collect()} == dict.fromkeys(range(len(texts)), ["MIT"])
    assert time.monotonic() - begin < 60
