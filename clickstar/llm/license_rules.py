"""Licences named in documents, by sentence rules.

A text is normalised with marks where sentences end, the known sentences of
licences are looked for between the marks, and the identifiers found, in order,
are matched against rules.  A rule is a sequence of identifiers that must follow
each other, with no other known sentence between them.  Sentences that a longer
rule has used show no other licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole sentences of common licence texts and notices, as `marked` normalises them, by identifier.
#: `...` stands for one to thirty words, such as the holder's name.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-long": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-grant": "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work and such derivative works in source or object form",
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software",
    "gpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3-redistribute": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-either-3": "either version 3 of the license or at your option any later version",
    "gpl-either-2": "either version 2 of the license or at your option any later version",
    "lgpl-free": "this library is free software",
    "lgpl-redistribute": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "gpl-either-2.1": "either version 2 1 of the license or at your option any later version",
    "agpl3-redistribute": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-copy": "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
    "mpl-copy-https": "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc0-waiver": "to the extent possible under law ... has waived all copyright and related or neighboring rights to ...",
    "cc0-notice": "licensed under cc0 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-endorse": "neither the name ... may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-endorse-author": "the name ... may not be used to endorse or promote products derived from this software without specific prior written permission",
    "by-nc-notice": "licensed under cc by nc 4 0",
    "by-notice": "licensed under cc by 4 0",
    "by-sa-notice": "licensed under cc by sa 4 0",
    "all-rights-reserved": "all rights reserved",
}

#: Licence and the sentences that grant it, in order.
GRANTS = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-long", "apache-use"]),
    ("Apache-2.0", ["apache-grant"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-redistribute"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-redistribute", "gpl-either-3"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-redistribute", "gpl-either-2"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl-redistribute", "gpl-either-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "lgpl-redistribute", "gpl-either-3"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-redistribute"]),
    ("MPL-2.0", ["mpl-notice", "mpl-copy"]),
    ("MPL-2.0", ["mpl-notice", "mpl-copy-https"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("Unlicense", ["unlicense"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-author"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse-author"]),
    ("CC-BY-NC-4.0", ["by-nc-notice"]),
    ("CC-BY-4.0", ["by-notice"]),
    ("CC-BY-SA-4.0", ["by-sa-notice"]),
]

#: A reservation right before a grant belongs to that licence's copyright line; any other stands for itself.
RULES = [
    *GRANTS,
    *((name, ["all-rights-reserved", *rule]) for name, rule in GRANTS),
    ("LicenseRef-All-Rights-Reserved", ["all-rights-reserved"]),
]


def marked(text: Column) -> Column:
    """A text in lower case, with single blanks for other signs, and marks where sentences end or may end.

    A sentence ends (U+0001) at one of `.;:!?` before white space.  It may end
    (U+0002) at a line feed that an empty line or a capital follows, but a
    licence's lines may be wrapped there too.
    """
    ended = F.regexp_replace(text, r"(?<![.;:!?])[.;:!?]++[\x22')]*+(?=\s|$)", "\u0001")
    ended = F.regexp_replace(ended, r"\n(?=[^\p{L}\p{N}\n]*+(?:\n|\p{Lu}))", "\u0002")
    plain = F.regexp_replace(F.lower(ended), r"[\x00\x03-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit("\u0001"), plain, F.lit("\u0001"))


def _pattern(sentence: str) -> str:
    """A regular expression for a known sentence in a marked text."""
    words = r"[^ \x01\x02]++(?:[ \x01\x02]++[^ \x01\x02]++){0,29}?"
    return r"[ \x02]++".join(words if x == "..." else re.escape(x) for x in sentence.split(" "))


def find_licenses(
    docs: DataFrame,
    known: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(key, sentence_ids, licenses) of every row of `docs`.

    `sentence_ids` are the known sentences in the text, in order, and `licenses`
    the distinct licences whose rules match them, sorted.  Both are empty for
    null and empty texts.
    """
    patterns = {name: _pattern(sentence) for name, sentence in known.items()}
    longest = sorted(patterns.values(), key=len, reverse=True)
    found = F.regexp_extract_all(
        marked(F.coalesce(text, F.lit(""))), F.lit(rf"[\x01\x02] ?({'|'.join(longest)})(?= ?[\x01\x02])"), F.lit(1)
    )
    name_of = lambda x: F.coalesce(*(F.when(x.rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in patterns.items()))
    shown = lambda ids: "".join(f"<{x}>" for x in ids)
    line = F.array_join(F.transform("sentence_ids", lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")

    def match(name: str, rule: list[str]) -> Column:
        rest = line
        for longer in sorted({shown(x) for _, x in rules if shown(rule) in shown(x)} - {shown(rule)}, key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit("<>"))
        return F.when(F.contains(rest, F.lit(shown(rule))), F.lit(name))

    return docs.select(key, F.transform(found, name_of).alias("sentence_ids")).select(
        key, "sentence_ids", F.array_sort(F.array_distinct(F.array_compact(F.array(*(match(*x) for x in rules))))).alias("licenses")
    )
