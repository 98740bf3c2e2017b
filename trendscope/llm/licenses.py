"""Find licence names and notices in texts by template matching.

A template is wording with markup: ``[ ... ]`` encloses an optional region,
``<a|b>`` lists alternatives, of which one must occur, and ``{n}`` stands for up to
``n`` replaceable words, such as a holder's name. Each
template compiles to an automaton over words. A text holds the notice if the
automaton accepts a run of its words, so all mandatory wording must match exactly,
while case, punctuation and line breaks don't matter.

Words are runs of ASCII letters and digits and all other non-ASCII characters.
A null text has no words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that name a licence, with their labels.
PHRASES = [
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
]
# Notices as their licences word them.
NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and [/or] distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: {2} Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. {2} Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.",
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 [(the License)]; you may not use {4} except in compliance with the License.",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    ("all-rights-reserved", "All rights reserved"),
]
# Short forms that only name a licence.
NAMES = [
    ("mit", "SPDX-License-Identifier: MIT"),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("bsd", "BSD <2|3>-Clause"),
    ("bsd", "SPDX-License-Identifier: <BSD|0BSD>"),
    ("apache-2", "Apache [License] 2.0"),
    ("unlicense", "SPDX-License-Identifier: Unlicense"),
    ("zlib", "SPDX-License-Identifier: Zlib"),
]


def _version(number: str) -> str:
    return f"<version {number}|v{number}|v {number}|{number}>"


def _add_creative_commons() -> None:
    commercial, alike = "NonCommercial|Non-Commercial", "ShareAlike|Share-Alike"
    derivatives = "NoDerivatives|NoDerivs|No-Derivatives|No-Derivs|No-Derivative-Works"
    kinds = {"BY": [], "BY-SA": [alike], "BY-ND": [derivatives], "BY-NC": [commercial]}
    kinds |= {"BY-NC-SA": [commercial, alike], "BY-NC-ND": [commercial, derivatives]}
    for short, parts in kinds.items():
        label, title = f"cc-{short.lower()}", " ".join(["Creative Commons Attribution", *(f"<{p}>" for p in parts)])
        NOTICES.append((label, f"{title} [(CC {short})] [International] [Public] <License|Licence>"))
        NAMES.append((label, f"CC {short}" if parts else f"CC {short} <License|Licence>"))
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            version = _version(number)
            NOTICES.append((f"{label}-{number}", f"{title} [(CC {short})] [International] [Public] [License] {version}"))
            NOTICES.append((f"{label}-{number}", f"licensed under [a] [the] [Creative Commons] CC {short} {version}"))
            NAMES.extend((f"{label}-{number}", f"{owner} {short} {version}") for owner in ("CC", "Creative Commons"))
    NOTICES.append(("cc0-1.0", f"Creative Commons <Zero|CC0> {_version('1.0')}"))
    NAMES.append(("cc0-1.0", "CC0"))


def _add_gnu() -> None:
    for short, title, numbers in (
        ("GPL", "General", "123"),
        ("LGPL", "<Lesser|Library> General", ["2", "2.1", "3"]),
        ("AGPL", "Affero General", "3"),
        ("FDL", "Free Documentation", ["1.1", "1.2", "1.3"]),
    ):
        title = f"GNU {title}" + (" License" if short == "FDL" else " Public License")
        for number in numbers:
            label, version = f"{short.lower()}-{number}", _version(number)
            published = "[as published by the Free Software Foundation] [either]"
            NOTICES.append((label, f"{title} [(GNU {short})] [({short})] {published} {version}"))
            NOTICES.append((label, f"version {number} [or later] [or any later version] of the {title}"))
            NAMES.extend([(label, f"{short} {version}"), (label, f"{short}v{number}"), (label, f"{short}{number}")])
            if short == "FDL":
                NAMES.extend([(label, f"GFDL {version}"), (label, f"GFDLv{number}")])


def _add_others() -> None:
    for short, title, numbers in (
        ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"]),
        ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
        ("EUPL", "European Union Public <License|Licence>", ["1.1", "1.2"]),
        ("CDDL", "Common Development and Distribution License", ["1.0", "1.1"]),
        ("BSL", "Boost Software License", ["1.0"]),
        ("OFL", "SIL Open Font License", ["1.0", "1.1"]),
        ("Artistic", "Artistic License", ["1.0", "2.0"]),
        ("ODbL", "Open Database License", ["1.0"]),
    ):
        for number in numbers:
            label, version = f"{short.lower()}-{number}", _version(number)
            NOTICES.append((label, f"{title} [({short})] {version}"))
            NAMES.extend([(label, f"{short} {version}"), (label, f"{short}v{number}")])
            if number == "2.0":
                NAMES.extend([(label, f"{short} v2"), (label, f"{short}v2")])


_add_creative_commons()
_add_gnu()
_add_others()

# ASCII letters fold to lower case, digits stay, all other ASCII bytes separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SEED_WORDS = 8


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Template:
    """A word automaton. State ``i`` reads ``expects[i]`` (None: any word) and moves
    to ``i + 1``; ``skips[i]`` are states it may move to without reading."""

    label: str
    expects: list[bytes | None]
    skips: list[list[int]]
    seed: list[bytes]

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for target in self.skips[todo.pop()]:
                if target not in states:
                    states.add(target)
                    todo.append(target)
        return states

    def accepts(self, words: list[bytes], start: int) -> int | None:
        """End of the longest accepted run of words from ``start``, else None."""
        final, end = len(self.expects), None
        states = self.reach({0})
        for at in range(start, len(words) + 1):
            if final in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            states = self.reach({s + 1 for s in states if s < final and self.expects[s] in (None, word)})
            if not states:
                break
        return end


def compile_template(label: str, wording: str) -> Template:
    """Compile marked-up wording. It must begin with mandatory words, by which
    places worth trying are found; regions do not nest."""
    expects, skips, opened, seed = [], [[]], None, None
    for piece in re.findall(r"\[|\]|<[^<>]*>|\{\d+\}|[^\[\]{}<>]+", wording):
        if piece == "[":
            seed, opened = seed or expects[:SEED_WORDS], len(expects)
        elif piece == "]":
            skips[opened].append(len(expects))
        elif piece[0] == "{":
            seed, first, count = seed or expects[:SEED_WORDS], len(expects), int(piece[1:-1])
            expects += [None] * count
            skips += [[] for _ in range(count)]
            for state in range(first, first + count):
                skips[state].append(first + count)
        elif piece[0] == "<":
            seed, first, ends = seed or expects[:SEED_WORDS], len(expects), []
            for choice in map(words_of, piece[1:-1].split("|")):
                if len(expects) > first:
                    # No word is empty, so from here only the way past the other choices is open.
                    ends.append(len(expects))
                    expects.append(b"")
                    skips.append([])
                    skips[first].append(len(expects))
                expects += choice
                skips += [[] for _ in choice]
            for state in ends:
                skips[state].append(len(expects))
        else:
            new = words_of(piece)
            expects += new
            skips += [[] for _ in new]
    seed = seed or expects[:SEED_WORDS]
    if not seed:
        raise ValueError(f"the template of {label} must begin with mandatory words")
    return Template(label, expects, skips, seed)


def find_licenses(words: list[bytes], templates: list[Template]) -> list[tuple[str, int, int, int]]:
    """Every place where a template matches: (label, first word, end word, template number)."""
    line, known, found, places = b" " + b" ".join(words) + b" ", set(words), [], {}
    for number, template in enumerate(templates):
        if template.seed[0] not in known:
            continue
        seed = b" " + b" ".join(template.seed) + b" "
        if seed not in places:
            places[seed] = []
            at, word, counted = line.find(seed), 0, 0
            while at >= 0:
                word, counted = word + line.count(b" ", counted, at), at
                places[seed].append(word)
                at = line.find(seed, at + 1)
        for word in places[seed]:
            end = template.accepts(words, word)
            if end is not None:
                found.append((template.label, word, end, number))
    return sorted(found, key=lambda m: (m[1], m[3]))


def without_parts(found: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """The matches that are no part of a longer one, as ``LGPL 2`` is of ``LGPL 2.1``."""
    kept = []
    for match in sorted(found, key=lambda m: (m[1], -m[2], m[3])):
        if not kept or match[2] > kept[-1][2] or match[1:3] == kept[-1][1:3]:
            kept.append(match)
    return kept


def license_matches(text: Column, phrases=PHRASES, notices=NOTICES, names=NAMES) -> Column:
    """Column (n_words, matches) of ``text``: the matches as (label, start, end, source)
    in words, where ``source`` is ``phrase``, ``notice`` or ``name``. Notices and names
    that are part of a longer one are left out."""
    match = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("source", pa.string())])
    kind = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(match))])
    templates = [compile_template(*t) for t in [*phrases, *notices, *names]]
    sources = ["phrase"] * len(phrases) + ["notice"] * len(notices) + ["name"] * len(names)

    @F.arrow_udf("struct<n_words:bigint,matches:array<struct<label:string,start:bigint,end:bigint,source:string>>>")
    def matches(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            found = find_licenses(words, templates)
            found = [m for m in found if m[3] < len(phrases)] + without_parts([m for m in found if m[3] >= len(phrases)])
            rows.append(
                {
                    "n_words": len(words),
                    "matches": [{"label": k, "start": a, "end": b, "source": sources[n]} for k, a, b, n in found],
                }
            )
        return pa.array(rows, kind)

    return matches(text)
