"""License detection by ordered signature rules.

A rule is a regular expression with a label, a priority and keywords; it runs only
on texts that hold its keywords. Where detections overlap, one that lies inside a
detection of higher priority (or inside a longer one of its own priority) is dropped.
Exact phrases are never dropped. Rules for the many ways to name a license are made
from one list of licenses and one list of sentence forms; standard notices and license
texts, which often name no license, have signatures of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of digits, letters and anything outside ASCII; gaps are all else. Texts are lowered UTF-8.
WORD, GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_IN_WORD = bytes(bool(re.match(WORD, bytes([c]))) for c in _LOWER)

# Phrases whose every occurrence counts, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label: the names a license goes by, as words; "?" follows a word that may be left out.
LICENSES = {
    "0bsd": ["bsd zero clause", "0bsd", "zero clause bsd"],
    "afl-3": ["academic free license version? 3", "afl 3 0"],
    "agpl-3": ["gnu? affero general public license version? 3", "agplv3", "agpl 3 0"],
    "apache-1": ["apache software? license version? 1", "apache 1 1"],
    "apache-2": ["apache software? license version? 2", "apache 2 0", "apache2"],
    "artistic-2": ["artistic license version? 2", "artistic 2 0"],
    "blueoak-1": ["blue oak model license", "blueoak 1 0 0"],
    "boost-1": ["boost software license", "bsl 1 0"],
    "bsd-2": ["bsd 2 clause", "simplified bsd", "freebsd license"],
    "bsd-3": ["bsd 3 clause", "new bsd", "modified bsd", "revised bsd"],
    "bsd-4": ["bsd 4 clause", "original bsd"],
    "busl-1": ["business source license", "busl 1 1"],
    "cc-by": ["cc by 4 0", "cc by 3 0", "creative commons attribution 4 0", "creative commons attribution 3 0"],
    "cc-by-nc": ["cc by nc", "creative commons attribution non commercial", "creative commons attribution noncommercial"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution noncommercial noderivatives"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution noncommercial sharealike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-sa": ["cc by sa", "creative commons attribution share alike", "creative commons attribution sharealike"],
    "cc0": ["cc0", "creative commons zero"],
    "cddl-1": ["common development and distribution license", "cddl 1 0"],
    "cecill-2": ["cecill version? 2", "cecill 2 1"],
    "cpl-1": ["common public license", "cpl 1 0"],
    "ecl-2": ["educational community license", "ecl 2 0"],
    "epl-1": ["eclipse public license version? 1", "epl 1 0"],
    "epl-2": ["eclipse public license version? 2", "epl 2 0"],
    "eupl-1": ["european union public licence", "eupl 1 2"],
    "gfdl-1": ["gnu? free documentation license", "gfdl 1 3"],
    "gpl-2": ["gnu? general public license version? 2", "gplv2", "gpl 2 0"],
    "gpl-3": ["gnu? general public license version? 3", "gplv3", "gpl 3 0"],
    "isc": ["isc"],
    "lgpl-2": ["gnu? lesser general public license version? 2", "gnu? library general public license", "lgplv2", "lgpl 2 1"],
    "lgpl-3": ["gnu? lesser general public license version? 3", "lgplv3", "lgpl 3 0"],
    "lppl-1": ["latex project public license", "lppl 1 3c"],
    "mit": ["mit", "expat"],
    "mit-0": ["mit 0", "mit no attribution"],
    "mpl-1": ["mozilla public license version? 1", "mpl 1 1"],
    "mpl-2": ["mozilla public license version? 2", "mpl 2 0"],
    "ms-pl": ["microsoft public license", "ms pl"],
    "ncsa": ["university of illinois ncsa open source license", "ncsa"],
    "odbl-1": ["open database license", "odbl 1 0"],
    "ofl-1": ["sil open font license", "ofl 1 1"],
    "osl-3": ["open software license version? 3", "osl 3 0"],
    "postgresql": ["postgresql"],
    "psf-2": ["python software foundation license", "psf 2 0"],
    "sspl-1": ["server side public license", "sspl 1 0"],
    "unlicense": ["unlicense"],
    "upl-1": ["universal permissive license", "upl 1 0"],
    "wtfpl": ["do what the fuck you want to public license", "wtfpl"],
    "zlib": ["zlib", "zlib libpng"],
    "zpl-2": ["zope public license", "zpl 2 1"],
}

# Sentence forms around a name, most certain first: words before, words after, priority, certainty.
FORMS = [
    ("spdx license identifier", "", 90, 0.99),
    ("licensed under the? terms? of? the?", "license?", 80, 0.95),
    ("released under the? terms? of? the?", "license?", 80, 0.95),
    ("distributed under the? terms? of? the?", "license?", 80, 0.95),
    ("available under the? terms? of? the?", "license?", 80, 0.9),
    ("subject to the? terms of the?", "license?", 70, 0.85),
    ("", "license", 50, 0.7),
    ("", "", 50, 0.7),
]
# Names clear enough to stand alone, as in a heading; "MIT" or "GPL 3.0" need words around them.
_FULL_NAME = re.compile(r"\b(?:licen[cs]e|clause|creative commons)\b")

_PUBLISHED = "as published by the free software foundation either?"
_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the? software? to deal"
_RIGHTS = "in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_ENDORSE = "used to endorse or promote products derived from this software"
_USE = "permission to use copy modify and or? distribute this software for any purpose with or without fee is hereby granted"
# Wording of standard notices and license texts; "..." stands for any words but another beginning of the same wording. Of equal spans the first counts.
SIGNATURES = [
    ("agpl-3", f"gnu? affero general public license {_PUBLISHED} version 3"),
    ("lgpl-3", f"gnu? lesser general public license {_PUBLISHED} version 3"),
    ("lgpl-2", f"gnu? lesser general public license {_PUBLISHED} version 2"),
    ("lgpl-2", f"gnu? library general public license {_PUBLISHED} version 2"),
    ("gpl-3", f"gnu? general public license {_PUBLISHED} version 3"),
    ("gpl-2", f"gnu? general public license {_PUBLISHED} version 2"),
    ("gfdl-1", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mit-0", f"{_GRANT} {_RIGHTS} the software is provided as is"),
    ("mit", f"{_GRANT} in the software without restriction"),
    ("ncsa", f"{_GRANT} with the software without restriction"),
    ("boost-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd-4", f"{_BSD} ... all advertising materials mentioning features or use of this software must display ... {_ENDORSE}"),
    ("bsd-3", f"{_BSD} ... neither the name ... {_ENDORSE}"),
    ("bsd-3", f"{_BSD} ... the name ... may not be {_ENDORSE}"),
    ("bsd-2", _BSD),
    ("isc", f"{_USE} provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", f"{_USE} the software is provided as is"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0", "dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
]
# Short ways to state a license, as in package files, headers of source files and credits of pictures.
STATEMENTS = [
    ("mit", "license mit"),
    ("mit", "licence mit"),
    ("mit", "mit licensed"),
    ("mit", "mit or apache"),
    ("mit", "mit and apache"),
    # After a version, as in "GPL-2.0 OR MIT"; "or MIT" alone may be the university.
    ("mit", "0 or mit"),
    ("apache-2", "license apache 2 0"),
    ("apache-2", "license apache license? version? 2 0"),
    ("apache-2", "or apache 2 0"),
    ("apache-2", "and apache 2 0"),
    ("apache-2", "apache 2 0 or"),
    ("apache-2", "apache 2 0 with llvm exception"),
    ("apache-2", "alv2"),
    ("isc", "license isc"),
    ("zlib", "license zlib"),
    ("unlicense", "license unlicense"),
    ("bsd-2", "bsd two clause"),
    ("bsd-3", "bsd three clause"),
    ("bsd-3", "3 clause bsd"),
    ("bsd-2", "2 clause bsd"),
    ("gpl-2", "gpl 2 0 only"),
    ("gpl-2", "gpl 2 0 or later"),
    ("gpl-2", "gpl version 2"),
    ("gpl-2", "gpl 2 0 with classpath exception"),
    ("gpl-3", "gpl 3 0 only"),
    ("gpl-3", "gpl 3 0 or later"),
    ("gpl-3", "gpl version 3"),
    ("lgpl-2", "lgpl 2 1 only"),
    ("lgpl-2", "lgpl 2 1 or later"),
    ("lgpl-2", "lgpl version 2"),
    ("lgpl-3", "lgpl 3 0 only"),
    ("lgpl-3", "lgpl 3 0 or later"),
    ("lgpl-3", "lgpl version 3"),
    ("agpl-3", "agpl 3 0 only"),
    ("agpl-3", "agpl 3 0 or later"),
    ("agpl-3", "agpl version 3"),
    ("gfdl-1", "gfdl 1 3 or later"),
    ("mpl-2", "license mpl 2 0"),
    ("eupl-1", "under the eupl"),
    ("eupl-1", "eupl 1 2"),
    ("cc-by", "cc by 4 0"),
    ("cc-by", "cc by 3 0"),
    ("cc-by", "cc by 2 0"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc0", "cc0 1 0"),
    ("cc0", "cc0 public domain dedication"),
    ("wtfpl", "license wtfpl"),
]


@dataclass(frozen=True)
class Rule:
    """`keywords` must all occur in a text before `patterns` are tried on it. Each pattern follows somewhere after the one before."""

    label: str
    patterns: tuple[re.Pattern, ...]
    keywords: tuple[bytes, ...]
    priority: int
    certainty: float
    exact: bool = False

    def spans(self, data: bytes) -> list[tuple[int, int]]:
        """Start and end of each match. What follows a beginning has to end before the next one."""
        found = [(m.start(), m.end()) for m in self.patterns[0].finditer(data)]
        limits = [start for start, _ in found[1:]] + [len(data)]
        for pattern in self.patterns[1:]:
            found = [(start, m.end() if (m := pattern.search(data, end, limit)) else -1) if end >= 0 else (start, -1) for (start, end), limit in zip(found, limits)]
        return [(start, end) for start, end in found if end >= 0]


def _pattern(words: list[str]) -> re.Pattern:
    last = max(k for k, w in enumerate(words) if w[-1] != "?")
    parts = [b"(?:" + w[:-1].encode() + GAP + b")?" if w[-1] == "?" else w.encode() + GAP for w in words[:last]]
    parts += [words[last].encode(), *(b"(?:" + GAP + w[:-1].encode() + b")?" for w in words[last + 1 :])]
    if words[0][-1] != "?":  # literal text in front of the look-behind lets the regex engine skip ahead fast
        first = words[0].encode()
        parts[0] = first + b"(?<!" + WORD + first + b")" + parts[0][len(first) :]
    else:
        parts[0] = b"(?<!" + WORD + b")" + parts[0]
    return re.compile(b"".join(parts) + b"(?!" + WORD + b")")


def rule(label: str, phrase: str, priority: int, certainty: float, exact: bool = False) -> Rule:
    """A rule for consecutive whole words; a word with "?" may be left out, and "..." skips some."""
    words = phrase.split()
    needed = tuple(sorted({w.encode() for w in words if w[-1] != "?" and w != "..."}, key=len, reverse=True)[:2])
    return Rule(label, tuple(_pattern(part.split()) for part in phrase.split("...")), needed, priority, certainty, exact)


def spellings(name: str) -> list[str]:
    """The name with its version written as "version 3" or "3", "v3" and "v. 3"."""
    return [name, name.replace("version? ", "v"), name.replace("version?", "v")] if "version?" in name else [name]


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules, highest priority first."""
    exact = [rule(label, phrase, 100, 1.0, exact=True) for phrase, label in PHRASES.items()]
    signed = [rule(label, phrase, 85, 0.95) for label, phrase in SIGNATURES]
    stated = [rule(label, phrase, 60, 0.8) for label, phrase in STATEMENTS]
    made = [
        rule(label, f"{before} {name} {after}", priority, certainty)
        for before, after, priority, certainty in FORMS
        for label, names in LICENSES.items()
        for given in names
        for name in spellings(given)
        if not (after == "license" and name.split()[-1] in ("license", "licence"))
        and (before or after or _FULL_NAME.search(name))
    ]
    return tuple(sorted(exact + signed + stated + made, key=lambda r: -r.priority))


def unsuppressed(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) that lie in no other of higher priority, nor in a longer or earlier equal; by start."""
    kept: list[tuple[int, int, Rule]] = []
    for priority in sorted({r.priority for _, _, r in found}, reverse=True):
        reach, above = -1, sorted(kept, key=lambda d: d[0])
        k = 0
        for start, end, r in sorted((d for d in found if d[2].priority == priority), key=lambda d: (d[0], -d[1])):
            while k < len(above) and above[k][0] <= start:
                reach = max(reach, above[k][1])
                k += 1
            if end > reach or r.exact:
                kept.append((start, end, r))
            reach = max(reach, end)
    return sorted(kept, key=lambda d: (d[0], d[1]))


def scan(text: str) -> tuple[int, list[dict]]:
    """Number of words in the text and its detections."""
    raw = text.encode()
    data, inside = raw.translate(_LOWER), np.frombuffer(b"\0" + raw.translate(_IN_WORD), np.int8)
    begins = inside[1:] > inside[:-1]
    held: dict[bytes, bool] = {}
    found = []
    for r in rules():
        for word in r.keywords:
            if word not in held:
                held[word] = word in data
            if not held[word]:
                break
        else:
            found += [(start, end, r) for start, end in r.spans(data)]
    out = []
    for start, end, r in unsuppressed(found):
        a = len(data[:start].decode())
        at = {"start": a, "end": a + len(data[start:end].decode()), "word": int(np.count_nonzero(begins[:start]))}
        out.append({"label": r.label, "exact": r.exact, "certainty": r.certainty, **at})
    return int(np.count_nonzero(begins)), out


def license_scan(text: Column) -> Column:
    """Struct of `n_words` and `found`, the licenses named in each whole text, by position.

    A detection has its label, whether it is an exact phrase, the rule's certainty, start and
    end in code points (end exclusive) and the number of words before it. Null counts as empty.
    """
    place = [("label", pa.string()), ("exact", pa.bool_()), ("certainty", pa.float64()), ("start", pa.int64()), ("end", pa.int64()), ("word", pa.int64())]
    kind = pa.struct([("n_words", pa.int64()), ("found", pa.list_(pa.struct(place)))])

    @F.arrow_udf("n_words long, found array<struct<label string, exact boolean, certainty double, start long, end long, word long>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("n_words", "found"), scan(t.as_py() or ""))) for t in texts], kind)

    return search(text)
