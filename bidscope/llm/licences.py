"""Licence notices in documents: known sentences, then rules over their order.

Texts are normalised to words and line or sentence ends, and searched for the
wordings of known sentences. The identifiers found in a document, in order, are
matched against rules, each an ordered list of identifiers. Only built-in
functions run on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATER = "(?: or| and)(?: at your option)?(?: any)? later(?: versions?)?"
_GNU = {"gpl": ("GPL", "", ("2", "3")), "lgpl": ("LGPL", "lesser ", ("2.1", "3")), "agpl": ("AGPL", "affero ", ("3",))}
_CC = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}

#: Identifier, licence, and how sentences such as "licensed under ..." name it. Wordings are
#: patterns over lower-case words and digits with single spaces.
NAMES = {
    "mit-name": ("MIT", "(?:mit|expat)(?: license)?"),
    "apache-name": ("Apache-2.0", "apache(?: software)?(?: license)?(?: version| v)? 2(?: 0)?(?: license)?(?: the license)?"),
    "bsd2-name": ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?"),
    "bsd3-name": ("BSD-3-Clause", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?"),
    "isc-name": ("ISC", "isc(?: license)?"),
    "mpl-name": ("MPL-2.0", "(?:mozilla public license|mpl)(?: version| v)? 2 0"),
    "boost-name": ("BSL-1.0", "boost software license(?: version)? 1 0"),
    "cc0-name": ("CC0-1.0", "(?:cc0|creative commons (?:cc0|zero))(?: v?1 0)?(?: universal)?(?: license)?"),
}
#: Identifier and wording of the other known sentences, in full.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit0-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    "mit-notice": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "apache-terms": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at https? www apache org licenses license 2 0(?: html| txt)?",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-advert": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd-endorse": "neither the name of (?:[a-z0-9]+ ){1,20}nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "all-rights": "(?:copyright (?:[a-z0-9]+ ){0,30})?all rights reserved",
}
#: Licence and the sentences that state it, in this order; other known sentences may stand between.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT-0", ["mit0-grant"]),
    ("Apache-2.0", ["apache-terms", "apache-copy"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-advert", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
]
#: Stands for a document that only reserves all rights; beside a licence the sentence has no effect.
RESERVED = "LicenseRef-all-rights-reserved"

for _key, (_short, _kind, _versions) in _GNU.items():
    for _version in _versions:
        _licence, _digits = f"{_short}-{_version if '.' in _version else _version + '.0'}", _version.replace(".", " ")
        _name = f"(?:gnu )?(?:{_kind}general public license|{_key})(?: version | v ?|v| ){_digits}(?: 0)?"
        _free = f"(?:this [a-z]+ is free software )?you (?:can|may) redistribute it and or modify it under the terms of the gnu {_kind}general public license"
        _by = "as published by the free software foundation"
        NAMES[f"{_key}{_version}-later-name"] = (f"{_licence}-or-later", _name + _LATER)
        NAMES[f"{_key}{_version}-name"] = (f"{_licence}-only", f"{_name}(?: only)?")
        SENTENCES[f"{_key}{_version}-later"] = f"{_free} {_by} either version {_digits} of the license{_LATER}"
        SENTENCES[f"{_key}{_version}-only"] = f"{_free} (?:version {_digits} {_by}|{_by} version {_digits}(?: of the license)?)"
        RULES += [(f"{_licence}-or-later", [f"{_key}{_version}-later"]), (f"{_licence}-only", [f"{_key}{_version}-only"])]
for _key, _long in _CC.items():
    for _version in ("4.0", "3.0", "2.5", "2.0"):
        _short = _key.replace("-", " ")
        _name = f"(?:cc {_short}|creative commons {_long}) {_version.replace('.', ' ')}(?: (?:international|unported|generic))?(?: public)?(?: license)?"
        NAMES[f"cc-{_key}-name" if _version == "4.0" else f"cc-{_key}-{_version}-name"] = (f"CC-{_key.upper()}-{_version}", _name)
RULES += [(licence, [name]) for name, (licence, _) in NAMES.items()]

_UNDER = "(?:licensed|released|distributed|published|available) under (?:the terms of )?(?:the |an? )?|spdx license identifier "
_SUBJECT = "(?:(?:this|the) (?:[a-z0-9]+ ){1,4}(?:is|are) (?:made )?)?"


def _pattern(wording: str, gap: str) -> str:
    """`wording` with `gap` between words, and both spellings of licence."""
    return wording.replace("license", "licen[cs]e").replace(" ?", f"(?:{gap})?").replace(" ", gap)


def normalised(text: Column) -> Column:
    """Lower-case words and digits with single spaces, or a line feed where a line or sentence ends."""
    ends = F.regexp_replace(F.lower(text), r"[.:;!?](?=\s|$)", "\n")
    words = F.regexp_replace(ends, "[^a-z0-9\n]+", " ")
    return F.trim(F.regexp_replace(words, " ?\n[ \n]*", "\n"))


def licence_notices(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row that holds a known licence sentence: id, licences, sentences.

    `licences` are the licences whose rules match, in the order of RULES and
    each once; when a rule contains another, only the longer one counts.
    `sentences` are the identifiers found, in text order. A document with known
    sentences but no complete rule has no licences, and one that only reserves
    all rights has RESERVED.

    A known sentence begins and ends where a line or a sentence does (at a full
    stop, colon, semicolon, exclamation or question mark before white space). It
    may run over several lines and have such marks inside. Numbering and comment
    signs before it don't count.

    Null and empty texts give no row. Repeated rows give a row each, and rows with a null
    id keep it. Other columns are ignored.
    """
    names = "|".join(wording for _, wording in NAMES.values())
    others = "|".join(SENTENCES.values())
    # The same wordings without their ends spare most texts the normalising.
    worth = F.lower(text).rlike(_pattern(f"(?:{_UNDER})(?:{names})|{others}", "[^a-z0-9]+"))
    known = _pattern(f"(?:[0-9a-z]{{1,3}} )?(?:{_SUBJECT}(?:{_UNDER})(?:{names})|{others})", "[ \n]")
    matches = F.regexp_extract_all(normalised(F.col(text)), F.lit(rf"(?<![^\n]){known}(?![^\n])"), F.lit(0))
    wordings = {n: f"(?:{_UNDER})(?:{wording})" for n, (_, wording) in NAMES.items()} | SENTENCES
    name = lambda s: F.coalesce(*(F.when(s.rlike(_pattern(f"(?:^| )(?:{wording})$", "[ \n]")), F.lit(n)) for n, wording in wordings.items()))
    found = F.transform(matches, name)

    trail = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    stated = []
    for licence, steps in RULES:
        hit = trail.rlike(" " + " (.* )?".join(steps) + " ")
        for _, longer in RULES:
            rest = iter(longer)
            if len(longer) > len(steps) and all(step in rest for step in steps):
                hit = hit & ~trail.rlike(" " + " (.* )?".join(longer) + " ")
        stated.append(F.when(hit, F.lit(licence)))
    licences = F.array_distinct(F.array_compact(F.array(*stated)))
    reserved = (F.size("licences") == 0) & F.forall("sentences", lambda s: s == "all-rights")
    return (
        docs.where(worth)
        .select(F.col(doc).alias(doc), found.alias("sentences"))
        .where(F.size("sentences") > 0)
        .select(doc, licences.alias("licences"), "sentences")
        .withColumn("licences", F.when(reserved, F.array(F.lit(RESERVED))).otherwise(F.col("licences")))
    )
