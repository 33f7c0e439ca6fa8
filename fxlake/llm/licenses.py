"""Licences named or quoted in documents, recognised sentence by sentence."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences, normalised (lower case, single spaces, no quotation marks, no punctuation at
# the ends), with an identifier each.
SENTENCES = {
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the software), to deal in the software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and "
    "to permit persons to whom the software is furnished to do so, subject to the following conditions": "MIT-GRANT",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "MIT-NOTICE",
    "you may not use this file except in compliance with the license": "APACHE-COMPLY",
    "you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0": "APACHE-COPY",
    "this program is free software: you can redistribute it and/or modify it under the terms of the gnu general public "
    "license as published by the free software foundation, either version 3 of the license, or (at your option) any "
    "later version": "GPL3-TERMS",
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "BSD-GRANT",
    "redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer": "BSD-SOURCE",
    "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution": "BSD-BINARY",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "BSD-ADVERTISING",
    "neither the name of ... may be used to endorse or promote products derived from this software without specific prior "
    "written permission": "BSD-ENDORSE",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC-GRANT",
    "permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC-GRANT",
    "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "0BSD-GRANT",
    "permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
    "and redistribute it freely, subject to the following restrictions": "ZLIB-GRANT",
    "this is free and unencumbered software released into the public domain": "UNLICENSE-GRANT",
    "all rights reserved": "RESERVED",
}


def _names() -> dict[str, str]:
    """Licences by their names as ``_named`` writes them."""
    names = {
        "mit": "MIT", "expat": "MIT", "mit x11": "MIT", "x11 mit": "MIT", "apache 2": "Apache-2.0", "asl 2": "Apache-2.0",
        "apache 1.1": "Apache-1.1", "isc": "ISC", "zlib": "Zlib", "unlicense": "Unlicense", "boost": "BSL-1.0",
        "boost 1": "BSL-1.0", "bsl 1": "BSL-1.0", "bsd": "BSD", "bsd style": "BSD", "0bsd": "0BSD", "artistic 2": "Artistic-2.0",
        "cddl 1": "CDDL-1.0", "eupl 1.2": "EUPL-1.2", "cc0": "CC0-1.0", "cc0 1": "CC0-1.0", "wtfpl": "WTFPL",
    }
    for count, word, others in ((2, "two", ("simplified", "freebsd")), (3, "three", ("new", "modified", "revised")), (4, "four", ("original", "old"))):
        forms = (f"bsd {count} clause", f"clause bsd {count}", f"{word} clause bsd", *(o if o == "freebsd" else f"{o} bsd" for o in others))
        names |= dict.fromkeys(forms, f"BSD-{count}-Clause")
    for forms, licence, versions in (
        (("general", "gpl"), "GPL", ("1", "2", "3")),
        (("lesser general", "library general", "lgpl"), "LGPL", ("2", "2.1", "3")),
        (("affero general", "agpl"), "AGPL", ("3",)),
        (("mozilla", "mpl"), "MPL", ("1", "1.1", "2")),
        (("eclipse", "epl"), "EPL", ("1", "2")),
    ):
        for form in forms:
            for version in versions:
                full = f"{licence}-{version if '.' in version else version + '.0'}"
                gnu = licence.endswith("GPL")
                names[f"{form} {version}"] = f"{full}-only" if gnu else full
                names[f"{form} {version} plus"] = f"{full}-or-later" if gnu else full
            # Without a version, any that was published may be chosen.
            if licence.endswith("GPL"):
                names[form] = f"{licence}-{versions[0]}.0-or-later"
    for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        for version in ("1", "2", "2.5", "3", "4"):
            full = version if "." in version else f"{version}.0"
            names[f"cc {kind} {version}"] = f"CC-{kind.upper().replace(' ', '-')}-{full}"
    return names


NAMES = _names()
# Identifiers of sentences that name a licence, where they are not made from its name.
NAME_SENTENCES = {
    "Apache-2.0": "APACHE-NAME", "GPL-3.0-only": "GPL3-NAME", "CC-BY-NC-4.0": "CC-BY-NC-NAME", "CC-BY-SA-4.0": "CC-BY-SA-NAME",
    "CC-BY-4.0": "CC-BY-NAME",
}
NAME_SENTENCES |= {name: f"{name.upper()}-NAME" for name in NAMES.values() if name not in NAME_SENTENCES}
# What comes before the licence's name in a sentence that puts a work under it.
_UNDER = (
    r"(?:(?!no(?:t|ne|thing)?\s)(?:[^\s.:;!?]+\s+){1,12}?(?:is|are)\s+(?:(?:also|now|dual|hereby|[a-z]+ly)\s+)?)?"
    r"(?:(?:(?:dual-?|re-?)?licen[sc]ed|(?:re)?distributed|released|published|provided|offered|covered|(?:made\s+)?available)\s+under"
    r"|subject\s+to|governed\s+by)\s"
)
_GNU_TERMS = r"you\s+can\s+redistribute\s+it\s+and/or\s+modify\s+it\s+under\s[^.;:]{1,90}\sfree\s+software\s+foundation[;,:]\s"
_FIELD = r"(?:spdx-license-identifier|(?<![^\n])licen[sc]e)\s*[:=]\s*"
_TITLE = (
    r"(?:the\s+)?(?:mit|apache|gnu|bsd|isc|mozilla|eclipse|boost|zlib|artistic|[234]-clause)(?:\s+[\w-]+){0,4}?\s+licen[sc]e"
    r"(?:,?\s+v(?:ersion)?\.?\s*\d[\d.]*(?<!\.))?(?:,[^\n]{0,40})?"
)
# Licence rules in order: the first that matches a place in the identifier sequence wins.
# A rule is the sentences it needs in a row; "?" marks one that may be missing.
RULES = (
    ("MIT", ("MIT-NAME?", "MIT-GRANT", "MIT-NOTICE?")),
    ("Apache-2.0", ("APACHE-NAME", "APACHE-COMPLY?", "APACHE-COPY?")),
    ("GPL-3.0-or-later", ("GPL3-NAME?", "GPL3-TERMS")),
    ("BSD-4-Clause", ("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY", "BSD-ADVERTISING", "BSD-ENDORSE?")),
    ("BSD-3-Clause", ("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY", "BSD-ENDORSE")),
    ("BSD-2-Clause", ("BSD-GRANT", "BSD-SOURCE", "BSD-BINARY")),
    ("ISC", ("ISC-GRANT",)),
    ("0BSD", ("0BSD-GRANT",)),
    ("Zlib", ("ZLIB-GRANT",)),
    ("Unlicense", ("UNLICENSE-GRANT",)),
    ("all-rights-reserved", ("RESERVED",)),
    *((name, (sentence,)) for name, sentence in NAME_SENTENCES.items() if name != "Apache-2.0"),
)


# Marks of comments and lists around a line.
LINE_MARKS = r"(?md)^(?:[ \t*#/;%<>|!-]++|(?:dnl|rem)[ \t]++)++|(?<![ \t*#/<>|-])[ \t*#/<>|-]++$"
# A sentence starts after another one or on a new line, unless that goes on in lower case, and
# ends likewise.
_GOES_ON = r"(?-i:[a-z(]|(?i:general|lesser|affero|public|licen[sc]e|version|software|commons|attribution)\b)"
START = r"(?:(?<=\A|[.:;!?]\s{1,4}|\n\n)|(?<=\n)(?-i:(?![a-z(])))"
END = r"(?<!\bv)(?=[.:;,!?]*(?:\z|\n\n|\n(?!" + _GOES_ON + r"))|[.:;!?]+\s)"
# Words, or parts of one, of which every known sentence has some.  None spans a line break.
HINTS = ("licen", "permission", "reserved", "redistribut", "domain", "under", "subject", "governed", "advertising")


def _sentence_pattern() -> str:
    """Finds known sentences however their words are spread over lines, the longest first."""
    known = sorted(SENTENCES, key=len, reverse=True)
    exact = [r"\s+".join(r"[^.;:]{1,200}?" if w == "..." else re.escape(w) for w in s.split()) for s in known]
    named = rf"(?:{_GNU_TERMS}|{_UNDER})[^;!?]{{2,200}}?"
    field = rf"{_FIELD}[^;\n]{{2,200}}?(?=[.;,]*(?:\n|\z)|[.;]\s)"
    return f"(?i){field}|{START}(?:{'|'.join(exact)}|{named}|{_TITLE}){END}"


# Steps that bring the names in a sentence to the form of ``NAMES``.
_NAME_STEPS = (
    (rf"^(?:{_UNDER}|{_FIELD}|you can redistribute it and/or modify it under )", ""),
    (r" as published by the free software foundation[;,:](?: either)?| of the licen[sc]e(?=,|$)", " "),
    (r"(?!^)\([^)]*(?:\)|$)|\bat your option\b,?", " "),
    (r",? *\bor\b,? *(?:any )?(?:later|newer)(?: versions?)?|-or-later|\+", " plus "),
    (r", *(?=v(?:ersion)?[ .\d])|(?:new or revised|simplified) (?=licen)", " "),
    (r" (?:found|see|which|that|as|with|in|unless|except|for|available|contained|included|located) .*", ""),
    (r"creative commons", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon-?commercial\b", "nc"),
    (r"\bshare-?alike\b", "sa"),
    (r"\bno-?deriv(?:ative)?s\b", "nd"),
    (r"v(?:ersion)?\.? *(?=\d)", " "),
    (r"\b(?:an?|the|either|both|terms|conditions|of|gnu|public|software|licen[sc]es?|international|unported|generic|universal|only)\b", " "),
    (r"\.0\b|[()-]", " "),
    (r" +", " "),
)


def _named(sentence: Column) -> Column:
    """Identifiers for the licences that a sentence names, null for what is none."""
    for pattern, new in _NAME_STEPS:
        sentence = F.regexp_replace(sentence, pattern, new)
    ids = F.create_map(*(F.lit(x) for key, name in NAMES.items() for x in (key, NAME_SENTENCES[name])))
    # "3 general", from "version 3 of the GNU General Public License", becomes "general 3".
    keys = F.transform(F.split(sentence, r"\b(?:or|and)\b|[/,]"), lambda k: F.regexp_replace(F.trim(k), r"^(\d[\d.]*(?: plus)?) (.+)$", "$2 $1"))
    return F.transform(keys, lambda k: F.try_element_at(ids, k))


def _identifiers(sentence: Column) -> Column:
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    plain = F.regexp_replace(F.lower(sentence), r"\s+", " ")
    exact = F.try_element_at(known, F.regexp_replace(plain, "^(neither the name of) .* (may be used)", "$1 ... $2"))
    return F.when(exact.isNotNull(), F.array(exact)).otherwise(_named(plain))


def _rule_pattern(sentences: tuple[str, ...]) -> str:
    return "".join(f"(?:{s[:-1]} )?" if s.endswith("?") else f"{s} " for s in sentences)


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, licenses, sentences`` for each row of ``docs``.

    Known are the sentences of ``SENTENCES`` and those that put a work under a licence of
    ``NAMES``.  Each gives its identifier, whether it stands in plain text or in a
    comment and wherever its lines break; ``sentences`` lists these in order, and
    ``licenses`` the rules found in that list, in the text's order and once each.

    A null or empty text, or one without a licence, has empty arrays.  Repeated rows give
    equal rows, null ids stay, other columns are ignored.
    """
    text = F.coalesce(text_col, F.lit(""))
    lower = F.lower(text)
    likely = reduce(Column.__or__, (lower.contains(hint) for hint in HINTS))
    plain = F.regexp_replace(F.translate(text, "\r\"'`“”‘’", ""), LINE_MARKS, "")
    hits = F.when(likely, F.regexp_extract_all(plain, F.lit(_sentence_pattern()), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = docs.select(
        F.col(id_col).alias("id"),
        F.array_compact(F.flatten(F.transform(hits, _identifiers))).alias("sentences"),
    )
    pattern = rf"(?<!\S)(?:{'|'.join(_rule_pattern(needed) for _, needed in RULES)})"
    line = F.concat(F.array_join("sentences", " "), F.lit(" "))
    hits = F.regexp_extract_all(line, F.lit(pattern), F.lit(0))
    named = F.transform(hits, lambda hit: F.coalesce(*(F.when(hit.rlike(f"^(?:{_rule_pattern(r)})$"), F.lit(n)) for n, r in RULES)))
    return found.select(F.col("id").alias(id_col), F.array_distinct(named).alias("licenses"), "sentences")
