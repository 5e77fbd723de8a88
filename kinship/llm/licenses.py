"""License detection with ordered signature rules.

Every rule is a regular expression with a keyword gate: it runs only on texts
that hold all of its keywords, whatever stands between their words. Detections may overlap ("gnu general public
license" inside "licensed under the gnu general public license version 3"), so
a detection that lies inside one of a stronger or equal rule is suppressed.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinship.llm.texts import map_texts

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GAP = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAPS_TO_SPACE = bytes(b if WORD.match(bytes([b])) else 32 for b in range(256))
NOT_AFTER_WORD = rb"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])"
NOT_BEFORE_WORD = rb"(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])"

# Phrases whose every place counts, with the label each one gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# What may follow the name of a Creative Commons license.
CC_PORT = "(?: [1-4] [05])?(?: international| unported| generic)?"

# License names as they are written: label, gate keyword, pattern of the name.
# A space in a pattern stands for any run of characters between two words.
NAMES = [
    ("0bsd", "bsd", "(?:0 bsd|0bsd|zero clause bsd)"),
    ("afl-3.0", "academic", "academic free"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public"),
    ("apache-1.1", "apache", "apache(?: software)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: licen[cs]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("apsl-2.0", "apple", "apple public source"),
    ("artistic-2.0", "artistic", "artistic(?: licen[cs]e)? 2 0"),
    ("artistic", "artistic", "artistic"),
    ("beerware", "beer", "beer ?ware"),
    ("bsd-2-clause", "bsd", "(?:(?:2 clause|two clause|simplified|freebsd) bsd|bsd (?:2|two) clause)"),
    ("bsd-3-clause", "bsd", "(?:(?:3 clause|three clause|new|revised|modified) bsd|bsd (?:3|three) clause)"),
    ("bsd-4-clause", "bsd", "(?:(?:4 clause|four clause|original) bsd|bsd (?:4|four) clause)"),
    ("bsd", "bsd", "bsd"),
    ("bsl-1.0", "boost", "boost software"),
    ("busl-1.1", "business source", "business source"),
    ("bzip2", "bzip2", "bzip2"),
    ("cc-by-nc-nd", "commercial", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?" + CC_PORT),
    ("cc-by-nc-sa", "commercial", "creative commons attribution non ?commercial share ?alike" + CC_PORT),
    ("cc-by-nc", "commercial", "creative commons attribution non ?commercial" + CC_PORT),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s?" + CC_PORT),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike" + CC_PORT),
    ("cc-by", "creative commons", "creative commons attribution" + CC_PORT),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cddl-1.0", "common development", "common development and distribution"),
    ("cecill-2.1", "cecill", "cecill"),
    ("cpal-1.0", "common public attribution", "common public attribution"),
    ("cpl-1.0", "common public", "common public"),
    ("ecl-2.0", "educational community", "educational community"),
    ("epl-2.0", "eclipse", "eclipse public(?: licen[cs]e)?(?: version| v)? 2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public"),
    ("eupl-1.2", "european union", "european union public"),
    ("gfdl-1.3", "free documentation", "(?:gnu )?free documentation"),
    ("gpl-2.0", "general public", "(?:gnu )?general public licen[cs]e(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public licen[cs]e(?: version| v)? 3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("hpnd", "historical permission", "historical permission notice and disclaimer"),
    ("icu", "icu", "icu"),
    ("ijg", "independent jpeg", "independent jpeg group"),
    ("ipl-1.0", "ibm public", "ibm public"),
    ("isc", "isc", "isc"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? 2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? 3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("lppl-1.3c", "latex", "latex project public"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mpl-1.1", "mozilla", "mozilla public(?: licen[cs]e)?(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("npl-1.1", "netscape", "netscape public"),
    ("odbl-1.0", "database", "open (?:data commons open )?database"),
    ("ofl-1.1", "open font", "(?:sil )?open font"),
    ("openssl", "openssl", "openssl"),
    ("osl-3.0", "open software", "open software"),
    ("php-3.01", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf-2.0", "python", "python(?: software foundation)?"),
    ("qpl-1.0", "q public", "q public"),
    ("ruby", "ruby", "ruby"),
    ("sleepycat", "sleepycat", "sleepycat"),
    ("sspl-1.0", "server side", "server side public"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl-1.0", "universal permissive", "universal permissive"),
    ("vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?(?: notice and)?"),
    ("wtfpl", "do what the", "do what the f[a-z]+ you want to public"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl-2.1", "zope", "zope public"),
]

# After "under" and a name that doesn't say license itself: the word license, or the end of the
# phrase. "Under python rule" is no license.
NAMED = r"(?:(?: public)? licen[cs]e(?: version [0-9](?: [0-9])?)?|(?=[\x20\t]*(?:[^a-z0-9\x20\t\x80-\xff]|$|(?:and|or|with|unless|except|see|which)\b)))"
SELF_NAMED = "(?:(?: public)? licen[cs]e)?(?: version [0-9](?: [0-9])?)?"

# Ways to state a license: strength (smaller is stronger), weight, gate keyword, pattern around the name.
FORMS = [
    (0, 1.0, "spdx", "spdx licen[cs]e identifier {id}"),
    (1, 0.95, "under", "(?:licen[cs]ed|released|distributed|published|provided|available|covered|redistributed) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}{end}"),
    (1, 0.9, "subject to", "subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name} licen[cs]e"),
    (2, 0.7, "licen", "{name} licen[cs]e(?: version [0-9](?: [0-9])?)?"),
]

# Titles whose version stands after the word license, wherever they are named.
TITLES = [
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[cs]e(?: version)? ?v? ?3(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)? licen[cs]e(?: version)? ?v? ?1 1"),
    ("apache-2.0", "apache", "apache(?: software)? licen[cs]e(?: version)? ?v? ?2(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e(?: version)? ?v? ?2(?: 0)?"),
    ("bsl-1.0", "boost", "boost software licen[cs]e(?: version)? ?v? ?1 0"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e(?: version)? ?v? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e(?: version)? ?v? ?2(?: 0)?"),
    ("gpl-2.0", "general", "(?:gnu )?general public licen[cs]e(?: version)? ?v? ?2(?: 0)?"),
    ("gpl-3.0", "general", "(?:gnu )?general public licen[cs]e(?: version)? ?v? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version)? ?v? ?2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version)? ?v? ?3(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version)? ?v? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e(?: version)? ?v? ?2(?: 0)?"),
]

# Sentences that stand only in one license text or family.
CLAUSES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "source and binary", "redistribution and use in source and binary forms with or without modification"),
    ("gpl", "free software", "free software you can redistribute it and or modify it"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(?:released into|dedicated to|placed in|in) the public domain"),
    ("cc0-1.0", "this deed", "the person who associated a work with this deed has dedicated the work"),
    ("cc", "creativecommons", "creativecommons org licen[cs]es [a-z]+(?: [a-z]+){0,2}"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "without", "(?:reproduction|copying|redistribution)(?: [a-z]+){0,6} without(?: [a-z]+){0,3} permission"),
]


class Rule(NamedTuple):
    label: str
    strength: int
    weight: float
    gates: tuple[bytes, ...]
    pattern: re.Pattern


def _pattern(text: str) -> re.Pattern:
    """Compile a rule whose spaces stand for gaps between words; ' ?' allows the words to be one."""
    body = text.encode().replace(b" ?", b"(?:" + GAP + b")?").replace(b" ", GAP)
    return re.compile(NOT_AFTER_WORD + body + NOT_BEFORE_WORD)


def signature_rules() -> list[Rule]:
    """Every license name in every form, then the titles with a version and the distinctive clauses."""
    rules = []
    for label, keyword, name in NAMES:
        spdx = re.sub("[^a-z0-9]+", " ", label)
        for strength, weight, gate, form in FORMS:
            gates = (gate.encode(),) if "{id}" in form else (gate.encode(), keyword.encode())
            end = SELF_NAMED if "licen" in name else NAMED
            rules.append(Rule(label, strength, weight, gates, _pattern(form.format(name=name, id=spdx, end=end))))
    rules += [Rule(label, 1, 0.8, (b"licen", gate.encode()), _pattern(text)) for label, gate, text in TITLES]
    rules += [Rule(label, 1, 0.9, (gate.encode(),), _pattern(text)) for label, gate, text in CLAUSES]
    return rules


class LicenseScanner:
    """Finds license statements in one text after the other."""

    def __init__(self):
        self.rules: dict[bytes, list[Rule]] = {}
        for rule in signature_rules():
            self.rules.setdefault(rule.gates[0], []).append(rule)
        self.phrases = [(words.split()[0].encode(), _pattern(words), label) for words, label in PHRASES.items()]

    def phrase_places(self, text: bytes) -> list[tuple[int, str]]:
        """Where each base phrase stands: byte offset and label, in text order."""
        return sorted((m.start(), label) for first, pattern, label in self.phrases if first in text for m in pattern.finditer(text))

    def detections(self, text: bytes) -> list[tuple[int, int, Rule]]:
        """Rule matches that lie inside no match of an equally strong or stronger rule."""
        plain = b" ".join(text.translate(GAPS_TO_SPACE).split())
        found = [
            (m.start(), m.end(), rule)
            for gate, rules in self.rules.items()
            if gate in plain
            for rule in rules
            if all(g in plain for g in rule.gates[1:])
            for m in rule.pattern.finditer(text)
        ]
        # Wider matches come first, then stronger ones, so one pass sees every container before its contents.
        found.sort(key=lambda d: (d[0], -d[1], d[2].strength))
        reach, kept = [-1] * (1 + max((f[0] for f in FORMS))), []
        for start, end, rule in found:
            if max(reach[: rule.strength + 1]) < end:
                kept.append((start, end, rule))
            reach[rule.strength] = max(reach[rule.strength], end)
        return kept

    def describe(self, text: bytes) -> dict:
        text = text.lower()  # of bytes: A-Z only
        places, kept = self.phrase_places(text), self.detections(text)
        starts, words, at = [], 0, 0
        for offset, _ in places:
            words += len(WORD.findall(text, at, offset))
            at = offset
            starts.append(words)
        base = {label for _, label in places}
        weights = [rule.weight for _, _, rule in kept] + [0.5] * bool(base)
        return {
            "n_words": words + len(WORD.findall(text, at)),
            "n_base": len(places),
            "first_word": starts[0] if starts else None,
            "last_word": starts[-1] if starts else None,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {rule.label for _, _, rule in kept})),
            "score": max(weights, default=0.0),
            "spans": [{"start": s, "end": e, "label": rule.label} for s, e, rule in kept],
        }


SCHEMA = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
    "spans": "array<struct<start:long,end:long,label:string>>",
}


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License statements of every document.

    ``n_base``, ``first_word`` and ``last_word`` tell how often the base
    phrases occur and at which words (from 0) the first and last one start.
    ``labels`` adds what the signature rules found; ``score`` is the weight of
    the strongest statement, 0 where there is none; ``spans`` are the rules'
    detections as byte ranges of the text. Null and empty texts have no words
    and no labels. Repeated rows stay.
    """
    scanner: list[LicenseScanner] = []

    def describe(texts: list[bytes]) -> dict[str, list]:
        if not scanner:
            scanner.append(LicenseScanner())  # compiled once in each task
        rows = [scanner[0].describe(t) for t in texts]
        return {name: [r[name] for r in rows] for name in SCHEMA}

    return map_texts(docs, describe, SCHEMA, key, text)
