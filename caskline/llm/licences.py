"""Licence notices and licence identifier tags in documents.

An Aho-Corasick automaton finds all notice phrases and tags of a text in one pass over its words.
What follows a tag such as ``SPDX-License-Identifier:`` is an expression like
``(GPL-2.0-only WITH Classpath-exception-2.0) OR MIT``; a shunting-yard parser evaluates it to the
licences it names and to whether accepted ones suffice.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper-case ASCII becomes lower-case, other ASCII than letters and digits ends a word.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))

# Further notices, by the words they consist of.
NOTICES = {
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
TAG_AND_REST = re.compile(r"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)

# First parts of licence identifiers, and those among them that ask for little more than a notice.
PERMISSIVE = ("0bsd", "apache", "bsd", "cc0", "isc", "mit", "unlicense", "zlib")
FAMILIES = (*PERMISSIVE, "agpl", "artistic", "cc", "cddl", "epl", "eupl", "gfdl", "gpl", "lgpl", "licenseref", "mpl")

TOKENS = re.compile(r"[()]|[\w.+:-]+")
VERSION = re.compile(r"(?:-v?\d+(?:\.\d+)*)?(?:-only|-or-later)?\+?$")
BINDS = {"or": 1, "and": 2, "with": 3}


def evaluate(expression: str, accepted: Collection[str] = PERMISSIVE) -> tuple[frozenset[str], bool] | None:
    """The licences that an expression names, without versions, and whether accepted ones suffice.

    ``with`` binds closest, then ``and``, then ``or``.  One side of ``or`` must be accepted, both
    sides of ``and``; an exception only widens what its licence allows.  Reading stops at the first
    word that cannot continue the expression; None if nothing before it is one.
    """
    values: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], left[1] and right[1] if operator == "and" else left[1] or right[1]))

    operand_next = True
    for token in TOKENS.findall(expression.lower()):
        if operand_next:
            family = re.split(r"[-:+]", token, maxsplit=1)[0]
            if token == "(":
                waiting.append(token)
                continue
            if waiting[-1:] == ["with"] and "exception" in token:
                values.append((frozenset(), True))
            elif waiting[-1:] != ["with"] and family in FAMILIES:
                values.append((frozenset([VERSION.sub("", token)]), family in accepted))
            else:
                break
            operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        else:
            break
    if operand_next and waiting and waiting[-1] in BINDS:      # an operator without its right side
        waiting.pop()
    while waiting and len(values) > 1:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


def _automaton(phrases: Mapping[str, tuple[str, bool]]):
    from ahocorasick import Automaton
    found = Automaton()
    for phrase, (label, is_base) in phrases.items():
        # Spaces on either side keep a phrase from starting or ending inside a word.
        found.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase.count(" ") + 1, label, is_base))
    found.make_automaton()
    return found


def scan_licences(docs: DataFrame, phrases: Mapping[str, str], text: str = "text",
                  accepted: Collection[str] = PERMISSIVE) -> DataFrame:
    """One row per document with the licences that its whole text mentions.

    ``phrases`` maps lower-case phrases, words joined by single spaces, to labels.  ``n_base`` counts
    their places; ``first_word`` and ``last_word`` are the smallest and largest word number where one
    starts.  ``labels`` adds to ``base_labels`` what other notices and identifier tags name; both are
    sorted arrays.  ``accepted`` tells whether accepted licences satisfy every tag, NULL without a tag.
    ``score`` is 0 without a mention and nears 1 as they add up, a tag counting like two notices.

    NULL and empty texts have no words and no labels.  Repeated rows and NULL ids stay as they are.
    """
    base = {phrase: (label, True) for phrase, label in phrases.items()}
    known = {TAG: ("", False), **{phrase: (label, False) for phrase, label in NOTICES.items()}, **base}

    def describe(body: str, automaton) -> dict:
        words = body.encode("utf-8", "surrogatepass").translate(TO_WORDS).split()
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        starts, base_labels, labels, evidence, tagged = [], set(), set(), 0, False
        passed = word = 0
        for end, (length, label, is_base) in automaton.iter(line):
            word += line.count(" ", passed, end)       # words that end before the phrase's last space
            passed = end
            if is_base:
                starts.append(word - length)
                base_labels.add(label)
            if label:
                labels.add(label)
                evidence += 1
            else:
                tagged = True
        allowed = None
        if tagged:
            for expression in TAG_AND_REST.findall(body):
                value = evaluate(expression, accepted)
                if value:
                    labels |= value[0]
                    allowed = value[1] and allowed is not False
                    evidence += 2
        return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
                "last_word": max(starts, default=None), "base_labels": sorted(base_labels), "labels": sorted(labels),
                "accepted": allowed, "score": 1 - 0.5 ** evidence}

    schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.list_(pa.string())),
                        ("labels", pa.list_(pa.string())), ("accepted", pa.bool_()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(known)
        for batch in batches:
            rows = pa.RecordBatch.from_pylist([describe(body.as_py() or "", automaton) for body in batch.column("text")],
                                              schema)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows.columns], names=["doc_id", *schema.names])

    read = docs.select("doc_id", F.col(text).alias("text"))
    return read.mapInArrow(scan, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_base bigint, "
                                 "first_word bigint, last_word bigint, base_labels array<string>, labels array<string>, "
                                 "accepted boolean, score double")
