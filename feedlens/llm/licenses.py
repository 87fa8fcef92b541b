"""License detection by sentence matching.

Text is split into sentences, which are normalised and mapped to known license sentence
identifiers. The identifier sequence is then matched against ordered rules (German et al., "A
sentence-matching method for automatic license identification of source code files", 2010).
This ignores passing mentions of a license and distinguishes licenses with similar wording.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from feedlens.llm import license_rules as rules
from feedlens.llm.tasks import (
    make_batched_udf,
    prepare_session,
    text_or_empty,
    with_struct_fields,
)

# Maximum unrecognised sentences (e.g. list numbers or addresses) between two sentences of a rule.
_MAX_GAP = 3

_TAG_NAME = r"[ \t(]*[\w.+-]+(?:[ \t]*\))*"
_TAG_OPERATOR = r"[ \t]+(?:AND|OR|WITH|(?:and|or|with)(?=[ \t(]+[A-Z\d]))(?=[ \t(])"
_TAG = re.compile(
    rf"(?i:SPDX-License-Identifier):({_TAG_NAME}(?:{_TAG_OPERATOR}{_TAG_NAME})*|)"
)
_SENTENCE_END = re.compile(
    r"(?<!\bv)[.!?](?=\s)|\n[^\w\n]*\n|\n(?=[^\w\n]*[Ll]icen[cs]e:)"
)
_WORD = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*\+?")
_KNOWN_SENTENCE = re.compile(
    r"\b(?:"
    + "|".join(
        f"(?P<{name}>{pattern})" for name, pattern in rules.SENTENCE_PATTERNS.items()
    )
    + r")\b"
)
_LICENSE_NAME = re.compile(
    r" ?(?:(?:either|both|the|an?) )*(?:"
    + "|".join(f"({p})" for p in rules.NAME_PATTERNS.values())
    + r")"
    r"(?!\w)(?: licenses?)?"
)
_LICENSE_IDS = list(rules.NAME_PATTERNS)
_LICENSE_CONJUNCTION = re.compile(r" (?:and or|or|and)(?: under)?(?: the terms of)?\b")
_GENERIC_LICENSE_NAME = re.compile(r"(?: \S+){1,8} license\b")
_NEGATION = re.compile(r"\b(?:not|never|no longer|\w+n t)(?: \w+)? $")
_RULES = [
    (license_id, [(step.rstrip("?"), step.endswith("?")) for step in steps.split()])
    for license_id, steps in rules.RULES
]
_RESULT_SCHEMA = (
    "licenses ARRAY<STRING>, terms STRING, "
    "statements ARRAY<STRUCT<license: STRING, start: INT, end: INT, sentences: ARRAY<STRING>>>"
)


class Sentence(NamedTuple):
    """A recognised sentence with its identifier, named licenses, index and character span."""

    identifier: str
    names: list[str]
    number: int
    start: int
    end: int


class Statement(NamedTuple):
    """A rule match with its license, character span and sentence identifiers."""

    license: str
    start: int
    end: int
    sentences: list[str]


def scan_licenses(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Detect licenses and add or replace the ``licenses``, ``terms`` and ``statements`` columns.

    ``statements`` lists every match in the text, and ``licenses`` lists their distinct SPDX
    identifiers, sorted by name. License sentences that match no rule and grants of an unknown
    license are reported as ``NOASSERTION``. ``terms`` is the most restrictive license category
    found; "all rights reserved" applies only if no license is granted.

    Text with no statements, including null or empty text, gets empty lists and ``terms`` set to
    ``none``. Rows are scanned independently without a shuffle, so duplicates are preserved and
    empty input produces empty output.
    """
    prepare_session(docs_df.sparkSession)
    return with_struct_fields(
        docs_df,
        make_batched_udf(_summarise_licenses, _RESULT_SCHEMA)(text_or_empty(text_col)),
    )


def find_statements(text: str) -> list[Statement]:
    """Return the license statements in ``text``, in order of appearance."""
    sentences = list(find_known_sentences(text)) if _has_license_keyword(text) else []
    statements, pos = [], 0
    while pos < len(sentences):
        licenses, length = _match_first_rule(sentences, pos)
        matched = sentences[pos : pos + length]
        evidence = (matched[0].start, matched[-1].end, [s.identifier for s in matched])
        statements += [Statement(license_id, *evidence) for license_id in licenses]
        pos += length
    return statements


def find_known_sentences(text: str) -> Iterator[Sentence]:
    """Yield recognised license sentences, with a separate result for each matching clause."""
    sentence_ends = (match.end() for match in _SENTENCE_END.finditer(text))
    tag_bounds = chain.from_iterable(match.span() for match in _TAG.finditer(text))
    for index, (start, end) in enumerate(
        pairwise(sorted({0, len(text), *sentence_ends, *tag_bounds}))
    ):
        sentence = text[start:end]
        if _has_license_keyword(sentence):
            span = (end - len(sentence.lstrip()), start + len(sentence.rstrip()))
            for identifier, license_ids in _classify_sentence(sentence):
                yield Sentence(identifier, license_ids, index, *span)


def normalise(sentence: str) -> str:
    """Casefold, respell "licence", and strip punctuation, comment markers and line breaks."""
    normalised = (
        sentence.casefold().replace("licenc", "licens").replace("©", " copyright ")
    )
    return " ".join(_WORD.findall(normalised))


def _has_license_keyword(text: str) -> bool:
    lowered = text.lower()
    return any(keyword in lowered for keyword in rules.LICENSE_KEYWORDS)


def _classify_sentence(sentence: str) -> Iterator[tuple[str, list[str]]]:
    if tag := _TAG.match(sentence):
        expression = re.sub(r"(?i)\s(?:with\s+\S+|(?:and|or)(?=[\s(]))", " ", tag[1])
        yield "spdx_tag", re.findall(r"\w[\w.-]*\w\+?", expression) or [
            rules.UNKNOWN_LICENSE
        ]
        return
    normalised = normalise(sentence)
    if "license" in normalised and (title := _LICENSE_NAME.fullmatch(normalised)):
        yield "title", [_LICENSE_IDS[title.lastindex - 1]]
    for match in _KNOWN_SENTENCE.finditer(normalised):
        identifier, start = match.lastgroup, match.start()
        is_grant = identifier in ("grant", "public_domain")
        if is_grant and _NEGATION.search(normalised, max(start - 40, 0), start):
            continue
        if identifier not in rules.NAMING_SENTENCES:
            yield identifier, []
        elif license_ids := _names(normalised, match.end()):
            yield identifier, license_ids
        elif _GENERIC_LICENSE_NAME.match(normalised, match.end()):
            yield identifier, [rules.UNKNOWN_LICENSE]


def _names(sentence: str, start: int) -> list[str]:
    """Parse license names joined by "or" or "and" from offset ``start`` and return their ids."""
    license_ids = []
    while match := _LICENSE_NAME.match(sentence, start):
        license_ids.append(_LICENSE_IDS[match.lastindex - 1])
        conjunction = _LICENSE_CONJUNCTION.match(sentence, match.end())
        if conjunction is None:
            break
        start = conjunction.end()
    return license_ids


def _match_first_rule(
    sentences: Sequence[Sentence], start: int
) -> tuple[list[str], int]:
    """Return the licenses and consumed sentence count for the first rule matching at ``start``."""
    for license_id, steps in _RULES:
        pos = start
        for identifier, is_optional in steps:
            is_match = pos < len(sentences) and sentences[pos].identifier == identifier
            if is_match and pos > start:
                is_match = (
                    sentences[pos].number - sentences[pos - 1].number <= _MAX_GAP + 1
                )
            if not is_match and not is_optional:
                break
            pos += is_match
        else:
            return [license_id] if license_id else sentences[start].names, pos - start
    return (
        [] if sentences[start].identifier == "copyright" else [rules.UNKNOWN_LICENSE]
    ), 1


def _summarise_licenses(text: str) -> tuple[list[str], str, list[Statement]]:
    statements = find_statements(text)
    licenses = sorted({statement.license for statement in statements})
    granted = [
        license_id for license_id in licenses if license_id != rules.ALL_RIGHTS_RESERVED
    ]
    categories = map(_get_license_terms, granted or licenses)
    return (
        licenses,
        min(categories, key=list(rules.TERMS).index, default="none"),
        statements,
    )


def _get_license_terms(license_id: str) -> str:
    categories = (
        category
        for category, pattern in rules.TERMS.items()
        if re.fullmatch(pattern, license_id)
    )
    return next(categories, "unknown")
