"""Finding licence notices by a positional index of their rarest words, with built-in functions.

One pass counts the documents that hold each word of the templates. Each template is then posted
under its words of highest inverse document frequency (IDF), with their places. Wherever such a word
stands in a document, its postings say where a template would start. That candidate is a match if
the template's other words, weighted by IDF, stand where they should relative to it, and if all its
key phrases are there. This all happens within the document's row, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forecourt.functions.values import nested_literal
from forecourt.llm.corpus import document_id, sanitized_text
from forecourt.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    LicenseTemplate,
)

RARE_WORDS = 2

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, place: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, slack: int, phrases: array<string>, "
    "words: array<struct<word: string, place: int, weight: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Each row's ``doc_id``, ``n_words`` and ``matches``, in the order of their starts.

    A match has the word at which it would ``start``, counted from 0, the number of its
    ``template``, its ``label``, and as ``score`` the share of the template's IDF that stands in
    place. Null and empty texts have no words and no matches. Each row is scanned on its own, so
    null and repeated ids are simply carried along. Other columns are ignored.
    """
    if not templates or not all(
        one.key_phrases and all(one.key_phrases) for one in templates
    ):
        raise ValueError(
            "every template needs a key phrase, and every key phrase a word"
        )
    lowered = F.translate(sanitized_text(), ascii_uppercase, ascii_lowercase)
    files = docs.select(
        document_id(),
        F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    idf = _compute_idf(files, sorted({word for one in templates for word in one.words}))
    described = _typed_literal(
        [_serialize_template(template, idf) for template in templates],
        _TEMPLATES_SCHEMA,
    )

    def verify(candidate: Column) -> Column:
        number = F.pmod(candidate, len(templates)).cast("int")
        return _score_match(
            described[number], number, F.floor(candidate / len(templates))
        )

    def is_match(candidate: Column) -> Column:
        return candidate["has_phrases"] & (candidate["score"] >= min_score)

    candidates = _candidates(_build_postings(templates, idf), len(templates))
    matches = F.filter(F.transform(candidates, verify), is_match)
    return files.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.transform(matches, lambda match: match.dropFields("has_phrases")).alias(
            "matches"
        ),
    )


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """The IDF of each word over all documents, which are counted under the empty word."""
    present = F.array_append(
        F.array_intersect("words", _typed_literal(vocabulary, "array<string>")), ""
    )
    counts = dict(
        files.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    )
    n_docs = counts.get("", 0)
    return {
        word: math.log1p((n_docs + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Each template under the rarest words of its key phrases, which no match can lack."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        mandatory = sorted({word for phrase in template.key_phrases for word in phrase})
        rare = sorted(mandatory, key=idf.get, reverse=True)[:RARE_WORDS]
        for place, word in enumerate(template.words):
            if word in rare:
                postings[word].append({"template": number, "place": place})
    return postings


def _serialize_template(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    total = sum(idf[word] for word in template.words)
    return {
        "label": template.label,
        "slack": template.slack,
        "phrases": [f" {' '.join(phrase)} " for phrase in template.key_phrases],
        "words": [
            {"word": word, "place": place, "weight": idf[word] / total}
            for place, word in enumerate(template.words)
        ],
    }


def _candidates(postings: dict[str, list[dict]], n_templates: int) -> Column:
    """Each start and template on which some postings agree, as one number so that they hash."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)
    words = F.col("words")
    places = F.array_compact(
        F.transform(words, lambda word, at: F.when(word.isin(*postings), at))
    )

    def implied(at: Column) -> Column:
        return F.transform(
            index[words[at]],
            lambda entry: (at - entry["place"]).cast("long") * n_templates
            + entry["template"],
        )

    return F.sort_array(F.array_distinct(F.flatten(F.transform(places, implied))))


def _score_match(template: Column, number: Column, start: Column) -> Column:
    def around(first: Column, length: Column | int) -> Column:
        # Inside a lambda, ``slice`` would copy all of a document's words on every call.
        places = F.sequence(
            first - template["slack"], first + length + template["slack"] - 1
        )
        return F.transform(places, lambda place: F.get("words", place.cast("int")))

    def add_if_in_place(total: Column, entry: Column) -> Column:
        in_place = F.array_contains(around(start + entry["place"], 1), entry["word"])
        return total + F.when(in_place, entry["weight"]).otherwise(0.0)

    stretch = F.concat_ws(
        " ", F.lit(""), around(start, F.size(template["words"])), F.lit("")
    )
    has_phrases = F.forall(
        template["phrases"], lambda phrase: F.contains(stretch, phrase)
    )
    return F.struct(
        start.alias("start"),
        number.alias("template"),
        template["label"].alias("label"),
        F.round(F.aggregate(template["words"], F.lit(0.0), add_if_in_place), 9).alias(
            "score"
        ),
        has_phrases.alias("has_phrases"),
    )


def _typed_literal(value: list | dict, kind: str) -> Column:
    return nested_literal(value, DataType.fromDDL(kind))
