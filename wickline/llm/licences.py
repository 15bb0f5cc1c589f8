"""Licence detection using a positional inverted index of rare words. Uses no Python UDFs and never shuffles text.

The first pass computes the IDF of each template word. Each template is then indexed by its highest-IDF words and
their positions. In the second pass, each indexed word in a document generates candidate start positions, which are
deduplicated by template and start. A candidate matches if its key phrases appear verbatim and an in-order word
alignment covers enough of the template's total IDF weight.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import ascii_lower, find_all, let, null_to_empty
from wickline.llm.licence_templates import NAMES, NOTICES, Template

MIN_SCORE = 0.7
MAX_DRIFT = 3

# After ASCII lowercasing, a word is a sequence of digits, a-z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEGMENTS_TYPE = "array<struct<words array<string>, place int, drift int, weight double, is_key boolean>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    min_score: float = MIN_SCORE,
    slack: int = MAX_DRIFT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, licence ``matches``, distinct ``labels`` and best ``score``.

    Each match holds the ``template`` index, the zero-based ``word`` position of its first key phrase, a ``score``
    and a ``label``. The score is the IDF-weighted fraction of template words matched in order. To allow for
    accumulated edits, a word may drift from its expected position by ``slack`` words, plus one for each word between
    it and the first key phrase. All matches scoring at least ``min_score`` are returned, including overlapping ones.
    A match contributes no label if its template is a prefix of a longer one matched at the same position, so
    CC BY-NC is not labelled CC BY. Documents with no matches, including null or empty ones, have no labels and score 0.
    """
    tokens = find_all(ascii_lower(null_to_empty("text")), _WORD)
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = _inverse_document_frequencies(docs.select(tokens.alias("words")), vocabulary)
    weighted_templates = [
        _build_weighted_template(template, idf, slack) for template in templates
    ]
    postings = build_rare_word_index(
        [template["entries"] for template in weighted_templates], min_score
    )

    words = F.col("words")
    templates_col = _typed_literal(
        weighted_templates,
        f"array<struct<label string, anchor int, pieces {_SEGMENTS_TYPE}>>",
    )
    candidates = _candidates(words, postings, weighted_templates)
    verified = F.transform(
        candidates, lambda candidate: _verify_candidate(candidate, templates_col, words)
    )
    matches = _deduplicate_by_key(
        F.filter(verified, lambda match: match.score >= min_score), "template", "word"
    )
    tokenized_df = docs.select("doc_id", tokens.alias("words"))
    matched_df = tokenized_df.select(
        "doc_id", F.size(words).cast("long").alias("n_words"), matches.alias("matches")
    )
    labels = F.array_sort(
        F.array_distinct(
            _keep_most_specific(F.col("matches"), weighted_templates).label
        )
    )
    return matched_df.withColumns(
        {"labels": labels, "score": F.expr("coalesce(array_max(matches.score), 0D)")}
    )


def build_rare_word_index(
    templates: Sequence[Sequence[dict]], min_score: float
) -> dict[str, list[dict]]:
    """Index each template's rarest words until its unindexed words alone cannot reach ``min_score``."""
    postings = defaultdict(list)
    for template_idx, entries in enumerate(templates):
        total_weight = unindexed_weight = sum(entry["weight"] for entry in entries)
        for entry in sorted(entries, key=lambda entry: -entry["weight"]):
            if unindexed_weight >= (min_score - 1e-9) * total_weight:
                postings[entry["word"]].append(
                    {"template": template_idx, "place": entry["place"]}
                )
                unindexed_weight -= entry["weight"]
    return postings


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _inverse_document_frequencies(
    df: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute each vocabulary word's IDF. The empty string, never a valid word, is a sentinel that counts documents."""
    terms = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    counts = dict(
        df.select(F.explode(F.array_append(terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_weighted_template(
    template: Template, idf: Mapping[str, float], slack: int
) -> dict:
    """Split a template into words (``entries``) and segments (``pieces``), each with a position, weight and max drift.

    A segment is a key phrase or a single non-key word, matched as a unit. ``anchor`` indexes the first key phrase.
    """
    segments, position = [], 0
    for index, part in enumerate(re.split("[{}]", template.text)):
        is_key = index % 2 == 1
        for tokens in filter(
            None, [_tokenize(part)] if is_key else [[word] for word in _tokenize(part)]
        ):
            segments.append(
                {
                    "words": tokens,
                    "place": position,
                    "weight": sum(idf[word] for word in tokens),
                    "is_key": is_key,
                }
            )
            position += len(tokens)
    anchor = next((segment for segment in segments if segment["is_key"]), None)
    if anchor is None:
        raise ValueError(f"the template for {template.label} has no key phrase")
    for segment in segments:
        first, second = sorted([segment, anchor], key=lambda x: x["place"])
        segment["drift"] = (
            0
            if segment is anchor
            else slack + second["place"] - first["place"] - len(first["words"])
        )
    entries = [
        {
            "word": word,
            "place": word_position,
            "drift": segment["drift"],
            "weight": idf[word],
        }
        for segment in segments
        for word_position, word in enumerate(segment["words"], segment["place"])
    ]
    return {
        "label": template.label,
        "entries": entries,
        "pieces": segments,
        "anchor": segments.index(anchor),
    }


def _typed_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _candidates(
    words: Column, postings: Mapping[str, list[dict]], templates: Sequence[dict]
) -> Column:
    """Generate distinct (template, start) candidates from a document's indexed words, allowing for drift."""

    def allowed_positions(posting: dict) -> range:
        drift = templates[posting["template"]]["entries"][posting["place"]]["drift"]
        return range(posting["place"] - drift, posting["place"] + drift + 1)

    expanded_postings = {
        word: [
            posting | {"place": position}
            for posting in posting_list
            for position in allowed_positions(posting)
        ]
        for word, posting_list in postings.items()
    }
    index = _typed_literal(
        expanded_postings, "map<string, array<struct<template int, place int>>>"
    )

    def look_up_candidates(word: Column, position: Column) -> Column:
        def to_candidate(posting: Column) -> Column:
            return F.struct(
                posting.template.alias("template"),
                (position - posting.place).alias("start"),
            )

        return F.when(word.isin(list(postings)), F.transform(index[word], to_candidate))

    return _deduplicate_by_key(
        F.flatten(F.array_compact(F.transform(words, look_up_candidates))),
        "template",
        "start",
    )


def _verify_candidate(candidate: Column, templates: Column, words: Column) -> Column:
    """Align and score a candidate, anchored at its first key phrase. The score is null if a key phrase is missing."""
    template = templates[candidate.template]
    anchor = template.pieces[template.anchor]

    def matches_at(segment: Column, position: Column) -> Column:
        doc_words = F.transform(
            segment.words, lambda _, index: F.get(words, position + index)
        )
        return doc_words == segment.words

    def make_alignment(end: Column, weight: Column) -> Column:
        return F.struct(end.alias("end"), weight.alias("weight"))

    def extend_alignments(alignments: Column, segment: Column) -> Column:
        """Extend the best preceding alignment at each occurrence of the segment. Key phrases cannot be skipped."""

        def extend_at(position: Column) -> Column:
            preceding = F.filter(
                alignments, lambda alignment: alignment["end"] <= position
            )
            return make_alignment(
                position + F.size(segment.words),
                F.array_max(preceding.weight) + segment.weight,
            )

        expected = candidate.start + segment.place
        positions = F.filter(
            F.sequence(expected - segment.drift, expected + segment.drift),
            lambda i: matches_at(segment, i),
        )
        return F.concat(
            F.filter(alignments, lambda _: ~segment.is_key),
            F.transform(positions, extend_at),
        )

    final_alignments = F.aggregate(
        template.pieces,
        F.array(make_alignment(F.lit(0), F.lit(0.0))),
        extend_alignments,
    )
    total_weight = F.aggregate(
        template.pieces, F.lit(0.0), lambda acc, segment: acc + segment.weight
    )
    match = F.struct(
        candidate.template.alias("template"),
        (candidate.start + anchor.place).cast("long").alias("word"),
        (F.array_max(final_alignments.weight) / total_weight).alias("score"),
        template.label.alias("label"),
    )
    return F.when(matches_at(anchor, candidate.start + anchor.place), match)


def _keep_most_specific(matches: Column, templates: Sequence[dict]) -> Column:
    """Drop matches whose template is a strict prefix of another template matched at the same position."""
    template_tokens = [
        [entry["word"] for entry in template["entries"]] for template in templates
    ]
    extensions = [
        [
            i
            for i, other in enumerate(template_tokens)
            if other != prefix == other[: len(prefix)]
        ]
        for prefix in template_tokens
    ]
    extensions_col = _typed_literal(extensions, "array<array<int>>")

    def drop_prefix_matches(sorted_matches: Column) -> Column:
        def is_most_specific(match: Column, index: Column) -> Column:
            # Each template matches at most once per position, so this window covers all matches at this position.
            window = F.slice(
                sorted_matches,
                F.greatest(index + 1 - len(templates), F.lit(1)),
                2 * len(templates),
            )
            templates_at_position = F.filter(
                window, lambda other: other.word == match.word
            ).template
            return ~F.arrays_overlap(
                templates_at_position, extensions_col[match.template]
            )

        return F.filter(sorted_matches, is_most_specific)

    def to_sort_key(match: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("word", "template", "label"))
        )

    return let(F.sort_array(F.transform(matches, to_sort_key)), drop_prefix_matches)


def _deduplicate_by_key(structs: Column, *key_fields: str) -> Column:
    """Sort the structs and keep the last one per key. ``key_fields`` must be the leading struct fields.

    Sorting avoids the quadratic pairwise comparison of ``array_distinct``.
    """

    def keep_last_per_key(sorted_structs: Column) -> Column:
        def is_last_for_key(item: Column, index: Column) -> Column:
            key, next_key = (
                F.array(*(x[name] for name in key_fields))
                for x in (item, F.get(sorted_structs, index + 1))
            )
            return key != next_key

        return F.filter(sorted_structs, is_last_for_key)

    return let(F.sort_array(structs), keep_last_per_key)
