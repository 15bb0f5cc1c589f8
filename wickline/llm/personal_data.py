"""Information-theoretic sanitisation (Sánchez and Batet, 2016). No Python UDFs are used.

Regexes detect protected entities, such as a specific email address. Masking them is not enough, because the
surrounding words can re-identify them. How much a term t discloses about an entity e is estimated from the corpus:

    disclosure = PMI(e, t) / IC(e) = log(p(e | t) / p(e)) / log(1 / p(e))

The score is 0 for a term that is independent of the entity and 1 for a term that occurs only in its documents. In a
document containing the entity, a term over the threshold is replaced by its generalisation, or removed if that is
also over the threshold. A term that identifies the entity on its own is masked this way in every document.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    find_all,
    let,
    null_to_empty,
    restore_columns,
    stash_columns,
)
from wickline.llm.spans import running_max_end, find_match_spans, replace_spans
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive, with_pushdown_barrier
from wickline.workspace import checkpoint

MAX_DISCLOSURE = 0.9
MIN_SUPPORT = 1
CERTAINTY = 0.8
GENERALISED, REMOVED = "generalised", "removed"

_SALTS = 1024
_CIRCLES_PER_TASK = 256
# Order-independent fingerprint of a set of texts.
_CIRCLE = "struct(bit_xor(xxhash64(digest)), bit_xor(xxhash64(1, digest)))"
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}+"


class EntityType(NamedTuple):
    """A type of protected entity, defined as the leftmost matches of ``pattern`` that pass ``check``.

    ``clue`` is a substring of every match, used as a prefilter to skip texts that cannot match.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit]
        )

    reversed_digits = find_all(F.reverse(match), "[0-9]").cast("array<int>")
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value),
        F.lit(0),
        lambda total, value: total + value,
    )
    return F.length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time linear and stack
# depth constant on very long runs of letters or digits.
KINDS = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address, clue="."
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        clue="+",
    ),
)


def entity_type_from_list(name: str, entities: Iterable[str]) -> EntityType:
    """Build an entity type from a list of values, such as names, matched case-insensitively as whole words."""
    alternatives = (
        "|".join(map(re.escape, sorted(filter(None, entities), key=len, reverse=True)))
        or "(?!)"
    )
    return EntityType(
        name, f"(?iu)(?<!{_TERM_CHARACTER})(?:{alternatives})(?!{_TERM_CHARACTER})"
    )


def first_two_characters(term: Column) -> Column:
    """Generalise a term without a taxonomy. Keeps the region of a postcode: ``94110`` becomes ``94*``."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


class Policy(NamedTuple):
    """The entity types to protect and the disclosure threshold at which a term is masked.

    A term co-occurs with an entity if it appears anywhere in the same document. By default a single text is enough
    support, since a word that occurs nowhere else, such as a surname next to an address, is as identifying as the
    address itself. A higher ``min_support`` requires that many distinct texts, and so masks less.

    A revealing term is also masked where the entity is absent, if the two co-occur in multiple distinct texts and in
    at least a fraction ``certainty`` of the term's documents. Weaker evidence, such as a rare word in a few
    near-duplicates of one page, does not affect documents unrelated to the entity.
    """

    kinds: Sequence[EntityType] = KINDS
    max_disclosure: float = MAX_DISCLOSURE
    min_support: int = MIN_SUPPORT
    generalise: Callable[[Column], Column] = first_two_characters
    certainty: float = CERTAINTY


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``, each having a ``start``, ``end``, ``kind`` and ``replacement``.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then by the order of the policy's
    kinds, and spans of different kinds may overlap. The kind of a revealing term is ``generalised`` or ``removed``.
    A document with no entities or identifying terms, such as a null or empty one, has no spans.

    Cost is linear for long, partially overlapping lists, provided that a name occurs in the same lists as its address.
    A rare term whose set of texts matches no entity's is compared with every entity in those texts.
    """
    return _with_spans(docs.select("doc_id", *_input_columns()), policy).select(
        "doc_id", "spans"
    )


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return all rows with the detected spans in ``text`` replaced. Null texts and texts without spans are unchanged."""
    rows = _with_spans(
        stash_columns(docs, *_input_columns(), F.isnotnull("text").alias("has_text")),
        policy,
    )
    sanitised = F.when(
        F.size("spans") > 0, replace_spans(F.col("text"), F.col("spans"))
    ).when(F.col("has_text"), F.col("text"))
    return restore_columns(rows, docs, text=sanitised)


def compute_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Compute the ``disclosure`` of each hashed ``entity`` and ``term`` (or generalisation) pair with enough support.

    Each text yields the cross product of its entities and terms. Sanitising reaches the same decisions without
    enumerating every pair.
    """
    texts = docs.select(*_input_columns())
    entity_texts = _get_texts_with_entities(texts, policy)
    pairs = _count_pairs(
        _get_entity_mentions(entity_texts).join(
            _count_term_documents(texts, entity_texts, policy), "digest"
        )
    )
    supported = pairs.filter(F.col("support") >= policy.min_support)
    return supported.select(
        "entity",
        "term",
        "support",
        _disclosure_score(texts.count()).alias("disclosure"),
    )


def _input_columns() -> list[Column]:
    """Return a non-null ``text`` column and a ``salt`` that spreads duplicate texts across tasks."""
    return [
        null_to_empty("text").alias("text"),
        F.pmod(F.hash("doc_id"), F.lit(_SALTS)).alias("salt"),
    ]


def _extract_entities(text: Column, policy: Policy) -> Column:
    """Extract the spans of a text's protected entities, each with the ``order`` of its kind in the policy."""

    def extract_spans(order: int, kind: EntityType) -> Column:
        search_text = F.when(text.contains(kind.clue), text).otherwise("")
        matches = F.filter(
            find_match_spans(search_text, kind.pattern),
            lambda match: kind.check(match.value),
        )
        return F.transform(
            matches,
            lambda match: _span(
                match, order, F.lit(kind.name), F.lit(f"[{kind.name.upper()}]")
            ),
        )

    return F.concat(
        *(extract_spans(order, kind) for order, kind in enumerate(policy.kinds))
    )


def _span(match: Column, order: int, kind: Column, replacement: Column) -> Column:
    fields = {
        "start": match.start,
        "order": F.lit(order),
        "end": match["end"],
        "value": match.value,
    }
    fields |= {"kind": kind, "replacement": replacement}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _extract_terms(text: Column, policy: Policy) -> Column:
    """Extract a text's distinct lowercase terms and their generalisations."""
    terms = F.transform(
        F.array_distinct(find_all(text, _TERM)), lambda term: F.lower(term)
    )
    return let(
        terms,
        lambda originals: F.array_union(
            originals, F.transform(originals, lambda term: policy.generalise(term))
        ),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _get_texts_with_entities(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return each distinct text that contains ``entities``, with its number of ``copies`` and their ``salts``."""
    rows = with_pushdown_barrier(
        texts, "entities", _extract_entities(F.col("text"), policy)
    ).filter("size(entities) > 0")
    return checkpoint(
        _deduplicate_texts(rows.withColumn("digest", _digest(F.col("text"))))
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    first_value_aggs = {"text": "first(text)", "entities": "first(entities)"}
    return aggregate(
        rows,
        ["digest"],
        **first_value_aggs,
        copies="count(*)",
        salts="collect_set(salt)",
    )


def _get_entity_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return each text's entities, with their document frequency (``with_entity``) and ``longest`` text's digest.

    Entities that occur in exactly the same texts share a text set fingerprint (``circle``).
    """
    hashes = F.array_distinct(
        F.transform("entities", lambda span: F.xxhash64(span.kind, F.lower(span.value)))
    )
    rows = entity_texts.select(
        "digest", "copies", F.octet_length("text").alias("size"), hashes.alias("hashes")
    )
    rows = checkpoint(
        rows.selectExpr("digest", "copies", "size", "explode(hashes) AS entity")
    )
    longest_digest = "max(struct(size, digest)).digest"
    entities = aggregate(
        rows,
        ["entity"],
        with_entity="sum(copies)",
        longest=longest_digest,
        circle=_CIRCLE,
    )
    return look_up(
        rows.select("digest", "entity"),
        checkpoint(entities),
        ["entity"],
        spread_by="digest",
    )


def _count_term_documents(
    texts: DataFrame, entity_texts: DataFrame, policy: Policy
) -> DataFrame:
    """Explode ``entity_texts`` to one row per ``term``, with its corpus-wide document frequency (``with_term``)."""
    term = F.explode_outer(_extract_terms(F.col("text"), policy)).alias("term")
    text_terms = (
        derive(entity_texts, salt=f"pmod(hash(digest), {_SALTS})")
        .select("*", term)
        .drop("text", "entities", "salts")
    )
    doc_freqs = aggregate(texts.select(term), ["term"], with_term="count(*)")
    return text_terms.join(
        doc_freqs.join(text_terms.select("term", "salt").distinct(), "term"),
        ["term", "salt"],
    ).drop("salt")


def _count_pairs(rows: DataFrame) -> DataFrame:
    group_keys = ["entity", "with_entity", "longest", "term", "with_term"]
    return aggregate(rows, group_keys, together="sum(copies)", support="count(*)")


def _disclosure_score(n_docs: int) -> Column:
    """Compute PMI(e, t) / IC(e), estimating probabilities as fractions of all documents."""
    information = f"ln({n_docs} / with_entity)"
    return F.expr(
        f"coalesce(try_divide(ln(together / with_term) + {information}, {information}), 0D)"
    )


def _find_revealing_terms(
    texts: DataFrame, entity_texts: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return each text's ``digest`` with every ``term`` that discloses its entities, and the terms to mask globally.

    Exact pruning limits the number of pairs. A term whose document frequency exceeds an entity's ``reach`` cannot pass
    the threshold, and entities with the same ``circle`` need only one representative. Based on a single text, a term
    discloses most about that text's rarest entity. Based on several, its upper bound is the score for an entity that
    occurs in exactly those texts. The term is safe if that bound is below the threshold, and otherwise confirmed as
    revealing if such an entity exists. Only the remaining terms are paired with entities.
    """
    n_docs = texts.count()
    is_risky = (_disclosure_score(n_docs) >= policy.max_disclosure) & (
        F.col("support") >= policy.min_support
    )
    is_certain = (F.col("support") > 1) & (
        F.col("together") / F.col("with_term") >= policy.certainty
    )
    max_doc_freq = (
        F.col("with_entity")
        * F.pow(n_docs / F.col("with_entity"), 1 - policy.max_disclosure)
        * (1 + 1e-9)
    )
    entity_groups = aggregate(
        _get_entity_mentions(entity_texts),
        ["digest", "circle", "with_entity", "longest"],
        entity="min(entity)",
    )
    mentions = checkpoint(entity_groups.withColumn("reach", max_doc_freq))
    n_slices = f"ceil(count(*) / {_CIRCLES_PER_TASK})"
    text_bounds = aggregate(
        mentions,
        ["digest"],
        with_entity="min(with_entity)",
        reach="max(reach)",
        slices=n_slices,
    )
    terms = _count_term_documents(
        texts, entity_texts.join(text_bounds, "digest"), policy
    )
    terms = checkpoint(terms.filter("with_term <= reach").drop("reach"))
    single_text_hits = derive(terms, together="copies", support="1").filter(is_risky)

    upper_bounds = aggregate(
        terms,
        ["term", "with_term"],
        together="sum(copies)",
        support="count(*)",
        circle=_CIRCLE,
    )
    candidates = derive(upper_bounds, with_entity="together").filter(
        is_risky & (F.col("support") > 1)
    )
    matched = candidates.join(
        mentions.selectExpr("circle", "true AS is_settled").distinct(), "circle", "left"
    )
    term_flags = checkpoint(
        matched.select("term", "is_settled", is_certain.alias("is_certain")).fillna(
            False
        )
    )
    flagged_terms = look_up(
        terms.drop("with_entity"), term_flags, ["term"], spread_by="digest"
    )

    sliced_mentions = mentions.join(text_bounds.select("digest", "slices"), "digest")
    pair_hits, risky_pairs = _find_risky_pairs(
        sliced_mentions, checkpoint(flagged_terms.filter("NOT is_settled")), is_risky
    )
    hits = (
        rows.select("digest", "term")
        for rows in (single_text_hits, flagged_terms.filter("is_settled"), pair_hits)
    )
    global_terms = (
        term_flags.filter("is_settled AND is_certain")
        .select("term")
        .union(risky_pairs.filter(is_certain).select("term"))
    )
    return reduce(DataFrame.union, hits), checkpoint(global_terms.distinct())


def _find_risky_pairs(
    mentions: DataFrame, terms: DataFrame, is_risky: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` and ``term`` of each text containing a risky entity-term pair, and the pairs themselves.

    A pair found in several texts must occur outside the entity's longest text, so that text only needs a lookup.
    A text with many entity groups is split into ``slices``, each handled by a separate task.
    """
    entities = derive(
        mentions.filter("digest != longest"), slice="pmod(entity, slices)"
    ).drop("slices")
    pairs = entities.join(
        derive(terms, slice="explode(sequence(0, slices - 1))"), ["digest", "slice"]
    )
    pairs = pairs.filter("with_term <= reach")
    longest_text_terms = terms.selectExpr("digest AS longest", "term", "copies")
    pair_counts = _count_pairs(pairs).join(
        longest_text_terms, ["longest", "term"], "left"
    )
    pair_counts = derive(
        pair_counts,
        together="together + coalesce(copies, 0)",
        support="support + int(copies IS NOT NULL)",
    )
    risky_pairs = checkpoint(pair_counts.filter(is_risky))
    joined = look_up(
        pairs.select("digest", "entity", "term"),
        risky_pairs,
        ["entity", "term"],
        spread_by="digest",
    )
    other_text_hits = joined.filter("longest IS NOT NULL").select("digest", "term")
    return (
        other_text_hits.union(
            risky_pairs.filter("copies IS NOT NULL").select("longest", "term")
        ),
        risky_pairs,
    )


def _with_spans(rows: DataFrame, policy: Policy) -> DataFrame:
    """Add ``spans`` to rows with ``_input_columns``. Patterns run once, and spans are built once per distinct text."""
    keyed = rows.withColumn("digest", _digest(F.col("text")))
    texts = keyed.select("digest", "text", "salt")
    texts_to_mask = _get_texts_with_entities(texts.drop("digest"), policy)
    term_hits, global_terms = _find_revealing_terms(texts, texts_to_mask, policy)
    if not global_terms.isEmpty():
        all_terms = texts.select(
            "digest",
            F.explode_outer(_extract_terms(F.col("text"), policy)).alias("term"),
        )
        global_hits = checkpoint(
            _filter_by_keys(all_terms, global_terms, spread_by="digest")
            .select("digest", "term")
            .distinct()
        )
        extra_digests = checkpoint(
            global_hits.select("digest")
            .distinct()
            .join(texts_to_mask, "digest", "left_anti")
        )
        no_entities = F.array().cast(texts_to_mask.schema["entities"].dataType)
        extra_texts = _deduplicate_texts(
            _filter_by_keys(texts, extra_digests, spread_by="salt").withColumn(
                "entities", no_entities
            )
        )
        texts_to_mask = texts_to_mask.union(extra_texts)
        term_hits = term_hits.union(global_hits)

    revealing_terms = aggregate(
        term_hits, ["digest"], revealing="sort_array(collect_set(term))"
    )
    spans = F.transform(
        _all_spans(policy), lambda span: span.dropFields("order", "value")
    ).alias("spans")
    text_spans = checkpoint(
        texts_to_mask.join(revealing_terms, "digest", "left").select(
            "digest", "salts", spans
        )
    )
    joined = keyed.join(
        text_spans.selectExpr("digest", "explode(salts) AS salt", "spans"),
        ["digest", "salt"],
        "left",
    )
    return derive(joined, spans="coalesce(spans, array())")


def _filter_by_keys(rows: DataFrame, keys: DataFrame, spread_by: str) -> DataFrame:
    return look_up(
        rows, derive(keys, is_listed="true"), keys.columns, spread_by
    ).filter("is_listed")


def _all_spans(policy: Policy) -> Column:
    """Return the spans of a text's entities and of any ``revealing`` terms not already covered by an entity."""
    revealing_terms = F.col("revealing")
    term_order = len(policy.kinds)

    def build_term_span(match: Column) -> Column:
        generalised = policy.generalise(F.lower(match.value))
        is_safe = ~_sorted_array_contains(revealing_terms, generalised)
        kind = F.when(is_safe, GENERALISED).otherwise(REMOVED)
        return _span(
            match,
            term_order,
            kind,
            F.when(is_safe, generalised).otherwise(f"[{REMOVED.upper()}]"),
        )

    def drop_covered_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: (span["order"] < term_order)
                | (span["end"] > max_ends[index]),
            )

        return let(running_max_end(spans), filter_spans)

    search_text = F.when(revealing_terms.isNotNull(), F.col("text")).otherwise("")
    terms = F.filter(
        find_match_spans(search_text, _TERM),
        lambda match: _sorted_array_contains(revealing_terms, F.lower(match.value)),
    )
    return let(
        F.sort_array(F.concat("entities", F.transform(terms, build_term_span))),
        drop_covered_terms,
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search version of ``array_contains``, since an address list has many terms and many revealing ones."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.pow(2, exponent).cast("int")
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        exponents = F.sequence(F.log2(F.size(sorted_array) + 0.5).cast("int"), F.lit(0))
        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    return let(value, binary_search)
