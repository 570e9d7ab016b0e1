"""Removing personal data, and the words that would give it away, in built-in functions.

Email and IP addresses, card numbers and phone numbers are the protected entities. Masking one is
of little use if a name beside it identifies it just as well. Following Sánchez and Batet (2016), a
term discloses an entity by the share of the entity's information content that their pointwise
mutual information makes up::

    disclosure = log(p(entity | term) / p(entity)) / -log(p(entity))

That is 1 if the term occurs only in documents that hold the entity, and 0 if it says nothing about
it. The probabilities are shares of all documents, each read whole. In the documents that hold an
entity, the terms above one threshold are generalized to their class, and those above a higher one
are removed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import contains_sorted, find_all, let, replace_spans
from tallyhouse.operators.joins import HotKeySample, fits_broadcast, lookup
from tallyhouse.operators.staging import stage, temporary_stages

GENERALIZED, REMOVED = "generalized", "removed"

_TERM = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class RedactionPolicy:
    """When a term counts as disclosing.

    Any meeting with an entity may be chance, so ``discount`` is taken off the number of documents
    that hold both (absolute discounting). That weighs on a single meeting and hardly on many.
    """

    generalize_from: float = 0.9
    remove_from: float = 0.98
    discount: float = 0.25


class _Detector(NamedTuple):
    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    #: A pattern that is cheaper to look for and that every match contains.
    clue: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_digits(value)).between(12, 19) & (checksum % 10 == 0)


# Possessive loops and the guards on where a match may begin keep long runs of letters or digits
# from costing quadratic time or overflowing the stack. They do not change what matches.
_DETECTORS = (
    _Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "@",
    ),
    _Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, r"[0-9]\.[0-9]"
    ),
    _Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card, "[0-9]"),
    _Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
        r"\+",
    ),
)

ENTITY_KINDS = tuple(detector.kind for detector in _DETECTORS)
KINDS = (*ENTITY_KINDS, GENERALIZED, REMOVED)


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """For each row: ``doc_id`` and the ``spans`` of its ``text`` that must not be published.

    A span has ``start`` and ``end`` in code points, its ``kind`` and its ``value``. Spans are
    ordered by start and then as in ``KINDS``; those of different kinds may overlap. A text without
    an entity has none, and neither has a null or empty one. Ids, null or repeated, play no part,
    other columns are ignored, and an empty table gives no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans"
    )


def sanitize(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Every row with all its columns, and the spans of :func:`find_personal_data` replaced.

    An entity becomes a mark such as ``[EMAIL]``, a generalized term ``[NAME]``, ``[NUMBER]`` or
    ``[WORD]``, and a removed term nothing. A ``length_column`` gets the new number of characters.
    Rows without spans, those with a null text among them, stay exactly as they are.
    """

    def replacement(span: Column) -> Column:
        return (
            F.when(span.kind == REMOVED, "")
            .when(
                span.kind != GENERALIZED,
                F.concat(F.lit("["), F.upper(span.kind), F.lit("]")),
            )
            .when(span.value.rlike(r"^\p{N}"), "[NUMBER]")
            .when(span.value.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )

    text = replace_spans(F.col("row.text"), F.col("spans"), replacement)
    row = F.col("row").withField("text", text)
    if length_column:
        kind = docs.schema[length_column].dataType
        row = let(
            row, lambda row: row.withField(length_column, F.length(row.text).cast(kind))
        )
    cleaned = F.when(F.size("spans") > 0, row).otherwise(F.col("row"))
    return _with_spans(docs, policy).select(F.inline(F.array(cleaned)))


def _with_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Each whole ``row`` of ``docs`` beside its ``spans``."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    matched = lookup(
        rows, _find_terms_to_redact(docs, policy), "text_key", wide_rows=True
    )
    text = F.col("row.text")

    def with_terms(entities: Column) -> Column:
        terms = F.when(
            F.col(REMOVED).isNotNull(), _find_term_spans(text, entities)
        ).otherwise(F.array())
        return F.sort_array(F.concat(entities, terms))

    spans = let(_detect_entities(text), with_terms)
    spans = F.transform(spans, lambda span: span.dropFields("order"))
    return matched.select("row", spans.alias("spans"))


def _find_term_spans(text: Column, entities: Column) -> Column:
    """The spans of the row's terms to hide, except those that its ``entities`` cover already."""

    def listed(terms: Column, kind: str) -> Column:
        return _tag_spans(
            F.filter(terms, lambda span: contains_sorted(F.col(kind), span.value)), kind
        )

    def places(span: Column) -> Column:
        return F.sequence(span.start, span.end - 1)

    def sticks_out(span: Column, covered: Column) -> Column:
        return F.exists(places(span), lambda place: ~contains_sorted(covered, place))

    found = let(
        find_all(text, F.lit(_TERM)),
        lambda terms: F.concat(listed(terms, GENERALIZED), listed(terms, REMOVED)),
    )
    covered = F.sort_array(F.flatten(F.transform(entities, places)))
    return let(
        covered, lambda covered: F.filter(found, lambda span: sticks_out(span, covered))
    )


def _detect_entities(text: Column) -> Column:
    def detect(detector: _Detector) -> Column:
        found = find_all(text, F.lit(detector.pattern))
        valid = _tag_spans(
            F.filter(found, lambda span: detector.is_valid(span.value)), detector.kind
        )
        return F.when(text.rlike(detector.clue), valid).otherwise(F.array())

    return F.when(text.rlike("[0-9@]"), F.concat(*map(detect, _DETECTORS))).otherwise(
        F.array()
    )


def _tag_spans(spans: Column, kind: str) -> Column:
    def described(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            F.lit(KINDS.index(kind)).alias("order"),
            span.end.alias("end"),
            F.lit(kind).alias("kind"),
            span.value.alias("value"),
        )

    return F.transform(spans, described)


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), 0))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """For each document that holds an entity: its ``text_key``, ``entities`` and ``terms``."""

    def identity(span: Column) -> Column:
        is_number = span.kind.isin("card", "phone")
        return F.xxhash64(
            span.kind,
            F.when(is_number, _digits(span.value)).otherwise(F.lower(span.value)),
        )

    def described(spans: Column) -> Column:
        entities = F.array_distinct(F.transform(spans, identity)).alias("entities")
        return F.when(
            F.size(spans) > 0,
            F.array(F.struct(entities, _extract_terms(F.col("text")).alias("terms"))),
        )

    found = docs.select(
        F.xxhash64("text").alias("text_key"),
        let(_detect_entities(F.col("text")), described).alias("mentions"),
    )
    # An inner explode would add a filter that searches every text a second time.
    return found.select("text_key", F.inline_outer("mentions")).filter(
        "entities IS NOT NULL"
    )


def _entity_documents(mentions: DataFrame) -> DataFrame:
    """Each ``text_key`` and its number of ``copies``, beside each ``entity`` and its ``entity_docs``.

    Entities in the very same documents have the same scores, so one stands for them all. That keeps
    a directory from pairing each of its addresses with each of its names.
    """
    each = mentions.selectExpr("text_key", "explode(entities) AS entity")
    held = stage(each.groupBy("text_key", "entity").agg(F.count("*").alias("copies")))
    entities = stage(
        held.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_docs"),
            F.bit_xor("text_key").alias("texts_key"),
        )
        .groupBy("entity_docs", "texts_key")
        .agg(F.min("entity").alias("entity"))
        .drop("texts_key")
    )
    return lookup(held, entities, "entity", "inner")


def _find_terms_to_redact(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """For each ``text_key`` with disclosing terms, staged: those to generalize and remove, sorted."""
    # One more document than there are keeps the content of an entity that is in all above zero.
    content = F.ln((docs.count() + 1) / F.col("entity_docs"))

    def disclosure(pair_docs: Column) -> Column:
        return 1 + F.ln((pair_docs - policy.discount) / F.col("term_docs")) / content

    with temporary_stages() as keep:
        # No pair is in more documents than its term or its entity, so this loses no disclosing one.
        at_best = disclosure(F.least("term_docs", "entity_docs"))
        meetings = stage(
            _entity_term_cooccurrences(docs)
            .filter(at_best >= policy.generalize_from)
            .distinct()
        )
        disclosing = stage(
            meetings.groupBy("entity", "entity_docs", "term", "term_docs")
            .agg(F.sum("copies").alias("pair_docs"))
            .select(
                "entity", "term", disclosure(F.col("pair_docs")).alias("disclosure")
            )
            .filter(F.col("disclosure") >= policy.generalize_from)
        )
        by_text = (
            lookup(meetings, disclosing, ["entity", "term"], "inner")
            .groupBy("text_key", "term")
            .agg((F.max("disclosure") >= policy.remove_from).alias("is_removed"))
            .groupBy("text_key")
            .agg(
                F.expr(
                    f"sort_array(collect_list(term) FILTER (WHERE NOT is_removed)) AS {GENERALIZED}"
                ),
                F.expr(
                    f"sort_array(collect_list(term) FILTER (WHERE is_removed)) AS {REMOVED}"
                ),
            )
        )
        return keep(stage(by_text))


def _entity_term_cooccurrences(docs: DataFrame) -> DataFrame:
    """The rows of :func:`_holders` beside each ``term`` of their documents and its ``term_docs``."""
    mentions = stage(_extract_mentions(docs))
    uses = mentions.selectExpr("text_key", "explode(terms) AS term")
    frequencies = stage(
        _document_frequencies(docs, stage(uses.select("term").distinct()))
    )
    sample = HotKeySample(uses, "term", "text_key")
    counted = lookup(uses, frequencies, "term", "inner", sample)
    return lookup(
        counted, stage(_entity_documents(mentions)), "text_key", "inner", sample
    )


def _document_frequencies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The number of documents in the whole corpus, ``term_docs``, for each ``term`` that is wanted."""
    uses = docs.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    if fits_broadcast(wanted, wide_rows=True):
        uses = uses.join(F.broadcast(wanted), "term", "semi")
    return (
        uses.groupBy("term")
        .agg(F.count("*").alias("term_docs"))
        .join(wanted, "term", "semi")
    )
