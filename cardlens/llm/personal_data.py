"""Sanitising personal data by information content, with built-in functions only.

Masking an identifier is not enough where the words around it give it away. Following Sánchez and
Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), a term t
discloses the share ``PMI(c; t) / IC(c)`` of a protected entity c, where ``IC(c) = -log P(c)``. The
probabilities are shares of the documents of the whole corpus. A term that discloses too much is
generalised to its first characters, or removed if those still disclose too much.

The entities are the identifiers in the corpus. Texts that hold one are stored once however many
copies they have. An entity is counted with the terms of its whole texts. The pairs stay few because
most terms are too common to disclose enough even if they stood in all of the entity's documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import let, extract_matches, prefix_scan, to_utf8_bytes
from cardlens.llm.identifiers import (
    IDENTIFIERS,
    find_identifiers,
    may_contain_identifier,
)
from cardlens.llm.spans import extract_gaps, kind_tag, find_match_spans, replace_spans
from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import measure, write_out
from cardlens.operators.skew import balanced_join

_TERM = r"[\p{L}\p{N}]++"
_PAIR_KEYS = ["entity", "form"]


@dataclass(frozen=True)
class RedactionPolicy:
    """When a term gives an entity away.

    A term and an entity occur together if a text has both, however far apart. The term is hidden if
    it discloses ``max_disclosure`` of the entity or more. A pair seen in fewer than ``min_texts``
    different texts may be chance, so its score is smoothed: each missing text counts as half a
    document with the term but without the entity. A generalised term keeps ``kept_characters``.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    kept_characters: int = 3

    def generalised(self, term: Column) -> Column:
        """The first characters of a term and a star; null if that would hide nothing."""
        start = F.substring(term, 1, self.kept_characters)
        return F.when(start != term, F.concat(start, F.lit("*")))

    def forms(self, terms: Column) -> Column:
        """The distinct lower-cased terms and their generalisations."""

        def with_general(lowered: Column) -> Column:
            general = F.transform(
                lowered, lambda term: F.coalesce(self.generalised(term), term)
            )
            return F.array_union(lowered, general)

        return let(
            F.transform(F.array_distinct(terms), lambda term: F.lower(term)),
            with_general,
        )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text: str = "text",
    output: str = "personal_data",
) -> DataFrame:
    """Add the ``spans`` to hide ``(kind, start, end, replacement)``, and the sanitised ``text``.

    The kinds are those of the identifiers, ``generalised`` and ``removed``; spans are sorted by
    start and then in that order. A term that gives away an identifier is hidden throughout every
    text that holds the identifier. A text without identifiers, a null or empty one too, stays as it
    is. Repeated rows count in the probabilities, but as one text towards ``min_texts``. Other odd
    input is treated as the package describes.
    """
    digest = F.unhex(F.sha2(to_utf8_bytes(text), 256))
    corpus = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    holders = write_out(_find_texts_with_identifiers(corpus))
    revealing = _find_quasi_identifiers(holders, corpus, policy)

    key = unique_column_name("digest", docs)
    spans = measure(_spans(holders, revealing, policy).toDF(key, output), write_out)
    marked = balanced_join(
        docs.withColumn(key, digest).drop(output), spans, [key], "left"
    )
    found = F.coalesce(output, F.array())
    cleaned = replace_spans(F.col(text), found, lambda span: span["replacement"])
    result = F.struct(found.alias("spans"), cleaned.alias("text"))
    return marked.withColumn(output, result).drop(key)


def _find_texts_with_identifiers(corpus: DataFrame) -> DataFrame:
    """Each distinct text with identifiers: its ``copies``, and the ``identifiers``."""
    candidates = corpus.where(may_contain_identifier(F.col("text")))
    # The generator keeps the filter from searching the text a second time.
    found = F.explode(F.array(find_identifiers(F.col("text"))))
    holding = candidates.withColumn("identifiers", found).where(
        F.size("identifiers") > 0
    )
    return holding.groupBy(holding.columns).agg(F.count("*").alias("copies"))


def _entity_key(identifier: Column) -> Column:
    return F.concat_ws(":", identifier["kind"], identifier["value"])


def _extract_entities(
    holders: DataFrame, documents: int, policy: RedactionPolicy
) -> DataFrame:
    """Each text's ``digest`` with each ``entity``, which is in ``with_entity`` documents.

    A form in more than ``max_with_form`` documents cannot give the entity away. Entities that stand
    in the very same texts score alike, so one stands for all, and a directory is not squared.
    """
    own_entities = F.explode(F.array_distinct(F.transform("identifiers", _entity_key)))
    named = holders.select("digest", "copies", own_entities.alias("entity"))
    own_texts = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(2)]
    )
    counted = named.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), own_texts.alias("own_texts")
    )
    chosen = counted.groupBy("own_texts", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    held = balanced_join(
        named.drop("copies"), measure(chosen.drop("own_texts")), ["entity"]
    )
    leeway = F.pow(documents / F.col("with_entity"), 1 - policy.max_disclosure)
    return held.withColumn("max_with_form", F.ceil(F.col("with_entity") * leeway))


def _find_rare_terms(
    holders: DataFrame, entities: DataFrame, corpus: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each holder with each ``form`` whose ``with_form`` is low enough for one of its entities."""
    whole = policy.forms(extract_matches("text", _TERM))
    # An identifier may begin or end within a term. The rest is then a term of that text too.
    outside = F.array_join(extract_gaps(F.col("text"), F.col("identifiers")), " ")
    rests = F.array_except(policy.forms(extract_matches(outside, _TERM)), "whole")
    bounds = entities.groupBy("digest").agg(F.max("max_with_form").alias("bound"))
    texts = write_out(
        holders.join(bounds, "digest")
        .withColumn("whole", whole)
        .select("digest", "copies", "bound", "whole", rests.alias("rests"))
    )
    own_forms = F.explode(F.concat("whole", "rests")).alias("form")
    own = texts.select("digest", "copies", "bound", own_forms)
    counted = (
        corpus.select(F.explode(whole).alias("form"), F.lit(1).alias("copies"))
        .unionByName(texts.select(F.explode("rests").alias("form"), "copies"))
        .unionByName(own.select("form", "bound"), allowMissingColumns=True)
        .groupBy("form")
        .agg(F.sum("copies").alias("with_form"), F.max("bound").alias("bound"))
    )
    is_rare = F.col("with_form") <= F.col("bound")
    rare = measure(counted.where(is_rare).drop("bound"), write_out)
    return balanced_join(own, rare, ["form"]).where(is_rare).drop("bound")


def _find_quasi_identifiers(
    holders: DataFrame, corpus: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each text's ``digest`` with each ``form`` that gives away one of its entities."""
    documents = corpus.count()
    entities = measure(_extract_entities(holders, documents, policy), write_out)
    forms = measure(
        _find_rare_terms(holders, entities.frame, corpus, policy), write_out
    )
    paired = balanced_join(forms, entities, ["digest"])
    together = paired.where(F.col("with_form") <= F.col("max_with_form"))
    counted = together.groupBy(*_PAIR_KEYS, "with_entity", "with_form").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("with_both")
    )
    missing_texts = F.greatest(policy.min_texts - F.col("texts"), F.lit(0))
    entity_given_form = F.col("with_both") / (F.col("with_form") + missing_texts / 2)
    # An entity that is in every document has no information to disclose.
    information = F.log(documents / F.col("with_entity"))
    mutual_information = information + F.log(entity_given_form)
    risky = counted.where(
        F.try_divide(mutual_information, information) >= policy.max_disclosure
    )
    revealing = balanced_join(
        together, measure(risky.select(_PAIR_KEYS), write_out), _PAIR_KEYS, "left_semi"
    )
    return write_out(revealing.select("digest", "form").distinct())


def _spans(
    holders: DataFrame, revealing: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Each holder's ``digest`` with all its spans. The joins are per text, so no key is hot."""
    terms = (
        holders.join(revealing.select("digest").distinct(), "digest", "left_semi")
        .select(
            "digest",
            F.inline(_terms_outside_identifiers(F.col("text"), F.col("identifiers"))),
        )
        .withColumn("form", F.lower("value"))
        .join(revealing, ["digest", "form"], "left_semi")
        .withColumn("form", F.coalesce(policy.generalised(F.col("form")), "form"))
        .join(revealing.withColumn("unsafe", F.lit(True)), ["digest", "form"], "left")
    )
    general = F.when(F.isnull("unsafe"), policy.generalised(F.col("value")))
    term_span = F.struct(
        "start",
        F.lit(len(IDENTIFIERS)).alias("kind_no"),
        "end",
        F.when(general.isNull(), "removed").otherwise("generalised").alias("kind"),
        general.alias("value"),
    )
    added = terms.groupBy("digest").agg(F.collect_list(term_span).alias("terms"))

    def described(span: Column) -> Column:
        replacement = F.when(span["kind"] == "generalised", span["value"]).otherwise(
            kind_tag(span)
        )
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.struct(*fields, replacement.alias("replacement"))

    both = F.sort_array(F.concat("identifiers", F.coalesce("terms", F.array())))
    return holders.join(added, "digest", "left").select(
        "digest", F.transform(both, described)
    )


def _terms_outside_identifiers(text: Column, identifiers: Column) -> Column:
    """The ``(start, end, value)`` of the terms outside all identifiers."""

    def in_gap(gap: Column, offset: Column) -> Column:
        return F.transform(
            find_match_spans(gap, _TERM),
            lambda term: F.struct(
                (term["start"] + offset).alias("start"),
                (term["end"] + offset).alias("end"),
                term["value"].alias("value"),
            ),
        )

    offsets = F.array_prepend(prefix_scan(identifiers["end"], F.greatest), 0)
    return F.flatten(F.zip_with(extract_gaps(text, identifiers), offsets, in_gap))
