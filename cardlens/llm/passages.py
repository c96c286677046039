"""Deduplicate passages across a corpus using sliding windows of sentences (Raffel et al., 2020).

Tasks hash spans of consecutive sentences in each text. Only hashes and offsets are joined across
the corpus: a count identifies duplicate hashes, and the lowest document key marks the first
occurrence. Every sentence covered by a later occurrence is then removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import document_key, let, prefix_scan, text_or_empty
from cardlens.llm.sentence_spans import SPANS_TYPE, SpanRule
from cardlens.llm.spans import remove_spans
from cardlens.llm.tasks import map_values
from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import measure, write_out
from cardlens.operators.skew import balanced_join


def remove_repeated_passages(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text: str = "text",
    output: str = "passages",
) -> DataFrame:
    """Add a struct of each document's merged ``removed`` spans and its deduplicated ``text``.

    A sentence is removed if it is in a span that satisfies ``rule`` and whose words, ignoring
    whitespace, occur earlier in the same text or in a document with a lower id. Null ids sort last,
    and different texts with the same id are ordered by hash. Rows with identical id and text count
    as one document and get the same result. Null or empty text is unchanged, and text without
    punctuation is deduplicated by clause instead of by sentence. See the package documentation for
    other edge cases.
    """
    key = unique_column_name("document", docs)
    spans_expr = map_values(
        F.make_valid_utf8(text_or_empty(text)), rule.spans, SPANS_TYPE
    )
    keyed = docs.withColumn(key, document_key(id_column, text))
    hashed = write_out(keyed.select(key, spans_expr.alias("spans")))
    spans = hashed.select(key, F.inline("spans"))

    intra_doc_duplicates = spans.where("repeats_own_text")
    cross_doc_duplicates = _exclude_first_document(
        spans.where(~F.col("repeats_own_text")), key
    )
    removals = (
        intra_doc_duplicates.select(key, "start", "end")
        .unionByName(cross_doc_duplicates.select(key, "start", "end"))
        .groupBy(key)
        .agg(
            _merge_spans(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
                output
            )
        )
    )
    # Removals grow with the corpus, so skip materializing and sizing them for a broadcast join.
    joined = keyed.drop(output).join(removals, key, "left")
    removed_spans = F.coalesce(output, F.array())
    cleaned_text = remove_spans(F.col(text), removed_spans)
    result = F.struct(removed_spans.alias("removed"), cleaned_text.alias("text"))
    return joined.withColumn(output, result).drop(key)


def _exclude_first_document(spans: DataFrame, key: str) -> DataFrame:
    # Most spans are unique, so filter them out with a single-column count before the wider joins.
    hash_counts = spans.groupBy("hash").count()
    duplicate_hashes = measure(
        hash_counts.where(F.col("count") > 1).select("hash"), write_out
    )
    candidates = measure(
        balanced_join(spans, duplicate_hashes, ["hash"], "left_semi"), write_out
    )
    join_keys = ["hash", "check"]
    first_docs = measure(
        candidates.frame.groupBy(join_keys).agg(F.min(key).alias("first")), write_out
    )
    return balanced_join(candidates, first_docs, join_keys).where(
        F.col(key) != F.col("first")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array."""

    def merge(starts: Column, max_ends: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(max_ends, index - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: is_boundary(index)),
            F.filter(max_ends, lambda _, index: is_boundary(index + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def scan_and_merge(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(max_ends, lambda ends: merge(starts, ends)),
        )

    return let(spans, scan_and_merge)
