"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Spark splits the questions and answers into normalized word n-grams. The automaton built from them
is broadcast, so each document is scanned once within its partition and the corpus is never
shuffled. Matches are mapped back from the normalized text to offsets in the original.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import let, extract_matches, to_utf8_bytes
from cardlens.llm.spans import remove_spans
from cardlens.llm.tasks import map_values
from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import measure, write_out

# A run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMAL_BYTES = bytes(
    b if re.match(_WORD, chr(b)) else ord(" ") for b in range(256)
).lower()
_FINDINGS = """struct<
    n_words: bigint, n_hit: bigint, items: array<string>,
    spans: array<struct<start: int, end: int, first_word: int, end_word: int>>>"""


def build_benchmark_ngrams(
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    id_column: str = "item_id",
    words: int = 10,
) -> DataFrame:
    """Return a benchmark's distinct ``(window, item)`` pairs, with item ids cast to string.

    Each ``window`` is an ASCII-lowercased n-gram of ``words`` consecutive words from one of the
    ``fields``, such as the question or the answer. A shorter field produces a single n-gram, and a
    field that is null or has no words produces none.
    """

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - words + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(tokens, start, words), " ")
        )

    texts = benchmark.select(
        F.col(id_column).cast("string").alias("item"),
        F.explode(F.array(*fields)).alias("field"),
    )
    lowercased = F.translate("field", string.ascii_uppercase, string.ascii_lowercase)
    ngrams = texts.select(
        F.explode(let(extract_matches(lowercased, _WORD), build_ngrams)).alias(
            "window"
        ),
        "item",
    )
    return ngrams.where(F.col("window") != "").distinct()


def find_contamination(
    docs: DataFrame,
    ngrams: DataFrame,
    ngrams_per_pass: int = 100_000,
    text: str = "text",
    output: str = "contamination",
) -> DataFrame:
    """Annotate each document with its matches against :func:`build_benchmark_ngrams` output.

    The ``output`` struct contains ``n_words``, ``n_hit`` (the number of words covered by a match),
    the sorted matching ``items``, the merged ``spans`` of matched words, and the ``text`` with
    those spans removed. Items with a null id still match but are not listed, and duplicate ids are
    listed once. Null text has no words and stays null. See the package documentation for other
    edge cases.

    An automaton uses about 3 KB per n-gram. Above ``ngrams_per_pass``, the n-grams are
    hash-partitioned across several automata and the corpus is scanned once per automaton. This
    does not affect the result.
    """
    measured_ngrams = measure(ngrams)
    num_passes = max(1, math.ceil(measured_ngrams.rows / ngrams_per_pass))
    bucket = F.pmod(F.xxhash64("window", "item"), F.lit(num_passes))
    matches = F.col(output)
    scanned = docs.withColumn(output, F.lit(None).cast(_FINDINGS))
    for pass_index in range(num_passes):
        automaton = _build_automaton(
            measured_ngrams.frame.where(bucket == pass_index).collect()
        )
        automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
        # Materialize the previous pass so that no task loads two automata.
        previous = write_out(scanned) if pass_index else scanned
        scanned = previous.withColumn(
            output, _scan(automaton_bc, to_utf8_bytes(text), matches)
        )
    cleaned_text = remove_spans(F.col(text), matches["spans"])
    return scanned.withColumn(output, matches.withField("text", cleaned_text))


def drop_contaminated(
    docs: DataFrame, ngrams: DataFrame, text: str = "text"
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, leaving the others unchanged."""
    result_column = unique_column_name("contamination", docs)
    scanned = find_contamination(docs, ngrams, text=text, output=result_column)
    return scanned.where(F.col(result_column)["n_hit"] == 0).drop(result_column)


def _build_automaton(
    ngrams: Iterable[tuple[str, str | None]],
) -> ahocorasick.Automaton | None:
    items_by_ngram = defaultdict(set)
    for ngram, item_id in ngrams:
        items_by_ngram[ngram].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in items_by_ngram.items():
        # Pad with spaces so that n-grams match only at word boundaries.
        key = f" {ngram} ".encode().decode("latin-1")
        automaton.add_word(key, (ngram.count(" ") + 1, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton if items_by_ngram else None


def _scan(automaton_bc: Broadcast, data: Column, previous_matches: Column) -> Column:
    def scan_row(row: dict) -> tuple:
        previous = row["earlier"] or {"items": [], "spans": []}
        words = row["data"].translate(_NORMAL_BYTES).split()
        word_spans = [
            (span["first_word"], span["end_word"]) for span in previous["spans"]
        ]
        item_sets = set()
        for start, end, item_ids in _find_occurrences(automaton_bc.value, words):
            word_spans.append((start, end))
            item_sets.add(item_ids)
        merged = _merge_runs(word_spans)
        items = sorted(set(previous["items"]).union(*item_sets))
        n_hit = sum(end - start for start, end in merged)
        return len(words), n_hit, items, _to_original_offsets(row["data"], merged)

    return map_values(
        F.struct(data.alias("data"), previous_matches.alias("earlier")),
        scan_row,
        _FINDINGS,
    )


def _find_occurrences(
    automaton: ahocorasick.Automaton | None, words: list[bytes]
) -> Iterator[tuple[int, int, frozenset[str]]]:
    """Yield the start word index, exclusive end word index and item ids of each n-gram match."""
    if automaton is None:
        return
    normalized = b" ".join([b"", *words, b""]).decode("latin-1")
    previous_offset, end = 0, 0
    for end_offset, (length, item_ids) in automaton.iter(normalized):
        end += normalized.count(" ", previous_offset, end_offset)
        previous_offset = end_offset
        yield end - length, end, item_ids


def _merge_runs(word_spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(word_spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _to_original_offsets(
    data: bytes, word_spans: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    if not word_spans:
        return []
    offsets = [
        word.span() for word in re.finditer(_WORD, data.decode(errors="replace"))
    ]
    return [
        (offsets[start][0], offsets[end - 1][1], start, end)
        for start, end in word_spans
    ]
