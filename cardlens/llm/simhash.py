"""Near-duplicate document detection with SimHash (Charikar, 2002).

Each text is hashed to a 64-bit fingerprint without a shuffle. Fingerprints are deduplicated before
the search, so exact copies contribute a single value. A trie self-join links distinct fingerprints
within a small Hamming distance, and the groups are the connected components of that graph.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.columns import document_key, to_utf8_bytes
from cardlens.llm.tasks import map_values
from cardlens.llm.trie_join import find_hamming_pairs
from cardlens.operators.components import with_component
from cardlens.operators.naming import unique_column_name
from cardlens.operators.sizing import measure, write_out
from cardlens.operators.skew import balanced_join

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, including duplicates. A text shorter than one
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = data.lower().split()
    shingles = zip(
        *[islice(words, i, None) for i in range(min(shingle_words, len(words)))]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hash_bytes = (
        np.fromiter(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's ``document`` key, ``fingerprint`` and its group's ``first`` key.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``first`` is the group's minimum document key, so ``first.id`` is its minimum id and is null
    only if all its ids are null. Null, empty and blank texts have fingerprint 0 and are matched
    like any other text. Other columns are dropped, and empty input returns no rows.
    """
    simhash = map_values(
        to_utf8_bytes(text), lambda data: fingerprint(data, shingle_words), "bigint"
    )
    fingerprints = measure(
        docs.select(
            document_key(id_column, text).alias("document"), simhash.alias("value")
        ),
        write_out,
    )
    distinct_hashes = write_out(
        fingerprints.frame.groupBy("value").agg(F.min("document").alias("first"))
    )
    edges = find_hamming_pairs(distinct_hashes.select("value"), max_distance)
    components = measure(with_component(distinct_hashes, "value", edges), write_out)
    min_keys = components.frame.groupBy("component").agg(F.min("first").alias("first"))
    groups = balanced_join(
        components.select("value", "component"), min_keys, ["component"], "left"
    )
    grouped_docs = balanced_join(
        fingerprints, groups.drop("component"), ["value"], "left"
    )
    return grouped_docs.select("document", F.col("value").alias("fingerprint"), "first")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first row of each group from :func:`near_duplicate_groups`, unchanged.

    Ties between rows with the same id and text are broken arbitrarily. Texts are not shuffled
    if the set of keys to drop is small enough to broadcast.
    """
    key_col = unique_column_name("document", docs)
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_column, text)
    is_first = (F.col("document") == F.col("first")).alias("is_first")
    key_counts = groups.groupBy(F.col("document").alias(key_col), is_first).count()
    duplicates = measure(key_counts.where(~F.col("is_first") | (F.col("count") > 1)))
    keyed_docs = docs.withColumn(key_col, document_key(id_column, text))
    doc_keys = groups.select(F.col("document").alias(key_col))
    deduplicated = balanced_join(
        keyed_docs, duplicates.select(key_col), [key_col], "left_anti", probe=doc_keys
    )
    tied_keys = duplicates.frame.where("is_first").select(key_col)
    if not tied_keys.isEmpty():
        tied_docs = balanced_join(
            keyed_docs, tied_keys, [key_col], "left_semi", probe=doc_keys
        )
        deduplicated = deduplicated.unionByName(tied_docs.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)
