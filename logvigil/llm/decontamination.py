"""Finds benchmark items inside documents by MinHash containment search, with built-ins only.

A short item inside a long document has a tiny Jaccard similarity to it, so no one signature length
suits all documents. As in Zhu et al., "LSH Ensemble" (2016), documents are partitioned by size,
and a partition's upper bound decides how long a signature must be for a contained item to collide
with it. Signatures are bottom-k MinHashes, whose cost does not grow with their length. Collisions
are only candidates: exact containment of the shingles themselves decides.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.llm.corpus import wrap_rows, select_id_and_text, row_key, text_or_empty
from logvigil.llm.words import grams, extract_words
from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.sources.scratch import store

DEFAULT_THRESHOLD = 0.8
DEFAULT_SHINGLE_WORDS = 5
DEFAULT_MISS_RATE = 1e-6

_PARTITIONS_PER_DOUBLING = 4
_PARTITIONS = 31 * _PARTITIONS_PER_DOUBLING
# A shingle of more items than this is stock wording, such as the frame of a question.
_COMMON_SHINGLE_ITEM_THRESHOLD = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    miss_rate: float = DEFAULT_MISS_RATE,
) -> DataFrame:
    """The documents that hold at least ``threshold`` of the distinct shingles of an item.

    ``benchmark`` has ``item_id`` and ``text``. Each match gives ``doc_id``, ``item_id``, the item's
    ``n_shingles``, the ``n_shared`` of them and their ratio, ``containment``. Words are compared
    without punctuation and ASCII case. A match at the threshold is overlooked with a probability
    of at most ``miss_rate``, a closer one more rarely still, and no false match is returned.

    Texts with fewer words than a shingle, null and empty ones among them, match nothing. Null ids
    are returned as they are. A repeated item counts once, and a repeated document once per row.
    """
    return _find_matches(docs, benchmark, threshold, shingle_words, miss_rate).drop(
        "row_key"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    miss_rate: float = DEFAULT_MISS_RATE,
) -> DataFrame:
    """The rows in which ``find_contamination`` finds no item. Each is judged by its own text."""
    matches = _find_matches(docs, benchmark, threshold, shingle_words, miss_rate)
    flagged = matches.groupBy("row_key").agg(F.count("*").alias("items"))
    marked = lookup_join(wrap_rows(docs, row_key()), flagged, ["row_key"], "left")
    return marked.filter(F.col("items").isNull()).select("row.*")


def signature_lengths(least_shared: int, miss_rate: float) -> list[int]:
    """For each size partition, how many of a document's smallest hashes are kept.

    The ``k`` smallest of at most ``u`` hashes leave out all of ``s`` given ones with a probability
    of at most ``(1 - k / u) ** s``.
    """
    share = 1 - miss_rate ** (1 / least_shared)
    bounds = (2 ** (number / _PARTITIONS_PER_DOUBLING) for number in range(_PARTITIONS))
    return [math.ceil(share * bound) for bound in bounds]


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 <= miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "need a threshold in (0, 1], a miss rate in [0, 1) and a shingle size"
        )
    keyed = select_id_and_text(docs).select("*", row_key())
    items = store(_index_items(benchmark, threshold, shingle_words))
    size = estimate_table_bytes(items)
    least_shared = items.agg(F.min("least_shared")).first()[0] or 1
    signatures = _compute_signatures(
        keyed, shingle_words, signature_lengths(least_shared, miss_rate)
    )
    candidates = _find_candidates(signatures, items, size)

    pairs = lookup_join(keyed, candidates, ["row_key"]).select(
        "row_key", "doc_id", "text", F.explode("item_keys").alias("item_key")
    )
    shared = F.size(F.array_intersect(_shingles(shingle_words), "shingles"))
    # Exploding the verdict keeps the filter above it, so that shingles are compared only once.
    verified = lookup_join(pairs, items, ["item_key"], size=size).select(
        "*", F.explode(F.array(shared.cast("long"))).alias("n_shared")
    )
    return verified.filter(F.col("n_shared") >= F.col("needed")).select(
        "row_key",
        "doc_id",
        "item_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        "n_shared",
        (F.col("n_shared") / F.size("shingles")).alias("containment"),
    )


def _shingles(size: int) -> Column:
    return grams(
        extract_words(F.col("text")), size, lambda *words: F.concat_ws(" ", *words)
    )


def _shingle_hashes(size: int) -> Column:
    return F.array_distinct(grams(extract_words(F.col("text")), size))


def _index_items(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Each item with its ``shingles``, the number ``needed``, and the ``hashes`` to search by.

    Stock shingles would pair every document that has one with a crowd of items. An item gives up
    as many of them as it can spare; a match then still has ``least_shared`` of the other hashes.
    """
    items = benchmark.select("item_id", text_or_empty()).distinct()
    items = items.withColumns(
        {
            "item_key": F.xxhash64("item_id", "text"),
            "shingles": F.array_distinct(_shingles(shingle_words)),
        }
    ).withColumn("needed", F.ceil(F.round(F.size("shingles") * threshold, 9)))
    postings = items.select(
        "item_key", "needed", F.explode(_shingle_hashes(shingle_words)).alias("hash")
    )
    stock = (
        postings.groupBy("hash")
        .count()
        .filter(F.col("count") > _COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    commonest_first = Window.partitionBy("item_key").orderBy(F.desc("count"), "hash")
    spared = F.col("count").isNotNull() & (
        F.row_number().over(commonest_first) < F.col("needed")
    )
    searched = (
        lookup_join(postings, stock, ["hash"], "left")
        .withColumn("spared", spared)
        .groupBy("item_key")
        .agg(
            F.collect_list(F.when(~F.col("spared"), F.col("hash"))).alias("hashes"),
            (F.max("needed") - F.count_if("spared")).alias("least_shared"),
        )
    )
    return items.drop("text").join(searched, "item_key")


def _compute_signatures(
    keyed: DataFrame, shingle_words: int, lengths: list[int]
) -> DataFrame:
    """A row for each ``hash`` of a document's signature, with the largest one as ``ceiling``."""

    def smallest(hashes: Column) -> Column:
        size = F.greatest(F.size(hashes), F.lit(1))
        partition = F.ceil(F.log2(size) * _PARTITIONS_PER_DOUBLING)
        return F.slice(hashes, 1, F.lit(lengths)[partition])

    hashes = keyed.select(
        "row_key", F.sort_array(_shingle_hashes(shingle_words)).alias("hashes")
    )
    signed = hashes.select("row_key", smallest(F.col("hashes")).alias("signature"))
    ceiling = F.try_element_at("signature", F.lit(-1)).alias("ceiling")
    return signed.select("row_key", ceiling, "signature").select(
        "row_key", "ceiling", F.explode_outer("signature").alias("hash")
    )


def _find_candidates(signatures: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """For each document, the ``item_keys`` that its signature leaves possible.

    An item's hash below the ceiling is either in the signature or missing from the document. That
    bounds the shared shingles from above, and rules out nearly all chance collisions.
    """
    postings = items.select("item_key", F.explode("hashes").alias("hash"))
    collisions = (
        lookup_join(signatures, postings, ["hash"], size=estimate_table_bytes(postings))
        .groupBy("row_key", "ceiling", "item_key")
        .agg(F.count("*").alias("hits"))
    )
    unseen = F.size(F.filter("hashes", lambda value: value > F.col("ceiling")))
    return (
        lookup_join(collisions, items, ["item_key"], size=size)
        .filter(F.col("hits") + unseen >= F.col("least_shared"))
        .groupBy("row_key")
        .agg(F.collect_set("item_key").alias("item_keys"))
    )
