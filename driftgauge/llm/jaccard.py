"""Exact Jaccard self-join of documents on their word shingles, using prefix trees.

1. Documents with identical words are deduplicated to the copy with the smallest id.
2. Shingles are ordered from rare to common by their frequency across all distinct documents.
   Two similar sets must share a shingle among the first few of each, their *prefixes*. Most
   documents have a prefix of shingles that occur nowhere else and are pruned here. Sets of equal
   size that differ only in such shingles, like a template with a serial number, are *equivalent*:
   they have the same links, so only one representative is joined.
3. Sets whose prefixes contain the same shingle, an *anchor*, are shuffled to one join group, a
   *site*, where they are indexed in a prefix tree and joined in one traversal. A pair is counted
   only at the site of its first shared shingle, so it is found exactly once.
4. Tasks return link counts and a spanning forest, never the pairs themselves.

Counting links in a group of non-equivalent near duplicates takes time quadratic in the group size.
That work is split into trees of bounded size, which are distributed across the cluster.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftgauge.llm.components import connected_components
from driftgauge.llm.frames import Lookup, column, unwrap_columns, wrap_columns
from driftgauge.llm.lots import TextBuckets, GlobalLookup, group_minimum
from driftgauge.llm.prefix_tree import OrderedSets, meets_jaccard_threshold
from driftgauge.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    hash_spans,
    split_words,
)
from driftgauge.session import materialize

TREE_TOKENS = 1 << 18

# Each set counts as at least this many tokens, which also bounds the number of sets per tree.
_MIN_LOAD = 128

_COPIES_DTYPE = np.dtype([("first", np.int64), ("count", np.int64)])
_SETS_SCHEMA = (
    "id long, n_rows long, first long, copies long, size long, "
    "tokens binary, kind binary, prefix array<long>, n_leading long"
)


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tree_tokens: int = TREE_TOKENS,
) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity >= threshold.

    Returns one row per document: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in
    its connected component; ``n_links``, the number of other documents it is linked to, including
    exact duplicates; and ``n_rows``, the number of input rows with this id.

    ASCII letters are lowercased. A text with fewer than ``n`` words is a single shingle. A null or
    blank text has no shingles and no links. Rows with a null id are dropped. Rows that share an id
    are treated as one document, using the first text in byte order. Other columns are ignored, and
    empty input gives an empty result. Shingles are compared by 57-bit hashes.

    ``tree_tokens`` bounds the size of one prefix tree. Larger groups are split into multiple trees
    that are probed in separate tasks, which does not affect the result.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1.")
    level = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        column(id_col).cast("long").alias("id"),
        column(text_col).cast("string").alias("text"),
    )
    texts = texts.filter(col("id").isNotNull()).withColumn(
        "n_rows", lit(1).cast("long")
    )
    sets = materialize(
        _build_ordered_sets(TextBuckets(texts, merge=_deduplicate_by_id), n, level)
    )
    linked = _link_sets(sets.filter(col("tokens").isNotNull()), level, tree_tokens)
    members = sets.select("id", "n_rows", "first", "copies", "size")
    members = Lookup.of(linked).attach(members, "first", ["links", "component"])
    return members.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "first").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Among rows that share an id, the one compared by :func:`jaccard_join` is kept. Rows with a null
    id are dropped. Blank documents have no links, so all of them are kept.
    """
    groups = jaccard_join(docs, n, threshold, id_col, text_col)
    is_duplicate = col("doc_id") != col("component_id")
    duplicate_lookup = Lookup.of(
        groups.filter(is_duplicate | (col("n_rows") > 1)).select("doc_id", is_duplicate)
    )
    rows = wrap_columns(
        docs, id=column(id_col).cast("long"), text=column(text_col).cast("string")
    )
    rows = duplicate_lookup.attach(rows.filter(col("id").isNotNull()), "id", ["goes"])
    unique_rows = rows.filter(col("goes").isNull()).select("row")
    if duplicate_lookup.table.toDF("id", "goes").filter(~col("goes")).isEmpty():
        return unwrap_columns(unique_rows)
    sort_key = struct(col("text").isNull(), "text")
    deduplicated_rows = (
        rows.filter(~col("goes"))
        .groupBy("id")
        .agg(min_by("row", sort_key).alias("row"))
    )
    return unwrap_columns(unique_rows.union(deduplicated_rows.select("row")))


def _deduplicate_by_id(texts: DataFrame) -> DataFrame:
    return texts.groupBy("id").agg(
        F.min("text").alias("text"), F.sum("n_rows").alias("n_rows")
    )


def _build_ordered_sets(buckets: TextBuckets, n: int, level: Fraction) -> DataFrame:
    """Return each document's canonical id and set size, plus its ordered set if it may have links."""
    duplicates = buckets.ask(
        GlobalLookup(
            _emit_document_digests,
            _aggregate_duplicates,
            np.uint64,
            _COPIES_DTYPE,
            _COPIES_DTYPE,
        )
    )
    frequency_lookup = GlobalLookup(
        partial(_emit_shingle_counts, n),
        _frequency_class,
        np.uint32,
        np.uint32,
        np.uint8,
    )
    classes = buckets.ask(frequency_lookup, [duplicates])
    return buckets.apply(
        partial(_build_set_rows, n, level), _SETS_SCHEMA, [duplicates, classes]
    )


def _link_sets(sets: DataFrame, level: Fraction, tree_tokens: int) -> DataFrame:
    """Return the id, linked document count and component id of each set that has links."""
    equivalent_sets = sets.groupBy("kind").agg(
        F.min("id"), F.sum("copies"), count("*").alias("n")
    )
    sets = Lookup.of(equivalent_sets.filter("n > 1").drop("n")).attach(
        sets, "kind", ["lead", "weight"]
    )
    sets = sets.withColumns(
        {"lead": coalesce("lead", "id"), "weight": coalesce("weight", "copies")}
    )

    trees = _assign_to_trees(sets.filter(col("id") == col("lead")), tree_tokens)
    tree_links = materialize(
        trees.groupBy("site", "stored_part", "probe_part").applyInArrow(
            lambda group: _link_group(level, group), "id long, root long, n_links long"
        )
    )
    components = connected_components(tree_links.select("id", "root")).toDF(
        "id", "component"
    )
    representative_links = (
        tree_links.groupBy("id").agg(F.sum("n_links")).join(components, "id", "left")
    )

    equivalents_match = meets_jaccard_threshold(
        level, length("tokens") / 8, col("size"), col("size")
    )
    n_equivalent_links = when(
        equivalents_match, col("weight") - col("copies")
    ).otherwise(0)
    return (
        Lookup.of(representative_links)
        .attach(sets, "lead", ["to_others", "component"])
        .withColumn("n_links", zeroifnull("to_others") + n_equivalent_links)
        .filter(col("n_links") > 0)
        .select("id", "n_links", coalesce("component", "lead"))
    )


def _assign_to_trees(sets: DataFrame, tree_tokens: int) -> DataFrame:
    """Replicate each set to every tree that it is stored in or probes."""
    postings = sets.select(
        "id",
        "n_leading",
        greatest(length("tokens") / 8, lit(_MIN_LOAD)).alias("load"),
        posexplode("prefix").alias("position", "anchor"),
    )
    assignments = materialize(
        Lookup.of(_assign_anchor_sites(postings))
        .attach(postings, "anchor", ["site"])
        .filter(col("site").isNotNull())
        .groupBy("id", "site", "load")
        .agg(collect_list("anchor").alias("anchors"))
    )
    n_parts = least(ceil(F.sum("load") / tree_tokens), count("*")).cast("int")
    oversized_sites = (
        assignments.groupBy("site")
        .agg(n_parts.alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    assignments = (
        Lookup.of(oversized_sites)
        .attach(assignments, "site", ["n_parts"])
        .fillna({"n_parts": 1})
    )
    return (
        sets.select("id", "weight", "size", "tokens")
        .join(assignments, "id")
        .withColumn("part", pmod(xxhash64("id", "site"), "n_parts").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumn("stored_part", least("part", "other"))
        .withColumn("probe_part", greatest("part", "other"))
    )


def _assign_anchor_sites(postings: DataFrame) -> DataFrame:
    """Assign a site to each prefix shingle that could be a pair's first shared shingle.

    The site is the minimum id hash among an anchor's sets. Anchors in a near-duplicate group mostly
    have the same sets and therefore the same site, so each set is shuffled there only once.
    """
    anchor_stats = postings.groupBy("anchor").agg(
        count("*").alias("n_sets"),
        F.min(xxhash64("id")).alias("site"),
        bit_xor(xxhash64("id", lit(1))).alias("members"),
        bool_or(col("position") < col("n_leading")).alias("leads"),
    )
    # Among shingles with exactly the same sets, only the smallest can be a pair's first match.
    return (
        anchor_stats.filter((col("n_sets") > 1) & col("leads"))
        .groupBy("site", "n_sets", "members")
        .agg(F.min("anchor").alias("anchor"))
        .select("anchor", "site")
    )


def _link_group(level: Fraction, group: pa.Table) -> pa.Table:
    """Return the link count and smallest reachable id for each set with links in this tree."""
    ids, weights, parts = (group[name].to_numpy() for name in ("id", "weight", "part"))
    stored_part = group["stored_part"][0].as_py()
    probe_part = group["probe_part"][0].as_py()
    tokens = [np.frombuffer(packed, np.int64) for packed in group["tokens"].to_numpy()]
    anchors = group["anchors"].combine_chunks().flatten().to_numpy()
    sets = OrderedSets(tokens, group["size"].to_numpy(), anchors)
    probes = None if stored_part == probe_part else np.flatnonzero(parts == probe_part)

    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for row, matches in sets.join(np.flatnonzero(parts == stored_part), probes, level):
        n_links[row] += weights[matches].sum()
        n_links[matches] += weights[row]
        roots_to_merge = np.append(roots[matches], roots[row])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = n_links > 0
    return pa.table(
        {"id": ids[has_links], "root": roots[has_links], "n_links": n_links[has_links]}
    )


class _BucketDocuments:
    """One bucket's documents, deduplicated by id and grouped by identical word sequence."""

    def __init__(self, lot: pa.Table):
        lot = lot.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids, first_rows = np.unique(lot["id"].to_numpy(), return_index=True)
        self.n_rows = np.add.reduceat(lot["n_rows"].to_numpy(), first_rows)
        texts = (
            lot["text"] if len(first_rows) == len(lot) else lot["text"].take(first_rows)
        )
        self.words: Words = split_words(texts, lower=True)
        self.hashes = self.words.hashes()
        self.worded = np.flatnonzero(self.words.counts)
        bounds = self.words.bounds
        digests = b"".join(
            xxhash.xxh3_128_digest(self.hashes[bounds[i] : bounds[i + 1]])
            for i in self.worded
        )
        self.digests, self.kinds = np.unique(
            np.frombuffer(digests, np.uint64).reshape(-1, 2),
            axis=0,
            return_inverse=True,
        )

    def copies(self, lookup_results: np.ndarray) -> np.ndarray:
        """Return each document's canonical id and copy count. A blank one is its own only copy."""
        copies = np.rec.fromarrays(
            [self.ids, np.ones_like(self.ids)], _COPIES_DTYPE
        ).view(np.ndarray)
        copies[self.worded] = lookup_results[self.kinds]
        return copies

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct shingle hashes and the document index of each hash."""
        n_words = self.words.counts
        counts = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
        doc_idx = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        starts = concat_ranges(self.words.bounds[:-1], counts)
        shingles = hash_spans(
            self.hashes, starts, starts + np.minimum(n_words, n)[doc_idx]
        )
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        return shingles[is_first], doc_idx[is_first]


def _emit_document_digests(lot: pa.Table):
    docs = _BucketDocuments(lot)
    local_stats = group_minimum(docs.kinds, docs.ids[docs.worded]), np.bincount(
        docs.kinds
    )
    return (
        docs.digests[:, 0],
        docs.digests[:, 1],
        np.rec.fromarrays(local_stats, _COPIES_DTYPE),
    )


def _aggregate_duplicates(groups: np.ndarray, seen: np.ndarray) -> np.ndarray:
    totals = group_minimum(groups, seen["first"]), np.bincount(groups, seen["count"])
    return np.rec.fromarrays(totals, _COPIES_DTYPE)[groups]


def _emit_shingle_counts(n: int, lot: pa.Table, copy_answers: np.ndarray):
    """Emit shingle counts. Short keys suffice: collisions merge counts, which only affects order."""
    docs = _BucketDocuments(lot)
    shingles, doc_idx = docs.shingles(n)
    is_canonical = docs.copies(copy_answers)["first"] == docs.ids
    distinct, counts = np.unique(shingles[is_canonical[doc_idx]], return_counts=True)
    return distinct, distinct, counts


def _frequency_class(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bin shingles by log2 document frequency: 0 for one document, 1 for 2-3, 2 for 4-7, etc."""
    return np.log2(np.bincount(groups, counts)).astype(np.uint8)[groups]


def _build_set_rows(
    n: int,
    level: Fraction,
    lot: pa.Table,
    copy_answers: np.ndarray,
    classes: np.ndarray,
) -> pa.Table:
    docs = _BucketDocuments(lot)
    copies = docs.copies(copy_answers)
    shingles, doc_idx = docs.shingles(n)
    sizes = np.bincount(doc_idx, minlength=len(docs.ids))

    is_canonical = (copies["first"] == docs.ids)[doc_idx]
    shingles = shingles[is_canonical]
    doc_idx = doc_idx[is_canonical]
    classes = classes[np.unique(shingles, return_inverse=True)[1]]
    is_shared = classes > 0
    tokens = (classes[is_shared].astype(np.int64) << 57) | (
        shingles[is_shared] >> 7
    ).astype(np.int64)
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(docs.ids))
    offsets = counts_to_offsets(n_shared)

    # At threshold t, a set needs an overlap of t * size with any match, and 2t / (1 + t) * size with
    # one at least as large. So a pair's first shared token is among the smaller set's leading tokens.
    numerator = level.numerator
    denominator = level.denominator
    n_prefix = n_shared + 1 + (-numerator * sizes) // denominator
    n_leading = n_shared + 1 + (-2 * numerator * sizes) // (numerator + denominator)
    packed, signatures, prefixes = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero((n_prefix > 0) & (n_shared > 0)):
        sorted_tokens = np.sort(tokens[offsets[i] : offsets[i + 1]])
        packed[i], prefixes[i] = sorted_tokens.tobytes(), sorted_tokens[: n_prefix[i]]
        signatures[i] = xxhash.xxh3_128_digest(sorted_tokens, seed=int(sizes[i]))
    return pa.table(
        {
            "id": docs.ids,
            "n_rows": docs.n_rows,
            "first": copies["first"],
            "copies": copies["count"],
            "size": sizes,
            "tokens": pa.array(packed, pa.binary()),
            "kind": pa.array(signatures, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "n_leading": n_leading,
        }
    )
