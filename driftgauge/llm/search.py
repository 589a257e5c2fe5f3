"""Exact top-k search by inner product, over a forest of M-trees that is stored as a table."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from driftgauge.llm.frames import column
from driftgauge.llm.mtree import PAGE_SCHEMA, BestFirstSearch, as_matrix, build_pages
from driftgauge.session import materialize

TREE_ROWS = 16_384
PAGE_SIZE = 256
BLOCK_QUERIES = 4096


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tree_rows: int = TREE_ROWS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build a vector index with one row per M-tree page, which can be saved and reloaded.

    Vectors are hash-partitioned by id into trees of about ``tree_rows`` rows, so duplicate vectors
    are distributed evenly. Integer vectors stay integers, and all others are cast to double.

    A row is dropped if its id or vector is null, a component is null, NaN or infinite, or the norm
    is so large that a score could overflow. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Other columns are ignored,
    and empty input returns an empty index.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least 2 entries.")
    element_type = _get_element_type(vectors, vector_col)
    valid_vectors = materialize(
        _select_valid_vectors(vectors, id_col, vector_col, element_type)
    )
    n_trees = max(1, math.ceil(valid_vectors.count() / tree_rows))
    schema = StructType.fromDDL(
        "tree long, " + PAGE_SCHEMA.format(element=element_type)
    )
    arrow_schema = to_arrow_schema(schema)

    def build_tree(group: pa.Table) -> pa.Table:
        pages = build_pages(
            group["id"].to_numpy(), as_matrix(group["vector"]), page_size
        )
        tree_id = group["tree"][0].as_py()
        return pa.Table.from_pylist(
            [{"tree": tree_id, **page} for page in pages], arrow_schema
        )

    trees = valid_vectors.withColumn(
        "tree", pmod(xxhash64("id"), lit(n_trees))
    ).groupBy("tree")
    return materialize(trees.applyInArrow(build_tree, schema))


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the ``k`` vectors with the highest inner product for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The result is exact. Ties go to the
    smaller ``vec_id``, and all candidates are returned if there are fewer than ``k``. With
    ``skip_own_id``, the vector with the query's id is excluded. Queries are cleaned the same way
    as vectors in :func:`build_index`, and either input may be empty.

    Each pair of a tree and a block of about ``block_queries`` queries is searched independently,
    so nothing is broadcast and neither input has to fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_type = _get_element_type(index, "vectors")
    if element_type == "long" and _get_element_type(queries, vector_col) != "long":
        raise ValueError("An index of integer vectors takes integer queries.")
    valid_queries = materialize(
        _select_valid_vectors(queries, id_col, vector_col, element_type)
    )
    n_blocks = max(1, math.ceil(valid_queries.count() / block_queries))
    max_tree_id = index.agg(F.max("tree")).first()[0] or 0

    def explode_id_range(max_id: int):
        return explode(sequence(lit(0).cast("long"), lit(max_id)))

    pages = index.withColumn("block", explode_id_range(n_blocks - 1))
    blocks = valid_queries.withColumn(
        "block", pmod(xxhash64("id", lit(1)), lit(n_blocks))
    )
    blocks = blocks.withColumn("tree", explode_id_range(max_tree_id))
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {element_type}")
    arrow_schema = to_arrow_schema(schema)

    def search_tree(tree: pa.Table, block: pa.Table) -> pa.Table:
        if len(tree) == 0 or len(block) == 0:
            return arrow_schema.empty_table()
        query_ids = block["id"].to_numpy()
        excluded_ids = query_ids if skip_own_id else None
        query_idx, ids, scores = BestFirstSearch(
            tree, as_matrix(block["vector"]), k, excluded_ids
        ).run()
        return pa.table([query_ids[query_idx], ids, scores], arrow_schema)

    cogrouped = pages.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_tree, schema)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _get_element_type(vectors: DataFrame, vector_col: str) -> str:
    element_type = vectors.select(column(vector_col)).schema[0].dataType.elementType
    return "long" if isinstance(element_type, IntegralType) else "double"


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    typed_vectors = vectors.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    # The result is null if any component is null, and exceeds the limit if any is NaN or infinite.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    limit = 2.0**62 if element_type == "long" else 1e300
    valid_vectors = typed_vectors.where(col("id").isNotNull() & (squared_norm < limit))
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
