"""Archive web pages to WARC with payload deduplication, and restore them."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    transform,
    translate,
    unhex,
    when,
)

from driftgauge.llm.frames import Lookup, column
from driftgauge.llm.warc.source import WarcDataSource
from driftgauge.operators.skew import salted_join
from driftgauge.session import materialize

PAGE_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | None = None, **options
) -> DataFrame:
    """Read a WARC file or directory, pushing header predicates in ``where`` down to the scan.

    Later filters are not pushed down. Spark 4.1 stores a Python data source's pushed filters on the
    loaded table, where they would silently filter every other use of the same DataFrame.
    """
    register_warc(spark)
    records_df = spark.read.format("warc").options(**options).load(path)
    filtered_df = records_df if where is None else records_df.filter(where)
    # This predicate is always true but nondeterministic, so it blocks pushdown of later filters.
    return filtered_df.filter(spark_partition_id() >= 0)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, following WARC convention."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32_groups = transform(
        hex_groups, lambda digits: lpad(conv(digits, 16, 32), 8, "0")
    )
    return translate(array_join(base32_groups, ""), _CONV_DIGITS, _BASE32_DIGITS)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    **options,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to a WARC directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a ``response``. The rest become ``revisit`` records that refer to it and have
    no payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs
    are percent-encoded. Pages with a null id and duplicates of a response's row are always written
    as responses. Other columns are ignored, and empty input produces an empty directory.
    """
    pages_df = pages.select(
        column("page_id").cast("long").alias("page_id"),
        coalesce(column("url"), lit("about:blank")).alias("url"),
        coalesce(column("html").cast("binary"), lit(b"")).alias("body"),
    ).withColumn("content", unhex(sha2("body", 256)))

    duplicates_df = (
        pages_df.filter(length("body") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter(col("first") < col("last"))
        .select("content", "first")
    )
    pages_df = Lookup.of(duplicates_df).attach(pages_df, "content", ["first"])

    is_revisit = coalesce(col("first") < col("page_id"), lit(False))
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    extra_headers = {
        PAGE_HEADER: col("page_id"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
    }
    records_df = pages_df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(date).alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id("first")).alias("refers_to"),
        concat(lit("sha1:"), payload_digest(col("body"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(
            array(*map(lit, extra_headers)),
            array(*(c.cast("string") for c in extra_headers.values())),
        ).alias("headers"),
        concat(lit(_HTTP_HEAD), length("body")).cast("binary").alias("http_head"),
        when(~is_revisit, col("body")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records_df.write.format("warc").options(**options).mode("append").save(path)


def restore_pages(
    spark: SparkSession,
    path: str,
    payload_exprs: dict[str, Column] | None = None,
    **options,
) -> DataFrame:
    """Read one row per record written by :func:`archive_pages`, resolving revisits.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id) and
    the full ``payload``. If only derived values are needed, pass named expressions in
    ``payload_exprs`` to return those instead and avoid shuffling payloads. If a revisit's response
    is not in the directory, ``refers_to`` and the payload columns are null.
    """
    payload_exprs = payload_exprs or {"payload": col("payload")}
    page_cols = col("page_id").cast("long").alias("page_id"), col("target_uri").alias(
        "url"
    )

    def read_by_type(record_type: str, include_payload: bool) -> DataFrame:
        predicate = col("record_type") == record_type
        return read_warc(
            spark,
            path,
            predicate,
            headerColumns=PAGE_HEADER,
            payload=include_payload,
            **options,
        )

    payload_cols = (expr.alias(name) for name, expr in payload_exprs.items())
    responses_df = read_by_type("response", True).select(
        *page_cols, "record_type", "record_id", *payload_cols
    )
    responses_df = materialize(responses_df)
    originals_df = responses_df.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    revisits_df = read_by_type("revisit", False).select(
        *page_cols, "record_type", col("refers_to").alias("record_id")
    )
    resolved_df = salted_join(
        materialize(revisits_df),
        originals_df.dropDuplicates(["record_id"]),
        ["record_id"],
        "left",
    )
    restored_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return restored_df.select(
        "page_id", "url", "record_type", "refers_to", *payload_exprs
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and content hash, stable across task retries."""
    digest = md5(concat_ws(":", col(page_id_col), F.hex("content")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
