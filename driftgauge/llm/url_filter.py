"""Allow and block rules for URLs, indexed by their rarest token. No Python runs on executors.

A rule's pattern is a host followed by a path prefix, such as ``example.com/de/``. It matches that
host and all its subdomains. ``*`` matches any text (excluding slashes when in the host), and a
trailing ``$`` anchors the end of the path. A pattern without a slash matches every path.

Each rule is indexed by one complete token that every matching URL must contain, choosing the one
found in the fewest URLs. URLs are joined to the index on their tokens, and regular expressions
are evaluated only for the resulting candidate rules.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring_index,
    translate,
    unhex,
    when,
)

from driftgauge.llm.frames import Lookup, column, unwrap_columns, wrap_columns
from driftgauge.operators.skew import get_broadcast_limit, salted_join
from driftgauge.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"

# A pattern token is complete unless a wildcard or an unanchored path end could extend it.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"

# Catch-all token added to every URL, used to index rules that have no complete token.
_ANY_URL = ""

# Number of rule bytes that count as one row toward the broadcast limit.
_BYTES_PER_ROW = 32


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(pattern, verdict)`` pairs. Load long lists from files."""
    entries = [struct(lit(pattern), lit(verdict)) for pattern, verdict in rules]
    rule_array = array(*entries).cast("array<struct<pattern: string, verdict: string>>")
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``pattern`` and ``verdict``. The longest matching pattern takes
    precedence. Ties prefer block rules, then the first pattern in byte order. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    Rules are deduplicated, and those with a null or empty field are ignored. Each page row is
    returned exactly once, and its other columns pass through unless an output column replaces
    them. Either input may be empty.
    """
    url = coalesce(column(url_col).cast("string"), lit(""))
    parsed_df = wrap_columns(
        pages,
        host=_ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
    ).withColumn("address", concat("host", "path"))

    # Deduplicate addresses so that a hot URL is only classified once.
    addresses_df = materialize(parsed_df.select("address").distinct())
    address_tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN), 0))
    tokens_df = addresses_df.withColumn(
        "token", explode(array_append(address_tokens, _ANY_URL))
    )

    precedence = struct(
        -length("pattern"), col("verdict") != BLOCK, "pattern", "verdict"
    )
    best_matches_df = (
        _find_candidate_rules(tokens_df, _build_rule_index(rules, tokens_df))
        .filter(regexp_like("address", col("regex")))
        .groupBy(_fingerprint("address").alias("key"))
        .agg(F.min(precedence).alias("best"))
        .select("key", "best.pattern", "best.verdict")
    )
    parsed_df = parsed_df.withColumn("key", _fingerprint("address"))
    weight = octet_length("pattern") / _BYTES_PER_ROW + 2
    classified_df = Lookup.of(best_matches_df, weight).attach(
        parsed_df, "key", ["rule", "verdict"]
    )
    classified_df = classified_df.withColumn(
        "verdict", coalesce("verdict", lit(default))
    )
    return unwrap_columns(classified_df, "host", "path", "rule", "verdict")


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its regular expression and its rarest complete token."""
    rules = rules.select("pattern", "verdict")
    rules = rules.filter((col("pattern") != "") & (col("verdict") != "")).distinct()
    body = regexp_replace("pattern", r"\$\z", "")
    host = _ascii_lower(substring_index(body, "/", 1))
    path = substr(body, length(host) + 1)
    is_anchored = col("pattern").endswith("$")
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, wildcard="[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, wildcard=".*"),
        when(is_anchored, r"\z").otherwise(""),
    )
    delimited_pattern = concat(
        host, path, when(is_anchored | (path == ""), "/").otherwise("")
    )
    complete_tokens = array_append(
        regexp_extract_all(delimited_pattern, lit(_WHOLE_TOKEN), 0), _ANY_URL
    )
    rule_tokens_df = rules.select(
        "*", regex.alias("regex"), explode(complete_tokens).alias("token")
    )

    counts_df = url_tokens.groupBy("token").count()
    counts_df = counts_df.join(
        rule_tokens_df.select("token").distinct(), "token", "left_semi"
    )
    weight = octet_length("token") / _BYTES_PER_ROW + 1
    rule_tokens_df = Lookup.of(counts_df, weight).attach(
        rule_tokens_df, "token", ["n_urls"]
    )
    sort_key = struct(coalesce("n_urls", lit(0)), -length("token"), "token")
    index_df = rule_tokens_df.groupBy("pattern", "verdict", "regex").agg(
        F.min(sort_key).token.alias("token")
    )
    return materialize(index_df)


def _find_candidate_rules(url_tokens: DataFrame, index: DataFrame) -> DataFrame:
    """Join each address to the rules indexed by its tokens."""
    size = octet_length(concat("pattern", "regex", "token")) + _BYTES_PER_ROW
    n_bytes = index.agg(F.sum(size)).first()[0] or 0
    if n_bytes <= get_broadcast_limit(index) * _BYTES_PER_ROW:
        return url_tokens.join(broadcast(index), "token")
    return salted_join(url_tokens, index, ["token"])


def _wildcard_to_regex(text: Column, wildcard: str) -> Column:
    """Escape ``text`` for use in a regular expression, replacing ``*`` with ``wildcard``."""
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _fingerprint(col_name: str) -> Column:
    """Hash a string column to a fixed-size join key."""
    return unhex(sha2(col_name, 256))
