"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne ru sa ti vo ze qué bü an or el".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "é É x   \x1f 😀",
    "\x00",
]

# Names that the operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "lot",
    "key",
    "part",
    "salt",
    "item",
    "rank",
    "group",
    "origin",
    "a.b`c",
]


def random_words(seed, n_words):
    """Generate synthetic words. Different seeds share words only by chance."""
    choices = random.Random(seed).choices
    return ["".join(choices(_SYLLABLES, k=3)) for _ in range(n_words)]


def apply_random_edits(words, seed, n_edits):
    """Return a copy of ``words`` with up to ``n_edits`` substitutions, deletions or insertions."""
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(f"edit {seed}", n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [new_word] * rng.randrange(2)
    return words


def words_of(text, lower=False):
    """Split text on ASCII whitespace, as a naive reference implementation."""
    text = (text or "").encode()
    return re.findall(r"[^\x20\x09-\x0d]+", (text.lower() if lower else text).decode())


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def assign_doc_ids(texts, seed=0):
    """Pair each text with a unique random ID. IDs are unordered and may be negative."""
    return list(zip(random.Random(seed).sample(range(-50, 5000), len(texts)), texts))


def with_conflicting_columns(df, *extra_names):
    """Add columns whose names may cause collisions. Each column's value is its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names])
    )


def preserves_conflicting_columns(rows):
    """Check that collected rows retain the default columns of :func:`with_conflicting_columns`."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def get_executed_plan(df):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
