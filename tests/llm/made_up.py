"""Helpers for testing with small synthetic corpora."""

import hashlib
import random
import re

from pyspark.sql.types import StructType

from tests.support.rows import make_df, to_dicts

DOCUMENTS = StructType().add("doc_id", "long").add("text", "string")

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c ", "\x00", "İ K ß É 😀", "x" * 100_000]


def table(spark, rows, schema):
    """Create a multi-partition DataFrame from tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return make_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).repartition(3)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), DOCUMENTS)


def collect_sorted_by_id(result):
    return sorted(
        to_dicts(result), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )


def generate_text(seed, num_words, vocab_size=10**6):
    """Return a list of random words. Repeats are unlikely unless the vocabulary is small."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def split_on_whitespace(text, lower=False):
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def split_alphanumeric(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()
