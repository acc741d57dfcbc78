"""Synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string

from tests.helpers import plan_nodes

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases: null and empty texts, unusual whitespace, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " two\twords ",
    "ÄÖÜ äöü İ 東京　競馬 場 🐎 a\x00b",
    "</s> <s> </s>",
    "x" * 70_000,
    " ".join(f"w{index % 997}" for index in range(70_000)),
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def make_df_with_colliding_columns(spark, rows, schema, colliding_columns):
    """Build a DataFrame with extra columns that collide with internal column names.

    Each extra column holds its own name as its value.
    """
    extended_schema = ", ".join(
        [schema, *[f"`{name}` string" for name in colliding_columns]]
    )
    return spark.createDataFrame(
        [(*row, *colliding_columns) for row in rows], extended_schema
    )


def documents(spark, rows, colliding_columns=()):
    return make_df_with_colliding_columns(
        spark, rows, "doc_id bigint, text string", colliding_columns
    )


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def assert_no_python(df):
    assert not [
        node for node in plan_nodes(df) if re.search("Python|Arrow|Pandas", node)
    ]


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted([components[a], components[b]], key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return components
