"""Small synthetic test corpora with many duplicates and edge cases."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from tillwise.functions.literals import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "one",
    "ONE",
    "é 漢字 🙂 a b \x00 c\x1cd",
    "x" * 700,
    "a b " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "block",
    "address",
    "size",
    "key",
    "count",
    "value",
    "line",
    "spans",
    "score",
    "row",
    "rank",
    "shard",
]


def generate_overlapping_texts(seed, count=60, words=40, vocabulary=25):
    """Generate texts from a small vocabulary, mostly by mutating an earlier text or splicing two together."""
    rng = random.Random(seed)
    vocab_words = [
        rng.choice(["w", "W", "ü"]) + str(index) for index in range(vocabulary)
    ]
    texts = []
    for _ in range(count):
        text = [
            word + rng.choice("      \t\n")
            for word in rng.choices(vocab_words, k=rng.randint(1, words))
        ]
        if texts and rng.random() < 0.7:
            suffix = (
                rng.choice(texts)[rng.randrange(words) :] if rng.random() < 0.3 else []
            )
            text = rng.choice(texts) + suffix
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(vocab_words) + " "
        texts.append(text)
    return ["".join(text) for text in texts]


def numbered(texts, seed=0):
    """Pair each text with a unique random ID. IDs are unsorted and may be negative."""
    return list(
        zip(
            random.Random(seed).sample(range(-50, 10**6), len(texts)),
            texts,
            strict=True,
        )
    )


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from `rows`, adding any missing `CONFLICTING_COLUMNS` to expose name collisions."""
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if f"{name} " not in schema
    }
    return local_table(spark, rows, schema).coalesce(3).withColumns(extra_columns)


def collect_sorted(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
