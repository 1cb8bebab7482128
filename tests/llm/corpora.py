"""Small test corpora. All texts, insults and credentials in them are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "bor", "ni", "qua", "ß", "el")
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]

# Names that collide with the operators' internal columns and aliases.
CLASHING_COLUMNS = """
    checksum doc found row node key root spans start end kept stratum n_words fingerprint component_id
    terms label score ids length offset order piece words
""".split()


def prose(seed, n_words=80):
    rng = Random(seed)
    return " ".join(
        word + ".\n" * (rng.random() < 0.05) for word in rng.choices(WORDS, k=n_words)
    )


def make_near_duplicate(text, seed, edits=1):
    """Return a near-duplicate of ``text`` with ``edits`` random word replacements."""
    rng, words = Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Zwölf Boxkämpfer jagen 茶 😀 \x00 İ é <|endoftext|> <s> it's  12345\r\n\n"),
    (6, prose("long", 40_000)),
    (7, "a" * 30_000),
    (8, "ha " * 3_000),
    (9, prose("repeated")),
    (9, prose("repeated")),
    (10, prose("first under its id")),
    (10, prose("second under its id")),
    (None, prose("nameless")),
    (None, prose("copied")),
    (-(2**63), prose("copied")),
    (2**63 - 1, prose("copied")),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame with the standard documents schema from (id, text) pairs."""
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        pa.schema({"doc_id": "i8", "text": "str"}),
    )
    metadata_columns = {
        "lang": lit("en"),
        "source": lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return (
        spark.createDataFrame(table)
        .withColumns(metadata_columns)
        .repartition(partitions)
    )


def edge_case_documents(spark):
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit(name) for name in [*CLASHING_COLUMNS, "a.b"]}
    )


def labels(spark, rows):
    """Create a labels DataFrame from (id, quality, toxic) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_rows(df, *columns):
    """Collect the given columns (all by default) into a Counter of tuples for order-independent comparison."""
    table = df.select(*columns or "*").toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
