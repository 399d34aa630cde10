"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "count",
    "rank",
    "slot",
    "hash",
    "size",
    "group",
    "position",
    "host",
    "slice",
    "stream",
    "tail",
    "node",
    "kept",
    "dotted.name",
)


def random_text(seed, num_words=80):
    """Generate random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    letters = "ghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two words \x1c and more\x85 \n\n",
    "naïve 日本語 🙂 text\x00with a null byte",
    "x" * 30_000,
    "a b c " * 40,
    "line\nline\n \n \nline\r\n# $ <b> line",
    random_text("long", 20_000),
]


def documents(spark, rows, clashing=False):
    """Build a DataFrame of ``(doc_id, text, lang, source)`` rows; missing fields are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.repeat("mine", len(table)))
    return spark.createDataFrame(table)


def make_edge_case_rows():
    """Return rows covering every edge-case text, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (100, random_text(100), "en", "a")
    return [
        *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (101, random_text(101), "en", "a"),
        (101, "short", "en", "b"),
        (None, random_text(102), "de", "b"),
        (None, None, None, None),
    ]
