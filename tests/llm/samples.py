"""Helpers for building small test corpora. All text is synthetic."""

import random

from tallyframe.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from tallyframe.sources.tables import create_local_dataframe
from tests.awkward_data import write_table

TABLES = (DOCUMENTS, LABELS, BENCHMARK, CONVERSATIONS)

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "shi", "wa", "ko"],
    "ol": ["ol", "und", "er", "sch", "ät", "ei", "ung", "be"],
    "zh": ["жи", "да", "ро", "ск", "ой", "не", "ва", "ли"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "?!... 12 34",
    "Zero\0byte, no\xa0break and line breaks\r\n\r\n",
    "\N{GRINNING FACE} İstanbul ǅ ſ 𝒜𝒷 ½ 한국어",
    "x" * 30_000,
    "again " * 20_000,
]


def words(rng: random.Random, count: int, language: str = "ka") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_sentences: int, language: str = "ka") -> str:
    """Generate text made of sentences of ten random words each."""
    sentences = (" ".join(words(rng, 10, language)) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, texts):
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_local_dataframe(spark, "doc_id long, text string", enumerate(texts))


def edge_case_documents(spark, *conflicting_columns):
    """Create a DataFrame of the edge-case texts plus a null ID and a duplicate row.

    Extra string columns are added to test name collisions and quoting.
    """
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    extra_columns = [*conflicting_columns, "row", "key", "_salt", "a.b"]
    schema = ", ".join(
        ["doc_id long, text string", *[f"`{name}` string" for name in extra_columns]]
    )
    return create_local_dataframe(
        spark, schema, [(*row, *extra_columns) for row in rows]
    )


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables and return the directory. Tables given no rows are written empty."""
    for table in TABLES:
        write_table(table.path(data_dir), table, rows_by_table.get(table.name, []))
    return str(data_dir)
