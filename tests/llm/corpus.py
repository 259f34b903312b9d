"""Small synthetic corpora and edge-case rows that every operator must handle."""

import re
from random import Random

from pyspark.sql.functions import lit

from tillworks.llm.tables import DOCUMENTS

MAX_DOC_ID = 2**63 - 1

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ri mo ken sal dun pe lo vis ar".split(),
    "bb": "schü ung ber zwei ach te ler pfo ig en".split(),
    "cc": "ко ли ра мен ству да не про зи ть".split(),
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    document Document_ finding record row key id version words word seed place window group limits salt node kept
    score secrets n_words N_Dropped removed_spans contaminated p_toxic lang_pred ids start rank draw
""".split() + ["odd.name"]


def generate_text(seed, n_words, lang="aa"):
    rng = Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def replace_words(text, *positions):
    """Replace the words at the given positions with new words."""
    return " ".join(
        f"new{i}x{sum(positions)}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, unusual characters, long texts, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "\x00 É\xa0é   😀😀 \x1c\x85 İK ſ"),
        (9005, "x" * 70_000),
        (9006, generate_text("long", 30_000)),
        (9007, "again " * 500),
        *[(9008, generate_text("repeated row", 40))] * 2,
        (9009, generate_text("first version", 40)),
        (9009, generate_text("second version", 40)),
        (None, generate_text("no id", 40)),
        (-(2**63), "12 345 !?"),
    ]


def table(spark, texts, num_partitions=3, clashing=False):
    """Create a documents DataFrame with up to ``num_partitions`` partitions from (doc_id, text[, lang[, source]]).

    If ``clashing`` is set, add ``CONFLICTING_COLUMNS`` to test for column name collisions.
    """
    records = [dict(zip(DOCUMENTS.columns, row)) for row in texts]
    documents_df = spark.createDataFrame(records, DOCUMENTS.schema).coalesce(
        num_partitions
    )
    return (
        documents_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
        if clashing
        else documents_df
    )


def sort_records(records):
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_columns_preserved(result_df, *replaced_columns):
    """Assert that column names are unique and conflicting input columns are unchanged, except ``replaced_columns``."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert set(
        result_df.select(*[f"`{name}`" for name in preserved_columns]).first()
    ) == {"mine"}
