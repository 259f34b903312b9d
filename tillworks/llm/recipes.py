"""Classification and packing settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm import packing, toxicity
from tillworks.llm.tables import DOCUMENTS, LABELS
from tillworks.sources.store import Store

TOXICITY_THRESHOLD = 0.5

# A tokenizer that drops whitespace, and its end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def with_toxicity(documents: DataFrame, corpus: Store) -> DataFrame:
    """Add ``p_junk``, ``p_toxic`` and a ``toxic`` flag from a classifier chain trained on the corpus's labelled rows.

    The labels cover two categories of unwanted text. Junk comes first in the chain, so that the toxicity model
    can distinguish shouting and spam from abuse.
    """
    labels = corpus.read(LABELS).select(
        "doc_id", (col("quality") == 0).alias("junk"), "toxic"
    )
    chain = toxicity.fit_chain(corpus.read(DOCUMENTS), labels, ["junk", "toxic"])
    return chain.predict(documents).withColumn(
        "toxic", col("p_toxic") >= TOXICITY_THRESHOLD
    )


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their token ids."""
    return packing.pack_documents(documents, TOKENIZER_FILE, END_ID, by_word=True)
