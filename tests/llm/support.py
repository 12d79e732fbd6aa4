"""Helpers for building small synthetic test corpora."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def documents(spark, texts):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def words(seed, n_words):
    """Generate random words that are unlikely to repeat within or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_words)
    ]


def prose(seed, n_sentences):
    """Generate sentences of varying length that include some stop words."""
    rng = random.Random(seed)
    vocabulary = words("prose", 400) + ["the", "of", "and", "a", "in"] * 40
    sentences = [
        rng.choices(vocabulary, k=rng.randint(3, 16)) for _ in range(n_sentences)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}
