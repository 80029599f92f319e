"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use themselves, for testing name collisions.
CLASHING_NAMES = (
    "block row start end spans part key size shard slot found carried class_id first bucket digest"
    " bytes rank score lang_pred n_words n_hit contaminated perspective turns mask place gram seen"
    " query_block candidate_block query_id ids offset _salt _key_hash"
).split()


def random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyzéü"):
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Return the text with the words at ``positions`` replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{sum(positions)}"
    return " ".join(words)


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_shingles(words, size=5):
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows with extra columns to test name collisions."""
    return with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def with_clashing_columns(df):
    extra_cols = [
        f"'extra' AS {name}" for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)
