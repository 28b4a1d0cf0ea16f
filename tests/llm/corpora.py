"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = "doc line key id words token row score count bucket part fingerprint shingle position vector".split()


def make_vocabulary(
    size: int, seed: int = 0, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return list(
        dict.fromkeys(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(size)
        )
    )


def apply_random_edits(
    words: list[str], n_edits: int, rng: random.Random, vocabulary: list[str]
) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) or 1)
        words[pos : pos + 1] = rng.choice(
            [
                [rng.choice(vocabulary)],
                [rng.choice(vocabulary), *words[pos : pos + 1]],
                [],
            ]
        )
    return words


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_COLUMNS})
