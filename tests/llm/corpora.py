"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from zoneweave.sources.tables import create_literal_table

# The operators' intermediate and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "added block bytes contaminated copies copy count decision digest draw found guess key label "
    "leaks part rank rate row rule score shard size slot target toxic verdict a.b"
).split()
BLANK_TEXTS = [None, "", " \t\r\n"]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_literal_table(
            spark, padded_rows, "doc_id bigint, text string, lang string, source string"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def preserves_other_columns(result: DataFrame, *replaced: str) -> bool:
    """Check that each conflicting column appears once and exactly those in ``replaced`` changed."""
    row = result.first().asDict()
    return len(row) == len(result.columns) and all(
        (row[name] == "mine") != (name in replaced) for name in CONFLICTING_COLUMNS
    )


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(rng, count, alphabet))


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word insertions, deletions and substitutions."""
    result = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(result) + 1)
        n_removed, n_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + n_removed] = words(rng, n_added)
    return result


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase A-Z and split on ASCII whitespace, as a reference for the tokenizer."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
