"""Small synthetic corpora for tests."""

import random

from hypothesis import HealthCheck, settings

from clickrank.sources.scratch import local_table

# Disable timing checks, because property tests share the machine with Spark.
relaxed_settings = settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " one ",
    "Ünï ÜNÏ ΣΑΣ İstanbul ǅ straße",
    "no break em\x1cseparator\x85next line zero\x00byte",
    "é ́accent 😀😀 日本語のテキスト",
    "It's 2024, isn't it?! <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "# a * b $ c % d & e | f <g>\n\n# a * b $ c % d & e | f <g>\r\n \n \nend\nend\n",
    "la " * 40,
    "x" * 5_000,
]

# Column names that the operators also use internally, included to catch collisions.
CONFLICTING_COLUMNS = (
    "row identity host key slot bucket kept component score ids n_words toxic".split()
)


def random_text(seed, length):
    """Generate `length` random words. Different seeds are unlikely to give the same sequence."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 2))) for _ in range(length)
    )


def documents(spark, rows):
    """Build a three-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    rows_with_source = [(*row, "site")[:3] for row in rows]
    docs = local_table(
        spark, rows_with_source, "doc_id long, text string, source string"
    ).coalesce(3)
    return docs.selectExpr("*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS])


def sorted_rows(rows):
    """Return rows as sorted tuples for order-independent comparison. Rows may contain nulls."""
    return sorted(map(tuple, rows), key=repr)
