"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    before bucket content_hash copies count document edges fingerprint ids kept label length
    n_tokens n_words partition row score size spans start step stratum token toxic turn uses words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é\u00a0\u2028😀 \x1c x",
    "x" * 30_000,
]

_LANGUAGES = {
    "aa": ("the of and to in is it on".split(), "th an er on re in ed nd".split()),
    "bb": (
        "der die und zu das mit von im".split(),
        "sch ung ei keit ä pf tz ge".split(),
    ),
    "cc": ("и в не на что по как из".split(), "ко ст ра но ли ва же ть".split()),
}


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random text in which about a third of the words are the language's stopwords."""
    stopwords, syllables = _LANGUAGES[language]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(stopwords)
        return "".join(rng.choices(syllables, k=rng.randint(3, 5)))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("theirs"))
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)
