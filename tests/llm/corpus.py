"""Synthetic text generators and a small test corpus with edge-case rows."""

import random

from skipscan.llm.queries import SCHEMAS
from tests.support import write_parquet

# Each synthetic language has its own syllables.
SYLLABLES = {
    "en": "th er an ing",
    "de": "sch ung ei ber",
    "fr": "eau oi é ment",
    "es": "ción ll os ña",
}
INSULTS = ["grobnak", "snivvel", "murgle"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "É é É x \U0001f525 \x00",
    "a a a a a\na\n\na\n",
]
# Extra columns whose names collide with output and intermediate columns. One has an unhashable type (map).
COLLIDING_SCHEMA = "score string, row string, doc string, _doc string, _salt string, rate map<string,int>, n_hit string"
COLLIDING_VALUES = ("s", "r", "d", "_d", "_s", None, "h")


def make_prose(seed, n_words=80, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def add_insults(text, seed):
    """Insert a random insult after every 30th word, starting with the first."""
    choose = random.Random(seed).choice
    return " ".join(
        word if index % 30 else f"{word} {choose(INSULTS)}"
        for index, word in enumerate(text.split(" "))
    )


def write_corpus(folder, **rows_by_table):
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)
