"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
CLASHING_COLUMN_NAMES = (
    "doc",
    "variant",
    "row",
    "kept",
    "line",
    "node",
    "words",
    "score",
    "size",
    "first",
    "it",
    "odd.name",
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh sh ly ing".split(),
    "de": "ch ei ge sch ung keit ver zu pf tz äu ö ü ß lich".split(),
    "es": "os as ción ado que ll rr ñ ó í ja bo ue ez mente".split(),
}


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng.random(), 1)
    return " ".join(tokens)


def documents(spark, rows, clashing=False):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows.

    ``clashing`` adds columns whose names are likely to collide with internal columns or need quoting.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    for name in CLASHING_COLUMN_NAMES if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def make_edge_case_rows(long_words=30_000):
    """Return rows covering nulls, blanks, a very long text, duplicate rows and duplicate IDs. IDs start at 1000."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\x0b\r\n "),
        (1003, "One"),
        (1004, "oNE"),
        (1005, "É\u00a0é \x00 漢字 😀 a\u2003b"),
        (1006, generate_text("long", long_words)),
        (1007, generate_text("twice", 60)),
        (1007, generate_text("twice", 60)),
        (1008, generate_text("shared id", 60)),
        (1008, generate_text("other text", 60)),
        (None, generate_text("no id", 60)),
        (None, generate_text("no id either", 60)),
        (None, None),
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def brute_force_components(sets):
    """Label each set with the lowest index in its connected component, linking all pairs with Jaccard >= 0.8."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and labels[i] != labels[j] and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
