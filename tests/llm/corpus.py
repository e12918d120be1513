"""Test corpus helpers. All words, insults and credentials in the test data are synthetic."""

import random
import string

from courtlab.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_WORDS = [
    "grobnik",
    "zlurp",
    *(f"vexnar{suffix}" for suffix in ("a", "ic", "ous", "ling")),
]

_RANDOM = random.Random(0)
_WORDS = [
    "".join(_RANDOM.choices(string.ascii_lowercase, k=2 + n % 7)) for n in range(3000)
]


def generate_text(seed, n_words, insults=0):
    """Generate ten-word sentences, one per line, with ``insults`` toxic words at random positions."""
    rng = random.Random(seed)
    words = rng.choices([*_WORDS, "größe", "été"], k=n_words)
    for position in rng.sample(range(n_words), insults):
        words[position] = rng.choice(TOXIC_WORDS)
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


def make_documents_df(spark, rows, *extra_columns):
    """Create a multi-partition (doc_id, text) DataFrame; each extra column holds its own name."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def reference_component_ids(ids, is_linked):
    """Return the minimum ID in each row's connected component. ``is_linked`` takes row indices."""
    components = [{node} for node in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
