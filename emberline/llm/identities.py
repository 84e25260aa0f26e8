"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Demographic identity terms. Terms in the same group are interchangeable within a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "straight", "queer", "homosexual", "heterosexual"),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    ("male", "female", "transgender", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "chinese", "indian", "mexican", "nigerian", "german", "turkish"),
    ("americans", "asians", "africans", "europeans", "arabs", "mexicans", "immigrants"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "teenage"),
)


def generate_counterfactuals(
    texts: DataFrame,
    term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swaps: int = 3,
) -> DataFrame:
    """Generate up to ``swaps`` variants of each distinct sentence in ``text`` with an identity term.

    ``sentence`` is the lowercased original. In ``swapped``, each identity term is replaced by
    another from its group in ``term_groups``, at an offset determined by the sentence's hash.
    """
    replacements = {
        term.lower(): [other.lower() for other in (*group[i + 1 :], *group[:i])]
        for group in term_groups
        for i, term in enumerate(group)
        if len(group) > 1
    }
    terms = F.lit(list(replacements)).cast("array<string>")
    replacement_map = F.map_from_arrays(
        terms, F.lit(list(replacements.values())).cast("array<array<string>>")
    )
    # Prefiltering with one regex alternation is far cheaper than tokenizing every sentence.
    term_pattern = (
        r"(?<!\p{L})(?:"
        + "|".join(rf"\Q{term}\E" for term in replacements)
        + r")(?!\p{L})"
    )
    tokens = F.regexp_extract_all("sentence", F.lit(r"\p{L}+|\P{L}+"), 0)

    def swap_term(token):
        choices = F.try_element_at(replacement_map, token)
        index = F.pmod(
            F.hash("sentence").cast("long") + F.col("turn"), F.array_size(choices)
        )
        return F.coalesce(F.get(choices, index.cast("int")), token)

    return (
        texts.select(F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("sentence"))
        .filter(F.col("sentence").rlike(term_pattern))
        .distinct()
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(swaps))))
        .select(
            "sentence",
            F.array_join(F.transform(tokens, swap_term), "").alias("swapped"),
        )
    )
