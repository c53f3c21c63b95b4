"""Rules that map spelling variants to their canonical form."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.columns import as_column


@dataclass(frozen=True)
class Rule:
    """Maps text that starts with one of `prefixes`, or is listed in `equals`, to `standard`."""

    standard: str
    prefixes: Sequence[str] = ()
    equals: Sequence[str] = ()


@dataclass(frozen=True)
class SpellingRules:
    """Rules for a catalog's author and format columns, each in order of precedence."""

    authors: Sequence[Rule] = ()
    formats: Sequence[Rule] = ()

    @classmethod
    def from_json(cls, text: str) -> SpellingRules:
        """Parse a JSON object whose `authors` and `formats` are lists of serialized `Rule`s."""
        config = json.loads(text)
        return cls(
            authors=[Rule(**rule) for rule in config["authors"]],
            formats=[Rule(**rule) for rule in config["formats"]],
        )


# Known author and format variants used by the catalog's suppliers.
CATALOG_RULES = SpellingRules(
    authors=(
        Rule("Ibrela Sovando Quiz", prefixes=("Ibrela Sovando",)),
        Rule(
            "Ordano Velquez-Brumar",
            prefixes=("Ordano Velquez", "Ordano Vélquez", "ORDANO VELQUEZ"),
        ),
        Rule(
            "Nesiro Tarmo Zuel",
            prefixes=(
                "Nesiro Tarmo",
                "Nésiro Tarmo",
                "Tarmo de Zuel",
                "Tarmo De Zuel",
                "Tarmo Nesi",
            ),
            equals=("TARMO DE ZUEL",),
        ),
        Rule(
            "Ulmiel de Brontaza Quevel",
            prefixes=("Ulmiel de Bron", "Ulmiel De Bron"),
            equals=(
                "Ulmiel Brontaza",
                "Ulmiel BRONTAZA QUEVEL",
                "Mr Ulmiel de Brontaza",
                "Ulmeil de Brontaza Quevel",
            ),
        ),
    ),
    formats=(
        Rule("Libro de bolsillo", prefixes=("Libro de ",)),
        Rule("Tapa dura", equals=("Turtleback",)),
    ),
)


def standardize(text: Column | str, rules: Sequence[Rule]) -> Column:
    """Apply the first matching rule (case- and accent-sensitive), or return the text unchanged."""
    text = as_column(text)
    replacements = []
    for rule in rules:
        patterns = [re.escape(prefix) for prefix in rule.prefixes]
        patterns += [re.escape(value) + r"\z" for value in rule.equals]
        if patterns:
            replacements.append(
                F.when(text.rlike(rf"\A(?:{'|'.join(patterns)})"), rule.standard)
            )
    return F.coalesce(*replacements, text)
