"""A small synthetic dataset for training the PII tagger until you have labelled examples of your own.

All data is generated from the templates below. In a template, `<kind|...>` marks a span, `#` is a random digit,
and `{...}` is a named placeholder replaced with a random value.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.word_shapes import CUES

_PLACEHOLDER_TEMPLATES = {
    "person": [
        "{Word}",
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {I}. {Word}",
        "{Word} {Word}-{Word}",
    ],
    "house": ["#", "##", "###", "####"],
    "day": ["#", "##"],
    "date": [
        "19##-##-##",
        "##/##/19##",
        "##.##.19##",
        "{day} {Month} 19##",
        "{Month} {day}, 19##",
    ],
    "card": [
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ],
    "part": ["#", "##", "###"],
    "ip": ["{part}.{part}.{part}.{part}"],
    "number": ["(###) ###-####", "###-###-####", "###.###.####"],
    "loose": [
        "### ####",
        "###-####",
        "0## #### ####",
        "0#### ######",
        "##########",
        "0# ## ## ## ##",
        "{number}",
    ],
    "cue": [
        "{at}",
        "{At}",
        "{AT}",
        "{dot}",
        "{domain}",
        "{street}",
        "{Street}",
        "{STREET}",
        "{month}",
        "{phone}",
    ],
}
_PII_TEMPLATES = [
    *["{Title} <name|{person}>", "{Title}. <name|{person}>"] * 3,
    "my name is <name|{person}>",
    "My name is <name|{person}>",
    "Name: <name|{person}>",
    "<address|{house} {Word} {Street}>",
    "<address|{house} {Word} {Word} {Street}>",
    "born on <birth_date|{date}>",
    "born <birth_date|{date}>",
    "Date of birth: <birth_date|{date}>",
    "DOB: <birth_date|{date}>",
    "<local_phone|{number}>",
    "{Phone}: <local_phone|{loose}>",
    "{phone} <local_phone|{loose}>",
    "<card_number|{card}>",
    "+# <local_phone|{number}> <card_number|{card}>",
    "{ip} <card_number|{card}>",
    "<card_number|{card}> {ip}",
    "<ssn|###-##-####>",
    "SSN: <ssn|###-##-####>",
    "social security number <ssn|#########>",
    "<spelled_email|{word} at {word} dot {domain}>",
    "<spelled_email|{word}.{word} [at] {word} [dot] {domain}>",
    "<spelled_email|{word} [at] {word} [dot] {domain}>",
    "<spelled_email|{word}(at){word}.{domain}>",
]
# Negative examples for the CRF: text that resembles PII, and PII that the regex patterns already handle.
_NON_PII_TEMPLATES = [
    "{date}",
    "on {date}",
    "Date: {date}",
    "{Word} {Word}",
    "{Word} {Word} {Word} {Word} {Word} {Word}",
    "{Word}: {person}",
    "{WORD} {WORD}{noise} {WORD}{noise} {Word}{noise}",
    "{word}{noise} {word}{noise} {word}{noise}",
    "{Word}. {Street}. {Word} {street}",
    "{Word} {Street} {Street} {Word} {Street}",
    "{word}{noise} {Street}{noise} {Word}{noise} {cue}{noise}",
    "{word}.{noise} {Word}{noise} {Street} {cue}.{noise}",
    "{cue} {word} {word} {word} {cue} {cue}",
    "{word} at {word} {word}",
    "at {word} at {word} at at at at at at",
    "{word}. At {word} {domain}",
    "the name of {Word}",
    "born in {Word}",
    "{word} {title} {word} {phone} {word}",
    "{house} {word}",
    "{house} {Word} {word}",
    "{house}. {Word} {Word}",
    "{Reference} #.#.",
    "{reference} {house}.",
    "{Reference}: ##########",
    "{reference} ###-#######",
    "{WORD}-{WORD} #.#.",
    "{Word} (19##) ###-###",
    "19##-19##",
    "#,###,###.##",
    "##:##:##",
    "### ### ###",
    "{ip}",
    "{ip} {Word} {word}",
    "{word}.##@{word}#.{word}.{domain}",
    '{word} = "##{i}###{i}{i}####{i}##########{i}#{i}#########{i}"',
]
_RANDOM_TOKEN_TEMPLATES = [
    "{word}",
    "{word}",
    "{Word}",
    "{Word}",
    "{WORD}",
    "{I}",
    "{cue}",
    "{house} {word}",
    "{ip}",
]
_NOISE_CHARACTERS = "!?.|*%&$#-;:'\""
_SYLLABLES = "ba co di fen gor ha is jun ka lo mer nu o pi qua ri sel to u ver wi xa yo zen".split()


def generate_pii_examples(
    spark: SparkSession, rows: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate `rows` labelled sentences as (text, spans). Use a different seed to build an evaluation set."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(rows)])
    )


def _generate_example(rng: random.Random) -> dict:
    parts = [
        _generate_filler_text(rng),
        rng.choice(_PII_TEMPLATES),
        _generate_filler_text(rng),
        rng.choice(_NON_PII_TEMPLATES),
        _generate_filler_text(rng),
    ]
    if rng.random() < 0.4:
        parts[1] = rng.choice(_NON_PII_TEMPLATES)
    parts = parts[:: rng.choice([1, -1])][rng.random() < 0.2 : 5 - (rng.random() < 0.2)]
    template = "".join(
        part + rng.choice([" ", " ", " ", " ", ", ", ". {Word} ", ".\n", "\n"])
        for part in parts
    )
    text, spans = "", []
    for prefix, kind, value in re.findall(
        r"([^<]*)(?:<(\w+)\|([^>]*)>)?", _fill_template(template.strip(), rng)
    ):
        if kind:
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
        text += prefix + value
    return {"text": text, "spans": spans}


def _generate_filler_text(rng: random.Random) -> str:
    """Return a template of plain words or mixed word shapes, so the tagger cannot rely on word shape alone."""
    if rng.random() < 0.5:
        return " ".join(["{word}"] * rng.randint(1, 8))
    tokens = [
        rng.choice(_RANDOM_TOKEN_TEMPLATES) + rng.choice(["", "", ".", ",", "{noise}"])
        for _ in range(rng.randint(0, 5))
    ]
    return " ".join(["{word}", *tokens, "{word}"])


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        name = match[1]
        if name is None:
            return str(rng.randrange(10))
        if name == "noise":
            return rng.choice(["", "", " "]) + rng.choice(
                _NOISE_CHARACTERS
            ) * rng.randint(1, 3)
        if name in _PLACEHOLDER_TEMPLATES:
            return _fill_template(rng.choice(_PLACEHOLDER_TEMPLATES[name]), rng)
        if name.lower() == "word":
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        else:
            word = rng.choice(
                "abcdef" if name.lower() == "i" else CUES[name.lower()].split()
            )
        return (
            word.upper()
            if name.isupper()
            else word.capitalize() if name[0].isupper() else word
        )

    return re.sub(r"#|\{(\w+)}", replace_placeholder, template)
