"""Synthetic training data for the PII model, for use when no labelled documents are available.

Synthetic PII values and hard negatives are injected into passages sampled from the corpus. Any other candidate in
those passages is labelled negative, which teaches the model the corpus's own false positives. To avoid training it to
miss real PII, passages that may contain PII are excluded and each passage is used only a few times.
"""

import random
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matchloom.llm.corpus import text_or_empty
from matchloom.llm.pii_candidates import (
    iban_remainder,
    has_pii_signal,
    passes_luhn,
    generate_candidates,
    find_strict_matches,
)
from matchloom.llm.spans import SPAN_TYPE, Span
from matchloom.workspace import ship_library


class PiiTemplates(NamedTuple):
    """Templates for one PII kind: ``evident`` values are always PII, ``ambiguous`` ones only within the ``phrases``.

    Each field is a pipe-delimited list. In a value template, # is a digit, % a digit from 1 to 9, ^ a hexadecimal
    digit, ~ an uppercase letter, * a word and & a capitalised word.
    """

    evident: str
    ambiguous: str
    phrases: str


PII_TEMPLATES = {
    "email": PiiTemplates(
        "* [at] * [dot] com|*.*(at)*.org|* at * dot net|*## @ *.com|* {at} * {dot} * {dot} edu|*_* AT * DOT de",
        "* at *.com|*.* at *.org",
        "Email: {}|You can write to {}|mail me, {}|Contact {} for details|reach me under {}|send it to {}",
    ),
    "ip": PiiTemplates(
        "2001:db8:^^^^:^^^^:^^^^:^^^:^^^^:^^^^|2001:db8::^^^^:^^^^|2a0#:^^^^:^^^::^^",
        "",
        "login from {}|client {} connected|the host has the address {}",
    ),
    "card": PiiTemplates(
        "4### #### #### ####|5###-####-####-####|%###############|37## ###### #####|4###.####.####.####",
        "",
        "card number {}|Charge it to {}|my visa is {}|Tarjeta: {}",
    ),
    "phone": PiiTemplates(
        "(%##) ###-####|2##-###-####|7##.###.####|0# ## ## ## ##|0### #######|0##/#######|(0##) ###-####|0## ### ## ##",
        "%#########|%##-####|%## ### ####|%## ## ## ##|%### ####",
        "Call {}|tel. {}|Phone: {}|text me on {}|my mobile number is {}|Fax {}|you can reach us at {}",
    ),
    "ssn": PiiTemplates(
        "###-##-####",
        "#########|### ## ####",
        "SSN {}|social security number: {}|the taxpayer is {}",
    ),
    "iban": PiiTemplates(
        "DE00 #### #### #### #### ##|GB00~~~~##############|ES00 #### #### #### #### ####",
        "",
        "IBAN {}|transfer it to {}|our bank account is {}",
    ),
    "birthdate": PiiTemplates(
        "",
        "19##-0%-1#|2#.0%.19##|0%/1#/200#|%/%/##",
        "born on {}|DOB: {}|date of birth {}|my birthday is {}",
    ),
    "name": PiiTemplates(
        "",
        "& &|& &|& & &|& ~. &|& &-&|& van &",
        "My name is {}|Dear {},|Mr. {} was there|Dr {} said so|signed by {}|Name: {}|our patient {} has|regards, {}|"
        "{}, {address}|{} lives at {address}|to {}\n{address}",
    ),
    "address": PiiTemplates(
        "%## & Street|%# & & Avenue|%### & Rd|% & Lane|&straße %#|&weg %|%# rue de la &|Calle & %#|Via & &, %",
        "",
        "I live at {}|Address: {}|ship it to {}|they moved to {} last year",
    ),
    "id_number": PiiTemplates(
        "",
        "~########|~~#######|~###-####-####|%########|########~|~~######~",
        "passport number {}|Passport: {}|driving licence {}|national insurance no. {}|identity card {}",
    ),
}

# Hard negatives: templates for values that only resemble PII, mapped to their context phrases.
NON_PII_TEMPLATES = {
    "978-#-###-#####-#|%######|%####-####|AB##############|*-#######|~~-######|~###~##|%##-###-#####": (
        "order {} has shipped|Invoice {}|ticket {}|serial number {}|the part is {}|tracking id {}"
    ),
    "1############|%############|%###############|%#################": "timestamp {}|barcode {}|they counted {}",
    "%#.######|%.##########|0.#########|% ### ###|%# ### ###|%.###.###|$%######|* @ %.##": "a total of {}|price {}",
    "19##-20##|20##-0%-1#|20##-0%-1# 1#:3#:2#|1#:4#:0#|0%.1#.20##|0%/1#/20## 1#:##": "published on {}|until {}",
    "%.#.##|%.##.####.###|%##.%###.##.###|^^:^^:^^:^^:^^:^^": "version {}|build {}|the device {}",
    "%# %# %# %# %# %# %# %#|19## 19## 20## 20##|0000 0000 0000 0000 0|%## %## %###|%## %# %###": "Sizes: {}|score {}",
    "* at the dot *|look at a dot *|* at *.&|* at *.*|us at *.com|online at *.org|* at 1#.##": "we {}|visit {}",
    "& University|New &|The & &|& Support Team|& &|& & &|& Street|& City Council": "Dear {},|in {}|see {}|from {} to",
    "Chapter %#|& %|%# & &|%### &|& & 20##|% * &|%# * of &": "see {}|in {}|we moved to {}",
}

FILLER_WORDS = (
    "a",
    "and",
    "at",
    "for",
    "in",
    "is",
    "it",
    "me",
    "my",
    "number",
    "of",
    "on",
    "our",
    "the",
    "to",
    "us",
)

USES_PER_PASSAGE = 3

_EXAMPLES_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def sample_passages(
    docs: DataFrame, count: int = 2_000, max_length: int = 1_000, seed: int = 0
) -> list[str]:
    """Sample up to ``count`` passages of at most ``max_length`` characters from random offsets in random documents."""
    doc_hash = xxhash64(lit(seed), "doc_id")
    text = text_or_empty()
    start = 1 + pmod(doc_hash, greatest(length(text) - max_length, lit(1)))
    sampled_df = docs.where(pmod(doc_hash, lit(max(docs.count(), 1))) < count)
    passages = sampled_df.select(
        substring(text, start.cast("int"), max_length).alias("passage")
    ).distinct()
    return [
        passage
        for (passage,) in passages.orderBy(xxhash64("passage")).take(count)
        if not any(
            has_pii_signal(passage, span)
            for span in generate_candidates(passage, find_strict_matches(passage))
        )
    ]


def generate_synthetic_examples(
    spark: SparkSession,
    count: int = 12_000,
    seed: int = 0,
    passages: Sequence[str] = (),
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, using random words once ``passages`` run out."""
    ship_library(spark)
    return spark.range(count).mapInArrow(
        partial(_generate_example_batches, seed, passages),
        from_arrow_schema(_EXAMPLES_SCHEMA),
    )


def inject_phrase(
    passage: str,
    phrase: str,
    values: Sequence[tuple[str | None, str]],
    chance: random.Random,
) -> dict:
    """Insert ``phrase`` into ``passage`` at a random word boundary and return the text with its PII spans.

    ``values`` are (kind, text) pairs that fill the phrase's placeholders in order. A kind of None marks non-PII.
    """
    insert_offset = passage.rfind(" ", 0, chance.randrange(len(passage) + 1)) + 1
    text = passage[:insert_offset]
    spans = []
    value_iter = iter(values)
    for literal_text, field_name, *_ in string.Formatter().parse(phrase):
        text += literal_text
        if field_name is not None:
            kind, value = next(value_iter)
            spans += [Span(len(text), len(text) + len(value), kind)] if kind else []
            text += value
    return {
        "text": text
        + chance.choice([" ", " ", ". ", ", ", "\n"])
        + passage[insert_offset:].lstrip(),
        "spans": spans,
    }


def fill_template(template: str, chance: random.Random, kind: str | None = None) -> str:
    """Generate a random value from ``template``, with valid check digits if the ``kind`` has them."""
    charsets = {
        "#": string.digits,
        "%": string.digits[1:],
        "^": string.hexdigits[:16],
        "~": string.ascii_uppercase,
    }
    word_generators = {"*": _word, "&": lambda chance: _word(chance).title()}
    value = "".join(
        (
            word_generators[char](chance)
            if char in word_generators
            else chance.choice(charsets.get(char, char))
        )
        for char in template
    )
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )


def _generate_example_batches(
    seed: int, passages: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for example_id in batch["id"].to_pylist():
            passage_index = example_id // USES_PER_PASSAGE
            examples.append(
                _generate_example(
                    random.Random(f"{seed}:{example_id}"),
                    passages[passage_index] if passage_index < len(passages) else "",
                )
            )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)


def _generate_example(chance: random.Random, passage: str) -> dict:
    def choose_option(*option_lists: str) -> str:
        return chance.choice(
            [
                option
                for options in option_lists
                for option in options.split("|")
                if option
            ]
        )

    filler = [
        chance.choice([_word(chance), chance.choice(FILLER_WORDS)])
        for _ in range(chance.randrange(16))
    ]
    passage = passage or " ".join(filler)
    if chance.random() < 0.35:
        templates, phrases = chance.choice(list(NON_PII_TEMPLATES.items()))
        template = choose_option(templates)
        phrase = choose_option(phrases, "{}")
        # Omit the phrase for random capitalised words: after a greeting they would be indistinguishable from a name.
        return inject_phrase(
            passage,
            "{}" if template in ("& &", "& & &") else phrase,
            [(None, fill_template(template, chance))],
            chance,
        )
    kind, (unambiguous, ambiguous, phrases) = chance.choice(list(PII_TEMPLATES.items()))
    template = choose_option(unambiguous, ambiguous)
    if chance.random() < 0.4:
        is_unambiguous = template in unambiguous.split("|")
        phrase = (
            "{}"
            if is_unambiguous or kind == "name"
            else chance.choice(["{}", choose_option(*NON_PII_TEMPLATES.values())])
        )
        return inject_phrase(
            passage,
            phrase,
            [(kind if is_unambiguous else None, fill_template(template, chance, kind))],
            chance,
        )
    # Sometimes skip the check digits: a mistyped number is still PII, but can only be identified from context.
    value = fill_template(template, chance, kind if chance.random() < 0.7 else None)
    address = fill_template(choose_option(PII_TEMPLATES["address"].evident), chance)
    # A name immediately follows its context keyword; other values may appear a few words later.
    gap_words = chance.choices(
        FILLER_WORDS, k=0 if kind == "name" else chance.choice([0, 0, 1, 2])
    )
    phrase = choose_option(phrases).replace("{}", " ".join([*gap_words, "{}"]))
    return inject_phrase(passage, phrase, [(kind, value), ("address", address)], chance)


def _word(chance: random.Random) -> str:
    return "".join(chance.choices(string.ascii_lowercase, k=chance.randint(3, 9)))
