"""Tests for PII detection. All addresses and numbers in this module are fictitious."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from matchloom.llm import boosting
from matchloom.llm.pii import PiiModel, detect_pii, fit_pii_model
from matchloom.llm.pii_candidates import (
    CANDIDATE_GENERATORS,
    generate_candidates,
    find_strict_matches,
)
from matchloom.llm.pii_examples import (
    PII_TEMPLATES,
    fill_template,
    generate_synthetic_examples,
    inject_phrase,
    sample_passages,
)
from tests.llm.support import documents, records, canonicalize_rows

TEXT_FRAGMENTS = [*"a_@..- +(10٣", "a@b.c", "255", "256", "1.2.3", "4111", "1111" * 3]

REDACTIONS = {
    "Call me on (415) 555-0134 tomorrow.": "Call me on <phone> tomorrow.",
    "Write to ann [at] example [dot] com, or bo@example.org.": "Write to <email>, or <email>.",
    "Their SSN is 078-05-1120.": "Their SSN is <ssn>.",
    "Wire it to DE89 3704 0044 0532 0130 00 today.": "Wire it to <iban> today.",
    "They were born on 1984-03-12 in Lyon.": "They were born on <birthdate> in Lyon.",
    "Pay by card 3782 822463 10005 please.": "Pay by card <card> please.",
    "My visa is 4111111111111112, I think.": "My visa is <card>, I think.",
    "😀 login from 2001:db8::8a2e:7334 and 10.0.0.1": "😀 login from <ip> and <ip>",
    "Email me: ann at example.com": "Email me: <email>",
    "It belongs to Ann Example, 42 Maple Street, Springfield.": "It belongs to <name>, <address>, Springfield.",
    "My passport number is X1234567.": "My passport number is <id_number>.",
}
NON_PII_TEXTS = [
    "The report was published on 2021-03-12 at 10:45:07.",
    "The war of 1914-1918 cost 12 500 000 crowns.",
    "ISBN 978-3-161-48410-0, version 2.14.1, pi is 3.1415926535.",
    "Your order 4155550134 has shipped.",
    "They counted 4111111111111112 grains.",
    "Licensed under the terms of version 2.0.",
    "Look at the dot product",
    "Results: 512 384 1024",
    "The Apache License applies in New York and the United States.",
]

# (kind, formats, phrases) templates held out from training. A kind of None marks negative (non-PII) examples.
HELD_OUT_TEMPLATES = [
    (
        "email",
        "*-* <at> * <dot> io|*[AT]*.co.uk|*#(at)*(dot)fr",
        "questions go to {}|please reply to {}|({})",
    ),
    (
        "ip",
        "fe80::^^^^:^^^^:^^^^:^^^^|2607:^^^^:^:^::^^^",
        "blocked {} for an hour|IPv6: {}",
    ),
    (
        "card",
        "6011.####.####.####|34##-######-#####|30############",
        "paid with {}|debit no. {}",
    ),
    (
        "phone",
        "0049 3# #######|(02#) #### ####|1-8##-###-####|07### ######",
        "ring {} after six|Cell {}|or try {}",
    ),
    ("ssn", "###-## ####|###-##-####", "the form lists {} as the social|Tax no: {}"),
    (
        "iban",
        "FR00 #### #### #### #### #### ###|NL00~~~~##########",
        "rent goes to {}|Konto {}",
    ),
    ("birthdate", "1#-0%-19##|19##/0%/2#|%.%.19##", "(born {})|geboren am {}"),
    (
        "name",
        "& O'&|& de la &|&-& &|& Mc&",
        "Yours sincerely, {}|I am {} and|Mrs {} agreed|a tenant named {}",
    ),
    (
        "address",
        "%#b & Terrace|&gasse %#|%, avenue des & &|Plaza de & %",
        "the flat at {} is|home: {}|meet at {}",
    ),
    (
        "id_number",
        "~##~~##~#|~~~~~######~~|###-~~-####",
        "residence permit {}|Ausweis Nr. {}|passport no {} expired",
    ),
    (
        None,
        "%### %### %##|%#.%##.%##|% %## %###|%#-%#-%#|%##/%##/%###",
        "the readings were {}|Dimensions {}|({})",
    ),
    (
        None,
        "~~~-20##-#####|~#~###~|%#######~|1Z###~~##########",
        "fixed in {}|model {} costs|parcel {}",
    ),
    (
        None,
        "& Savings Bank|& Research Institute|Figure %#|%# Best &|Room %##",
        "thanks to {}|as {} shows|called {}",
    ),
    (None, "arrived at the.&|more at *.net|aim at this dot *|1#-0%-20##", "they {}|{}"),
]


@pytest.fixture(scope="module")
def model(spark, sample_rows) -> PiiModel:
    return fit_pii_model(
        generate_synthetic_examples(
            spark, passages=sample_passages(documents(spark, sample_rows[::2]))
        )
    )


def reference_pii_spans(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        products = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(product - 9 * (product > 9) for product in products) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_strict_matches_agree_with_reference_regexes(text):
    assert find_strict_matches(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "0", "a.", "1.", "+1", "a@", ":", "A1"]
)
def test_long_runs_do_not_cause_catastrophic_backtracking(run):
    text = f"x@y.z {run * 100_000} 1.2.3.4"
    matches = find_strict_matches(text)
    assert (0, 5, "email") in matches and (len(text) - 7, len(text), "ip") in matches
    assert all(
        end - start < 400 for start, end, _ in generate_candidates(text, matches)
    )


@settings(deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, " at ", "(AT)", " dot ", "ab", "Ab ", "::", "AB"]
        ),
        max_size=12,
    ).map("".join)
)
def test_generator_prefilters_do_not_drop_candidates(text):
    assert generate_candidates(text, []) == sorted(
        {span for generator in CANDIDATE_GENERATORS for span in generator.spans(text)}
    )


def test_detect_pii_matches_brute_force(spark, model, rows):
    results = records(detect_pii(documents(spark, rows), model))
    matches = [
        (row["doc_id"], [tuple(span.values()) for span in row["matches"]])
        for row in results
    ]
    assert canonicalize_rows(matches) == canonicalize_rows(
        (doc_id, reference_pii_spans(text)) for doc_id, text, _ in rows
    )
    assert not any(reference_pii_spans(row["redacted"]) for row in results)


def test_redaction_depends_on_format_and_context(spark, model):
    result_df = detect_pii(
        documents(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS])), model
    )
    assert [row["redacted"] for row in records(result_df.orderBy("doc_id"))] == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = records(generate_synthetic_examples(spark, 2_000, seed=1))
    results = records(
        detect_pii(documents(spark, enumerate(row["text"] for row in examples)), model)
    )
    true_spans = {
        (doc_id, *span.values())
        for doc_id, row in enumerate(examples)
        for span in row["spans"]
    }
    predicted_spans = {
        (row["doc_id"], *span.values())
        for row in results
        for span in row["discoveries"]
    }
    strict_spans = {
        (row["doc_id"], *span.values()) for row in results for span in row["matches"]
    }
    assert len(predicted_spans & true_spans) >= 0.95 * len(predicted_spans)
    assert len((predicted_spans | strict_spans) & true_spans) >= 0.95 * len(true_spans)


def make_held_out_examples(passages: list[str]) -> list[dict]:
    rng, examples = random.Random(0), []
    for kind, formats, phrases in HELD_OUT_TEMPLATES * 100:
        value = fill_template(rng.choice(formats.split("|")), rng, kind)
        phrase = rng.choice(phrases.split("|"))
        assert kind is None or phrase not in PII_TEMPLATES[kind].phrases.split("|")
        examples.append(
            inject_phrase(rng.choice(passages), phrase, [(kind, value)], rng)
        )
    return examples


def test_model_generalizes_to_unseen_formats_phrases_and_documents(
    spark, model, sample_rows
):
    examples = make_held_out_examples([text or "" for _, text, _ in sample_rows[1::2]])
    results = records(
        detect_pii(documents(spark, enumerate(row["text"] for row in examples)), model)
    )
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row["spans"]
    }
    predicted_spans = {
        (row["doc_id"], *span.values())
        for row in results
        for span in row["discoveries"]
    }
    assert len(predicted_spans & true_spans) >= 0.9 * max(
        len(predicted_spans), len(true_spans)
    )


def test_sample_passages_excludes_suspected_pii(spark):
    suspected_pii = [
        "or try (415) 555-0134",
        "it was 078-05-1120",
        "Dear Ann Example,",
        "at 42 Maple Street",
    ]
    usable_passages = [
        "Results: 512 384 1024",
        "a strict match, bo@example.org, teaches nothing",
    ]
    assert (
        sorted(
            sample_passages(
                documents(spark, enumerate(suspected_pii + usable_passages))
            )
        )
        == usable_passages
    )


def test_trees_learn_feature_interaction_and_calibration_recovers_noise_rate():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, 3))
    signal = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    labels = signal ^ (rng.random(len(features)) < 0.2)
    margins = boosting.predict_margins(
        boosting.fit_trees(features[:3_000], labels[:3_000], count=6, depth=2),
        features[3_000:],
    )
    slope, intercept = boosting.fit_calibration(margins, labels[3_000:])
    assert np.mean((margins > 0) == signal[3_000:]) > 0.95
    assert boosting.sigmoid(slope * margins + intercept)[
        signal[3_000:]
    ].mean() == pytest.approx(0.8, abs=0.05)


def test_fit_pii_model_requires_labelled_candidates(spark):
    unlabelled_df = generate_synthetic_examples(spark, 50).withColumn(
        "spans", when(lit(False), col("spans"))
    )
    for examples_df in (unlabelled_df, unlabelled_df.limit(0)):
        with pytest.raises(ValueError, match="too few"):
            fit_pii_model(examples_df)
