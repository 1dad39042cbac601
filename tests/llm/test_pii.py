"""Test pattern-based and CRF-based PII detection. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from markbook.llm import queries
from markbook.llm.pii import (
    find_base_spans,
    default_model,
    find_personal_data,
    mask_personal_data,
    predict_model_spans,
    train_model,
)
from markbook.llm.pii_examples import generate_synthetic_lines
from markbook.llm.pii_features import CUE_WORDS, TRIGGER, TokenizedLine, has_trigger
from markbook.llm.semi_crf import Lattice, SemiCrf
from tests.llm.corpus import (
    create_df,
    preserves_conflicting_columns,
    random_text,
    stored,
    with_conflicting_columns,
)


def reference_base_spans(text):
    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_card_number(value):
        luhn_terms = [
            digit * (1 + i % 2) for i, digit in enumerate(reversed_digits(value))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(lattice, kinds, start=0):
    if start == lattice.token_count:
        yield []
        return
    yield from enumerate_segmentations(lattice, kinds, start + 1)
    for end in lattice.candidates[start][0] if start in lattice.candidates else ():
        for kind in kinds:
            yield from (
                [(start, end, kind), *rest]
                for rest in enumerate_segmentations(lattice, kinds, end)
            )


def reference_score(model, lattice, segments):
    score, prev_kind_id = 0.0, len(model.kinds)
    for start, end, kind in segments:
        kind_id, (ends, feature_ids) = (
            model.kinds.index(kind),
            lattice.candidates[start],
        )
        score += (
            model.weights[feature_ids[list(ends).index(end)], kind_id].sum()
            + model.transitions[prev_kind_id, kind_id]
        )
        prev_kind_id = kind_id
    return score


def random_model_and_lattice(seed):
    rng = np.random.default_rng(seed)
    ends_by_start = {
        start: np.arange(start + 1, min(start + 4, 7)) for start in (0, 1, 3, 4, 5)
    }
    lattice = Lattice(
        6,
        {
            start: (ends, rng.integers(0, 12, (len(ends), 3)))
            for start, ends in ends_by_start.items()
        },
    )
    return (
        SemiCrf(("a", "b"), rng.normal(-0.2, size=(12, 2)), rng.normal(size=(3, 2))),
        lattice,
    )


@pytest.mark.parametrize("seed", range(12))
def test_decoding_finds_highest_scoring_segmentation(seed):
    model, lattice = random_model_and_lattice(seed)
    best_score = max(
        reference_score(model, lattice, segments)
        for segments in enumerate_segmentations(lattice, model.kinds)
    )
    assert reference_score(
        model, lattice, model.best_segments(lattice.candidates.items())
    ) == pytest.approx(best_score)


def test_log_likelihood_gradient_matches_finite_differences():
    (model, lattice), gold_segments = random_model_and_lattice(0), [
        (1, 3, "b"),
        (4, 6, "a"),
    ]

    def log_likelihood():
        scores = [
            reference_score(model, lattice, segments)
            for segments in enumerate_segmentations(lattice, model.kinds)
        ]
        return reference_score(model, lattice, gold_segments) - np.logaddexp.reduce(
            scores
        )

    feature_ids, weight_grads, transition_grads = model.gradient(lattice, gold_segments)
    for params, rows, grads in (
        (model.weights, feature_ids, weight_grads),
        (model.transitions, range(3), transition_grads),
    ):
        for row, grad in zip(rows, grads, strict=True):
            baseline = log_likelihood()
            params[row, 1] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                grad[1], abs=1e-3
            )


def test_base_spans_match_reference_regexes():
    rng = random.Random(7)
    fragments = [
        "a",
        "é",
        "@",
        "@b.c",
        ".",
        ".",
        "1",
        "25",
        "256",
        "007",
        "+4",
        " ",
        "-",
        "_",
        "(",
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices([*fragments, "1.2.", "٣"], k=rng.randrange(25)))
        for _ in range(8_000)
    ]
    assert [find_base_spans(text) for text in texts] == [
        reference_base_spans(text) for text in texts
    ]
    assert (
        min(
            Counter(
                kind for text in texts for *_, kind in find_base_spans(text)
            ).values()
        )
        > 20
    )


def test_model_has_high_precision_and_recall_on_held_out_lines():
    predicted, expected = set(), set()
    for line_number, (line, spans) in enumerate(generate_synthetic_lines(800, seed=99)):
        predicted |= {
            (line_number, *span) for span in predict_model_spans(line, default_model())
        }
        expected |= {(line_number, *span) for span in spans}
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.95


def test_overlapping_spans_reuse_feature_hashes(monkeypatch):
    text = " at ".join(random_text(5, seed) for seed in range(300))
    monkeypatch.setattr(zlib, "crc32", crc32_spy := Mock(wraps=zlib.crc32))
    span_count = sum(
        len(ends)
        for _, (ends, _) in TokenizedLine(text).candidates(bytearray(len(text)))
    )
    assert span_count > 10_000
    assert 0 < crc32_spy.call_count < span_count


def test_has_trigger_matches_reference_regex():
    rng = random.Random(3)
    fragments = [
        *" ".join(CUE_WORDS.values()).split(),
        *"    ..__éé7٣x" * 5,
        "AT",
        "Señor",
        "ſt",
    ]
    lines = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5_000)]
    assert [has_trigger(line) for line in lines] == [
        bool(re.search(TRIGGER, line)) for line in lines
    ]


MASKING_CASES = {
    "Ask Dr. Ada Quill about it, at 12 Larch Road today.": "Ask Dr. <PERSON> about it, at <ADDRESS> today.",
    "😀 my name is Tom Ferro\nborn on 1984-03-17": "😀 my name is <PERSON>\nborn on <BIRTH_DATE>",
    "Call (202) 555-0142 or +1 202 555 0143 now": "Call <LOCAL_PHONE> or <PHONE> now",
    "ada@example.org or ada [at] example [dot] org": "<EMAIL> or <SPELLED_EMAIL>",
    'token = "0123456789abcdef0123456789abcdef" from 192.0.2.7': 'token = "<SECRET>" from <IP>',
    "paid by 4111 1111 1111 1111, SSN 000-12-3456": "paid by <CARD>, SSN <NATIONAL_ID>",
    "overlap: ada@192.0.2.7 ends": "overlap: <EMAIL> ends",
}
NON_PII_TEXTS = [
    None,
    "",
    "Version 2.0 of 2019-05-12 has 300 pages and costs 1,200.50 at the shop.",
    "Order 4111111111111112 left 300.1.1.1 in March 2021. The name of Rome is old.",
    "7" * 200_000,
    " ".join(map(str, range(3_000))),
    "a" * 200_000 + "@",
]


def test_masks_pii_and_preserves_other_text(spark):
    long_line = random_text(50_000, seed=1)
    expected = {
        **MASKING_CASES,
        **dict(zip(NON_PII_TEXTS, NON_PII_TEXTS, strict=True)),
        f"{long_line} 192.0.2.7": f"{long_line} <IP>",
    }
    docs = [*enumerate(expected), (None, "ada@example.org"), (None, "ada@example.org")]
    rows = (
        mask_personal_data(with_conflicting_columns(create_df(spark, docs)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["<EMAIL>", "<EMAIL>", *expected.values()]
    assert preserves_conflicting_columns(rows)


def test_model_learns_new_entity_type_from_annotated_rows(spark):
    lines = [
        (f"patient P-{n:04} in bed {n}", [(8, 14, "patient")]) for n in range(40)
    ] + [(None, []), ("x", None)]
    schema = "text string, spans array<struct<start int, end int, kind string>>"
    model = train_model(spark.createDataFrame(lines, schema))
    spans_df = find_personal_data(
        create_df(spark, [(1, "bed 12 has patient P-7312 now"), (2, None)]), model
    ).orderBy("doc_id")
    assert [row.spans for row in spans_df.collect()] == [[(19, 25, "patient")], []]


@pytest.mark.parametrize(
    ("text", "value", "kind"),
    [
        ("password: correcthorsebattery", "correcthorsebattery", "secret"),
        ("born March 3, 1980", "March 3, 1980", "birth_date"),
        ("Baker Street 221", "Baker Street 221", "address"),
    ],
)
def test_detects_span_without_leading_digit_near_cue_word(spark, text, value, kind):
    assert find_personal_data(create_df(spark, [(1, text)])).first().spans == [
        (text.index(value), len(text), kind)
    ]


def test_training_learns_spans_without_cue_words_and_warns_on_unusable_lines(spark):
    lines = [
        (f"alias {random_text(1, n)} wrote", [(6, 6 + len(random_text(1, n)), "alias")])
        for n in range(40)
    ]
    lines += [("alias halfword wrote", [(6, 10, "alias")])]
    schema = "text string, spans array<struct<start int, end int, kind string>>"
    with pytest.warns(UserWarning, match="1 of 41 annotated lines"):
        model = train_model(spark.createDataFrame(lines, schema))
    masked_df = mask_personal_data(
        create_df(spark, [(1, "alias quill wrote"), (2, None)]), model
    ).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == ["alias <ALIAS> wrote", None]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_df(spark, [])).collect() == []


def test_job_preserves_base_spans_and_adds_only_secrets(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(medium_dir, "documents")}
    rows = queries.report_personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = reference_base_spans(texts[row.doc_id])
        base_entries = [f"{kind}:{start}:{end}" for start, end, kind in base_spans]
        secret_entries = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer("(?i)[0-9a-f]{40}", texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(base_entries).encode()).hexdigest()
        )
        assert row.spans == ",".join(base_entries + secret_entries)
