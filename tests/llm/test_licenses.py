import re

import pyarrow as pa
import pytest

from scoreloom.llm.license_templates import TEMPLATES
from scoreloom.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    random_text,
    apply_random_edits,
)
from tests.support import collect_sorted_rows


def max_dice_coefficient(text: str, template: str) -> float:
    """Return the highest bigram Dice coefficient between the template and any passage of the text, without pruning."""
    text_words, template_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, template)
    )
    text_bigrams = list(zip(text_words, text_words[1:]))
    template_bigrams = set(zip(template_words, template_words[1:]))
    passages = (
        set(text_bigrams[start:end])
        for end in range(len(text_bigrams) + 1)
        for start in range(end)
    )
    return max(
        2 * len(passage & template_bigrams) / (len(passage) + len(template_bigrams))
        for passage in passages
    )


def test_detects_every_template_embedded_in_other_text():
    texts = [
        f"{random_text(1, 30)} {template.upper()} {random_text(2, 30)}"
        for _, template in TEMPLATES
    ]
    actual = LicenseScanner().scan(pa.array(texts)).to_pylist()
    assert [
        (matches[0]["license"], matches[0]["similarity"]) for matches in actual
    ] == [(name, 1.0) for name, _ in TEMPLATES]


def test_size_bound_pruning_matches_brute_force():
    templates = [(f"made-up-{size}", random_text(size, size)) for size in (8, 25, 60)]
    cases = [
        (
            name,
            template,
            " ".join(
                [
                    *random_words(0, 5),
                    apply_random_edits(
                        template.split()[edits // 2 :], edits % 5, edits
                    ),
                    "end",
                ]
            ),
        )
        for name, template in templates
        for edits in range(9)
    ]
    actual = (
        LicenseScanner(templates, 0.8)
        .scan(pa.array([text for *_, text in cases]))
        .to_pylist()
    )
    expected = [
        [(name, dice)] if (dice := max_dice_coefficient(text, template)) >= 0.8 else []
        for name, template, text in cases
    ]
    assert [
        [(match["license"], match["similarity"]) for match in matches]
        for matches in actual
    ] == expected
    assert 5 < sum(map(len, expected)) < len(cases)


def test_reports_original_text_offsets_for_multiple_notices(spark):
    notices = [
        "Licenced under the\n * Apache Licence, version 2.0",
        "Released under the MIT License",
    ]
    text = f"İ ẞ {random_text(1, 300_000)} {notices[1]}. {notices[0]}."
    (row,) = scan_licenses(create_documents_df(spark, [(1, text)])).collect()
    assert (row.license, row.similarity) == ("Apache-2.0", 1.0)
    assert [text[match.start : match.end] for match in row.matches] == notices


def test_null_empty_and_keyword_only_texts_have_no_matches(spark):
    rows = [
        (None, "MIT"),
        (1, None),
        (2, ""),
        (3, "licensed under the bridge"),
        (3, "licensed under the bridge"),
    ]
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, rows))) == [
        (doc_id, None, None, []) for doc_id, _ in rows
    ]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_breaks_ties_by_template_order_and_rejects_invalid_threshold():
    (matches,) = LicenseScanner([("b", "one two three"), ("a", "one two three")]).scan(
        pa.array(["One, two, three"])
    )
    assert [match["license"] for match in matches.as_py()] == ["b"]
    with pytest.raises(ValueError):
        LicenseScanner(threshold=0)
