import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.passages import PassageDedupSettings, remove_duplicate_passages
from tests.llm.corpus import create_documents_df, random_words, random_text
from tests.support import collect_sorted_rows


def clean_and_verify_offsets(spark, rows, settings=PassageDedupSettings()):
    """Return deduplicated texts by doc_id, verifying that removing the reported spans from the originals reproduces them."""
    cleaned_rows = remove_duplicate_passages(
        create_documents_df(spark, rows), settings
    ).collect()
    originals = dict(rows)
    for row in cleaned_rows:
        text = originals[row.doc_id]
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text
    return {row.doc_id: row.text for row in cleaned_rows}


@pytest.mark.parametrize(("unit", "separator"), [("line", "\n"), ("paragraph", "\n\n")])
def test_line_and_paragraph_dedup_matches_reference_implementation(
    spark, unit, separator
):
    rng = np.random.default_rng(0)
    pool = [random_text(seed, 1 + seed % 5, "aébç") for seed in range(150)]
    pool += [
        line.upper().replace(" ", " \t" if unit == "line" else "\n") for line in pool
    ]
    rows = [(doc_id, separator.join(rng.choice(pool, 6))) for doc_id in range(-20, 60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        unique_parts = []
        for part in text.split(separator):
            if (dedup_key := tuple(part.lower().split())) not in seen:
                seen.add(dedup_key)
                unique_parts.append(part)
        expected[doc_id] = separator.join(unique_parts)
    assert (
        clean_and_verify_offsets(
            spark, rows, PassageDedupSettings(unit, min_words=1, run_words=0)
        )
        == expected
    )


def test_removes_inline_duplicates_over_fifty_words_and_preserves_surrounding_text(
    spark,
):
    passages = {seed: random_words(seed, 51 + seed % 3 * 40) for seed in range(120)}

    def make_document(doc_id):
        return f"{random_text(1000 + doc_id, 20)} {' '.join(passages[doc_id % 120])} {random_text(2000 + doc_id, 20)}\nShare this page"

    rows = [(doc_id, make_document(doc_id)) for doc_id in range(360)]
    cleaned_texts = clean_and_verify_offsets(spark, rows)
    assert [cleaned_texts[doc_id] for doc_id in range(120)] == [
        text for _, text in rows[:120]
    ]
    for doc_id, text in rows[120:]:
        before = text.split()
        after = cleaned_texts[doc_id].split()
        assert after[:20] == before[:20] and after[-23:] == before[-23:]
        assert len(after) <= min(43 + 22, len(before) - 40)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    shared_text = random_text(1, 60)
    long_text = random_text(2, 300_000)
    rows = [
        (None, shared_text),
        (1, None),
        (2, ""),
        (3, shared_text),
        (3, shared_text),
        (4, shared_text),
        (4, shared_text),
        (4, "other"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (5, f"{long_text}\n{shared_text}"), (6, "echo " * 500)]
    )
    result_df = remove_duplicate_passages(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        *rows[:5],
        (4, ""),
        (4, ""),
        rows[7],
        (5, long_text),
        (6, "echo " * 40),
    ]
    assert remove_duplicate_passages(create_documents_df(spark, [])).collect() == []


def test_map_side_dedup_shuffles_frequent_line_once_per_task():
    batches = [
        pa.record_batch(
            {
                "doc_id": doc_ids,
                "text": [f"Accept all cookies\nown {doc_id}" for doc_id in doc_ids],
                "version": doc_ids,
            }
        )
        for doc_ids in np.arange(3000).reshape(6, -1)
    ]
    map_output_pdf = pa.concat_batches(
        list(PassageDedupSettings().reduced_units(iter(batches)))
    ).to_pandas()
    assert map_output_pdf.digest.is_unique and map_output_pdf.known.sum() == 2999
