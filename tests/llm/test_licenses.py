import re
from random import Random

import pytest

from tests.llm.corpus import (
    ascii_lower,
    sort_records,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import rows
from tillworks.llm import frames, licenses, queries
from tillworks.llm.license_notices import TEMPLATES
from tillworks.llm.tables import DOCUMENTS


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def brute_force_notices(text, templates, threshold_percent):
    tokens = tokenize(text)
    stride = max(len(tokenize(template)) for _, template in templates)
    matches = []
    for start in range(0, max(len(tokens) - stride, 1), stride):
        for template_id, (label, template) in enumerate(templates):
            template_tokens = set(tokenize(template))
            overlap = len(template_tokens & set(tokens[start : start + 2 * stride]))
            if 100 * overlap >= threshold_percent * len(template_tokens):
                matches.append(
                    (start, template_id, label, overlap / len(template_tokens))
                )
    return matches


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_keep_all_blocks_meeting_threshold(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 300)
    rng = Random(percent)
    vocabulary = [f"w{i}" for i in range(16)]
    templates = [
        (f"t{size % 3}", " ".join(rng.sample(vocabulary, size)))
        for size in (1, 4, 5, 5, 7, 10)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 17), k=rng.randrange(70)))
        for _ in range(80)
    ]
    texts = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        *make_edge_case_rows(),
    ]
    result_df = licenses.scan_licenses(
        table(spark, texts, clashing=True), templates, percent
    )
    expected = [
        (doc_id, len(tokenize(text)), brute_force_notices(text, templates, percent))
        for doc_id, text in texts
    ]
    assert rows(result_df, "doc_id", "n_words", "notices") == sort_records(expected)


def test_labels_licenses_by_name_and_notice_text(spark, store):
    reworded_notice = (
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").replace(", ", ",\n * ")
    )
    texts = [
        "MIT-License; the GNU general\npublic_license, CC BY cc by",
        "mit licensed, émit license, MİT license, apache the license",
        f"{generate_text(1, 3000)} {reworded_notice} {generate_text(2, 40)} Apache License",
        "Licensed under the Apache License, Version 2.0.",
        None,
    ]
    store.write(DOCUMENTS, table(spark, enumerate(texts)))
    assert rows(queries.license_scan(spark, store.root)) == [
        (0, 11, 4, 0, 9, "cc-by,gpl,mit", "cc-by,gpl,mit", 0),
        (1, 9, 0, None, None, "", "", 0),
        (2, 3063, 1, 3061, 3061, "apache", "apache,bsd", 18 / 19),
        (3, 8, 1, 3, 3, "apache", "apache,apache-2.0", 1),
        (4, 0, 0, None, None, "", "", 0),
    ]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert licenses.scan_licenses(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="templates"):
        licenses.scan_licenses(table(spark, []), [("blank", "...")])
